"""Quality rules as a bitmask ledger.

Every rule is evaluated once for each document. The ledger keeps what was measured and one
failure bit for each rule, so a policy, which is a named and versioned set of enforced rules,
is applied later by a bitwise AND, and the effect of leaving a rule out is counted without
reading any text again.

Null texts count as empty, and empty texts fail the rule on few words. Repeated rows each get
their own ledger row. Columns other than the identifier and the text are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.llm.expressions import let, whole_text, words
from relayline.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A condition on the measurements that marks a document as failing."""

    name: str
    fails: Callable[[], Column]


#: In bit order: append new rules, never reorder them, or stored ledgers lose their meaning.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("word_length", lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
    Rule("repeated_lines", lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
    Rule("capitals", lambda: 100 * F.col("n_capitals") > 50 * F.col("word_chars")),
)
BASE_RULES = ("few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """The rules that a version of the corpus enforces."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in self.rules)


BASE_POLICY = Policy("base", BASE_RULES)
FULL_POLICY = Policy("full", tuple(rule.name for rule in RULES))


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Sorting (hash, position) pairs puts equal windows
    side by side, so the work stays near-linear for texts of any length.
    """

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, k: F.least(F.lit(3), F.get(positions, k + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(pairs: Column) -> Column:
        again = F.filter(
            pairs,
            lambda x, k: F.coalesce(x["h"] == F.get(pairs, k + 1)["h"], F.lit(False))
            | F.coalesce((k > 0) & (x["h"] == F.get(pairs, F.greatest(k - 1, F.lit(0)))["h"]), F.lit(False)),
        )
        return let(F.sort_array(F.transform(again, lambda x: x["i"])), covered)

    def of_hashes(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(pairs), repeated)
        )

    def of_words(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return let(F.transform(starts, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), of_hashes)

    return let(tokens, of_words)


def quality_ledger(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row for each document: the columns to ``keep``, its measurements, and ``failed``, the
    bits of the rules it fails. A kept column with the name of a measurement is lost to it."""
    text = docs.select(F.struct(*keep).alias("_kept"), whole_text(F.col(text_col)).alias("_text"))
    parts = text.select(
        "_kept",
        "_text",
        words(F.col("_text")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    measured = parts.select(
        "_kept",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _words_in_repeated_windows(F.col("_words")).cast("long").alias("n_repeat_words"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
    )
    bits = [F.when(rule.fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    rated = measured.withColumn("failed", failed)
    return rated.select(*(F.col("_kept")[c].alias(c) for c in keep if c not in rated.columns), *rated.columns[1:])


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the rules that the policy enforces."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each enforced rule does: documents that fail it, and those that only it rejects.

    One aggregation over the failure bits gives all counts.
    """
    enforced = F.col("failed").bitwiseAND(F.lit(policy.mask))
    named = [(bit, rule.name) for bit, rule in enumerate(RULES) if rule.name in policy.rules]
    counts = ledger.agg(
        *(F.count_if(enforced.bitwiseAND(F.lit(1 << bit)) != 0).alias(f"fails_{bit}") for bit, _ in named),
        *(F.count_if(enforced == F.lit(1 << bit)).alias(f"only_{bit}") for bit, _ in named),
    )
    rows = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(name).alias("rule"),
            F.col(f"fails_{bit}").alias("n_failing"),
            F.col(f"only_{bit}").alias("n_rejected_by_it_alone"),
        )
        for bit, name in named
    ]
    return counts.select(F.inline(F.array(*rows)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and verdicts for every document of the corpus."""
    ledger = quality_ledger(read_table(spark, tables, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(FULL_POLICY).alias("kept"),
        "n_lines", "n_capitals", "failed",
    )
