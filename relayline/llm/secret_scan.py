"""Secret scanning with an incremental ledger of text contents.

Every version of every text is addressed by the SHA-256 of its content. A ledger records which
rule versions have scanned which content, with what they found, so a run scans only pairs of
content and rule version that are new, and each distinct content once. Findings are then joined
back to every path that holds the content.

Null texts count as empty. Repeated rows are kept and get the same findings. Offsets count code
points and ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.llm.expressions import matches, whole_text
from relayline.sinks.versioned import VersionedTable
from relayline.sources.tables import read_table
from relayline.workspace import new_work_dir


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches are secrets if one of its groups is long enough."""

    kind: str
    version: int
    pattern: str
    value_group: int = 0
    min_value: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Spans that start together are listed in this order.
RULES = (
    SecretRule(
        "assign", 1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2, min_value=6,
    ),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", 1, r"[0-9a-f]{24,}"),
    SecretRule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("host_token", 1, r"(?:gh[pousr]_|glpat-|xox[abprs]-)[A-Za-z0-9_-]{20,}"),
    SecretRule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")
LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    found = F.filter(matches(text, rule.pattern, rule.value_group), lambda x: x["value"] >= rule.min_value)
    return F.transform(
        found,
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), x["end"].alias("end")
        ),
    )


def addressed(versions: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """Each version's path, content address and text."""
    text = whole_text(F.col(text_col))
    return versions.select(
        F.col(path_col).alias("path"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob"), text.alias("text")
    )


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Ledger rows for the pairs of content and rule version that the ledger lacks.

    ``versions`` comes from :func:`addressed`. Of each content, the text at one path is scanned.
    """
    blobs = versions.groupBy("blob").agg(F.min("path").alias("carrier"))
    wanted = F.array(*(F.lit(rule.key) for rule in rules))
    if ledger is None:
        blobs = blobs.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        unseen = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").select("blob", "carrier", unseen.alias("rules"))
        blobs = blobs.where(F.size("rules") > 0)
    # The small side is hashed, so texts pass through the join without being sorted.
    carriers = blobs.withColumnRenamed("blob", "carried").hint("shuffle_hash")
    texts = versions.join(
        carriers, versions["path"].eqNullSafe(carriers["carrier"]) & (versions["blob"] == carriers["carried"])
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = [
        F.when(F.array_contains("rules", rule.key), _spans(F.col("text"), rule, rank)).otherwise(none)
        for rank, rule in enumerate(rules)
    ]
    return texts.select("blob", "rules", F.sort_array(F.concat(*found)).alias("spans"))


def update_ledger(ledger: VersionedTable, versions: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the stored ledger lacks, add it there, and return the whole ledger."""
    ledger.append(scan_unseen(versions, ledger.read(LEDGER_SCHEMA), rules))
    return ledger.read(LEDGER_SCHEMA)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Each version's path with the spans that these rules found in its content, in text order.

    What earlier versions of a rule found stays in the ledger and is left out.
    """
    key_of_kind = F.create_map(*(F.lit(x) for rule in rules for x in (rule.kind, rule.key)))
    current = F.filter("spans", lambda x: F.array_contains("rules", key_of_kind[x["kind"]]))
    spans = (
        ledger.where(F.size("spans") > 0)
        .select("blob", F.explode(current).alias("span"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return versions.select("path", "blob").join(spans, "blob", "left").select(
        "path", "blob", F.coalesce("spans", none).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document of the corpus.

    ``ledger`` is the folder of the ledger that earlier runs left, so only new texts and rule versions are
    scanned. Without it, a run starts a ledger of its own.
    """
    versions = addressed(read_table(spark, tables, "documents"), "doc_id", "text")
    store = VersionedTable(spark, ledger or new_work_dir(spark, "secret-ledger"))
    found = findings_by_path(versions, update_ledger(store, versions))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("path").alias("doc_id"),
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
