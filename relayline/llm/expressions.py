"""Column expressions shared by the operators that run on Spark's built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_MATCHES = 128
WORD_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_text(text: Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern: start and end in code points, and the
    length of one group.

    The parts between matches and the matches themselves take turns in the text, so the
    offsets are running sums of their lengths. They are summed in blocks first, as a growing list is
    copied with every match.
    """
    regex = F.lit(pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(value_group)), F.length).alias("value"),
    )
    span = "array<struct<start:int,end:int,value:int>>"

    def in_block(block: Column) -> Column:
        """The length of a block of matches and its spans, counted from where it begins."""
        return F.aggregate(
            block,
            F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")),
            lambda done, x: F.struct(
                (done["at"] + x["gap"] + x["match"]).alias("at"),
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + x["gap"]).alias("start"),
                            (done["at"] + x["gap"] + x["match"]).alias("end"),
                            x["value"].alias("value"),
                        )
                    ),
                ).alias("spans"),
            ),
        )

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(
            spans,
            lambda x: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end"), x["value"].alias("value")),
        )

    found = let(
        F.filter(lengths, lambda x: x["match"].isNotNull()),
        lambda whole: F.aggregate(
            F.transform(
                F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK_MATCHES)),
                lambda first: in_block(F.slice(whole, first, BLOCK_MATCHES)),
            ),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("parts")),
            lambda done, block: F.struct(
                (done["at"] + block["at"]).alias("at"),
                F.concat(done["parts"], F.array(moved(block["spans"], done["at"]))).alias("parts"),
            ),
            lambda done: F.flatten(done["parts"]),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(span))
