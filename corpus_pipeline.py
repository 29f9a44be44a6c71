"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables,
and returns documents with the same columns; the last one returns packed pieces. Stages are written
as Parquet in the cluster's shared folder and read back, so a failed stage never repeats earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.llm.decontamination import find_passages
from relayline.llm.near_duplicates import near_duplicates
from relayline.llm.packing import pack, tokenize
from relayline.llm.personal_data import redact
from relayline.llm.quality import FULL_POLICY, passes, quality_ledger
from relayline.llm.storage import stored
from relayline.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose identifier isn't among the rejected ones. Those without one stay."""
    # The identifiers are hashed, so texts pass through the join without being sorted.
    return docs.join(rejected.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that fail any quality rule."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return quality_ledger(whole, keep=["document"]).where(passes(FULL_POLICY)).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, once if its row is repeated."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id")).dropDuplicates(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a benchmark item. Very short items don't count, as any document may
    have their few words by chance."""
    return _without(docs, find_passages(docs, read_table(spark, tables, "benchmark")).where("not is_short"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack(tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the corpus in a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
