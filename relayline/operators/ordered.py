"""Previous-row lookups in key order that stay balanced when one key is hot.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task;
a key holding a third of the data would make that task the whole job. Here
the rows are range-partitioned on (key, order) instead, which splits a hot key
into many contiguous slices. The previous row is found inside each slice with
a window over (slice, key); only the first row of a slice can have its
predecessor in an earlier slice, and that predecessor is the last row of the
previous non-empty slice. Those last rows form a table with one row per
slice, whose size is bounded by the number of partitions, so it is joined by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayline.workspace import new_work_dir


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value in the previous row of the same key.

    Rows are ordered by ``order`` within each key; ``order`` must make the
    order total (add a tie-breaker) for the result to be deterministic.
    ``prev_<c>`` is null for the first row of a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled, so the slices are stored: both uses below must see the same ones.
    stored = new_work_dir(spark, "previous-rows")
    df.repartitionByRange(n, *keys, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(stored)
    sliced = spark.read.parquet(stored)
    in_slice = Window.partitionBy("_slice", *keys).orderBy(*order)
    carried = F.struct(*[F.col(c) for c in carry])
    local = sliced.withColumn("_prev", F.lag(carried).over(in_slice)).withColumn(
        "_head", F.row_number().over(in_slice) == 1
    )
    tails = local.groupBy("_slice").agg(
        F.max_by(F.struct(*[F.col(k) for k in keys], carried.alias("_v")), F.struct(*keys, *order)).alias("_tail")
    )
    before = tails.select(
        F.col("_slice").alias("_b_slice"),
        F.lag("_tail").over(Window.orderBy("_slice")).alias("_before"),
    )
    joined = local.join(F.broadcast(before), local["_slice"] == before["_b_slice"], "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"_before.{k}").eqNullSafe(F.col(k))
    prev = F.when(F.col("_head") & F.col("_before").isNotNull() & same_key, F.col("_before._v")).otherwise(
        F.col("_prev")
    )
    out = joined.withColumn("_p", prev)
    return out.select(
        *df.columns, *[F.col(f"_p.{c}").alias(f"prev_{c}") for c in carry]
    )
