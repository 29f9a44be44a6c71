"""Order statistics per group without gathering a group in one place.

:func:`exact_quantiles` returns exact percentiles of an integer column per group.
It counts each value of a group, which map tasks combine, and cuts the counts
into slices by group and value, so a hot group is spread over many slices.
How many values come before a slice follows from the slices' totals, one row per
slice and group, and so each slice knows which ranks its values have.

:func:`relative_error_quantiles` is a mergeable log-bucket sketch (the DDSketch
construction): values are counted in buckets whose bounds grow geometrically by
``(1 + a) / (1 - a)``, so a reported quantile lies within relative error ``a``
of the exact one whatever the distribution.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayline.workspace import shared_root


def _fraction(p: float) -> Fraction:
    f = Fraction(str(p))
    if not 0 <= f <= 1:
        raise ValueError(f"percentile {p} is outside [0, 1]")
    return f


def _ranks(n: Column, f: Fraction, method: str) -> tuple[Column, Column, Column]:
    """The ranks (from 1) of the two values around a percentile of ``n`` values, and the weight of the second."""
    num, den = F.lit(f.numerator), F.lit(f.denominator)
    if method == "linear":
        scaled = (n - 1) * num
        low = F.floor(scaled / den) + 1
        return low, F.least(low + 1, n), F.pmod(scaled, den) / den
    rank = F.greatest(F.ceil(n * num / den), F.lit(1))
    return rank, rank, F.lit(0.0)


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    *,
    method: str = "linear",
    extra_aggs: tuple = (),
) -> DataFrame:
    """Exact percentiles of integer column ``value`` per group of ``keys``.

    ``method='linear'`` interpolates between the order statistics at position
    ``p * (n - 1)``; ``method='nearest_rank'`` returns the smallest value with
    at least ``p`` of the group's values at or below it. Null values are
    ignored in the percentiles; groups are those of ``df``. The result has ``keys``,
    ``extra_aggs`` (aggregate columns over ``df``) and one
    column per entry of ``probs`` (double for linear, bigint for nearest
    rank; null for a group without values).

    ``df`` is stored and read twice, so give it the columns that are needed and no others.
    """
    if method not in ("linear", "nearest_rank"):
        raise ValueError(f"unknown method {method!r}")
    spark = df.sparkSession
    shared_root(spark)
    fractions = {name: _fraction(p) for name, p in probs.items()}
    # A struct of the keys joins groups whose keys are null, too.
    rows = df.withColumn("_group", F.struct(*keys)).checkpoint(eager=True)
    counts = rows.where(F.col(value).isNotNull()).groupBy("_group", F.col(value).cast("bigint").alias("_v")).agg(F.count("*").alias("_c"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = counts.repartitionByRange(slices, "_group", "_v").withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    group = Window.partitionBy("_group")
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("_group", "_slice").agg(F.sum("_c").alias("_s")).select(
        "_group", "_slice", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before"), F.sum("_s").over(group).alias("_n")
    )
    within = Window.partitionBy("_group", "_slice").orderBy("_v")
    ranked = sliced.join(totals, ["_group", "_slice"]).withColumn("_last", F.col("_before") + F.sum("_c").over(within))

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_c") < rank), F.col("_v")))

    found = []
    for name, f in fractions.items():
        low, high, weight = _ranks(F.col("_n"), f, method)
        exact = at(low) if method == "nearest_rank" else at(low) + F.max(weight) * (at(high) - at(low))
        found.append(exact.cast("bigint" if method == "nearest_rank" else "double").alias(name))
    picked = ranked.groupBy("_group").agg(*found)
    # A count keeps the aggregation valid without any other aggregate.
    stats = rows.groupBy("_group").agg(F.count("*").alias("_rows"), *extra_aggs)
    return stats.join(picked, "_group", "left").select("_group.*", *stats.columns[2:], *probs)


def relative_error_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    *,
    relative_accuracy: float = 0.005,
) -> DataFrame:
    """Approximate nearest-rank percentiles of a double column per group.

    Values are counted in geometric buckets (negative values mirrored, zero in
    a bucket of its own); bucket counts merge by addition, so the sketch is
    built with partial aggregation and can be combined across tables. Each
    returned value is within ``relative_accuracy`` of the exact percentile.
    The result has ``keys``, ``n`` (exact count) and one column per prob.
    """
    gamma = (1 + relative_accuracy) / (1 - relative_accuracy)
    log_gamma = math.log(gamma)
    offset = 1 << 20
    v = F.col(value).cast("double")
    idx = F.ceil(F.log(F.abs(v)) / F.lit(log_gamma)).cast("bigint")
    order = F.when(v > 0, idx + offset).when(v < 0, -(idx + offset)).otherwise(F.lit(0).cast("bigint"))
    counts = (
        df.where(v.isNotNull())
        .groupBy(*keys, order.alias("_o"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys).orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        f = _fraction(p)
        rank = F.greatest(F.floor((F.col("_n") * F.lit(f.numerator) + F.lit(f.denominator - 1)) / F.lit(f.denominator)), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col("_o"))).alias(name))
    picked = cum.groupBy(*keys).agg(*aggs)

    def value_of(o):
        magnitude = F.lit(2.0) * F.pow(F.lit(gamma), F.abs(o) - F.lit(offset)) / F.lit(gamma + 1)
        return F.when(o > 0, magnitude).when(o < 0, -magnitude).otherwise(F.lit(0.0))

    return picked.select(*keys, F.col("n").cast("bigint").alias("n"), *[value_of(F.col(n)).alias(n) for n in probs])
