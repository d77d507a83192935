"""Exact order statistics, box-plot summaries and fractional error.

Quartiles are exact with linear interpolation between order statistics
(position (n - 1) q).  They are computed from ranks within ranges of values
instead of an in-memory percentile buffer, so a group that holds a large
share of all rows is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join values to one row for each group; null is a group like any other.

    Groups are areas, months, fuels and the like, so their rows are few and go to every task.
    """
    renamed = F.broadcast(right.withColumnsRenamed({k: f"{k}__r" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"{k}__r")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"{k}__r" for k in keys])


def _ranked(vals: DataFrame, keys: list[str]) -> DataFrame:
    """Position of every value in its group, from 1.

    Values are dealt to tasks by ranges, so a large group is sorted by many tasks. Each range is ranked
    by itself; the counts of the ranges before it are then added.
    """
    dealt = vals.repartitionByRange(*keys, "v").withColumn("part", F.spark_partition_id())
    sizes = dealt.groupBy(*keys, "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy(*keys, "part").orderBy("v"))
    return (join_groups(dealt.withColumn("own", own), offsets, [*keys, "part"])
            .select(*keys, "v", (F.col("own") + F.col("offset")).alias("rn")))


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Per group: n and the exact quantile of ``value`` for each named probability."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    counts = vals.groupBy(*keys).agg(F.count("*").alias("n"))
    ranked = join_groups(_ranked(vals, keys), counts, keys)
    wanted, aggs = F.lit(False), []
    for name, q in probs.items():
        pos = (F.col("n") - 1) * F.lit(q)
        low, high = F.col("rn") == F.floor(pos) + 1, F.col("rn") == F.ceil(pos) + 1
        wanted = wanted | low | high
        aggs += [F.max(F.when(low, F.col("v"))).alias(f"{name}_lo"),
                 F.max(F.when(high, F.col("v"))).alias(f"{name}_hi"),
                 F.max(pos - F.floor(pos)).alias(f"{name}_frac")]
    picked = ranked.where(wanted).groupBy(*keys, "n").agg(*aggs)
    return picked.select(*keys, "n", *[
        (F.col(f"{name}_lo") + F.col(f"{name}_frac") * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))).alias(name)
        for name in probs])


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box-plot statistics: quartiles, whiskers at the last values within 1.5 IQR,
    and the number of values outside the whiskers."""
    q = exact_quantiles(df, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    placed = join_groups(vals, q, keys).withColumn(
        "inside", F.col("v").between(F.col("q1") - reach, F.col("q3") + reach))
    kept = F.when(F.col("inside"), F.col("v"))
    return (placed.groupBy(*keys, "q1", "median", "q3", "n")
            .agg(F.min(kept).alias("whisker_low"), F.max(kept).alias("whisker_high"),
                 F.count_if(~F.col("inside")).alias("n_outliers"))
            .select(*keys, "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers", "n"))


def fractional_error(df: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """Mean fractional error and bias: sums over pairs with both values and a + b != 0,
    divided by the count of all rows of the group."""
    ca, cb = F.col(a), F.col(b)
    pair = ca.isNotNull() & cb.isNotNull() & ((ca + cb) != 0)
    half = (ca + cb) / 2
    return (df.groupBy(*keys)
            .agg(F.sum(F.when(pair, F.abs(ca - cb) / half)).alias("e"),
                 F.sum(F.when(pair, (ca - cb) / half)).alias("b"),
                 F.count("*").alias("n"), F.count_if(pair).alias("n_pairs"))
            .select(*keys, (F.coalesce("e", F.lit(0.0)) / F.col("n")).alias("mfe"),
                    (F.coalesce("b", F.lit(0.0)) / F.col("n")).alias("mfb"), "n", "n_pairs"))
