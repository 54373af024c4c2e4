"""Exact descending rank and running share within groups, without one task per group.

A plain window ``PARTITION BY group ORDER BY value`` sorts a whole group in one
task, which breaks down when one group holds a large share of the rows. Here
each group's values are first cut into about ``buckets`` value ranges from a
quantile sketch; the counts and totals of the ranges above a row come from a
small prefix sum per group (at most ``buckets`` rows), and only the rows of one
range are sorted together. Ranks and cumulative sums are exact; the sketch only
decides how the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def rank_desc_with_running_total(
    df: DataFrame, group: str, value: str, buckets: int = 256, accuracy: int = 10000
) -> DataFrame:
    """Add ``rank_desc`` (1 + rows of the group with a larger value), ``running_total``
    (sum of values >= this one in the group) and ``group_total``.

    ``value`` may be any orderable numeric column; sums keep its type.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(group).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("__cuts")
    )
    x = F.col(value).cast("double")
    bucket: Column = F.size(F.filter(F.col("__cuts"), lambda c: c < x))
    tagged = _null_safe(df, cuts, [group]).withColumn("__b", bucket).drop("__cuts")

    per_bucket = tagged.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__bn"), F.sum(value).alias("__bs"))
    higher = Window.partitionBy(group).orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    per_bucket = per_bucket.select(
        group,
        "__b",
        F.coalesce(F.sum("__bn").over(higher), F.lit(0)).alias("__above_n"),
        F.sum("__bs").over(higher).alias("__above_s"),
        F.sum("__bs").over(whole).alias("group_total"),
    )

    levels = tagged.groupBy(group, "__b", value).agg(F.count(F.lit(1)).alias("__k"), F.sum(value).alias("__ks"))
    within = Window.partitionBy(group, "__b").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = levels.select(
        group,
        "__b",
        value,
        (F.sum("__k").over(within) - F.col("__k")).alias("__in_n"),
        F.sum("__ks").over(within).alias("__in_s"),
    )
    ranked = _null_safe(levels, per_bucket, [group, "__b"]).select(
        group,
        value,
        (F.col("__above_n") + F.col("__in_n") + 1).cast("int").alias("rank_desc"),
        F.when(F.col("__above_s").isNull(), F.col("__in_s")).otherwise(F.col("__above_s") + F.col("__in_s")).alias(
            "running_total"
        ),
        "group_total",
    )
    return _null_safe(df, ranked, [group, value], "left")
