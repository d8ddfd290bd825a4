"""Approximate aggregates with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``); groups whose
  estimate is small are recounted exactly, so small counts are exact;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), whose
  answer is an observed value with rank error at most n / accuracy;
* heavy hitters are exact counts: a grouped count with a map-side partial step
  already sends one row per key per task, however skewed the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                              exact_below: int = 100) -> DataFrame:
    """Estimated distinct ``value`` per ``group``; groups estimated under a safe margin
    above ``exact_below`` are recounted exactly.

    The recount touches only (group, value) pairs of those small groups, found by a
    semi-join on the group key.
    """
    estimates = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    cutoff = int(exact_below * (1 + 10 * rsd)) + 10
    small = estimates.filter(F.col("_est") <= cutoff).select(group)
    exact = (
        df.join(small, group, "left_semi").select(group, value).filter(F.col(value).isNotNull())
        .distinct().groupBy(group).agg(F.count(F.lit(1)).alias("_exact"))
    )
    return estimates.join(exact, group, "left").select(
        group, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("approx_distinct")
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and approximate quantiles (observed values)."""
    q = F.percentile_approx(value, probabilities, accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(group, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)])


def top_counts(df: DataFrame, key: str, k: int) -> DataFrame:
    """The k most frequent keys with their counts; ties by key ascending."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)
