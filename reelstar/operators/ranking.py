"""Ranking and ordering operators.

Per-group top-n is ``row_number`` over a window filtered to ``rn <= n``. Spark
plans that as a ``WindowGroupLimit`` with a partial step before the shuffle, so at
most n rows per group leave each map task however large a group is. A global top-k
is ``orderBy().limit()``, which Spark runs as ``TakeOrderedAndProject``.
Every ordering ends with the row's key so ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.schemas import ERAS


def top_n_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column],
                    n: int, rn_col: str = "rn") -> DataFrame:
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rn_col, F.row_number().over(w)).filter(F.col(rn_col) <= n)


def top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order_by).limit(k)


def with_position(df: DataFrame, order_by: list[Column], position_col: str = "position") -> DataFrame:
    """Number rows 1.. in the given order.

    For report-sized outputs (one row per period and type); a single window
    partition holds them, so use it only after aggregation.
    """
    return df.withColumn(position_col, F.row_number().over(Window.orderBy(*order_by)))


def period_ordinal(period: str | Column) -> Column:
    """Chronological sort key of a period label: 'All Time' first, then by first year.

    Years and decades ('1990s') sort by number; eras sort by their first year.
    """
    p = F.col(period) if isinstance(period, str) else period
    era_start = None
    for start, label in ERAS:
        first = 0 if start is None else start
        era_start = (F.when(p == label, F.lit(first)) if era_start is None
                     else era_start.when(p == label, F.lit(first)))
    number = F.regexp_extract(p, r"^(-?[0-9]+)", 1).try_cast("int")
    return (
        F.when(p == "All Time", F.lit(-1_000_000))
        .otherwise(F.coalesce(era_start.otherwise(F.lit(None)), number))
    )


def chronological(df: DataFrame, period: str = "time_period", *then: Column) -> DataFrame:
    """Order rows by period in calendar order ('All Time' first), then by ``then``."""
    return df.orderBy(period_ordinal(period).asc_nulls_last(), *then)
