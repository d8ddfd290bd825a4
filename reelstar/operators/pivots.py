"""Result reshaping: cross tables and period-by-category matrices.

All of these work on report outputs, which are aggregates (one row per period and
label), and use conditional aggregation or ``pivot`` with an explicit value list so
Spark needs no extra pass to discover the pivot columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.schemas import RATING_BIN_ORDER, TITLE_TYPES


def _slug(label: str) -> str:
    return label.lower().replace(" ", "_")


def contingency_crosstab(cells: DataFrame, period: str = "time_period", row: str = "genre",
                         col: str = "rating_bin", observed: str = "observed",
                         expected: str = "expected", col_values: list[str] = RATING_BIN_ORDER,
                         total_label: str = "Total") -> DataFrame:
    """Per period: one row per row label plus a total row; observed and expected per column.

    Absent cells are 0. The total row holds column sums of the label rows.
    """
    obs = [F.coalesce(F.sum(F.when(F.col(col) == v, F.col(observed))), F.lit(0)).cast("bigint")
           .alias(f"obs_{_slug(v)}") for v in col_values]
    exp = [F.coalesce(F.sum(F.when(F.col(col) == v, F.col(expected))), F.lit(0.0)).cast("double")
           .alias(f"exp_{_slug(v)}") for v in col_values]
    total = F.coalesce(F.sum(observed), F.lit(0)).cast("bigint").alias("obs_total")
    per_row = cells.groupBy(period, row).agg(*obs, *exp, total)
    value_cols = [c for c in per_row.columns if c not in (period, row)]
    per_period = per_row.groupBy(period).agg(
        *[F.sum(c).cast(per_row.schema[c].dataType).alias(c) for c in value_cols]
    ).withColumn(row, F.lit(total_label))
    return per_row.unionByName(per_period).select(period, row, *value_cols)


def runtime_pivot(trends: DataFrame, period: str = "time_period", key: str = "titleType",
                  value: str = "avg_runtime", keys: list[str] = TITLE_TYPES) -> DataFrame:
    """Period x title type matrix of a value; gaps stay null, unlisted types are left out."""
    return trends.groupBy(period).pivot(key, keys).agg(F.first(value)).select(period, *keys)


def leading_labels(ranked: DataFrame, n: int, period: str = "time_period",
                   label: str = "genreName", rank: str = "rn") -> DataFrame:
    """The first n distinct labels of a per-period ranking read in (period desc, rank) order.

    The ranking is already cut to a few rows per period, so one ordered window over
    it stays small.
    """
    order = Window.orderBy(F.col(period).desc(), F.col(rank).asc(), F.col(label).asc())
    positioned = ranked.withColumn("_pos", F.row_number().over(order))
    first_seen = positioned.groupBy(label).agg(F.min("_pos").alias("_first"))
    return first_seen.orderBy("_first").limit(n).select(label)


def votes_pivot(ranked: DataFrame, n: int = 10, period: str = "time_period",
                label: str = "genreName", value: str = "total_votes", rank: str = "rn") -> DataFrame:
    """Long-form period x leading-label matrix of a ranked value; gaps are 0.

    The n chosen labels (at most n strings) are read into the plan as a literal
    array, so every period row is expanded locally instead of joining two tables
    without a key.
    """
    chosen = [r[0] for r in leading_labels(ranked, n, period, label, rank).collect()]
    periods = ranked.select(period).distinct()
    grid = periods.select(period, F.explode(F.array(*[F.lit(c) for c in chosen])).alias(label)) \
        if chosen else periods.select(period, F.lit(None).cast("string").alias(label)).limit(0)
    values = ranked.select(period, label, value, F.lit(True).alias("_found"))
    return grid.join(values, [period, label], "left").select(
        period, label, F.when(F.col("_found"), F.col(value)).otherwise(F.lit(0)).cast("bigint").alias(value)
    )
