"""Contingency-table statistics, grouped by period.

Input is a long-form cell table: one row per observed (period, row label, column
label) with its count. Everything is column arithmetic over margins computed by
aggregation, so any number of periods is tested in one job. The cell table is the
output of an aggregate, bounded by periods x genres x bins.

The test statistic follows the catalogue's established definition: the sum of
(O - E)^2 / E over *observed* cells only. It is below Pearson's statistic by the
sum of E over empty cells; ``pearson_chi_square`` adds that back.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SIGNIFICANT = "Significant association between genre and rating"
NOT_SIGNIFICANT = "No significant association detected"


# ------------------------------------------------------- chi-square quantile


def chi2_tail(x: float, dof: int) -> float:
    """The chance that a chi-square variable with a whole number of degrees exceeds ``x``.

    For whole degrees the tail is a finite sum of Poisson-like terms; an odd number adds
    the tail of the normal distribution. Terms are built in logarithms, so none overflows.
    """
    half = x / 2
    if half <= 0:
        return 1.0
    odd = dof % 2
    powers = (k + odd / 2 for k in range(dof // 2))
    terms = (math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)
    return math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0)


def chi2_quantile(p: float, dof: int) -> float:
    """The p-quantile of the chi-square distribution, halved down to neighbouring floats."""
    if dof is None or dof <= 0 or not 0 < p < 1:
        return math.nan
    low, high = 0.0, float(dof)
    while chi2_tail(high, dof) > 1 - p:
        low, high = high, 2 * high
    while low < (middle := (low + high) / 2) < high:
        if chi2_tail(middle, dof) > 1 - p:
            low = middle
        else:
            high = middle
    return high


def critical_value_udf(alpha: float):
    """Vectorised critical value at 1 - alpha, one call per batch of periods.

    The quantile helpers are pickled by value with the UDF, so executors need no
    installed copy of this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf("double")
    def critical(dof: pd.Series) -> pd.Series:
        cache: dict[int, float] = {}
        out = np.full(len(dof), np.nan)
        for i, k in enumerate(dof.to_numpy()):
            if pd.isna(k) or k <= 0:
                continue
            k = int(k)
            if k not in cache:
                cache[k] = chi2_quantile(1.0 - alpha, k)
            out[i] = cache[k]
        return pd.Series(out)

    return critical


# ------------------------------------------------------------------- margins


def contingency_margins(cells: DataFrame, by: list[str], row: str, col: str,
                        count: str = "observed") -> DataFrame:
    """Cells with their row total, column total and period total N attached."""
    def total(keys: list[str], name: str) -> DataFrame:
        return cells.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(name))

    return (
        cells.join(total(by + [row], "row_total"), by + [row])
        .join(total(by + [col], "col_total"), by + [col])
        .join(total(by, "grand_total"), by)
    )


def margin_rows(cells: DataFrame, by: list[str], row: str, col: str,
                count: str = "observed") -> DataFrame:
    """Long-form margins: one row per row label, per column label, and one grand row."""
    rows = cells.groupBy(*by, F.col(row).alias("label")).agg(F.sum(count).cast("bigint").alias("total"))
    cols = cells.groupBy(*by, F.col(col).alias("label")).agg(F.sum(count).cast("bigint").alias("total"))
    grand = cells.groupBy(*by).agg(F.sum(count).cast("bigint").alias("total"))
    return (
        rows.select(*by, F.lit(row).alias("margin"), "label", "total")
        .unionByName(cols.select(*by, F.lit(col).alias("margin"), "label", "total"))
        .unionByName(grand.select(*by, F.lit("grand").alias("margin"),
                                  F.lit(None).cast("string").alias("label"), "total"))
    )


def _expected(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_e", F.col("row_total").cast("double") * F.col("col_total").cast("double")
        / F.col("grand_total").cast("double")
    )


def expected_residuals(cells: DataFrame, by: list[str], row: str, col: str,
                       count: str = "observed") -> DataFrame:
    """Observed cells with E (2 places) and the Pearson residual (O - E)/sqrt(E) (3 places).

    Residuals use the unrounded E. Periods with N = 0 have no cells, so E is defined.
    """
    m = _expected(contingency_margins(cells, by, row, col, count))
    return m.select(
        *by, row, col, F.col(count).cast("bigint").alias(count),
        F.round("_e", 2).alias("expected"),
        F.round((F.col(count) - F.col("_e")) / F.sqrt("_e"), 3).alias("standardized_residual"),
    )


def expected_matrix(cells: DataFrame, by: list[str], row: str, col: str,
                    count: str = "observed") -> DataFrame:
    """E for every (row label, column label) pair seen in a period, empty cells included.

    The pairs come from joining the period's row margins to its column margins on the
    period key, which yields exactly rows x columns per period (an equi-join per period,
    bounded by the labels observed in it).
    """
    rows = cells.groupBy(*by, row).agg(F.sum(count).cast("bigint").alias("row_total"))
    cols = cells.groupBy(*by, col).agg(F.sum(count).cast("bigint").alias("col_total"))
    grand = cells.groupBy(*by).agg(F.sum(count).cast("bigint").alias("grand_total"))
    grid = rows.join(cols, by).join(grand, by)
    observed = cells.select(*by, row, col, F.col(count).cast("bigint").alias("_o"))
    full = _expected(grid).join(observed, by + [row, col], "left")
    return full.select(
        *by, row, col,
        F.coalesce("_o", F.lit(0)).cast("bigint").alias(count),
        F.round("_e", 2).alias("expected"),
    )


def chi_square_test(cells: DataFrame, by: list[str], row: str, col: str,
                    count: str = "observed", alpha: float = 0.05,
                    row_noun: str = "genres", col_noun: str = "rating bins") -> DataFrame:
    """One row per period: N, dof, statistic, Pearson statistic, critical value, verdict.

    A period with fewer than two observed rows or columns gets an error message and
    null statistics instead.
    """
    m = _expected(contingency_margins(cells, by, row, col, count))
    per_period = m.groupBy(*by).agg(
        F.first("grand_total").alias("grand_total"),
        F.count_distinct(row).alias("_r"),
        F.count_distinct(col).alias("_c"),
        F.sum((F.col(count) - F.col("_e")) ** 2 / F.col("_e")).alias("_stat"),
        F.sum("_e").alias("_sum_e"),
    )
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    ok = dof > 0
    crit = critical_value_udf(alpha)
    out = per_period.withColumn("degrees_of_freedom", dof).withColumn(
        "_crit", F.when(F.col("degrees_of_freedom") > 0, crit(F.col("degrees_of_freedom")))
    )
    return out.select(
        *by,
        F.col("grand_total").cast("bigint").alias("grand_total"),
        "degrees_of_freedom",
        F.when(ok, F.round("_stat", 4)).alias("chi_square_statistic"),
        F.when(ok, F.round(F.col("_stat") + F.col("grand_total") - F.col("_sum_e"), 4))
        .alias("pearson_chi_square"),
        F.when(ok, F.round("_crit", 4)).alias("critical_value"),
        F.when(ok, F.col("_stat") > F.col("_crit")).alias("is_significant"),
        F.when(ok, F.when(F.col("_stat") > F.col("_crit"), F.lit(SIGNIFICANT))
               .otherwise(F.lit(NOT_SIGNIFICANT))).alias("interpretation"),
        F.when(~ok, F.format_string(
            f"Insufficient data: need at least 2 {row_noun} and 2 {col_noun} "
            f"(found %d {row_noun}, %d {col_noun})", F.col("_r"), F.col("_c"))).alias("error"),
    )


def top_contributions(cells: DataFrame, by: list[str], row: str, col: str,
                      count: str = "observed", n: int = 10) -> DataFrame:
    """The n cells with the largest (O - E)^2 / E per testable period (dof > 0)."""
    m = _expected(contingency_margins(cells, by, row, col, count))
    w_period = Window.partitionBy(*by)
    m = m.withColumn("_r", F.size(F.collect_set(row).over(w_period))).withColumn(
        "_c", F.size(F.collect_set(col).over(w_period))
    )
    m = m.filter((F.col("_r") - 1) * (F.col("_c") - 1) > 0)
    m = m.withColumn("contribution", F.round((F.col(count) - F.col("_e")) ** 2 / F.col("_e"), 4))
    w = Window.partitionBy(*by).orderBy(F.col("contribution").desc(), F.col(row), F.col(col))
    return (
        m.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select(*by, row, col, F.col(count).cast("bigint").alias(count),
                F.round("_e", 2).alias("expected"), "contribution",
                F.col("position").cast("int").alias("position"))
    )
