"""Contingency statistics on small tables with known answers."""

from __future__ import annotations

import pytest

from reelstar.operators.stats import (
    chi2_quantile,
    chi_square_test,
    expected_matrix,
    expected_residuals,
    top_contributions,
)

# Critical values at alpha = 0.05 from a reference implementation of the chi-square law.
CRITICAL = {1: 3.8415, 2: 5.9915, 3: 7.8147, 4: 9.4877, 20: 31.4104, 108: 133.2569}


@pytest.mark.parametrize("dof,value", sorted(CRITICAL.items()))
def test_quantile(dof, value):
    assert round(chi2_quantile(0.95, dof), 4) == value


def cells(spark, period, matrix):
    data = []
    for i, row in enumerate(matrix):
        for j, n in enumerate(row):
            if n:
                data.append((period, f"g{i}", f"b{j}", n))
    return spark.createDataFrame(data, "time_period string, genre string, rating_bin string, observed bigint")


def test_balanced_table(spark):
    df = cells(spark, "p", [[30, 10], [10, 30]])
    t = chi_square_test(df, ["time_period"], "genre", "rating_bin").first()
    assert (t["chi_square_statistic"], t["pearson_chi_square"], t["degrees_of_freedom"]) == (20.0, 20.0, 1)
    assert t["is_significant"] is True and t["error"] is None
    res = sorted(r["standardized_residual"] for r in
                 expected_residuals(df, ["time_period"], "genre", "rating_bin").collect())
    assert res == [-2.236, -2.236, 2.236, 2.236]


def test_empty_cells_are_skipped(spark):
    t = chi_square_test(cells(spark, "p", [[2, 0], [0, 2]]), ["time_period"], "genre", "rating_bin").first()
    assert t["chi_square_statistic"] == 2.0 and t["pearson_chi_square"] == 4.0
    assert t["is_significant"] is False


def test_partial_table(spark):
    df = cells(spark, "p", [[10, 5], [5, 0]])
    t = chi_square_test(df, ["time_period"], "genre", "rating_bin").first()
    assert t["chi_square_statistic"] == 0.9722 and t["pearson_chi_square"] == 2.2222
    res = sorted(r["standardized_residual"] for r in
                 expected_residuals(df, ["time_period"], "genre", "rating_bin").collect())
    assert res == [-0.373, 0.645, 0.645]
    full = expected_matrix(df, ["time_period"], "genre", "rating_bin").collect()
    assert len(full) == 4
    assert sum(r["expected"] for r in full) == pytest.approx(20.0, abs=0.02)


def test_single_row_is_an_error(spark):
    t = chi_square_test(cells(spark, "p", [[3, 4]]), ["time_period"], "genre", "rating_bin").first()
    assert t["degrees_of_freedom"] == 0
    assert t["chi_square_statistic"] is None and t["is_significant"] is None
    assert t["error"] == ("Insufficient data: need at least 2 genres and 2 rating bins "
                          "(found 1 genres, 2 rating bins)")


def test_periods_are_independent(spark):
    df = cells(spark, "a", [[30, 10], [10, 30]]).unionByName(cells(spark, "b", [[2, 0], [0, 2]]))
    out = {r["time_period"]: r["chi_square_statistic"]
           for r in chi_square_test(df, ["time_period"], "genre", "rating_bin").collect()}
    assert out == {"a": 20.0, "b": 2.0}
    top = top_contributions(df, ["time_period"], "genre", "rating_bin").filter("time_period = 'a'")
    assert [r["position"] for r in top.orderBy("position").collect()] == [1, 2, 3, 4]
