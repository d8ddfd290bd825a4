"""Every query with reference SQL gives the same rows on Spark as the SQL on DuckDB."""

from __future__ import annotations

import pytest

from reelstar import jobs
from reelstar.plans import reference_sql as sql
from tests.compare import assert_same_rows

# Floats that are rounded to the last shown place may differ there by one unit.
ROUNDED_STATS = {"genre_rating_association", "genre_rating_association_by_era",
                 "expected_matrix", "top_contributions", "contingency_crosstab"}

CASES = sorted(n for n in sql.ALL if hasattr(jobs, n))


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    tol = 0.0011 if name in ROUNDED_STATS else 0.0
    assert_same_rows(df, sql.ALL[name], sf001, close=tol)
