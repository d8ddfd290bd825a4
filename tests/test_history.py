"""A table's history across snapshots, and deliveries that arrive twice."""

from __future__ import annotations

from reelstar.plans.history import open_history, record_snapshot
from reelstar.plans.upsert import open_fact_table, upsert_fact_table
from reelstar.plans.warehouse import build_dim_time


def test_runs_of_equal_values(spark, scratch):
    days = [[("a", 1), ("b", None), ("c", 5)], [("a", 1), ("b", None)], [("a", 2), ("b", None), ("c", 5)]]
    for number, rows in [*enumerate(days, 1), (2, days[1])]:  # the second comes again at the end
        record_snapshot(spark, scratch, spark.createDataFrame(rows, "k string, v int"), "k", number)
    assert sorted(map(tuple, open_history(spark, scratch).collect()), key=str) == [
        ("a", 1, 1, 3), ("a", 2, 3, None), ("b", None, 1, None), ("c", 5, 1, 2), ("c", 5, 3, None)]


def test_replayed_delivery_changes_nothing(spark, scratch):
    titles = spark.createDataFrame([("tt1", "1999")], "tconst string, startYear string")
    for delivery, rating in [("first", "5.0"), ("second", "7.0"), ("first", "5.0")]:
        lines = spark.createDataFrame(
            [("f", 1, "tconst\taverageRating\tnumVotes"), ("f", 2, f"tt1\t{rating}\t10")],
            "file_name string, line_no long, line string")
        upsert_fact_table(spark, scratch, lines, titles, build_dim_time(spark), delivery)
    assert float(open_fact_table(spark, scratch).first()["averageRating"]) == 7.0
