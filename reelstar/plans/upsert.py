"""Merging a new ratings delivery into an existing fact table.

The delivery's lines are parsed, reduced to the latest line per title, turned
into fact rows (known titles with a start year, keyed to the calendar) and merged
by ``tconst``: delivered rows replace existing ones, new titles are inserted and
untouched rows stay. The merge is a union of the untouched rows (an anti-join)
and the delivered rows, so it is idempotent: merging the same delivery again
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans.warehouse import fact_from_ratings
from reelstar.schemas import WAREHOUSE_SCHEMAS
from reelstar.session import run_id
from reelstar.sources.ratings import latest_ratings, parse_rating_lines
from reelstar.sources.sinks import latest_marker, markers, read_table, version_path, write_marker, write_table

FACT_COLUMNS = WAREHOUSE_SCHEMAS["fact_title_performance"].fieldNames()


def delivery_facts(delivery_lines: DataFrame, title_basics: DataFrame, dim_time: DataFrame) -> DataFrame:
    ratings = latest_ratings(parse_rating_lines(delivery_lines))
    return fact_from_ratings(ratings, title_basics, dim_time)


def merge_facts(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered rows replace existing rows with the same tconst; others are kept."""
    kept = existing.join(delivered.select("tconst"), "tconst", "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(delivered.select(*FACT_COLUMNS))


def upsert_fact_table(spark: SparkSession, root: str, delivery_lines: DataFrame,
                      title_basics: DataFrame, dim_time: DataFrame, delivery_id: str) -> str:
    """Merge a delivery into the fact table published under ``root``; returns the version run.

    The table is versioned like the warehouse: the merge is written as a new version
    and published with a marker naming the delivery. A delivery that was ever published
    is not applied again, so a replay cannot put old ratings back.
    """
    schema = WAREHOUSE_SCHEMAS["fact_title_performance"]
    current = latest_marker(spark, root)
    if not markers(spark, root).filter(F.col("tag") == delivery_id).isEmpty():
        return current["run"]
    if current is None:
        existing = spark.createDataFrame([], schema)
    else:
        existing = read_table(spark, version_path(root, current["run"]), schema)
    merged = merge_facts(existing, delivery_facts(delivery_lines, title_basics, dim_time))
    run = run_id()
    path = version_path(root, run)
    write_table(merged, path, "fact_title_performance")
    count = spark.read.parquet(path).count()
    write_marker(spark, root, run, {"fact_title_performance": count}, tag=delivery_id)
    return run


def open_fact_table(spark: SparkSession, root: str) -> DataFrame:
    current = latest_marker(spark, root)
    if current is None:
        raise FileNotFoundError(f"no published fact table under {root}")
    return read_table(spark, version_path(root, current["run"]),
                      WAREHOUSE_SCHEMAS["fact_title_performance"])
