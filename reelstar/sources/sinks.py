"""Writing tables and publishing a complete warehouse atomically.

A refresh writes every table of a new version into its own folder
``<root>/versions/<run>/<table>``, audits it, and only then adds a one-record
marker ``<root>/published/run=<run>``. Readers open the newest version that has
a marker, so they see either the previous complete warehouse or the new one.
A stopped run leaves an unmarked folder that no reader opens; the next run
builds a fresh version from the feeds.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MARKER_SCHEMA = StructType([
    StructField("run", StringType()),
    StructField("tag", StringType()),
    StructField("tables", ArrayType(StructType([
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
    ]))),
])

# Write layouts: partition columns and in-file sort keys. Sorting within files
# tightens the min/max statistics that let later filters skip row groups; a
# partitioned table's sort starts with its partition columns, which is the order
# the partitioned writer needs, so the data is sorted once.
LAYOUTS = {
    "bridge_title_person": {"partition_by": ["category"], "sort_by": ["category", "tconst"]},
    "fact_title_performance": {"sort_by": ["timeKey", "tconst"]},
    "dim_title": {"sort_by": ["tconst"]},
    "dim_person": {"sort_by": ["nconst"]},
    "dim_episode": {"sort_by": ["parentTconst"]},
    "bridge_title_genre": {"sort_by": ["genreKey", "tconst"]},
}


def write_table(df: DataFrame, path: str, name: str | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (an empty frame leaves it empty)."""
    layout = LAYOUTS.get(name or "", {})
    sort_by = layout.get("sort_by")
    partition_by = layout.get("partition_by")
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def write_marker(spark: SparkSession, root: str, run: str, counts: dict[str, int],
                 tag: str | None = None) -> None:
    record = {"run": run, "tag": tag,
              "tables": [{"table_name": k, "row_count": int(v)} for k, v in sorted(counts.items())]}
    marker = spark.createDataFrame([(json.dumps(record),)], "value string")
    marker.coalesce(1).write.mode("overwrite").text(f"{root}/published/run={run}")


def markers(spark: SparkSession, root: str) -> DataFrame:
    """Published versions, one row each (empty when nothing is published yet)."""
    try:
        raw = spark.read.text(f"{root}/published")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], MARKER_SCHEMA)
        raise
    return raw.select(F.from_json("value", MARKER_SCHEMA).alias("m")).select("m.*")


def latest_marker(spark: SparkSession, root: str) -> dict | None:
    """The newest published version's marker (one small row), or None."""
    rows = markers(spark, root).orderBy(F.col("run").desc()).limit(1).collect()
    if not rows:
        return None
    r = rows[0]
    return {"run": r["run"], "tag": r["tag"],
            "tables": [(t["table_name"], t["row_count"]) for t in r["tables"]]}


def version_path(root: str, run: str) -> str:
    return f"{root}/versions/{run}"


def json_records(df: DataFrame) -> DataFrame:
    """Each row as a JSON object text; null values are kept as JSON null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines files, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
