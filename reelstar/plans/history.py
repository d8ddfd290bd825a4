"""The history of a table that arrives as full snapshots.

A history has one row per key and unbroken run of snapshots with equal values:
``valid_from`` is the number of the run's first snapshot, ``valid_to`` that of the next
snapshot, in which the key is absent or differs (null while the run goes on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from reelstar.session import run_id
from reelstar.sources.sinks import latest_marker, markers, read_table, version_path, write_marker


def history_schema(snapshot: DataFrame) -> StructType:
    return StructType([*snapshot.schema]).add("valid_from", IntegerType()).add("valid_to", IntegerType())


def apply_snapshot(history: DataFrame, snapshot: DataFrame, key: str, number: int) -> DataFrame:
    """The history after snapshot ``number``; two nulls are equal, case and spaces count."""
    values, now = F.struct(*snapshot.columns), F.lit(number)
    current = history.filter("valid_to is null").select(key, values.alias("old"), "valid_from")
    both = current.join(snapshot.select(key, values.alias("new")), key, "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    before = F.struct(F.col("old").alias("row"), "valid_from", F.when(~same, now).alias("valid_to"))
    after = F.struct(F.col("new").alias("row"), now.alias("valid_from"), F.lit(None).cast("int").alias("valid_to"))
    runs = both.select(F.explode(F.array(
        F.when(F.col("old").isNotNull(), before), F.when(F.col("new").isNotNull() & ~same, after))).alias("run"))
    runs = runs.filter("run is not null").select("run.row.*", "run.valid_from", "run.valid_to")
    return history.filter("valid_to is not null").unionByName(runs)


def record_snapshot(spark: SparkSession, root: str, snapshot: DataFrame, key: str, number: int) -> None:
    """Publish a new version of the history under ``root``; a snapshot that it has changes nothing."""
    tag = f"snapshot:{number}"
    if not markers(spark, root).filter(F.col("tag") == tag).isEmpty():
        return
    schema = history_schema(snapshot)
    last = latest_marker(spark, root)
    history = spark.createDataFrame([], schema) if last is None else read_table(
        spark, version_path(root, last["run"]), schema)
    run = run_id()
    path = version_path(root, run)
    apply_snapshot(history, snapshot, key, number).write.parquet(path)
    write_marker(spark, root, run, {"history": spark.read.parquet(path).count()}, tag)


def open_history(spark: SparkSession, root: str) -> DataFrame:
    last = latest_marker(spark, root)
    if last is None:
        raise FileNotFoundError(f"no published history under {root}")
    return spark.read.parquet(version_path(root, last["run"]))
