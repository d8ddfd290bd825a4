"""Generic key operators: surrogate keys and key-set joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_keys(values: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Number the distinct values of ``value_col`` 1, 2, 3... in ascending code-point order.

    Distributed: values are range-partitioned and sorted, each partition numbers its
    own rows, and partition offsets come from the per-partition counts (one row per
    partition, so that side is bounded by the partition count and broadcast).
    """
    distinct = values.select(value_col).filter(F.col(value_col).isNotNull()).distinct()
    ranged = (
        distinct.repartitionByRange(F.col(value_col))
        .sortWithinPartitions(value_col)
        .withColumn("_part", F.spark_partition_id())
    )
    # Materialised once in the checkpoint folder: the partition ids must be the same
    # for the counts and for the rows they offset.
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(value_col))
    ).checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int").alias(key_col),
        F.col(value_col),
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal ``df`` out by key over all shuffle partitions, to keep tasks that join it by this key small.

    Adaptive execution would otherwise merge the partitions of such joins into a few large tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def semi_join(df: DataFrame, keys: DataFrame, on: str | list[str] | Column) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (never collects the key set)."""
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str | list[str] | Column) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys``."""
    return df.join(keys, on, "left_anti")
