"""Which occurrences of repeated spans of texts are copies of an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def first_places(spans: DataFrame) -> DataFrame:
    """The first occurrence of every digest: ``digest, known``, by a minimum that each task prepares."""
    found = spans.groupBy("digest").agg(F.min(F.struct(*_place())).alias("least"))
    return found.select("digest", F.struct("least.doc_id", "least.text_key", "least.end").alias("known"))


def later_copies(spans: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """All but the first occurrence of every digest: ``doc_id, text_key, start, end, first_id``.

    ``spans`` has ``doc_id, text_key, start, end, digest``. The first occurrence is that of the
    smallest doc_id, then the topmost; a null doc_id ranks last. An occurrence that overlaps the
    first one is no copy of it: cutting it would cut the first one too.

    Spans are shuffled and sorted once; no group has to fit in memory. All occurrences of a digest
    meet in one task, unless ``known`` already tells the first one. It has :func:`first_places` of
    very frequent digests and is small enough to broadcast; their spans are spread evenly.
    """
    first = F.first(F.struct("doc_id", "text_key", "end"))
    if known is None:
        found = spans.withColumn("first", first.over(_so_far("digest")))
    else:
        found = spans.join(F.broadcast(known), "digest", "left").withColumn(
            "spread", F.when(F.col("known").isNotNull(), F.xxhash64("doc_id", "text_key", "start", "end")))
        found = found.withColumn("first", F.coalesce("known", first.over(_so_far("digest", "spread"))))
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return found.filter(~(same_text & (F.col("start") < F.col("first.end")))).select(
        "doc_id", "text_key", "start", "end", F.col("first.doc_id").alias("first_id"))


def _place() -> list[Column]:
    return [F.col("doc_id").isNull().alias("unnamed"), *map(F.col, ("doc_id", "text_key", "start", "end"))]


def _so_far(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_place()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
