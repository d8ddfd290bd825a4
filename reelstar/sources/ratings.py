"""Parsing the ratings feed from raw lines.

The feed is a header line followed by ``tconst<TAB>averageRating<TAB>numVotes``
lines. Lines with more fields than the header are quarantined; shorter lines are
kept with their absent fields missing. Later lines correct earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import present, to_int, to_rating
from reelstar.schemas import RATING_FIELDS

FIELD_LIMIT = len(RATING_FIELDS)


def _split(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("line_no") != 1)
        .withColumn("_fields", F.split(F.col("line"), "\t", -1))
        .withColumn("field_count", F.size("_fields").cast("int"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with more than three tab-separated fields."""
    return (
        _split(lines)
        .filter(F.col("field_count") > FIELD_LIMIT)
        .select("file_name", "line_no", "line", "field_count")
    )


def raw_rating_fields(lines: DataFrame) -> DataFrame:
    """Kept lines split into their three text fields, before typing (absent = null)."""
    split = _split(lines).filter(F.col("field_count") <= FIELD_LIMIT)
    return split.select(
        "file_name",
        "line_no",
        *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(RATING_FIELDS)],
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed rating rows: one per kept line whose tconst is present."""
    raw = raw_rating_fields(lines)
    return raw.select(
        "file_name",
        "line_no",
        present("tconst").alias("tconst"),
        to_rating("averageRating").alias("averageRating"),
        to_int("numVotes").alias("numVotes"),
    ).filter(F.col("tconst").isNotNull())


def latest_ratings(parsed: DataFrame) -> DataFrame:
    """One row per tconst: the line with the greatest (file_name, line_no).

    Runs as a hash aggregate with a partial (map-side) step, so a title rated many
    times never gathers its lines in one place.
    """
    latest = F.max_by(
        F.struct("averageRating", "numVotes", "file_name", "line_no"),
        F.struct("file_name", "line_no"),
    )
    return parsed.groupBy("tconst").agg(latest.alias("_r")).select("tconst", "_r.*")

