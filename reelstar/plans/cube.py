"""Engagement totals for every genre, title type and calendar level, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import mean_of_sums
from reelstar.plans.reference_sql import over_warehouse

PERIODS = {"all": "'All Time'", "era": "era", "decade": "decade", "year": "cast(year AS string)"}


def _cells(rows: DataFrame, by_genre: bool) -> DataFrame:
    """The finest cells: a genre (or all), a title type and a year."""
    genre = F.col("genreName") if by_genre else F.lit(None).cast("string")
    return rows.groupBy(F.lit(by_genre).alias("by_genre"), genre.alias("genreName"), "titleType", "era", "decade", "year").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("numVotes").alias("votes"),
        F.sum("averageRating").alias("ratings"), F.count("averageRating").alias("rated"))


def engagement_cube(wh) -> DataFrame:
    """One row per combination of genre, type and period that has rated titles.

    ``by_genre`` and ``by_type`` tell a subtotal over all genres or types from a missing value. A
    title is read once for all genres and once per genre; every coarser level is added up from the
    finest cells, of which there are few.
    """
    rated = wh.fact_title_performance.filter("timeKey is not null").drop("startYear").join(
        F.broadcast(wh.dim_time), "timeKey").join(wh.dim_title.select("tconst", "titleType"), "tconst")
    cells = _cells(rated, False).unionByName(_cells(rated.join(wh.title_genres, "tconst"), True))
    levels = F.array(*(F.struct(
        F.lit(by_type).alias("by_type"), (F.col("titleType") if by_type else F.lit(None).cast("string")).alias("type"),
        F.lit(level).alias("time_level"), F.expr(period).alias("time_period"))
        for by_type in (False, True) for level, period in PERIODS.items()))
    rows = cells.withColumn("level", F.explode(levels))
    return rows.groupBy("by_genre", "genreName", "level.by_type", F.col("level.type").alias("titleType"),
                        "level.time_level", "level.time_period").agg(
        F.sum("titles").alias("title_count"), F.coalesce(F.sum("votes"), F.lit(0)).alias("total_votes"),
        F.when(F.sum("rated") > 0, mean_of_sums("ratings", "rated")).alias("avg_rating"))


def _level_sql(by_genre: bool, by_type: bool, level: str) -> str:
    genre, kind = "genreName" if by_genre else "NULL::VARCHAR", "titleType" if by_type else "NULL::VARCHAR"
    genres = "JOIN bridge_title_genre USING (tconst) JOIN dim_genre USING (genreKey)" if by_genre else ""
    return f"""SELECT {by_genre} AS by_genre, {genre} AS genreName, {by_type} AS by_type, {kind} AS titleType,
  '{level}' AS time_level, {PERIODS[level]} AS time_period, count(*) AS title_count,
  coalesce(sum(numVotes), 0)::BIGINT AS total_votes, round(avg(averageRating), 5) AS avg_rating
FROM fact_title_performance JOIN dim_time USING (timeKey) JOIN dim_title USING (tconst) {genres} GROUP BY 1, 2, 3, 4, 5, 6"""


ENGAGEMENT_CUBE_SQL = over_warehouse("\nUNION ALL\n".join(
    _level_sql(g, t, level) for g in (False, True) for t in (False, True) for level in PERIODS))
