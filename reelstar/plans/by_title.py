"""The warehouse's title tables stored by title, and a profile of each title joined from them.

Most reports join the fact table with titles, genres and credits by ``tconst``, and each such join
shuffles its tables. Stored in equally many buckets of ``tconst``, the tables are shuffled once, when
they are written; every later join or grouping by title reads matching buckets side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans.reference_sql import over_warehouse
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.sinks import write_table

BY_TITLE = ("dim_title", "fact_title_performance", "bridge_title_genre", "bridge_title_person")


def write_by_title(wh, path: str, name: str, buckets: int) -> None:
    """Write the title tables of ``wh`` under ``path`` and list them in the catalogue as ``<name>_<table>``.

    Choose ``buckets`` so that a bucket of the largest table fits a task. Each bucket is one sorted
    file. Genre names are written as well: they are few, and joining them moves no titles.
    """
    for table in BY_TITLE:
        rows = getattr(wh, table).repartition(buckets, "tconst")
        rows.write.bucketBy(buckets, "tconst").sortBy("tconst").saveAsTable(
            f"{name}_{table}", format="parquet", path=f"{path}/{table}")
    write_table(wh.dim_genre, f"{path}/dim_genre", "dim_genre")


def read_by_title(spark: SparkSession, wh, path: str, name: str) -> Warehouse:
    """``wh`` with its title tables as :func:`write_by_title` stored them."""
    stored = {table: spark.table(f"{name}_{table}") for table in BY_TITLE}
    genres = spark.read.schema(wh.dim_genre.schema).parquet(f"{path}/dim_genre")
    return Warehouse(**{**dict(wh.items()), **stored, "dim_genre": genres})


def _listed(values) -> F.Column:
    return F.array_join(F.array_sort(F.collect_set(values)), ",")


def title_profiles(wh) -> DataFrame:
    """One row per rated title: its name, type, year and rating, its genres, directors and number of people.

    ``genres`` and ``directors`` are sorted and joined by commas, and empty where none is known.
    """
    genres = wh.title_genres.groupBy("tconst").agg(_listed("genreName").alias("genres"))
    director = F.when(F.col("category") == "director", F.col("nconst"))
    people = wh.bridge_title_person.groupBy("tconst").agg(
        _listed(director).alias("directors"), F.count_distinct("nconst").alias("people"))
    rated = wh.fact_title_performance.join(wh.dim_title, "tconst").join(genres, "tconst", "left").join(people, "tconst", "left")
    return rated.select(
        "tconst", "primaryTitle", "titleType", "startYear", "averageRating", "numVotes",
        F.coalesce("genres", F.lit("")).alias("genres"), F.coalesce("directors", F.lit("")).alias("directors"),
        F.coalesce("people", F.lit(0)).alias("people"))


TITLE_PROFILES_SQL = over_warehouse("""
SELECT tconst, primaryTitle, titleType, startYear, averageRating, numVotes,
  coalesce(genres, '') AS genres, coalesce(directors, '') AS directors, coalesce(people, 0) AS people
FROM fact_title_performance JOIN dim_title USING (tconst)
LEFT JOIN (SELECT tconst, string_agg(DISTINCT genreName, ',' ORDER BY genreName) AS genres
  FROM bridge_title_genre JOIN dim_genre USING (genreKey) GROUP BY tconst) USING (tconst)
LEFT JOIN (SELECT tconst, count(DISTINCT nconst) AS people,
    string_agg(DISTINCT nconst, ',' ORDER BY nconst) FILTER (category = 'director') AS directors
  FROM bridge_title_person GROUP BY tconst) USING (tconst)""")
