"""Training features for rating models, without looking ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.columns import mean_of_sums, text_eq
from reelstar.plans.reference_sql import ci, over_warehouse


def _track_record(rated: DataFrame, makers: DataFrame, name: str) -> DataFrame:
    """Per title: how many earlier titles its makers have, and their mean rating.

    ``makers`` is (tconst, maker). A maker's titles are added up per year first, so that a very
    busy one has a row per year, not a row per pair of titles.
    """
    own = makers.join(rated, "tconst")
    yearly = own.groupBy("maker", "startYear").agg(F.count(F.lit(1)).alias("n"), F.sum("averageRating").alias("total"))
    earlier = Window.partitionBy("maker").orderBy("startYear").rowsBetween(Window.unboundedPreceding, -1)
    past = yearly.select("maker", "startYear", F.sum("n").over(earlier).alias("n"), F.sum("total").over(earlier).alias("total"))
    return own.join(past.filter("n is not null"), ["maker", "startYear"]).groupBy("tconst").agg(
        F.sum("n").alias(f"{name}_titles"), mean_of_sums("total", "n").alias(f"{name}_rating"))


def release_features(wh) -> DataFrame:
    """Each rated title with what was known of its directors, cast and genres before its year."""
    rated = wh.fact_title_performance.filter("averageRating is not null").select("tconst", "startYear", "averageRating")
    credits = wh.bridge_title_person.select("tconst", F.col("nconst").alias("maker"), "category")
    directors = credits.filter(text_eq("category", "director"))
    cast = credits.filter(text_eq("category", "actor") | text_eq("category", "actress"))
    out = rated
    for name, makers in (("director", directors), ("cast", cast),
                         ("genre", wh.title_genres.select("tconst", F.col("genreName").alias("maker")))):
        known = _track_record(rated, makers.select("tconst", "maker").distinct(), name)
        out = out.join(known, "tconst", "left").withColumn(f"{name}_titles", F.coalesce(f"{name}_titles", F.lit(0)))
    return out


_PAIRS = """SELECT a.tconst, count(*) AS n, round(avg(q.averageRating), 5) AS r FROM {0} a JOIN rated p USING (tconst)
  JOIN {0} b USING (maker) JOIN rated q ON q.tconst = b.tconst AND q.startYear < p.startYear GROUP BY 1"""

RELEASE_FEATURES_SQL = over_warehouse(f"""
SELECT tconst, startYear, averageRating, coalesce(d.n, 0) AS director_titles, d.r AS director_rating,
  coalesce(c.n, 0) AS cast_titles, c.r AS cast_rating, coalesce(g.n, 0) AS genre_titles, g.r AS genre_rating
FROM (SELECT * FROM fact_title_performance WHERE averageRating IS NOT NULL)
LEFT JOIN ({_PAIRS.format("directors")}) d USING (tconst) LEFT JOIN ({_PAIRS.format("performers")}) c USING (tconst)
LEFT JOIN ({_PAIRS.format("genres")}) g USING (tconst)""", {
    "rated": "SELECT tconst, startYear, averageRating FROM fact_title_performance WHERE averageRating IS NOT NULL",
    "directors": f"SELECT DISTINCT tconst, nconst AS maker FROM bridge_title_person WHERE {ci('category')} = 'director'",
    "performers": f"SELECT DISTINCT tconst, nconst AS maker FROM bridge_title_person WHERE {ci('category')} IN ('actor', 'actress')",
    "genres": "SELECT tconst, genreName AS maker FROM bridge_title_genre JOIN dim_genre USING (genreKey)"})
