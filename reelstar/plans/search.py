"""Title search by relevance (BM25) over a saved index."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators.ranking import top_n_per_group
from reelstar.plans.reference_sql import over_warehouse

BUCKETS = 64
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual BM25 constants


def _plain(text: str | None) -> str:
    """Letters without accents, in lower case."""
    apart = unicodedata.normalize("NFD", text or "")
    return "".join(c for c in apart if unicodedata.category(c)[0] != "M").lower()


def _words(column: str) -> Column:
    """The words of a text, in order: runs of letters and digits."""
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(_plain)

    return F.regexp_extract_all(plain(column), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(titles: DataFrame, path: str) -> None:
    """Save the words of ``titles`` (tconst, primaryTitle) under ``path``.

    ``postings`` has a row per word and title, in folders by a hash of the word and sorted by it,
    so that a search reads only the row groups with its words. ``totals`` is one row.
    """
    texts = titles.select("tconst", _words("primaryTitle").alias("words"), F.size("words").alias("length"))
    texts = texts.filter("length > 0")
    postings = texts.select("tconst", "length", F.explode("words").alias("word")).groupBy("word", "tconst", "length").agg(
        F.count(F.lit(1)).alias("times"))
    postings.withColumn("bucket", _bucket("word")).repartition("bucket", F.pmod(F.xxhash64("tconst"), F.lit(8))).sortWithinPartitions(
        "bucket", "word").write.partitionBy("bucket").parquet(f"{path}/postings")
    texts.agg(F.count(F.lit(1)).alias("titles"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")
    titles.select("tconst", "primaryTitle").sortWithinPartitions("tconst").write.parquet(f"{path}/titles")


def search(spark: SparkSession, path: str, searches: list[str], best: int = 20) -> DataFrame:
    """The ``best`` titles for each search: ``search, rn, tconst, primaryTitle, score``.

    A title counts if it has one of the search's words; rare words weigh more, and repeats and long
    titles less.
    """
    total = spark.read.parquet(f"{path}/totals").first()
    if not total["titles"]:
        return spark.createDataFrame([], "search string, rn int, tconst string, primaryTitle string, score double")
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(_words("search"))).alias("word")).withColumn("bucket", _bucket("word"))
    asked = asked.persist()
    buckets = [r[0] for r in asked.select("bucket").distinct().collect()]  # at most BUCKETS
    postings = spark.read.parquet(f"{path}/postings").filter(F.col("bucket").isin(buckets))
    found = postings.join(F.broadcast(asked.drop("bucket")), "word")
    holders = found.groupBy("search", "word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total["titles"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    long = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(total["mean_length"])
    weight = rarity * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * long)
    scores = found.join(F.broadcast(holders), ["search", "word"]).groupBy("search", "tconst").agg(
        F.round(F.sum(weight), 6).alias("score"))
    ranked = top_n_per_group(scores, ["search"], [F.desc("score"), F.asc("tconst")], best)
    return spark.read.parquet(f"{path}/titles").join(F.broadcast(ranked), "tconst").select(
        "search", "rn", "tconst", "primaryTitle", "score")


def title_search_sql(searches: list[str]) -> str:
    asked = ", ".join("('{}')".format(s.replace("'", "''")) for s in searches)
    words = "regexp_extract_all(lower(strip_accents({})), '[\\p{{L}}\\p{{Nd}}]+')"
    return over_warehouse(f"""
SELECT search, rn::INTEGER AS rn, tconst, primaryTitle, score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, tconst) AS rn FROM (
    SELECT search, tconst, primaryTitle, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2
      / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))), 6) AS score
    FROM asked JOIN held USING (word) JOIN holders USING (word), totals GROUP BY ALL))
WHERE rn <= 20""", {
        "texts": f"SELECT tconst, primaryTitle, {words.format('primaryTitle')} AS words FROM dim_title WHERE len({words.format('primaryTitle')}) > 0",
        "totals": "SELECT count(*) AS total, avg(len(words)) AS mean FROM texts",
        "held": "SELECT tconst, primaryTitle, words, word, count(*) AS f FROM (SELECT *, unnest(words) AS word FROM texts) GROUP BY ALL",
        "holders": "SELECT word, count(*) AS n FROM held GROUP BY 1",
        "asked": f"SELECT DISTINCT search, unnest({words.format('search')}) AS word FROM (VALUES {asked}) t(search)"})
