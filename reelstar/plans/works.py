"""Works that stand in the catalogue more than once, under different keys and spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.operators.graph import connected_components
from reelstar.plans.warehouse import build_crew_credits, parse_titles

CHARS_PER_EDIT = 10
GRAM = 5


def _comparable_titles(title_basics: DataFrame) -> DataFrame:
    """Titles that can match others, with their name in lower case and single blanks between words."""
    name = F.trim(F.regexp_replace(F.lower("primaryTitle"), r"[^\p{L}\p{Nd}]+", " "))
    return parse_titles(title_basics).select("tconst", "titleType", "startYear", name.alias("name")).filter(
        "tconst is not null and titleType != 'tvEpisode' and startYear is not null and name != ''")


def matching_titles(title_basics: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Pairs ``tconst, other`` of titles that are the same work.

    They have a type and a director in common, start at most a year apart, and their names differ
    by at most one edit in ten characters of the longer one. Its name is cut into one part more than
    edits are allowed, so one part stands unchanged in the shorter name. Pairs are therefore looked
    for only among titles of a director that share the beginning of a part, and no match is lost;
    names that allow no edit are looked up whole.
    """
    titles = _comparable_titles(title_basics)
    directors = build_crew_credits(title_crew, titles).filter("category = 'director'").select("tconst", "nconst")
    length = F.length("name")
    rows = titles.withColumn("length", length).withColumn("edits", F.floor(length / CHARS_PER_EDIT).cast("int")).join(
        directors, "tconst")
    whole = F.array(F.concat(F.lit("="), "name"))
    parts = F.transform(F.sequence(F.lit(0), F.col("edits")), lambda i: F.substring(
        F.col("name"), F.floor(i * F.col("length") / (F.col("edits") + 1)).cast("int") + 1, F.lit(GRAM)))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.col("length") - GRAM + 1, F.lit(1))), lambda i: F.substring(
        F.col("name"), i, F.lit(GRAM)))
    years = F.explode(F.array(*(F.col("startYear") + d for d in (-1, 0, 1))))
    # A name has few parts and many beginnings of five letters, so the parts are what is repeated for each year.
    longer = rows.withColumn("key", F.explode(F.when(F.col("edits") == 0, whole).otherwise(F.array_distinct(parts)))).withColumn(
        "startYear", years)
    shorter = rows.withColumn("key", F.explode(F.array_distinct(F.concat(whole, grams)))).select(
        "titleType", "nconst", "startYear", "key", *(F.col(c).alias(f"other_{c}") for c in ("tconst", "name", "length")))
    pairs = longer.join(shorter, ["titleType", "nconst", "startYear", "key"])
    near = (F.col("tconst") != F.col("other_tconst")) & F.col("other_length").between(
        F.col("length") - F.col("edits"), F.col("length"))
    alike = F.levenshtein("name", "other_name") <= F.col("edits")
    return pairs.filter(near).filter(alike).select("tconst", F.col("other_tconst").alias("other")).distinct()


def duplicate_titles(title_basics: DataFrame, title_crew: DataFrame) -> DataFrame:
    """``tconst, master_tconst, copies`` of every title that matches another.

    Matches chain into works; a work's master is its smallest key, ``copies`` counts its titles.
    """
    pairs = matching_titles(title_basics, title_crew).checkpoint()
    ends = pairs.select("tconst", F.col("other").alias("hub")).unionByName(
        pairs.select(F.col("other").alias("tconst"), F.col("other").alias("hub")))
    works = connected_components(ends, "tconst", "hub").withColumnRenamed("component", "master_tconst")
    sizes = works.groupBy("master_tconst").agg(F.count(F.lit(1)).alias("copies"))
    return works.join(sizes, "master_tconst").select("tconst", "master_tconst", "copies")
