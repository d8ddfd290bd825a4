"""Rankings and comparisons over the warehouse that are not parameterised reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import list_tokens, mean_rating, present, text_eq
from reelstar.operators.keys import spread
from reelstar.operators.ranking import top_n_per_group
from reelstar.session import checkpoint_folder

PRIOR_VOTES = 100


def top_rated_titles(wh, per_type: int = 250) -> DataFrame:
    """The best titles of each type by a mean of their rating and the overall mean.

    The overall mean weighs as much as ``PRIOR_VOTES`` votes, so a title with few
    votes stays near it.
    """
    rated = wh.fact_title_performance.filter("averageRating is not null and numVotes >= 0").select(
        "tconst", "averageRating", "numVotes")
    overall = rated.agg(F.avg(F.col("averageRating").cast("double"))).first()[0]
    votes = F.col("numVotes")
    weighted = (votes * F.col("averageRating").cast("double") + F.lit(PRIOR_VOTES) * F.lit(overall)) / (votes + PRIOR_VOTES)
    rows = rated.join(wh.dim_title.select("tconst", "primaryTitle", "titleType"), "tconst").withColumn(
        "weighted_rating", F.round(weighted, 4))
    order = [F.col("weighted_rating").desc(), votes.desc(), F.col("tconst").asc()]
    return top_n_per_group(rows, ["titleType"], order, per_type).select(
        "tconst", "primaryTitle", "titleType", "averageRating", "numVotes", "weighted_rating", "rn")


def series_rating_trend(wh) -> DataFrame:
    """Slope of the mean season rating over the season number, for series of two rated seasons or more."""
    titles = wh.dim_title
    own = titles.filter(F.col("titleType") == "tvEpisode").select(F.col("tconst").alias("episodeTconst"))
    fact = wh.fact_title_performance.filter("averageRating is not null").select(
        F.col("tconst").alias("episodeTconst"), "averageRating")
    seasons = (
        wh.dim_episode.filter("parentTconst is not null and seasonNumber is not null")
        .join(own, "episodeTconst").join(fact, "episodeTconst")
        .groupBy("parentTconst", "seasonNumber").agg(mean_rating("averageRating").alias("rating"))
    )
    season = F.col("seasonNumber")
    series = seasons.groupBy("parentTconst").agg(
        F.count(F.lit(1)).alias("season_count"),
        F.min_by("seasonNumber", F.struct(-F.col("rating"), season)).alias("best_season"),
        F.min_by("seasonNumber", F.struct(F.col("rating"), season)).alias("worst_season"),
        F.round(F.regr_slope("rating", season), 6).alias("rating_slope"),
    ).filter("season_count >= 2")
    names = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    return series.join(names, "parentTconst").select(
        F.col("parentTconst").alias("series_id"), "series_title", "season_count", "best_season", "worst_season",
        "rating_slope")


def director_performer_partnerships(wh, min_titles: int = 2) -> DataFrame:
    """Directors and performers who share rated titles, and how the director's other titles rate."""
    rated = spread(wh.fact_title_performance.filter("averageRating is not null").select("tconst", "averageRating"), "tconst")
    checkpoint_folder(rated.sparkSession)
    directs = text_eq("category", "director")
    performs = text_eq("category", "actor") | text_eq("category", "actress")
    people = lambda role: F.collect_set(F.when(role, F.col("nconst")))
    casts = wh.bridge_title_person.filter(directs | performs).groupBy("tconst").agg(
        people(directs).alias("directors"), people(performs).alias("performers"))
    # Next to its performers each title has an empty one, whose row adds up all titles of the director.
    nobody = F.array(F.lit(None).cast("string"))
    together = casts.join(rated, "tconst").select("averageRating", "performers", F.explode("directors").alias("director_id")).select(
        "averageRating", "director_id", F.explode(F.concat("performers", nobody)).alias("performer_id"))
    sums = together.filter(~F.col("director_id").eqNullSafe(F.col("performer_id"))).groupBy("director_id", "performer_id").agg(
        F.count(F.lit(1)).alias("joint_titles"), F.sum("averageRating").alias("joint_ratings"),
        mean_rating("averageRating").alias("avg_rating")).filter(
        F.col("performer_id").isNull() | (F.col("joint_titles") >= min_titles)).checkpoint()
    joint = sums.filter("performer_id is not null")
    totals = sums.filter("performer_id is null").select(
        "director_id", F.col("joint_titles").alias("titles"), F.col("joint_ratings").alias("ratings"))
    others = F.col("titles") - F.col("joint_titles")
    other_mean = F.when(others > 0, (F.col("ratings") - F.col("joint_ratings")) / others)
    pairs = joint.join(totals, "director_id").withColumn("other_avg_rating", F.round(other_mean, 5).cast("double"))
    for role in ("director", "performer"):
        pairs = wh.with_names(pairs.withColumnRenamed(f"{role}_id", "nconst")).withColumnsRenamed(
            {"nconst": f"{role}_id", "primaryName": f"{role}_name"})
    return pairs.select("director_id", "director_name", "performer_id", "performer_name", "joint_titles",
                        "avg_rating", "other_avg_rating")


def known_for_tokens(name_basics: DataFrame) -> DataFrame:
    """(nconst, tconst) for every title that the name feed lists for a person."""
    return name_basics.select(
        present("nconst").alias("nconst"), F.explode(list_tokens("knownForTitles")).alias("tconst")
    ).filter("nconst is not null").distinct()
