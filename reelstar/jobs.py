"""Named jobs: each takes a Spark session and the folder of the raw feeds.

Every job reads the six feeds (Parquet tables, see
:func:`reelstar.sources.feeds.read_feed_tables`), builds what it needs of the
warehouse lazily, and returns a DataFrame. Jobs that publish tables write under
the session's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.columns import (
    episode_label,
    fixed_decimals,
    na_text,
    name_or_key,
    rating_bin,
    season_label,
)
from reelstar.operators import graph, pivots, sketches
from reelstar.operators.filters import Condition, ReportFilters
from reelstar.operators.keys import spread
from reelstar.operators.ranking import period_ordinal, with_position
from reelstar.plans import (
    by_title, charts, cube, features, influence, model, patterns, quality, refresh, reports, search, similar,
)
from reelstar.plans.warehouse import (
    Warehouse,
    WarehouseBuild,
    build_inferred_members,
    build_warehouse,
    named_people,
    referenced_keys,
)
from reelstar.session import scratch_path
from reelstar.sources.feeds import feed_schema, read_feed_tables
from reelstar.sources.ratings import parse_rating_lines, rejected_lines
from reelstar.sources.sinks import read_table, write_json_lines, write_table
from reelstar.streaming.ratings import (
    genre_totals_result,
    latest_ratings_result,
    run_rating_stream,
    wait_all,
)

LOG = logging.getLogger(__name__)

def warehouse(spark: SparkSession, feeds_dir: str) -> WarehouseBuild:
    """The eight tables built lazily over the feeds as they now stand in ``feeds_dir``."""
    return build_warehouse(spark, read_feed_tables(spark, feeds_dir))


def _written(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write a table under the checkpoint folder in its warehouse layout and read it back."""
    path = scratch_path(spark, name)
    write_table(table, path, name)
    return read_table(spark, path, table.schema)


# ------------------------------------------------------------ warehouse tables


def dim_title(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Titles with present keys: missing names become '', long names are cut, numbers typed."""
    return _written(spark, "dim_title", warehouse(spark, feeds_dir).dim_title)


def dim_genre(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct genre names from the title lists, keyed 1, 2, 3... in code-point order (case kept)."""
    return _written(spark, "dim_genre", warehouse(spark, feeds_dir).dim_genre)


def dim_person(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Named people plus a placeholder row for every credited key the name feed lacks."""
    return _written(spark, "dim_person", warehouse(spark, feeds_dir).dim_person)


def dim_episode(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Episodes that are known titles, with unknown series blanked and numbers typed."""
    episodes = _written(spark, "dim_episode", warehouse(spark, feeds_dir).dim_episode)
    LOG.info("episodes without a known series: %d", episodes.filter(F.col("parentTconst").isNull()).count())
    return episodes


def bridge_title_genre(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per title and distinct listed genre, by genre key."""
    return _written(spark, "bridge_title_genre", warehouse(spark, feeds_dir).bridge_title_genre)


def bridge_title_person(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct credits of known titles from crew lists and principal credits."""
    return _written(spark, "bridge_title_person", warehouse(spark, feeds_dir).bridge_title_person)


def crew_credits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Director and writer credits of known titles, from the crew lists."""
    return warehouse(spark, feeds_dir).crew_credits


def principal_credits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Principal credits of known titles; a missing category reads 'unknown'."""
    return warehouse(spark, feeds_dir).principal_credits


def fact_title_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The latest rating of each title that has a start year, keyed to the calendar."""
    return _written(spark, "fact_title_performance", warehouse(spark, feeds_dir).fact_title_performance)


def inferred_members(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Credited person keys missing from the name feed, with their placeholder names."""
    f = read_feed_tables(spark, feeds_dir)
    return build_inferred_members(f.name_basics, f.title_crew, f.title_principals)


def referenced_people(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every credited person key, flagged by whether the name feed knows it."""
    f = read_feed_tables(spark, feeds_dir)
    known = named_people(f.name_basics).select("nconst", F.lit(True).alias("in_names"))
    return referenced_keys(f.title_crew, f.title_principals).join(known, "nconst", "left").select(
        "nconst", F.coalesce("in_names", F.lit(False)).alias("in_names")
    )


def orphan_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How many kept episodes have no known series."""
    ep = warehouse(spark, feeds_dir).dim_episode
    return ep.agg(F.count_if(F.col("parentTconst").isNull()).cast("bigint").alias("orphan_episodes"))


def rating_feed_parse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ratings lines parsed into typed rows (headers and over-long lines excluded)."""
    return parse_rating_lines(read_feed_tables(spark, feeds_dir).rating_lines)


def rejected_rating_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Ratings lines with more fields than the header, kept aside with their field count."""
    rejected = _written(spark, "rejected_rating_lines", rejected_lines(read_feed_tables(spark, feeds_dir).rating_lines))
    LOG.info("rejected ratings lines: %d", rejected.count())
    return rejected


# -------------------------------------------------------------- wide joins


def title_facts_wide(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each rated title in the calendar with its title attributes and period labels."""
    rows = reports.title_rows(warehouse(spark, feeds_dir), time_join=True, genre_join=False)
    return rows.select("tconst", "primaryTitle", "titleType", "runtimeMinutes", "startYear",
                       "decade", "era", "averageRating", "numVotes")


def episode_facts_wide(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each rated episode of a known series with its own and its series' titles."""
    wh = warehouse(spark, feeds_dir)
    titles = wh.dim_title.select("tconst", "primaryTitle")
    fact = wh.fact_title_performance.select(
        F.col("tconst").alias("episodeTconst"), "startYear", "averageRating", "numVotes"
    )
    rows = (
        wh.dim_episode.filter(F.col("parentTconst").isNotNull())
        .join(fact, "episodeTconst")
        .join(titles.select(F.col("tconst").alias("episodeTconst"),
                            F.col("primaryTitle").alias("episode_title")), "episodeTconst")
        .join(titles.select(F.col("tconst").alias("parentTconst"),
                            F.col("primaryTitle").alias("series_title")), "parentTconst")
    )
    return rows.select("episodeTconst", "episode_title", "parentTconst", "series_title",
                       "seasonNumber", "episodeNumber", "startYear", "averageRating", "numVotes")


def rating_bins(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each rated title with its rating bin (a missing rating falls into the top bin)."""
    fact = warehouse(spark, feeds_dir).fact_title_performance
    return fact.select("tconst", "averageRating", rating_bin("averageRating").alias("rating_bin"))


# ------------------------------------------------- genre x rating association


def genre_rating_association(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre by rating-bin counts over all time with expected counts and residuals."""
    return reports.genre_rating_association(warehouse(spark, feeds_dir))


def genre_rating_association_by_era(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre by rating-bin counts per era with expected counts and residuals."""
    return reports.genre_rating_association(warehouse(spark, feeds_dir), time_granularity="era")


def genre_rating_chi_square(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A chi-square test of genre against rating bin for each decade."""
    return reports.genre_rating_chi_square(warehouse(spark, feeds_dir), time_granularity="decade")


def contingency_margins(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre, rating-bin and grand totals of the association table per era."""
    return reports.genre_rating_margins(warehouse(spark, feeds_dir), time_granularity="era")


def expected_matrix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Expected counts for every genre and bin seen in an era, empty cells included."""
    from reelstar.operators.stats import expected_matrix as matrix
    cells = reports.association_cells(warehouse(spark, feeds_dir), time_granularity="era")
    return matrix(cells, ["time_period"], "genre", "rating_bin").select(
        "time_period", "genre", "rating_bin", "observed", "expected"
    )


def top_contributions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten cells contributing most to each decade's chi-square statistic."""
    return reports.genre_rating_contributions(warehouse(spark, feeds_dir), time_granularity="decade")


# ------------------------------------------------------------ runtime trends


def runtime_trends_by_decade(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean runtime, distinct titles and mean rating per decade and title type."""
    return reports.runtime_trends(warehouse(spark, feeds_dir), "decade")


def runtime_trends_genre_filter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runtime trends per year and type over Drama and Comedy titles (a title in both weighs twice)."""
    return reports.runtime_trends(warehouse(spark, feeds_dir), "year",
                                  ReportFilters(genres=("Drama", "Comedy")))


def runtime_trends_where(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runtime trends per decade of well-rated series that have ended."""
    where = (Condition("titleType", "IN", ["tvSeries", "tvMiniSeries"]), Condition("endYear", "<=", 2020),
             Condition("averageRating", ">=", 5))
    return reports.runtime_trends(warehouse(spark, feeds_dir), "decade", ReportFilters(where=where))


def runtime_trends_display(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runtime trends per era as a table to read: eras in calendar order, numbers as text."""
    trends = reports.runtime_trends(warehouse(spark, feeds_dir), "era")
    shown = with_position(trends.withColumn("type", na_text("titleType")),
                          [period_ordinal("time_period").asc(), F.col("type").asc()])
    return shown.select(
        "position", na_text("time_period").alias("time_period"), F.col("type").alias("titleType"),
        na_text(fixed_decimals("avg_runtime", 1)).alias("runtime_text"),
        na_text(F.format_number("title_count", 0)).alias("titles_text"),
        na_text(fixed_decimals("avg_rating", 2)).alias("rating_text"))


def runtime_trends_ordered(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runtime trends per era and type with their position in report order."""
    trends = reports.runtime_trends(warehouse(spark, feeds_dir), "era")
    return with_position(trends, reports.runtime_order())


# --------------------------------------------------------- genre engagement


def genre_engagement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 30 genres with the most votes, with title counts and mean votes and rating."""
    return reports.genre_engagement(warehouse(spark, feeds_dir))


def genre_engagement_by_decade(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten genres with the most votes in each decade."""
    out = reports.genre_engagement(warehouse(spark, feeds_dir), time_granularity="decade")
    return out.select("genreName", "time_period", "total_votes", "title_count",
                      "avg_votes_per_title", "avg_rating", F.col("rn").cast("int").alias("rn"))


def genre_engagement_filtered(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre engagement over well-rated, well-voted feature-length movies."""
    filters = ReportFilters(title_types=("movie", "tvMovie"), min_rating=7.0, vote_min=100,
                            vote_max=100000, runtime_min=60, runtime_max=180)
    return reports.genre_engagement(warehouse(spark, feeds_dir), filters)


def genre_engagement_where(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre engagement under a list of where conditions of every kind."""
    filters = ReportFilters(where=(
        Condition("dtl.titleType", "!=", "tvEpisode"),
        Condition("dtl.primaryTitle", "LIKE", "%river%"),
        Condition("fp.startYear", "BETWEEN", [1990, 2009]),
        Condition("dtl.runtimeMinutes", "IS NOT NULL"),
        Condition("dg.genreName", "NOT IN", ["Adult", "Short"]),
    ))
    return reports.genre_engagement(warehouse(spark, feeds_dir), filters)


def genre_engagement_by_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre engagement grouped by genre and title type."""
    return reports.genre_engagement(warehouse(spark, feeds_dir),
                                    group_by=["dg.genreName", "dtl.titleType"])


def genre_votes_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre votes and titles at year, decade and era level, unranked."""
    return reports.genre_votes_rollup(warehouse(spark, feeds_dir))


# ------------------------------------------------------- person performance


def _person(spark, feeds_dir, category, **kw) -> DataFrame:
    return reports.person_performance(warehouse(spark, feeds_dir), category, **kw)


def person_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 50 best-rated directors."""
    return _person(spark, feeds_dir, "director")


def person_performance_by_genre(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten best-rated writers in each genre."""
    out = _person(spark, feeds_dir, "writer", group_by_genre=True)
    return out.withColumn("rn", F.col("rn").cast("int"))


def person_performance_by_era(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten best-rated actresses per era among those with three or more titles there."""
    out = _person(spark, feeds_dir, "actress", group_by_time=True, time_granularity="era",
                  min_titles=3)
    return out.withColumn("rn", F.col("rn").cast("int"))


def person_performance_one_year_bound(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Best-rated directors when only a start year is given (no years filtered, calendar joined)."""
    return _person(spark, feeds_dir, "director", filters=ReportFilters(start_year=2000))


def person_performance_titles_once(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Best-rated directors of Drama or Comedy titles, each title counted once."""
    return _person(spark, feeds_dir, "director", filters=ReportFilters(genres=("Drama", "Comedy")),
                   count_titles_once=True)


def actor_performance_genre_filter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Best-rated actors over Drama and Comedy titles (a title in both weighs twice)."""
    return _person(spark, feeds_dir, "ACTOR", filters=ReportFilters(genres=("Drama", "Comedy")))


# ----------------------------------------------------------- TV engagement


def _tv(spark, feeds_dir, level, **kw) -> DataFrame:
    return reports.tv_engagement(warehouse(spark, feeds_dir), level, **kw)


def tv_series_engagement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten series with the most episode votes."""
    return _tv(spark, feeds_dir, "series")


def tv_series_engagement_by_genre(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten series with the most episode votes in each of the series' genres."""
    out = _tv(spark, feeds_dir, "series", group_by_genre=True)
    return out.withColumn("rn", F.col("rn").cast("int"))


def tv_series_genre_filter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten top series among Comedy or Music series (a series in both counts twice)."""
    return _tv(spark, feeds_dir, "series", filters=ReportFilters(genres=("Comedy", "Music")))


def tv_series_name_search(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten top series whose title contains 'lantern', ignoring case and accents."""
    return _tv(spark, feeds_dir, "series", series_name="lantern")


def tv_series_completion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten top ended series."""
    return _tv(spark, feeds_dir, "series", completion_status="ended")


def tv_season_engagement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten seasons with the most episode votes; a missing season number is its own season."""
    return _tv(spark, feeds_dir, "season")


def tv_season_filter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten first seasons with the most episode votes."""
    return _tv(spark, feeds_dir, "season", season_number=1)


def tv_episode_engagement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten episodes with the most votes."""
    return _tv(spark, feeds_dir, "episode")


def tv_episode_by_decade(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten episodes with the most votes in each decade."""
    out = _tv(spark, feeds_dir, "episode", group_by_time=True, time_granularity="decade")
    return out.select("episodeTconst", "episode_title", "series_title", "seasonNumber",
                      "episodeNumber", "time_period", "total_votes", "avg_rating",
                      F.col("rn").cast("int").alias("rn"))


def tv_series_season_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Votes and episodes of every series and each of its seasons, unranked."""
    return reports.tv_series_season_totals(warehouse(spark, feeds_dir))


# ------------------------------------------------------------- data quality


def null_token_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per feed column, how many values the load reads as missing."""
    return quality.null_token_profile(read_feed_tables(spark, feeds_dir))


def bad_value_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per numeric feed field, how many present values are not numbers."""
    return quality.bad_value_counts(read_feed_tables(spark, feeds_dir))


def _written_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The eight tables, built and written once, for jobs that read them many times."""
    return refresh.write_version(spark, warehouse(spark, feeds_dir), scratch_path(spark, "audited"))


def key_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Primary-key, unique and not-null violations of the warehouse tables."""
    return quality.key_audit(_written_warehouse(spark, feeds_dir))


def foreign_key_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dangling references of the warehouse tables' foreign keys."""
    return quality.foreign_key_audit(_written_warehouse(spark, feeds_dir))


# -------------------------------------------------------- pivots and display


def contingency_crosstab(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per era, a genre by rating-bin table of observed and expected counts with totals."""
    cells = reports.genre_rating_association(warehouse(spark, feeds_dir), time_granularity="era")
    return pivots.contingency_crosstab(cells)


def runtime_pivot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A decade by title-type matrix of mean runtime."""
    return pivots.runtime_pivot(reports.runtime_trends(warehouse(spark, feeds_dir), "decade"))


def votes_pivot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A decade by genre matrix of votes for the genres leading the decade ranking."""
    ranked = reports.genre_engagement(warehouse(spark, feeds_dir), time_granularity="decade")
    return pivots.votes_pivot(ranked)


def display_format(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The top-director report as display text."""
    top = person_performance(spark, feeds_dir)
    return top.select(
        "nconst",
        na_text(name_or_key("primaryName", "nconst")).alias("display_name"),
        na_text(fixed_decimals("avg_rating", 2)).alias("rating_text"),
        na_text(F.col("total_titles").cast("string")).alias("titles_text"),
    )


def episode_labels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Chart labels for the top episodes: series title with season and episode codes."""
    top = tv_episode_engagement(spark, feeds_dir)
    return top.select("episodeTconst",
                      episode_label("series_title", "seasonNumber", "episodeNumber").alias("label"))


def tv_series_by_era(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten series with the most episode votes in each era of the episodes' years."""
    return reports.tv_engagement(warehouse(spark, feeds_dir), "series", group_by_time=True, time_granularity="era")


def person_performance_by_genre_and_decade(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten best-rated directors of each genre in each decade."""
    return reports.person_performance(warehouse(spark, feeds_dir), "director", group_by_genre=True,
                                      group_by_time=True, time_granularity="decade")


def person_name_search(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Best-rated directors of 1990 to 2019 whose name contains a text."""
    filters = ReportFilters(start_year=1990, end_year=2019, where=(Condition("primaryName", "LIKE", "%ven%"),))
    return reports.person_performance(warehouse(spark, feeds_dir), "director", filters)


def tv_chart_labels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Label and votes of each bar in the charts of the top series and the top seasons."""
    wh = warehouse(spark, feeds_dir)
    votes = F.col("total_votes").desc_nulls_last()
    series = with_position(reports.tv_engagement(wh, "series"), [votes, F.col("series_id").asc()]).select(
        F.lit("series").alias("level"), "position", "series_id", F.col("series_title").alias("label"), "total_votes")
    seasons = with_position(reports.tv_engagement(wh, "season"), [
        votes, F.col("parentTconst").asc(), F.col("seasonNumber").asc_nulls_first()]).select(
        F.lit("season").alias("level"), "position", F.col("parentTconst").alias("series_id"),
        season_label("series_title", "seasonNumber").alias("label"), "total_votes")
    return series.unionByName(seasons)


def top_rated_titles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 250 best titles of each type by a rating that trusts titles with more votes."""
    return charts.top_rated_titles(warehouse(spark, feeds_dir))


def series_rating_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether each series gets better or worse, with its best and worst season."""
    return charts.series_rating_trend(warehouse(spark, feeds_dir))


def director_performer_partnerships(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Directors and performers with two or more rated titles in common."""
    return charts.director_performer_partnerships(warehouse(spark, feeds_dir))


def bridge_person_known_for(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per person and known title that the name feed lists for them."""
    wh = warehouse(spark, feeds_dir)
    listed = charts.known_for_tokens(read_feed_tables(spark, feeds_dir).name_basics)
    LOG.info("listed titles that are unknown: %d", listed.join(wh.dim_title, "tconst", "left_anti").count())
    return _written(spark, "bridge_person_known_for", listed.join(wh.dim_title, "tconst", "left_semi").select("nconst", "tconst"))


def engagement_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Votes, titles and ratings for every genre, type and calendar level, written for reports to read."""
    return _written(spark, "engagement_cube", cube.engagement_cube(warehouse(spark, feeds_dir)))


def warehouse_by_title(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the title tables by title and join a profile of every rated title from them."""
    wh, path = warehouse(spark, feeds_dir), scratch_path(spark, "warehouse_by_title")
    name = "by_title_" + path.rpartition("/")[2].replace("-", "_")
    by_title.write_by_title(wh, path, name, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return by_title.title_profiles(by_title.read_by_title(spark, wh, path, name))


def release_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What was known of each rated title's makers and genres before its year, written as a table."""
    return _written(spark, "release_features", features.release_features(warehouse(spark, feeds_dir)))


SEARCHES = ["winter garden", "The Lantern Hour", "café north wolf"]


def title_search(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The most relevant titles for three searches, over an index that further searches can use."""
    index = scratch_path(spark, "title_index")
    search.write_index(warehouse(spark, feeds_dir).dim_title, index)
    return search.search(spark, index, SEARCHES)


def similar_titles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten titles most like each rated title in people and genres."""
    return similar.similar_titles(warehouse(spark, feeds_dir))


def person_influence(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The influence of everyone credited on a title with votes."""
    return influence.person_influence(warehouse(spark, feeds_dir))


def genre_people_patterns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genres and people that often occur together, and how far that exceeds chance."""
    return patterns.genre_people_patterns(warehouse(spark, feeds_dir))


def json_export(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Genre engagement written as JSON lines, read back as one JSON text per row."""
    out = scratch_path(spark, "json_export")
    write_json_lines(genre_engagement(spark, feeds_dir), out)
    return spark.read.text(out).select(F.col("value").alias("json"))


# ------------------------------------------------------------ refresh jobs


def _refresh_root(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def full_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build, write, audit and publish the warehouse; rows written per table."""
    root = _refresh_root(spark, "warehouse")
    result = refresh.refresh(spark, read_feed_tables(spark, feeds_dir), root)
    return refresh.load_summary(spark, root, result.run)


def test_mode_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A trial refresh from the first 10,000 rows of each feed; rows written per table."""
    root = _refresh_root(spark, "trial_warehouse")
    result = refresh.trial_refresh(spark, read_feed_tables(spark, feeds_dir), root)
    return refresh.load_summary(spark, root, result.run)


def refresh_then_reports(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rebuild and publish the warehouse, then run the five default reports on it."""
    root = _refresh_root(spark, "scheduled_warehouse")
    return refresh.refresh_then_reports(spark, read_feed_tables(spark, feeds_dir), root)


# ---------------------------------------------------------------- streaming

RATING_LINES = "rating_lines.parquet"


def _rating_source(spark: SparkSession, feeds_dir: str) -> dict[str, str | None]:
    """Where to stream ratings lines from.

    A table that Spark wrote is a folder of files and is streamed as such. A stream cannot
    start from a single file, so that is picked from the feeds folder by its name.
    """
    path = f"{feeds_dir.rstrip('/')}/{RATING_LINES}"
    files = spark.read.schema(feed_schema("rating_lines")).parquet(path).inputFiles()
    if any(f.endswith(f"/{RATING_LINES}") for f in files):
        return {"source": feeds_dir, "file_pattern": RATING_LINES}
    return {"source": path, "file_pattern": None}


def rating_stream_latest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the ratings lines and keep the latest rating per title."""
    root = scratch_path(spark, "rating_stream")
    wait_all(run_rating_stream(spark, root=root, **_rating_source(spark, feeds_dir)))
    return latest_ratings_result(spark, root)


def streaming_genre_votes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-genre vote totals maintained from the ratings stream, corrections replacing."""
    root = scratch_path(spark, "genre_vote_stream")
    feeds = read_feed_tables(spark, feeds_dir)
    wait_all(run_rating_stream(spark, root=root, title_basics=feeds.title_basics,
                               **_rating_source(spark, feeds_dir)))
    return genre_totals_result(spark, root)


# ------------------------------------------------------------ approximate


def approx_people_per_genre(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate distinct people credited per genre (small counts exact)."""
    wh = warehouse(spark, feeds_dir)
    pairs = wh.bridge_title_person.select("tconst", "nconst").join(spread(wh.title_genres, "tconst"), "tconst")
    est = sketches.approx_distinct_per_group(pairs, "genreName", "nconst")
    return est.select("genreName", F.col("approx_distinct").alias("approx_people"))


def approx_rating_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of rating per genre."""
    wh = warehouse(spark, feeds_dir)
    rows = wh.fact_title_performance.select("tconst", "averageRating").join(wh.title_genres, "tconst")
    return sketches.approx_quantiles(rows, "genreName", "averageRating", [0.5, 0.9], ["p50", "p90"])


def approx_top_credited_people(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 20 most credited people."""
    credits = warehouse(spark, feeds_dir).bridge_title_person
    top = sketches.top_counts(credits, "nconst", 20)
    return top.select("nconst", F.col("count").cast("double").alias("approx_credits"))


# ------------------------------------------------------------------- graph

# The catalogue's long-running talk-show host, the hub of the co-credit graph.
TALK_SHOW_HOST = "nm4999990001"


def person_collaboration_components(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Connected components of the co-credit graph, labelled by their smallest key."""
    return graph.connected_components(warehouse(spark, feeds_dir).bridge_title_person)


def degrees_from_host(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Co-credit distance from the talk-show host to every reachable person."""
    return graph.hop_distances(warehouse(spark, feeds_dir).bridge_title_person, TALK_SHOW_HOST)


# ------------------------------------------------------------------- model


def rating_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Train the rating model, save it and the held-out predictions; report the errors."""
    root = scratch_path(spark, "rating_model")
    data = model.examples(warehouse(spark, feeds_dir)).checkpoint(eager=True)
    fitted = model.train(data)
    fitted.write().overwrite().save(f"{root}/model")
    report, predictions = model.evaluate(fitted, data)
    predictions.write.mode("overwrite").parquet(f"{root}/predictions")
    report.write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report").select("split", "examples", "rmse", "baseline_rmse")
