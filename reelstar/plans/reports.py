"""The five catalogue reports, as DataFrame functions over a warehouse.

Each report takes a warehouse (written or built lazily from the feeds), a
:class:`ReportFilters` and report options, and returns a DataFrame. Which joins
run is part of each report's meaning: joining the calendar drops facts whose year
lies outside it, and joining genres repeats a title once per matching genre.

Plans: the fact joins ``dim_title`` on ``tconst``; the calendar is a bounded
dimension (one row per year) and is always broadcast. Aggregates run with a
map-side partial step, per-group rankings become ``WindowGroupLimit`` and global
rankings ``TakeOrderedAndProject``; names are attached after ranking, so the
person dimension joins only the rows that are returned.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import mean_of_sums, mean_rating, mean_whole, rating_bin
from reelstar.operators.filters import (
    NO_FILTERS,
    FilterColumns,
    ReportFilters,
    apply_all,
    common_predicates,
    completion_predicate,
    resolve_field,
    series_name_predicate,
    where_columns,
)
from reelstar.operators.ranking import top_k, top_n_per_group
from reelstar.operators.stats import (
    chi_square_test,
    expected_residuals,
    margin_rows,
    top_contributions,
)

GRANULARITIES = {"year": "year", "decade": "decade", "era": "era"}
ALL_TIME = "All Time"

# Table prefixes accepted in where and group-by fields, as in the report SQL.
FIELD_ALIASES = {
    "dg.genreName": "genreName",
    "dtl.primaryTitle": "primaryTitle",
    "dtl.titleType": "titleType",
    "dtl.runtimeMinutes": "runtimeMinutes",
    "dtl.endYear": "endYear",
    "fp.startYear": "startYear",
    "fp.averageRating": "averageRating",
    "fp.numVotes": "numVotes",
    "dtm.year": "year",
    "dtm.decade": "decade",
    "dtm.era": "era",
}


def check_granularity(value: str | None, required: bool = False) -> str | None:
    """A calendar level name, or None; unknown names raise ``ValueError``."""
    if value is None or value == "":
        if required:
            raise ValueError("time_granularity is required: year, decade or era")
        return None
    if value not in GRANULARITIES:
        raise ValueError(f"time_granularity must be year, decade or era, not {value!r}")
    return value


def period_column(granularity: str | None) -> Column:
    """The period label of a row: the year as text, decade or era label, or 'All Time'."""
    if granularity is None:
        return F.lit(ALL_TIME)
    return F.col(GRANULARITIES[granularity]).cast("string")


# ------------------------------------------------------------- row frames


def _time(wh) -> DataFrame:
    return F.broadcast(wh.dim_time.select("timeKey", "year", "decade", "era"))


def _genres(wh) -> DataFrame:
    return wh.title_genres


def mentioned_fields(filters: ReportFilters, group_by: list | None = None) -> set[str]:
    """Bare column names that a caller's where conditions and grouping refer to."""
    names = set()
    for cond in filters.where:
        field = cond.get("field") if isinstance(cond, dict) else cond.field
        if isinstance(field, str):
            names.add(field.split(".", 1)[-1])
    for g in group_by or []:
        if isinstance(g, str):
            names.add(g.split(".", 1)[-1])
    return names


CALENDAR_FIELDS = {"year", "decade", "era", "timeKey"}


def needs_title(filters: ReportFilters, group_by: list | None = None) -> bool:
    """Whether a report's filters or grouping read title attributes."""
    return bool(filters.title_type_list or filters.runtime_min or filters.runtime_max
                or filters.where or group_by)


def title_rows(wh, time_join: bool, genre_join: bool, with_title: bool = True) -> DataFrame:
    """Fact rows with their title attributes, optionally calendar labels and genres.

    Every fact title is a ``dim_title`` row by construction (both come from the same
    title feed rows, and the foreign-key audit checks it), so the join with the
    largest dimension can be left out when no title attribute is read.
    """
    rows = wh.fact_title_performance
    if with_title:
        titles = wh.dim_title.select("tconst", "primaryTitle", "titleType", "runtimeMinutes", "endYear")
        rows = rows.join(titles, "tconst")
    if time_join:
        rows = rows.join(_time(wh), "timeKey")
    if genre_join:
        rows = rows.join(_genres(wh), "tconst")
    return rows


def _filtered(rows: DataFrame, filters: ReportFilters, extra: Iterable[Column] = (),
              cols: FilterColumns = FilterColumns(), aliases: dict | None = None,
              apply_genres: bool = True) -> DataFrame:
    preds = common_predicates(filters, cols, apply_genres=apply_genres)
    preds += where_columns(rows, filters.where, {**FIELD_ALIASES, **(aliases or {})})
    return apply_all(rows, preds + list(extra))


def _group_keys(rows: DataFrame, group_by: list | None, default: list[str],
                aliases: dict | None = None) -> tuple[list[Column], list[str]]:
    """Grouping columns and their output names; a caller's list replaces the default."""
    if not group_by:
        return [F.col(k) for k in default], list(default)
    cols, names = [], []
    for g in group_by:
        c = resolve_field(rows, g, {**FIELD_ALIASES, **(aliases or {})})
        if isinstance(g, str):
            name = g.split(".", 1)[-1]
        else:
            name = f"key{len(names) + 1}"
        cols.append(c.alias(name))
        names.append(name)
    return cols, names


def _split_group_by(group_by: list | None) -> tuple[bool, str | None, list]:
    """(groups by genre, calendar level or None, other caller keys) of a key list."""
    if not group_by:
        return False, None, []
    genre, level, extra = False, None, []
    for g in group_by:
        name = g.split(".", 1)[-1] if isinstance(g, str) else None
        if name == "genreName":
            genre = True
        elif name in GRANULARITIES:
            level = level or name
        elif name not in ("nconst", "primaryName", "parentTconst", "series_id", "series_title",
                          "episodeTconst"):
            extra.append(g)
    return genre, level, extra


def _with_extra_keys(rows: DataFrame, extra: list, aliases: dict | None = None) -> tuple[DataFrame, list[str]]:
    """Add a caller's extra grouping keys as named columns."""
    if not extra:
        return rows, []
    cols, names = _group_keys(rows, extra, [], aliases)
    for c, n in zip(cols, names):
        rows = rows.withColumn(n, c)
    return rows, names


# ------------------------------------------------ genre x rating-bin association


def association_cells(wh, filters: ReportFilters = NO_FILTERS,
                      time_granularity: str | None = None,
                      group_by: list | None = None) -> DataFrame:
    """Observed (genre, rating bin, period) counts; each (title, genre) pair is one observation."""
    _, level, others = _split_group_by(group_by)
    others = [k for k in others if k != "rating_bin"]
    g = check_granularity(time_granularity or level)
    rows = title_rows(wh, time_join=True, genre_join=True, with_title=needs_title(filters, others))
    rows = _filtered(rows, filters)
    rows = rows.withColumn("rating_bin", rating_bin("averageRating")).withColumn(
        "time_period", period_column(g)
    ).withColumn("genre", F.col("genreName"))
    keys = ["genre", "rating_bin", "time_period", *_group_keys(rows, others, [])[0]]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("observed"))


def _extra_partitions(cells: DataFrame) -> list[str]:
    return [c for c in cells.columns if c not in ("genre", "rating_bin", "time_period", "observed")]


def genre_rating_association(wh, filters: ReportFilters = NO_FILTERS,
                             time_granularity: str | None = None,
                             group_by: list | None = None) -> DataFrame:
    """Observed and expected counts per genre, rating bin and period, with residuals."""
    cells = association_cells(wh, filters, time_granularity, group_by)
    by = ["time_period"] + _extra_partitions(cells)
    out = expected_residuals(cells, by, "genre", "rating_bin")
    return out.select("genre", "rating_bin", "time_period", *by[1:], "observed",
                      "expected", "standardized_residual")


def genre_rating_chi_square(wh, filters: ReportFilters = NO_FILTERS,
                            time_granularity: str | None = None, alpha: float = 0.05,
                            group_by: list | None = None) -> DataFrame:
    cells = association_cells(wh, filters, time_granularity, group_by)
    by = ["time_period"] + _extra_partitions(cells)
    return chi_square_test(cells, by, "genre", "rating_bin", alpha=alpha)


def genre_rating_margins(wh, filters: ReportFilters = NO_FILTERS,
                         time_granularity: str | None = None) -> DataFrame:
    cells = association_cells(wh, filters, time_granularity)
    out = margin_rows(cells, ["time_period"], "genre", "rating_bin")
    return out.select("time_period", "margin", "label", "total")


def genre_rating_contributions(wh, filters: ReportFilters = NO_FILTERS,
                               time_granularity: str | None = None, n: int = 10) -> DataFrame:
    cells = association_cells(wh, filters, time_granularity)
    return top_contributions(cells, ["time_period"], "genre", "rating_bin", n=n)


# ------------------------------------------------------------ runtime trends


def runtime_trends(wh, time_granularity: str, filters: ReportFilters = NO_FILTERS) -> DataFrame:
    """Mean runtime, distinct titles and mean rating per period and title type.

    The genre join runs only when a genre list is given (even an empty one), and
    then a title in two matching genres weighs twice in the means.
    """
    g = check_granularity(time_granularity, required=True)
    genre_join = filters.genres is not None or "genreName" in mentioned_fields(filters)
    rows = title_rows(wh, time_join=True, genre_join=genre_join)
    rows = _filtered(rows, filters, [F.col("runtimeMinutes").isNotNull()])
    return (
        rows.groupBy(period_column(g).alias("time_period"), "titleType")
        .agg(
            mean_whole("runtimeMinutes").alias("avg_runtime"),
            F.count_distinct("tconst").alias("title_count"),
            mean_rating("averageRating").alias("avg_rating"),
        )
    )


def runtime_order() -> list[Column]:
    """The runtime report's order: period label descending, then title type."""
    return [F.col("time_period").desc(), F.col("titleType").asc()]


# -------------------------------------------------------- person performance


def person_performance(wh, job_category: str, filters: ReportFilters = NO_FILTERS,
                       group_by_genre: bool = False, group_by_time: bool = False,
                       time_granularity: str = "year", min_titles: int | None = None,
                       count_titles_once: bool = False, group_by: list | None = None,
                       limit: int = 50, per_group: int = 10) -> DataFrame:
    """Best-rated people in a job category.

    Ungrouped: the top ``limit`` by mean rating. Grouped by genre and/or period: the
    top ``per_group`` in each group, with ``rn``. The calendar is joined when grouping
    by time or when either year bound is given; genres when grouping by genre or when
    a genre list is given. ``count_titles_once`` turns the genre filter into a
    semi-join so a title in two matching genres counts once.
    """
    if not job_category:
        raise ValueError("job_category is required")
    by_genre, level, extra = _split_group_by(group_by)
    group_by_genre = group_by_genre or by_genre
    if level:
        group_by_time, time_granularity = True, level
    g = check_granularity(time_granularity) if group_by_time else None
    if group_by_time and g is None:
        raise ValueError("time_granularity is required when grouping by time")
    genre_filter = bool(filters.genre_list)
    fields = mentioned_fields(filters)
    join_genre = group_by_genre or (genre_filter and not count_titles_once) or "genreName" in fields
    join_time = group_by_time or filters.has_year_bound or bool(fields & CALENDAR_FIELDS)

    credits = wh.credits_in_category(job_category).select("tconst", "nconst")
    if "primaryName" in fields:
        credits = wh.with_names(credits)
    rows = credits.join(title_rows(wh, join_time, join_genre, needs_title(filters, extra)), "tconst")
    if genre_filter and count_titles_once and not group_by_genre:
        matching = _genres(wh).filter(F.collate("genreName", "UNICODE_CI_AI").isin(*filters.genre_list))
        rows = rows.join(matching.select("tconst"), "tconst", "left_semi")
        rows = _filtered(rows, filters, apply_genres=False)
    else:
        rows = _filtered(rows, filters)

    keys = ["nconst"]
    if group_by_genre:
        keys.append("genreName")
    if g is not None:
        rows = rows.withColumn("time_period", period_column(g))
        keys.append("time_period")
    groups = keys[1:]
    rows, extra_names = _with_extra_keys(rows, extra)
    keys += extra_names
    agg = rows.groupBy(*keys).agg(
        mean_rating("averageRating").alias("avg_rating"),
        F.count_distinct("tconst").alias("total_titles"),
    )
    if min_titles:
        agg = agg.filter(F.col("total_titles") >= int(min_titles))
    order = [F.col("avg_rating").desc(), F.col("total_titles").desc(), F.col("nconst").asc()]
    order += [F.col(k).asc() for k in extra_names]
    ranked = top_n_per_group(agg, groups, order, per_group) if groups else top_k(agg, order, limit)
    cols = ["nconst", "primaryName", *keys[1:], "avg_rating", "total_titles"]
    named = wh.with_names(ranked).select(*cols, *(["rn"] if groups else []))
    return named.orderBy(*groups, "rn") if groups else named.orderBy(*order)


# ---------------------------------------------------------- genre engagement


def genre_engagement(wh, filters: ReportFilters = NO_FILTERS,
                     time_granularity: str | None = None, group_by: list | None = None,
                     limit: int = 30, per_period: int = 10) -> DataFrame:
    """Votes, distinct titles, mean votes and mean rating per genre.

    Ungrouped (or with custom keys): the top ``limit`` by total votes. With a
    granularity: the top ``per_period`` per period, with ``rn``.
    """
    g = check_granularity(time_granularity)
    rows = title_rows(wh, time_join=True, genre_join=True, with_title=needs_title(filters, group_by))
    rows = _filtered(rows, filters)
    if g is not None:
        rows = rows.withColumn("time_period", period_column(g))
    default = ["genreName"] + (["time_period"] if g is not None else [])
    keys, key_names = _group_keys(rows, group_by, default)
    if g is not None and "time_period" not in key_names:
        keys.append(F.col("time_period"))
        key_names.append("time_period")
    agg = rows.groupBy(*keys).agg(
        F.sum("numVotes").cast("bigint").alias("total_votes"),
        F.count_distinct("tconst").alias("title_count"),
        mean_whole("numVotes").alias("avg_votes_per_title"),
        mean_rating("averageRating").alias("avg_rating"),
    )
    if g is not None:
        order = [F.col("total_votes").desc()] + [F.col(k).asc() for k in key_names if k != "time_period"]
        return top_n_per_group(agg, ["time_period"], order, per_period)
    order = [F.col("total_votes").desc()] + [F.col(k).asc() for k in key_names]
    return top_k(agg, order, limit)


# ------------------------------------------------------------- TV engagement


TV_LEVELS = ("series", "season", "episode")


def rated_episodes(wh, time_join: bool) -> DataFrame:
    """Rated episodes with a known series: the episode's own title, position and fact."""
    own = wh.dim_title.filter(F.col("titleType") == "tvEpisode").select(
        F.col("tconst").alias("episodeTconst"),
        F.col("primaryTitle").alias("episode_title"),
        "runtimeMinutes",
    )
    fact = wh.fact_title_performance.withColumnRenamed("tconst", "episodeTconst")
    rows = (
        wh.dim_episode.filter(F.col("parentTconst").isNotNull())
        .join(own, "episodeTconst")
        .join(fact, "episodeTconst")
    )
    return rows.join(_time(wh), "timeKey") if time_join else rows


def series_rows(wh, genre_join: bool) -> DataFrame:
    """Titles as the series of episodes, once per genre with ``genre_join``."""
    rows = wh.dim_title.select(
        F.col("tconst").alias("parentTconst"),
        F.col("primaryTitle").alias("series_title"),
        F.col("titleType").alias("series_titleType"),
        F.col("endYear").alias("series_endYear"),
    )
    if genre_join:
        rows = rows.join(_genres(wh).withColumnRenamed("tconst", "parentTconst"), "parentTconst")
    return rows


TV_ALIASES = {
    "dtl_parent.primaryTitle": "series_title",
    "dtl_parent.titleType": "series_titleType",
    "dtl_parent.endYear": "series_endYear",
    "dtl.primaryTitle": "episode_title",
    "de.seasonNumber": "seasonNumber",
    "de.episodeNumber": "episodeNumber",
    "de.parentTconst": "parentTconst",
    "de.episodeTconst": "episodeTconst",
}

SERIES_COLUMNS = ("series_title", "series_titleType", "series_endYear", "genreName")


def _of_series(field) -> bool:
    """Whether a where or grouping field belongs to the series, not to the episode."""
    return any(name in str(TV_ALIASES.get(field, field) if isinstance(field, str) else field)
               for name in SERIES_COLUMNS)


def _filtered_sides(episodes: DataFrame, series: DataFrame, filters: ReportFilters) -> tuple[DataFrame, DataFrame]:
    """Episodes and series, each under the filters that concern them."""
    theirs = tuple(c for c in filters.where if _of_series(c["field"] if isinstance(c, dict) else c.field))
    own = tuple(c for c in filters.where if c not in theirs)
    of_episodes = replace(filters, genres=None, title_types=None, where=own)
    of_series = ReportFilters(genres=filters.genres, title_types=filters.title_types, where=theirs)
    return (_filtered(episodes, of_episodes, aliases=TV_ALIASES),
            _filtered(series, of_series, cols=FilterColumns(title_type="series_titleType"), aliases=TV_ALIASES))


def _season_sums(episodes: DataFrame, series: DataFrame, own_keys: Iterable[str] = (),
                 series_keys: Iterable[str] = ()) -> DataFrame:
    """Votes, ratings and episodes per series, season and further keys of either side.

    Episodes are added up before they meet their series, so that a series with a large
    share of all episodes is a row per season by then. A series that is listed once per
    genre counts its votes each time, but not its episodes.
    """
    sums = episodes.groupBy(*dict.fromkeys(["parentTconst", "seasonNumber", *own_keys])).agg(
        F.sum("numVotes").alias("votes"), F.sum("averageRating").alias("ratings"),
        F.count("averageRating").alias("rated"), F.count_distinct("episodeTconst").alias("episodes"))
    keys = dict.fromkeys(["parentTconst", "series_title", "seasonNumber", *own_keys, *series_keys])
    return sums.join(series, "parentTconst").groupBy(*keys).agg(
        F.sum("votes").alias("votes"), F.sum("ratings").alias("ratings"),
        F.sum("rated").alias("rated"), F.max("episodes").alias("episodes"))


def tv_engagement(wh, tv_level: str = "series", filters: ReportFilters = NO_FILTERS,
                  group_by_genre: bool = False, group_by_time: bool = False,
                  time_granularity: str = "year", series_name: str | None = None,
                  season_number: int | None = None, completion_status: str | None = None,
                  group_by: list | None = None, limit: int = 10, per_group: int = 10) -> DataFrame:
    """Episode measures at series, season or episode level, ranked by votes.

    A title-type filter tests the series; a genre filter tests the series' genres
    (without grouping by genre a series in two matching genres counts twice).
    """
    if tv_level not in TV_LEVELS:
        raise ValueError(f"tv_level must be one of {TV_LEVELS}, not {tv_level!r}")
    by_genre, level, extra = _split_group_by(group_by)
    group_by_genre = group_by_genre or by_genre
    if level:
        group_by_time, time_granularity = True, level
    g = check_granularity(time_granularity) if group_by_time else None
    if group_by_time and g is None:
        raise ValueError("time_granularity is required when grouping by time")
    fields = mentioned_fields(filters)
    join_genre = group_by_genre or bool(filters.genre_list) or "genreName" in fields
    join_time = group_by_time or filters.has_year_bound or bool(fields & CALENDAR_FIELDS)
    episodes, series = _filtered_sides(rated_episodes(wh, join_time), series_rows(wh, join_genre), filters)
    if season_number:
        episodes = episodes.filter(F.col("seasonNumber") == int(season_number))
    series = apply_all(series, [p for p in (
        series_name_predicate("series_title", series_name),
        completion_predicate("series_endYear", completion_status)) if p is not None])

    own = {"series": (), "season": ("seasonNumber",), "episode": ("seasonNumber", "episodeNumber")}[tv_level]
    extra = [k for k in extra if not (isinstance(k, str) and k.split(".", 1)[-1] in own)]
    episodes, own_keys = _with_extra_keys(episodes, [k for k in extra if not _of_series(k)], TV_ALIASES)
    series, series_keys = _with_extra_keys(series, [k for k in extra if _of_series(k)], TV_ALIASES)
    extra_names = own_keys + series_keys
    groups = []
    if group_by_genre:
        groups.append("genreName")
        series_keys = ["genreName", *series_keys]
    if g is not None:
        groups.append("time_period")
        own_keys = ["time_period", *own_keys]
        episodes = episodes.withColumn("time_period", period_column(g))
    keys = groups + extra_names

    if tv_level == "episode":
        key_order = ["episodeTconst"]
        out = episodes.join(series, "parentTconst").select(
            "episodeTconst", "episode_title", "series_title", "seasonNumber", "episodeNumber", *keys,
            F.col("numVotes").cast("bigint").alias("total_votes"),
            F.col("averageRating").cast("double").alias("avg_rating"),
        )
    else:
        seasons = _season_sums(episodes, series, own_keys, series_keys)
        by = [F.col("parentTconst").alias("series_id"), "series_title", *keys]
        key_order = ["series_id"]
        measures = [
            F.sum("votes").cast("bigint").alias("total_votes"),
            mean_of_sums("ratings", "rated").alias("avg_rating"),
            F.sum("episodes").alias("episode_count"),
        ]
        if tv_level == "season":
            by = ["parentTconst", "series_title", "seasonNumber", *keys]
            key_order = ["parentTconst", "seasonNumber"]
        else:
            measures.append(F.count_distinct("seasonNumber").alias("season_count"))
        out = seasons.groupBy(*by).agg(*measures)
    order = [F.col("total_votes").desc_nulls_last()] + [
        F.col(k).asc_nulls_first() for k in [*key_order, *extra_names]]
    if groups:
        return top_n_per_group(out, groups, order, per_group)
    return top_k(out, order, limit)


def tv_series_season_totals(wh, filters: ReportFilters = NO_FILTERS) -> DataFrame:
    """Unranked votes and episode counts per series and per season of each series."""
    episodes, series = _filtered_sides(rated_episodes(wh, False), series_rows(wh, False), filters)
    seasons = _season_sums(episodes, series).withColumnRenamed("parentTconst", "series_id")
    measures = [
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.sum("episodes").alias("episode_count"),
    ]
    totals = seasons.groupBy("series_id").agg(*measures).select(
        "series_id", F.lit("series").alias("level"), F.lit(None).cast("int").alias("seasonNumber"),
        "total_votes", "episode_count",
    )
    per_season = seasons.groupBy("series_id", "seasonNumber").agg(*measures).select(
        "series_id", F.lit("season").alias("level"), "seasonNumber", "total_votes", "episode_count",
    )
    return totals.unionByName(per_season)


# --------------------------------------------------------- calendar roll-up


def genre_votes_rollup(wh, filters: ReportFilters = NO_FILTERS) -> DataFrame:
    """Genre votes and distinct titles at year, decade and era level in one pass.

    One aggregate over (genre, year) feeds all three levels: each title has a single
    year, so distinct titles per year add up to decades and eras exactly.
    """
    rows = _filtered(title_rows(wh, True, True, with_title=needs_title(filters)), filters)
    per_year = rows.groupBy("genreName", "year", "decade", "era").agg(
        F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.count_distinct("tconst").alias("title_count"),
    )
    levels = F.explode(F.array(
        F.struct(F.lit("year").alias("level"), F.col("year").cast("string").alias("time_period")),
        F.struct(F.lit("decade").alias("level"), F.col("decade").alias("time_period")),
        F.struct(F.lit("era").alias("level"), F.col("era").alias("time_period")),
    ))
    return (
        per_year.select("genreName", "total_votes", "title_count", levels.alias("l"))
        .groupBy("l.level", "l.time_period", "genreName")
        .agg(F.sum("total_votes").cast("bigint").alias("total_votes"),
             F.sum("title_count").cast("bigint").alias("title_count"))
        .select("level", "time_period", "genreName", "total_votes", "title_count")
    )
