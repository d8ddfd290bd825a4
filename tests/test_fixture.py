"""Warehouse build and reports on the tiny invented feed set, against worked-out values."""

from __future__ import annotations

import pytest

from reelstar import jobs
from reelstar.operators.filters import ReportFilters
from reelstar.plans import reports
from tests.fixture_feeds import write_feeds


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_feeds(str(tmp_path_factory.mktemp("feeds")))


@pytest.fixture(scope="module")
def wh(spark, feeds):
    return jobs.warehouse(spark, feeds)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_table_sizes(wh):
    sizes = {name: df.count() for name, df in wh.items()}
    assert sizes == {
        "dim_time": 163, "dim_title": 8, "dim_genre": 3, "dim_person": 4, "dim_episode": 3,
        "bridge_title_genre": 7, "bridge_title_person": 6, "fact_title_performance": 6,
    }


def test_dimension_values(wh):
    assert wh.dim_time.filter("year = 1929").first()["timeKey"] == 56
    assert rows(wh.dim_genre, "genreKey", "genreName") == [(1, "Action"), (2, "Comedy"), (3, "Drama")]
    titles = dict(rows(wh.dim_title, "tconst", "primaryTitle"))
    assert titles["tt01"] == '"Quoted" Film'
    assert titles["tt02"] == ""
    people = dict(rows(wh.dim_person, "nconst", "primaryName"))
    assert people == {"nm01": "Ada Example", "nm02": "", "nm03": "[Unknown - nm03]",
                      "nm04": "[Unknown - nm04]"}


def test_episodes_and_credits(spark, wh, feeds):
    eps = {r["episodeTconst"]: r for r in wh.dim_episode.collect()}
    assert set(eps) == {"tt06", "tt07", "tt08"}
    assert eps["tt08"]["parentTconst"] is None
    assert eps["tt07"]["seasonNumber"] is None
    assert jobs.orphan_count(spark, feeds).first()["orphan_episodes"] == 1
    credits = rows(wh.bridge_title_person, "tconst", "nconst", "category")
    assert ("tt01", "nm01", "director") in credits
    assert credits.count(("tt01", "nm01", "director")) == 1
    assert ("tt02", "nm02", "unknown") in credits
    genres = rows(wh.bridge_title_genre, "tconst", "genreKey")
    assert ("tt05", 1) in genres and ("tt05", 3) in genres


def test_fact(wh):
    fact = {r["tconst"]: r for r in wh.fact_title_performance.collect()}
    assert set(fact) == {"tt01", "tt02", "tt04", "tt06", "tt07", "tt08"}
    assert fact["tt04"]["timeKey"] is None


def test_association_all_time(wh):
    out = rows(reports.genre_rating_association(wh), "genre", "rating_bin", "observed", "expected")
    assert out == [("Action", "Very High", 1, 0.67), ("Drama", "High", 1, 0.67),
                   ("Drama", "Very High", 1, 1.33)]
    test = reports.genre_rating_chi_square(wh).first()
    assert test["chi_square_statistic"] == pytest.approx(0.4167)
    assert test["pearson_chi_square"] == pytest.approx(0.75)
    assert test["degrees_of_freedom"] == 1
    assert test["is_significant"] is False


def test_runtime_by_decade(wh):
    out = rows(reports.runtime_trends(wh, "decade"), "time_period", "titleType", "avg_runtime",
               "title_count", "avg_rating")
    assert out == [("1920s", "movie", 90.0, 1, 8.0), ("1930s", "movie", 120.0, 1, 6.0),
                   ("2000s", "tvEpisode", 40.0, 1, 7.0), ("2010s", "tvEpisode", 40.0, 2, 6.5)]


def test_person_performance_quirks(wh):
    plain = rows(reports.person_performance(wh, "director"), "nconst", "avg_rating", "total_titles")
    assert plain == [("nm01", 5.3, 3), ("nm03", 8.0, 1)]
    bound = rows(reports.person_performance(wh, "director", ReportFilters(start_year=2000)),
                 "nconst", "avg_rating", "total_titles")
    assert bound == [("nm01", 7.0, 2), ("nm03", 8.0, 1)]
    genres = rows(reports.person_performance(wh, "director", ReportFilters(genres=("Action", "Drama"))),
                  "nconst", "avg_rating", "total_titles")
    assert genres == [("nm01", 5.975, 3), ("nm03", 8.0, 1)]
    once = rows(reports.person_performance(wh, "director", ReportFilters(genres=("Action", "Drama")),
                                           count_titles_once=True),
                "nconst", "avg_rating", "total_titles")
    assert once == [("nm01", 5.3, 3), ("nm03", 8.0, 1)]


def test_genre_engagement(wh):
    out = [tuple(r) for r in reports.genre_engagement(wh).collect()]
    assert out == [("Drama", 400, 2, 200.0, 7.0), ("Action", 100, 1, 100.0, 8.0)]


def test_tv_reports(wh):
    series = reports.tv_engagement(wh, "series").collect()
    assert [(r["series_id"], r["total_votes"], r["avg_rating"], r["episode_count"], r["season_count"])
            for r in series] == [("tt05", 100, 8.0, 2, 1)]
    doubled = reports.tv_engagement(wh, "series", ReportFilters(genres=("Action", "Drama"))).first()
    assert doubled["total_votes"] == 200
    assert reports.tv_engagement(wh, "series", series_name="cafe").first()["series_id"] == "tt05"
    seasons = [(r["seasonNumber"], r["total_votes"], r["avg_rating"])
               for r in reports.tv_engagement(wh, "season").collect()]
    assert seasons == [(None, 60, 9.0), (1, 40, 7.0)]


def test_unknown_options_raise(wh):
    with pytest.raises(ValueError):
        reports.runtime_trends(wh, "week")
    with pytest.raises(ValueError):
        reports.tv_engagement(wh, "show")
    with pytest.raises(ValueError):
        reports.genre_engagement(wh, ReportFilters(where=({"field": "dtl.titleType",
                                                           "operator": "IN", "value": []},))).count()


def test_caller_grouping_keys(wh):
    by_type = rows(reports.person_performance(wh, "director", group_by=["dtl.titleType"]),
                   "nconst", "titleType", "avg_rating", "total_titles")
    assert by_type == [("nm01", "movie", 5.3, 3), ("nm03", "movie", 8.0, 1)]
    by_season = [(r["series_id"], r["seasonNumber"], r["total_votes"]) for r in
                 reports.tv_engagement(wh, "series", group_by=["de.seasonNumber"]).collect()]
    assert sorted(by_season, key=str) == sorted([("tt05", None, 60), ("tt05", 1, 40)], key=str)


def test_where_field_adds_its_join(wh):
    from reelstar.operators.filters import Condition

    only_drama = ReportFilters(where=(Condition("dg.genreName", "=", "drama"),))
    out = rows(reports.runtime_trends(wh, "decade", only_drama), "time_period", "titleType", "title_count")
    assert out == [("1920s", "movie", 1), ("1930s", "movie", 1)]
    by_era = ReportFilters(where=(Condition("dtm.era", "LIKE", "%Golden%"),))
    assert rows(reports.person_performance(wh, "director", by_era), "nconst", "total_titles") == [("nm01", 1)]
