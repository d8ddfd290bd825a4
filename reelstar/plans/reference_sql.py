"""Reference SQL for the warehouse and reports, in DuckDB's dialect.

Each constant is a complete query over the six raw feeds registered as views
under their table names. The queries restate the definitions independently of
the Spark code, and the tests compare each job's result with them. They share one prelude of CTEs that
builds the warehouse; averages use exact integer arithmetic for half-up rounding.
"""

from __future__ import annotations

from reelstar.functions.columns import NUMBER_PATTERN, WHITESPACE_CLASS
from reelstar.schemas import ERAS, NULL_TOKENS


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_lit(t) for t in NULL_TOKENS)
_NUM = NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z")
_STRIP = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def present(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def to_int(x: str) -> str:
    p = present(x)
    return (f"(CASE WHEN regexp_full_match({p}, {_lit(_NUM)}) "
            f"THEN TRY_CAST(regexp_extract({p}, '^(-?[0-9]+)', 1) AS INTEGER) END)")


def to_rating(x: str) -> str:
    p = present(x)
    return f"(CASE WHEN regexp_full_match({p}, {_lit(_NUM)}) THEN TRY_CAST({p} AS DECIMAL(3,1)) END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, {_lit(_STRIP)}, '', 'g')"


def era(y: str) -> str:
    cases = " ".join(f"WHEN {y} >= {start} THEN {_lit(label)}" for start, label in reversed(ERAS[1:]))
    return f"(CASE {cases} ELSE {_lit(ERAS[0][1])} END)"


def ci(x: str) -> str:
    """Text folded for case- and accent-insensitive comparison."""
    return f"lower(strip_accents({x}))"


def mean(x: str, places: int, scale: int = 0) -> str:
    """Exact half-up mean of an integer-valued expression scaled by 10^scale."""
    f = 10 ** places
    d = 10 ** (places + scale)
    return (f"(CASE WHEN COUNT({x}) > 0 THEN ((2 * SUM({x})::HUGEINT * {f} + COUNT({x})) "
            f"// (2 * COUNT({x}))) / {float(d)} END)")


def mean_rating(col: str = "averageRating") -> str:
    return mean(f"CAST({col} * 10 AS BIGINT)", 4, 1)


def mean_whole(col: str) -> str:
    return mean(col, 4)


PRELUDE = f"""
WITH
tb AS (
  SELECT {present('tconst')} AS tconst, titleType, primaryTitle, originalTitle,
         startYear, endYear, runtimeMinutes, genres
  FROM title_basics
),
dim_time AS (
  SELECT (y - 1873)::INTEGER AS timeKey, y::INTEGER AS year,
         CAST(y - y % 10 AS VARCHAR) || 's' AS decade, {era('y')} AS era
  FROM range(1874, 2037) r(y)
),
dim_title AS (
  SELECT tconst,
         substring(coalesce({present('primaryTitle')}, ''), 1, 500) AS primaryTitle,
         substring(coalesce({present('originalTitle')}, ''), 1, 500) AS originalTitle,
         {present('titleType')} AS titleType,
         {to_int('endYear')} AS endYear,
         {to_int('runtimeMinutes')} AS runtimeMinutes
  FROM tb WHERE tconst IS NOT NULL
),
genre_tokens AS (
  SELECT DISTINCT tconst, g AS genreName FROM (
    SELECT tconst, {strip('unnest(string_split(' + present('genres') + ", ','))")} AS g FROM tb
  ) WHERE g <> ''
),
dim_genre AS (
  SELECT (row_number() OVER (ORDER BY genreName))::INTEGER AS genreKey, genreName
  FROM (SELECT DISTINCT genreName FROM genre_tokens)
),
title_genres AS (SELECT tconst, genreName FROM genre_tokens WHERE tconst IS NOT NULL),
bridge_title_genre AS (
  SELECT t.tconst, g.genreKey FROM title_genres t JOIN dim_genre g USING (genreName)
),
crew_tokens AS (
  SELECT DISTINCT tconst, nconst, category FROM (
    SELECT {present('tconst')} AS tconst, {strip('unnest(string_split(' + present('directors') + ", ','))")} AS nconst,
           'director' AS category FROM title_crew
    UNION ALL
    SELECT {present('tconst')}, {strip('unnest(string_split(' + present('writers') + ", ','))")},
           'writer' FROM title_crew
  ) WHERE nconst <> ''
),
principal_rows AS (
  SELECT {present('tconst')} AS tconst, {present('nconst')} AS nconst,
         coalesce({present('category')}, 'unknown') AS category
  FROM title_principals
),
referenced AS (
  SELECT nconst FROM crew_tokens
  UNION SELECT nconst FROM principal_rows WHERE nconst IS NOT NULL
),
named AS (
  SELECT {present('nconst')} AS nconst,
         substring(coalesce({present('primaryName')}, ''), 1, 200) AS primaryName
  FROM name_basics WHERE {present('nconst')} IS NOT NULL
),
inferred_members AS (
  SELECT nconst, '[Unknown - ' || nconst || ']' AS primaryName
  FROM referenced WHERE nconst NOT IN (SELECT nconst FROM named)
),
dim_person AS (SELECT * FROM named UNION ALL SELECT * FROM inferred_members),
dim_episode AS (
  SELECT e.tconst AS episodeTconst,
         CASE WHEN e.parentTconst IN (SELECT tconst FROM dim_title) THEN e.parentTconst END AS parentTconst,
         {to_int('e.seasonNumber')} AS seasonNumber, {to_int('e.episodeNumber')} AS episodeNumber
  FROM title_episode e WHERE e.tconst IN (SELECT tconst FROM dim_title)
),
crew_credits AS (
  SELECT DISTINCT tconst, nconst, category FROM crew_tokens
  WHERE tconst IN (SELECT tconst FROM dim_title) AND nconst IN (SELECT nconst FROM dim_person)
),
principal_credits AS (
  SELECT DISTINCT tconst, nconst, category FROM principal_rows
  WHERE tconst IS NOT NULL AND nconst IS NOT NULL
    AND tconst IN (SELECT tconst FROM dim_title) AND nconst IN (SELECT nconst FROM dim_person)
),
bridge_title_person AS (SELECT * FROM crew_credits UNION SELECT * FROM principal_credits),
rating_fields AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS f,
         len(string_split(line, chr(9)))::INTEGER AS field_count
  FROM rating_lines WHERE line_no <> 1
),
rating_parsed AS (
  SELECT file_name, line_no, {present('f[1]')} AS tconst,
         {to_rating('f[2]')} AS averageRating, {to_int('f[3]')} AS numVotes
  FROM rating_fields WHERE field_count <= 3 AND {present('f[1]')} IS NOT NULL
),
rating_latest AS (
  SELECT * FROM rating_parsed
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY file_name DESC, line_no DESC) = 1
),
start_years AS (
  SELECT tconst, {to_int('startYear')} AS startYear FROM tb
  WHERE tconst IS NOT NULL AND {to_int('startYear')} IS NOT NULL
),
fact_title_performance AS (
  SELECT r.tconst, t.timeKey, s.startYear, r.averageRating, r.numVotes
  FROM rating_latest r JOIN start_years s USING (tconst)
  LEFT JOIN dim_time t ON t.year = s.startYear
),
title_rows AS (
  SELECT f.*, d.primaryTitle, d.titleType, d.runtimeMinutes, d.endYear,
         t.year, t.decade, t.era
  FROM fact_title_performance f JOIN dim_title d USING (tconst) JOIN dim_time t USING (timeKey)
),
genre_rows AS (SELECT r.*, g.genreName FROM title_rows r JOIN title_genres g USING (tconst)),
episode_rows AS (
  SELECT e.episodeTconst, e.parentTconst, e.seasonNumber, e.episodeNumber,
         own.primaryTitle AS episode_title, par.primaryTitle AS series_title,
         par.titleType AS series_titleType, par.endYear AS series_endYear,
         f.timeKey, f.startYear, f.averageRating, f.numVotes
  FROM dim_episode e
  JOIN dim_title own ON own.tconst = e.episodeTconst AND own.titleType = 'tvEpisode'
  JOIN fact_title_performance f ON f.tconst = e.episodeTconst
  JOIN dim_title par ON par.tconst = e.parentTconst
),
cells AS (
  SELECT genreName AS genre,
         CASE WHEN averageRating < 2 THEN 'Very Low' WHEN averageRating < 4 THEN 'Low'
              WHEN averageRating < 6 THEN 'Mid' WHEN averageRating < 8 THEN 'High'
              ELSE 'Very High' END AS rating_bin,
         'All Time' AS all_time, era, decade
  FROM genre_rows
)
"""


def _q(body: str) -> str:
    return PRELUDE + body


def over_warehouse(body: str, tables: dict[str, str] | None = None) -> str:
    """A query on the warehouse tables and on further ones defined here."""
    return PRELUDE + "".join(f",\n{name} AS ({sql})" for name, sql in (tables or {}).items()) + "\n" + body


def _cells(period: str) -> str:
    return f"""
, c AS (SELECT genre, rating_bin, {period} AS time_period, COUNT(*)::BIGINT AS observed
        FROM cells GROUP BY ALL),
m AS (
  SELECT c.*, SUM(observed) OVER (PARTITION BY time_period, genre) AS row_total,
         SUM(observed) OVER (PARTITION BY time_period, rating_bin) AS col_total,
         SUM(observed) OVER (PARTITION BY time_period) AS grand_total
  FROM c
),
e AS (SELECT m.*, row_total::DOUBLE * col_total::DOUBLE / grand_total::DOUBLE AS ex FROM m)
"""


def _association(period: str) -> str:
    return _q(_cells(period) + """
SELECT genre, rating_bin, time_period, observed, round(ex, 2) AS expected,
       round((observed - ex) / sqrt(ex), 3) AS standardized_residual
FROM e
""")


def _engagement(where: str = "TRUE", keys: str = "genreName", limit: int = 30) -> str:
    order = ", ".join(f"{k} ASC" for k in keys.split(", "))
    return _q(f"""
SELECT {keys}, SUM(numVotes)::BIGINT AS total_votes, COUNT(DISTINCT tconst)::BIGINT AS title_count,
       {mean_whole('numVotes')} AS avg_votes_per_title, {mean_rating()} AS avg_rating
FROM genre_rows WHERE {where}
GROUP BY {keys} ORDER BY total_votes DESC NULLS LAST, {order} LIMIT {limit}
""")


def _runtime(period: str, genre_filter: bool = False) -> str:
    src = "genre_rows" if genre_filter else "title_rows"
    cond = f"AND {ci('genreName')} IN ('drama', 'comedy')" if genre_filter else ""
    return f"""
SELECT {period} AS time_period, titleType, {mean_whole('runtimeMinutes')} AS avg_runtime,
       COUNT(DISTINCT tconst)::BIGINT AS title_count, {mean_rating()} AS avg_rating
FROM {src} WHERE runtimeMinutes IS NOT NULL {cond}
GROUP BY ALL
"""


_PERSON_MEASURES = f"{mean_rating()} AS avg_rating, COUNT(DISTINCT tconst)::BIGINT AS total_titles"


def _person(category: str, source: str = "fact_title_performance", where: str = "TRUE") -> str:
    return _q(f"""
, rows AS (
  SELECT b.nconst, f.tconst, f.averageRating
  FROM bridge_title_person b JOIN dim_title d ON d.tconst = b.tconst
  JOIN {source} f ON f.tconst = b.tconst
  WHERE {ci('b.category')} = {_lit(category)} AND {where}
), agg AS (SELECT nconst, {_PERSON_MEASURES} FROM rows GROUP BY nconst)
SELECT a.nconst, p.primaryName, a.avg_rating, a.total_titles
FROM agg a JOIN dim_person p USING (nconst)
ORDER BY avg_rating DESC NULLS LAST, total_titles DESC, nconst LIMIT 50
""")


_SERIES_MEASURES = f"""SUM(numVotes)::BIGINT AS total_votes, {mean_rating()} AS avg_rating,
       COUNT(DISTINCT episodeTconst)::BIGINT AS episode_count,
       COUNT(DISTINCT seasonNumber)::BIGINT AS season_count"""


def _series(where: str = "TRUE", source: str = "episode_rows") -> str:
    return _q(f"""
SELECT parentTconst AS series_id, series_title, {_SERIES_MEASURES}
FROM {source} WHERE {where} GROUP BY ALL
ORDER BY total_votes DESC NULLS LAST, series_id LIMIT 10
""")


def _season(where: str = "TRUE") -> str:
    return _q(f"""
SELECT parentTconst, series_title, seasonNumber, SUM(numVotes)::BIGINT AS total_votes,
       {mean_rating()} AS avg_rating, COUNT(DISTINCT episodeTconst)::BIGINT AS episode_count
FROM episode_rows WHERE {where} GROUP BY ALL
ORDER BY total_votes DESC NULLS LAST, parentTconst, seasonNumber NULLS FIRST LIMIT 10
""")


_EPISODE_GENRES = """(SELECT r.*, g.genreName FROM episode_rows r
    JOIN title_genres g ON g.tconst = r.parentTconst)"""

DIM_TIME_SQL = _q("SELECT * FROM dim_time")
DIM_TITLE_SQL = _q("SELECT * FROM dim_title")
DIM_GENRE_SQL = _q("SELECT * FROM dim_genre")
DIM_PERSON_SQL = _q("SELECT * FROM dim_person")
DIM_EPISODE_SQL = _q("SELECT * FROM dim_episode")
BRIDGE_TITLE_GENRE_SQL = _q("SELECT * FROM bridge_title_genre")
BRIDGE_TITLE_PERSON_SQL = _q("SELECT * FROM bridge_title_person")
CREW_CREDITS_SQL = _q("SELECT * FROM crew_credits")
PRINCIPAL_CREDITS_SQL = _q("SELECT * FROM principal_credits")
FACT_TITLE_PERFORMANCE_SQL = _q("SELECT * FROM fact_title_performance")
INFERRED_MEMBERS_SQL = _q("SELECT * FROM inferred_members")
REFERENCED_PEOPLE_SQL = _q("""
SELECT nconst, nconst IN (SELECT nconst FROM named) AS in_names FROM referenced
""")
ORPHAN_COUNT_SQL = _q("""
SELECT COUNT(*) FILTER (WHERE parentTconst IS NULL)::BIGINT AS orphan_episodes FROM dim_episode
""")
RATING_FEED_PARSE_SQL = _q("SELECT * FROM rating_parsed")
REJECTED_RATING_LINES_SQL = _q("""
SELECT file_name, line_no, line, field_count FROM rating_fields WHERE field_count > 3
""")
TITLE_FACTS_WIDE_SQL = _q("""
SELECT tconst, primaryTitle, titleType, runtimeMinutes, startYear, decade, era, averageRating, numVotes
FROM title_rows
""")
EPISODE_FACTS_WIDE_SQL = _q("""
SELECT e.episodeTconst, own.primaryTitle AS episode_title, e.parentTconst,
       par.primaryTitle AS series_title, e.seasonNumber, e.episodeNumber,
       f.startYear, f.averageRating, f.numVotes
FROM dim_episode e JOIN fact_title_performance f ON f.tconst = e.episodeTconst
JOIN dim_title own ON own.tconst = e.episodeTconst
JOIN dim_title par ON par.tconst = e.parentTconst
""")
RATING_BINS_SQL = _q("""
SELECT tconst, averageRating,
       CASE WHEN averageRating < 2 THEN 'Very Low' WHEN averageRating < 4 THEN 'Low'
            WHEN averageRating < 6 THEN 'Mid' WHEN averageRating < 8 THEN 'High'
            ELSE 'Very High' END AS rating_bin
FROM fact_title_performance
""")

GENRE_RATING_ASSOCIATION_SQL = _association("all_time")
GENRE_RATING_ASSOCIATION_BY_ERA_SQL = _association("era")
CONTINGENCY_MARGINS_SQL = _q(_cells("era") + """
SELECT time_period, 'genre' AS margin, genre AS label, SUM(observed)::BIGINT AS total FROM c GROUP BY ALL
UNION ALL
SELECT time_period, 'rating_bin', rating_bin, SUM(observed)::BIGINT FROM c GROUP BY ALL
UNION ALL
SELECT time_period, 'grand', NULL, SUM(observed)::BIGINT FROM c GROUP BY ALL
""")
EXPECTED_MATRIX_SQL = _q(_cells("era") + """
, rt AS (SELECT time_period, genre, SUM(observed) AS row_total FROM c GROUP BY ALL),
ct AS (SELECT time_period, rating_bin, SUM(observed) AS col_total FROM c GROUP BY ALL),
gt AS (SELECT time_period, SUM(observed) AS grand_total FROM c GROUP BY ALL)
SELECT rt.time_period, rt.genre, ct.rating_bin, coalesce(c.observed, 0)::BIGINT AS observed,
       round(row_total::DOUBLE * col_total::DOUBLE / grand_total::DOUBLE, 2) AS expected
FROM rt JOIN ct USING (time_period) JOIN gt USING (time_period)
LEFT JOIN c ON c.time_period = rt.time_period AND c.genre = rt.genre AND c.rating_bin = ct.rating_bin
""")
TOP_CONTRIBUTIONS_SQL = _q(_cells("decade") + """
, dims AS (SELECT time_period, COUNT(DISTINCT genre) AS r, COUNT(DISTINCT rating_bin) AS k
           FROM c GROUP BY ALL)
SELECT time_period, genre, rating_bin, observed, round(ex, 2) AS expected,
       round((observed - ex) * (observed - ex) / ex, 4) AS contribution,
       (row_number() OVER (PARTITION BY time_period
            ORDER BY round((observed - ex) * (observed - ex) / ex, 4) DESC, genre, rating_bin))::INTEGER AS position
FROM e JOIN dims USING (time_period) WHERE (r - 1) * (k - 1) > 0
QUALIFY position <= 10
""")
CONTINGENCY_CROSSTAB_SQL = _q(_cells("era") + """
, a AS (SELECT genre, rating_bin, time_period, observed, round(ex, 2) AS expected FROM e),
g AS (
  SELECT time_period, genre,
         coalesce(SUM(observed) FILTER (WHERE rating_bin = 'Very Low'), 0)::BIGINT AS obs_very_low,
         coalesce(SUM(observed) FILTER (WHERE rating_bin = 'Low'), 0)::BIGINT AS obs_low,
         coalesce(SUM(observed) FILTER (WHERE rating_bin = 'Mid'), 0)::BIGINT AS obs_mid,
         coalesce(SUM(observed) FILTER (WHERE rating_bin = 'High'), 0)::BIGINT AS obs_high,
         coalesce(SUM(observed) FILTER (WHERE rating_bin = 'Very High'), 0)::BIGINT AS obs_very_high,
         coalesce(SUM(expected) FILTER (WHERE rating_bin = 'Very Low'), 0)::DOUBLE AS exp_very_low,
         coalesce(SUM(expected) FILTER (WHERE rating_bin = 'Low'), 0)::DOUBLE AS exp_low,
         coalesce(SUM(expected) FILTER (WHERE rating_bin = 'Mid'), 0)::DOUBLE AS exp_mid,
         coalesce(SUM(expected) FILTER (WHERE rating_bin = 'High'), 0)::DOUBLE AS exp_high,
         coalesce(SUM(expected) FILTER (WHERE rating_bin = 'Very High'), 0)::DOUBLE AS exp_very_high,
         SUM(observed)::BIGINT AS obs_total
  FROM a GROUP BY ALL
)
SELECT * FROM g
UNION ALL
SELECT time_period, 'Total', SUM(obs_very_low)::BIGINT, SUM(obs_low)::BIGINT, SUM(obs_mid)::BIGINT,
       SUM(obs_high)::BIGINT, SUM(obs_very_high)::BIGINT, SUM(exp_very_low), SUM(exp_low),
       SUM(exp_mid), SUM(exp_high), SUM(exp_very_high), SUM(obs_total)::BIGINT
FROM g GROUP BY time_period
""")

RUNTIME_TRENDS_BY_DECADE_SQL = _q(_runtime("decade"))
RUNTIME_TRENDS_GENRE_FILTER_SQL = _q(_runtime("CAST(year AS VARCHAR)", genre_filter=True))
RUNTIME_TRENDS_ORDERED_SQL = _q(f"""
, t AS ({_runtime('era')})
SELECT *, (row_number() OVER (ORDER BY time_period DESC, titleType ASC))::INTEGER AS position FROM t
""")
RUNTIME_PIVOT_SQL = _q(f"""
, t AS ({_runtime('decade')})
SELECT time_period,
""" + ",\n".join(
    f"  max(avg_runtime) FILTER (WHERE titleType = '{tt}') AS {tt}"
    for tt in ["tvEpisode", "movie", "short", "video", "tvMovie", "tvSeries", "tvMiniSeries",
               "tvSpecial", "videoGame", "tvShort"]
) + "\nFROM t GROUP BY time_period\n")

GENRE_ENGAGEMENT_SQL = _engagement()
GENRE_ENGAGEMENT_FILTERED_SQL = _engagement(
    f"{ci('titleType')} IN ('movie', 'tvmovie') AND averageRating >= 7.0 AND numVotes >= 100 "
    "AND numVotes <= 100000 AND runtimeMinutes >= 60 AND runtimeMinutes <= 180"
)
GENRE_ENGAGEMENT_WHERE_SQL = _engagement(
    f"{ci('titleType')} <> 'tvepisode' AND primaryTitle ILIKE '%river%' "
    "AND startYear BETWEEN 1990 AND 2009 AND runtimeMinutes IS NOT NULL "
    f"AND {ci('genreName')} NOT IN ('adult', 'short')"
)
GENRE_ENGAGEMENT_BY_TYPE_SQL = _engagement(keys="genreName, titleType")
GENRE_ENGAGEMENT_BY_DECADE_SQL = _q(f"""
SELECT genreName, decade AS time_period, SUM(numVotes)::BIGINT AS total_votes,
       COUNT(DISTINCT tconst)::BIGINT AS title_count, {mean_whole('numVotes')} AS avg_votes_per_title,
       {mean_rating()} AS avg_rating,
       (row_number() OVER (PARTITION BY decade ORDER BY SUM(numVotes) DESC NULLS LAST, genreName))::INTEGER AS rn
FROM genre_rows GROUP BY genreName, decade QUALIFY rn <= 10
""")
VOTES_PIVOT_SQL = _q(f"""
, r AS (
  SELECT genreName, decade AS time_period, SUM(numVotes)::BIGINT AS total_votes,
         row_number() OVER (PARTITION BY decade ORDER BY SUM(numVotes) DESC NULLS LAST, genreName) AS rn
  FROM genre_rows GROUP BY genreName, decade QUALIFY rn <= 10
),
pos AS (SELECT genreName, row_number() OVER (ORDER BY time_period DESC, rn, genreName) AS p FROM r),
chosen AS (SELECT genreName FROM pos GROUP BY genreName ORDER BY min(p) LIMIT 10),
periods AS (SELECT DISTINCT time_period FROM r)
SELECT p.time_period, c.genreName, coalesce(r.total_votes, 0)::BIGINT AS total_votes
FROM periods p, chosen c
LEFT JOIN r ON r.time_period = p.time_period AND r.genreName = c.genreName
""")
GENRE_VOTES_ROLLUP_SQL = _q("""
SELECT 'year' AS level, CAST(year AS VARCHAR) AS time_period, genreName,
       coalesce(SUM(numVotes), 0)::BIGINT AS total_votes, COUNT(DISTINCT tconst)::BIGINT AS title_count
FROM genre_rows GROUP BY ALL
UNION ALL
SELECT 'decade', decade, genreName, coalesce(SUM(numVotes), 0)::BIGINT, COUNT(DISTINCT tconst)::BIGINT
FROM genre_rows GROUP BY ALL
UNION ALL
SELECT 'era', era, genreName, coalesce(SUM(numVotes), 0)::BIGINT, COUNT(DISTINCT tconst)::BIGINT
FROM genre_rows GROUP BY ALL
""")

PERSON_PERFORMANCE_SQL = _person("director")
PERSON_PERFORMANCE_ONE_YEAR_BOUND_SQL = _person(
    "director", "(SELECT * FROM fact_title_performance WHERE timeKey IS NOT NULL)"
)
PERSON_PERFORMANCE_TITLES_ONCE_SQL = _person(
    "director", where=f"b.tconst IN (SELECT tconst FROM title_genres WHERE {ci('genreName')} IN ('drama', 'comedy'))"
)
ACTOR_PERFORMANCE_GENRE_FILTER_SQL = _person(
    "actor", f"(SELECT f.*, g.genreName FROM fact_title_performance f JOIN title_genres g USING (tconst) "
    f"WHERE {ci('g.genreName')} IN ('drama', 'comedy'))"
)
PERSON_PERFORMANCE_BY_GENRE_SQL = _q(f"""
, rows AS (
  SELECT b.nconst, f.tconst, f.averageRating, g.genreName
  FROM bridge_title_person b JOIN dim_title d ON d.tconst = b.tconst
  JOIN fact_title_performance f ON f.tconst = b.tconst JOIN title_genres g ON g.tconst = b.tconst
  WHERE {ci('b.category')} = 'writer'
), agg AS (SELECT nconst, genreName, {_PERSON_MEASURES} FROM rows GROUP BY ALL)
SELECT a.nconst, p.primaryName, a.genreName, a.avg_rating, a.total_titles,
       (row_number() OVER (PARTITION BY genreName ORDER BY avg_rating DESC NULLS LAST,
                           total_titles DESC, nconst))::INTEGER AS rn
FROM agg a JOIN dim_person p USING (nconst) QUALIFY rn <= 10
""")
PERSON_PERFORMANCE_BY_ERA_SQL = _q(f"""
, rows AS (
  SELECT b.nconst, f.tconst, f.averageRating, t.era
  FROM bridge_title_person b JOIN dim_title d ON d.tconst = b.tconst
  JOIN fact_title_performance f ON f.tconst = b.tconst JOIN dim_time t ON t.timeKey = f.timeKey
  WHERE {ci('b.category')} = 'actress'
), agg AS (SELECT nconst, era AS time_period, {_PERSON_MEASURES} FROM rows GROUP BY ALL
           HAVING COUNT(DISTINCT tconst) >= 3)
SELECT a.nconst, p.primaryName, a.time_period, a.avg_rating, a.total_titles,
       (row_number() OVER (PARTITION BY time_period ORDER BY avg_rating DESC NULLS LAST,
                           total_titles DESC, nconst))::INTEGER AS rn
FROM agg a JOIN dim_person p USING (nconst) QUALIFY rn <= 10
""")
DISPLAY_FORMAT_SQL = PERSON_PERFORMANCE_SQL.replace(
    "SELECT a.nconst, p.primaryName, a.avg_rating, a.total_titles",
    "SELECT a.nconst, CASE WHEN coalesce(p.primaryName, '') = '' THEN a.nconst ELSE p.primaryName END "
    "AS display_name, coalesce(printf('%.2f', a.avg_rating), 'N/A') AS rating_text, "
    "CAST(a.total_titles AS VARCHAR) AS titles_text",
)

TV_SERIES_ENGAGEMENT_SQL = _series()
TV_SERIES_GENRE_FILTER_SQL = _series(f"{ci('genreName')} IN ('comedy', 'music')", _EPISODE_GENRES)
TV_SERIES_NAME_SEARCH_SQL = _series(f"contains({ci('series_title')}, 'lantern')")
TV_SERIES_COMPLETION_SQL = _series("series_endYear IS NOT NULL")
TV_SERIES_ENGAGEMENT_BY_GENRE_SQL = _q(f"""
SELECT parentTconst AS series_id, series_title, genreName, {_SERIES_MEASURES},
       (row_number() OVER (PARTITION BY genreName ORDER BY SUM(numVotes) DESC NULLS LAST,
                           parentTconst))::INTEGER AS rn
FROM {_EPISODE_GENRES} GROUP BY parentTconst, series_title, genreName QUALIFY rn <= 10
""")
TV_SEASON_ENGAGEMENT_SQL = _season()
TV_SEASON_FILTER_SQL = _season("seasonNumber = 1")
TV_EPISODE_ENGAGEMENT_SQL = _q("""
SELECT episodeTconst, episode_title, series_title, seasonNumber, episodeNumber,
       numVotes::BIGINT AS total_votes, averageRating::DOUBLE AS avg_rating
FROM episode_rows ORDER BY numVotes DESC NULLS LAST, episodeTconst LIMIT 10
""")
TV_EPISODE_BY_DECADE_SQL = _q("""
SELECT episodeTconst, episode_title, series_title, seasonNumber, episodeNumber, t.decade AS time_period,
       numVotes::BIGINT AS total_votes, averageRating::DOUBLE AS avg_rating,
       (row_number() OVER (PARTITION BY t.decade ORDER BY numVotes DESC NULLS LAST, episodeTconst))::INTEGER AS rn
FROM episode_rows r JOIN dim_time t USING (timeKey) QUALIFY rn <= 10
""")
EPISODE_LABELS_SQL = _q("""
, top AS (SELECT * FROM episode_rows ORDER BY numVotes DESC NULLS LAST, episodeTconst LIMIT 10)
SELECT episodeTconst, coalesce(series_title, '') || ' '
       || coalesce('S' || lpad(CAST(seasonNumber AS VARCHAR), greatest(2, length(CAST(seasonNumber AS VARCHAR)))::INTEGER, '0'), '')
       || coalesce('E' || lpad(CAST(episodeNumber AS VARCHAR), greatest(2, length(CAST(episodeNumber AS VARCHAR)))::INTEGER, '0'), '')
       AS label
FROM top
""")
TV_SERIES_SEASON_TOTALS_SQL = _q("""
SELECT parentTconst AS series_id, 'series' AS level, NULL::INTEGER AS seasonNumber,
       coalesce(SUM(numVotes), 0)::BIGINT AS total_votes, COUNT(DISTINCT episodeTconst)::BIGINT AS episode_count
FROM episode_rows GROUP BY parentTconst
UNION ALL
SELECT parentTconst, 'season', seasonNumber, coalesce(SUM(numVotes), 0)::BIGINT,
       COUNT(DISTINCT episodeTconst)::BIGINT
FROM episode_rows GROUP BY parentTconst, seasonNumber
""")

FULL_REFRESH_SQL = _q("""
SELECT 'dim_time' AS table_name, COUNT(*)::BIGINT AS row_count FROM dim_time
UNION ALL SELECT 'dim_title', COUNT(*) FROM dim_title
UNION ALL SELECT 'dim_genre', COUNT(*) FROM dim_genre
UNION ALL SELECT 'dim_person', COUNT(*) FROM dim_person
UNION ALL SELECT 'dim_episode', COUNT(*) FROM dim_episode
UNION ALL SELECT 'bridge_title_genre', COUNT(*) FROM bridge_title_genre
UNION ALL SELECT 'bridge_title_person', COUNT(*) FROM bridge_title_person
UNION ALL SELECT 'fact_title_performance', COUNT(*) FROM fact_title_performance
""")

STREAMING_GENRE_VOTES_SQL = _q("""
SELECT g.genreName, SUM(f.numVotes)::BIGINT AS total_votes, COUNT(DISTINCT f.tconst)::BIGINT AS title_count
FROM fact_title_performance f JOIN title_genres g USING (tconst) GROUP BY g.genreName
""")
RATING_STREAM_LATEST_SQL = _q("""
SELECT tconst, averageRating, numVotes, file_name, line_no FROM rating_latest
""")

_PROFILE_COLUMNS = {
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                     "startYear", "endYear", "runtimeMinutes", "genres"],
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"],
    "title_crew": ["tconst", "directors", "writers"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
}
_RATING_KEPT = "(SELECT f[1] AS tconst, f[2] AS averageRating, f[3] AS numVotes FROM rating_fields WHERE field_count <= 3)"


def missing_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


NULL_TOKEN_PROFILE_SQL = _q("\n" + "\nUNION ALL\n".join(
    [f"SELECT '{feed}' AS feed, '{c}' AS column_name, COUNT(*) FILTER (WHERE {missing_sql(c)})::BIGINT AS missing_count, "
     f"COUNT(*)::BIGINT AS row_count FROM {feed}"
     for feed, cols in _PROFILE_COLUMNS.items() for c in cols]
    + [f"SELECT 'rating_lines', '{c}', COUNT(*) FILTER (WHERE {missing_sql(c)})::BIGINT, COUNT(*)::BIGINT "
       f"FROM {_RATING_KEPT}" for c in ["tconst", "averageRating", "numVotes"]]
))

_NUMERIC = [("title_basics", "isAdult"), ("title_basics", "startYear"), ("title_basics", "endYear"),
            ("title_basics", "runtimeMinutes"), ("name_basics", "birthYear"), ("name_basics", "deathYear"),
            ("title_principals", "ordering"), ("title_episode", "seasonNumber"),
            ("title_episode", "episodeNumber")]
BAD_VALUE_COUNTS_SQL = _q("\n" + "\nUNION ALL\n".join(
    [f"SELECT '{feed}' AS feed, '{c}' AS column_name, COUNT(*) FILTER (WHERE NOT {missing_sql(c)} "
     f"AND NOT regexp_full_match({c}, {_lit(_NUM)}))::BIGINT AS bad_count FROM {feed}"
     for feed, c in _NUMERIC]
    + [f"SELECT 'rating_lines', '{c}', COUNT(*) FILTER (WHERE NOT {missing_sql(c)} "
       f"AND NOT regexp_full_match({c}, {_lit(_NUM)}))::BIGINT FROM {_RATING_KEPT}"
       for c in ["averageRating", "numVotes"]]
))


def _dupes(table: str, keys: list[str]) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    k = ", ".join(keys)
    return (f"(SELECT coalesce(SUM(n) FILTER (WHERE ({null}) OR n > 1), 0)::BIGINT "
            f"FROM (SELECT {k}, COUNT(*) AS n FROM {table} GROUP BY {k}))")


_PKS = [("dim_time", ["timeKey"]), ("dim_title", ["tconst"]), ("dim_genre", ["genreKey"]),
        ("dim_person", ["nconst"]), ("dim_episode", ["episodeTconst"]),
        ("bridge_title_genre", ["tconst", "genreKey"]),
        ("bridge_title_person", ["tconst", "nconst", "category"]),
        ("fact_title_performance", ["tconst"])]
KEY_AUDIT_SQL = _q("\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'primary_key' AS check_name, '{'+'.join(k)}' AS column_names, "
     f"{_dupes(t, k)} AS violations" for t, k in _PKS]
    + [f"SELECT '{t}', 'unique', '{c}', {_dupes(t, [c])}" for t, c in [("dim_time", "year"), ("dim_genre", "genreName")]]
    + [f"SELECT '{t}', 'not_null', '{c}', (SELECT COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM {t})"
       for t, c in [("dim_time", "year"), ("dim_genre", "genreName")]]
))
_FKS = [("dim_episode", "episodeTconst", "dim_title", "tconst"),
        ("dim_episode", "parentTconst", "dim_title", "tconst"),
        ("bridge_title_genre", "tconst", "dim_title", "tconst"),
        ("bridge_title_genre", "genreKey", "dim_genre", "genreKey"),
        ("bridge_title_person", "tconst", "dim_title", "tconst"),
        ("bridge_title_person", "nconst", "dim_person", "nconst"),
        ("fact_title_performance", "tconst", "dim_title", "tconst"),
        ("fact_title_performance", "timeKey", "dim_time", "timeKey")]
FOREIGN_KEY_AUDIT_SQL = _q("\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rt}' AS referenced_table, "
    f"(SELECT COUNT(*)::BIGINT FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {rt})) AS dangling"
    for t, c, rt, rc in _FKS
))


ALL = {name[:-4].lower(): value for name, value in dict(globals()).items()
       if name.endswith("_SQL") and isinstance(value, str)}
