"""The cube, rating features, search, influence, patterns and duplicate works against plain versions."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import influence, patterns, similar, works
from reelstar.plans.cube import ENGAGEMENT_CUBE_SQL
from reelstar.plans.features import RELEASE_FEATURES_SQL
from reelstar.plans.patterns import GENRE_PEOPLE_PATTERNS_SQL
from reelstar.plans.search import search, title_search_sql, write_index
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (jobs.engagement_cube, ENGAGEMENT_CUBE_SQL), (jobs.release_features, RELEASE_FEATURES_SQL),
    (jobs.genre_people_patterns, GENRE_PEOPLE_PATTERNS_SQL), (jobs.title_search, title_search_sql(jobs.SEARCHES))])
def test_equal_to_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, places=5, close=2e-5)


@pytest.mark.parametrize("busy_from", [similar.BUSY, 3, 0])
def test_similar_titles_equal_all_pairs(spark, sf001, busy_from):
    found = similar.similar_titles(jobs.warehouse(spark, sf001), busy_from=busy_from)
    assert_same_rows(found, similar.SIMILAR_TITLES_SQL, sf001)


def test_influence_solves_the_equations(spark, sf0001):
    wh = jobs.warehouse(spark, sf0001)
    votes = {r[0]: r[1] for r in wh.fact_title_performance.filter("numVotes > 0").select("tconst", "numVotes").collect()}
    edges = {(r[0], r[1]) for r in wh.bridge_title_person.select("tconst", "nconst").collect() if r[0] in votes}
    titles, people = (sorted({e[i] for e in edges}) for i in (0, 1))
    at, who = ({k: i for i, k in enumerate(x)} for x in (titles, people))
    links = np.zeros((len(titles), len(people)))
    for t, p in edges:
        links[at[t], who[p]] = 1
    to_people, to_titles = links / links.sum(1, keepdims=True), links / links.sum(0)
    v = np.array([votes[t] for t in titles], float)
    exact = np.linalg.solve(np.eye(len(titles)) - 0.85 * to_titles @ to_people.T, 0.15 * v / v.sum()) @ to_people
    found = {r["nconst"]: r["influence"] for r in jobs.person_influence(spark, sf0001).collect()}
    assert found.keys() == who.keys() and abs(sum(found.values()) - 1) < 1e-6
    assert max(abs(found[p] / exact[i] - 1) for p, i in who.items()) < 1e-3


def test_influence_is_the_same_however_many_people_count_as_busy(spark, sf0001):
    wh = jobs.warehouse(spark, sf0001)
    none, most = ({r["nconst"]: r["influence"] for r in influence.person_influence(wh, busy=b).collect()} for b in (1, 10 ** 9))
    assert none.keys() == most.keys() and max(abs(none[p] / most[p] - 1) for p in none) < 1e-9


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_matching_titles_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    # Invented names: each is an edited copy of another one, or short.
    names = ["".join(r.choice(list("ab c"), r.integers(1, 45))) for _ in range(40)]
    for i in range(260):
        name = list(names[r.integers(40)])
        for _ in range(r.integers(0, 4)):
            k = r.integers(len(name) + 1)
            name[k:k + r.integers(2)] = r.choice(list("abxy")) if r.integers(2) else ""
        names.append("".join(name))
    rows = [(f"tt{i}", str(r.choice(["movie", "short", "tvEpisode"])), n or "!", str(r.integers(2000, 2003))) for i, n in enumerate(names)]
    titles = spark.createDataFrame(rows, "tconst string, titleType string, primaryTitle string, startYear string")
    titles = titles.withColumns({c: F.lit("\\N") for c in ("originalTitle", "endYear", "runtimeMinutes", "genres")})
    directors = {t[0]: set(r.choice(["nm1", "nm2", "nm3"], 2).tolist()) for t in rows}
    crew = spark.createDataFrame([(t, ",".join(d), "\\N") for t, d in directors.items()], "tconst string, directors string, writers string")
    plain = {t[0]: " ".join(t[2].replace("!", " ").split()) for t in rows}
    want = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] != "tvEpisode" and abs(int(a[3]) - int(b[3])) <= 1
            and plain[a[0]] and plain[b[0]] and directors[a[0]] & directors[b[0]]
            and distance(plain[a[0]], plain[b[0]]) * 10 <= max(len(plain[a[0]]), len(plain[b[0]]))}
    got = {tuple(sorted(p)) for p in works.matching_titles(titles, crew).collect()}
    assert got == want and len(want) > 20


def test_search_index_is_reused_and_may_be_empty(spark, scratch):
    titles = spark.createDataFrame([("tt1", "Café au Lait"), ("tt2", "cafe"), ("tt3", "--")], "tconst string, primaryTitle string")
    write_index(titles, f"{scratch}/a")
    found = lambda *asked: [(r["search"], r["tconst"]) for r in search(spark, f"{scratch}/a", [*asked]).orderBy("search", "rn").collect()]
    assert found("CAFÉ") == [("CAFÉ", "tt2"), ("CAFÉ", "tt1")]
    assert found("lait", "none") == [("lait", "tt1")]
    write_index(titles.limit(0), f"{scratch}/b")
    assert search(spark, f"{scratch}/b", ["cafe"]).count() == 0


def test_patterns_need_five_titles(spark):
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    # Invented: four titles with the same genre and person, then a fifth.
    for titles, found in ((4, 0), (5, 1)):
        wh = SimpleNamespace(title_genres=frame([(f"t{i}", "Drama") for i in range(titles)], "tconst string, genreName string"),
                             bridge_title_person=frame([(f"t{i}", "nm1") for i in range(titles)], "tconst string, nconst string"))
        assert patterns.genre_people_patterns(wh).count() == found
