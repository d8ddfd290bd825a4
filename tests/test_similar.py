"""Similar titles of people with many titles: the right ones, without pairing all of their titles."""

from __future__ import annotations

import random

from reelstar.plans.similar import compared_titles


def test_titles_of_busy_people_are_not_all_paired(spark, scratch):
    r, best = random.Random(5), 3
    # Invented titles: most share one of two busy people, and some share several.
    rows = [(f"tt{i:03}", "movie", r.choice([None, *range(9)]), sorted({r.choice("ab"), *r.sample("abcdefgh", r.randint(0, 3)), f"own{i}"}),
             sorted(r.sample(["Drama", "Music", "News"], r.randint(0, 2)))) for i in range(180)]
    titles = spark.createDataFrame(rows, "tconst string, kind string, numVotes int, people array<string>, genres array<string>")
    pairs = [tuple(p) for p in compared_titles(titles, best, 0).collect()]
    assert len({p[:2] for p in pairs}) == len(pairs) < 180 * 179 / 4

    def first(of: str, among) -> list:
        return sorted((p for p in among if p[0] == of), key=lambda p: (-p[3], p[2] is None, -(p[2] or 0), p[1]))[:best]

    every = []
    for t, _, _, people, genres in rows:
        for o, _, votes, others, kinds in rows:
            shared = len({*people} & {*others})
            both = shared + len({*genres} & {*kinds})
            if t != o and shared:
                every.append((t, o, votes, both / (len(people + genres + others + kinds) - both), shared))
    assert all(first(t[0], pairs) == first(t[0], every) for t in rows)
