"""Repeated passages against a plain search, with passages that a large share of all texts hold."""

from __future__ import annotations

import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql.types import LongType

from reelstar.llm import passage_dedup


def expected(rows):
    """The characters to cut from each text, by comparing all passages in order of rank."""
    copies = defaultdict(list)
    for doc, text in rows:
        for start, end, digest in passage_dedup.passages_of(text or ""):
            copies[digest].append((doc is None, doc or 0, start, end))
    cut = defaultdict(set)
    for places in copies.values():
        first = min(places)
        for place in places:
            if place[:2] != first[:2] or place[2] >= first[3]:
                cut[None if place[0] else place[1]].update(range(place[2], place[3]))
    return dict(cut)


@pytest.mark.parametrize("share", [1.0, 0.05, 0.001])
def test_repeated_passages_match_plain_search(spark, share):
    r = random.Random(5)
    sentences = [" ".join(r.choices(["elm", "oak", "ash", "fir", "yew"], k=r.randint(3, 14))) + "." for _ in range(150)]
    rows = []
    for i in range(120):
        own = [" ".join(r.choices(sentences, k=r.randint(0, 4))) for _ in range(3)]
        rows.append((i if i != 60 else None, "\n".join([own[0], *sentences[:3] * (i % 3), *own[1:]])))
    rows += [(200, ""), (201, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = defaultdict(set)
    for x in passage_dedup.repeated_passages(table, share).collect():
        span = set(range(x["start"], x["end"]))
        assert not span & got[x["doc_id"]]
        got[x["doc_id"]] |= span
    assert dict(got) == expected(rows)


def test_frequent_passages_are_found_whatever_the_batches(spark):
    common = "this notice stands at the end of every third text here."
    rows = [(f"text number {i} has words of its own and {i * 7} more. " + common * (i % 3 == 0),) for i in range(900)]
    for parts in (1, 12):
        found = passage_dedup.frequent_passages(spark.createDataFrame(rows, "text string").repartition(parts), 0.2)
        digests = {bytes(x["digest"]) for x in found.collect()}
        assert len(digests) <= 10 and passage_dedup.passages_of(common)[0][2] in digests
    assert passage_dedup.frequent_passages(spark.createDataFrame([], "text string")).count() == 0


def test_first_places_are_reported_for_frequent_passages_only():
    common = "this notice stands at the end of every text here."
    texts = [f"text number {i} has words of its own and {i * 7} more. {common}" for i in (12, 9)]
    frame = pd.DataFrame({"doc_id": ["12", "9"], "text_key": [1, 2], "text": texts})
    digest = passage_dedup.passages_of(common)[0][2]
    found = pd.concat(passage_dedup._first_passages(frozenset({digest}), LongType())([frame]))
    assert found.values.tolist() == [["9", 2, texts[1].index("this"), len(texts[1]), digest]]


def test_offsets_count_characters_of_the_text_before_lower_case():
    notice = "This notice stands at the end of every text."
    text = f"\u0130\u0130\u0130! {notice}"  # each of the first letters becomes two in lower case
    whole = {(start, end): digest for start, end, digest in passage_dedup.passages_of(text)}
    assert whole[text.index("This"), len(text)] == passage_dedup.passages_of(notice.upper())[0][2]
