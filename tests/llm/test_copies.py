"""Exact copies against a plain grouping, with ids that are numbers or text, repeated or missing."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from reelstar.llm import exact_dedup


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_copies_match_plain_grouping(spark, id_type):
    r = random.Random(8)
    texts = ["".join(r.choices("ab \t\n\x0b ", k=r.randint(0, 5))) for _ in range(300)] + [None] * 5
    r.shuffle(texts)
    ids = r.sample(range(10_000), len(texts))
    rows = [(i if id_type == "long" else f"doc-{i:05}", text) for i, text in zip(ids, texts)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, min(same), len(same), i == min(same), sha256(text.encode()).hexdigest())
            for text, same in groups.items() for i in same}
    table = spark.createDataFrame(rows, f"doc_id {id_type}, text string").repartition(6)
    got = exact_dedup.mark_exact_duplicates(table).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(x) for x in got.collect()} == want
    kept = exact_dedup.drop_exact_duplicates(table)
    assert {x["doc_id"] for x in kept.collect()} == {min(same) for same in groups.values()}
