"""Token alignment against a plain comparison of all token ends and all token pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstar.llm import alignment, jobs

# Invented texts: special tokens' names, wide blanks, signs outside both vocabularies, copies, a long text.
TEXTS = ["The cat's hat, and 12 more.", None, "", "  two  blanks \n and lines\n\n", "<|endoftext|> <s> x </s>", "a▁b", " ",
         "日本語 😀 naïve", "xyz" * 400, "The cat's hat, and 12 more.", "tokenization of The hat" * 3, "end blank ", "word " * 9_000]


def test_shared_ends_match_sets():
    r = random.Random(4)
    for turn in range(200):
        last = r.randint(1, 60)
        a, b = (np.array(sorted({*r.sample(range(1, last + 1), r.randint(1, last)), last})) for _ in "ab")
        found = alignment.shared_ends(a, b, np.array([0]), np.array([len(a)]))
        assert a[found].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def expected(texts):
    """Every document's tokens, groups and links, by comparing all ends and all pairs of tokens."""
    with open(jobs.vocabulary_path(), encoding="utf-8") as f, open(jobs.pieces_path(), "rb") as g:
        both = alignment.Tokenizers(f.read(), g.read())
    plain = Tokenizer.from_file(jobs.vocabulary_path())
    plain.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = plain.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        sides = [[table[i] for i in ids] for ids, table in ((a, both.a_bytes), (b, both.b_bytes))]
        if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
            rows.append(([], [], "", []))
            continue
        ends = [[*accumulate(map(len, s))] for s in sides]
        cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
        inside = lambda ids, at, low, high: ",".join(str(i) for i, e in zip(ids, at) if low < e <= high)
        groups = ";".join(f"{inside(a, ends[0], *cut)}|{inside(b, ends[1], *cut)}" for cut in zip(cuts, cuts[1:])) \
            if len(text) < 5_000 else None
        starts = [[0, *e[:-1]] for e in ends]
        pairs, low = [], 0
        for i, s, e in zip(a, starts[0], ends[0]):
            while ends[1][low] <= s:
                low += 1
            k = low
            while k < len(b) and starts[1][k] < e:
                pairs.append((i, b[k]))
                k += 1
        rows.append((a, b, groups, pairs))
        counts.update(set(pairs))
    return rows, counts


@pytest.mark.parametrize("looked_up", [200_000, 3])
def test_statistics_match_brute_force(spark, monkeypatch, looked_up):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", looked_up)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, a string, n_a int")
    got = {r["doc_id"]: r for r in alignment.alignment_statistics(docs, jobs.vocabulary_path(), jobs.pieces_path()).collect()}
    rows, counts = expected(TEXTS)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    assert len(got) == len(TEXTS)
    for i, (a, b, groups, pairs) in enumerate(rows):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_links"]) == (len(a), len(b), len(pairs))
        assert r["count_sum"] == sum(counts[p] for p in pairs)
        assert r["n_best"] == sum(counts[p] == most[p[0]] for p in pairs)
        if groups is not None:
            assert r["groups_sha256"] == (sha256(groups.encode()).hexdigest() if groups else "")
            assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)


def test_aligned_lists(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS[:4])], "doc_id long, text string")
    for r in alignment.align(docs, jobs.vocabulary_path(), jobs.pieces_path()).collect():
        assert len(r["a_cuts"]) == len(r["b_cuts"])
        assert (r["a_cuts"] or [0])[-1] == len(r["a_ids"]) and (r["b_cuts"] or [0])[-1] == len(r["b_ids"])
    assert alignment.alignment_statistics(docs.limit(0), jobs.vocabulary_path(), jobs.pieces_path()).count() == 0
