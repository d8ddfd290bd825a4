"""The byte network: its gradient, its accuracy on documents it never saw, and odd texts."""

from __future__ import annotations

import numpy as np

from reelstar.llm import jobs, quality


def test_gradient_matches_differences():
    r = np.random.default_rng(2)
    texts = [bytes(r.integers(97, 105, n).tolist()) for n in (0, 3, 300, 900)]
    good = np.array([0.0, 1, 1, 0])
    net = quality.fit(texts, good)
    loss = lambda: -np.mean(np.log(np.where(good == 1, p := quality.score(net, texts), 1 - p)))
    for x, g in zip(net.arrays(), quality.gradient(net, texts, good).arrays()):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, step = x[at], 1e-3
        x[at] = kept + step
        above = loss()
        x[at] = kept - step
        slope = (above - loss()) / (2 * step)
        x[at] = kept
        assert abs(slope - g[at]) < 0.05 * abs(g[at]) + 1e-4


def test_score_does_not_depend_on_neighbours():
    net = quality.fit([b"good words here", b"!!!! ####"], np.array([1.0, 0.0]))
    texts = [b"", b"a" * 255, b"some words " * 5_000, b"x"]
    alone = [quality.score(net, [t])[0] for t in texts]
    assert np.allclose(quality.score(net, texts), alone, atol=1e-6)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = jobs.read(spark, folder, "labels")
    rows = jobs.document_quality(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    for kind in (0, 1):
        found = [r["predicted"] == kind for r in rows if r["quality"] == kind]
        assert sum(found) >= 0.95 * len(found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "x" * 100_000, 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    rows = quality.document_quality(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in quality.document_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.document_quality(docs.limit(0), labels).count() == 0
