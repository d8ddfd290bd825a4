"""The corpus pipeline as a whole, on invented documents."""

from __future__ import annotations

import random

import corpus_pipeline
from reelstar.llm import ngram_join


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n))


def test_each_class_keeps_one_row_without_usable_ids(spark):
    base = words(1, 120)
    # Near copies under null ids, a shared id, a repeated row, and texts without words.
    rows = [(None, f"{base} a"), (None, f"{base} b"), (None, f"{base} c"), (9, words(2, 80)), (9, words(3, 80)),
            (9, f"{words(3, 80)} end"), (4, words(4, 80)), (4, words(4, 80)), (5, None), (5, None), (6, "--")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, count int")
    kept = [tuple(r) for r in ngram_join.drop_near_duplicates(docs).collect()]
    texts = [t for _, t, _ in kept]
    assert len(kept) == 7 and sum(t is None for t in texts) == 2 and "--" in texts
    assert sum((t or "").startswith(base) for t in texts) == 1 and words(2, 80) in texts and texts.count(words(4, 80)) == 1
    assert sum((t or "").startswith(words(3, 80)) for t in texts) == 1


def test_run_keeps_clean_documents_and_encodes_them(spark, scratch):
    item, base = words(10, 60), words(11, 200)
    texts = {1: base, 2: base.replace(" ", "\n", 3), 3: f"{base} more", 4: f"{words(12, 50)} {item}", 5: None, 6: "12 %",
             7: words(13, 70), 8: "short text"}
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(rows) == {1, 7, 8} and all(r["lossless"] and r["n_tokens"] == len(r["ids"]) for r in rows.values())
    docs.limit(0).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
