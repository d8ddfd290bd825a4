"""The text operators on small invented documents, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import zipfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelstar.llm import (
    archive, bpe, chunk_dedup, decontamination, exact_dedup, extraction, jobs, language, ngram_join, passage_dedup,
    run_index,
)

DOCS = "doc_id long, text string, lang string, doc string, row long"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # Invented texts: copies, near copies, nulls, an empty and a one-word text, a repeated row.
    base = words(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [(1, base), (2, base.replace(" ", "\t\n", 5)), (3, near), (4, words(2, 150)), (5, None), (6, ""),
             (7, "word"), (8, words(3, 60) + " " + words(4, 80)), (9, words(4, 80)), (9, words(4, 80)), (None, words(5, 90))]
    return spark.createDataFrame([(i, t, "xx", "extra", 0) for i, t in texts], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs):
    found = exact_dedup.mark_exact_duplicates(docs)
    rows = by_id(found)
    assert found.count() == 11
    assert (rows[2]["keep_id"], rows[2]["group_size"], rows[2]["kept"]) == (1, 2, False)
    assert rows[6]["keep_id"] == 5 and rows[None]["kept"]
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 8
    assert exact_dedup.mark_exact_duplicates(docs.limit(0)).count() == 0


def test_buckets_stay_small_when_few_ids_are_low(spark, monkeypatch):
    def group_sizes(history, incoming):
        both = pd.concat([history, incoming])
        return both.head(1).assign(copies=len(both))

    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 50)
    monkeypatch.setattr(exact_dedup, "_look_up", group_sizes)
    docs = spark.createDataFrame([(i and 10_000 + i, words(i, 5)) for i in range(1000)], "doc_id long, text string")
    sizes = [r["group_size"] for r in exact_dedup.mark_exact_duplicates(docs).collect()]
    assert len(sizes) > 10 and max(sizes) < 150


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64))
    levels = exact_dedup.build_perfect_hash(keys)
    assert sorted(exact_dedup.slot_numbers(levels, keys)) == list(range(len(keys)))


def test_near_duplicates(docs):
    rows = by_id(ngram_join.near_duplicates(docs))
    assert [rows[i]["class_id"] for i in (1, 2, 3, 4, 5, 6, 7, None)] == [1, 1, 1, 4, 5, 6, 7, None]
    assert rows[1]["n_links"] == rows[3]["n_links"] == 1 and rows[1]["n_copies"] == 2
    assert ngram_join.drop_near_duplicates(docs).columns == docs.columns
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicate_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)  # several blocks for the one large group
    r, base, texts = random.Random(5), words(9, 120).split(), []
    for i in range(40):
        own = list(base)
        for k in r.sample(range(120), r.randint(0, 4)):
            own[k] = f"w{i}x{k}"
        texts.append(" ".join(own))
    sets = [set(ngram_join.shingle_set(t).tolist()) for t in texts]
    kinds = {frozenset(s) for s in sets}
    want = {i: sum(s != frozenset(a) and len(a & s) >= 0.8 * len(a | s) for s in kinds) for i, a in enumerate(sets)}
    got = by_id(ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {i: x["n_links"] for i, x in got.items()} == want


def test_each_shingle_set_fetches_one_text_without_ids(spark, monkeypatch):
    fetched, by_key, base = [], ngram_join.by_key, words(70, 120)

    def counted(df, *keys):
        if "text" in df.columns:
            fetched.append(df.count())
        return by_key(df, *keys)

    monkeypatch.setattr(ngram_join, "by_key", counted)
    docs = spark.createDataFrame([(None, f"{base} end{i}") for i in range(12)], "doc_id long, text string")
    assert [r["n_links"] for r in ngram_join.near_duplicates(docs).collect()] == [11] * 12
    assert fetched == [12]


def test_repeated_passages_and_chunks(spark):
    shared = f"{words(20, 12)}. {words(21, 15)}."
    lines = "\n".join(words(30 + i, 6) for i in range(12))
    rows = [(1, f"{words(22, 9)}. {shared} End.", 0), (2, f"{words(23, 11)}. {shared} {words(24, 10)}.", 0), (3, None, 0),
            (4, f"first\n{lines}"), (5, f"other start\nand more\n{lines}")]
    docs = spark.createDataFrame([(*r[:2], 0) for r in rows], "doc_id long, text string, removed int")
    cut = by_id(passage_dedup.drop_repeated_passages(docs))
    assert cut[1]["text"] == rows[0][1] and cut[3]["text"] is None
    assert cut[2]["text"] == f"{words(23, 11)}. {words(24, 10)}."
    assert [rows[1][1][s:e] for s, e, first in cut[2]["removed"]] == [f"{words(20, 12)}. ", f"{words(21, 15)}. "]
    chunks = by_id(chunk_dedup.drop_repeated_chunks(docs))
    assert chunks[4]["text"] == rows[3][1] and chunks[3]["text"] is None
    gone = sum(r["lines"] for r in chunks[5]["removed"])
    assert gone >= 4 and len(chunks[5]["text"].split("\n")) == 14 - gone


def test_short_sentences_of_a_repeated_passage_go(spark):
    # Invented dialogue and list; each sentence or line is far shorter than a passage to tell copies by.
    talk = "Who is it? Me. Come in then. No. Why not? It rains."
    items = "two eggs\n- - -\none onion\nsalt\nolive oil and bread\n"
    rows = [(1, f"{talk}\n{items}"), (2, f"{words(60, 9)}.\n{talk}\nNo. {words(61, 12)}."), (3, f"Buy this:\n{items}Salt"),
            (4, "No. " * 20), (5, f"{words(62, 9)}. {words(63, 3)}. {words(64, 9)}."),
            (6, f"{words(65, 9)}. {words(62, 9)}. {words(63, 3)}. {words(64, 9)}. It rains.")]
    got = by_id(passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1]["text"] == rows[0][1]
    assert got[2]["text"] == f"{words(60, 9)}.\nNo. {words(61, 12)}."
    assert got[3]["text"] == "Buy this:\nSalt"
    assert got[4]["text"] == "No. " * 8
    assert got[6]["text"] == f"{words(65, 9)}. It rains."
    for i, text in rows:
        ends = [0, *(r["end"] for r in got[i]["removed"])]
        starts = [*(r["start"] for r in got[i]["removed"]), len(text)]
        assert ends[:-1] <= starts[:-1] and "".join(text[a:b] for a, b in zip(ends, starts)) == got[i]["text"]


def test_short_runs_stay_when_long_ones_are_asked_for(spark):
    stock, long_one, more = f"{words(70, 9)}. ", f"{words(71, 12)}. ", f"{words(72, 11)}. "
    rows = [(1, stock + long_one + more), (2, f"{words(73, 9)}. {stock}{words(74, 9)}. {long_one}{more}{words(75, 9)}."),
            (3, f"{words(76, 10)}. {stock}"), (4, ""), (5, None), (None, long_one + more)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(passage_dedup.drop_repeated_passages(table, shortest=20))
    assert got[2]["text"] == f"{words(73, 9)}. {stock}{words(74, 9)}. {words(75, 9)}."
    assert len(got[2]["removed"]) == 2 and {r["first_id"] for r in got[2]["removed"]} == {1}
    assert got[None]["text"] == "" and got[5]["text"] is None
    assert all(got[i]["text"] == text and not got[i]["removed"] for i, text in rows if i in (1, 3, 4, 5))
    assert passage_dedup.drop_repeated_passages(table.limit(0)).count() == 0


def test_every_repeated_run_of_two_lines_goes(spark):
    r, rows, want = random.Random(6), [], {}
    for i in range(0, 80, 2):
        run = [words(1000 + 50 * i + k, 5) for k in range(r.randint(2, 6))]
        own = [[words(9000 + 50 * i + 10 * j + k, 5) for k in range(r.randint(0, 3))] for j in range(4)]
        rows += [(i, "\n".join(own[0] + run + own[1])), (i + 1, "\n".join(own[2] + run + own[3]))]
        want[i], want[i + 1] = (rows[-2][1], []), ("\n".join(own[2] + own[3]), [(len(own[2]), len(run))])
    rows += [(100, "a\n\n\nb"), (101, "c\n\n\nd\na"), (102, "x\nx\nx\nx\nx")]
    want |= {100: (rows[-3][1], []), 101: (rows[-2][1], []), 102: ("x\nx", [(2, 3)])}
    got = by_id(chunk_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (x["text"], [tuple(y) for y in x["removed"]]) for i, x in got.items()} == want


def test_an_inserted_line_moves_only_nearby_boundaries(spark):
    lines = [words(20_000 + i, 5) for i in range(400)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines[:200] + ["an inserted line"] + lines[200:]))]
    found = chunk_dedup.content_chunks(spark.createDataFrame(rows, "doc_id long, text string")).filter("size(pairs) > 1")
    spans = {i: {(r["start"], r["end"]) for r in found.filter(f"doc_id = {i}").collect()} for i in (1, 2)}
    moved = {(a - (a > 200), b - (b > 200)) for a, b in spans[2]}
    changed = spans[1] ^ moved
    assert len(spans[1]) > 40 and len(changed) <= 4
    assert all(a <= 202 and b >= 198 for a, b in changed)


@pytest.mark.parametrize("digest_bytes", [chunk_dedup.DIGEST_BYTES, 1])
def test_repeated_runs_match_brute_force(spark, monkeypatch, digest_bytes):
    """With one-byte digests, which collide all the time, nothing may go that is not repeated."""
    monkeypatch.setattr(chunk_dedup, "DIGEST_BYTES", digest_bytes)
    r = random.Random(8)
    texts = ["\n".join(r.choice(["", "  ", *"abcdefghijklmnopqrst"]) for _ in range(r.randint(0, 40))) for _ in range(60)]
    texts += [texts[3], "\n".join("ab" * 30), None, ""]
    seen, want = {}, {}
    for i, text in enumerate(texts):
        filled = [(at, line) for at, line in enumerate((text or "").split("\n")) if line.strip()]
        want[i] = set()
        for (start, a), (end, b) in zip(filled, filled[1:]):
            first = seen.setdefault((a, b), (i, end))
            if first[0] != i or start > first[1]:
                want[i] |= set(range(start, end + 1))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = chunk_dedup.drop_repeated_chunks(table).collect()
    got = {row["doc_id"]: {k for at, n in row["removed"] for k in range(at, at + n)} for row in rows}
    assert got == want if digest_bytes > 1 else all(got[i] <= want[i] for i in want)
    for row in rows:
        if (text := texts[row["doc_id"]]) is not None:
            kept = [line for k, line in enumerate(text.split("\n")) if k not in got[row["doc_id"]]]
            assert row["text"] == "\n".join(kept)
    assert chunk_dedup.drop_repeated_chunks(table.limit(0)).count() == 0


def test_longest_repeats_match_brute_force():
    r = random.Random(3)
    for turn in range(60):
        pieces = list({bytes(r.choices(b"ab" if turn % 2 else b"abcd", k=r.randint(1, 18))) for _ in range(4)})
        starts = [p[i:] for p in pieces for i in range(len(p))]
        prefixes = Counter(s[:k] for s in starts for k in range(1, len(s) + 1))
        want = [[max((k for k in range(1, len(p) - i + 1) if prefixes[p[i:i + k]] > 1), default=0)
                 for i in range(len(p))] + [0] for p in pieces]
        assert [x.tolist() for x in run_index.longest_repeats(pieces)] == want


@pytest.mark.parametrize("crowd", [10_000, 0])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(run_index, "CROWD", crowd)
    shared = words(40, 120)
    texts = [words(41, 50) + shared + words(42, 90), words(43, 70) + shared[:500] + words(44, 9), "é" * 500, None,
             "ab" * 300, shared, words(45, 200)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(run_index.drop_repeated_strings(docs))
    for i, d in enumerate(data):
        gone = {k + j for k in range(len(d) - 399) if seen[d[k:k + 400]] > 1 for j in range(400)}
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(d) if k not in gone)


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame(
        [(1, "http://a.example/ x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "\r\n\r\nx"), (None, "u", "y")],
        "page_id long, url string, html string")
    found = {r["page_id"]: r for r in archive.archived_pages(pages).collect()}
    assert len(found) == 5 and found[2]["record_type"] == "revisit" and found[2]["refers_to"] == 1
    assert found[2]["payload_bytes"] == 9 and found[3]["payload_bytes"] == 0 and found[4]["payload_bytes"] == 5
    assert found[1]["payload_digest"] == archive.base32_sha1("<p>é</p>".encode())
    packages = archive.write_archive(pages, scratch)
    payloads = {r["page_id"]: r["payload"] for r in archive.read_archive(packages).collect()}
    assert bytes(payloads["4"]) == b"\r\n\r\nx" and payloads["2"] is None


def test_zip_directory_with_wide_fields(scratch):
    path = f"{scratch}/a.zip"
    with zipfile.ZipFile(path, "w") as z:
        with z.open("big", "w", force_zip64=True) as f:
            f.write(b"abc")
        for i in range(66_000):  # more entries than the plain end record can count
            z.writestr(zipfile.ZipInfo(f"n{i}"), b"")
    system, name = archive.file_system(path)
    with system.open_input_file(name) as f:
        found = archive.members(f)
        start, size = found["big"]
        assert len(found) == 66_001 and archive._range(f, start, size) == b"abc"


def test_languages(spark, data_root):
    docs = jobs.read(spark, f"{data_root}/sf0.01", "documents")
    rows = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r["held_out"]]
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "the")], "doc_id long, text string")
    found = by_id(language.identify(odd, language.learn(docs)))
    assert [found[i]["lang_pred"] for i in (1, 2)] == ["und", "und"] and found[3]["lang_pred"] != "und"
    assert language.learn(docs.limit(0)).languages == ()


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, None, None), (3, "12 %", None), (4, "été", None)]
    for lang in (None, "und"):
        docs = spark.createDataFrame([(*r[:2], lang) for r in rows], "doc_id long, text string, lang string")
        assert set(by_id(corpus_pipeline.known_language(spark, docs, ""))) == {1, 4}


def test_decontamination(spark):
    item = words(50, 40).split()
    shuffled = " ".join(item[20:] + item[:20])
    docs = spark.createDataFrame(
        [(1, f"{words(51, 90)} {shuffled} {words(52, 9)}"), (2, words(53, 90)), (3, None), (4, " ".join(item[:12]))],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    rows = by_id(decontamination.mark_contaminated(docs, benchmark))
    assert [rows[i]["contaminated"] for i in (1, 2, 3, 4)] == [True, False, False, False] and rows[1]["items"] == ["7"]
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4}
    assert decontamination.mark_contaminated(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_page_text():
    page = """<head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><a href=x>Home</a></nav>
      <article><h1>A &amp; B</h1><p>One <b>bold</b>&nbsp;word<p>Two<br>lines <a href="y">link</a> and more words here</article>
      <div class="comments"><p>I liked this article a lot and will read it again.</div><!-- <p>no --><p hidden>none</p>"""
    assert extraction.main_text(page) == "A & B\nOne bold word\nTwo lines link and more words here"
    assert extraction.main_text(None) == extraction.main_text("<") [1:] == ""


def test_page_text_keeps_named_sections_and_links_of_the_article():
    page = """<body><div class="top-nav"><a href=x>Home</a></div><article><h1><a href="/a">A linked headline</a></h1>
      <h2 id="related-work">Related work</h2><section id="social-policy"><p>Policy text.</p></section><h2 id="comments">Comments</h2>
      <p class="search-method">How we searched.</p><ol><li><a href=s>First source</a><li><a href=t>Second source</a></ol>
      <div class="share"><a href=z>Post this</a></div><ul class="related-posts"><li><a href=q>Another page</a></ul></article>
      <ul><li><a href=m>More</a></ul>"""
    assert extraction.main_text(page).split("\n") == [
        "A linked headline", "Related work", "Policy text.", "Comments", "How we searched.", "First source", "Second source"]


def test_tokens_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    encoder, r = bpe.Encoder(vocabulary), random.Random(8)
    parts = ["the ", "a", "é", "  ", "\n", "'re", "12", "=-", "<|endoftext|>", "<|end", "ß", "　", "日本", "x" * 900, "²"]
    for turn in range(100):
        text = "".join(r.choices(parts, k=r.randint(0, 40))) if turn % 5 else (one := r.choice(parts)) * (6_000 // len(one))
        size = r.choice([1, 7, 5000]) if len(text) < 5000 else 5000
        ids = [i for part in encoder.encode(text[k:k + size] for k in range(0, len(text), size)) for i in part]
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(bpe.decode(np.array(ids, int), vocabulary.bytes_of)) == text


def test_token_columns(docs):
    rows = by_id(bpe.token_digests(docs, jobs.vocabulary_path()))
    assert rows[5]["n_tokens"] == 0 and rows[5]["decoded_sha256"] == rows[6]["decoded_sha256"]
