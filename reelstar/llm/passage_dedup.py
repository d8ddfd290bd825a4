"""Repeated passages, by hashing lines, sentences and runs of short sentences.

Every line is hashed whole, so that a copied line is found whatever its sentences are, and so is
every sentence, so that a passage copied into the middle of a line is found too. A sentence or
line of under ``MIN_WORDS`` words is too common to tell copies by. It is hashed together with as
many of those after it, and again of those before it, as make up ``MIN_WORDS`` words. So every
passage of whole sentences with that many words is found in full, lists and dialogue included,
while a short sentence that is repeated on its own stays.

Passages are compared by a digest of their words in lower case. The occurrence of lowest rank
(smallest doc_id, then topmost) stays; the others are cut out of their texts, and their places in
the original text are reported.

A passage that very many documents share would bring all its copies to one task. So the most
frequent passages are found first, and their copies are dealt out over all tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from reelstar.llm.repeats import first_places, later_copies
from reelstar.llm.words import word_characters

MIN_WORDS = 8
FREQUENT_SHARE = 0.001  # of all passages; copies of those above it are spread over the tasks
UNIT = re.compile(r"[^\n.!?]*+(?:[.!?]++(?!\s)[^\n.!?]*+)*+(?:[.!?]++[^\S\n]*+)?+\n*+")


def _words_only(text: str) -> str:
    """The text in lower case, with a space for every character that belongs to no word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(word_characters()[codes], codes, np.uint32(32)).tobytes().decode("utf-32-le")


def _passages_in(text: str) -> tuple[list[int], list[int], list[bytes]]:
    """Starts, ends and digests of the passages to compare; a unit without words counts with its signs."""
    plain = _words_only(text)
    moved = len(plain) != len(text)  # a few letters become two in lower case
    places, keys, before = [0], [], [0]  # unit i spans places[i:i + 2] and follows before[i] words
    spans, line, start = set(), 0, 0
    for unit in UNIT.findall(text):
        if not unit:
            continue
        end = start + len(unit)
        words = (_words_only(unit) if moved else plain[start:end]).split()
        keys.append(" ".join(words) or unit.strip())
        places.append(end)
        before.append(before[-1] + len(words))
        start = end
        if unit[-1] == "\n":
            if before[-1] - before[line] >= MIN_WORDS:
                spans.add((line, len(keys)))
            line = len(keys)
    n = len(keys)
    if before[n] - before[line] >= MIN_WORDS:
        spans.add((line, n))
    first = last = 0
    for i in range(n):
        least = before[i] + MIN_WORDS
        while last <= n and before[last] < least:
            last += 1
        if last <= n:
            spans.add((i, last))
        most = before[i + 1] - MIN_WORDS
        if most >= 0:
            while before[first + 1] <= most:
                first += 1
            spans.add((first, i + 1))
    # All keys are encoded once, and each passage is a part of them.
    joined = " ".join(keys)
    data = joined.encode("utf-8", "surrogatepass")
    sizes = map(len, keys if joined.isascii() else (k.encode("utf-8", "surrogatepass") for k in keys))
    at = list(accumulate((size + 1 for size in sizes), initial=0))
    return ([places[i] for i, _ in spans], [places[j] for _, j in spans],
            [blake2b(data[at[i]:at[j] - 1], digest_size=16).digest() for i, j in spans])


def passages_of(text: str) -> list[tuple[int, int, bytes]]:
    """(start, end, digest) of every passage to compare; offsets count characters."""
    starts, ends, digests = _passages_in(text)
    return list(zip(starts, ends, digests))


def _passages(frames):
    for frame in frames:
        found = [_passages_in(text or "") for text in frame["text"]]
        if found:
            starts, ends, digests = zip(*found)
            rows = frame[["doc_id", "text_key"]].iloc[np.repeat(np.arange(len(frame)), [len(d) for d in digests])]
            yield rows.assign(start=list(chain(*starts)), end=list(chain(*ends)), digest=list(chain(*digests)))


def _first_passages(wanted: frozenset[bytes], id_type: DataType):
    """The first occurrence in each batch of every wanted digest."""
    comparable = int if isinstance(id_type, IntegralType) else float if isinstance(id_type, FractionalType) else str

    def first(frames):
        for frame in frames:
            least = {}
            for doc, key, text in zip(frame["doc_id"], frame["text_key"], frame["text"]):
                rank = (True, None, key) if doc is None else (False, comparable(doc), key)
                for start, end, digest in passages_of(text or ""):
                    if digest in wanted:
                        place = (rank, start, end, doc)
                        if digest not in least or place < least[digest]:
                            least[digest] = place
            rows = [(doc, rank[2], start, end, digest) for digest, (rank, start, end, doc) in least.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "start", "end", "digest"])

    return first


def _frequent(share: float):
    def count(frames):
        for frame in frames:
            counts = Counter(chain.from_iterable(_passages_in(text or "")[2] for text in frame["text"]))
            least = counts.total() * share / 2
            yield pd.DataFrame([(digest, n) for digest, n in counts.items() if n >= least], columns=["digest", "n"])

    return count


def frequent_passages(texts: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """At most ``2 / share`` digests, among them all that make up ``share`` of the passages or more.

    A batch of texts reports the digests that make up half of ``share`` in it, at most ``2 / share``.
    What it leaves out of any one digest is under half of ``share``. So a digest with ``share`` of all
    passages is reported for over half of ``share`` of them, which at most ``2 / share`` digests can be.
    """
    counts = texts.select("text").mapInPandas(_frequent(share), "digest binary, n long")
    return counts.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(
        int(2 / share)).select("digest")


def repeated_passages(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Later occurrences of repeated passages, none overlapping: ``doc_id, text_key, start, end, first_id``."""
    id_type = docs.schema["doc_id"].dataType
    # Ids travel as text: pandas would turn a whole-number column with nulls into floats.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")

    def passages(found) -> DataFrame:
        rows = texts.mapInPandas(found, "doc_id string, text_key long, start int, end int, digest binary")
        return rows.withColumn("doc_id", F.col("doc_id").cast(id_type))

    frequent = frozenset(bytes(r["digest"]) for r in frequent_passages(texts, frequent_share).collect())
    known = first_places(passages(_first_passages(frequent, id_type)))
    # Of passages that overlap, the later one is reported from where the earlier ones end.
    above = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end"), "first_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return later_copies(passages(_passages), known).withColumn("start", F.greatest("start", F.max("end").over(above))).filter(
        F.col("start") < F.col("end"))


def drop_repeated_passages(docs: DataFrame, shortest: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` less its repeated passages, and ``removed``: (start, end, first_id) of each.

    Repeated passages that follow each other without a gap make up one run. Runs of under
    ``shortest`` words stay, which spares stock sentences in texts that are otherwise their own.

    Offsets count characters of the original text; ``first_id`` is the first document that has the
    passage. A null text stays null. Rows that repeat both doc_id and text are treated as one and
    lose the same passages. An empty table gives an empty one. A column named ``removed`` is replaced.
    """
    above = Window.partitionBy("doc_id", "text_key").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("end").over(above), F.lit(True)).cast("int")
    runs = repeated_passages(docs).withColumn("apart", apart).withColumn("run", F.sum("apart").over(above)).groupBy(
        "doc_id", "text_key", "run").agg(F.array_sort(F.collect_list(F.struct("start", "end", "first_id"))).alias("run_spans"))
    gone = runs.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.array_sort(F.collect_list("run_spans")).alias("runs"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    rows = rows.join(gone, rows["doc_id"].eqNullSafe(gone["id"]) & (rows["text_key"] == gone["key"]), "left")

    def n_words(run: Column) -> Column:
        start, end = run[0]["start"], F.element_at(run, -1)["end"]
        return F.regexp_count(F.substring(F.col("doc.text"), start + 1, end - start), F.lit(r"(?U)\w+"))

    long_runs = F.flatten(F.filter("runs", lambda run: n_words(run) >= shortest))
    rows = rows.withColumn("removed", F.when(F.size(long_runs) > 0, long_runs))
    # The kept parts lie between the end of one removed passage and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["end"]))
    starts = F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.char_length("doc.text")))
    parts = F.zip_with(ends, starts, lambda a, b: F.substring(F.col("doc.text"), a + 1, b - a))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(parts, ""))
    none = F.array().cast(rows.schema["removed"].dataType)
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "removed")]
    return rows.select(*others, text.alias("text"), F.coalesce("removed", none).alias("removed"))
