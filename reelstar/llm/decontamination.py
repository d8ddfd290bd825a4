"""Benchmark passages in documents, found by greedy string tiling.

A document and a test item are compared when they share a run of ``MIN_MATCH`` words.
The longest common run of words is marked as a tile, then the longest that overlaps no tile,
and so on. Its length is found by halving, with Karp-Rabin hashes of all windows of a length
in both texts; only windows of the current length are in memory, so that repetitive texts
take no more than others. The share of the item's words under tiles is its coverage, whatever
the order in which the document has them, so that a shuffled item is still found.

The benchmark is the query set: it is read in blocks of at most ``BLOCK_BYTES`` of text,
and each block meets all documents where they lie, without a shuffle of texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.words import mix, shingle_hashes, word_numbers

MIN_MATCH = 5
MIN_COVERAGE = 0.6
BLOCK_BYTES = 16 << 20


_BASE = 0x9E3779B97F4A7C15


class _Windows:
    """Hashes of all word windows of any length in the words that are still free."""

    def __init__(self, words: np.ndarray, free: np.ndarray):
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        inverse = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.append(np.uint64(0), np.cumsum(words * np.multiply.accumulate(powers)[:-1]))
        self.free = free
        self.measure()

    def measure(self) -> None:
        """How many free words follow each place without a gap."""
        taken = np.where(self.free, len(self.free), np.arange(len(self.free)))
        self.room = np.minimum.accumulate(taken[::-1])[::-1] - np.arange(len(self.free))

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the free windows of this length, and their hashes."""
        at = np.flatnonzero(self.room >= length)
        return at, mix((self.sums[at + length] - self.sums[at]) * self.inverse[at])


def _near(numbers: np.ndarray, shared: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The words in windows that both texts have, each stretch with one more word to end it."""
    inside = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(inside, np.flatnonzero(shared), 1)
    np.add.at(inside, np.flatnonzero(shared) + n, -1)
    free = np.cumsum(inside)[:-1] > 0
    kept = free | np.append(False, free[:-1])
    return numbers[kept], free[kept]


def coverage(item: np.ndarray, text: np.ndarray, n: int = MIN_MATCH) -> float:
    """The share of the item's words that greedy string tiling finds in the text."""
    if min(len(item), len(text)) < n:
        return 0.0
    a, b = shingle_hashes(item, n), shingle_hashes(text, n)
    left, right = _Windows(*_near(item, np.isin(a, b), n)), _Windows(*_near(text, np.isin(b, a), n))
    covered, longest = 0, len(item)
    while True:
        # Every part of a common run is one too: find the greatest length by halving.
        low, high = n - 1, min(longest, left.room.max(initial=0), right.room.max(initial=0))
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(left.of(middle)[1], right.of(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < n:
            return covered / len(item)
        longest = low
        (i, of_i), (j, of_j) = left.of(low), right.of(low)
        order = np.argsort(of_j, kind="stable")
        first, last = np.searchsorted(of_j[order], of_i), np.searchsorted(of_j[order], of_i, "right")
        following: dict[int, int] = {}  # per window content: the next place in the text to try
        end = 0
        for at, k, stop in zip(i.tolist(), first.tolist(), last.tolist()):
            if at < end or k == stop:
                continue
            place = following.get(k, k)
            while place < stop and not (right.free[j[order[place]]] and right.free[j[order[place]] + low - 1]):
                place += 1
            following[k] = place
            if place < stop:
                start = j[order[place]]
                left.free[at:at + low] = right.free[start:start + low] = False
                end, covered = at + low, covered + low
        left.measure()
        right.measure()


class TestItems:
    """A block of test items with an index from word windows to the items that have them."""

    def __init__(self, ids: list, texts: list, min_match: int = MIN_MATCH):
        self.n = min_match
        self.ids, self.items = ids, [word_numbers(t) for t in texts]
        seeds = [np.unique(shingle_hashes(x, min_match)) if len(x) >= min_match else x[:0] for x in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        every = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(every, kind="stable")
        self.seeds, self.owner = every[order], owner[order]
        # A bit per hash value's first 20 bits settles most windows without a search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.seeds >> np.uint64(44)).astype(np.int64)] = True

    def covered(self, text: str | None, least: float) -> list[tuple[int, float]]:
        """The items of which the text covers at least the share ``least``."""
        words = word_numbers(text)
        if len(words) < self.n or not len(self.seeds):
            return []
        windows = shingle_hashes(words, self.n)
        windows = np.unique(windows[self.maybe[(windows >> np.uint64(44)).astype(np.int64)]])
        low, high = np.searchsorted(self.seeds, windows), np.searchsorted(self.seeds, windows, "right")
        shared = np.bincount(np.concatenate([np.empty(0, np.int64), *(
            self.owner[a:b] for a, b in zip(low, high) if b > a)]).astype(np.int64), minlength=len(self.items))
        found = []
        for k in np.flatnonzero(shared):
            value = coverage(self.items[k], words, self.n)
            if value >= least:
                found.append((int(k), value))
        return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                      min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage`` of every test item that a document covers far enough.

    Items of fewer than ``min_match`` words cannot be told from chance and match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def run(frames, shared=shared):
            tests = TestItems(*shared.value, min_match)
            for frame in frames:
                hits = [(doc, tests.ids[k], value) for doc, text in zip(frame["doc_id"], frame["text"])
                        for k, value in tests.covered(text, min_coverage)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "coverage"])

        # Ids travel as text: pandas would turn a whole-number column with nulls into floats.
        texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        found.append(texts.mapInPandas(run, "doc_id string, item_id string, coverage double"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, contaminated, coverage, items`` per document; ``items`` lists the test items it holds.

    Rows that share a doc_id count as one document. A null text holds nothing.
    """
    by_doc = benchmark_matches(docs, benchmark).groupBy(F.col("doc_id").alias("hit")).agg(
        F.max("coverage").alias("coverage"), F.sort_array(F.collect_set("item_id")).alias("items"))
    ids = docs.select("doc_id")
    return ids.join(by_doc, ids["doc_id"].eqNullSafe(by_doc["hit"]), "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, all columns as they came."""
    hits = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("hit")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), "doc_id")
    return rows.join(hits, rows["doc_id"].eqNullSafe(hits["hit"]), "left_anti").select("doc.*")
