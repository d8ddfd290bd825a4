"""Aligning two tokenizers' tokens of the same text.

A byte-level vocabulary and a piece vocabulary cut a text at different places. Places where tokens
of both end split it into groups: the smallest parts that both encode with whole tokens. They are
found by divide and conquer: look for the middle token end of a stretch among the other tokenizer's
ends, by bisection, then for the ends around it, and go on with both halves of the text. A stretch
without a shared end is a group.

How often two tokens stand for the same bytes across a corpus tells which token of one vocabulary
matches one of the other. :func:`alignment_statistics` counts that and rates each text by it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstar.llm.bpe import byte_letters, read_vocabulary
from reelstar.session import scratch_path

BROADCAST_PAIRS = 200_000  # token pairs that are looked up without a shuffle; the rest are joined
_SLICE_CHARS = 1 << 20
_BLANK = re.compile(r"(?<=\S)(?= )")
_WIDE = re.compile(r"\s ")
_FAR = np.iinfo(np.int64).max


# ------------------------------------------------------------ shared ends


def shared_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` are among the ascending ends ``b``.

    ``low`` and ``high`` bound the stretches to search, as positions in ``a``. All stretches of
    one depth are halved together, so that the recursion takes as many steps as it is deep.
    """
    shared = np.zeros(len(a), bool)
    reach = np.zeros(len(low), np.int64)
    while True:
        some = high > low
        low, high, reach = low[some], high[some], reach[some]
        if not len(low):
            return shared
        middle = (low + high) // 2
        first, last = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        size = last - first
        start = np.cumsum(size) - size
        place = np.arange(start[-1] + size[-1]) + np.repeat(first - start, size)
        wanted = a[place]
        at = np.searchsorted(b, wanted)
        at[at == len(b)] = 0
        # The nearest to the middle: distances first, places below them.
        near = np.where(b[at] == wanted, np.abs(place - np.repeat(middle, size)) * len(a) + place, _FAR)
        near = np.minimum.reduceat(near, start)
        found = near != _FAR
        cut = near[found] % len(a)
        shared[cut] = True
        wider = ~found & (size < high - low)  # else the stretch has no shared end
        low, high, reach = (np.concatenate(x) for x in (
            (low[found], cut + 1, low[wider]), (cut, high[found], high[wider]),
            (np.zeros(2 * len(cut), np.int64), 4 * reach[wider] + 1)))


# ------------------------------------------------------------ one slice of texts


class _Lists:
    """Many short lists of numbers in one array."""

    def __init__(self):
        self.values, self.ends = array("i"), array("q", [0])

    def extend(self, lists: list[list[int]]) -> np.ndarray:
        """Add lists; returns their numbers, one list after the other."""
        before = len(self.values)
        self.ends.frombytes((np.cumsum([*map(len, lists)], dtype=np.int64) + before).tobytes())
        self.values.extend(chain.from_iterable(lists))
        return np.array(self.values[before:], np.int64)

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen lists one after the other, and their sizes."""
        ends = np.frombuffer(self.ends, np.int64)
        start, size = ends[which], ends[which + 1] - ends[which]
        stop = np.cumsum(size)
        place = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - stop + size, size)
        return np.array(self.values, np.int64)[place] if len(place) else np.empty(0, np.int64), size


@dataclass
class Aligned:
    """The tokens of several texts, one after the other, and where their groups end."""

    a: np.ndarray  # token ids
    b: np.ndarray
    a_sizes: np.ndarray  # tokens of each text
    b_sizes: np.ndarray
    a_ends: np.ndarray  # byte offsets over all texts
    b_ends: np.ndarray
    a_last: np.ndarray  # whether a token is the last one of its group
    b_last: np.ndarray


class Tokenizers:
    """Both vocabularies, with the bytes of their tokens and the tokens of recent words.

    Neither vocabulary has a token that goes on after a blank, so a text is encoded word by word. A
    word reaches from a blank that follows another sign to the next one. Where a piece vocabulary
    does have such tokens, texts are encoded whole.
    """

    remembered = 300_000

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        letters = byte_letters()
        self.a_bytes = np.empty(self.a.get_vocab_size(), object)
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = np.empty(len(pieces), object)
        self.b_bytes[:] = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                           for i, p in enumerate(pieces)]
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.a_length, self.b_length = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        self.a_text = np.array([f"{i}{end}" for end in ",|" for i in range(len(self.a_bytes))], object)
        self.b_text = np.array([f"{i}{end}" for end in ",;" for i in range(len(self.b_bytes))], object)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.a_of, self.b_of, self.same = _Lists(), _Lists(), array("b")

    def _words(self, text: str) -> list[str]:
        """The words of a blank and ``text``, each without the blank that it begins with."""
        if not self.by_word:
            return [text]
        if _WIDE.search(text) or text[:1] == " ":
            return [w[1:] for w in _BLANK.split(" " + text)]
        return text.split(" ")

    def _encode(self, words: list[str]) -> None:
        """Remember the tokens of new words, and whether their bytes are those of the word."""
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        spaced = [" " + w for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(words, num_threads=1)]
        data = [*map(str.encode, spaced)]
        same = np.ones(len(words), np.int8)
        for lists, table, kept in ((a, self.a_bytes, self.a_of), (b, self.b_bytes, self.b_of)):
            if b"".join(table[kept.extend(lists)].tolist()) != b"".join(data):
                same &= [b"".join(table[ids].tolist()) == word for ids, word in zip(lists, data)]
        self.same.frombytes(same.tobytes())

    def align(self, texts: list[str | None]) -> Aligned:
        """The tokens of a blank and each text; a text that either side can't give back has none."""
        if len(self.number) > self.remembered or len(self.a_of.values) > 16 * self.remembered:
            self._forget()
        words = [self._words(t) if t else [] for t in texts]
        self._encode([w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.number])
        sizes = np.array([*map(len, words)], np.int64)
        found = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        changed = np.bincount(text, np.frombuffer(self.same, np.int8)[found] == 0, len(texts)) > 0
        text, found = text[~changed[text]], found[~changed[text]]
        (a, a_sizes), (b, b_sizes) = self.a_of.take(found), self.b_of.take(found)
        a_sizes, b_sizes = (np.bincount(text, n, len(texts)).astype(np.int64) for n in (a_sizes, b_sizes))
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        stop = np.cumsum(a_sizes)
        a_last = shared_ends(a_ends, b_ends, stop - a_sizes, np.maximum(stop - 1, 0)) if len(a) else np.zeros(0, bool)
        a_last[stop[a_sizes > 0] - 1] = True  # both sides end with the text
        b_last = np.zeros(len(b), bool)
        b_last[np.searchsorted(b_ends, a_ends[a_last])] = True
        return Aligned(a, b, a_sizes, b_sizes, a_ends, b_ends, a_last, b_last)

    def group_digests(self, x: Aligned) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        a_group, b_group = np.cumsum(x.a_last) - x.a_last, np.cumsum(x.b_last) - x.b_last
        out = np.empty(len(x.a) + len(x.b), object)
        b_before = np.append(0, np.flatnonzero(x.b_last) + 1)  # by group
        a_through = np.flatnonzero(x.a_last) + 1
        out[np.arange(len(x.a)) + b_before[a_group]] = self.a_text[x.a + len(self.a_bytes) * x.a_last]
        out[np.arange(len(x.b)) + a_through[b_group]] = self.b_text[x.b + len(self.b_bytes) * x.b_last]
        stop = np.cumsum(x.a_sizes + x.b_sizes).tolist()
        return [sha256("".join(out[low:high].tolist())[:-1].encode()).hexdigest() if high > low else ""
                for low, high in zip([0, *stop], stop)]


def links(x: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, A id and B id of every two tokens that share bytes.

    Between two neighbouring ends of either side lies exactly one such pair's common part.
    """
    ends = np.concatenate([x.a_ends, x.b_ends[~x.b_last]])
    order = np.argsort(ends, kind="stable")
    of_a = order < len(x.a)
    of_b = ~of_a
    of_b[of_a] = x.a_last
    a, b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
    return np.repeat(np.arange(len(x.a_sizes)), x.a_sizes)[a], x.a[a], x.b[b]


# ------------------------------------------------------------ on DataFrames


@lru_cache(maxsize=1)
def _tokenizers(byte_vocabulary: str, piece_vocabulary: bytes) -> Tokenizers:
    return Tokenizers(byte_vocabulary, piece_vocabulary)


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of a batch with about ``_SLICE_CHARS`` characters, or with one longer text."""
    low, held, size = 0, [], 0
    for i, value in enumerate(batch.column(text)):
        held.append(value.as_py())
        size += len(held[-1] or "")
        if size >= _SLICE_CHARS:
            yield batch.slice(low, i + 1 - low), held
            low, held, size = i + 1, [], 0
    if held:
        yield batch.slice(low), held


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def _map_aligned(docs: DataFrame, byte_path: str, piece_path: str, result, columns: str) -> DataFrame:
    """``docs`` without ``text``, with what ``result(tokenizers, aligned)`` gives for its texts."""
    byte_vocabulary = read_vocabulary(docs, byte_path)
    with open(piece_path, "rb") as f:
        piece_vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # half a MB

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        both = _tokenizers(byte_vocabulary.value, piece_vocabulary.value)
        for received in batches:
            for batch, texts in _slices(received, "text"):
                kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
                kept |= result(both, both.align(texts))
                yield pa.RecordBatch.from_arrays([*kept.values()], [*kept])

    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{others}, {columns}")


def _groups(both: Tokenizers, x: Aligned) -> dict[str, pa.Array]:
    out = {}
    for side, ids, last, sizes in (("a", x.a, x.a_last, x.a_sizes), ("b", x.b, x.b_last, x.b_sizes)):
        text = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        out[f"{side}_ids"] = _lists(ids, sizes)
        out[f"{side}_cuts"] = _lists(place[last], np.bincount(text[last], minlength=len(sizes)))
    return out


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_cuts, b_cuts``: both sides' tokens and how many of them each group
    boundary has before it. The n-th group of a text lies between its n-th cuts on both sides.

    Strings of special tokens are plain text. A null or empty text, and one that either vocabulary
    changes (white space that it normalises, signs of its own), has no tokens.
    """
    lists = ", ".join(f"{x} array<int>" for x in ("a_ids", "a_cuts", "b_ids", "b_cuts"))
    return _map_aligned(docs.select("doc_id", "text"), byte_path, piece_path, _groups, lists)


def _counts(both: Tokenizers, x: Aligned) -> dict[str, pa.Array]:
    text, a, b = links(x)
    bits, low = len(both.b_bytes).bit_length(), len(both.a_bytes).bit_length()
    pairs, times = np.unique(((text << low | a) << bits) | b, return_counts=True)
    a, b = pairs >> bits & (1 << low) - 1, pairs & (1 << bits) - 1
    found = np.bincount(pairs >> bits + low, minlength=len(x.a_sizes))
    groups = np.add.reduceat(np.append(x.a_last, False), np.cumsum(x.a_sizes) - x.a_sizes, dtype=np.int64)
    return {"n_a": pa.array(x.a_sizes), "n_b": pa.array(x.b_sizes), "n_groups": pa.array(np.where(x.a_sizes > 0, groups, 0)),
            "groups_sha256": pa.array(both.group_digests(x)),
            "a": _lists(a, found), "b": _lists(b, found), "times": _lists(times, found)}


def alignment_statistics(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How each text's tokens align, and how usual its alignments are in the corpus.

    Two tokens that share bytes are linked; the count of a pair of ids is the number of documents
    in which it is linked. Per document: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best``
    (links whose pair has the highest count of its A id), ``count_sum`` (counts over all links) and
    ``groups_sha256`` (see :meth:`Tokenizers.group_digests`). A text without tokens (see
    :func:`align`) has zeros and ''. Rows that repeat each other count as documents of their own.

    Pairs are counted with partial counts in each task. The ``BROADCAST_PAIRS`` most frequent ones
    are then looked up in every task; only links of rarer pairs are shuffled to their counts.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "alignment")
    found = _map_aligned(
        docs.select("doc_id", "text"), byte_path, piece_path, _counts,
        "n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, times array<int>")
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    counts = texts.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).groupBy("pair.a", "pair.b").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    rated = counts.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint()
    frequent = F.broadcast(rated.orderBy(F.desc("n"), "a", "b").limit(BROADCAST_PAIRS))

    linked = texts.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    looked = linked.join(frequent, ["a", "b"], "left")
    rare = [F.when(F.col("n").isNull(), F.col(x)).alias(x) for x in ("a", "b")]
    sums = looked.groupBy("row", *rare).agg(
        F.sum("times").alias("times"), F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")).checkpoint()
    joined = sums.filter("a is not null").select("row", "a", "b", "times").join(rated, ["a", "b"]).select(
        "row", "times", (F.col("times") * F.col("n")).alias("count_sum"), F.when(F.col("best"), F.col("times")).alias("n_best"))
    totals = sums.filter("a is null").select("row", "times", "count_sum", "n_best").unionByName(joined).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return texts.select("doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256").join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", number("n_links"), number("n_best"), number("count_sum"), "groups_sha256")
