"""Repeated byte strings of any position, found with run-length compressed Burrows-Wheeler indexes.

Goal: every byte covered by a string of ``LENGTH`` bytes that also starts somewhere else.

1. *Spans.* In each window of ``LENGTH`` bytes the ``GRAM``-byte string with the smallest hash is its
   anchor. Equal windows have equal anchors, so only texts around one anchor can repeat each other.
   The neighbouring windows that share an anchor occurrence form a span; each window lies in one span.
2. *Counting.* Anchors that occur once are done. Of the rest, spans that occur twice as a whole are
   repeated throughout. Left are spans that share an anchor but differ somewhere: the edges of copies.
3. *Index.* Spans of the same anchors meet in one task, which sorts their suffixes and keeps the
   Burrows-Wheeler transform by its runs. Match lengths are computed at the run ends only: along the
   text, the longest match of each next position is one byte shorter until the next run end. Streaming
   these matching statistics gives the length of the longest repeat from every position on, and
   positions with ``LENGTH`` bytes or more are marked.

An anchor with more than ``CROWD`` different spans (the edge of a passage that very many documents
quote) would make one large index. Its windows are counted by their digests instead, which spread
over the cluster.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.sorted_groups import by_key, whole_groups
from reelstar.llm.words import mix
from reelstar.session import checkpoint_folder

LENGTH = 400
GRAM = 128
CROWD = 10_000
INDEX_BYTES = 1 << 20
_SEGMENT = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(_SEGMENT + LENGTH, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


# ------------------------------------------------------------ spans


def spans_of(data: bytes) -> list[tuple[int, int, int]]:
    """(start, number of windows, anchor hash) of the spans of a text, in order."""
    out = []
    for at in range(0, len(data) - LENGTH + 1, _SEGMENT):
        part = np.frombuffer(data, np.uint8, min(len(data) - at, _SEGMENT + LENGTH - 1), at)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _POWERS[:len(part)], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * _INVERSE[:len(part) - GRAM + 1])
        # The hash's upper bits with the place below: a minimum is also the leftmost of its kind.
        low = (grams & ~np.uint64(0x1FFFFF)) | np.arange(len(grams), dtype=np.uint64)
        width, need = 1, LENGTH - GRAM + 1
        while width < need:
            step = min(width, need - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        place = (low & np.uint64(0x1FFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        windows = np.diff(starts, append=len(place))
        out += zip((starts + at).tolist(), windows.tolist(), grams[place[starts]].view(np.int64).tolist())
    return out


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _spans(frames):
    for frame in frames:
        rows = []
        for doc, key, text in frame.itertuples(index=False):
            data = text.encode("utf-8")
            rows += [(doc, key, start, windows, anchor, _digest(data[start:start + windows + LENGTH - 1]))
                     for start, windows, anchor in spans_of(data)]
        yield pd.DataFrame(rows, columns=["doc_id", "text_key", "start", "windows", "anchor", "digest"])


# ------------------------------------------------------------ the index


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; ``words`` holds the first eight symbols of every suffix."""
    n = len(words)
    order = np.argsort(words)
    new = np.ones(n, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.zeros(n + 1, np.int64)  # the last entry is the empty suffix, before all others
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    known = 8
    while True:
        open_ = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(open_):
            return order
        suffix = order[open_]
        both = rank[suffix] * (n + 1) + rank[np.minimum(suffix + known, n)]
        by = np.argsort(both)
        suffix, both = suffix[by], both[by]
        order[open_] = suffix
        new[open_[1:]] = both[1:] != both[:-1]
        new[open_[0]] = True
        rank[suffix] = np.maximum.accumulate(np.where(new[open_], open_, 0)) + 1
        known *= 2


def _common_length(symbols: np.ndarray, words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at a and b."""
    length = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        i, j = a[open_] + length[open_], b[open_] + length[open_]
        inside = np.maximum(i, j) < len(words)
        open_, i, j = open_[inside], i[inside], j[inside]
        same = words[i] == words[j]
        length[open_[same]] += 8
        part, i, j = open_[~same], i[~same], j[~same]
        alike = np.ones(len(part), bool)
        for k in range(7):
            alike &= symbols[i + k] == symbols[j + k]
            length[part] += alike
        open_ = open_[same]
    return length


def longest_repeats(pieces: list[bytes]) -> list[np.ndarray]:
    """For each position of each piece: the length of the longest string from it on, within its
    piece, that also starts elsewhere in the pieces. The pieces differ from each other."""
    sizes = np.array([len(p) + 1 for p in pieces])
    # Symbols are bytes plus one (UTF-8 has no byte 255); 0 ends a piece.
    symbols = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8) + np.uint8(1)
    n = len(symbols)
    symbols = np.concatenate([symbols, np.zeros(8, np.uint8)])
    words = np.zeros(n, np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | symbols[k:n + k]
    order = _sort_suffixes(words)
    transform = np.where(order == 0, np.uint8(255), symbols[order - 1])  # nothing stands before the first symbol
    ends = np.flatnonzero(transform[1:] != transform[:-1])  # last rows of the transform's runs
    above, below = order[ends], order[ends + 1]
    match = _common_length(symbols, words, above, below)
    longest = np.zeros(n, np.int64)
    for sampled, edge in ((below, order[0]), (above, order[-1])):
        # Text position + match length is constant from one sampled run end to the next.
        reach = np.full(n, -1, np.int64)
        reach[sampled] = sampled + match
        reach[edge] = edge
        last = np.maximum.accumulate(np.where(reach >= 0, np.arange(n), 0))
        longest = np.maximum(longest, reach[last] - np.arange(n))
    left = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(n)
    return np.split(np.minimum(longest, left), np.cumsum(sizes)[:-1])


def _marked(frames):
    """Repeated stretches of the spans that occur only once as a whole."""
    for frame, starts in whole_groups(frames, ["anchor"]):
        sizes = np.add.reduceat(frame["piece"].map(len).to_numpy(), starts)
        batch = np.cumsum(sizes) // INDEX_BYTES
        cuts = [*starts[np.flatnonzero(np.diff(batch, prepend=-1))], len(frame)]
        rows = []
        for low, high in zip(cuts, cuts[1:]):
            part = frame.iloc[low:high]
            # Rows that repeat a doc_id and text hand in a piece more than once.
            part = part[~part["piece"].duplicated()]
            repeats = longest_repeats(part["piece"].tolist())
            for doc, key, start, copies, found in zip(
                    part["doc_id"], part["text_key"], part["start"], part["copies"], repeats):
                if copies == 1:
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], found >= LENGTH, [False]]).astype(np.int8)))
                    rows += [(doc, key, start + a, start + b + LENGTH - 1) for a, b in edges.reshape(-1, 2).tolist()]
        yield pd.DataFrame(rows, columns=["doc_id", "text_key", "start", "end"])


# ------------------------------------------------------------ the operator


def _pieces(frames):
    """The texts of the spans that are asked for."""
    for frame in frames:
        rows = []
        for doc, key, text, wanted in frame.itertuples(index=False):
            data = text.encode("utf-8")
            rows += [(doc, key, s["start"], s["anchor"], s["copies"], s["crowded"],
                      data[s["start"]:s["start"] + s["windows"] + LENGTH - 1]) for s in wanted]
            if len(rows) > 5_000:
                yield pd.DataFrame(rows, columns=_PIECE)
                rows = []
        yield pd.DataFrame(rows, columns=_PIECE)


_PIECE = ["doc_id", "text_key", "start", "anchor", "copies", "crowded", "piece"]
_STRETCH = "doc_id string, text_key long, start int, end int"


def _windows(frames):
    for frame in frames:
        for doc, key, start, piece in frame[["doc_id", "text_key", "start", "piece"]].itertuples(index=False):
            count = len(piece) - LENGTH + 1
            yield pd.DataFrame({"doc_id": doc, "text_key": key, "start": np.arange(start, start + count),
                                "digest": [_digest(piece[i:i + LENGTH]) for i in range(count)]})


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Stretches of repeated bytes (doc_id, text_key, start, end), which may overlap.

    ``texts`` has ``doc_id`` (string), ``text_key`` and ``text`` (no nulls).
    """
    checkpoint_folder(texts.sparkSession)
    spans = texts.filter(F.octet_length("text") >= LENGTH).mapInPandas(
        _spans, "doc_id string, text_key long, start int, windows int, anchor long, digest binary")
    # Written first, so that the join deals both sides out itself and can split a frequent anchor.
    often = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor").checkpoint()
    spans = spans.join(often, "anchor").checkpoint()

    kinds = spans.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("at"))
    whole = spans.join(kinds.filter("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "doc_id", "text_key", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))

    mixed = kinds.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).filter("kinds > 1 and fewest = 1")
    wanted = kinds.join(mixed, "anchor").select("at.*", "anchor", "copies", (F.col("kinds") > CROWD).alias("crowded"))
    by_text = wanted.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "windows", "anchor", "copies", "crowded")).alias("wanted"))
    pieces = texts.join(by_text, (texts["doc_id"].eqNullSafe(by_text["doc_id"])) & (
        texts["text_key"] == by_text["text_key"])).select(texts["doc_id"], texts["text_key"], "text", "wanted").mapInPandas(
        _pieces, "doc_id string, text_key long, start int, anchor long, copies long, crowded boolean, piece binary"
    ).checkpoint()
    edges = by_key(pieces.filter("not crowded"), "anchor").mapInPandas(_marked, _STRETCH)

    windows = pieces.filter("crowded").mapInPandas(_windows, "doc_id string, text_key long, start int, digest binary")
    again = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest")
    crowded = windows.join(again, "digest").select("doc_id", "text_key", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.unionByName(edges).unionByName(crowded)


def _cut(frames):
    """Merge the stretches and take them out of the text."""
    for frame in frames:
        kept, removed = [], []
        for text, stretches in zip(frame["text"], frame["stretches"]):
            data, merged = text.encode("utf-8"), []
            for start, end in sorted((s["start"], s["end"]) for s in stretches) if stretches is not None else ():
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            ends, starts = [0, *(e for _, e in merged)], [*(s for s, _ in merged), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends, starts)))
            removed.append([{"start": s, "end": e} for s, e in merged])
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": frame["n_bytes"], "kept": kept, "removed": removed})


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Every text less its repeated bytes: ``doc_id, n_bytes, kept (binary), removed (start, end)``.

    Texts count as UTF-8 bytes, a null text as empty; matches stay within documents. All
    occurrences of a repeated string go, the first one too, and all strings are judged on the texts
    as they came. ``kept`` may hold parts of characters. Equal rows are documents like any other, so
    they lose all strings of ``LENGTH`` bytes.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        text.alias("text"))
    found = repeated_stretches(texts).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("start", "end")).alias("stretches"))
    rows = texts.join(found, texts["doc_id"].eqNullSafe(found["id"]) & (texts["text_key"] == found["key"]), "left")
    return rows.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), "stretches").mapInPandas(
        _cut, "doc_id string, n_bytes long, kept binary, removed array<struct<start:int,end:int>>").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def removal_digests(docs: DataFrame) -> DataFrame:
    """What is removed from each document (byte offsets), and a digest of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), "removed")
