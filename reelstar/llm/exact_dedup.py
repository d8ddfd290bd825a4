"""Exact duplicates against a history, by a minimal perfect hash over its distinct digests.

The history's distinct text digests are spread over buckets by their leading bits.
Each bucket becomes one minimal perfect hash table: every digest has its own slot,
and the slot holds the full digest with the place and size of the kept copy. An
incoming digest is looked up in its bucket and counts as a repeat only when all 32
bytes of the slot agree. Digests that the history lacks form groups of their own.

Rows are counted per digest before anything is looked up, so a text that makes up a
third of the table is one row by then. Only ids and digests are shuffled, never texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelstar.llm.words import mix
from reelstar.session import checkpoint_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_DIGESTS = 50_000
_BITS_PER_KEY = 2


def normalised(text: F.Column) -> F.Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


# ------------------------------------------------------------ the hash table


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, one per level: a distinct 64-bit key owns the first set bit it meets.

    Keys that share a bit on one level move on to the next; the bits set over all
    levels are as many as the keys, so their running count numbers the keys 0..n-1.
    """
    levels, level = [], 0
    while len(keys):
        size = _BITS_PER_KEY * len(keys) + 1
        at = _slots(keys, level, size)
        bits = np.bincount(at, minlength=size) == 1
        levels.append(bits)
        keys = keys[~bits[at]]
        level += 1
    return levels


def slot_numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1 for keys that surely are not in the table."""
    out = np.full(len(keys), -1, np.int64)
    open_, before = np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _slots(keys[open_], level, len(bits))
        hit = bits[at]
        out[open_[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        open_, before = open_[~hit], before + int(bits.sum())
    return out


def _key_numbers(digests: pd.Series) -> np.ndarray:
    """The digests' last 8 bytes; buckets are cut by the leading ones."""
    return np.frombuffer(b"".join(d[-8:] for d in digests), np.uint64)


def _look_up(history: pd.DataFrame, incoming: pd.DataFrame) -> pd.DataFrame:
    """One row per digest of either side, with the winner and the number of copies."""
    if not len(history) or not len(incoming):
        return incoming if len(incoming) else history
    keys = _key_numbers(history["digest"])
    # Different digests with equal key numbers cannot be told apart by the hash; they stay outside.
    _, first = np.unique(keys, return_index=True)
    apart = np.setdiff1d(np.arange(len(keys)), first)
    levels = build_perfect_hash(keys[first])
    table = np.empty(len(first), np.int64)
    table[slot_numbers(levels, keys[first])] = first
    digests = history["digest"].to_numpy()
    slots = slot_numbers(levels, _key_numbers(incoming["digest"]))
    outside = {digests[i]: i for i in apart}
    copies = history["copies"].to_numpy().copy()
    is_new = np.ones(len(incoming), bool)
    for i, (slot, digest, n) in enumerate(zip(slots, incoming["digest"], incoming["copies"])):
        row = table[slot] if slot >= 0 and digests[table[slot]] == digest else outside.get(digest, -1)
        if row >= 0:
            copies[row] += n
            is_new[i] = False
    return pd.concat([history.assign(copies=copies), incoming[is_new]])


# ------------------------------------------------------------ the operator


def _groups(rows: DataFrame) -> DataFrame:
    winner = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    # A digest column of its own for each side: both may come from one table.
    return rows.groupBy(F.concat("digest").alias("digest")).agg(
        winner.alias("w"), F.count(F.lit(1)).alias("copies")).select(
        "digest", F.col("w.doc_id").cast("string").alias("keep_id"), F.col("w.row").alias("keep_row"), "copies")


def exact_duplicates(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Groups of equal digests over both inputs: ``digest, keep_id, keep_row, copies``.

    Inputs have ``doc_id``, ``row`` (tells rows with one doc_id apart) and ``digest``
    (binary). A group that the history has keeps the history's winner, its smallest
    doc_id; other groups keep the smallest incoming one. A null doc_id ranks last.
    """
    known, new = _groups(history), _groups(incoming)
    # Either side may be the large one, and both meet in a bucket.
    buckets = max(1, -(-(history.count() + incoming.count()) // BUCKET_DIGESTS))
    bucket = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(buckets))
    # Ids travel as text: pandas would turn a whole-number column with nulls into floats.
    schema = "digest binary, keep_id string, keep_row long, copies long"
    return known.groupBy(bucket.alias("bucket")).cogroup(new.groupBy(bucket.alias("bucket"))).applyInPandas(
        _look_up, schema).withColumn("keep_id", F.col("keep_id").cast(history.schema["doc_id"].dataType))


def digests_of(docs: DataFrame) -> DataFrame:
    """``doc_id, row, digest`` of every row, written once so that row numbers stay fixed."""
    checkpoint_folder(docs.sparkSession)
    return docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)).alias("digest")).checkpoint()


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which copy of its text stays, and how many copies there are.

    Texts are equal when they agree after every run of ASCII white space is one space;
    null is the empty text. Ids may be numbers or text. Documents are taken to arrive in
    the order of their ids: the lower half of the id range is the history, the rest is
    looked up in it. A range of text ids has no middle and is cut at one of them. Of
    repeated rows with one doc_id, one is kept. Returns ``doc_id, keep_id, group_size,
    kept, text_sha256``; an empty table gives no rows.
    """
    rows = digests_of(docs)
    id_type = rows.schema["doc_id"].dataType
    if isinstance(id_type, NumericType):
        middle, id_type = F.min("doc_id") / 2 + F.max("doc_id") / 2, "double"
    else:
        middle = F.min_by("doc_id", F.xxhash64("doc_id"))
    half = rows.agg(middle.alias("half")).first()["half"]
    older = F.coalesce(F.col("doc_id") <= F.lit(half).cast(id_type), F.lit(False))
    groups = exact_duplicates(rows.filter(older), rows.filter(~older))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of every group of equal texts, all columns as they came."""
    kept = mark_exact_duplicates(docs).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest"))
    digest = F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256))
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), digest.alias("digest"))
    same = keyed["id"].eqNullSafe(kept["kept_id"]) & (keyed["digest"] == kept["kept_digest"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")
