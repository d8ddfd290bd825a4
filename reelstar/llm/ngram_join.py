"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8.

1. Texts with the same shingle set count as one from the start.
2. Sets that share a band of MinHash values are candidates. Within a band's bucket, MinHash
   values are compared a few at a time, and a pair is dropped once the posterior probability
   that it reaches the threshold falls below ``TOLERANCE``.
3. Surviving pairs join their sets into groups of probable relatives. In each group all pairs
   are verified exactly, as a product of shingle incidence matrices.

Pairs never become rows: a task adds up each set's links and returns one edge per set, which is
enough for the classes. Buckets and groups of over ``BLOCK`` sets are cut into blocks, and each
pair of blocks is a task's unit of work, so that thousands of near copies spread over the cluster.
A pair at the threshold is missed as a candidate with a probability of about 1 in 100,000.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.sorted_groups import by_key, join_labels, whole_groups
from reelstar.llm.words import mix, shingle_set
from reelstar.operators.graph import connected_components
from reelstar.session import checkpoint_folder

SIMILARITY = 0.8
BANDS, BAND_ROWS = 40, 6
COMPARED = 128  # MinHash values (their last byte) that the pruning looks at
STEP = 16
TOLERANCE = 1e-5
BLOCK = 512
_PAIRS = 1 << 17  # compared at a time; each takes some 70 bytes

_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 32, (2, BANDS * BAND_ROWS), np.uint32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One minimum per hash function, over blocks of shingles that fit the processor's cache."""
    out = np.full(_SEEDS.shape[1], 0xFFFFFFFF, np.uint32)
    small = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(small), 256):
        np.minimum(out, ((small[at:at + 256] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))).min(axis=0), out=out)
    return out


@lru_cache(maxsize=8)
def least_matches(similarity: float, tolerance: float) -> tuple[int, ...]:
    """For 16, 32, ... compared values: the fewest matches with which a pair stays in the race.

    The prior of the similarity is uniform; two different minima agree in their last byte
    once in 256 times.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    match = np.log(grid + (1 - grid) / 256)
    differ = np.log((1 - grid) * 255 / 256)
    least = []
    for n in range(STEP, COMPARED + 1, STEP):
        for m in range(n + 1):
            weight = m * match + (n - m) * differ
            weight = np.exp(weight - weight.max())
            if weight[grid >= similarity].sum() >= tolerance * weight.sum():
                break
        least.append(m)
    return tuple(least)


def _set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(frames):
    for frame in frames:
        out = []
        for text in frame["text"]:
            shingles = shingle_set(text)
            if not len(shingles):
                out.append((None, 0, None, None))
                continue
            low = min_hashes(shingles)
            keys = np.arange(BANDS, dtype=np.uint64)
            for column in low.reshape(BANDS, BAND_ROWS).T:
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
            out.append((_set_id(shingles), len(shingles),
                        low[:COMPARED].astype(np.uint8).tobytes(), keys.view(np.int64)))
        yield pd.DataFrame(out, columns=["set_id", "size", "low", "bands"]).assign(
            doc_id=frame["doc_id"], text_key=frame["text_key"])


def _in_blocks(df: DataFrame, count: str) -> DataFrame:
    """Rows of a group of over BLOCK members go to every pair of blocks that has their own (part_a, part_b)."""
    parts = F.ceil(F.col(count) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(
        F.least(o, own).alias("a"), F.greatest(o, own).alias("b")))
    return df.withColumn("own", own).withColumn("part", F.explode(pairs)).withColumns(
        {"part_a": F.col("part.a"), "part_b": F.col("part.b")}).drop("part", count)


def _pairs_within(starts: np.ndarray, size: int):
    """All pairs of positions inside each group, about ``_PAIRS`` at a time."""
    ends = np.append(starts[1:], size)
    later = np.repeat(ends, ends - starts) - np.arange(size) - 1  # partners after each position
    total = np.cumsum(later)
    at = 0
    while at < size:
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _PAIRS, "right")))
        n = later[at:to]
        a = np.repeat(np.arange(at, to), n)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        at = to


def _probable(frames):
    """Edges between sets of a bucket whose pair survives the pruning, one per set at most."""
    least = least_matches(SIMILARITY, TOLERANCE)
    for frame, starts in whole_groups(frames, ["band", "part_a", "part_b"]):
        low = np.frombuffer(b"".join(frame["low"]), np.uint8).reshape(-1, COMPARED)
        ids = frame["set_id"].to_numpy()
        left, right = [], []
        for a, b in _pairs_within(starts, len(frame)):
            matches = np.zeros(len(a), np.int16)
            for k, need in enumerate(least):
                part = slice(k * STEP, (k + 1) * STEP)
                matches += (low[a, part] == low[b, part]).sum(axis=1, dtype=np.int16)
                stay = matches >= need
                a, b, matches = a[stay], b[stay], matches[stay]
            left.append(a)
            right.append(b)
        label = join_labels(len(frame), np.concatenate(left), np.concatenate(right)) if left else np.arange(len(frame))
        linked = np.flatnonzero(label != np.arange(len(frame)))
        yield pd.DataFrame({"set_id": ids[linked], "other": ids[label[linked]]})


def similar(sets: list[np.ndarray], least: float = SIMILARITY) -> np.ndarray:
    """Which pairs of shingle sets have at least this Jaccard similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    every, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    use = count[column] > 1
    owner, column = owner[use], shared[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [at, at + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[low:high], column[low:high] - at] = 1
        common += block @ block.T
    both = sizes[:, None] + sizes[None, :] - common
    return common >= np.float64(least) * both - 1e-9


def _links(frames):
    """For each set of a group: how many others it is linked to, and one edge towards its class."""
    for frame, starts in whole_groups(frames, ["relatives", "part_a", "part_b"]):
        ids, own = frame["set_id"].to_numpy(), frame["own"].to_numpy()
        sets = [shingle_set(t) for t in frame["text"]]
        out = []
        for low, high in zip(starts, [*starts[1:], len(frame)]):
            # A doc_id may stand for several rows: take the right text, once.
            right = [i for i in range(low, high) if _set_id(sets[i]) == ids[i]]
            _, first = np.unique(ids[right], return_index=True)
            at = np.array(right)[first]
            linked = similar([sets[i] for i in at])
            np.fill_diagonal(linked, False)
            if frame["part_a"].iat[low] != frame["part_b"].iat[low]:
                linked &= own[at][:, None] != own[at][None, :]
            a, b = np.nonzero(linked)
            label = join_labels(len(at), a, b)
            out += zip(ids[at], linked.sum(axis=1).tolist(), ids[at[label]])
        yield pd.DataFrame(out, columns=["set_id", "links", "other"])


def _components(edges: DataFrame) -> DataFrame:
    """(set_id, component) of sets joined by edges (set_id, other)."""
    ends = edges.select("set_id", F.col("other").alias("hub")).unionByName(
        edges.select(F.col("other").alias("set_id"), F.col("other").alias("hub")))
    return connected_components(ends, "set_id", "hub")


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (``doc_id, text_key, set_id``) and shingle sets (``set_id, chosen, n_links, n_copies``).

    ``chosen`` is the first document of the set's class: that of the smallest doc_id, null last.
    """
    checkpoint_folder(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    rows = texts.mapInPandas(
        _signatures, "set_id binary, size int, low binary, bands array<long>, doc_id string, text_key long").withColumn(
        "doc_id", F.col("doc_id").cast(id_type)).checkpoint()
    sets = rows.filter("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"))

    bands = rows.filter("set_id is not null").select("set_id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    low = rows.filter("set_id is not null").select("set_id", "low").dropDuplicates(["set_id"])
    candidates = _in_blocks(bands.join(shared, "band").join(low, "set_id"), "members")
    keys = ["band", "part_a", "part_b"]
    probable = by_key(candidates.select(*keys, "set_id", "low"), *keys).mapInPandas(
        _probable, "set_id binary, other binary").distinct()
    relatives = _components(probable).withColumnRenamed("component", "relatives")

    sizes = relatives.groupBy("relatives").agg(F.count(F.lit(1)).alias("members"))
    members = _in_blocks(relatives.join(sizes, "relatives"), "members")
    one_each = sets.select("set_id", "first.doc_id", "first.text_key")
    wanted = members.join(one_each, "set_id")
    # Many rows may share a doc_id, or have none: the text's hash picks the right one.
    ids = docs.select(F.col("doc_id").alias("text_of"), F.xxhash64("text").alias("key_of"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("text_of")) & (F.col("text_key") == F.col("key_of"))
    keys = ["relatives", "part_a", "part_b"]
    with_text = wanted.join(ids, same).select(*keys, "own", "set_id", "text")
    links = by_key(with_text, *keys).mapInPandas(_links, "set_id binary, links long, other binary").checkpoint()

    counts = links.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    classes = _components(links.select("set_id", "other")).join(sets, "set_id")
    chosen = classes.groupBy("component").agg(F.min("first").alias("chosen"))
    known = classes.join(chosen, "component").select("set_id", "chosen").join(counts, "set_id")
    return rows, sets.join(known, "set_id", "left").select(
        "set_id", F.coalesce("chosen", "first").alias("chosen"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near duplicates of every document: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the smallest doc_id that similar pairs connect the document to.
    ``n_links`` counts the other shingle sets that are similar to the document's own,
    ``n_copies`` the documents with just its set. A text of under five words is one shingle;
    a null text or one without words is a class of its own. Rows that share a doc_id and a
    text count as copies. An empty table gives no rows.
    """
    rows, sets = _classes(docs)
    found = rows.select("doc_id", "set_id").join(sets, "set_id", "left")
    return found.select(
        "doc_id", F.when(F.col("chosen").isNull(), F.col("doc_id")).otherwise(F.col("chosen.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every class of near duplicates, that with the smallest doc_id, all columns as they came.

    It is told by its doc_id and text, so ids may be null or shared; of rows that repeat both, one stays.
    Null texts and texts without words all stay.
    """
    rows, sets = _classes(docs)
    chosen = sets.select("chosen.doc_id", "chosen.text_key").distinct()
    wordless = rows.filter("set_id is null").select("doc_id", "text_key").distinct()
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & a["text_key"].eqNullSafe(b["text_key"])
    copies = rows.filter("set_id is not null").groupBy("doc_id", "text_key").count()
    kept = chosen.join(copies, same(chosen, copies)).select(chosen["doc_id"], chosen["text_key"], "count").unionByName(
        wordless.withColumn("count", F.lit(1)))
    found = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    found = found.join(kept, same(found, kept)).select("doc", found["doc_id"], found["text_key"], "count")
    one_of_many = found.filter("count > 1").dropDuplicates(["doc_id", "text_key"])
    return found.filter("count = 1").unionByName(one_of_many).select("doc.*")
