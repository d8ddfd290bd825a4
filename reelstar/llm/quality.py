"""Text quality from raw bytes, by a small convolutional network in numpy.

Learned filters look at every run of ``WIDTH`` bytes of the whole text. The text is read in chunks
of ``2 * STEP`` bytes, each overlapping half of the next, and a chunk keeps each filter's largest
value. A few units weigh these values; the largest value of each unit over all chunks gives the
probability, so that a bad part counts wherever it stands and however long the text is.

The network learns from at most ``TEXTS_PER_LABEL`` texts per label of at most ``LONGEST_TEXT``
bytes. It scores texts of any length, and needs little more memory than the longest text has bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 8
STEP = 256
FILTERS = 32
UNITS = 16
DIMENSIONS = 8  # numbers that stand for a byte
TEXTS_PER_LABEL = 600
LONGEST_TEXT = 8_000
SLICE_BYTES = 1 << 17
ROUNDS = 12
GOOD = 0.7
_END = 256  # the symbol after a text


@dataclass
class Network:
    """The weights; also used for their gradients."""

    letters: np.ndarray  # symbol x dimension
    filters: np.ndarray  # place and dimension x filter
    filter_bias: np.ndarray
    units: np.ndarray  # filter x unit
    unit_bias: np.ndarray
    output: np.ndarray  # unit
    output_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and each text's number of steps.

    Each text is filled up to whole steps and begins after ``WIDTH - 1`` end symbols, so that no run
    of bytes reaches from one text into the next.
    """
    steps = np.array([(len(t) + WIDTH - 1) // STEP + 1 for t in texts])
    out = np.full(steps.sum() * STEP + WIDTH - 1, _END, np.int16)
    for text, at in zip(texts, (np.cumsum(steps) - steps) * STEP + WIDTH - 1):
        out[at:at + len(text)] = np.frombuffer(text, np.uint8)
    return out, steps


def _step_values(net: Network, seen: np.ndarray, places: bool):
    """The largest value of each filter in each step, and where it stands if ``places``."""
    best, at = [], []
    for low in range(0, len(seen) - WIDTH + 1, 16 * STEP):
        known = net.letters[seen[low:low + 16 * STEP + WIDTH - 1]]
        runs = np.lib.stride_tricks.as_strided(
            known, (len(known) - WIDTH + 1, WIDTH * DIMENSIONS), (known.strides[0], known.itemsize))
        values = (np.ascontiguousarray(runs) @ net.filters).reshape(-1, STEP, FILTERS)
        best.append(values.max(axis=1))
        if places:
            at.append(values.argmax(axis=1) + low + np.arange(len(values))[:, None] * STEP)
    return np.concatenate(best), np.concatenate(at) if places else None


def _chunks(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both steps of every chunk (the same one twice in a text of one step), and each text's first chunk."""
    first = np.cumsum(steps) - steps
    count = np.maximum(steps - 1, 1)
    start = np.cumsum(count) - count
    left = np.arange(count.sum()) + np.repeat(first - start, count)
    return left, left + np.repeat(steps > 1, count), start


def _bent(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, x, np.float32(0.1) * x)


def _slope(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, np.float32(1), np.float32(0.1))


def score(net: Network, texts: list[bytes]) -> np.ndarray:
    """Each text's probability of being good."""
    seen, steps = symbols(texts)
    best, _ = _step_values(net, seen, places=False)
    left, right, start = _chunks(steps)
    values = _bent(np.maximum(best[left], best[right]) + net.filter_bias) @ net.units + net.unit_bias
    return _probability(_bent(np.maximum.reduceat(values, start)) @ net.output + net.output_bias)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


def gradient(net: Network, texts: list[bytes], good: np.ndarray) -> Network:
    """The gradient of the texts' mean log loss; it flows only through the largest values."""
    seen, steps = symbols(texts)
    best, at = _step_values(net, seen, places=True)
    left, right, start = _chunks(steps)
    side = np.where(best[left] >= best[right], left[:, None], right[:, None])
    filtered = np.take_along_axis(best, side, 0) + net.filter_bias
    values = _bent(filtered) @ net.units + net.unit_bias
    ends = np.append(start[1:], len(values))
    chosen = np.stack([low + values[low:high].argmax(axis=0) for low, high in zip(start, ends)])
    top = np.take_along_axis(values, chosen, 0)
    error = ((_probability(_bent(top) @ net.output + net.output_bias) - good) / len(good)).astype(np.float32)
    to_top = error[:, None] * net.output * _slope(top)
    # Only chunks that gave some unit its largest value take part from here on.
    used, row = np.unique(chosen, return_inverse=True)
    to_values = np.zeros((len(used), UNITS), np.float32)
    np.add.at(to_values, (row.reshape(chosen.shape), np.arange(UNITS)), to_top)
    to_filtered = to_values @ net.units.T * _slope(filtered[used])
    place = np.take_along_axis(at, side[used], 0)
    runs = seen[place[..., None] + np.arange(WIDTH)]
    to_filters = np.einsum("cf,cfkd->kdf", to_filtered, net.letters[runs], optimize=True)
    by_place = net.filters.reshape(WIDTH, DIMENSIONS, FILTERS).transpose(2, 0, 1)
    to_letters = np.zeros_like(net.letters)
    flow = (to_filtered[..., None, None] * by_place).reshape(-1, DIMENSIONS)
    for d in range(DIMENSIONS):
        to_letters[:, d] = np.bincount(runs.ravel(), flow[:, d], len(net.letters))
    return Network(to_letters, to_filters.reshape(-1, FILTERS), to_filtered.sum(0), _bent(filtered[used]).T @ to_values,
                   to_values.sum(0), _bent(top).T @ error, error.sum(keepdims=True))


def fit(texts: list[bytes], good: np.ndarray, seed: int = 1) -> Network:
    """A network trained by Adam on small batches, the same for the same input.

    Without texts of both kinds it gives every text the share of good ones, or 0.5 without any texts.
    """
    r = np.random.default_rng(seed)
    draw = lambda *shape: r.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    net = Network(r.normal(0, 1, (257, DIMENSIONS)).astype(np.float32), draw(WIDTH * DIMENSIONS, FILTERS),
                  np.zeros(FILTERS, np.float32), draw(FILTERS, UNITS), np.zeros(UNITS, np.float32), draw(UNITS),
                  np.zeros(1, np.float32))
    if len(set(good.tolist())) < 2:
        net.output[:] = 0
        net.output_bias[:] = 30 * (2 * good.mean() - 1) if len(good) else 0
        return net
    mean, square, turn, batch = [np.zeros_like(x) for x in net.arrays()], [np.zeros_like(x) for x in net.arrays()], 0, 32
    total = ROUNDS * -(-len(texts) // batch)
    for _ in range(ROUNDS):
        order = r.permutation(len(texts))
        for low in range(0, len(order), batch):
            part = order[low:low + batch]
            turn += 1
            rate = 0.01 * (1 - (turn - 1) / total)
            for x, g, m, s in zip(net.arrays(), gradient(net, [texts[i] for i in part], good[part]).arrays(), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                x -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.99 ** turn)) + 1e-8)
    return net


# ------------------------------------------------------------ on DataFrames


def training_sample(docs: DataFrame, labels: DataFrame, label: str = "quality") -> pd.DataFrame:
    """Up to ``TEXTS_PER_LABEL`` short enough texts of each label (0 or 1), chosen by a hash of the text.

    Texts are ranked by hashes and ids first, so that only the chosen ones leave their tasks. A
    document with both labels is left out.
    """
    short = docs.filter(F.octet_length("text") <= LONGEST_TEXT).select("doc_id", F.xxhash64("text").alias("place"), "text")
    marked = labels.groupBy("doc_id").agg(F.min(label).alias("good"), F.max(label).alias("most")).filter(
        "good = most and good in (0, 1)").select("doc_id", "good")
    ranked = short.select("doc_id", "place").join(marked, "doc_id").select("place", "good").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("good").orderBy("place")))
    chosen = ranked.filter(F.col("n") <= TEXTS_PER_LABEL).select("place", "good")
    found = short.select("place", "text").join(F.broadcast(chosen), "place").dropDuplicates(["place", "good"])
    return found.orderBy("good", "place").select("text", "good").toPandas()


def learn(docs: DataFrame, labels: DataFrame) -> Network:
    sample = training_sample(docs, labels)
    return fit([*map(str.encode, sample["text"])], sample["good"].to_numpy(float))


def _parts(texts: pd.Series) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= SLICE_BYTES or len(held) == 1000:
            yield held
            held, size = [], 0
    if held:
        yield held


def rate(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is good; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)  # some 30 kB

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([score(shared.value, part) for part in _parts(texts)] or [np.empty(0)]))

    return docs.withColumn("score", scores.asNondeterministic()("text"))


def held_out() -> Column:
    """Every fourth document by the checksum of its id is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per document; ``predicted`` is 1 from a score of ``GOOD`` on."""
    net = learn(docs.filter(~held_out()), labels)
    found = rate(docs.select("doc_id", held_out().alias("held_out"), "text"), net).drop("text")
    return found.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
