"""Language identification with a string kernel.

Two texts are alike in the measure of the character n-grams (one to four characters)
that both contain at least once: the blended-spectrum presence kernel, scaled so that a
text's likeness to itself is one. A bounded sample of labelled texts serves as Nyström
landmarks; kernel ridge regression on the landmark features gives one score per
language against all others. Since the kernel is a product of presence vectors, landmarks
and weights fold into one matrix from n-grams to languages, and a batch of texts is scored
by one matrix product.

Letters count in lower case, everything between them as one space. N-grams are numbered
by a hash into ``BUCKETS`` places.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LONGEST_GRAM = 4
BUCKETS = 1 << 16
TEXTS_PER_LANGUAGE = 400  # the bound of the training sample
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-2
UNKNOWN = "und"
_ROWS = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams_of(text: str | None) -> np.ndarray:
    """The distinct n-gram numbers of a whole text; none if it has no letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return np.empty(0, np.int64)
    keep = letters | np.concatenate([[True], letters[:-1]])
    codes = np.where(letters, codes, np.uint32(32))[keep]
    found = np.zeros(BUCKETS, bool)
    rolling = np.zeros(len(codes) + 1, np.uint32)
    for n in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        rolling = rolling[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        found[(rolling * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
    return np.flatnonzero(found)


def presence(texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts' presence vectors, scaled to length one, and which texts have letters."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(rows, texts):
        grams = grams_of(text)
        if len(grams):
            row[grams] = len(grams) ** -0.5
    return rows, rows.any(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # n-gram buckets x languages

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text; 0.5 lies on the border to the rest."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), _ROWS):
            rows, known = presence(texts[at:at + _ROWS])
            if not self.languages:
                known[:] = False
                names += [UNKNOWN] * len(rows)
                continue
            values = rows @ self.weights
            best = values.argmax(axis=1)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores[at:at + len(rows)] = np.where(known, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0)
        return names, scores


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features; each language weighs the same."""
    lettered = [i for i, text in enumerate(texts) if len(grams_of(text))]
    texts, labels = [texts[i] for i in lettered], np.array([languages[i] for i in lettered], object)
    names = tuple(sorted(set(labels)))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    chosen = np.concatenate([np.flatnonzero(labels == n)[:LANDMARKS_PER_LANGUAGE] for n in names])
    marks = presence([texts[i] for i in chosen])[0]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    # Presence vectors are long: only a few texts have theirs in memory at a time.
    likeness = [presence(texts[at:at + _ROWS])[0] @ marks.T for at in range(0, len(texts), _ROWS)]
    features = np.concatenate(likeness) @ root
    targets = np.where(labels[:, None] == np.array(names, object)[None, :], 1.0, -1.0)
    share = np.array([1 / (labels == n).sum() for n in labels])[:, None] * len(labels) / len(names)
    inner = features.T @ (features * share) + RIDGE * len(labels) * np.eye(features.shape[1]) / len(marks)
    coefficients = root @ np.linalg.solve(inner, features.T @ (targets * share))
    return LanguageModel(names, (marks.T @ coefficients).astype(np.float32))


def _by_language(numbers: dict[str, int]) -> F.Column:
    return F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))[F.col("lang")]


def training_sample(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> pd.DataFrame:
    """Up to ``per_language`` labelled whole texts of each language, chosen by a hash of their ids.

    Ids are ranked first, so that only the chosen texts leave their tasks.
    """
    order = F.xxhash64("doc_id", F.octet_length("text"))
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", "text", order.alias("place"))
    places = labelled.select("lang", "place").distinct()
    counts = {r["lang"]: r["count"] for r in places.groupBy("lang").count().collect()}  # one number per language
    if not counts:
        return pd.DataFrame({"lang": [], "text": []})
    # Hashes are even, so the lowest ones lie in a known range: a frequent language need not be ranked whole.
    ranges = {lang: min(2**63 - 1, (2**65 * per_language) // n - 2**63) for lang, n in counts.items()}
    ranked = places.filter(F.col("place") <= _by_language(ranges)).withColumn(
        "n", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    last = ranked.filter(F.col("n") <= per_language).groupBy("lang").agg(F.max("place").alias("last"))
    limits = {r["lang"]: r["last"] for r in last.collect()}
    chosen = labelled.filter(F.col("place") <= _by_language(limits)).dropDuplicates(["lang", "place"])
    return chosen.orderBy("lang", "place").select("lang", "text").toPandas()


def learn(docs: DataFrame) -> LanguageModel:
    sample = training_sample(docs)
    return fit(list(sample["text"]), list(sample["lang"]))


def prediction(spark: SparkSession, model: LanguageModel):
    """A function from a text column to ``lang_pred`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.to_numpy())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict.asNondeterministic()  # so that a filter on the result does not run it twice


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (columns of those names are replaced).

    A null text, or one without letters, is ``und`` with score 0.
    """
    # Only texts travel to Python.
    found = docs.select(F.struct("*").alias("doc"), prediction(docs.sparkSession, model)("text").alias("found"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return found.select(*kept, "found.lang_pred", "found.score")


def held_out() -> F.Column:
    """Every fifth document by the checksum of its id is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` per document, learnt from the documents not held out."""
    model = learn(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
