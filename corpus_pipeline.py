"""From raw documents to token ids: the stages of a training corpus, in order.

``run`` writes each stage's result as Parquet under the session's checkpoint folder and
reads it again for the next stage, so a lost executor costs at most part of one stage.
All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import bpe, decontamination, exact_dedup, language, ngram_join
from reelstar.llm.jobs import read, vocabulary_path
from reelstar.session import scratch_path


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in small batches: the stages share executors, and whole texts add up."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language: null texts and texts without letters.

    A text with letters stays even if no language can be told, as when no document is labelled.
    """
    small_batches(spark)
    found = language.prediction(spark, language.learn(docs))("text")
    return docs.filter((found["lang_pred"] != language.UNKNOWN) | F.col("text").rlike(r"\p{L}"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    small_batches(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    small_batches(spark)
    return ngram_join.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    small_batches(spark)
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids; ``lossless`` says that decoding them gives the text again."""
    small_batches(spark)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select("doc_id", "lang", "source", "text", digest.alias("text_sha256"))
    coded = bpe.encode_column(rows, vocabulary_path()).drop("text")  # decoding needs only the ids
    back = bpe.decode_column(coded, vocabulary_path(), text="decoded")
    same = F.col("text_sha256") == F.sha2(F.col("decoded").cast("binary"), 256)
    return back.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("lossless"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate join", distinct_contents),
    ("benchmark decontamination", without_benchmark),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
