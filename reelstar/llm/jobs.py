"""Named jobs on the corpus tables: each takes a Spark session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstar.llm import (
    alignment,
    archive,
    bpe,
    chunk_dedup,
    decontamination,
    exact_dedup,
    extraction,
    language,
    ngram_join,
    passage_dedup,
    quality,
    run_index,
)

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pieces_path() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return ngram_join.near_duplicates(read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every text stays."""
    return exact_dedup.mark_exact_duplicates(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    return language.document_languages(read(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.mark_contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and back."""
    return bpe.token_digests(read(spark, folder, "documents"), vocabulary_path())


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less the passages of 20 words or more that an earlier document has.

    Shorter repeats are mostly stock sentences, which many unrelated texts share.
    """
    return passage_dedup.drop_repeated_passages(read(spark, folder, "documents"), shortest=20)


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less the runs of lines that an earlier document has."""
    return chunk_dedup.drop_repeated_chunks(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of a web archive, written and read back."""
    return archive.archived_pages(read(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(read(spark, folder, "pages"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 400 bytes that stand elsewhere too."""
    return run_index.removal_digests(read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return alignment.alignment_statistics(read(spark, folder, "documents"), vocabulary_path(), pieces_path())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from labelled documents not held out."""
    return quality.document_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
