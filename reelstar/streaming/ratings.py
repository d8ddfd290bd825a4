"""Ratings as a stream of raw feed lines.

Lines arrive as Parquet files of (file_name, line_no, line). Two Structured
Streaming queries run over the same source:

* the **latest-rating query** parses lines and keeps, in Spark's state store, the
  greatest (file_name, line_no) per title (a streaming aggregation in update
  mode). Each micro-batch's updated titles are upserted into a merge-on-read table
  (one change folder per batch) and, optionally, folded into per-genre vote
  totals by deltas: a correction subtracts the title's previous votes and adds the
  new ones;
* the **quarantine query** appends over-long lines to a quarantine table.

Every batch writes to folders named by its batch id with overwrite, so a batch
replayed after a failure rewrites the same output; the checkpoint makes a restart
resume where it stopped, neither losing nor repeating lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelstar.functions.columns import to_int
from reelstar.plans.warehouse import title_genre_tokens
from reelstar.session import checkpoint_folder
from reelstar.sources.ratings import parse_rating_lines, rejected_lines

LINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

LATEST_COLUMNS = ["tconst", "averageRating", "numVotes", "file_name", "line_no"]


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                file_pattern: str | None = None) -> DataFrame:
    """Lines from the Parquet files arriving in folder ``source``.

    ``file_pattern`` (a glob on file names) selects the line files when the folder
    also holds other tables.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def latest_per_title(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: per tconst, the values of its greatest (file_name, line_no)."""
    parsed = parse_rating_lines(lines)
    newest = F.max(F.struct("file_name", "line_no", "averageRating", "numVotes"))
    return parsed.groupBy("tconst").agg(newest.alias("r")).select(
        "tconst", "r.averageRating", "r.numVotes", "r.file_name", "r.line_no"
    )


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Parquet folders partitioned by ``batch``, or None when none exist yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max(F.struct("file_name", "line_no", "averageRating", "numVotes"))
    return rows.groupBy("tconst").agg(newest.alias("r")).select(
        "tconst", "r.averageRating", "r.numVotes", "r.file_name", "r.line_no"
    )


# Hash buckets of the latest-rating table; a batch reads only its titles' buckets.
BUCKETS = 64


def title_bucket(c: str = "tconst") -> "F.Column":
    return F.pmod(F.xxhash64(F.col(c)), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class LatestRatingsTable:
    """Merge-on-read table of the latest rating per title.

    Each batch appends its updated titles as one change folder. Every
    ``compact_every`` batches the table is compacted into a snapshot, so a read
    touches the newest snapshot and at most ``compact_every`` change folders
    instead of the stream's whole history. Changes and snapshots are partitioned
    by a hash bucket of the title, so looking up a few titles reads only their
    buckets.
    """

    root: str
    compact_every: int = 10

    def _changes(self, epoch: int) -> str:
        return f"{self.root}/changes/batch={epoch:012d}"

    def _snapshot(self, epoch: int) -> str:
        return f"{self.root}/snapshots/batch={epoch:012d}"

    @staticmethod
    def _write(rows: DataFrame, path: str) -> None:
        (rows.select(*LATEST_COLUMNS).withColumn("bucket", title_bucket())
         .write.mode("overwrite").partitionBy("bucket").parquet(path))

    def write_changes(self, rows: DataFrame, epoch: int) -> None:
        self._write(rows, self._changes(epoch))
        if self.compact_every and epoch % self.compact_every == self.compact_every - 1:
            self._write(self.read(rows.sparkSession, before_batch=epoch + 1), self._snapshot(epoch))

    def read(self, spark: SparkSession, before_batch: int | None = None,
             buckets: list[int] | None = None) -> DataFrame:
        """The latest row per title, from batches before ``before_batch``; with
        ``buckets``, only titles in those hash buckets (their partitions alone are read)."""
        def limit(df: DataFrame) -> DataFrame:
            if before_batch is not None:
                df = df.filter(F.col("batch") < before_batch)
            if buckets is not None:
                df = df.filter(F.col("bucket").isin(buckets))
            return df

        changes = _read_batches(spark, f"{self.root}/changes")
        if changes is None:
            return _empty_latest(spark)
        changes = limit(changes)
        snapshots = _read_batches(spark, f"{self.root}/snapshots")
        if snapshots is not None:
            if before_batch is not None:
                snapshots = snapshots.filter(F.col("batch") < before_batch)
            # One number: the newest snapshot before the read point. A snapshot holds
            # every title up to its batch, so it serves any choice of buckets.
            base = snapshots.agg(F.max("batch")).first()[0]
            if base is not None:
                rows = limit(snapshots).filter(F.col("batch") == base).select(*LATEST_COLUMNS).unionByName(
                    changes.filter(F.col("batch") > base).select(*LATEST_COLUMNS)
                )
                return _newest(rows)
        return _newest(changes.select(*LATEST_COLUMNS))


def _empty_latest(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "tconst string, averageRating decimal(3,1), numVotes int, file_name string, line_no bigint"
    )


TOTALS_SCHEMA = "genreName string, total_votes bigint, title_count bigint, voted_titles bigint"


@dataclass(frozen=True)
class GenreTotalsTable:
    """Per-genre vote totals, one full snapshot per batch (the genre list is small)."""

    root: str

    def _path(self, epoch: int) -> str:
        return f"{self.root}/totals/batch={epoch:012d}"

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        snaps = _read_batches(spark, f"{self.root}/totals")
        if snaps is None:
            return spark.createDataFrame([], TOTALS_SCHEMA)
        if before_batch is not None:
            snaps = snaps.filter(F.col("batch") < before_batch)
        last = snaps.agg(F.max("batch").alias("batch"))
        return snaps.join(last, "batch").select("genreName", "total_votes", "title_count", "voted_titles")

    def write(self, totals: DataFrame, epoch: int) -> None:
        totals.coalesce(1).write.mode("overwrite").parquet(self._path(epoch))

    def result(self, spark: SparkSession) -> DataFrame:
        """Final totals: genres with at least one rated title."""
        t = self.read(spark)
        return t.filter(F.col("title_count") > 0).select(
            "genreName",
            F.when(F.col("voted_titles") > 0, F.col("total_votes")).cast("bigint").alias("total_votes"),
            F.col("title_count").cast("bigint").alias("title_count"),
        )


def eligible_title_genres(title_basics: DataFrame) -> DataFrame:
    """(tconst, genreName) of the titles whose ratings count: those with a start year."""
    with_year = title_basics.filter(to_int("startYear").isNotNull())
    return title_genre_tokens(with_year).filter(F.col("tconst").isNotNull())


def genre_contributions(rows: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: votes, titles and titles with votes, of the given per-title rows."""
    return rows.select("tconst", "numVotes").join(genres, "tconst").groupBy("genreName").agg(
        F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.count(F.lit(1)).cast("bigint").alias("title_count"),
        F.count("numVotes").cast("bigint").alias("voted_titles"),
    )


def _apply_delta(previous: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    signed = (
        previous.unionByName(added)
        .unionByName(removed.select(
            "genreName", (-F.col("total_votes")).alias("total_votes"),
            (-F.col("title_count")).alias("title_count"), (-F.col("voted_titles")).alias("voted_titles"),
        ))
    )
    return signed.groupBy("genreName").agg(
        F.sum("total_votes").cast("bigint").alias("total_votes"),
        F.sum("title_count").cast("bigint").alias("title_count"),
        F.sum("voted_titles").cast("bigint").alias("voted_titles"),
    )


def run_rating_stream(spark: SparkSession, source: str, root: str,
                      title_basics: DataFrame | None = None,
                      files_per_batch: int | None = None,
                      available_now: bool = True,
                      file_pattern: str | None = None,
                      compact_every: int = 10) -> list[StreamingQuery]:
    """Start the latest-rating and quarantine queries; with ``title_basics``, also genre totals.

    Output lives under ``root``: ``latest`` (merge-on-read table), ``quarantine``,
    ``genre_totals`` and the two checkpoints. With ``available_now`` the queries
    process everything present and stop.
    """
    lines = line_stream(spark, source, files_per_batch, file_pattern)
    table = LatestRatingsTable(f"{root}/latest", compact_every)
    totals = GenreTotalsTable(f"{root}/genre_totals") if title_basics is not None else None
    if title_basics is not None:
        # Written once in the checkpoint folder, not parsed again for every batch.
        checkpoint_folder(spark)
        genres = eligible_title_genres(title_basics).checkpoint()

    def upsert(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()  # several jobs read it
        if totals is not None:
            # The batch's buckets: at most BUCKETS small integers.
            touched = [r[0] for r in batch.select(title_bucket()).distinct().collect()]
            before = table.read(session, before_batch=epoch, buckets=touched)
            replaced = before.join(batch.select("tconst"), "tconst", "left_semi")
            added = genre_contributions(batch, genres)
            removed = genre_contributions(replaced, genres)
            totals.write(_apply_delta(totals.read(session, before_batch=epoch), added, removed), epoch)
        table.write_changes(batch, epoch)
        batch.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    latest = (
        latest_per_title(lines).writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoints/latest")
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        rejected_lines(lines).writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [latest, quarantine]


def wait_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def latest_ratings_result(spark: SparkSession, root: str) -> DataFrame:
    return LatestRatingsTable(f"{root}/latest").read(spark).select(*LATEST_COLUMNS)


def genre_totals_result(spark: SparkSession, root: str) -> DataFrame:
    return GenreTotalsTable(f"{root}/genre_totals").result(spark)
