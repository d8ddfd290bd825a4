"""Reading the six raw catalogue feeds.

Every feed column is read as text and selected by header name; typing happens in
the warehouse build. Two physical layouts are supported:

* a folder of Parquet tables, one per feed, named ``<feed>.parquet`` with the
  ratings feed delivered as raw lines (``file_name``, ``line_no``, ``line``);
* a folder of the gzip tab-separated dump files (``title.basics.tsv.gz`` ...).
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelstar.schemas import FEED_COLUMNS

# Dump file names of the tab-separated layout, by feed.
TSV_FILES = {
    "title_basics": "title.basics.tsv.gz",
    "name_basics": "name.basics.tsv.gz",
    "title_crew": "title.crew.tsv.gz",
    "title_principals": "title.principals.tsv.gz",
    "title_episode": "title.episode.tsv.gz",
    "rating_lines": "title.ratings.tsv.gz",
}


@dataclass(frozen=True)
class Feeds:
    """The six raw feeds as DataFrames of text columns."""

    title_basics: DataFrame
    name_basics: DataFrame
    title_crew: DataFrame
    title_principals: DataFrame
    title_episode: DataFrame
    rating_lines: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def map(self, fn) -> "Feeds":
        return replace(self, **{name: fn(name, df) for name, df in self.items()})


def feed_schema(name: str) -> StructType:
    """Every feed column is text, except the line number of the ratings lines."""
    return StructType([
        StructField(c, LongType() if c == "line_no" else StringType()) for c in FEED_COLUMNS[name]
    ])


def read_feed_tables(spark: SparkSession, folder: str) -> Feeds:
    """Feeds stored as Parquet tables ``<folder>/<feed>.parquet``.

    The declared schema selects the columns by name, so no file footer is read to
    plan the scan and columns beyond the used ones are never read.
    """
    base = folder.rstrip("/")
    return Feeds(**{
        name: spark.read.schema(feed_schema(name)).parquet(f"{base}/{name}.parquet")
        for name in FEED_COLUMNS
    })


def _raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, the start of the file's split they came from, and their order in it."""
    return spark.read.text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines with their file name and 1-based line number.

    Each split of a file is read by one task in order, and ``monotonically_increasing_id``
    counts up within it; a line's number is its place in the split plus the lines of the
    file's earlier splits. Only one row per split is aggregated, so the lines themselves are
    never shuffled.
    """
    raw = _raw_lines(spark, path)
    splits = raw.groupBy("_file", "_split").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return raw.join(starts, ["_file", "_split"]).select(
        "file_name", (F.col("_before") + F.col("_pos") - F.col("_start") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_tsv_strict(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): a tab-separated feed with columns selected by header name.

    A file's first line is its header, in any column order; reading fails if a column
    is missing from it. A line with more fields than its header is rejected with its
    field count; a shorter line keeps its present fields and reads the rest as null.
    """
    raw = _raw_lines(spark, path).withColumn("_f", F.split("line", "\t", -1))
    place = F.struct("_split", "_pos")
    headers = raw.groupBy("_file").agg(F.min_by("_f", place).alias("_h"), F.min(place).alias("_first"))
    body = raw.join(F.broadcast(headers), "_file").filter(place != F.col("_first"))  # one row per file
    counted = body.withColumn("field_count", F.size("_f")).withColumn("_width", F.size("_h"))

    def field(name: str) -> F.Column:
        at = F.array_position("_h", name).cast("int")
        missing = F.raise_error(F.concat(F.lit(f"no column {name} in "), F.col("file_name"))).cast("int")
        return F.get("_f", F.when(at > 0, at - 1).otherwise(missing)).alias(name)

    rows = counted.filter(F.col("field_count") <= F.col("_width")).select(*map(field, columns))
    rejected = counted.filter(F.col("field_count") > F.col("_width")).select(
        "file_name", "line", F.col("field_count").cast("int").alias("field_count")
    )
    return rows, rejected


def read_tsv_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Feeds stored as the gzip tab-separated dump files.

    Columns are selected by header name and over-long lines are left out (see
    :func:`rejected_tsv_lines`); the ratings feed is kept as numbered raw lines so
    that its corrections and quarantine work line by line.
    """
    base = folder.rstrip("/")
    frames = {}
    for name, columns in FEED_COLUMNS.items():
        path = f"{base}/{TSV_FILES[name]}"
        if name == "rating_lines":
            frames[name] = read_lines_numbered(spark, path)
        else:
            frames[name] = read_tsv_strict(spark, path, columns)[0]
    return Feeds(**frames)


def rejected_tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long lines of the five column feeds: feed, file_name, line, field_count."""
    base = folder.rstrip("/")
    parts = []
    for name, columns in FEED_COLUMNS.items():
        if name == "rating_lines":
            continue
        rejected = read_tsv_strict(spark, f"{base}/{TSV_FILES[name]}", columns)[1]
        parts.append(rejected.select(F.lit(name).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Sort keys that make "the first n rows" of a feed well defined.
FEED_ORDER = {
    "title_basics": ["tconst"],
    "name_basics": ["nconst"],
    "title_crew": ["tconst"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_episode": ["tconst"],
    "rating_lines": ["file_name", "line_no"],
}


def first_rows(feeds: Feeds, n: int) -> Feeds:
    """A trial load's input: the first ``n`` rows of each feed, independently.

    Rows are ordered by the feed's key first so that the sample is the same on any
    number of files and partitions; Spark runs this as a per-partition top-n.
    """
    return feeds.map(lambda name, df: df.orderBy(*FEED_ORDER[name]).limit(n))


def stage_feeds(spark: SparkSession, feeds: Feeds, folder: str) -> Feeds:
    """Write each feed once as Parquet under ``folder`` and read it back from there.

    A gzip dump is decompressed and parsed by one task per file; staging does that
    once per refresh instead of once per table that reads the feed, and the staged
    files are columnar and split by row group for every later read.
    """
    base = folder.rstrip("/")
    for name, df in feeds.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return read_feed_tables(spark, base)
