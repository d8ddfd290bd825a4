"""Loading the compressed dump files as the source delivers them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.columns import is_missing
from reelstar.schemas import FEED_COLUMNS, RATING_FIELDS
from reelstar.sources.feeds import read_tsv_strict

# The columns of each dump; the ratings dump has fields like the others.
DUMP_COLUMNS = {name: RATING_FIELDS if name == "rating_lines" else columns for name, columns in FEED_COLUMNS.items()}

LOAD_CONCURRENCY = 6


def load_dumps(spark: SparkSession, folders: dict[str, str], target: str) -> DataFrame:
    """Load every feed's gzip dump files into a table and report what arrived in each column.

    ``folders`` names the dump file, or folder of dump files, of each feed. Rows go to
    ``<target>/<feed>``, lines with more fields than their file's header to
    ``<target>/_rejected/<feed>``. Every dump is decompressed once for each of the two.

    Returns ``feed, column_name, loaded_rows, rejected_lines, missing_count, text_length`` (the
    characters of all present values together).
    """
    loads = {feed: (read_tsv_strict(spark, folder, DUMP_COLUMNS[feed]), (f"{target}/{feed}", f"{target}/_rejected/{feed}"))
             for feed, folder in folders.items()}
    # A gzip file is read by one task, so a single dump seldom keeps a cluster busy.
    with ThreadPoolExecutor(max_workers=LOAD_CONCURRENCY) as pool:
        for done in [pool.submit(part.write.parquet, path) for pair in loads.values() for part, path in zip(*pair)]:
            done.result()
    reports = []
    for feed, (parts, paths) in loads.items():
        columns = DUMP_COLUMNS[feed]
        rows, rejected = (spark.read.schema(part.schema).parquet(path) for part, path in zip(parts, paths))
        length = lambda c: F.coalesce(F.sum(F.when(~is_missing(c), F.length(c))), F.lit(0))
        counts = rows.agg(F.count(F.lit(1)).alias("loaded_rows"), F.array(*(F.struct(
            F.lit(c).alias("column_name"), F.count_if(is_missing(c)).alias("missing_count"),
            length(c).alias("text_length")) for c in columns)).alias("columns"))
        total = rejected.agg(F.count(F.lit(1)).alias("rejected_lines"))
        # Both sides have one row.
        both = counts.withColumn("one", F.lit(1)).join(total.withColumn("one", F.lit(1)), "one")
        reports.append(both.select(F.lit(feed).alias("feed"), "loaded_rows", "rejected_lines", F.inline("columns")).select(
            "feed", "column_name", "loaded_rows", "rejected_lines", "missing_count", "text_length"))
    return reduce(DataFrame.unionByName, reports)
