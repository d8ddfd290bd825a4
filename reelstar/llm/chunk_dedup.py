"""Repeated runs of lines, by chunks whose boundaries their content chooses.

Every line that is not blank is hashed, and a hash rolls over each two neighbouring line hashes.
Where its low bits are zero a chunk begins, so an inserted line moves only the boundaries next to
it and shared runs fall into equal chunks wherever they stand. Two further kinds of chunk, of two
lines each, find what such boundaries would miss:

* the two lines on either side of every boundary, and
* each two neighbouring lines within a chunk, though only in the first copy of that chunk. What
  other copies hold has been found with the chunk itself.

So every run of two or more lines that occurs more than once is found from its first line to its
last, and long copies cost one row a chunk. All occurrences but the first are removed. Blank lines
count only within a run, so that paragraphs do not match by the space between them; a single
repeated line stays.

Digests only nominate chunks. The lines of those nominated are then fetched and compared byte by
byte, so text that is not repeated never goes, whatever its digest is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.repeats import later_copies

BOUNDARY_BITS = 3  # both zero before one line in four
DIGEST_BYTES = 10  # enough to nominate chunks, as bytes are compared afterwards


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` computed once per row.

    A plain column would be put into the functions that use it, and there be computed again
    for every element of an array.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _digest(lines: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.array_join(lines, "\n"), 256)), 1, DIGEST_BYTES)


def _boundaries(lines: Column, hashes: Column) -> Column:
    """Indexes of the lines that begin a chunk; the first line always does."""
    def begins(i: Column) -> Column:
        rolled = F.shiftleft(F.get(hashes, i), 1).bitwiseXOR(F.get(hashes, i + 1))
        return (i == 0) | (rolled.bitwiseAND(F.lit(BOUNDARY_BITS)) == 0)

    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), begins)


def content_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of two or more lines: ``doc_id, text_key, start, end, digest, pairs``.

    ``start`` and ``end`` count lines of the text; ``pairs`` has the same of each two neighbouring
    lines within the chunk. The two lines around a boundary are a chunk too.
    """
    rows = docs.filter(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = _once(rows, "lines", F.split("text", "\n", -1)).drop("text")
    numbered = F.transform("lines", lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    rows = _once(rows, "filled", F.filter(numbered, lambda x: F.trim(x["line"]) != "")).drop("lines")
    rows = rows.filter(F.size("filled") > 1)
    rows = _once(rows, "hashes", F.transform("filled", lambda x: F.xxhash64(x["line"])))
    rows = _once(rows, "begins", _boundaries(F.col("filled"), F.col("hashes"))).drop("hashes")

    def span(start: Column, end: Column) -> list[Column]:
        lines = F.slice("filled", start + 1, end - start)
        return [F.get("filled", start)["at"].alias("start"), (F.get("filled", end - 1)["at"] + 1).alias("end"),
                _digest(F.transform(lines, lambda x: x["line"])).alias("digest")]

    def chunk(bounds: Column) -> Column:
        start, end = bounds["start"], bounds["end"]
        pairs = F.transform(F.sequence(start, end - 2), lambda i: F.struct(*span(i, i + 2)))
        return F.struct(*span(start, end), pairs.alias("pairs"))

    def bounds(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    whole = F.transform("begins", lambda at, i: bounds(at, F.coalesce(F.get("begins", i + 1), F.size("filled"))))
    around = F.transform(F.filter("begins", lambda at: at > 0), lambda at: bounds(at - 1, at + 1))
    rows = _once(rows, "bounds", F.filter(F.concat(whole, around), lambda b: b["end"] - b["start"] > 1))
    return rows.select("doc_id", "text_key", F.explode(F.transform("bounds", chunk)).alias("c")).select(
        "doc_id", "text_key", "c.*")


def _nominated(docs: DataFrame) -> DataFrame:
    """Chunks and pairs of lines whose digest occurs more than once: ``doc_id, text_key, start, end``."""
    place = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"), F.col("start"), F.col("end")]
    same = Window.partitionBy("digest").orderBy(*place)
    so_far = same.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = content_chunks(docs).select(
        "*", F.first(F.struct("doc_id", "text_key", "end")).over(so_far).alias("first"),
        F.lead("start").over(same).isNotNull().alias("followed"))
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    itself = F.array(F.struct("start", "end", "digest"))
    spans = F.when(~(same_text & (F.col("start") < F.col("first.end"))), itself).when(
        F.col("followed") & (F.size("pairs") > 1), F.concat(itself, "pairs")).otherwise(F.col("pairs"))
    spans = chunks.select("doc_id", "text_key", F.explode(spans).alias("s")).select("doc_id", "text_key", "s.*")
    alone = F.lag("start").over(same).isNull() & F.lead("start").over(same).isNull()
    return spans.withColumn("alone", alone).filter(~F.col("alone")).select("doc_id", "text_key", "start", "end")


def _with_lines(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """``spans`` with the lines they hold, blank ones left out, as ``digest``."""
    wanted = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    # A text of a single line holds no chunk.
    texts = docs.filter(F.trim("text").contains("\n")).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["id"]) & (texts["text_key"] == wanted["key"]))
    rows = _once(rows, "lines", F.split("text", "\n", -1)).drop("text")

    def held(s: Column) -> Column:
        lines = F.filter(F.slice("lines", s["start"] + 1, s["end"] - s["start"]), lambda line: F.trim(line) != "")
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array_join(lines, "\n").alias("digest"))

    return rows.select("doc_id", "text_key", F.explode(F.transform("spans", held)).alias("s")).select(
        "doc_id", "text_key", "s.*")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Later occurrences of repeated runs of lines: ``doc_id, text_key, line, lines``."""
    text = ["doc_id", "text_key"]
    above = Window.partitionBy(*text).orderBy("start", "end")
    before = above.rowsBetween(Window.unboundedPreceding, -1)
    copies = later_copies(_with_lines(_nominated(docs), docs)).select(*text, "start", "end")
    # Chunks that overlap or touch make up one run.
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    runs = copies.withColumn("apart", apart).withColumn("run", F.sum("apart").over(above))
    return runs.groupBy(*text, "run").agg(F.min("start").alias("line"), F.max("end").alias("end")).select(
        *text, "line", (F.col("end") - F.col("line")).alias("lines"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` less its repeated runs, and ``removed``: (first line, lines) of each.

    The first occurrence is that of the smallest doc_id, then the topmost; a null doc_id ranks
    last. A null text stays null. Rows that repeat both doc_id and text are treated as one and
    lose the same runs. A document may end up empty. An empty table gives an empty one. A column named ``removed`` is replaced.
    """
    gone = repeated_runs(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("line", "lines"))).alias("removed"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    rows = rows.join(gone, rows["doc_id"].eqNullSafe(gone["id"]) & (rows["text_key"] == gone["key"]), "left")
    rows = _once(rows, "lines", F.when(F.col("removed").isNotNull(), F.split("doc.text", "\n", -1)))
    # The kept parts lie between the end of one removed run and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["line"] + r["lines"]))
    starts = F.concat(F.transform("removed", lambda r: r["line"]), F.array(F.size("lines")))
    parts = F.zip_with(ends, starts, lambda a, b: F.slice("lines", a + 1, b - a))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(F.flatten(parts), "\n"))
    none = F.array().cast("array<struct<line:int,lines:int>>")
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "removed")]
    return rows.select(*others, text.alias("text"), F.coalesce("removed", none).alias("removed"))
