"""Removal of lines that many documents share, on built-in functions alone.

A line that several documents hold stays in the one with the smallest id.  Hashes of the lines are
dealt out by range and sorted by document and position within each hash, so a line's first occurrence
comes first, and is carried along the ones that follow it.  Very frequent lines are cut into stretches of
documents, which can lie in several ranges; only their first occurrences are compared once more.  What
goes back to a document is a bitmap of its lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmscope.llm.tables import saved
from filmscope.llm.text_columns import WHITE_SPACE, lines, lower_ascii

#: Characters that a line needs, without white space at its ends, to count as a copy of another.
LEAST_CHARACTERS = 10
#: Lines that are cut into stretches, at most, the part of all lines from which one is, and stretches to a line.
FREQUENT_LINES, FREQUENT_PART, STRETCHES = 1000, 1 / 2000, 512


def line_occurrences(docs: DataFrame) -> DataFrame:
    """Where each line stands that is long enough: its hashes, doc_id, version of the text, position."""
    split = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines(F.col("text"))).alias("position", "line")
    )
    key = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        split.select("doc_id", "version", "position", key.alias("key"))
        .where(F.length("key") >= LEAST_CHARACTERS)
        .withColumn("key", lower_ascii(F.col("key")))
        .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "position", "version")
    )


def with_first_documents(placed: DataFrame) -> DataFrame:
    """``placed`` with ``first``, the smallest doc_id that has the line."""
    rows, least, most = placed.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    if not rows:
        return placed.withColumn("first", F.col("doc_id"))
    # The sketch finds every value that has more than a few ten-thousandths of the rows.
    counted = placed.agg(F.expr(f"approx_top_k(hash, {FREQUENT_LINES}, {10 * FREQUENT_LINES})").alias("top"))
    frequent = saved(counted.select(F.inline("top")).where(F.col("count") > rows * FREQUENT_PART).select(F.col("item").alias("hash"), F.lit(True).alias("frequent")), "frequent-lines")
    stretch = F.floor((F.col("doc_id").cast("double") - least) / (float(most) - least + 1) * STRETCHES)
    dealt = placed.join(F.broadcast(frequent), "hash", "left").withColumn("stretch", F.when(F.col("frequent"), stretch).otherwise(0))
    line = ["hash", "check", "stretch"]
    so_far = Window.partitionBy(*line).orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    ranged = dealt.repartitionByRange(*line).withColumn("first", F.first("doc_id").over(so_far))
    ranged = saved(ranged, "first-documents")
    # At most STRETCHES rows for each frequent line, so this join's right side is small.
    settled = ranged.where("frequent").groupBy("hash", "check").agg(F.min("first").alias("earliest"))
    found = ranged.join(F.broadcast(settled), ["hash", "check"], "left")
    return found.withColumn("first", F.coalesce("earliest", "first"))


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """Which lines stay, for each document that loses any: doc_id, version, keep, n_dropped.

    ``keep`` has a 64-bit number for every 64 lines, up to the last one that loses a line; bit 0
    of the first stands for the first line, and 1 means that it stays.  ``version`` is a hash of
    the text, which tells apart rows with the same id.  Lines are compared without white space at
    their ends and without regard to the case of A to Z.  Documents without an id or a text, and
    repeated lines within the document that keeps them, lose nothing.
    """
    dropped = with_first_documents(saved(line_occurrences(docs), "lines")).where("doc_id > first")
    bit = F.expr("shiftleft(1L, position % 64)")
    stretches = dropped.groupBy("doc_id", "version", F.expr("position div 64").cast("int").alias("at")).agg(
        F.bit_or(bit).alias("bits")
    )
    gaps = lambda x, i, before: F.array_repeat(F.lit(-1).cast("long"), x["at"] - F.coalesce(before["at"] + 1, F.lit(0)))
    marked = F.transform("marked", lambda x, i: F.concat(gaps(x, i, F.get("marked", i - 1)), F.array(F.bitwise_not(x["bits"]))))
    return (
        stretches.groupBy("doc_id", "version")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("marked"),
            F.sum(F.bit_count("bits")).alias("n_dropped"),
        )
        .select("doc_id", "version", F.flatten(marked).alias("keep"), "n_dropped")
    )


def kept_lines(text: Column, keep: Column) -> Column:
    """``text`` without the lines that the bitmap ``keep`` drops; all of it where that is NULL."""
    stays = lambda _, i: F.coalesce(
        F.call_function("shiftrightunsigned", F.get(keep, F.floor(i / 64).cast("int")), i % 64).bitwiseAND(1) == 1, F.lit(True)
    )
    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(lines(text), stays), "\n"))


def cut_texts(docs: DataFrame) -> DataFrame:
    """``row``, with all columns of ``docs``, ``text`` without the lines that don't stay, and ``n_dropped``."""
    keeps = keep_bitmaps(docs.select("doc_id", "text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    found = rows.join(keeps, same, "left")
    return found.select("row", kept_lines(F.col("row.text"), F.col("keep")).alias("text"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts cut down to the lines that stay, and the number dropped.

    Adds ``n_lines_dropped``, in place of a column of that name; all other columns pass through.
    """
    others = [c for c in docs.columns if c != "n_lines_dropped"]
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in others]
    return cut_texts(docs).select(*columns, F.col("n_dropped").alias("n_lines_dropped"))
