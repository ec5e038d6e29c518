"""Web archives in the WARC format: writing pages, and reading archives of any size in parallel.

An archive has no index, and a payload can hold text that looks like the start of a record.  So a file is cut
wherever a record might start, and every such place tells where its record would end.  Only what a chain of
those steps reaches from the file's first byte is a record.  The steps are first followed within a block of
the file, then from block to block by pointer jumping, which doubles the way covered with each round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmscope.llm.tables import saved

END = "\r\n\r\n"
MAGIC = "WARC/1."
#: What lies between two records; the archive's first record starts with the magic alone.
BETWEEN = END + MAGIC
#: Bytes from which a payload that occurs again is stored once.
LEAST_REPEAT = 1000


def header(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL.  Line breaks in the value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def first_copies(pages: DataFrame, least: int) -> DataFrame:
    """digest, size and ``original``, the largest id, of payloads of ``least`` bytes or more that several pages have."""
    told = pages.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).where(F.col("size") >= least)
    return told.groupBy("digest", "size").agg(F.max("id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")


def write_archives(pages: DataFrame, path: str, least: int = LEAST_REPEAT) -> None:
    """Write pages (id, url, payload) as an archive for each task, in the new folder ``path``.

    Ids are whole numbers, each on one page.  Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest id becomes a response, and the others become revisits, which refer to it.  All others are responses.
    A NULL payload is an empty one, and a NULL url is left out.
    """
    pages = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    copies = saved(first_copies(pages, least), "repeated-payloads").withColumnsRenamed({"digest": "_digest", "size": "_size"})
    found = pages.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    found = found.join(copies, (F.col("digest") == F.col("_digest")) & (F.col("size") == F.col("_size")), "left")
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    repeats = F.col("original") != F.col("id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    block = F.concat(http, F.when(repeats, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"),
        header("WARC-Type", F.when(repeats, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(repeats, name(F.col("original")))),
        header("WARC-Profile", F.when(repeats, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(END),
        F.col("block"),
    )
    # The text writer ends each row with the line separator, which is how a record ends.
    found.withColumn("block", block).select(record).write.option("lineSep", END).text(path)


def field(head: Column, name: str) -> Column:
    """The value of a record's header, or NULL."""
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def content_length(head: Column) -> Column:
    return field(head, "Content-Length").try_cast("long")


def steps_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one block with ``at``, their byte in the file, ``next``, where the record after them would start, and
    ``leaves_to``, where the steps from there lead to outside the block."""
    rows = rows.sort_values("place", ignore_index=True)
    sizes = rows["size"].to_numpy() + len(BETWEEN)
    at = rows["block_at"].iloc[0] + np.cumsum(sizes) - sizes
    # Without a length, nothing follows.
    following = np.where(rows["length"].isna(), -1, at + rows["head"] + rows["length"].fillna(0) + len(END + BETWEEN)).astype(np.int64)
    leaves_to, index = following.copy(), {a: i for i, a in enumerate(at.tolist())}
    for i in range(len(at) - 1, -1, -1):
        inside = index.get(following[i])
        if inside is not None:
            leaves_to[i] = leaves_to[inside]
    return rows.assign(at=at, next=following, leaves_to=leaves_to)[STEPS.replace(" long", "").replace(" string", "").split(", ")]


def reached_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one block with ``reached``: whether the steps from an ``entered`` one lead to them."""
    rows = rows.sort_values("at", ignore_index=True)
    reached, following = rows["entered"].to_numpy().copy(), rows["next"].to_numpy()
    index = {a: i for i, a in enumerate(rows["at"].tolist())}
    for i in range(len(rows)):
        if reached[i] and following[i] in index:
            reached[index[following[i]]] = True
    return rows.assign(reached=reached).drop(columns="entered")


STEPS = "file string, block long, place long, size long, at long, next long, leaves_to long"


def entered_blocks(steps: DataFrame) -> DataFrame:
    """file and ``at`` of every piece through which the chain of records from a file's start enters a block."""
    entries = steps.select("file", F.col("leaves_to").alias("at")).distinct()
    jumps = saved(steps.join(entries, ["file", "at"], "left_semi").select("file", "at", F.col("leaves_to").alias("to")), "jumps")
    reached = saved(steps.where("at = 0").select("file", "at", F.col("leaves_to").alias("to")), "entered")
    reached, fresh = reached.select("file", "at"), reached.select("file", F.col("to").alias("at"))
    reached = saved(reached.unionByName(fresh), "entered")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = saved(reached.unionByName(further).distinct(), "entered")
        then = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = saved(jumps.join(then, ["file", "to"]).select("file", "at", F.col("further").alias("to")), "jumps")
    return reached


def record_pieces(pieces: DataFrame) -> DataFrame:
    """Which ``pieces`` aren't a whole record: place, and file, at and ``until`` of the record that they are part of.

    Those that belong to no record have no ``at``.
    """
    sizes = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + len(BETWEEN)).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("block_at"))
    steps = pieces.join(starts, ["file", "block"]).groupBy("file", "block").applyInPandas(steps_in_block, STEPS)
    steps = saved(steps, "record-steps")
    entered = entered_blocks(steps).withColumn("entered", F.lit(True))
    marked = steps.join(entered, ["file", "at"], "left").withColumn("entered", F.coalesce("entered", F.lit(False)))
    marked = saved(marked.groupBy("file", "block").applyInPandas(reached_in_block, f"{STEPS}, reached boolean"), "reached-records")

    record = F.when(F.col("reached"), F.struct("at", "next"))
    last = marked.groupBy("file", "block").agg(F.max(record).alias("last"))
    carried = last.select("file", "block", F.last("last", True).over(before).alias("carried"))
    so_far = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owned = marked.withColumn("record", F.last(record, True).over(so_far)).join(carried, ["file", "block"])
    owned = owned.withColumn("record", F.coalesce("record", "carried"))
    whole = F.col("reached") & (F.col("next") <= F.col("at") + F.col("size") + len(BETWEEN))
    within = F.col("at") < F.col("record.next")
    return owned.where(~whole).select("place", "at", F.when(within, F.col("record.at")).alias("record"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``: file, type, record_id, url, digest, refers_to and payload.

    The payload is binary; for HTTP messages it is their body.  A header that a record lacks is NULL.  Archives may be
    compressed by gzip.  After a damaged record nothing tells where the next one starts, so the rest of that file is left out.
    """
    value, head = F.col("value"), F.substring_index("value", END, 1)
    cut = spark.read.option("lineSep", BETWEEN).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.octet_length(value).cast("long").alias("size"),
        F.octet_length(head).cast("long").alias("head"),
        content_length(head).alias("length"),
        "value",
    )
    cut = saved(cut, "archive-pieces", "zstd")
    parts = saved(record_pieces(cut.drop("value")), "record-parts")
    found = cut.join(parts, "place", "left")
    joined = F.array_join(F.sort_array(F.collect_list(F.struct("at", "value")))["value"], BETWEEN)
    broken = found.where("record IS NOT NULL").groupBy("file", "record").agg(joined.alias("value"))
    whole = cut.join(parts, "place", "left_anti").select("file", "value").unionByName(broken.select("file", "value"))

    block = F.substring(value.cast("binary"), F.octet_length(head) + len(END) + 1, content_length(head).cast("int"))
    told = whole.select("file", head.alias("head"), block.alias("block"))
    message = F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END) + 1
    body = F.substring("block", message, F.octet_length("block"))
    return told.select(
        "file",
        field(F.col("head"), "WARC-Type").alias("type"),
        field(F.col("head"), "WARC-Record-ID").alias("record_id"),
        field(F.col("head"), "WARC-Target-URI").alias("url"),
        field(F.col("head"), "WARC-Payload-Digest").alias("digest"),
        field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        F.when(F.contains(F.coalesce(field(F.col("head"), "Content-Type"), F.lit("")), F.lit("application/http")), body).otherwise(F.col("block")).alias("payload"),
    )
