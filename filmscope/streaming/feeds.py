"""Streaming change feeds: catalog updates and rating captures.

Redelivered messages repeat their whole row, so they are removed by a
streaming deduplication on the message key.  Without a watermark its state
holds every key seen (use a RocksDB state store for large feeds); this keeps
results exact however late a copy arrives.  Winners are kept by stateful
``max_by`` aggregations, so a late, older message can never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmscope.functions.parsing import to_number
from filmscope.plans import updates
from filmscope.sources.catalog import RATING_SNAPSHOTS, SCHEMAS, TITLE_UPDATES
from filmscope.sources.film_store import FilmStore
from filmscope.streaming.changelog import batch_path, read_current, read_table_stream, start, write_batch

MICROS_PER_DAY = 86_400_000_000
LATE_AFTER_MICROS = 24 * 3_600_000_000


def _write_to(path: str):
    return lambda df, batch_id: write_batch(df, batch_id, path)


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


# --- rating captures --------------------------------------------------------------


def start_latest_ratings(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Keep the newest capture and the distinct capture count of each title."""
    snaps = read_table_stream(spark, source_dir, RATING_SNAPSHOTS, max_files_per_trigger).dropDuplicates(["snapshot_id"])
    order = F.struct(F.col("captured_at"), F.col("snapshot_id"))
    capture = F.struct(
        "captured_at", "snapshot_id", *[F.col(c) for c in updates.RATING_VALUE_COLUMNS]
    )
    latest = snaps.groupBy("id").agg(F.max_by(capture, order).alias("l"), F.count(F.lit(1)).alias("n_captures"))
    return start(latest, checkpoint, _write_to(out_path), **trigger)


def current_ratings(spark: SparkSession, out_path: str) -> DataFrame:
    """The current-ratings table: one row per title as of the last processed capture."""
    cur = read_current(spark, out_path, ["id"])
    return cur.select(
        "id",
        F.col("l.captured_at").alias("captured_at"),
        F.col("l.snapshot_id").alias("snapshot_id"),
        to_number(F.col("l.IMDB_Rating")).alias("IMDB_Rating"),
        F.col("l.AverageRating").alias("AverageRating"),
        F.col("l.vote_average").alias("vote_average"),
        F.col("l.vote_count").alias("vote_count"),
        "n_captures",
    )


def start_rating_log(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Keep every capture as it came, a small batch at a time."""
    snaps = read_table_stream(spark, source_dir, RATING_SNAPSHOTS, max_files_per_trigger)
    return start(snaps, checkpoint, _write_to(out_path), output_mode="append", **trigger)


def logged_captures(spark: SparkSession, out_path: str) -> DataFrame:
    """Each capture in the log once, however often and late it was delivered."""
    names = SCHEMAS[RATING_SNAPSHOTS].fieldNames()
    return read_current(spark, out_path, ["snapshot_id"]).select(names)


# --- catalog change feed ----------------------------------------------------------


def start_title_updates(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    store: FilmStore | None = None,
    **trigger,
) -> StreamingQuery:
    """Keep each title's winning change (latest changed_at, ties to larger update_id).

    With a ``store``, each micro-batch is merged into its films table too.  A batch that is replayed after a failure
    merges the same winners again, which changes nothing.  The empty batch that goes first isn't merged, so that a new
    films table is written with its first changes.
    """
    feed = read_table_stream(spark, source_dir, TITLE_UPDATES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out_path)
        if store is not None and batch_id >= 0:
            store.merge(spark.read.schema(batch.schema).parquet(batch_path(out_path, batch_id)))

    return start(updates.update_winners(feed), checkpoint, handle, **trigger)


def current_winners(spark: SparkSession, out_path: str) -> DataFrame:
    return read_current(spark, out_path, ["id"])


def start_update_volume_by_day(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Running distinct messages and late messages per UTC day of ``changed_at`` and kind."""
    feed = read_table_stream(spark, source_dir, TITLE_UPDATES, max_files_per_trigger).dropDuplicates(["update_id"])
    late = (F.unix_micros("received_at") - F.unix_micros("changed_at")) > LATE_AFTER_MICROS
    rows = feed.select(utc_day("changed_at").alias("day"), updates.normalized_kind().alias("kind"), late.alias("late"))
    counts = rows.groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("late")).alias("n_late")
    )
    return start(counts, checkpoint, _write_to(out_path), **trigger)


def current_update_volume(spark: SparkSession, out_path: str) -> DataFrame:
    return read_current(spark, out_path, ["day", "kind"]).select("day", "kind", "n_messages", "n_late")
