"""Streaming catalog ingest: clean arriving catalog files and keep reports current.

Each query keeps its progress (and, for aggregations, its state) in a
checkpoint folder, so a stopped or failed run resumes where it left off; see
``filmscope.streaming.changelog`` for why output is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmscope.functions.expressions import floor_bucket
from filmscope.operators.aggregates import zero_fill
from filmscope.operators.windows import row_share
from filmscope.plans import cleaning, volume
from filmscope.sources.catalog import FILM_TITLES
from filmscope.streaming.changelog import read_batches, read_current, read_table_stream, start, write_batch


def start_catalog_ingest(
    spark: SparkSession,
    source_dir: str,
    films_path: str,
    funnel_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Append the valid feature films of each arriving catalog file, with the batch's funnel counts."""
    raw = read_table_stream(spark, source_dir, FILM_TITLES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read by two writes; cached for the duration of this batch only.
        batch.persist()
        try:
            write_batch(cleaning.clean_feature_films(batch), batch_id, films_path)
            write_batch(cleaning.cleaning_funnel(batch), batch_id, funnel_path)
        finally:
            batch.unpersist()

    return start(raw, checkpoint, handle, output_mode="append", **trigger)


def ingested_films(spark: SparkSession, films_path: str) -> DataFrame:
    """The films appended so far."""
    return read_batches(spark, films_path).drop("batch_id")


def running_funnel(spark: SparkSession, funnel_path: str) -> DataFrame:
    """``step, stage, n_rows`` summed over all processed batches."""
    return (
        read_batches(spark, funnel_path)
        .groupBy("step", "stage")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def start_titles_per_year(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Running count of catalog lines per release-date year (stateful, update mode)."""
    raw = read_table_stream(spark, source_dir, FILM_TITLES, max_files_per_trigger)
    counts = volume.titles_per_year(raw)
    return start(counts, checkpoint, lambda df, bid: write_batch(df, bid, out_path), **trigger)


def current_titles_per_year(spark: SparkSession, out_path: str) -> DataFrame:
    return read_current(spark, out_path, ["year"]).select("year", "n_titles")


def start_decade_genre_counts(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, **trigger
) -> StreamingQuery:
    """Running tag counts per (decade, genre) of the films cleaned from arriving files."""
    raw = read_table_stream(spark, source_dir, FILM_TITLES, max_files_per_trigger)
    films = cleaning.clean_feature_films(raw)
    tags = films.select(floor_bucket("release_year", 10).alias("decade"), F.explode("genres_list").alias("genre"))
    counts = tags.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("n"))
    return start(counts, checkpoint, lambda df, bid: write_batch(df, bid, out_path), **trigger)


def current_decade_genre_share(spark: SparkSession, out_path: str) -> DataFrame:
    """``decade, genre, n, pct`` from the latest counts, zero-filled over every genre seen."""
    counts = read_current(spark, out_path, ["decade", "genre"]).select("decade", "genre", "n")
    grid = zero_fill(counts, "decade", "genre", "n")
    return row_share(grid, ["decade"], "n", "pct").select("decade", "genre", "n", "pct")
