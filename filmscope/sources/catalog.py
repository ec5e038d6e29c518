"""Readers for the raw catalog tables, always with a declared schema.

Schemas are declared up front so a read never samples the data to infer types:
inference is a full extra pass on a large delivery and can change from file to
file.  Text columns stay text here; typing happens in ``filmscope.plans.cleaning``
with total (never failing) parse expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILM_TITLES = "film_titles"
TITLE_UPDATES = "title_updates"
RATING_SNAPSHOTS = "rating_snapshots"

# The raw catalog line as delivered: dirty numbers and lists arrive as text.
CATALOG_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("release_year", T.StringType()),
    T.StructField("runtime", T.StringType()),
    T.StructField("genres_list", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("AverageRating", T.DoubleType()),
    T.StructField("IMDB_Rating", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.DoubleType()),
    T.StructField("Director", T.StringType()),
    T.StructField("Star1", T.StringType()),
    T.StructField("Writer", T.StringType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("overview_sentiment", T.DoubleType()),
]
PASS_THROUGH_FIELDS = [
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
]
RAW_CATALOG_SCHEMA = T.StructType(CATALOG_FIELDS + PASS_THROUGH_FIELDS)
RAW_COLUMNS = [f.name for f in RAW_CATALOG_SCHEMA.fields]
TEXT_COLUMNS = [f.name for f in RAW_CATALOG_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# The same line with every column as text, for CSV deliveries.
ALL_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RAW_COLUMNS])

TITLE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + CATALOG_FIELDS[1:]
)

RATING_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("IMDB_Rating", T.StringType()),
        T.StructField("AverageRating", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.DoubleType()),
    ]
)

SCHEMAS = {
    FILM_TITLES: RAW_CATALOG_SCHEMA,
    TITLE_UPDATES: TITLE_UPDATES_SCHEMA,
    RATING_SNAPSHOTS: RATING_SNAPSHOTS_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one catalog table from ``source_dir`` with its declared schema.

    ``columns`` narrows the scan; Parquet then reads only those column chunks.
    Asking for a column the table does not declare fails at once.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(source_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in schema.fieldNames()]
        if missing:
            raise ValueError(f"{name} has no column(s) {missing}")
        df = df.select(*columns)
    return df


def read_film_titles(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, source_dir, FILM_TITLES, columns)


def read_title_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TITLE_UPDATES)


def read_rating_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RATING_SNAPSHOTS)
