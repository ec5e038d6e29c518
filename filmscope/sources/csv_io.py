"""CSV exchange with tools that expect the catalog's text format.

Writes follow RFC 4180 quoting (a quote inside a field is doubled; commas,
quotes and newlines are quoted), keep leading and trailing blanks, write NULL
as an empty field and start each file with a UTF-8 byte order mark.  Tag lists
are written back as list literals such as ``['Drama', 'Crime']``.

A quoted newline forces ``multiLine`` parsing, which cannot split a file, so
CSV is only an exchange format here: jobs convert it to Parquet once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmscope.functions.parsing import format_tag_list, parse_tag_list, to_long, to_number
from filmscope.sources.catalog import ALL_TEXT_SCHEMA, RAW_CATALOG_SCHEMA

BOM = "\ufeff"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_catalog_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Write ``df`` as a folder of CSV parts at ``path``, replacing earlier output.

    Array columns become list-literal text; with ``bom`` the first header name
    carries U+FEFF, which every writer of the folder emits as the file's BOM.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = format_tag_list(c)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    if bom and out.columns:
        out = out.withColumnRenamed(out.columns[0], BOM + out.columns[0])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType = ALL_TEXT_SCHEMA) -> DataFrame:
    """Read catalog CSV with a declared schema (no inference); a BOM never reaches a column name."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_delivery(spark: SparkSession, path: str, needed: Sequence[str] = ()) -> DataFrame:
    """A raw catalog delivered as CSV, one file or a folder of them, typed like the Parquet delivery.

    Columns are found by their names in the header, in any order; the files of a folder must agree on it.  Further
    columns are left out, and those that the delivery lacks are NULL.  One that lacks a column in ``needed`` is refused.
    """
    text = spark.read.options(**CSV_OPTIONS, enforceSchema="false").csv(path)
    names = {c.removeprefix(BOM): c for c in text.columns}
    missing = [c for c in needed if c not in names]
    if missing:
        raise ValueError(f"the delivery at {path} has no column {', '.join(missing)}")
    typed = {T.LongType(): to_long, T.DoubleType(): to_number}
    cols = []
    for f in RAW_CATALOG_SCHEMA.fields:
        c = F.col(f"`{names[f.name]}`") if f.name in names else F.lit(None).cast("string")
        cols.append(typed.get(f.dataType, lambda same: same)(c).alias(f.name))
    return text.select(*cols)


FILMS_CSV_DOUBLES = (
    "release_year",
    "runtime",
    "budget",
    "revenue",
    "AverageRating",
    "vote_average",
    "vote_count",
    "overview_sentiment",
)


def export_films_csv(films: DataFrame, path: str) -> DataFrame:
    """Write films as CSV and return the folder read back with its columns typed.

    ``genres_list`` stays list-literal text in the result.
    """
    write_catalog_csv(films, path)
    return _typed(read_catalog_csv(films.sparkSession, path))


def _typed(text: DataFrame) -> DataFrame:
    """Films as CSV text, with their numbers typed."""
    return text.withColumns({"id": to_long("id")} | {c: to_number(c) for c in FILMS_CSV_DOUBLES})


def films_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Films exported by ``export_films_csv``, with the tag list parsed back into an array."""
    return _typed(read_catalog_csv(spark, path)).withColumn("genres_list", parse_tag_list("genres_list"))
