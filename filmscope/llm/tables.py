"""Reading corpus tables and keeping intermediate ones in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from filmscope.sources.workspace import workspace_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as a Parquet table of its own in the shared folder, and read back.

    This cuts the lineage: a lost executor costs a reread, never a recomputation.  Whole texts take
    less room with the compression "zstd".
    """
    path = workspace_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
