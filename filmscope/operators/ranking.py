"""Sorting, top-k and arg-max with explicit, repeatable tie rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, col: str, ascending: bool = True, tie: str | None = None) -> DataFrame:
    """Sort with NULLs last in both directions, then by ``tie`` ascending."""
    first = F.asc_nulls_last(col) if ascending else F.desc_nulls_last(col)
    return df.orderBy(first, *([F.asc(tie)] if tie else []))


def top_k(df: DataFrame, col: str, k: int, tie: str, by: Sequence[str] = (), rank: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``col`` (per ``by`` group), ties by ``tie`` ascending.

    Ungrouped this plans as ``TakeOrderedAndProject`` (a per-partition heap of k
    rows); grouped, Spark adds a per-partition ``WindowGroupLimit`` before the
    shuffle.  ``rank`` names an optional 1-based rank column.
    """
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last(col), F.asc(tie))
    out = df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
    return out.withColumnRenamed("_rk", rank) if rank else out.drop("_rk")


def arg_max(df: DataFrame, key: str, col: str) -> DataFrame:
    """One row: the ``key`` with the largest non-NULL ``col``, the smallest key winning ties."""
    valid = df.filter(F.col(col).isNotNull())
    return valid.agg(
        F.max_by(F.col(key), F.struct(F.col(col), -F.col(key))).alias(key),
        F.max(col).alias(col),
    )
