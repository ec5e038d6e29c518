"""Window operators: trailing means, shares of a partition, scaling and extremes.

The ungrouped forms run in a single partition, so they are meant for
already-aggregated tables (one row per year, decade or genre), never for
title-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(df: DataFrame, order: str, col: str, n: int = 5, by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Mean over this row and the ``n - 1`` preceding rows; NULL until ``n`` non-NULL values are in the frame."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(
        name or f"{col}_trend_{n}",
        F.when(F.count(col).over(w) == n, F.avg(col).over(w)),
    )


def row_share(df: DataFrame, by: Sequence[str], col: str, name: str = "pct") -> DataFrame:
    """``100 * col / sum(col)`` within each ``by`` partition (NULL where the sum is 0)."""
    total = F.sum(col).over(Window.partitionBy(*by))
    return df.withColumn(name, F.lit(100.0) * F.try_divide(F.col(col), total))


def scale_to_max(df: DataFrame, col: str, scale: float = 2.0, offset: float = 4.0, name: str | None = None) -> DataFrame:
    """``col / max(col) * scale + offset`` over the whole (aggregated) table."""
    top = F.max(col).over(Window.partitionBy())
    return df.withColumn(name or f"{col}_scaled", F.try_divide(F.col(col), top) * scale + offset)


def mark_extremes(df: DataFrame, col: str, tie: str, k: int = 3, name: str = "tier") -> DataFrame:
    """'top' for the k largest values, 'bottom' for the k smallest, 'top' where both apply.

    Ties are broken by ``tie`` ascending in both directions.
    """
    desc = F.row_number().over(Window.orderBy(F.col(col).desc(), F.col(tie).asc()))
    asc = F.row_number().over(Window.orderBy(F.col(col).asc(), F.col(tie).asc()))
    return (
        df.withColumns({"_d": desc, "_a": asc})
        .withColumn(name, F.when(F.col("_d") <= k, F.lit("top")).when(F.col("_a") <= k, F.lit("bottom")))
        .drop("_d", "_a")
    )


def trailing_frame_mean(col: str | Column, order: str, n: int = 5) -> Column:
    """Column form of ``rolling_mean`` for use inside ``select``."""
    w = Window.orderBy(order).rowsBetween(-(n - 1), 0)
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))
