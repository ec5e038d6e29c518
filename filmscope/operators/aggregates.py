"""Grouped counts, means, rates and summaries.

Every operator here is an ordinary ``groupBy().agg()`` with partial (map-side)
aggregation, so the shuffle carries one row per group and partition, not one
per input row: a hot key costs no more than a cold one.  Grouped operators drop
NULL keys, matching how the catalog reports treat missing years or tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmscope.sources.workspace import reuse


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def stage_counts(df: DataFrame, stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """``step, stage, n_rows``: rows passing each cumulative predicate, in one pass."""
    aggs, cond = [], F.lit(True)
    for i, (name, pred) in enumerate(stages, start=1):
        cond = cond & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("n_rows"))
        for i, (name, _) in enumerate(stages, start=1)
    ]
    return counts.select(F.inline(F.array(*rows)))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value (per ``by`` group), with its share of the group in ``pct``."""
    counts = group_count(df, [*by, col], name)
    total = F.sum(name).over(_window(by))
    return counts.withColumn("pct", F.lit(100.0) * F.col(name) / total)


def _window(by: Sequence[str]):
    from pyspark.sql import Window

    return Window.partitionBy(*by) if by else Window.partitionBy()


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Mean of the non-NULL values per group (NULL where a group has none)."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(F.avg(col).alias(name or f"mean_{col}"))


def flag_rate(df: DataFrame, keys: Sequence[str], flag: str | Column, name: str = "pct") -> DataFrame:
    """Percentage of rows per group where ``flag`` is true."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return (
        _non_null_keys(df, keys)
        .groupBy(*keys)
        .agg((F.lit(100.0) * F.count_if(f) / F.count(F.lit(1))).alias(name))
    )


def group_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """``mean, std, n`` per group: sample deviation (NULL for one value), count of non-NULL values."""
    return (
        _non_null_keys(df, keys)
        .groupBy(*keys)
        .agg(
            F.avg(col).alias("mean"),
            F.stddev_samp(col).alias("std"),
            F.count(col).alias("n"),
        )
    )


def qualify_groups(
    df: DataFrame, keys: Sequence[str], col: str, min_count: int, min_mean: float | None = None
) -> DataFrame:
    """Groups with at least ``min_count`` values and, optionally, a mean of at least ``min_mean``.

    The mean is tested exactly as ``sum >= min_mean * n`` in decimal arithmetic,
    so a mean of exactly the threshold passes whatever the summation order.
    Values are decimals with up to six fractional digits.  A group with a value
    too large for that is tested by its mean in floating point.
    """
    dec = F.col(col).try_cast("decimal(20,6)")
    g = (
        _non_null_keys(df, keys)
        .filter(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(dec).alias("_sum"), F.count(dec).alias("_exact"), F.avg(col).alias("mean"))
    )
    cond = F.col("n") >= min_count
    if min_mean is not None:
        exact = F.col("_sum") >= F.lit(min_mean).cast("decimal(20,6)") * F.col("n")
        cond = cond & F.when(F.col("_exact") == F.col("n"), exact).otherwise(F.col("mean") >= min_mean)
    return g.filter(cond).drop("_sum", "_exact")


def crosstab_counts(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Counts over every observed row value x every observed column value, zero-filled."""
    base = _non_null_keys(df, [row, col])
    # The sparse counts feed both the row values and the grid; checkpoint them
    # so the input is scanned once.
    counts = reuse(base.groupBy(row, col).agg(F.count(F.lit(1)).alias(name)))
    return zero_fill(counts, row, col, name)


def zero_fill(counts: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Sparse ``row, col, name`` counts completed to every observed row x column pair with 0.

    The row axis is a period (decades or years within fixed bounds), so its few
    values are fetched and each column value, of which there may be any number,
    is expanded over them.  The sparse counts are left-joined onto that grid.
    """
    periods = sorted(r[0] for r in counts.select(row).distinct().collect())
    if not periods:
        return counts
    grid = counts.select(col).distinct().select(F.explode(F.array(*[F.lit(v) for v in periods])).alias(row), col)
    return grid.join(counts, [row, col], "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, n, mean, median, min, max`` over the whole table for each column.

    The median is exact and interpolated; the columns are stacked so that one
    histogram and one window serve them all.  Count, mean, minimum and maximum
    come from the same histogram, so the table is scanned once.
    """
    from filmscope.operators.quantiles import exact_quantiles_from_histogram, value_histogram

    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        )
    )
    hist = value_histogram(long, ["column_name"], "value")
    stats = hist.groupBy("column_name").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    med = exact_quantiles_from_histogram(hist, ["column_name"], "value", {"median": 0.5}).select(
        "column_name", "median"
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(stats, "column_name", "left")
        .join(med, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
            "mean",
            "median",
            "min",
            "max",
        )
    )
