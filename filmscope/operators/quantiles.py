"""Exact and approximate quantiles, box-plot statistics and outliers per group.

Exact quantiles are computed from a value histogram: rows are first counted per
(group, value), which combines map-side and shrinks a group to its distinct
values (runtimes in minutes, ratings in tenths).  The rank of each distinct
value is then found without sending a whole group to one task: values are cut
into order-preserving buckets at two resolutions.  Running sums over the coarse
bucket totals (a table bounded by the spread of the values, not their number)
give the rows below each coarse bucket; running sums over the fine totals
inside one coarse bucket (at most 1024 rows) give the rows below each fine
bucket; a window within each fine bucket gives the rank inside it.  A fine
bucket spans about 2.4e-7 of a value's magnitude, so a group holding a third of
all rows, with continuous values, is spread over many tasks, and no window
partition grows with the number of rows.
Spark's ``percentile``/``median`` aggregates would hold a group's values in
one task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys..., value, cnt``: how often each non-NULL value occurs per group."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


# Buckets per unit of sign(v) * log1p(|v|): each coarse bucket spans about
# 0.025% of a value's magnitude (or 0.00025 near zero), so consecutive integers
# up to a few thousand and one-decimal ratings each get their own bucket.  Fine
# buckets split each coarse bucket in 2**FINE_BITS; the scales are powers of two,
# so scaling is exact and a fine id shifted right is its coarse id.
BUCKETS_PER_LOG_UNIT = 4096
FINE_BITS = 10
FINE_BUCKETS_PER_LOG_UNIT = BUCKETS_PER_LOG_UNIT << FINE_BITS

_LONG_MAX = 2**63 - 1


def order_bucket(c: str | Column, scale: int = BUCKETS_PER_LOG_UNIT) -> Column:
    """A bigint bucket id that never decreases as the double value increases.

    ``log1p`` in the JVM is semi-monotonic, and scaling by a positive constant
    and taking the floor keep order, so ``a < b`` implies
    ``bucket(a) <= bucket(b)``.  Infinities take the extreme ids; NaN, which
    Spark orders above every number, takes the largest.
    """
    v = F.col(c) if isinstance(c, str) else c
    g = F.signum(v) * F.log1p(F.abs(v))
    bucket = (
        F.when(F.isnan(v), F.lit(_LONG_MAX))
        .when(v == float("inf"), F.lit(_LONG_MAX))
        .when(v == float("-inf"), F.lit(-_LONG_MAX))
        .otherwise(F.floor(g * F.lit(float(scale))))
    )
    # The id is only taken of non-NULL values.  Declaring it non-nullable keeps
    # the optimizer from inferring a NULL check on one side of the bucket join,
    # which would make the two branches over the histogram differ and stop
    # Spark from reusing the histogram's shuffle.
    return F.coalesce(bucket, F.lit(0).cast("bigint"))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL, with one copy of each key.

    Group keys may be NULL (a NULL decade is a group of its own), and a
    null-safe join keeps such a group.  It also adds no inferred NULL filters,
    so branches that read the same histogram stay identical and share one
    shuffle.
    """
    renamed = {k: f"_right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    return left.join(r, cond).drop(*renamed.values())


def _cumulate(hist: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Adds ``below`` (rows with a smaller value) and ``n`` (group size) to a histogram.

    ``below`` is the rows in the group's earlier coarse buckets, plus those in
    earlier fine buckets of the same coarse bucket, plus the rows before the
    value in its own fine bucket.  Each running sum is a window over a bounded
    partition: the coarse totals of one group, the fine totals of one coarse
    bucket, the distinct values of one fine bucket.  All branches derive
    deterministically from the histogram, so they agree even if a stage is
    recomputed.
    """
    keys = list(keys)
    fine = order_bucket(F.col(value).cast("double"), FINE_BUCKETS_PER_LOG_UNIT)
    bucketed = hist.withColumn("_fine", fine).withColumn("_coarse", F.shiftright("_fine", FINE_BITS))
    fine_totals = bucketed.groupBy(*keys, "_coarse", "_fine").agg(F.sum("cnt").alias("_fine_cnt"))
    coarse_totals = fine_totals.groupBy(*keys, "_coarse").agg(F.sum("_fine_cnt").alias("_coarse_cnt"))
    before = Window.unboundedPreceding, Window.currentRow
    by_coarse = Window.partitionBy(*keys).orderBy("_coarse").rowsBetween(*before)
    coarse_offsets = coarse_totals.select(
        *keys,
        "_coarse",
        (F.sum("_coarse_cnt").over(by_coarse) - F.col("_coarse_cnt")).alias("_coarse_offset"),
        F.sum("_coarse_cnt").over(Window.partitionBy(*keys)).alias("n"),
    )
    by_fine = Window.partitionBy(*keys, "_coarse").orderBy("_fine").rowsBetween(*before)
    fine_offsets = fine_totals.select(
        *keys, "_coarse", "_fine", (F.sum("_fine_cnt").over(by_fine) - F.col("_fine_cnt")).alias("_fine_offset")
    )
    offsets = join_on_keys(fine_offsets, coarse_offsets, [*keys, "_coarse"]).select(
        *keys, "_fine", (F.col("_coarse_offset") + F.col("_fine_offset")).alias("_offset"), "n"
    )
    inside = Window.partitionBy(*keys, "_fine").orderBy(value).rowsBetween(*before)
    local = bucketed.withColumn("_local_below", F.sum("cnt").over(inside) - F.col("cnt"))
    joined = join_on_keys(local, offsets, [*keys, "_fine"])
    return joined.select(
        *keys,
        value,
        "cnt",
        (F.col("_offset") + F.col("_local_below")).alias("below"),
        "n",
    )


def _value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate: the value whose 0-based rank range [below, below + cnt) holds ``rank``."""
    return F.max(F.when(F.col("below") <= rank, F.col(value)))


def exact_quantiles_from_histogram(
    hist: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """``keys..., n, <name>...``: linear quantiles (position p*(n-1)) from a value histogram."""
    cum = _cumulate(hist, keys, value)
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        aggs.append(_value_at_rank(value, F.floor(pos)).alias(f"{name}__lo"))
        aggs.append(_value_at_rank(value, F.ceil(pos)).alias(f"{name}__hi"))
    q = cum.groupBy(*keys).agg(*aggs)
    out = {}
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        out[name] = F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo))
    return q.withColumns(out).select(*keys, "n", *probs.keys())


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact linear quantiles of ``value`` per group, as named columns."""
    return exact_quantiles_from_histogram(value_histogram(df, keys, value), keys, value, probs)


def group_median(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact interpolated median of each column per group (``keys..., median_<col>...``).

    The columns are stacked into one long (metric, value) column so that all of
    them share one histogram aggregation and one window.
    """
    long = df.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])),
    )
    med = exact_quantiles(long, [*keys, "metric"], "value", {"median": 0.5})
    wide = med.groupBy(*keys).pivot("metric", list(cols)).agg(F.first("median"))
    return wide.select(*keys, *[F.col(c).alias(f"median_{c}") for c in cols])


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Approximate quantiles with a mergeable sketch; rank error at most ``rank_error * n``.

    Each quantile is a value present in the group.  Memory per group is
    ``O(1 / rank_error)`` whatever the group size, so this is the choice for
    unbounded groups of continuous values.
    """
    accuracy = int(math.ceil(1.0 / rank_error))
    ps = list(probs.values())
    q = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, ps, accuracy).alias("_q"),
    )
    return q.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(df: DataFrame, keys: Sequence[str], value: str, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: ``keys..., n, whisker_lo, q1, median, q3, whisker_hi, n_outliers``.

    Whiskers reach the furthest values within ``whis`` IQRs of the box but never
    end inside it.  Everything is computed on the value histogram.
    """
    hist = value_histogram(df, keys, value)
    q = exact_quantiles_from_histogram(hist, keys, value, QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"_lo_fence": F.col("q1") - whis * iqr, "_hi_fence": F.col("q3") + whis * iqr})
    # ``fences`` has one row per group.  Adaptive execution broadcasts it when it
    # is under the broadcast threshold and falls back to a sort-merge join
    # otherwise; the histogram shuffle is reused from the quantile branch.
    v = F.col(value)
    # Every histogram row has cnt > 0.  The test keeps ``cnt`` read even when a
    # caller needs only the whiskers, so this branch still shares the
    # histogram's shuffle instead of rescanning for distinct values.
    counted = F.col("cnt") > 0
    beyond = (v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))
    # ``n`` is re-summed from ``cnt`` (equal to the quantile branch's count) so
    # that this branch always reads the counts: pruned to distinct values it
    # would no longer match, and share the shuffle of, the quantile branch.
    box = join_on_keys(hist, fences, list(keys)).groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(counted & (v >= F.col("_lo_fence")), v)).alias("_wlo"),
        F.max(F.when(counted & (v <= F.col("_hi_fence")), v)).alias("_whi"),
        # No value lies between a fence and its whisker, so counting beyond the
        # fences counts beyond the whiskers.
        F.sum(F.when(beyond, F.col("cnt")).otherwise(F.lit(0))).alias("n_outliers"),
    )
    return box.select(
        *keys,
        "n",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
        "q1",
        "median",
        "q3",
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
        "n_outliers",
    )


def box_outliers(df: DataFrame, box: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows of ``df`` beyond their group's whiskers, with ``side`` = 'low' or 'high'.

    ``box`` holds one row per group (the output of ``box_stats``); adaptive
    execution broadcasts it when its measured size is under the threshold, so
    the rows are filtered where they are without a shuffle.
    """
    bounds = box.select(*keys, "whisker_lo", "whisker_hi")
    joined = join_on_keys(df, bounds, list(keys))
    side = F.when(F.col(value) < F.col("whisker_lo"), F.lit("low")).when(
        F.col(value) > F.col("whisker_hi"), F.lit("high")
    )
    return joined.withColumn("side", side).filter(F.col("side").isNotNull()).drop("whisker_lo", "whisker_hi")
