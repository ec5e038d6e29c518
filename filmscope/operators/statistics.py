"""Correlation matrices and kernel density profiles as DataFrame aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.operators.quantiles import QUARTILES, exact_quantiles_from_histogram, join_on_keys, value_histogram


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_a, col_b, r``: Pearson correlation of every ordered pair, in one aggregation.

    Each pair uses its own complete rows (``regr_*`` skip rows where either side
    is NULL).  r is NULL for fewer than two rows or a constant column; the
    symmetric pairs share one computation and the diagonal is exactly 1.
    """
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            y, x = F.col(a).cast("double"), F.col(b).cast("double")
            sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
            if a == b:
                r = F.when(sxx > 0, F.lit(1.0))
            else:
                raw = F.try_divide(sxy, F.sqrt(sxx * syy))
                r = F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            aggs.append(r.alias(f"{i}_{cols.index(b)}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{lo}_{hi}`").alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def density_profile(
    df: DataFrame, key: str, value: str, points: int = 100, cut: float = 2.0
) -> DataFrame:
    """Quartiles and a Gaussian kernel density curve per group.

    Bandwidth h = s * n^(-1/5) (s the sample deviation).  The curve is evaluated
    on ``points`` even steps from min - cut*h to max + cut*h.  Values are first
    counted per (group, value), so the work is ``points`` x distinct values per
    group, not ``points`` x rows.  A group with h NULL or 0 has no curve.
    """
    hist = value_histogram(df, [key], value)
    quart = exact_quantiles_from_histogram(hist, [key], value, QUARTILES).select(key, "q1", "median", "q3")
    # Moments come from the histogram too (the rows are scanned once): the mean
    # first, then the squared deviations from it, which stays accurate where
    # a single pass of sums of squares would cancel.
    v = F.col(value).cast("double")
    first = hist.groupBy(key).agg(
        F.sum("cnt").alias("n"),
        (F.sum(v * F.col("cnt")) / F.sum("cnt")).alias("_mean"),
        F.min(value).alias("vmin"),
        F.max(value).alias("vmax"),
    )
    spread = join_on_keys(hist, first, [key]).groupBy(key).agg(
        F.first("n").alias("n"),
        F.first("vmin").alias("vmin"),
        F.first("vmax").alias("vmax"),
        F.sum(F.col("cnt") * F.pow(v - F.col("_mean"), 2)).alias("_ss"),
    )
    s = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    moments = (
        spread.withColumn("h", s * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .filter(F.col("h").isNotNull() & (F.col("h") > 0))
    )
    step = (F.col("vmax") - F.col("vmin") + 2 * cut * F.col("h")) / F.lit(points - 1)
    grid = moments.select(
        key,
        "n",
        "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        (F.col("vmin") - cut * F.col("h")).alias("_lo"),
        step.alias("_step"),
    ).withColumn("grid_value", F.col("_lo") + F.col("point") * F.col("_step"))
    # grid rows per group are fixed (``points``); the join fans out to
    # points x distinct values, the cost of an exact kernel sum.
    pairs = join_on_keys(grid, hist, [key])
    z = (F.col("grid_value") - F.col(value)) / F.col("h")
    dens = pairs.groupBy(key, "point", "grid_value", "n", "h").agg(
        F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("_k")
    )
    dens = dens.withColumn(
        "density", F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    )
    return join_on_keys(dens, quart, [key]).select(key, "q1", "median", "q3", "point", "grid_value", "density")
