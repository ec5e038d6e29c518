"""Catalog volume and runtime reports: titles per year, runtime boxes and trend, shorts share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.functions.expressions import floor_bucket
from filmscope.operators.aggregates import flag_rate, group_count
from filmscope.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    box_outliers,
    box_stats,
    exact_quantiles_from_histogram,
    join_on_keys,
    value_histogram,
)
from filmscope.operators.windows import rolling_mean
from filmscope.plans import inputs
from filmscope.plans.cleaning import parsed

BOX_COLUMNS = ["decade", "n", "whisker_lo", "q1", "median", "q3", "whisker_hi"]


def titles_per_year(raw: DataFrame) -> DataFrame:
    """``year, n_titles``: catalog lines per calendar year of a valid ISO release date."""
    years = raw.select(F.year(parsed(raw, "release_date")).alias("year"))
    return group_count(years, ["year"], "n_titles")


def runtime_lines(raw: DataFrame, first_decade: int = 1910, last_decade: int = 2020) -> DataFrame:
    """Lines with numeric runtime > 0 and year, by decade in [first_decade, last_decade]; tags not needed."""
    df = raw.select(
        "id",
        parsed(raw, "runtime").alias("runtime"),
        parsed(raw, "release_year").alias("release_year"),
    )
    df = df.filter(F.col("runtime") > 0).withColumn("decade", floor_bucket("release_year", 10))
    return df.filter(F.col("decade").between(first_decade, last_decade))


def runtime_box_by_decade(raw: DataFrame) -> DataFrame:
    """Runtime box-plot numbers per decade 1910-2020 (years through 2029) over all catalog lines."""
    return box_stats(runtime_lines(raw), ["decade"], "runtime").select(*BOX_COLUMNS)


def timed_runtime_box_by_decade(raw: DataFrame) -> DataFrame:
    """Runtime box-plot numbers per decade over timed lines (year 1910-2025, tag list present)."""
    df = inputs.timed(raw).withColumn("decade", floor_bucket("release_year", 10))
    return box_stats(df, ["decade"], "runtime").select(*BOX_COLUMNS)


def runtime_outliers_by_decade(raw: DataFrame) -> DataFrame:
    """``id, decade, runtime, side``: lines beyond their decade's runtime whiskers."""
    lines = runtime_lines(raw)
    box = box_stats(lines, ["decade"], "runtime")
    return box_outliers(lines, box, ["decade"], "runtime").select("id", "decade", "runtime", "side")


def approx_runtime_quantiles_by_decade(raw: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Runtime quartiles per decade from a bounded-memory sketch (rank error <= ``rank_error * n``)."""
    return approx_quantiles(runtime_lines(raw), ["decade"], "runtime", QUARTILES, rank_error).select(
        "decade", "n", "q1", "median", "q3"
    )


def short_share_by_year(raw: DataFrame, short_max: float = inputs.SHORT_MAX_RUNTIME) -> DataFrame:
    """``release_year, short_pct``: share of timed lines with runtime <= 60 per year."""
    df = inputs.timed(raw).withColumn("release_year", F.col("release_year").cast("int"))
    return flag_rate(df, ["release_year"], F.col("runtime") <= short_max, "short_pct")


def runtime_trend_by_year(films: DataFrame, n: int = 5) -> DataFrame:
    """``release_year, n, mean_runtime, median_runtime, runtime_trend_5`` of films per year.

    Count, mean and exact median all come from one runtime histogram per year
    (runtimes are whole minutes, so a year shrinks to a few hundred rows before
    any window), and the yearly median is smoothed over ``n`` trailing rows.
    """
    lines = films.select(
        F.col("release_year").cast("int").alias("release_year"),
        F.col("runtime").cast("double").alias("runtime"),
    )
    hist = value_histogram(lines, ["release_year"], "runtime")
    stats = hist.groupBy("release_year").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("runtime") * F.col("cnt")) / F.sum("cnt")).alias("mean_runtime"),
    )
    med = exact_quantiles_from_histogram(hist, ["release_year"], "runtime", {"median_runtime": 0.5})
    out = join_on_keys(stats, med.select("release_year", "median_runtime"), ["release_year"])
    out = rolling_mean(out, "release_year", "median_runtime", n, name=f"runtime_trend_{n}")
    return out.select("release_year", "n", "mean_runtime", "median_runtime", f"runtime_trend_{n}")
