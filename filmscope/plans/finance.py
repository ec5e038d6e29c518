"""Budget, revenue and return-on-investment reports over films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.functions.expressions import model_roi, roi
from filmscope.operators.filters import filter_thresholds
from filmscope.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles, group_median
from filmscope.operators.windows import rolling_mean

MIN_TREND_MONEY = 10_000
POINTS_MIN_BUDGET = 100_000
POINTS_MAX_BUDGET = 500_000_000
MODEL_MIN_BUDGET = 1_000


def trend_finance_lines(films: DataFrame) -> DataFrame:
    """Films with real finances (budget and revenue above 10,000), with ``roi``, by integer year."""
    df = filter_thresholds(films, gt={"budget": MIN_TREND_MONEY, "revenue": MIN_TREND_MONEY})
    return df.select(
        F.col("release_year").cast("int").alias("release_year"),
        "budget",
        "revenue",
        roi("revenue", "budget").alias("roi"),
    )


def finance_trend(films: DataFrame) -> DataFrame:
    """``release_year, median_budget, median_revenue, median_roi, roi_trend_5`` (exact medians)."""
    med = group_median(trend_finance_lines(films), ["release_year"], ["budget", "revenue", "roi"])
    med = rolling_mean(med, "release_year", "median_roi", 5, name="roi_trend_5")
    return med.select("release_year", "median_budget", "median_revenue", "median_roi", "roi_trend_5")


def approx_median_roi_by_year(films: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """``release_year, n, median_roi``: sketch-based median for unbounded yearly groups."""
    q = approx_quantiles(trend_finance_lines(films), ["release_year"], "roi", {"median_roi": 0.5}, rank_error)
    return q.select("release_year", "n", "median_roi")


def title_roi_variants(films: DataFrame) -> DataFrame:
    """``id, budget, revenue, roi_trend, roi_points, roi_model``: the three ROI rules per film."""
    r = roi("revenue", "budget")
    b, v = F.col("budget"), F.col("revenue")
    trend = F.when((b > MIN_TREND_MONEY) & (v > MIN_TREND_MONEY), r)
    points = F.when((b > POINTS_MIN_BUDGET) & (b < POINTS_MAX_BUDGET) & (v > MIN_TREND_MONEY), r)
    return films.select(
        "id",
        "budget",
        "revenue",
        trend.alias("roi_trend"),
        points.alias("roi_points"),
        model_roi("revenue", "budget", MODEL_MIN_BUDGET).alias("roi_model"),
    )


def budget_rating_roi(popular: DataFrame) -> DataFrame:
    """``id, budget, rating, roi``: popular films with 100k < budget < 500M and revenue > 10k."""
    b, v = F.col("budget"), F.col("revenue")
    df = popular.filter((b > POINTS_MIN_BUDGET) & (b < POINTS_MAX_BUDGET) & (v > MIN_TREND_MONEY))
    return df.select("id", "budget", "rating", roi("revenue", "budget").alias("roi"))


def genre_roi_quartiles(films: DataFrame) -> DataFrame:
    """``genre, n, q1, median, q3``: ROI quartiles per tag of films with real finances.

    A film counts once under each distinct tag of its list.  The largest genres
    hold a big share of all films and ROI is continuous, so these exact
    quartiles rest on the bucketed ranks of ``exact_quantiles``, which spread a
    hot genre over many tasks.
    """
    df = filter_thresholds(films, gt={"budget": MIN_TREND_MONEY, "revenue": MIN_TREND_MONEY})
    tags = df.select(F.explode(F.array_distinct("genres_list")).alias("genre"), roi("revenue", "budget").alias("roi"))
    return exact_quantiles(tags, ["genre"], "roi", QUARTILES).select("genre", "n", "q1", "median", "q3")
