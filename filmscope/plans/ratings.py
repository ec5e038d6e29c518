"""Rating reports: yearly trend, correlations, runtime bins, genres, directors and tone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmscope.functions.expressions import bin_order, complexity_class, cut_bins, floor_bucket, tag_count
from filmscope.operators.aggregates import column_summary, group_stats, qualify_groups
from filmscope.operators.joins import label_membership
from filmscope.operators.quantiles import box_outliers, box_stats
from filmscope.operators.statistics import corr_matrix, density_profile
from filmscope.operators.windows import mark_extremes, scale_to_max
from filmscope.plans import inputs

CORRELATED_COLUMNS = ("AverageRating", "runtime", "budget", "revenue", "release_year")
SUMMARY_COLUMNS = (
    "runtime",
    "budget",
    "revenue",
    "release_year",
    "AverageRating",
    "IMDB_Rating",
    "vote_average",
    "vote_count",
    "overview_sentiment",
)
MAX_BIN_RUNTIME = 240
MIN_GENRE_RATINGS = 500
TOP_DIRECTOR_MIN_TITLES = 5
TOP_DIRECTOR_MIN_MEAN = 7.5
TOP_TIER = "Top Tier Directors"
REGULAR = "Regular Directors"
# Right-closed overview-sentiment bands and their labels, in display order.
TONE_EDGES = (-1.0, -0.1, 0.1, 1.0)
TONE_LABELS = ("Negative (Dark/Serious)", "Neutral", "Positive (Light/Happy)")
# Left-closed power-of-ten budget bands (lower bounds) and their labels, in order.
BUDGET_BAND_FLOORS = (0.0, 1e4, 1e5, 1e6, 1e7, 1e8)
BUDGET_BAND_LABELS = ("under 10K", "10K-100K", "100K-1M", "1M-10M", "10M-100M", "100M+")


def rating_trend(films: DataFrame) -> DataFrame:
    """``release_year, mean, std, n, band_lo, band_hi, volume_scaled`` of AverageRating per year.

    Every year with films appears, even one without ratings (n 0, mean NULL).
    """
    years = films.withColumn("release_year", F.col("release_year").cast("int"))
    stats = group_stats(years, ["release_year"], "AverageRating")
    stats = stats.withColumns(
        {"band_lo": F.col("mean") - F.col("std"), "band_hi": F.col("mean") + F.col("std")}
    )
    stats = scale_to_max(stats, "n", 2.0, 4.0, name="volume_scaled")
    return stats.select("release_year", "mean", "std", "n", "band_lo", "band_hi", "volume_scaled")


def rating_by_complexity(films: DataFrame) -> DataFrame:
    """``decade, complexity, n_titles, n_rated, mean_rating``: AverageRating by genre mix per decade.

    Complexity is single, dual or multi-genre by tag-list length (repeats
    count); ``mean_rating`` is NULL for a cell without ratings.
    """
    df = films.select(
        floor_bucket("release_year", 10).alias("decade"),
        complexity_class(tag_count("genres_list")).alias("complexity"),
        "AverageRating",
    )
    return (
        df.filter(F.col("decade").isNotNull() & F.col("complexity").isNotNull())
        .groupBy("decade", "complexity")
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.count("AverageRating").alias("n_rated"),
            F.avg("AverageRating").alias("mean_rating"),
        )
    )


def numeric_correlations(films: DataFrame, cols=CORRELATED_COLUMNS) -> DataFrame:
    """``col_a, col_b, r``: pairwise Pearson correlations; each pair on its own complete rows."""
    return corr_matrix(films, list(cols))


def rating_by_runtime(films: DataFrame, max_runtime: float = MAX_BIN_RUNTIME) -> DataFrame:
    """``runtime_bin, avg_rating, is_peak``: mean AverageRating per 10-minute bin up to 240 minutes."""
    df = films.filter(F.col("runtime") <= max_runtime).withColumn("runtime_bin", floor_bucket("runtime", 10))
    means = df.groupBy("runtime_bin").agg(F.avg("AverageRating").alias("avg_rating"))
    # One row per bin: a single-partition window over at most 25 rows.
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("avg_rating"), F.asc("runtime_bin")))
    return means.select(
        "runtime_bin",
        "avg_rating",
        ((best == 1) & F.col("avg_rating").isNotNull()).alias("is_peak"),
    )


def genre_rating_stats(films: DataFrame, min_ratings: int = MIN_GENRE_RATINGS) -> DataFrame:
    """``genre, mean, std, n, tier`` of AverageRating per genre with more than ``min_ratings`` ratings."""
    tags = films.select(F.explode("genres_list").alias("genre"), "AverageRating")
    stats = group_stats(tags, ["genre"], "AverageRating").filter(F.col("n") > min_ratings)
    return mark_extremes(stats, "mean", tie="genre", k=3).select("genre", "mean", "std", "n", "tier")


def catalog_column_summary(films: DataFrame, cols=SUMMARY_COLUMNS) -> DataFrame:
    """``column_name, n, mean, median, min, max`` of the numeric films columns (IMDB_Rating parsed)."""
    df = inputs.with_rating(films).withColumn("IMDB_Rating", F.col("rating"))
    return column_summary(df, list(cols))


def director_rating_stats(popular: DataFrame) -> DataFrame:
    """``director, n, mean, std, min, max`` of the rating for every director of popular films."""
    df = popular.filter(F.col("Director").isNotNull())
    return df.groupBy(F.col("Director").alias("director")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("std"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
    )


def top_directors(
    popular: DataFrame, min_titles: int = TOP_DIRECTOR_MIN_TITLES, min_mean: float = TOP_DIRECTOR_MIN_MEAN
) -> DataFrame:
    """``director, mean, n``: directors with at least 5 popular titles and a mean of at least 7.5.

    The mean is compared as an exact decimal, so a mean of exactly 7.5 passes
    whatever order the partial sums arrive in.
    """
    q = qualify_groups(popular, ["Director"], "rating", min_titles, min_mean)
    return q.select(F.col("Director").alias("director"), "mean", "n")


def director_class_distribution(popular: DataFrame, points: int = 100) -> DataFrame:
    """Rating quartiles and a kernel density curve for top-tier versus regular directors."""
    top = top_directors(popular).select(F.col("director").alias("Director"))
    labelled = label_membership(popular, top, "Director", TOP_TIER, REGULAR, "director_class")
    prof = density_profile(labelled, "director_class", "rating", points=points)
    return prof.select(
        "director_class", "q1", "median", "q3", "point", F.col("grid_value").alias("rating"), "density"
    )


def _toned(popular: DataFrame) -> DataFrame:
    tone = cut_bins("overview_sentiment", TONE_EDGES, TONE_LABELS)
    return popular.withColumn("tone", tone).filter(F.col("tone").isNotNull())


def rating_by_tone(popular: DataFrame) -> DataFrame:
    """Rating box-plot numbers and outlier counts per overview tone band.

    Without an ``overview_sentiment`` column the result is empty.
    """
    if "overview_sentiment" not in popular.columns:
        popular = popular.withColumn("overview_sentiment", F.lit(None).cast("double"))
    box = box_stats(_toned(popular), ["tone"], "rating")
    return box.select(
        "tone",
        bin_order("tone", TONE_LABELS).alias("tone_order"),
        "n",
        "whisker_lo",
        "q1",
        "median",
        "q3",
        "whisker_hi",
        "n_outliers",
    )


def budget_band(c: str) -> Column:
    """Label of the power-of-ten band holding a positive budget; NULL for a budget <= 0, NaN or NULL."""
    b = F.col(c)
    # NaN sorts above every number in Spark, so it is excluded before the bands.
    band = F.when(F.isnan(b) | (b <= 0), F.lit(None).cast("string"))
    for floor, label in reversed(list(zip(BUDGET_BAND_FLOORS, BUDGET_BAND_LABELS))):
        band = band.when(b >= floor, F.lit(label))
    return band


def rating_by_budget_band(popular: DataFrame) -> DataFrame:
    """Rating box-plot numbers and outlier counts of popular films per budget band.

    The aggregated view of the per-title budget and rating points: whether the
    rating distribution moves with the money spent.  A budget of 0 means an
    unknown budget and is left out.
    """
    df = popular.withColumn("budget_band", budget_band("budget")).filter(F.col("budget_band").isNotNull())
    box = box_stats(df, ["budget_band"], "rating")
    return box.select(
        "budget_band",
        bin_order("budget_band", BUDGET_BAND_LABELS).alias("band_order"),
        "n",
        "whisker_lo",
        "q1",
        "median",
        "q3",
        "whisker_hi",
        "n_outliers",
    )


def rating_tone_outliers(popular: DataFrame) -> DataFrame:
    """``id, tone, rating, side``: popular films whose rating lies beyond their tone band's whiskers."""
    toned = _toned(popular)
    box = box_stats(toned, ["tone"], "rating")
    return box_outliers(toned, box, ["tone"], "rating").select("id", "tone", "rating", "side")


PEOPLE_ROLES = ("Director", "Star1", "Writer")


def approx_distinct_people_by_decade(films: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``decade, role, n_people, n_titles``: distinct names per decade and role from HLL sketches.

    Each (decade, role) keeps a fixed-size mergeable sketch (2^lg_config_k
    registers, about 1% standard error at the default), so memory does not grow
    with the names; small cardinalities are counted exactly by the sketch's
    coupon-list mode.
    """
    df = films.withColumn("decade", floor_bucket("release_year", 10))
    long = df.select(
        "decade",
        F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("name")) for r in PEOPLE_ROLES])),
    )
    people = long.groupBy("decade", "role").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_config_k)).alias("n_people"),
        F.count(F.lit(1)).alias("n_titles"),
    )
    return people.select("decade", "role", "n_people", "n_titles")
