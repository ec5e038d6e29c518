"""Short-film reports over the exploded genre rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmscope.operators.aggregates import flag_rate
from filmscope.operators.ranking import top_k
from filmscope.plans import inputs
from filmscope.plans.cleaning import INVALID_TAG


def distinct_short_share(genre_rows: DataFrame) -> DataFrame:
    """``release_year, short_pct``: per year, the share of distinct title ids that are shorts.

    One row is kept per id: the first by release_year, then runtime ascending
    (NULL last).  ``min`` over that ordering key is an aggregate, so an id
    repeated on many lines is combined map-side instead of sorted in one task.
    """
    rows = inputs.tagged(genre_rows)
    first = rows.groupBy("id").agg(
        F.min(
            F.struct(
                F.col("release_year"),
                F.col("runtime").isNull().alias("_runtime_missing"),
                F.col("runtime"),
                F.col("is_short"),
            )
        ).alias("_first")
    )
    first = first.select(
        F.col("_first.release_year").cast("int").alias("release_year"),
        F.col("_first.is_short").alias("is_short"),
    )
    return flag_rate(first, ["release_year"], "is_short", "short_pct")


def genre_short_counts(genre_rows: DataFrame, drop: str = INVALID_TAG) -> DataFrame:
    """``genre, n, n_short``: tag rows of each genre, and those of shorts."""
    rows = inputs.tagged(genre_rows).filter(F.col("genre") != drop)
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_short")).alias("n_short"))


def short_vs_feature_genres(
    genre_rows: DataFrame, k: int = 10, drop: str = INVALID_TAG, counts: DataFrame | None = None
) -> DataFrame:
    """``genre, shorts_pct, features_pct``: each class's ``k`` leading tag shares side by side.

    Shares are taken over all of a class's tag rows before the limit; a genre
    outside one class's top ``k`` has NULL there.  The rows are counted once per
    genre; both classes are ranked on that small table by windows partitioned by
    class, and the kept shares are pivoted into two columns.  ``counts`` has the
    rows' ``genre_short_counts``, if they are at hand.
    """
    counts = genre_short_counts(genre_rows, drop) if counts is None else counts
    classes = {True: F.col("n_short"), False: F.col("n") - F.col("n_short")}
    classes = [F.struct(F.lit(short).alias("is_short"), n.alias("_n")) for short, n in classes.items()]
    shares = counts.select("genre", F.inline(F.array(*classes))).filter(F.col("_n") > 0).withColumn(
        "_pct", F.lit(100.0) * F.col("_n") / F.sum("_n").over(Window.partitionBy("is_short"))
    )
    kept = top_k(shares, "_n", k, tie="genre", by=["is_short"])
    return kept.groupBy("genre").agg(
        F.max(F.when(F.col("is_short"), F.col("_pct"))).alias("shorts_pct"),
        F.max(F.when(~F.col("is_short"), F.col("_pct"))).alias("features_pct"),
    )


def short_penetration(
    genre_rows: DataFrame, k: int = 15, drop: str = INVALID_TAG, counts: DataFrame | None = None
) -> DataFrame:
    """``genre, short_pct, is_majority``: short share within each of the ``k`` most common genres.

    One aggregation counts rows and shorts per genre; the top ``k`` are then
    picked from that per-genre table, so the rows are read once.  ``counts`` has
    the rows' ``genre_short_counts``, if they are at hand.
    """
    counts = genre_short_counts(genre_rows, drop) if counts is None else counts
    top = top_k(counts, "n", k, tie="genre")
    short_pct = F.lit(100.0) * F.col("n_short") / F.col("n")
    return top.select("genre", short_pct.alias("short_pct"), (short_pct > 50).alias("is_majority"))
