"""Genre reports: top tags, tags per title, complexity mix and decade genre shares.

Tag lists are exploded into one row per tag occurrence and counted per
(decade or year, tag) with map-side combining, so the shuffle is bounded by the
number of decades x tags, whatever the catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmscope.functions.expressions import complexity_class, floor_bucket, tag_count
from filmscope.operators.aggregates import crosstab_counts, group_mean
from filmscope.operators.ranking import top_k
from filmscope.operators.windows import rolling_mean, row_share
from filmscope.plans import inputs
from filmscope.plans.cleaning import END_YEAR, INVALID_TAG, START_YEAR, parsed

SELECTED_GENRES = ("Western", "War", "History", "Music")
MARKED_CELL = ("Western", 1950)


def top_genres(raw: DataFrame, k: int = 10, drop: str = INVALID_TAG) -> DataFrame:
    """``genre, n``: the ``k`` most frequent tags among timed lines, ties by tag ascending."""
    tags = inputs.timed(raw).select(F.explode("genres_list").alias("genre"))
    tags = tags.filter(F.col("genre") != drop)
    counts = tags.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", k, tie="genre").select("genre", "n")


def tagged_lines(raw: DataFrame) -> DataFrame:
    """``release_year`` and ``tags`` of lines with a year 1910..2025 and a tag list."""
    df = raw.select(parsed(raw, "release_year").alias("release_year"), parsed(raw, "genres_list").alias("tags"))
    return df.filter(F.col("release_year").between(START_YEAR, END_YEAR) & F.col("tags").isNotNull())


def _known_tag_lines(raw: DataFrame, ignore: str = INVALID_TAG) -> DataFrame:
    """Lines with a year 1910..2025 and at least one tag other than ``ignore``."""
    df = tagged_lines(raw).select(
        F.col("release_year").cast("int").alias("release_year"), tag_count("tags", ignore=ignore).alias("n_genres")
    )
    return df.filter(F.col("n_genres") >= 1)


def _count_trend(lines: DataFrame) -> DataFrame:
    means = group_mean(lines, ["release_year"], "n_genres", "avg_genres")
    return rolling_mean(means, "release_year", "avg_genres", 5, name="trend_5").select(
        "release_year", "avg_genres", "trend_5"
    )


def genre_count_trend(raw: DataFrame) -> DataFrame:
    """``release_year, avg_genres, trend_5``: mean count of known tags per title, any runtime."""
    return _count_trend(_known_tag_lines(raw))


def genre_complexity_mix(raw: DataFrame) -> DataFrame:
    """``release_year, complexity, n, pct``: single/dual/multi-genre shares per year, zero-filled."""
    lines = _known_tag_lines(raw).withColumn("complexity", complexity_class("n_genres"))
    grid = crosstab_counts(lines, "release_year", "complexity", "n")
    return row_share(grid, ["release_year"], "n", "pct").select("release_year", "complexity", "n", "pct")


def film_genre_count_trend(films: DataFrame) -> DataFrame:
    """``release_year, avg_genres, trend_5``: mean tag-list length of films per year."""
    lines = films.select(
        F.col("release_year").cast("int").alias("release_year"),
        tag_count("genres_list").alias("n_genres"),
    )
    return _count_trend(lines)


def decade_genre_counts(films: DataFrame) -> DataFrame:
    """``decade, genre, n, pct``: tag occurrences per decade x every genre, zero-filled.

    ``pct`` is the genre's share of all tag occurrences in the decade, so each
    decade sums to 100.  The sparse counts are checkpointed by
    ``crosstab_counts``, so the films are scanned once.
    """
    tags = films.select(
        floor_bucket("release_year", 10).alias("decade"),
        F.explode("genres_list").alias("genre"),
    )
    grid = crosstab_counts(tags, "decade", "genre", "n")
    return row_share(grid, ["decade"], "n", "pct").select("decade", "genre", "n", "pct")


def _ranked_genres(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("genre").agg(F.sum("n").alias("total"))
    w = Window.orderBy(F.desc("total"), F.asc("genre"))
    return totals.withColumn("genre_rank", F.row_number().over(w))


def genre_share_by_decade(films: DataFrame, k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """``decade, genre, genre_rank, n, pct``: decade shares of the ``k`` overall most frequent genres.

    ``pct`` keeps the decade's denominator of all tag occurrences, so the kept
    genres may sum to less than 100.  ``counts`` has the films' ``decade_genre_counts``, if they are at hand.
    """
    counts = decade_genre_counts(films) if counts is None else counts
    ranks = _ranked_genres(counts).filter(F.col("genre_rank") <= k).select("genre", "genre_rank")
    return counts.join(ranks, "genre").select("decade", "genre", "genre_rank", "n", "pct")


def niche_genre_share(films: DataFrame, k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """Shares of the genres outside the top ``k``, with their mean share, decade tail total and its peak."""
    counts = decade_genre_counts(films) if counts is None else counts
    ranks = _ranked_genres(counts).filter(F.col("genre_rank") > k).select("genre")
    tail = counts.join(ranks, "genre")
    tail = tail.withColumns(
        {
            "mean_pct": F.avg("pct").over(Window.partitionBy("genre")),
            "tail_pct": F.sum("pct").over(Window.partitionBy("decade")),
        }
    )
    tail = tail.withColumn("max_tail_pct", F.max("tail_pct").over(Window.partitionBy()))
    return tail.select("decade", "genre", "pct", "mean_pct", "tail_pct", "max_tail_pct")


def selected_genre_share(
    films: DataFrame, genres: tuple[str, ...] = SELECTED_GENRES, marked=MARKED_CELL, counts: DataFrame | None = None
) -> DataFrame:
    """``decade, genre, pct, is_marked``: shares of chosen genres; one fixed cell is marked."""
    counts = (decade_genre_counts(films) if counts is None else counts).filter(F.col("genre").isin(*genres))
    mark = (F.col("genre") == F.lit(marked[0])) & (F.col("decade") == F.lit(marked[1]))
    return counts.select("decade", "genre", "pct", mark.alias("is_marked"))


def genre_pairs_by_decade(raw: DataFrame, ignore: str = INVALID_TAG) -> DataFrame:
    """``decade, genre_a, genre_b, n, pct, lift``: tags that stand on the same line, from any runtime.

    ``pct`` is the pair's share of the decade's lines with a known tag.  ``lift`` is how often the two meet against how
    often they would by chance; above 1 they seek each other.  Repeated tags of a list count once.  Pairs are made within
    a line, each with the tags after it in order, and summed up before anything is joined.
    """
    tags = F.array_sort(F.array_distinct(F.filter("tags", lambda tag: tag != ignore)))
    lines = tagged_lines(raw).select(floor_bucket("release_year", 10).alias("decade"), tags.alias("tags")).where(F.size("tags") > 0)
    single = lines.select("decade", "tags", F.posexplode("tags").alias("at", "genre_a"))
    n = F.count("*").alias("n")
    pairs = single.select("decade", "genre_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("genre_b"))
    pairs = pairs.groupBy("decade", "genre_a", "genre_b").agg(n)
    of_genre = single.groupBy("decade", "genre_a").agg(F.count("*").alias("n_a"))
    of_decade = lines.groupBy("decade").agg(F.count("*").alias("n_lines"))
    found = pairs.join(of_decade, "decade").join(of_genre, ["decade", "genre_a"])
    found = found.join(of_genre.withColumnsRenamed({"genre_a": "genre_b", "n_a": "n_b"}), ["decade", "genre_b"])
    chance = F.col("n_a").cast("double") * F.col("n_b") / F.col("n_lines")
    pct = 100 * F.col("n") / F.col("n_lines")
    return found.select("decade", "genre_a", "genre_b", "n", pct.alias("pct"), (F.col("n") / chance).alias("lift"))
