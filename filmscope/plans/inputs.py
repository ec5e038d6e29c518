"""The recurring row sets the reports start from.

* ``timed``: catalog lines with runtime, year and tag-list text present,
  runtime > 0 and year in 1910..2025 (any tag-list content).
* ``tagged``: exploded genre rows with a tag, year in 1910..2025, plus ``is_short``.
* ``rated``: films whose IMDB_Rating text is a number (the model label).
* ``popular``: rated films with more than 100 votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.functions.expressions import at_most_flag
from filmscope.plans.cleaning import END_YEAR, START_YEAR, delivered, parsed

SHORT_MAX_RUNTIME = 60
MIN_VOTES = 100


def timed(raw: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """Timed lines: ``id, runtime, release_year`` as numbers and ``genres_list``, NULL if it doesn't parse."""
    columns = ("runtime", "release_year", "genres_list")
    df = raw.filter(delivered(raw, "genres_list")).select("id", *[parsed(raw, c).alias(c) for c in columns])
    return df.filter((F.col("runtime") > 0) & F.col("release_year").between(start_year, end_year))


def tagged(genre_rows: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """Genre rows with a tag and a year in range, flagged ``is_short`` (runtime <= 60; NULL is not short)."""
    df = genre_rows.filter(F.col("genre").isNotNull() & F.col("release_year").between(start_year, end_year))
    return df.withColumn("is_short", at_most_flag("runtime", SHORT_MAX_RUNTIME))


def with_rating(films: DataFrame) -> DataFrame:
    """Films plus ``rating``: IMDB_Rating text parsed as a number, blanks trimmed, else NULL."""
    return films.withColumn("rating", parsed(films, "IMDB_Rating"))


def rated(films: DataFrame) -> DataFrame:
    """Films whose IMDB_Rating is numeric; -1 and 11 stay, as the reports never range-check it."""
    return with_rating(films).filter(F.col("rating").isNotNull())


def popular(films: DataFrame, min_votes: float = MIN_VOTES) -> DataFrame:
    """Rated films with strictly more than ``min_votes`` votes (when the column exists)."""
    df = rated(films)
    if "vote_count" in df.columns:
        df = df.filter(F.col("vote_count") > F.lit(min_votes))
    return df
