"""The report tables that are published together, each with the table it starts from and its order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmscope.operators.ranking import sort_by
from filmscope.plans import cleaning, finance, genres, inputs, ratings, shorts, volume
from filmscope.sources.catalog import RAW_COLUMNS


@dataclass(frozen=True)
class Report:
    """``source`` is the catalog, its films, its popular films or its genre rows; ``order`` a column, and ``falling`` its direction.

    ``counts`` names the counts that the report shares with others.
    """

    source: str
    plan: Callable[..., DataFrame]
    order: str | None = None
    falling: bool = False
    tie: str = "genre"
    counts: str | None = None


REPORTS = {
    "titles_per_year": Report("catalog", volume.titles_per_year),
    "runtime_box_by_decade": Report("catalog", volume.runtime_box_by_decade),
    "timed_runtime_box_by_decade": Report("catalog", volume.timed_runtime_box_by_decade),
    "short_share_by_year": Report("catalog", volume.short_share_by_year),
    "top_genres": Report("catalog", genres.top_genres, "n"),
    "genre_count_trend": Report("catalog", genres.genre_count_trend),
    "genre_complexity_mix": Report("catalog", genres.genre_complexity_mix),
    "genre_share_by_decade": Report("films", genres.genre_share_by_decade, counts="decade_genres"),
    "niche_genre_share": Report("films", genres.niche_genre_share, "mean_pct", falling=True, counts="decade_genres"),
    "selected_genre_share": Report("films", genres.selected_genre_share, counts="decade_genres"),
    "film_genre_count_trend": Report("films", genres.film_genre_count_trend),
    "finance_trend": Report("films", finance.finance_trend),
    "rating_trend": Report("films", ratings.rating_trend),
    "distinct_short_share": Report("genre_rows", shorts.distinct_short_share),
    "short_vs_feature_genres": Report("genre_rows", shorts.short_vs_feature_genres, "shorts_pct", counts="short_genres"),
    "short_penetration": Report("genre_rows", shorts.short_penetration, "short_pct", falling=True, counts="short_genres"),
    "numeric_correlations": Report("films", ratings.numeric_correlations),
    "rating_by_runtime": Report("films", ratings.rating_by_runtime),
    "genre_rating_stats": Report("films", ratings.genre_rating_stats, "mean"),
    "top_directors": Report("popular", ratings.top_directors),
    "director_class_distribution": Report("popular", ratings.director_class_distribution),
    "budget_rating_roi": Report("popular", finance.budget_rating_roi),
    "rating_by_tone": Report("popular", ratings.rating_by_tone),
}


#: The columns that reports read of films, and of the typed catalog.
FILM_COLUMNS = (
    "id",
    "release_year",
    "runtime",
    "genres_list",
    "budget",
    "revenue",
    "AverageRating",
    "IMDB_Rating",
    "vote_count",
    "Director",
    "overview_sentiment",
)
CATALOG_COLUMNS = (*FILM_COLUMNS, "title", "release_date", "delivered")


def films_for_reports(typed: DataFrame) -> DataFrame:
    """The films that reports read, from a typed catalog with at least ``CATALOG_COLUMNS``."""
    whole = typed.withColumns({c: F.lit(None) for c in RAW_COLUMNS if c not in typed.columns})
    return cleaning.clean_feature_films(whole).select(*FILM_COLUMNS)


def report_table(name: str, typed: DataFrame, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Report ``name`` from a typed catalog.  Ordered ones have a row for each genre at most, and come as one partition.

    ``stored`` has sources and shared counts that were written before, by name; any other is worked out from the catalog.
    """
    report = REPORTS[name]
    films = cleaning.clean_feature_films
    make = {
        "catalog": lambda: typed,
        "films": lambda: films(typed),
        "popular": lambda: inputs.popular(films(typed)),
        "genre_rows": lambda: cleaning.explode_genre_rows(typed),
    }
    source = stored[report.source] if stored and report.source in stored else make[report.source]()
    table = report.plan(source, counts=stored[report.counts]) if stored and report.counts in stored else report.plan(source)
    return sort_by(table, report.order, not report.falling, report.tie).coalesce(1) if report.order else table
