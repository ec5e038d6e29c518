"""Finance, short-film and rating reports on made-up lines whose results were worked out by hand."""

import pytest

from catalog_rows import raw_frame
from filmscope.plans import cleaning, finance, genres, ratings, shorts

FILM = {"runtime": "100", "genres_list": "['Drama']"}


def test_finance_trend_takes_medians_of_real_budgets(spark):
    money = {2000: [(20_000, 40_000), (20_000, 80_000), (100_000, 50_000)], 2001: [(20_000, 20_000)], 2002: [(50_000, 100_000)]}
    money |= {2004: [(20_000, 60_000), (40_000, 40_000)], 2005: [(20_000, 110_000)], 2003: [(10_000, 90_000), (90_000, 10_000), (None, 90_000)]}
    rows = [FILM | {"id": 1, "release_year": f"{y}.0", "budget": b and float(b), "revenue": float(r)} for y, own in money.items() for b, r in own]
    found = sorted(map(tuple, finance.finance_trend(cleaning.clean_feature_films(raw_frame(spark, rows))).collect()))
    # Returns of 2000 are 1, 3 and -0.5; 2003 has no line with both sums above 10,000, so the fifth year is 2005.
    assert found == [
        (2000, 20_000, 50_000, 1.0, None),
        (2001, 20_000, 20_000, 0.0, None),
        (2002, 50_000, 100_000, 1.0, None),
        (2004, 30_000, 50_000, 1.0, None),
        (2005, 20_000, 110_000, 4.5, pytest.approx(1.5)),
    ]


def test_short_penetration_counts_each_tag_of_a_line(spark):
    """A runtime that can't be read is not short; a line without one takes no part."""
    lines = [("60", "['A', 'B']"), ("61", "['A']"), ("12", "['A', 'Unknown']"), ("unknown", "['B']"), (None, "['B']"), ("5", "[]"), ("200", "['C']")]
    rows = [{"id": i, "release_year": "1990.0", "runtime": r, "genres_list": g} for i, (r, g) in enumerate(lines)]
    rows.append({"id": 9, "release_year": "1909.0", "runtime": "5", "genres_list": "['C']"})
    found = {r["genre"]: (r["short_pct"], r["is_majority"]) for r in shorts.short_penetration(cleaning.explode_genre_rows(raw_frame(spark, rows))).collect()}
    assert found == {"A": (pytest.approx(200 / 3), True), "B": (50.0, False), "C": (0.0, False)}


def test_rating_trend_keeps_years_without_ratings(spark):
    given = [(1990, 4.0), (1990, 8.0), (1990, None), (1991, None), (1992, 5.0)]
    rows = [FILM | {"id": i, "release_year": f"{y}.0", "AverageRating": r} for i, (y, r) in enumerate(given)]
    found = {r["release_year"]: r for r in ratings.rating_trend(cleaning.clean_feature_films(raw_frame(spark, rows))).collect()}
    spread = 8**0.5
    assert tuple(found[1990])[1:6] == (6.0, pytest.approx(spread), 2, pytest.approx(6 - spread), pytest.approx(6 + spread))
    assert (found[1991]["mean"], found[1991]["n"]) == (None, 0)
    assert (found[1992]["mean"], found[1992]["std"], found[1992]["n"]) == (5.0, None, 1)


def test_film_genre_count_trend(spark):
    tags = {1990: ["['A']", "['A', 'B', 'C']"], 1991: ["['A', 'A']"]}
    rows = [FILM | {"id": 1, "release_year": f"{y}.0", "genres_list": g} for y, own in tags.items() for g in own]
    found = genres.film_genre_count_trend(cleaning.clean_feature_films(raw_frame(spark, rows))).collect()
    assert {r[0]: r[1] for r in found} == {1990: 2.0, 1991: 2.0}
