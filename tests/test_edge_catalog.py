"""The reports on a hand-made catalog whose expected results were worked out by hand."""

from __future__ import annotations

import pytest

from catalog_rows import edge_catalog
from filmscope.plans import cleaning, genres, shorts, volume


@pytest.fixture(scope="module")
def raw(spark):
    return edge_catalog(spark)


@pytest.fixture(scope="module")
def films(raw):
    return cleaning.clean_feature_films(raw)


def test_clean_feature_films_keeps_valid_lines_and_repeats(films):
    assert sorted(r.id for r in films.collect()) == [1, 1, 2]
    row = films.filter("id = 2").first()
    assert row.release_year == 1910.0 and row.runtime == 61.0 and row.genres_list == ["Western"]


def test_cleaning_funnel(raw, films):
    counts = [r.n_rows for r in cleaning.cleaning_funnel(raw).orderBy("step").collect()]
    assert counts == [12, 7, 5, 3]
    assert counts[-1] == films.count()


def test_explode_genre_rows(raw):
    rows = cleaning.explode_genre_rows(raw).collect()
    assert len(rows) == 12
    assert [r.genre for r in rows if r.id == 6] == [None]


def test_titles_per_year(raw):
    got = {r.year: r.n_titles for r in volume.titles_per_year(raw).collect()}
    assert got == {1909: 1, 1910: 1, 1994: 6, 2025: 2, 2027: 1}


def test_runtime_box_by_decade(raw):
    got = {r.decade: r for r in volume.runtime_box_by_decade(raw).collect()}
    assert {d: r.n for d, r in got.items()} == {1910: 1, 1990: 5, 2020: 2}
    b = got[1990]
    # 60, 95, 100, 142, 142
    assert (b.q1, b.median, b.q3) == (95.0, 100.0, 142.0)
    assert (b.whisker_lo, b.whisker_hi) == (60.0, 142.0)


def test_timed_runtime_box_by_decade(raw):
    got = {r.decade: r.n for r in volume.timed_runtime_box_by_decade(raw).collect()}
    assert got == {1910: 1, 1990: 5, 2020: 1}


def test_short_share_by_year(raw):
    got = {r.release_year: r.short_pct for r in volume.short_share_by_year(raw).collect()}
    assert got[1994] == pytest.approx(20.0)


def test_top_genres(raw):
    got = [(r.genre, r.n) for r in genres.top_genres(raw).collect()]
    assert sorted(got, key=lambda p: (-p[1], p[0])) == [("Drama", 4), ("Crime", 2), ("Animation", 1), ("Western", 1)]


def test_genre_count_trend(raw):
    got = {r.release_year: (r.avg_genres, r.trend_5) for r in genres.genre_count_trend(raw).collect()}
    assert got[1910][0] == pytest.approx(1.0)
    assert got[1994][0] == pytest.approx(1.4)
    assert got[2025][0] == pytest.approx(2.0)
    assert all(t is None for _, t in got.values())


def test_genre_complexity_mix(raw):
    got = {(r.release_year, r.complexity): r.pct for r in genres.genre_complexity_mix(raw).collect()}
    assert got[(1994, "1. Single Genre")] == pytest.approx(60.0)
    assert got[(1994, "2. Dual Genre")] == pytest.approx(40.0)
    assert got[(1994, "3. Multi Genre (3+)")] == pytest.approx(0.0)
    assert got[(2025, "1. Single Genre")] == pytest.approx(50.0)
    assert got[(2025, "3. Multi Genre (3+)")] == pytest.approx(50.0)


def test_genre_share_by_decade(films):
    rows = genres.genre_share_by_decade(films).collect()
    assert len(rows) == 6
    got = {(r.decade, r.genre): r.pct for r in rows}
    assert got[(1910, "Western")] == pytest.approx(100.0)
    assert got[(1990, "Crime")] == pytest.approx(50.0)
    assert got[(1990, "Drama")] == pytest.approx(50.0)
    assert sorted(v for v in got.values() if v == 0) == [0.0, 0.0, 0.0]


def test_distinct_short_share(raw):
    rows = cleaning.explode_genre_rows(raw)
    got = {r.release_year: r.short_pct for r in shorts.distinct_short_share(rows).collect()}
    assert got[1994] == pytest.approx(50.0)
