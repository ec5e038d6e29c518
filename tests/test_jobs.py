"""Jobs whose result has no single SQL statement: checked against brute force,
exact round trips, stated error bounds and laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from catalog_rows import raw_catalog
from filmscope import jobs
from filmscope.plans import cleaning, updates
from filmscope.sources import csv_io
from filmscope.sources.catalog import read_table


def test_dedupe_titles_is_one_input_line_per_id_and_stable(spark, odd_dir):
    raw = read_table(spark, odd_dir, "film_titles")
    a = cleaning.dedupe_titles(raw)
    b = cleaning.dedupe_titles(raw.repartition(13, "title"))
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    ids = [r[0] for r in rows_a]
    assert len(ids) == len(set(ids)) == raw.filter("id IS NOT NULL").select("id").distinct().count()
    # every output row is one of the input lines (NULL-safe set difference)
    assert a.select(*raw.columns).exceptAll(raw).count() == 0


def test_duplicate_title_ids_brute_force(spark, odd_dir):
    raw = read_table(spark, odd_dir, "film_titles")
    lines = {}
    for r in raw.collect():
        if r.id is not None:
            lines.setdefault(r.id, []).append(tuple(r))
    expected = {i: (len(v), len(set(v))) for i, v in lines.items() if len(v) >= 2}
    got = {r.id: (r.n_lines, r.n_versions) for r in cleaning.duplicate_title_ids(raw).collect()}
    assert got == expected


def test_ingest_catalog_counts_parse_errors(spark):
    # Made-up lines: junk runtime and date, a bracketless list, a token, a non-numeric rating.
    raw = raw_catalog(
        spark,
        [
            (1, "A", "2019-13-45", "1994.0", "90 min", "Drama, Comedy"),
            (2, "B", "NA", "1995.0", "95.0", "['Drama']"),
        ],
        IMDB_Rating="Not Rated",
    )
    got = {r.id: r.parse_errors for r in cleaning.ingest_catalog(raw).collect()}
    assert got == {1: 4, 2: 1}


def test_catalog_quality_report_rows(spark, odd_dir):
    raw = read_table(spark, odd_dir, "film_titles")
    rows = {r.column_name: r for r in cleaning.catalog_quality_report(raw).collect()}
    assert len(rows) == 19
    n = raw.count()
    assert all(r.n_rows == n for r in rows.values())
    assert rows["budget"].n_token == 0 and rows["title"].n_bad == 0
    assert rows["id"].n_null == raw.filter("id IS NULL").count()


def test_approx_runtime_quantiles_within_rank_error(spark, sf01):
    approx = {r.decade: r for r in jobs.approx_runtime_quantiles_by_decade(spark, sf01).collect()}
    from filmscope.plans.volume import runtime_lines

    lines = runtime_lines(read_table(spark, sf01, "film_titles"))
    values = {}
    for r in lines.collect():
        values.setdefault(r.decade, []).append(r.runtime)
    for decade, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[decade]
        assert row.n == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = getattr(row, name)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_median_roi_within_rank_error(spark, sf01):
    from filmscope.plans.finance import trend_finance_lines

    films = jobs.films(spark, sf01)
    got = {r.release_year: r for r in jobs.approx_median_roi_by_year(spark, sf01).collect()}
    values = {}
    for r in trend_finance_lines(films).collect():
        values.setdefault(r.release_year, []).append(r.roi)
    for year, vals in values.items():
        vals.sort()
        n, v = len(vals), got[year].median_roi
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert got[year].n == n and ranks
        assert min(abs(k - math.ceil(0.5 * n)) for k in ranks) <= 0.01 * n


def test_approx_distinct_people_close_to_exact(spark, sf01):
    films = jobs.films(spark, sf01).withColumn("decade", (F.floor(F.col("release_year") / 10) * 10).cast("int"))
    got = {(r.decade, r.role): r for r in jobs.approx_distinct_people_by_decade(spark, sf01).collect()}
    for role in ("Director", "Star1", "Writer"):
        exact = films.groupBy("decade").agg(F.countDistinct(role).alias("e"), F.count(F.lit(1)).alias("t")).collect()
        for r in exact:
            est = got[(r.decade, role)]
            assert est.n_titles == r.t
            if r.e < 100:
                assert est.n_people == r.e
            else:
                assert abs(est.n_people - r.e) <= 0.05 * r.e


def test_merge_winners_replay_and_late_older_change(spark, sf001):
    feed = read_table(spark, sf001, "title_updates")
    winners = updates.update_winners(feed)
    first, second = feed.filter("update_id % 2 = 0"), feed.filter("update_id % 2 = 1")
    merged = updates.merge_winners(updates.update_winners(first), updates.update_winners(second))
    replayed = updates.merge_winners(merged, updates.update_winners(second))
    expected = sorted(tuple(r) for r in winners.collect())
    assert sorted(tuple(r) for r in merged.collect()) == expected
    assert sorted(tuple(r) for r in replayed.collect()) == expected


def test_films_after_updates(spark, sf001):
    films = jobs.films(spark, sf001)
    winners = updates.update_winners(read_table(spark, sf001, "title_updates"))
    after = updates.films_after_updates(films, winners)
    deleted = {r.id for r in winners.filter("is_deleted").collect()}
    assert after.filter(F.col("id").isin(*deleted)).count() == 0 if deleted else True
    changed = {r.id for r in winners.collect()}
    untouched = films.filter(~F.col("id").isin(*changed)).count()
    assert after.filter(~F.col("id").isin(*changed)).count() == untouched
    assert sorted(tuple(r) for r in updates.films_after_updates(after, winners).collect()) == sorted(
        tuple(r) for r in after.collect()
    )


def test_csv_round_trip_awkward_text(spark, tmp_dir):
    # Made-up titles with commas, doubled quotes, a newline, non-ASCII letters, blanks and a backslash.
    titles = ['He said "hi", ok', "line one\nline two", "  Amélie à Paris  ", "ends with \\", "Ünïcödé, 映画"]
    rows = [(i, t, "2001-01-01", "2001.0", "95.0", """['Drama', "Kids' Film"]""") for i, t in enumerate(titles, 1)]
    films = cleaning.clean_feature_films(raw_catalog(spark, rows, budget=1.5e8, vote_average=7.25))
    path = os.path.join(tmp_dir, "films_csv")
    back = csv_io.export_films_csv(films, path)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, parts[0]), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    assert back.columns == films.columns
    got = {r.id: r for r in back.collect()}
    for r in films.collect():
        b = got[r.id]
        assert b.title == r.title and b.budget == r.budget and b.vote_average == r.vote_average
        assert b.genres_list == """['Drama', "Kids' Film"]"""
    parsed = csv_io.films_from_csv(spark, path)
    assert sorted(tuple(r) for r in parsed.collect()) == sorted(tuple(r) for r in films.collect())
