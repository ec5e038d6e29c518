"""CSV deliveries, the typed catalog and published reports."""

from __future__ import annotations

import math
import os

import pytest

from catalog_rows import edge_catalog
from compare import assert_same_rows
from filmscope import jobs
from filmscope.plans import cleaning, reports
from filmscope.sources import csv_io
from filmscope.sources.catalog import RAW_COLUMNS, read_film_titles


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_a_delivery_in_any_column_order_gives_the_same_films(spark, folder, request, tmp_dir):
    raw = read_film_titles(spark, request.getfixturevalue(folder))
    csv_io.write_catalog_csv(raw.select(sorted(RAW_COLUMNS)), f"{tmp_dir}/csv")
    known = lambda v: None if isinstance(v, float) and math.isnan(v) else v
    expected = [tuple(map(known, r)) for r in cleaning.clean_feature_films(raw).collect()]
    found = jobs.films_from_csv_delivery(spark, f"{tmp_dir}/csv")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_values_and_missing_columns_of_a_handwritten_delivery(spark, tmp_dir):
    """Invented lines with everything that needs quoting, an id above 2^53 and a column nobody knows."""
    title = 'a "quoted", \\back\\ \r\nnew line\n  é漢 '
    rows = ["genres_list,other,runtime,id,title,release_year", '"[\'Drama\']",x,90,9007199254740993,"%s",1999.0' % title.replace('"', '""')]
    path = os.path.join(tmp_dir, "one.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as out:
        out.write("\n".join(rows) + "\n")
    (row,) = jobs.films_from_csv_delivery(spark, path).collect()
    assert (row.id, row.title, row.runtime, row.genres_list, row.overview) == (9007199254740993, title, 90.0, ["Drama"], None)
    with open(path, "w", encoding="utf-8") as out:
        out.write("id,title,release_year,genres_list\n1,a,1999,[]\n")
    with pytest.raises(ValueError, match="no column runtime"):
        jobs.films_from_csv_delivery(spark, path)


def test_files_that_disagree_on_the_header_are_refused(spark, tmp_dir):
    for name, header in (("a", "id,title,release_year,runtime,genres_list"), ("b", "title,id,release_year,runtime,genres_list")):
        with open(os.path.join(tmp_dir, f"{name}.csv"), "w", encoding="utf-8") as out:
            out.write(header + "\n1,2,1999,90,\"['A']\"\n")
    with pytest.raises(Exception, match="(?i)header"):
        jobs.films_from_csv_delivery(spark, tmp_dir).collect()


def test_reports_equal_over_raw_and_typed_catalog(spark, odd_dir, tmp_dir):
    raw = read_film_titles(spark, odd_dir)
    cleaning.typed_catalog(raw).write.parquet(f"{tmp_dir}/typed")
    typed = spark.read.parquet(f"{tmp_dir}/typed")
    for name in ("titles_per_year", "top_genres", "timed_runtime_box_by_decade", "genre_complexity_mix", "short_penetration", "rating_by_tone"):
        table = reports.report_table(name, typed)
        assert "from_json" not in table._jdf.queryExecution().optimizedPlan().toString()
        assert_same_rows(table.collect(), reports.report_table(name, raw).collect())


def test_published_reports_are_ordered_and_replaced_together(spark, odd_dir, monkeypatch):
    counts = {r.report: r.n_rows for r in jobs.publish_reports(spark, odd_dir).collect()}
    assert list(counts) == list(reports.REPORTS) and len(counts) == 23
    for name, count in counts.items():
        report, table = reports.REPORTS[name], jobs.published_report(spark, name)
        assert table.count() == count == getattr(jobs, name)(spark, odd_dir).count()
        if report.order:
            values = [r[report.order] for r in table.collect()]
            known = [v for v in values if v is not None]
            assert known == sorted(known, reverse=report.falling) and None not in values[: len(known)]
    before = jobs.published_report(spark, "top_genres").collect()
    with monkeypatch.context() as patch:
        patch.setitem(reports.REPORTS, "rating_by_tone", reports.Report("films", lambda films: films.select("no such column")))
        with pytest.raises(Exception, match="no such column"):
            jobs.publish_reports(spark, odd_dir)
    assert jobs.published_report(spark, "top_genres").collect() == before


def test_published_reports_read_the_smallest_table_with_their_lines_or_shared_counts(spark, odd_dir, monkeypatch):
    folders = {"catalog": "catalog_for_reports", "genre_rows": "catalog_for_reports", "films": "films_for_reports", "popular": "popular_for_reports"}
    make, read, raw = reports.report_table, {}, read_film_titles(spark, odd_dir)

    def noted(name, *sources):
        table = make(name, *sources)
        read[name] = {file.split("/filmscope/")[1].split("/")[0] for file in table.inputFiles()}
        assert "overview" not in sources[0].columns
        return table

    monkeypatch.setattr(reports, "report_table", noted)
    jobs.publish_reports(spark, odd_dir)
    for name, report in reports.REPORTS.items():
        assert read[name] <= ({folders[report.source]} if report.counts is None else set())
        if report.source != "catalog":
            assert_same_rows(jobs.published_report(spark, name).collect(), make(name, raw).collect())
    assert set().union(*read.values()) == set(folders.values())


def test_reports_of_an_empty_catalog(spark):
    typed = cleaning.typed_catalog(edge_catalog(spark).limit(0))
    assert sum(reports.report_table(name, typed).count() for name in ("titles_per_year", "top_genres", "rating_by_tone")) == 0
