"""Long texts, many tags, extreme numbers, tables in several files and repeated runs."""

import os

from pyspark.sql import functions as F

from catalog_rows import raw_frame
from filmscope import jobs
from filmscope.functions.parsing import format_tag_list, parse_tag_list
from filmscope.plans import ratings, volume
from filmscope.plans.cleaning import clean_feature_films
from filmscope.plans.inputs import rated
from filmscope.sources.csv_io import export_films_csv

MANY = 10_001


def films_with_many_tags(spark):
    tags = lambda k: "[" + ", ".join(f"'tag {i:05}'" for i in range(k, MANY, 4)) + "]"
    rows = [{"id": k, "release_year": f"{1950 + 10 * k}.0", "runtime": "90.0", "IMDB_Rating": "7", "genres_list": tags(k)} for k in range(4)]
    return clean_feature_films(raw_frame(spark, rows))


def test_long_tag_text_parses_or_is_null(spark):
    texts = ["['" + "x" * 100_000 + "']", "[" + ", ".join(["'Drama'"] * 20_000) + "]", "[" + "'Drama', " * 20_000]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.size(parse_tag_list("t")).alias("n"))
    assert [r["n"] for r in df.collect()] == [1, 20_000, None]


def test_tags_with_quotes_and_backslashes_survive_a_round_trip(spark):
    tags = ["""It's "both" kinds""", "back\\slash", "Kids' Film", 'say "hi"', ""]
    df = spark.createDataFrame([(tags,)], "t array<string>").select(parse_tag_list(format_tag_list("t")).alias("t"))
    assert df.first()["t"] == tags


def test_absurd_years_and_ratings_do_not_end_a_job(spark):
    rows = [{"id": i, "release_year": y, "runtime": "90.0", "IMDB_Rating": r, "vote_count": 900.0, "Director": "D", "genres_list": "['Drama']"} for i, (y, r) in enumerate([("99999999999", "7"), ("1999.0", "1e20"), ("1999.0", "8")])]
    raw = raw_frame(spark, rows)
    assert [r["decade"] for r in volume.runtime_box_by_decade(raw).collect()] == [1990]
    ratings.top_directors(rated(clean_feature_films(raw))).collect()


def test_large_ids_survive_csv(spark, tmp_dir):
    films = clean_feature_films(raw_frame(spark, [{"id": 2**53 + 1, "release_year": "1999.0", "runtime": "90.0", "genres_list": "['Drama']"}]))
    assert export_films_csv(films, f"{tmp_dir}/films").first()["id"] == 2**53 + 1


def test_streams_read_tables_of_several_files_and_none(spark, sf001, tmp_dir):
    for table in ("film_titles", "title_updates", "rating_snapshots"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_dir}/parts/{table}.parquet")
    os.makedirs(f"{tmp_dir}/none")
    for job in (jobs.stream_titles_per_year, jobs.stream_latest_ratings, jobs.update_volume_by_day_stream, jobs.stream_genre_share_by_decade, jobs.stream_catalog_ingest):
        whole, parts, none = (job(spark, folder) for folder in (sf001, f"{tmp_dir}/parts", f"{tmp_dir}/none"))
        assert whole.count() == parts.count() > 0
        assert (none.count(), none.columns) == (0, whole.columns)


def test_results_stay_readable_after_further_runs(spark, sf001, odd_dir):
    first = jobs.clean_feature_films(spark, sf001)
    n = first.count()
    others = [jobs.clean_feature_films(spark, folder) for folder in (sf001, odd_dir)]
    assert first.count() == others[0].count() == n != others[1].count()
