"""Runnable jobs: each takes a SparkSession and the folder holding the catalog
tables and returns the job's result as a DataFrame.

The plans in ``filmscope.plans`` take DataFrames; these functions add the reads
(with declared schemas and only the needed columns) and, where a job's purpose
is to produce a table, the write to the session's shared workspace.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmscope.plans import cleaning, finance, genres, history, inputs, past_reputation, rating_effects, rating_model, ratings, reports, shorts, updates, volume
from filmscope.sources import catalog, versions
from filmscope.sources.csv_io import export_films_csv as _export_csv
from filmscope.sources.csv_io import read_delivery
from filmscope.sources.film_store import FilmStore
from filmscope.sources.workspace import materialize, reuse, workspace_path
from filmscope.streaming import catalog_stream, changelog, feeds


def _raw(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return catalog.read_film_titles(spark, source_dir, columns)


def films(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned feature films, computed from the raw catalog."""
    return cleaning.clean_feature_films(_raw(spark, source_dir))


def _genre_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.explode_genre_rows(_raw(spark, source_dir, cleaning.GENRE_ROW_COLUMNS))


def _popular(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.popular(films(spark, source_dir))


# --- cleaning and ingest -------------------------------------------------------


def clean_feature_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the catalog and write the ``films`` table (Parquet, replaced on rerun)."""
    return materialize(films(spark, source_dir), workspace_path(spark, "films"))


def films_from_csv_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Films of a raw catalog delivered as CSV at ``path``, written as the ``films`` table."""
    raw = read_delivery(spark, path, cleaning.CORE_COLUMNS)
    return materialize(cleaning.clean_feature_films(raw), workspace_path(spark, "films"))


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(_raw(spark, source_dir, list(cleaning.CORE_COLUMNS)))


def explode_genre_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode tags (reading only five columns) and write the ``genre_rows`` table."""
    return materialize(_genre_rows(spark, source_dir), workspace_path(spark, "genre_rows"))


def ingest_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the catalog once; lines with parse errors also go to a quarantine folder."""
    typed = cleaning.ingest_catalog(_raw(spark, source_dir))
    out = materialize(typed, workspace_path(spark, "catalog_typed"))
    materialize(out.filter("parse_errors > 0"), workspace_path(spark, "catalog_quarantine"))
    return out


def catalog_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.catalog_quality_report(_raw(spark, source_dir))


def duplicate_title_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.duplicate_title_ids(_raw(spark, source_dir))


def same_film_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films that the catalog holds under several ids."""
    return cleaning.same_film_ids(_raw(spark, source_dir, ["id", "title", "release_year", "Director"]))


def dedupe_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedupe_titles(_raw(spark, source_dir))


def year_source_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.year_source_mismatch(_raw(spark, source_dir, ["id", "release_date", "release_year"]))


def export_films_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write films as CSV with a byte order mark and return the file read back."""
    return _export_csv(films(spark, source_dir), workspace_path(spark, "films_csv", f"version={time.time_ns()}"))


#: Reports that are written at the same time.
PUBLISHED_AT_ONCE = 4


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every report as a table of its own: ``report, n_rows``.

    The columns that reports read are parsed once, and the catalog's films and popular films are picked once; each
    report reads the smallest of these tables that has its lines, or counts that several reports share.  Reports replace
    the earlier ones together, once the last is written; until then, and if a report fails, ``published_report`` finds the
    earlier ones.
    """
    typed = cleaning.typed_catalog(_raw(spark, source_dir)).select(*reports.CATALOG_COLUMNS)
    typed = materialize(typed, workspace_path(spark, "catalog_for_reports"))
    picked = materialize(reports.films_for_reports(typed), workspace_path(spark, "films_for_reports"))
    stored = {"films": picked, "popular": materialize(inputs.popular(picked), workspace_path(spark, "popular_for_reports"))}
    stored["decade_genres"] = reuse(genres.decade_genre_counts(picked))
    stored["short_genres"] = reuse(shorts.genre_short_counts(cleaning.explode_genre_rows(typed)))
    folder = workspace_path(spark, "reports", f"run-{uuid.uuid4().hex}")

    def write(name: str) -> tuple[str, str, int]:
        table = reports.report_table(name, typed, stored)
        table.write.parquet(f"{folder}/{name}")
        return name, f"{folder}/{name}", spark.read.schema(table.schema).parquet(f"{folder}/{name}").count()

    with ThreadPoolExecutor(PUBLISHED_AT_ONCE) as pool:
        written = list(pool.map(write, reports.REPORTS))
    versions.commit(spark, workspace_path(spark, "reports"), written)
    return spark.createDataFrame([(name, rows) for name, _, rows in written], "report string, n_rows bigint")


def published_report(spark: SparkSession, name: str) -> DataFrame:
    """The report ``name`` as last published, its rows in the report's order."""
    return spark.read.parquet(versions.parts(spark, workspace_path(spark, "reports"))[name][0])


# --- volume and runtime ----------------------------------------------------------


def titles_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.titles_per_year(_raw(spark, source_dir, ["release_date"]))


def runtime_box_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.runtime_box_by_decade(_raw(spark, source_dir, ["id", "runtime", "release_year"]))


def timed_runtime_box_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.timed_runtime_box_by_decade(_raw(spark, source_dir))


def runtime_outliers_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.runtime_outliers_by_decade(_raw(spark, source_dir, ["id", "runtime", "release_year"]))


def approx_runtime_quantiles_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.approx_runtime_quantiles_by_decade(_raw(spark, source_dir, ["id", "runtime", "release_year"]))


def short_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.short_share_by_year(_raw(spark, source_dir))


def runtime_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.runtime_trend_by_year(films(spark, source_dir))


# --- genres ------------------------------------------------------------------------


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.top_genres(_raw(spark, source_dir))


def genre_count_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.genre_count_trend(_raw(spark, source_dir, ["genres_list", "release_year"]))


def genre_complexity_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.genre_complexity_mix(_raw(spark, source_dir, ["genres_list", "release_year"]))


def decade_genre_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.decade_genre_counts(films(spark, source_dir))


def genre_share_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.genre_share_by_decade(films(spark, source_dir))


def niche_genre_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.niche_genre_share(films(spark, source_dir))


def selected_genre_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.selected_genre_share(films(spark, source_dir))


def genre_pairs_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genres that meet in one title, per decade, against how often they would by chance."""
    return genres.genre_pairs_by_decade(_raw(spark, source_dir, ["genres_list", "release_year"]))


def film_genre_count_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return genres.film_genre_count_trend(films(spark, source_dir))


# --- shorts --------------------------------------------------------------------------


def distinct_short_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return shorts.distinct_short_share(_genre_rows(spark, source_dir))


def short_vs_feature_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return shorts.short_vs_feature_genres(_genre_rows(spark, source_dir))


def short_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    return shorts.short_penetration(_genre_rows(spark, source_dir))


# --- finance -------------------------------------------------------------------------


def finance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.finance_trend(films(spark, source_dir))


def approx_median_roi_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.approx_median_roi_by_year(films(spark, source_dir))


def title_roi_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.title_roi_variants(films(spark, source_dir))


def budget_rating_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.budget_rating_roi(_popular(spark, source_dir))


def genre_roi_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.genre_roi_quartiles(films(spark, source_dir))


# --- ratings -------------------------------------------------------------------------


def rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_trend(films(spark, source_dir))


def rating_by_complexity(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_by_complexity(films(spark, source_dir))


def numeric_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.numeric_correlations(films(spark, source_dir))


def rating_by_runtime(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_by_runtime(films(spark, source_dir))


def genre_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.genre_rating_stats(films(spark, source_dir))


def catalog_column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.catalog_column_summary(films(spark, source_dir))


def top_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.top_directors(_popular(spark, source_dir))


def director_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.director_rating_stats(_popular(spark, source_dir))


def person_rating_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each director, lead and writer adds to ratings, apart from those they work with."""
    return rating_effects.person_rating_effects(_popular(spark, source_dir))


def director_class_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.director_class_distribution(_popular(spark, source_dir))


def rating_by_tone(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_by_tone(_popular(spark, source_dir))


def rating_by_budget_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_by_budget_band(_popular(spark, source_dir))


def rating_tone_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_tone_outliers(_popular(spark, source_dir))


def approx_distinct_people_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.approx_distinct_people_by_decade(films(spark, source_dir))


# --- change feed and rating captures ------------------------------------------------


def _film_store(spark: SparkSession, source_dir: str, job: str) -> FilmStore:
    """The films table that ``job`` keeps of a source; a catalog with other files gets a table of its own.

    A new table is written by its first merge.
    """
    raw = _raw(spark, source_dir)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files, lines = raw.groupBy(file.alias("file")).count().agg(F.bit_xor("file"), F.sum("count")).first()
    path = workspace_path(spark, job, f"{changelog.source_key(source_dir)}-{(files or 0) & (2**64 - 1):016x}")
    return FilmStore(spark, path, raw, lines or 0)


def current_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """The films table with the whole change feed merged into it."""
    store = _film_store(spark, source_dir, "films_current")
    store.merge(materialize(updates.update_winners(catalog.read_title_updates(spark, source_dir)), workspace_path(spark, "title_winners")))
    return store.films()


def preview_title_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the change feed would do to the films table, title by title; the table stays as it is."""
    winners = materialize(updates.update_winners(catalog.read_title_updates(spark, source_dir)), workspace_path(spark, "title_winners"))
    return updates.preview_title_updates(films(spark, source_dir), winners, updates.catalog_texts(_raw(spark, source_dir)))


def apply_title_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning change per title, merged into the films table too, of which only buckets with changes are rewritten."""
    winners = materialize(updates.update_winners(catalog.read_title_updates(spark, source_dir)), workspace_path(spark, "title_winners"))
    store = _film_store(spark, source_dir, "films_updated")
    changed = store.merge(winners)
    return updates.with_catalog_membership(winners, store.texts(changed))


def title_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version that the change feed gave a title, with its period of validity."""
    return history.title_history(catalog.read_title_updates(spark, source_dir))


def monthly_title_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of each title at the end of every month since its first capture."""
    return history.monthly_title_ratings(catalog.read_rating_snapshots(spark, source_dir))


def latest_rating_per_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return updates.latest_rating_per_title(catalog.read_rating_snapshots(spark, source_dir))


def films_with_latest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = updates.latest_rating_per_title(catalog.read_rating_snapshots(spark, source_dir))
    return updates.films_with_latest_ratings(films(spark, source_dir), latest)


# --- rating model ---------------------------------------------------------------------


def _rated(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.rated(films(spark, source_dir))


def person_reputation_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rating_model.person_reputation_scores(rating_model.base_features(_rated(spark, source_dir)))


def past_reputation_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reputation of each film's people from earlier releases only."""
    return past_reputation.past_reputation_scores(_rated(spark, source_dir))


def genre_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rating_model.genre_vocabulary(_rated(spark, source_dir))


def feature_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    rated = _rated(spark, source_dir)
    base = reuse(rating_model.base_features(rated.select(*rating_model.MODEL_COLUMNS)))
    scores = rating_model.person_reputation_scores(base)
    defaults = {r["role"]: r["score"] for r in scores.filter("name IS NULL").collect()}
    return rating_model.feature_medians(rating_model._attach_scores(base, scores, defaults))


def rating_split_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return rating_model.rating_split_assignment(_rated(spark, source_dir))


def rating_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model input in long form; the wide feature table is also written for training."""
    rated = _rated(spark, source_dir)
    fit, scores = rating_model.fit_features(rated)
    table = materialize(rating_model.feature_table(rated, fit, scores), workspace_path(spark, "rating_features"))
    return rating_model.rating_features_long(table, fit)


def _models(spark: SparkSession, source_dir: str) -> str:
    return workspace_path(spark, "rating_models", changelog.source_key(source_dir))


def _trained(spark: SparkSession, source_dir: str, params: rating_model.BoostingParams | None = None):
    rated = _rated(spark, source_dir)
    trained = rating_model.fit_or_load(spark, rated, _models(spark, source_dir), params or rating_model.BoostingParams())
    return rated, trained


def _held_out_predictions(spark: SparkSession, source_dir: str, params=None) -> tuple[DataFrame, object, DataFrame]:
    rated, trained = _trained(spark, source_dir, params)
    table = rating_model.feature_table(rated, trained.fit, trained.scores)
    scored = rating_model.predictions(trained.model, table.filter(rating_model.split_flag()))
    return rated, trained, scored


def rating_model_metrics(spark: SparkSession, source_dir: str, params: rating_model.BoostingParams | None = None) -> DataFrame:
    rated, trained, scored = _held_out_predictions(spark, source_dir, params)
    n_features = len(rating_model.feature_names(trained.fit))
    sides = rated.agg(
        F.count_if(~rating_model.split_flag()).alias("n_train"), F.count_if(rating_model.split_flag()).alias("n_test")
    )
    m = rating_model.regression_metrics(scored)
    return _metrics_row(spark, n_features, sides, m)


def _metrics_row(spark: SparkSession, n_features: int, sides: DataFrame, m: DataFrame) -> DataFrame:
    s, r = sides.first(), m.first()
    return spark.createDataFrame(
        [(n_features, s["n_train"], s["n_test"], r["rmse"], r["r2"])],
        "n_features int, n_train bigint, n_test bigint, rmse double, r2 double",
    )


def rating_drivers(spark: SparkSession, source_dir: str, params: rating_model.BoostingParams | None = None) -> DataFrame:
    _, trained = _trained(spark, source_dir, params)
    top = rating_model.feature_importance(trained.model, trained.fit.feature_names, 20)
    return spark.createDataFrame(top, "feature string, importance double, rank int")


def actual_vs_predicted(spark: SparkSession, source_dir: str, params: rating_model.BoostingParams | None = None) -> DataFrame:
    rated, _, scored = _held_out_predictions(spark, source_dir, params)
    lo, hi = rated.agg(F.min("rating"), F.max("rating")).first()
    return scored.select(
        "id",
        F.col("label").alias("actual"),
        "predicted",
        F.lit(lo).cast("double").alias("label_min"),
        F.lit(hi).cast("double").alias("label_max"),
    )


def score_catalog_ratings(spark: SparkSession, source_dir: str, params: rating_model.BoostingParams | None = None) -> DataFrame:
    """Predict a rating for every film with the model trained last, and write the scores table.

    A new delivery is scored by the saved model; one is trained only where the source has none yet.
    """
    params = params or rating_model.BoostingParams()
    trained = rating_model.newest_model(spark, _models(spark, source_dir), params) or _trained(spark, source_dir, params)[1]
    all_films = inputs.with_rating(films(spark, source_dir))
    table = rating_model.feature_table(all_films, trained.fit, trained.scores)
    scored = trained.model.transform(table).select("id", F.col("prediction").alias("predicted"))
    return materialize(scored, workspace_path(spark, "catalog_rating_scores"))


# --- streaming ------------------------------------------------------------------------
# Each job processes every file available in the source folder and stops
# (availableNow); rerun over the same folder, it resumes from its checkpoint and
# processes only files that arrived since.  Long-running deployments call the
# ``start_*`` functions in ``filmscope.streaming`` with a processing-time trigger.


def stream_catalog_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint, out = changelog.stream_dirs(spark, "catalog_ingest", source_dir)
    films_path, funnel_path = f"{out}/films", f"{out}/funnel"
    changelog.run_to_end(catalog_stream.start_catalog_ingest(spark, source_dir, films_path, funnel_path, checkpoint))
    changelog.fold(spark, films_path)
    changelog.fold(spark, funnel_path)
    return catalog_stream.ingested_films(spark, films_path)


def stream_titles_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint, out = changelog.stream_dirs(spark, "titles_per_year", source_dir)
    changelog.run_to_end(catalog_stream.start_titles_per_year(spark, source_dir, out, checkpoint))
    changelog.fold(spark, out, ["year"])
    return catalog_stream.current_titles_per_year(spark, out)


def stream_genre_share_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint, out = changelog.stream_dirs(spark, "decade_genre_counts", source_dir)
    changelog.run_to_end(catalog_stream.start_decade_genre_counts(spark, source_dir, out, checkpoint))
    changelog.fold(spark, out, ["decade", "genre"])
    return catalog_stream.current_decade_genre_share(spark, out)


def stream_latest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint, out = changelog.stream_dirs(spark, "latest_ratings", source_dir)
    changelog.run_to_end(feeds.start_latest_ratings(spark, source_dir, out, checkpoint))
    changelog.fold(spark, out, ["id"])
    return feeds.current_ratings(spark, out)


def compact_rating_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the captures that arrived, fold the log's finished batches into its base table, and read it."""
    checkpoint, out = changelog.stream_dirs(spark, "rating_log", source_dir)
    changelog.run_to_end(feeds.start_rating_log(spark, source_dir, out, checkpoint, max_files_per_trigger=1))
    changelog.fold(spark, out, ["snapshot_id"], least=1)
    return feeds.logged_captures(spark, out)


def stream_title_updates_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning change per title so far; each micro-batch is merged into the films table as it arrives."""
    checkpoint, out = changelog.stream_dirs(spark, "title_updates", source_dir)
    store = _film_store(spark, source_dir, "films_streamed")
    changelog.run_to_end(feeds.start_title_updates(spark, source_dir, out, checkpoint, store=store))
    store.create(store.catalog)  # if no change arrived
    changelog.fold(spark, out, ["id"])
    return updates.with_catalog_membership(feeds.current_winners(spark, out), _raw(spark, source_dir, ["id"]))


def update_volume_by_day_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint, out = changelog.stream_dirs(spark, "update_volume_by_day", source_dir)
    changelog.run_to_end(feeds.start_update_volume_by_day(spark, source_dir, out, checkpoint))
    changelog.fold(spark, out, ["day", "kind"])
    return feeds.current_update_volume(spark, out)
