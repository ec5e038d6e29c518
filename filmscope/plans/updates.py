"""Keeping the catalog current: change-feed merges and latest rating captures.

Winners are picked with ``max_by`` over an explicit ordering key rather than a
row-number window, so picking the newest message is an aggregate that combines
map-side: a title changed or captured millions of times is reduced before the
shuffle, and the result does not depend on arrival order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmscope.functions.parsing import null_if_missing, to_number
from filmscope.plans.cleaning import clean_feature_films
from filmscope.sources.catalog import CATALOG_FIELDS, PASS_THROUGH_FIELDS, RAW_COLUMNS

UPSERT = "upsert"
DELETE = "delete"
VALUE_COLUMNS = [f.name for f in CATALOG_FIELDS[1:]]
#: Films as tables store them, and the catalog's texts for each id.
PARSED_TYPES = {"release_year": T.DoubleType(), "runtime": T.DoubleType(), "genres_list": T.ArrayType(T.StringType())}
FILMS_SCHEMA = T.StructType([T.StructField(f.name, PARSED_TYPES.get(f.name, f.dataType)) for f in CATALOG_FIELDS + PASS_THROUGH_FIELDS])
TEXTS_SCHEMA = T.StructType([CATALOG_FIELDS[0], *PASS_THROUGH_FIELDS])
RATING_VALUE_COLUMNS = ("IMDB_Rating", "AverageRating", "vote_average", "vote_count")


def normalized_kind(c: str | Column = "change_kind") -> Column:
    """Change kind compared without surrounding blanks or case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def update_winners(updates: DataFrame) -> DataFrame:
    """Per title id, the winning change: latest ``changed_at``, ties to the larger ``update_id``.

    Output: ``id, is_deleted, applied_update_id, applied_changed_at`` and the
    catalog values as delivered (all NULL for a delete).  A redelivered copy
    equals its original, so it never changes the pick.
    """
    msg = F.struct(
        normalized_kind().alias("kind"),
        F.col("update_id"),
        F.col("changed_at"),
        *[F.col(c) for c in VALUE_COLUMNS],
    )
    order = F.struct(F.col("changed_at"), F.col("update_id"))
    w = updates.groupBy("id").agg(F.max_by(msg, order).alias("w"))
    is_deleted = F.col("w.kind") == DELETE
    return w.select(
        "id",
        is_deleted.alias("is_deleted"),
        F.col("w.update_id").alias("applied_update_id"),
        F.col("w.changed_at").alias("applied_changed_at"),
        *[F.when(~is_deleted, F.col(f"w.{c}")).alias(c) for c in VALUE_COLUMNS],
    )


def merge_winners(state: DataFrame, winners: DataFrame) -> DataFrame:
    """Fold new winners into an earlier winner table; replaying a batch changes nothing.

    Both inputs have the ``update_winners`` layout; per id the newer
    (``applied_changed_at``, ``applied_update_id``) wins, whichever side it is on.
    """
    both = state.select(*winners.columns).unionByName(winners)
    rest = [c for c in winners.columns if c != "id"]
    order = F.struct(F.col("applied_changed_at"), F.col("applied_update_id"))
    w = both.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("w"))
    return w.select("id", *[F.col(f"w.{c}").alias(c) for c in rest])


def with_catalog_membership(winners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``in_catalog``: whether the id occurs in the catalog (a join on distinct ids)."""
    ids = catalog.select("id").filter(F.col("id").isNotNull()).distinct().withColumn("in_catalog", F.lit(True))
    out = winners.join(ids, "id", "left").withColumn("in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False)))
    return out.select("id", "is_deleted", "in_catalog", "applied_update_id", "applied_changed_at", *VALUE_COLUMNS)


def apply_title_updates(updates: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per changed id: the winning change, whether it is a delete, and catalog membership."""
    return with_catalog_membership(update_winners(updates), catalog)


def catalog_texts(raw: DataFrame) -> DataFrame:
    """For each id the columns that changes come without, from all its catalog lines: where they differ, the smallest text."""
    names = [f.name for f in PASS_THROUGH_FIELDS]
    return raw.where("id IS NOT NULL").groupBy("id").agg(*[F.min(null_if_missing(name)).alias(name) for name in names])


def upserted_films(winners: DataFrame, texts: DataFrame) -> DataFrame:
    """The films that winning changes make: a line for each that is no delete and meets the films rules."""
    lines = winners.filter(~F.col("is_deleted")).select("id", *VALUE_COLUMNS).join(texts, "id", "left")
    return clean_feature_films(lines.select(*RAW_COLUMNS))


def films_after_updates(films: DataFrame, winners: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """The films table with winners applied.

    All lines of a changed id go.  An upsert puts in one line with the message's values, if it meets the films rules,
    and with the catalog's ``texts`` for the id, or else those of its films lines.  Applying the same winners again gives the same table.
    """
    kept = films.join(winners.select("id"), "id", "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(upserted_films(winners, catalog_texts(films) if texts is None else texts))


def preview_title_updates(films: DataFrame, winners: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, change, n_lines_before, columns_changed``: what the winners would do to each title's films lines.

    ``change`` is added, changed, deleted, or dropped, where the new line breaks the films rules.  ``columns_changed`` names
    what differs from at least one present line; it is empty if only repeats would go, and NULL for other kinds of change.
    """
    after = upserted_films(winners, texts).select("id", F.struct(*[c for c in RAW_COLUMNS if c != "id"]).alias("after"))
    before = films.join(winners.select("id"), "id", "left_semi").join(after, "id", "left")
    rest = [c for c in RAW_COLUMNS if c != "id"]
    differs = [F.max(~F.col(c).eqNullSafe(F.col(f"after.{c}"))).alias(f"differs_{c}") for c in rest]
    stays = F.max(F.col("after").isNotNull()).alias("stays")
    before = before.groupBy("id").agg(F.count("*").alias("n_lines_before"), stays, *differs)
    changed = F.array_compact(F.array(*[F.when(F.col(f"differs_{c}"), F.lit(c)) for c in rest]))
    gone = before.where("NOT stays").join(winners.select("id", "is_deleted"), "id")
    gone = gone.select("id", F.when(F.col("is_deleted"), "deleted").otherwise("dropped").alias("change"), "n_lines_before")
    other = before.where("stays").select("id", F.lit("changed").alias("change"), "n_lines_before", changed.alias("columns_changed"))
    other = other.where("n_lines_before > 1 OR size(columns_changed) > 0")
    added = after.join(before.select("id"), "id", "left_anti").select("id", F.lit("added").alias("change"), F.lit(0).cast("long").alias("n_lines_before"))
    return other.unionByName(gone, True).unionByName(added, True)


def latest_rating_per_title(snapshots: DataFrame) -> DataFrame:
    """Per title, the newest capture (latest ``captured_at``, ties to larger ``snapshot_id``).

    Copies are removed by a first aggregation on (id, snapshot_id); the second
    aggregation per id then counts distinct captures and picks the newest.
    Both combine map-side, so a title captured very often stays cheap.
    """
    captures = snapshots.groupBy("id", "snapshot_id").agg(
        F.first(F.struct("captured_at", *RATING_VALUE_COLUMNS)).alias("c")
    )
    order = F.struct(F.col("c.captured_at"), F.col("snapshot_id"))
    latest = captures.groupBy("id").agg(
        F.max_by(F.struct(F.col("snapshot_id"), F.col("c")), order).alias("l"),
        F.count(F.lit(1)).alias("n_captures"),
    )
    return latest.select(
        "id",
        F.col("l.c.captured_at").alias("captured_at"),
        F.col("l.snapshot_id").alias("snapshot_id"),
        to_number(F.col("l.c.IMDB_Rating")).alias("IMDB_Rating"),
        F.col("l.c.AverageRating").alias("AverageRating"),
        F.col("l.c.vote_average").alias("vote_average"),
        F.col("l.c.vote_count").alias("vote_count"),
        "n_captures",
    )


def films_with_latest_ratings(films: DataFrame, latest: DataFrame) -> DataFrame:
    """Films with their rating columns refreshed from the newest capture where it has a value."""
    cap = latest.select(
        "id",
        F.col("captured_at").alias("rating_as_of"),
        *[F.col(c).alias(f"_cap_{c}") for c in RATING_VALUE_COLUMNS],
    )
    joined = films.join(cap, "id", "left")
    current = {
        "IMDB_Rating": F.coalesce(F.col("_cap_IMDB_Rating"), to_number("IMDB_Rating")),
        "AverageRating": F.coalesce(F.col("_cap_AverageRating"), F.col("AverageRating")),
        "vote_average": F.coalesce(F.col("_cap_vote_average"), F.col("vote_average")),
        "vote_count": F.coalesce(F.col("_cap_vote_count"), F.col("vote_count")),
    }
    return joined.select(
        "id",
        "title",
        "release_year",
        *[current[c].alias(c) for c in RATING_VALUE_COLUMNS],
        "rating_as_of",
    )
