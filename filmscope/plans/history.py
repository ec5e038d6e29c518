"""How titles develop: every version that the change feed gave them, and their ratings month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmscope.functions.parsing import to_number
from filmscope.operators.numbering import numbered
from filmscope.plans.updates import DELETE, RATING_VALUE_COLUMNS, VALUE_COLUMNS, normalized_kind

MICROS_PER_DAY = 86_400_000_000


def title_history(updates: DataFrame) -> DataFrame:
    """Each title's versions in the order of ``changed_at``, ties by ``update_id``, with their period of validity.

    A message delivered several times is one version.  A version is valid until the next one's ``valid_from``,
    and the last one without end; among versions of the same moment all but the last have an empty period.
    A delete is a version without values.  Versions are numbered by ranges and find their successor by its number, so
    a title that changes all the time doesn't end up in one task.
    """
    deleted = normalized_kind() == DELETE
    once = updates.dropDuplicates(["update_id"]).select(
        "id", "update_id", "changed_at", deleted.alias("is_deleted"), *[F.when(~deleted, F.col(c)).alias(c) for c in VALUE_COLUMNS]
    )
    versions = numbered(once, "id", ["changed_at", "update_id"])
    following = versions.where("rank > 0").select("id", (F.col("rank") - 1).alias("rank"), F.col("changed_at").alias("valid_to"), F.lit(True).alias("replaced"))
    return versions.join(following, ["id", "rank"], "left").select(
        "id",
        (F.col("rank") + 1).cast("int").alias("version"),
        "update_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("replaced").isNull().alias("is_current"),
        "is_deleted",
        *VALUE_COLUMNS,
    )


def utc_month(moment: Column) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(moment) / MICROS_PER_DAY).cast("int")), "month")


def monthly_title_ratings(snapshots: DataFrame) -> DataFrame:
    """Each title's latest capture at the end of every month, from its first capture to the last month of the table.

    ``n_captures`` counts the captures of that month, copies once; it is 0 where an older capture is carried on.
    Captures are reduced to one row for each title and month before a title's months are put in order.
    """
    captures = snapshots.groupBy("id", "snapshot_id").agg(F.first(F.struct("captured_at", *RATING_VALUE_COLUMNS)).alias("c"))
    monthly = captures.groupBy("id", utc_month(F.col("c.captured_at")).alias("from_month")).agg(
        F.max_by("c", F.struct("c.captured_at", "snapshot_id")).alias("c"), F.count("*").alias("n")
    )
    last = snapshots.agg(utc_month(F.max("captured_at"))).first()[0]
    following = F.lead("from_month").over(Window.partitionBy("id").orderBy("from_month"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last).cast("date"))
    months = F.sequence("from_month", until, F.expr("INTERVAL 1 MONTH"))
    return monthly.withColumn("months", months).select("id", F.explode("months").alias("month"), "from_month", "c", "n").select(
        "id",
        "month",
        "c.captured_at",
        to_number("c.IMDB_Rating").alias("IMDB_Rating"),
        "c.AverageRating",
        "c.vote_average",
        "c.vote_count",
        F.when(F.col("month") == F.col("from_month"), F.col("n")).otherwise(0).alias("n_captures"),
    )
