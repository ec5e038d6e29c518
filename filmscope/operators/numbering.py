"""Numbering rows in order without gathering a group in one task."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmscope.sources.workspace import workspace_path


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their place in the group from 0, in the order of the columns ``order``.

    The rows are sorted by range and written once.  A rank is the row's place in its range, plus the rows
    that the group has in earlier ranges, so a group may be of any size.  NULL is a group of its own.
    """
    path = workspace_path(rows.sparkSession, "numbered", uuid.uuid4().hex)
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = ranged.withColumn("_place", F.monotonically_increasing_id())
    ranged.write.parquet(path)
    kept = rows.sparkSession.read.schema(ranged.schema).parquet(path).withColumn("_range", F.shiftright("_place", 33))
    counts = kept.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_in")).agg(
        F.min("_place").alias("_from"), F.count("*").alias("_rows")
    )
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in"))
    rank = F.col("_place") - F.col("_from") + F.col("_start")
    return kept.join(starts, same).select(*rows.columns, rank.alias("rank"))
