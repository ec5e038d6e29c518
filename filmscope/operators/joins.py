"""Membership and lookup joins.

The "top" sets are bounded by ``k`` and safe to broadcast.  Other lookups are
plain equi-joins: adaptive execution measures each side at run time and
broadcasts it only when it is under ``spark.sql.autoBroadcastJoinThreshold``,
falling back to a sort-merge join beyond it, and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmscope.operators.ranking import top_k


def top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """``key, n, rank``: the ``k`` most frequent non-NULL keys, ties by key ascending."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", k, tie=key, rank="rank")


def keep_top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """Rows whose key is among the ``k`` most frequent (a left-semi join to at most k keys)."""
    return df.join(F.broadcast(top_groups(df, key, k).select(key)), key, "left_semi")


def drop_top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """Rows whose key is outside the ``k`` most frequent (the long tail)."""
    return df.join(F.broadcast(top_groups(df, key, k).select(key)), key, "left_anti")


def align_series(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Side-by-side union of keys; a value absent on one side stays NULL."""
    return left.join(right, key, "full_outer")


def label_membership(df: DataFrame, members: DataFrame, key: str, yes: str, no: str, name: str) -> DataFrame:
    """Label each row by whether its key is in ``members``; a NULL key gets ``no``."""
    marks = members.select(F.col(key).alias("_member_key")).distinct().withColumn("_is_member", F.lit(True))
    joined = df.join(marks, F.col(key) == F.col("_member_key"), "left")
    return joined.withColumn(name, F.when(F.col("_is_member"), F.lit(yes)).otherwise(F.lit(no))).drop(
        "_member_key", "_is_member"
    )


def lookup_with_default(
    df: DataFrame, mapping: DataFrame, key: str, value: str, default: Column, name: str | None = None
) -> DataFrame:
    """Left-join ``mapping[key -> value]`` and fill misses (and NULL keys) with ``default``.

    ``default`` is a column of ``df``, typically brought in as a one-row aggregate.
    """
    m = mapping.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    out = df.join(m, F.col(key) == F.col("_lk"), "left")
    return out.withColumn(name or value, F.coalesce(F.col("_lv"), default)).drop("_lk", "_lv")
