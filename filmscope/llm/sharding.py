"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; no table of ring positions
is kept.  When a shard is added, only the rows that land in it move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from filmscope.llm.tables import saved


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key (Lamping and Veach, 2014)."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    target = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        target[moving] = np.floor((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a row, from a hash of its key.  Rows without a key share one shard."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str) -> DataFrame:
    """``rows`` with ``slot``, a position in the shard that is gapless from 0.

    The rows are written once and numbered within the (task, shard) that wrote them; the counts
    of the earlier tasks are added.  So a shard is never gathered in one task, however large.
    """
    kept = saved(rows.withColumn("_task", F.spark_partition_id()), "shards")
    group = Window.partitionBy(shard, "_task")
    counts = kept.groupBy(shard, "_task").count()
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(group.orderBy(*[c for c, kind in rows.dtypes if kind != "void"]))
    return (
        kept.withColumn("_within", within)
        .join(starts, [shard, "_task"])
        .withColumn("slot", (F.col("_start") + F.col("_within") - 1).cast(T.LongType()))
        .drop("_task", "_start", "_within")
    )


def shard_texts(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document goes: its key, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the UTF-8 length of the text plus 1, and 1 for a NULL text, whose checksum is
    that of an empty one.  ``grown_shard`` is the shard after one more is added: the same one, or
    the new one.  Repeated rows each get a slot.  Columns other than key and text play no part.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    return with_slots(
        docs.select(
            F.col(key),
            (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            shard_of(F.col(key), shards).alias("shard"),
            shard_of(F.col(key), shards + 1).alias("grown_shard"),
        ),
        "shard",
    )
