"""Streaming jobs: files arriving in two deliveries, a restart in between, and a
replayed micro-batch, must give exactly the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from filmscope import jobs
from filmscope.plans import  updates
from filmscope.sources import versions
from filmscope.sources.catalog import  read_table


def _split_copy(src_dir: str, name: str, dst_dir: str) -> list[str]:
    """Copy table ``name`` into ``dst_dir`` as two delivery files; returns their paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    half = table.num_rows // 2
    paths = []
    for i, part in enumerate([table.slice(0, half), table.slice(half)], start=1):
        path = os.path.join(dst_dir, f"{name}-{i:04d}.parquet")
        paths.append(path)
    return table, half, paths


def _deliver(table, half, paths, which):
    part = table.slice(0, half) if which == 0 else table.slice(half)
    pq.write_table(part, paths[which])


def _drop_last_commit(checkpoint: str) -> None:
    """Forget that the last micro-batch committed, as if the run died right after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _snap(sid, tid, when, rating):
    return {"snapshot_id": sid, "id": tid, "captured_at": when, "IMDB_Rating": rating,
            "AverageRating": 6.0, "vote_average": 6.5, "vote_count": 10.0}


def test_rating_log_holds_each_capture_once(spark, odd_dir):
    found = jobs.compact_rating_log(spark, odd_dir)
    assert_same_rows(_rows(found), _rows(read_table(spark, odd_dir, "rating_snapshots").distinct()))
    assert_same_rows(_rows(updates.latest_rating_per_title(found)), _rows(jobs.latest_rating_per_title(spark, odd_dir)))
