"""Scalar column expressions shared by the analyses (buckets, flags, ROI, tag counts)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmscope.functions.parsing import _col


def floor_bucket(c: str | Column, width: int = 10) -> Column:
    """Lower edge of the ``width``-wide bin holding the value, as int (decades, runtime bins).

    ``floor`` rounds toward minus infinity, so negative values land in the right bin.
    A bin edge beyond the range of int gives NULL.
    """
    return (F.floor(_col(c) / width) * width).try_cast("int")


def cut_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding the value.

    The lowest edge itself, values outside the edges and NULL give NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("cut_bins needs one label per bin")
    c = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bin_order(c: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of a label among ``labels``; NULL for other values."""
    c = _col(c)
    out = None
    for i, label in enumerate(labels, start=1):
        cond = c == F.lit(label)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def roi(revenue: str | Column, budget: str | Column) -> Column:
    """Return on investment (revenue - budget) / budget; NULL for a zero or NULL budget."""
    r, b = _col(revenue), _col(budget)
    return F.try_divide(r - b, b)


def model_roi(revenue: str | Column, budget: str | Column, min_budget: float = 1000.0) -> Column:
    """ROI as the rating model uses it: 0 unless budget > ``min_budget`` (a NULL budget gives 0)."""
    b = _col(budget)
    return F.when(b > F.lit(min_budget), roi(revenue, budget)).otherwise(F.lit(0.0))


def at_most_flag(c: str | Column, limit: float) -> Column:
    """``c <= limit`` with NULL treated as false (e.g. ``is_short`` for runtime <= 60)."""
    return F.coalesce(_col(c) <= F.lit(limit), F.lit(False))


def presence_flag(c: str | Column) -> Column:
    """1 where the value is present, else 0 (e.g. ``has_homepage``)."""
    return _col(c).isNotNull().cast("int")


def tag_count(c: str | Column, ignore: str | None = None) -> Column:
    """Number of tags in a list, repeats included, optionally ignoring one tag; 0 for NULL."""
    c = _col(c)
    if ignore is not None:
        # array_remove keeps repeats of the other tags (array_except would not).
        c = F.array_remove(c, ignore)
    return F.coalesce(F.size(c), F.lit(0))


COMPLEXITY_LABELS = ("1. Single Genre", "2. Dual Genre", "3. Multi Genre (3+)")


def complexity_class(n: str | Column) -> Column:
    """Single, dual or multi-genre label for a tag count of 1, 2 or 3+."""
    n = _col(n)
    single, dual, multi = COMPLEXITY_LABELS
    return F.when(n == 1, F.lit(single)).when(n == 2, F.lit(dual)).when(n >= 3, F.lit(multi))
