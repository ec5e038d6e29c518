"""Row filters and projections.  All are narrow: they fuse into the scan stage and
Catalyst pushes the simple comparisons down into the Parquet reader."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(
    df: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Project ``required`` columns (all must exist) plus any ``optional`` ones present."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {missing}")
    cols = list(required) + [c for c in optional if c in df.columns]
    out = df.select(*cols)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop a row if any listed column (default: any column) is NULL."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; NULL fails."""
    return df.filter(F.col(col).between(lo, hi))


def threshold_predicate(
    gt: Mapping[str, float] | None = None,
    ge: Mapping[str, float] | None = None,
    lt: Mapping[str, float] | None = None,
    le: Mapping[str, float] | None = None,
    null_as_false: bool = True,
) -> Column:
    """Conjunction of per-column bounds; a NULL value fails its bound.

    With ``null_as_false`` the result is never NULL, for use as a flag column.
    A filter drops NULL rows by itself, so filters pass ``False`` and keep the
    bare comparisons, which Spark pushes down into the Parquet reader.
    """
    parts = [
        getattr(F.col(c), op)(F.lit(v))
        for bounds, op in ((gt, "__gt__"), (ge, "__ge__"), (lt, "__lt__"), (le, "__le__"))
        for c, v in (bounds or {}).items()
    ]
    cond = F.lit(True)
    for p in parts:
        cond = cond & p
    return F.coalesce(cond, F.lit(False)) if null_as_false else cond


def filter_thresholds(df: DataFrame, **bounds: Mapping[str, float]) -> DataFrame:
    """Keep rows meeting every bound, e.g. ``filter_thresholds(df, gt={'budget': 1e4})``."""
    return df.filter(threshold_predicate(**bounds, null_as_false=False))


def valid_tags_predicate(col: str | Column, invalid: str = "Unknown") -> Column:
    """A non-empty list with no tag exactly equal to ``invalid``; NULL lists fail."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((F.size(c) > 0) & ~F.array_contains(c, invalid), F.lit(False))


def filter_valid_tags(df: DataFrame, col: str, invalid: str = "Unknown") -> DataFrame:
    """Keep rows whose tag list is non-empty and holds no ``invalid`` tag."""
    return df.filter(valid_tags_predicate(col, invalid))


def filter_values(
    df: DataFrame, col: str, keep: Iterable[str] | None = None, drop: Iterable[str] | None = None
) -> DataFrame:
    """Keep rows whose value is in ``keep`` and/or drop those in ``drop``."""
    out = df
    if keep is not None:
        out = out.filter(F.col(col).isin(*list(keep)))
    if drop is not None:
        out = out.filter(~F.coalesce(F.col(col).isin(*list(drop)), F.lit(False)))
    return out


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """First row per key under an explicit order (``dropDuplicates`` picks arbitrarily).

    Use where the key has bounded multiplicity; ``filmscope.plans.cleaning.dedupe_titles``
    shows the aggregate form for keys that may be hot.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
