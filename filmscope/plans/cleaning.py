"""Catalog cleaning: from delivered lines to the typed ``films`` and ``genre_rows`` tables.

Everything here is narrow (per-line) work that fuses into one scan stage, except
the duplicate reports, which group by title id with map-side combining so that a
title delivered millions of times is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmscope.functions.parsing import (
    is_missing_token,
    null_if_missing,
    parse_tag_list,
    to_iso_date,
    to_number,
)
from filmscope.operators.filters import filter_valid_tags
from filmscope.sources.catalog import RAW_COLUMNS, TEXT_COLUMNS

START_YEAR = 1910
END_YEAR = 2025
MIN_RUNTIME = 60
INVALID_TAG = "Unknown"
CORE_COLUMNS = ("id", "title", "release_year", "runtime", "genres_list")

# Columns whose text is parsed into another type, and the parser for each.
PARSED_COLUMNS = {
    "release_date": to_iso_date,
    "release_year": to_number,
    "runtime": to_number,
    "genres_list": parse_tag_list,
    "IMDB_Rating": to_number,
}


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens ('', 'NA', 'null', ...) by NULL in the text columns.

    ``columns`` narrows the set; non-text columns among them are left alone.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    text = [c for c in (columns or TEXT_COLUMNS) if c in string_cols]
    return df.withColumns({c: null_if_missing(c) for c in text})


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def parsed(df: DataFrame, c: str) -> Column:
    """Column ``c`` parsed after the missing-token rule, or as it is where the catalog is typed already."""
    return PARSED_COLUMNS[c](null_if_missing(c)) if _is_text(df, c) else F.col(c)


def delivered(df: DataFrame, c: str) -> Column:
    """Whether the line came with a value in ``c``, be it one that doesn't parse."""
    return null_if_missing(c).isNotNull() if _is_text(df, c) else F.array_contains("delivered", c)


def _core_present(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in CORE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def _year_in_range(year: Column, lo: int = START_YEAR, hi: int = END_YEAR) -> Column:
    return year.between(lo, hi)


def clean_feature_films(
    raw: DataFrame,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    min_runtime: float = MIN_RUNTIME,
    invalid_tag: str = INVALID_TAG,
) -> DataFrame:
    """Valid feature-length titles with a clean tag list; all columns kept, no deduplication.

    Keeps lines whose id, title, year, runtime and tag list are present, with
    ``start_year <= release_year <= end_year``, ``runtime > min_runtime`` and a
    non-empty tag list free of ``invalid_tag``.  ``release_year`` and ``runtime``
    become doubles and ``genres_list`` an ``array<string>``; the cheap numeric
    predicates come first so most lines are dropped before list parsing.
    """
    df = raw.withColumns({c: null_if_missing(c) for c in TEXT_COLUMNS if _is_text(raw, c) and c not in ("release_year", "runtime")})
    df = df.withColumns({c: parsed(raw, c) for c in ("release_year", "runtime")})
    df = df.filter(
        F.col("id").isNotNull()
        & F.col("title").isNotNull()
        & F.col("genres_list").isNotNull()
        & _year_in_range(F.col("release_year"), start_year, end_year)
        & (F.col("runtime") > F.lit(min_runtime))
    )
    df = df.withColumn("genres_list", parsed(df, "genres_list"))
    df = filter_valid_tags(df, "genres_list", invalid_tag)
    return df.select(*RAW_COLUMNS)


def cleaning_funnel(
    raw: DataFrame,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    min_runtime: float = MIN_RUNTIME,
    invalid_tag: str = INVALID_TAG,
) -> DataFrame:
    """Row counts after each cleaning stage, from one pass over the catalog.

    Stages are cumulative: ``raw``; ``core_and_year`` (core columns present as
    text, parsed year in range); ``runtime`` (parsed runtime above the
    minimum); ``tags`` (a parsed non-empty list without ``invalid_tag``).
    """
    df = null_missing_tokens(raw, list(CORE_COLUMNS))
    year = to_number("release_year")
    stage2 = _core_present(df) & F.coalesce(_year_in_range(year, start_year, end_year), F.lit(False))
    stage3 = stage2 & F.coalesce(to_number("runtime") > F.lit(min_runtime), F.lit(False))
    tags = parse_tag_list("genres_list")
    valid = (F.size(tags) > 0) & ~F.array_contains(tags, invalid_tag)
    stage4 = stage3 & F.coalesce(valid, F.lit(False))
    counts = df.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(stage2).alias("core_and_year"),
        F.count_if(stage3).alias("runtime"),
        F.count_if(stage4).alias("tags"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.col(name).alias("n_rows"))
                    for i, name in enumerate(["raw", "core_and_year", "runtime", "tags"], start=1)
                ]
            )
        )
    )


GENRE_ROW_COLUMNS = ["id", "title", "genres_list", "runtime", "release_year"]


def explode_genre_rows(raw: DataFrame) -> DataFrame:
    """One row per catalog line and tag: ``id, title, genre, runtime, release_year``.

    Lines need all five columns present as text (checked before numbers are
    parsed, so a runtime of 'unknown' survives with a NULL runtime).  An empty
    or malformed list yields one row with a NULL genre; 'Unknown', shorts and
    all years stay.
    """
    texts = ("genres_list", "runtime", "release_year")
    present = F.col("id").isNotNull() & null_if_missing("title").isNotNull()
    for c in texts:
        present = present & delivered(raw, c)
    return raw.filter(present).select(
        "id",
        "title",
        F.explode_outer(parsed(raw, "genres_list")).alias("genre"),
        parsed(raw, "runtime").alias("runtime"),
        parsed(raw, "release_year").alias("release_year"),
    )


def ingest_catalog(raw: DataFrame) -> DataFrame:
    """The catalog typed once: dates, numbers and lists parsed, plus ``parse_errors`` per line.

    ``parse_errors`` counts values among the parsed columns that were present
    (not NULL, not a missing token) but did not parse.
    """
    df = null_missing_tokens(raw)
    errors = F.lit(0)
    for c, parse in PARSED_COLUMNS.items():
        errors = errors + (F.col(c).isNotNull() & parse(c).isNull()).cast("int")
    df = df.withColumn("parse_errors", errors)
    df = df.withColumns({c: parse(c) for c, parse in PARSED_COLUMNS.items()})
    return df.select(*RAW_COLUMNS, "parse_errors")


def typed_catalog(raw: DataFrame) -> DataFrame:
    """The catalog typed once for all reports: as ``ingest_catalog``, with ``delivered``, the parsed columns that had a value.

    Every plan that takes the raw catalog takes this table too, gives the same result and parses no text.
    """
    present = [F.when(null_if_missing(c).isNotNull(), F.lit(c)) for c in PARSED_COLUMNS]
    told = raw.withColumn("delivered", F.array_compact(F.array(*present)))
    typed = null_missing_tokens(told).withColumns({c: parse(c) for c, parse in PARSED_COLUMNS.items()})
    return typed.select(*RAW_COLUMNS, "delivered")


def catalog_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: lines, NULLs, missing tokens and unparsable values, in one pass."""
    aggs = []
    for c in RAW_COLUMNS:
        is_text = c in TEXT_COLUMNS
        token = is_missing_token(c) if is_text else F.lit(False)
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(token).alias(f"{c}__token"))
        if c in PARSED_COLUMNS:
            bad = F.col(c).isNotNull() & ~token & PARSED_COLUMNS[c](c).isNull()
        else:
            bad = F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{c}__bad"))
    counts = raw.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"`{c}__null`").alias("n_null"),
            F.col(f"`{c}__token`").alias("n_token"),
            F.col(f"`{c}__bad`").alias("n_bad"),
        )
        for c in RAW_COLUMNS
    ]
    return counts.select(F.inline(F.array(*rows)))


def duplicate_title_ids(raw: DataFrame) -> DataFrame:
    """Title ids delivered on two or more lines, with how many distinct versions they carry.

    Only ids are shuffled to find the repeated ones; the whole lines of just
    those ids (a small share of the catalog) are then grouped to count
    distinct versions, so full lines never cross the network for unique ids.
    """
    keyed = raw.filter(F.col("id").isNotNull())
    repeated = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("n_lines")).filter(F.col("n_lines") >= 2)
    lines = keyed.join(repeated.select("id"), "id", "left_semi")
    versions = lines.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("id").agg(F.sum("copies").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
    return per_id.select("id", "n_lines", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))


def same_film_ids(raw: DataFrame) -> DataFrame:
    """``title_key, release_year, Director, id, film_id, n_ids``: films that the catalog holds under several ids.

    Lines are one film if they agree in year, director and title, whatever its case and spacing.  ``film_id`` is the
    smallest of the film's ids.  Lines are reduced to distinct ids first, and only films with two or more are joined
    back, so the many lines of a frequent title don't meet in one task.
    """
    blank = F.btrim(F.regexp_replace(F.lower(null_if_missing("title")), r"\s+", " "))
    film = ["title_key", "release_year", "Director"]
    lines = raw.select(blank.alias("title_key"), parsed(raw, "release_year").alias("release_year"), null_if_missing("Director").alias("Director"), "id")
    ids = lines.na.drop().where("title_key <> ''").distinct()
    several = ids.groupBy(*film).agg(F.min("id").alias("film_id"), F.count("*").alias("n_ids")).where("n_ids > 1")
    return ids.join(several, film).select(*film, "id", "film_id", "n_ids")


def dedupe_titles(raw: DataFrame) -> DataFrame:
    """One line per non-NULL title id; among conflicting versions the smallest line wins.

    ``min`` over a struct of the whole line is a total order, so the pick does
    not depend on partitioning or file order, and as an aggregate it combines
    map-side: a title with millions of copies never lands in one task whole.
    """
    rest = [c for c in RAW_COLUMNS if c != "id"]
    picked = raw.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(*rest)).alias("line"))
    return picked.select("id", *[F.col(f"line.{c}").alias(c) for c in rest])


def year_source_mismatch(raw: DataFrame) -> DataFrame:
    """Lines whose release-date year and release_year disagree, with the difference."""
    df = raw.select(
        "id",
        F.year(to_iso_date(null_if_missing("release_date"))).alias("date_year"),
        to_number(null_if_missing("release_year"), integer=True).alias("year"),
    )
    df = df.filter(F.col("date_year").isNotNull() & F.col("year").isNotNull() & (F.col("date_year") != F.col("year")))
    return df.withColumn("diff", F.col("date_year") - F.col("year"))
