"""Small raw catalogs built in the tests (all values invented)."""

from __future__ import annotations

from filmscope.sources.catalog import RAW_CATALOG_SCHEMA, RAW_COLUMNS

# id, title, release_date, release_year, runtime, genres_list: a hand-made edge catalog.
EDGE_ROWS = [
    (1, "A", "1994-09-23", "1994.0", "142", "['Drama', 'Crime']"),
    (2, "B", "1910-01-01", "1910.0", "61", "['Western']"),
    (3, "C", "1994-05-01", "1994.0", "60", "['Animation']"),
    (4, "D", "1994-06-01", "1994.0", "0", "['Comedy']"),
    (5, "E", "1994-07-01", "1994.0", "95", "['Drama', 'Unknown']"),
    (6, "F", "1994-08-01", "1994.0", "100", "[]"),
    (7, "G", "2027-03-01", "2027.0", "110", "['Action']"),
    (8, "H", "1909-12-31", "1909.0", "70", "['Drama']"),
    (9, "NA", "2025-01-01", "2025.0", "90", "['Drama']"),
    (10, "J", "unknown", "", "90", "['War']"),
    (11, "K", "2025-12-31", "2025.0", "", "['Music', 'War', 'History']"),
    (1, "A", "1994-09-23", "1994.0", "142", "['Drama', 'Crime']"),
]


def raw_catalog(spark, rows, **fixed):
    """A raw catalog DataFrame; each row gives the leading columns, the rest are NULL or ``fixed``."""
    full = []
    for r in rows:
        values = dict(zip(RAW_COLUMNS, r))
        values.update({k: v for k, v in fixed.items() if k not in values})
        full.append(tuple(values.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_CATALOG_SCHEMA)


def edge_catalog(spark):
    return raw_catalog(spark, EDGE_ROWS)


def raw_frame(spark, rows):
    """A raw catalog DataFrame from dicts; columns that a row lacks are NULL, but for title and date."""
    known = {"title": "T", "release_date": "1999-01-01"}
    return spark.createDataFrame([tuple((known | r).get(c) for c in RAW_COLUMNS) for r in rows], RAW_CATALOG_SCHEMA)
