"""Column expressions on whole texts, shared by the operators that run on built-in functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for NULL."""
    stripped = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[\x20\x09-\x0D]+"))


def lines(text: Column) -> Column:
    """The parts of ``text`` between line feeds; one empty line for NULL."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
