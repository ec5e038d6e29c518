"""Column expressions that turn dirty catalog text into typed values.

Every function here returns a built-in Spark ``Column`` so the work stays inside
whole-stage code generation; nothing calls back into Python per row.  All of
them are total: text that does not parse becomes NULL instead of failing the
job, which matters when one bad line in a large delivery must not stop a run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing in any text column (the default NA list of
# the pandas CSV reader the catalog files were written for).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Decimal or scientific notation, surrounding blanks allowed.  The guard keeps
# Spark's cast from accepting type suffixes such as '7d' or words like 'inf'.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# A bracketed list of single- or double-quoted strings, e.g. ['Drama', "Kids' Film"].
# The repeats never give back what they took, so a long tag or list needs no deep stack.
_QUOTED = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
TAG_LIST_PATTERN = rf"^\s*\[\s*(?:{_QUOTED}(?:\s*,\s*{_QUOTED})*+)?\s*\]\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: str | Column) -> Column:
    """True where the text equals one of ``MISSING_TOKENS`` exactly."""
    return _col(c).isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The text, or NULL where it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing_token(c), c)


def to_number(c: str | Column, integer: bool = False) -> Column:
    """Numeric text to double (or truncated int); anything else to NULL."""
    c = _col(c)
    value = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
    if integer:
        # Spark truncates toward zero when casting double to int, like astype(int).
        return value.try_cast("int")
    return value


def to_long(c: str | Column) -> Column:
    """Text of a whole number to long, exact over its whole range; ``7.0`` is 7 and other text NULL."""
    return F.coalesce(F.trim(_col(c)).try_cast("long"), to_number(c).try_cast("long"))


def to_iso_date(c: str | Column) -> Column:
    """A valid calendar date written exactly as YYYY-MM-DD, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_tag_list(c: str | Column) -> Column:
    """List-literal text such as ``['Drama', 'Crime']`` to ``array<string>``.

    Tags keep their order, repeats, case and inner blanks.  Text that is not a
    bracketed list of quoted strings (unclosed, bare words, numbers) is NULL;
    ``[]`` is an empty array.
    """
    c = _col(c)
    return F.when(
        c.rlike(TAG_LIST_PATTERN),
        F.from_json(c, "array<string>", {"allowBackslashEscapingAnyCharacter": "true"}),
    )


def format_tag_list(c: str | Column) -> Column:
    """``array<string>`` back to list-literal text, the inverse of ``parse_tag_list``.

    A tag holding an apostrophe is written in double quotes, as Python's repr does.
    Backslashes, and double quotes within double quotes, get a backslash in front.
    """
    c = _col(c)

    def quote(t: Column) -> Column:
        plain = F.replace(t, F.lit("\\"), F.lit("\\\\"))
        double = F.concat(F.lit('"'), F.replace(plain, F.lit('"'), F.lit('\\"')), F.lit('"'))
        return F.when(F.instr(t, "'") > 0, double).otherwise(F.concat(F.lit("'"), plain, F.lit("'")))

    quoted = F.transform(c, quote)
    return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))
