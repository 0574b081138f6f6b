"""Scalar column functions for raw text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space: ASCII controls
# \t \n \v \f \r and \x1c-\x1f, space, NEL, NBSP, and the Unicode space
# separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Removes Unicode white space (tabs and NBSP included) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = trim_space(c)
    return F.when(t != F.lit(""), t)


def sql_name(column: str) -> str:
    """A column's name in SQL text."""
    return f"`{column.replace('`', '``')}`"


def is_blank_sql(column: str) -> str:
    """SQL text for :func:`clean_text` giving NULL, for tables with too many columns to build each in Python."""
    return f"coalesce(btrim({sql_name(column)}, '{WHITESPACE}'), '') = ''"


def digits_or_null(c) -> Column:
    """The integer when the text is all ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def digits_or_zero(c) -> Column:
    """The integer when the text is all ASCII digits, else 0.

    Dashes, ``50/49`` and ``-3`` all give 0.
    """
    return F.coalesce(digits_or_null(c), F.lit(0))


def clean_year(c) -> Column:
    """Year from the last four characters: ``ca. 1850`` gives 1850, ``0000`` NULL."""
    tail = F.right(_col(c), F.lit(4))
    year = F.when(tail.rlike("^[0-9]{4}$"), tail.try_cast("int"))
    return F.when(year != 0, year)


def parse_iso_date(c) -> Column:
    """``yyyy-M-d`` text as a date; anything else is NULL."""
    return F.try_to_date(_col(c), "yyyy-M-d")


def parse_long_date(c) -> Column:
    """``March 4, 1921`` or ``March, 4, 1921`` as a date, after collapsing spaces."""
    t = F.regexp_replace(trim_space(c), " +", " ")
    return F.coalesce(F.try_to_date(t, "MMMM d, yyyy"), F.try_to_date(t, "MMMM, d, yyyy"))


def strip_footnote(c) -> Column:
    """Text before the first ``[``, which starts a footnote mark."""
    return F.substring_index(_col(c), "[", 1)


def strip_parenthetical(c) -> Column:
    """Name before the last bracket that follows a non-word character.

    ``Ann (A) Ash (1901-1905)`` gives ``Ann (A) Ash``; no such bracket gives NULL.
    """
    name = F.regexp_extract(_col(c), r"(?U)(\w.*)\W\(", 1)
    return F.when(name != F.lit(""), name)


def prefix_through(c, needle: str) -> Column:
    """Text up to and including the first character of ``needle``; '' if absent."""
    c = _col(c)
    return F.left(c, F.instr(c, needle))


def text_to_bool(c) -> Column:
    """True exactly when the text is ``True``; ``true``, empty and NULL are false."""
    return _col(c).eqNullSafe(F.lit("True"))


def marker_flag(c, markers: list[str]) -> Column:
    """True when the text contains any of ``markers``, false otherwise (NULL too)."""
    c = _col(c)
    hit = F.lit(False)
    for m in markers:
        hit = hit | F.coalesce(c.contains(m), F.lit(False))
    return hit


def full_name(first, last) -> Column:
    """First and last name joined by one space, skipping a missing part."""
    return F.concat_ws(" ", _col(first), _col(last))


def seat_share(margin_perc) -> Column:
    """Percent of seats held by the president's side: ``100 * (0.5 + m / 2)``."""
    return F.lit(100.0) * (F.lit(0.5) + _col(margin_perc) / F.lit(2.0))
