"""Column expressions for parsing text that buyers upload.

Parsing stays in built-in expressions (regex tests and ``try_cast``), so a
malformed line yields NULL and a reason instead of failing a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_line(c: Column) -> Column:
    """Removes surrounding spaces and carriage returns."""
    return F.regexp_replace(c, r"^[ \r]+|[ \r]+$", "")


def as_integer(c: Column, sql_type: str = "bigint") -> Column:
    """The text as an integer of ``sql_type``; NULL unless it is a plain signed integer that fits."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(sql_type))


def as_number(c: Column, sql_type: str, decimals: int = 0) -> Column:
    """The text as a number of ``sql_type``: an optional minus sign, digits, and at most ``decimals`` after a point.

    NULL for any other text, and for numbers that don't fit.
    """
    fraction = rf"(\.[0-9]{{1,{decimals}}})?" if decimals else ""
    return F.when(c.rlike(rf"^-?[0-9]+{fraction}\z"), c.try_cast(sql_type))


def as_date(c: Column) -> Column:
    """The text as a date, written YYYY-MM-DD, YYYY/MM/DD, or MM/DD/YYYY; NULL unless the day exists."""
    year_first = F.regexp_extract(c, r"^([0-9]{4}([-/])[0-9]{2}\2[0-9]{2})\z", 1)
    year_last = F.regexp_replace(c, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    iso = F.when(year_first != "", F.translate(c, "/", "-")).when(year_last != c, year_last)
    return iso.try_cast("date")


def field(fields: Column, i: int) -> Column:
    """The i-th (0-based) element of a split array, NULL when absent."""
    return F.get(fields, i)
