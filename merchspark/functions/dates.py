"""Reporting periods and validity-interval tests.

Run dates are parameters, so periods are computed once on the driver as
plain dates and enter plans as literals: Catalyst folds them and the
parquet reader can skip row groups and date partitions.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def spark_dayofweek(d: date) -> int:
    """Day of week with Sunday = 1 .. Saturday = 7, as Spark's ``dayofweek``."""
    return (d.weekday() + 1) % 7 + 1


def reported_week(as_of: date) -> tuple[date, date]:
    """The last full Sunday-Saturday week that ends before ``as_of``'s week.

    A run on any day from Sunday 5 June 2016 to Saturday 11 June 2016 reports
    29 May to 4 June.
    """
    end = as_of - timedelta(days=spark_dayofweek(as_of))
    return end - timedelta(days=6), end


def weeks_before(as_of: date, weeks: int) -> list[tuple[date, date]]:
    """The ``weeks`` reported weeks ending with ``reported_week(as_of)``, oldest first."""
    start, end = reported_week(as_of)
    return [
        (start - timedelta(days=7 * k), end - timedelta(days=7 * k))
        for k in range(weeks - 1, -1, -1)
    ]


def months_back(d: date, months: int) -> date:
    """Calendar months before ``d``; the day is clamped to the month's length."""
    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def trailing_months(as_of: date, months: int = 12) -> tuple[date, date]:
    """``(after, through)`` of the period ``after < d <= through``."""
    return months_back(as_of, months), as_of


def in_period(col: Column | str, after: date, through: date) -> Column:
    """Half-open period test ``after < col <= through``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c > F.lit(after)) & (c <= F.lit(through))


def valid_at(day: date, start: str = "inv_start_date", end: str = "inv_end_date") -> Column:
    """Rows whose inclusive validity interval holds ``day``; a null end never holds."""
    d = F.lit(day)
    return (F.col(start) <= d) & (F.col(end) >= d)
