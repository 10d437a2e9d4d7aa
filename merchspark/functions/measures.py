"""Column expressions for retail measures.

SQL arithmetic propagates NULL, and SUM skips NULL terms, so a line whose
coupon or cost is unknown drops out of that one sum only.  The helpers keep
that behaviour explicit and shared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue() -> Column:
    """Till-line revenue: net sales plus coupon, NULL when either is unknown."""
    return F.col("net_sales_amt") + F.col("coup_amt")


def line_margin() -> Column:
    """Till-line margin: revenue less net cost, NULL when any term is unknown."""
    return F.col("net_sales_amt") + F.col("coup_amt") - F.col("net_cost")


def sum_where(cond: Column, value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of ``value`` over rows meeting ``cond``, of a group or a ``window``; 0 when none do."""
    total = F.sum(F.when(cond, col(value)))
    return F.coalesce(total if window is None else total.over(window), F.lit(0))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """True division as double, 0 when the denominator is 0."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """True division as double, NULL when the denominator is 0 or NULL."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)


def ratio_if_positive(num: Column | str, den: Column | str) -> Column:
    """True division as double, NULL unless the denominator is positive."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d > 0, n / d)


_DDL_FIELD = re.compile(r"(\w+)\s+(decimal\(\d+,\s*\d+\)|\w+)")


def schema_fields(schema: str) -> list[tuple[str, str]]:
    """``[(name, sql_type)]`` of a flat DDL string such as ``"a bigint, b decimal(28,2)"``."""
    return _DDL_FIELD.findall(schema)


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Selects and casts the columns of a flat DDL schema string, in its order."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in schema_fields(schema)])
