"""Sales of comparable stores against the year before, at every level of the chain."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.dates import reported_week
from ..functions.measures import conform, line_revenue, ratio_if_positive, sum_where
from ..operators.sales import qualified_sales
from ..sources.tables import RetailTables


def comparable_sales_growth(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Four weeks of sales and the same weeks a year earlier, per store and department, store, department, and chain.

    Only stores that were open through both periods count.  Lines are summed by
    store and department once; the other levels add these sums up.
    """
    end = reported_week(as_of)[1]
    start, year = end - timedelta(days=27), timedelta(days=364)
    now = F.col("bus_date").between(F.lit(start), F.lit(end))
    before = F.col("bus_date").between(F.lit(start - year), F.lit(end - year))
    stores = t.store_location.where(
        (F.col("open_date") <= F.lit(start - year)) & (F.col("close_date").isNull() | (F.col("close_date") > F.lit(as_of)))
    )
    lines = qualified_sales(t, start - year, end, 40, rules.scope).where(now | before).join(stores.select("store_id"), "store_id", "left_semi")
    measures = {
        "units": sum_where(now, "qty_sold"),
        "units_last_year": sum_where(before, "qty_sold"),
        "revenue": sum_where(now, line_revenue()),
        "revenue_last_year": sum_where(before, line_revenue()),
    }
    sums = lines.groupBy("store_id", "prod_dept_id").agg(*[m.alias(n) for n, m in measures.items()])
    store, department = F.col("store_id"), F.col("prod_dept_id")
    level = F.when(F.grouping_id() == 0, "store_department").when(F.grouping_id() == 1, "store").when(F.grouping_id() == 2, "department")
    levels = sums.groupingSets([[store, department], [store], [department], []], store, department).agg(
        level.otherwise("chain").alias("level"), *[F.sum(n).alias(n) for n in measures]
    )
    return conform(
        levels.withColumn("revenue_ratio", ratio_if_positive("revenue", "revenue_last_year")),
        "level string, store_id bigint, prod_dept_id int, units bigint, units_last_year bigint, revenue decimal(28,2), "
        "revenue_last_year decimal(28,2), revenue_ratio double",
    )
