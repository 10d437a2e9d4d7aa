"""Days on which stores were out of an item, and what this probably cost.

Stock rows become steps up and down, which make one history per store and item,
at most one row a day.  A running total then tells for every stretch of days
whether the item was there.  Till lines are only looked up in the stretches with
stock, by quarter, so that the lines of a busy item are shared out over tasks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, STORE, Rules
from ..functions.dates import in_period, trailing_months
from ..functions.measures import conform, line_revenue, sum_where
from ..operators.stock import locations_of_type
from ..sources.tables import RetailTables


def stockout_lost_sales(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Stocked and empty days of the trailing year per store and item, and the sales lost on the empty ones.

    On a day without stock an item is taken to lose what it sold on a mean day
    with stock.  Days that no stock row holds count as neither.
    """
    after, through = trailing_months(as_of)
    first, beyond = F.lit(after + timedelta(days=1)), F.lit(through + timedelta(days=1))
    pair, stores = ["store_id", "item_id"], locations_of_type(t.store_location, STORE)
    held = t.stock_interval.where((F.col("inv_end_date") >= F.greatest("inv_start_date", first)) & (F.col("inv_start_date") < beyond))
    up = F.struct(F.greatest("inv_start_date", first).alias("day"), F.col("on_hand").cast("bigint").alias("step"), F.lit(1).alias("rows"))
    down = F.struct(F.date_add("inv_end_date", 1).alias("day"), (-F.col("on_hand").cast("bigint")).alias("step"), F.lit(-1).alias("rows"))
    steps = held.join(stores, "store_id", "left_semi").select(*pair, F.inline(F.array(up, down))).where(F.col("day") < beyond)
    by_day = steps.groupBy(*pair, "day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("step", "rows")])
    history, whole = Window.partitionBy(*pair).orderBy("day"), Window.partitionBy(*pair)
    stretches = by_day.select(
        *pair,
        "day",
        F.coalesce(F.lead("day").over(history), beyond).alias("until"),
        F.sum("step").over(history).alias("stock"),
        F.sum("rows").over(history).alias("known"),
    ).withColumn("days", F.datediff("until", "day"))
    stocked, out = F.col("stock") > 0, (F.col("stock") <= 0) & (F.col("known") > 0)
    quarters = F.sequence(F.trunc("day", "quarter"), F.trunc(F.date_sub("until", 1), "quarter"), F.expr("interval 3 months"))
    there = (
        stretches.withColumns({"stocked_days": sum_where(stocked, "days", whole), "out_days": sum_where(out, "days", whole)})
        .where(stocked & (F.col("out_days") > 0))
        .select(*pair, "stocked_days", "out_days", "day", "until", F.explode(quarters).alias("quarter"))
    )
    sold = t.pos_line.where(
        in_period("bus_date", after, through) & (F.col("is_ovrng") == "N") & (F.col("mkt_plc_id") == rules.replenishment.in_store_marketplace)
    )
    same_item = (sold.store_id == there.store_id) & sold.item_id.eqNullSafe(there.item_id)
    same_day = (F.trunc("bus_date", "quarter") == F.col("quarter")) & (F.col("bus_date") >= F.col("day")) & (F.col("bus_date") < F.col("until"))
    sums = (
        sold.join(there, same_item & same_day)
        .groupBy(there.store_id, there.item_id, "stocked_days", "out_days")
        .agg(F.sum("qty_sold").alias("stocked_units"), F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("stocked_revenue"))
    )
    share = F.col("out_days").cast("double")
    lost = sums.where("stocked_units > 0").withColumns(
        {
            "lost_units": share * F.col("stocked_units") / F.col("stocked_days"),
            "lost_revenue": share * F.col("stocked_revenue").cast("double") / F.col("stocked_days"),
        }
    )
    return conform(
        lost,
        "store_id bigint, item_id bigint, stocked_days bigint, out_days bigint, stocked_units bigint, "
        "stocked_revenue decimal(28,2), lost_units double, lost_revenue double",
    )
