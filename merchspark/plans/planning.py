"""Looking ahead: who gets the stock of the distribution centre, and what will sell.

Sales are summed to store and item, or to item, in one pass over the till lines.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, STORE, Rules
from ..functions.dates import in_period
from ..functions.measures import conform, ratio_or_zero, sum_where
from ..operators.sales import merchandise_items
from ..operators.stock import locations_of_type, stock_rows_at
from ..sources.tables import RetailTables
from .purchase_orders import units_on_order


def dc_stock_allocation(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Deals the main distribution centre's stock to stores that hold less than four weeks of sales.

    Of each item the barest store is served first: the one whose stock is the
    smallest share of what it sold.  Stores get what they need until nothing is
    left, so an item's units add up to the smaller of its supply and total need.
    """
    r = rules.replenishment
    open_stores = locations_of_type(
        t.store_location.where(F.col("close_date").isNull() | (F.col("close_date") > F.lit(as_of))), STORE
    )
    sold = (
        t.pos_line.where(
            F.col("bus_date").between(F.lit(as_of - timedelta(days=r.days)), F.lit(as_of))
            & (F.col("is_ovrng") == "N")
            & (F.col("mkt_plc_id") == r.in_store_marketplace)
        )
        .groupBy("store_id", "item_id")
        .agg(F.sum("qty_sold").alias("wk4_pos"))
        .where("wk4_pos > 0")
        .join(open_stores, "store_id", "left_semi")
        .join(merchandise_items(t.merch_item, rules.scope).select("item_id"), "item_id", "left_semi")
    )
    stock = stock_rows_at(t.stock_interval, as_of).groupBy("store_id", "item_id").agg(F.sum("on_hand").alias("on_hand"))
    stock = stock.where("on_hand > 0")
    supply = stock.where(F.col("store_id") == rules.selloff.main_dc).select("item_id", F.col("on_hand").alias("supply"))
    short = (
        sold.join(stock, ["store_id", "item_id"], "left")
        .withColumn("store_stock", F.coalesce("on_hand", F.lit(0)))
        .withColumn("need", F.col("wk4_pos") - F.col("store_stock"))
        .where("need > 0")
        .join(supply, "item_id", "left")
    )
    # One row a store: the window of an item is never larger than the number of stores.
    turn = Window.partitionBy("item_id").orderBy(ratio_or_zero("store_stock", "wk4_pos"), F.desc("need"), "store_id")
    served = F.coalesce(F.sum("need").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.greatest(F.coalesce("supply", F.lit(0)) - F.col("served"), F.lit(0))
    dealt = short.withColumn("served", served).withColumn("allocated", F.least("need", left))
    return conform(
        dealt.withColumn("shortage", F.col("need") - F.col("allocated")),
        "store_id bigint, item_id bigint, wk4_pos bigint, store_stock bigint, need bigint, allocated bigint, shortage bigint",
    )


def item_demand_forecast(t: RetailTables, as_of: date = date(2016, 5, 10), rules: Rules = RULES) -> DataFrame:
    """Expected store units of each item in the four weeks after ``as_of``.

    An item keeps the share of all units that it had over half a year, and all
    items together sell as they did in the last four weeks.  A long share is
    steady, and a short level follows the season.  Items that nobody bought for
    half a year are expected to sell nothing.
    """
    r = rules.replenishment
    lines = t.pos_line.where(
        in_period("bus_date", as_of - timedelta(days=364), as_of)
        & (F.col("is_ovrng") == "N")
        & (F.col("mkt_plc_id") == r.in_store_marketplace)
    )

    def since(days: int):
        return F.col("bus_date") > F.lit(as_of - timedelta(days=days))

    items = lines.groupBy("item_id").agg(
        sum_where(since(182), "qty_sold").alias("half_year"), sum_where(since(r.days), "qty_sold").alias("recent")
    )
    level = items.agg(F.sum("half_year").alias("all_half_year"), (F.sum("recent") / r.weeks).alias("all_week"))
    share = ratio_or_zero("half_year", "all_half_year")
    weeks = F.array(*[F.lit(as_of + timedelta(days=1 + 7 * week)) for week in range(r.weeks)])
    expected = items.crossJoin(F.broadcast(level)).select(  # one row
        "item_id", F.explode(weeks).alias("week_start"), F.greatest(share * F.col("all_week"), F.lit(0.0)).alias("forecast_units")
    )
    return conform(expected, "item_id bigint, week_start date, forecast_units double")


def purchase_order_proposals(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Units to order of each item, so that stock and open orders cover what sold in the last four weeks.

    Only available merchandise on plain status is ordered, and nothing that a
    no-reorder period holds back.  Stock below zero counts as none.
    """
    r = rules.replenishment
    held_back = t.no_reorder_period.where(
        (F.col("sdate") <= F.lit(as_of)) & (F.col("edate").isNull() | (F.col("edate") >= F.lit(as_of)))
    )
    items = (
        merchandise_items(t.merch_item, rules.scope)
        .where((F.col("status") == r.order_status) & F.col("availability").startswith(r.orderable))
        .join(held_back, "item_id", "left_anti")
        .select("item_id", F.col("buy_vendor_id").alias("vendor_id"), "cost")
    )
    sold = (
        t.pos_line.where(
            F.col("bus_date").between(F.lit(as_of - timedelta(days=r.days)), F.lit(as_of)) & (F.col("is_ovrng") == "N")
        )
        .groupBy("item_id")
        .agg(F.sum("qty_sold").alias("wk4_pos"))
        .where("wk4_pos > 0")
    )
    stock = stock_rows_at(t.stock_interval, as_of).groupBy("item_id").agg(F.greatest(F.sum("on_hand"), F.lit(0)).alias("stock"))
    proposed = (
        items.join(sold, "item_id")
        .join(stock, "item_id", "left")
        .join(units_on_order(t, rules), "item_id", "left")
        .fillna(0, ["stock", "on_order"])
        .withColumn("order_qty", F.col("wk4_pos") - F.col("stock") - F.col("on_order"))
        .where("order_qty > 0")
        .withColumn("order_value", F.col("order_qty") * F.col("cost"))
    )
    return conform(
        proposed,
        "item_id bigint, vendor_id bigint, wk4_pos bigint, stock bigint, on_order bigint, order_qty bigint, order_value decimal(38,2)",
    )
