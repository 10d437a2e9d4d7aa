"""Which till lines count, and sales summed per item.

Till lines are by far the largest table.  The plans here filter them with
literal dates and codes, so the filters reach the parquet scan, and they
aggregate lines to item grain *before* joining the item master: the join
then runs at item grain, and the skew of best-selling items is absorbed by
the map-side partial aggregate rather than by one join task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SalesScope
from ..functions.measures import line_margin, line_revenue
from ..sources.tables import RetailTables


def comparable_stores(store_location: DataFrame, scope: SalesScope) -> DataFrame:
    """``store_id`` of comparable stores of the reporting store group."""
    return store_location.filter(
        (F.col("store_grp_all_id") == scope.store_group)
        & (F.col("comp_flg") == scope.comp_flag)
        & (F.col("comp_type") == scope.comp_type)
    ).select("store_id")


def merchandise_items(item: DataFrame, scope: SalesScope) -> DataFrame:
    """Items of merchandise groups (not unassigned or supplies)."""
    return item.filter(~F.col("grp_dept_id").isin(*scope.excluded_groups))


def scoped_lines(
    t: RetailTables,
    start: date,
    end: date,
    channel: int,
    scope: SalesScope,
    excluded_stores: tuple[int, ...] = (),
) -> DataFrame:
    """Till lines of ``[start, end]`` at comparable stores in one channel group.

    Item rules are not applied here; callers apply them at the grain they
    aggregate to.
    """
    lo, hi = scope.excluded_store_range
    cond = (
        (F.col("is_ovrng") == "N")
        & F.col("bus_date").between(F.lit(start), F.lit(end))
        & F.col("is_goshp_id").isin(*scope.channel(channel))
        & ~F.col("store_id").between(lo, hi)
    )
    if excluded_stores:
        cond = cond & ~F.col("store_id").isin(*excluded_stores)
    return t.pos_line.filter(cond).join(
        comparable_stores(t.store_location, scope), "store_id", "left_semi"
    )


def qualified_sales(
    t: RetailTables, start: date, end: date, channel: int, scope: SalesScope
) -> DataFrame:
    """Scoped till lines of merchandise items, with the item's department and group."""
    items = merchandise_items(t.merch_item, scope).select("item_id", "prod_dept_id", "grp_dept_id")
    return scoped_lines(t, start, end, channel, scope).join(items, "item_id")


def item_sales_aggregates(lines: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Revenue, margin, units by channel and selling stores per ``keys``."""
    mkt = F.col("mkt_plc_id")
    return lines.groupBy(*keys).agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum(line_margin()).alias("margin_dlr"),
        F.sum("qty_sold").cast("bigint").alias("qty_sold"),
        F.coalesce(F.sum(F.when(mkt == 3, F.col("qty_sold"))), F.lit(0)).cast("bigint").alias("store_units"),
        F.coalesce(F.sum(F.when(mkt.isNotNull() & (mkt != 3), F.col("qty_sold"))), F.lit(0))
        .cast("bigint")
        .alias("online_units"),
        F.count_distinct("store_id").alias("selling_stores"),
    )
