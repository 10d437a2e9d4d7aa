"""Weeks-of-supply and replenishment jobs over the tables stored under ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..plans import planning
from ..plans import replenishment as plan
from ..sources.sinks import export_delimited
from ..sources.tables import RetailTables


def store_item_sales_velocity(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Four-week in-store units per store and music item."""
    return plan.store_item_sales_velocity(RetailTables.at(spark, data_dir), as_of)


def store_item_weeks_of_supply(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Weeks of stock cover per store and music item."""
    return plan.store_item_weeks_of_supply(RetailTables.at(spark, data_dir), as_of)


def replenishment_candidates(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Store and music-item pairs with less than four weeks of cover."""
    return plan.replenishment_candidates(RetailTables.at(spark, data_dir), as_of)


def title_weeks_of_supply(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cover per music item over the stores that stock and sell it."""
    return plan.title_weeks_of_supply(RetailTables.at(spark, data_dir), as_of)


def store_item_weeks_of_supply_as_written(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """The older weeks-of-supply list, reproduced as it was computed."""
    return plan.store_item_weeks_of_supply_as_written(RetailTables.at(spark, data_dir), as_of)


def replenishment_report(spark: SparkSession, data_dir: str, out_dir: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Writes the replenishment list as a delimited file sorted by store and item."""
    df = plan.replenishment_candidates(RetailTables.at(spark, data_dir), as_of)
    return export_delimited(df, out_dir, ["store_id", "item_id"])


def dc_stock_allocation(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The main distribution centre's stock dealt to stores that run short."""
    return planning.dc_stock_allocation(RetailTables.at(spark, data_dir), as_of)


def item_demand_forecast(spark: SparkSession, data_dir: str, as_of: date = date(2016, 5, 10)) -> DataFrame:
    """Expected store units of each item in each of the next four weeks."""
    return planning.item_demand_forecast(RetailTables.at(spark, data_dir), as_of)


def purchase_order_proposals(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """What to order this week, so that every item is covered for four weeks."""
    return planning.purchase_order_proposals(RetailTables.at(spark, data_dir), as_of)


def purchase_order_proposals_export(spark: SparkSession, data_dir: str, out_dir: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Writes the proposals as delimited files, each vendor's in a folder ``vendor_id=<id>`` of its own."""
    proposals = planning.purchase_order_proposals(RetailTables.at(spark, data_dir), as_of)
    return export_delimited(proposals, out_dir, ["vendor_id", "item_id"], partition_by=["vendor_id"])
