"""Weekly sell-off jobs over the tables stored under ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..plans import clusters, growth, selloff
from ..plans.catalog import describe_items
from ..sources.staging import stage_result, stages_removed
from ..sources.tables import RetailTables


def sales_scope_lines(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2016, 5, 29),
    end: date = date(2016, 6, 4),
    channel: int = 40,
) -> DataFrame:
    """Till lines of a date range that count for merchandising reports."""
    return selloff.sales_scope_lines(RetailTables.at(spark, data_dir), start, end, channel)


def item_sales_summary(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Last full week's sales per item of the reported departments."""
    return selloff.item_sales_summary(RetailTables.at(spark, data_dir), as_of)


def weekly_item_sales_history(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, weeks: int = 52
) -> DataFrame:
    """The weekly item sales summary for each of the ``weeks`` weeks before ``as_of``."""
    return selloff.weekly_item_sales_history(RetailTables.at(spark, data_dir), as_of, weeks)


def opening_store_inventory(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Store stock on the reported week's first day, for items sold that week."""
    return selloff.opening_store_inventory(RetailTables.at(spark, data_dir), as_of)


def store_inventory_position(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Current store stock of items sold in the reported week."""
    return selloff.store_inventory_position(RetailTables.at(spark, data_dir), as_of)


def dc_inventory_position(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Main-DC stock of items sold in the reported week."""
    return selloff.dc_inventory_position(RetailTables.at(spark, data_dir), as_of)


def weekly_store_receipts(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Store receipts during the reported week, for items sold that week."""
    return selloff.weekly_store_receipts(RetailTables.at(spark, data_dir), as_of)


def weekly_selloff_metrics(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sell-off measures of every item sold in the reported week."""
    return selloff.weekly_selloff_metrics(RetailTables.at(spark, data_dir), as_of)


def weekly_selloff_outliers(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Slow and fast sellers of the reported week, ranked within their department."""
    return selloff.weekly_selloff_outliers(RetailTables.at(spark, data_dir), as_of)


def weekly_selloff_top_ten(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Ten best-revenue fast sellers of each department."""
    return selloff.weekly_selloff_top_ten(RetailTables.at(spark, data_dir), as_of)


@stages_removed()
def weekly_selloff_reports(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date = DEFAULT_AS_OF
) -> tuple[str, str]:
    """Writes the top-ten and outlier reports as delimited files under ``out_dir``."""
    t = RetailTables.at(spark, data_dir)
    outliers = stage_result(selloff.weekly_selloff_outliers(t, as_of), "weekly_selloff_outliers")
    top_ten = selloff.top_ten_of(outliers)
    return selloff.export_selloff_reports(describe_items(outliers, t), describe_items(top_ten, t), out_dir)


def store_department_sell_through(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Last full week's in-store sell-through per store and department."""
    return selloff.store_department_sell_through(RetailTables.at(spark, data_dir), as_of)


def comparable_sales_growth(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Four weeks of comparable stores' sales against the year before, from store and department up to the chain."""
    return growth.comparable_sales_growth(RetailTables.at(spark, data_dir), as_of)


def store_clusters(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, k: int = 6) -> DataFrame:
    """Comparable stores in ``k`` groups by what they sell."""
    return clusters.store_clusters(RetailTables.at(spark, data_dir), as_of, k)
