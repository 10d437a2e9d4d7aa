"""Vendor scorecard and advertising jobs over the tables stored under ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..plans import advertising, protection, vendors
from ..sources.sinks import export_delimited
from ..sources.tables import RetailTables


def _t(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables.at(spark, data_dir)


def vendor_store_stock_buckets(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Store stock value of video-game items per buying vendor and cost, in availability buckets."""
    return vendors.vendor_store_stock_buckets(_t(spark, data_dir), as_of)


def vendor_dc_stock_buckets(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """DC stock value of video-game items per buying vendor and cost, in availability buckets."""
    return vendors.vendor_dc_stock_buckets(_t(spark, data_dir), as_of)


def vendor_sales(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year revenue and cost of goods sold per buying vendor."""
    return vendors.vendor_sales(_t(spark, data_dir), as_of)


def vendor_receipts(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year receipt value per document vendor."""
    return vendors.vendor_receipts(_t(spark, data_dir), as_of)


def vendor_returns(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year returns to active outside vendors."""
    return vendors.vendor_returns(_t(spark, data_dir), as_of)


def vendor_writeoffs(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year markdown value per buying vendor."""
    return vendors.vendor_writeoffs(_t(spark, data_dir), as_of)


def mfr_store_stock(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Store stock at cost per listed vendor and manufacturer."""
    return vendors.mfr_store_stock(_t(spark, data_dir), as_of)


def mfr_dc_stock(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """DC stock at stored value per listed vendor and manufacturer."""
    return vendors.mfr_dc_stock(_t(spark, data_dir), as_of)


def mfr_sales(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year sales per listed vendor and manufacturer."""
    return vendors.mfr_sales(_t(spark, data_dir), as_of)


def mfr_receipts(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year receipts per listed vendor and manufacturer."""
    return vendors.mfr_receipts(_t(spark, data_dir), as_of)


def advertising_fund_lines(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Advertising money of each claim-fund combination in six measures."""
    return advertising.advertising_fund_lines(_t(spark, data_dir), as_of)


def vendor_advertising_totals(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year advertising money per vendor, each claim and fund once."""
    return advertising.vendor_advertising_totals(_t(spark, data_dir), as_of)


def vendor_advertising_totals_as_written(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """The older advertising total over claim-fund combinations."""
    return advertising.vendor_advertising_totals_as_written(_t(spark, data_dir), as_of)


def vendor_scorecard(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per vendor with all scorecard sections."""
    return vendors.vendor_scorecard(_t(spark, data_dir), as_of)


def advert_sales_lift(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales during each finished advert against those of as many days just before."""
    return advertising.advert_sales_lift(_t(spark, data_dir), as_of)


def price_protection_claims(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Money each vendor owes for cost cuts on stock held, over the trailing year."""
    return protection.price_protection_claims(_t(spark, data_dir), as_of)


def vendor_scorecard_report(spark: SparkSession, data_dir: str, out_dir: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Writes the scorecard as a delimited file sorted by vendor."""
    return export_delimited(vendors.vendor_scorecard(_t(spark, data_dir), as_of), out_dir, ["vendor_id"])
