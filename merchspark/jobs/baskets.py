"""Market-basket and price-floor jobs over the tables stored under ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..plans import affinity, baskets, pricing
from ..sources.tables import RetailTables


def _t(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables.at(spark, data_dir)


def reservation_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions at each store that collected a reservation."""
    return baskets.reservation_pickups(_t(spark, data_dir))


def basket_labels(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Promoted-title label and reservation flag of each basket of yesterday."""
    return baskets.basket_labels(_t(spark, data_dir), as_of)


def basket_value(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's baskets with labels, revenue and margin."""
    return baskets.basket_value(_t(spark, data_dir), as_of)


def basket_value_summary(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's basket count and value per label and reservation flag."""
    return baskets.basket_value_summary(_t(spark, data_dir), as_of)


def vendor_map_prices(spark: SparkSession, data_dir: str, vendor_id: int = 10000) -> DataFrame:
    """All minimum advertised price rows of one buying vendor's items."""
    return pricing.vendor_map_prices(_t(spark, data_dir), vendor_id)


def item_barcode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's barcodes spread into twelve named columns."""
    return pricing.item_barcode_columns(_t(spark, data_dir))


def stock_by_location_class(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Current on hand per item in store and DC totals."""
    return pricing.stock_by_location_class(_t(spark, data_dir), as_of)


def map_pricing_report(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, vendor_id: int = 10000
) -> DataFrame:
    """Price floors of one vendor's items with item number, attributes and stock."""
    return pricing.map_pricing_report(_t(spark, data_dir), as_of, vendor_id)


def map_pricing_report_as_written(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, vendor_id: int = 10000
) -> DataFrame:
    """The older price-floor report, reproduced as it was computed."""
    return pricing.map_pricing_report_as_written(_t(spark, data_dir), as_of, vendor_id)


def map_pricing_export(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date = DEFAULT_AS_OF, vendor_id: int = 10000
) -> str:
    """Writes the price-floor report as a delimited file sorted by item."""
    report = pricing.map_pricing_report(_t(spark, data_dir), as_of, vendor_id)
    return pricing.export_map_pricing_report(report, out_dir)


def item_pair_affinity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, min_baskets: int = 5
) -> DataFrame:
    """Items bought together over the trailing year, with confidence and lift."""
    return affinity.item_pair_affinity(RetailTables.at(spark, data_dir), as_of, min_baskets)


def map_price_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold online below the minimum advertised price of the day."""
    return pricing.map_price_breaches(RetailTables.at(spark, data_dir))
