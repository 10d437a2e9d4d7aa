"""Stock position jobs over the tables stored under ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..functions.measures import conform
from ..operators.stock import stock_position
from ..plans import reconciliation, stock_history, stockouts
from ..sources.sinks import write_table_state
from ..sources.tables import RetailTables


def stock_position_at_date(spark: SparkSession, data_dir: str, day: date = DEFAULT_AS_OF) -> DataFrame:
    """On hand, on order and stored value per location and item on ``day``."""
    df = stock_position(RetailTables.at(spark, data_dir).stock_interval, day)
    return conform(
        df,
        "store_id bigint, item_id bigint, on_hand bigint, on_order bigint, inv_value decimal(28,2), rows bigint",
    )


def store_stock_variance(
    spark: SparkSession, data_dir: str, start: date = date(2016, 5, 10), end: date = DEFAULT_AS_OF
) -> DataFrame:
    """Recorded store stock against what opening stock and all flows since then imply."""
    return reconciliation.store_stock_variance(RetailTables.at(spark, data_dir), start, end)


def stock_receipt_age(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Stock on hand by how long it has been lying at its location."""
    return reconciliation.stock_receipt_age(RetailTables.at(spark, data_dir), as_of)


def stockout_lost_sales(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Days of the trailing year without stock per store and item, and the sales they probably cost."""
    return stockouts.stockout_lost_sales(RetailTables.at(spark, data_dir), as_of)


def stock_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next state of the stock history, with one figure a day per location and item."""
    return stock_history.stock_history_repair(RetailTables.at(spark, data_dir))


def stock_history_repair_run(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Writes the repaired stock history to a new folder."""
    return write_table_state(stock_history_repair(spark, data_dir), out_dir)
