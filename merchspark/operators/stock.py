"""Stock held as validity intervals.

Stock history is one row per location, item and interval.  A date's stock
is the rows whose interval holds it; intervals are never expanded to days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import valid_at


def stock_rows_at(stock: DataFrame, day: date) -> DataFrame:
    """Rows whose interval holds ``day`` (a null end never holds); repeats kept."""
    return stock.filter(valid_at(day))


def stock_position(stock: DataFrame, day: date) -> DataFrame:
    """On hand, on order, stored value and row count per location and item at ``day``."""
    return (
        stock_rows_at(stock, day)
        .groupBy("store_id", "item_id")
        .agg(
            F.sum("on_hand").alias("on_hand"),
            F.sum("on_order").alias("on_order"),
            F.sum("inv_value").alias("inv_value"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def locations_of_type(store_location: DataFrame, loc_type: str) -> DataFrame:
    """``store_id`` of locations of one kind ('STORE' or 'DC')."""
    return store_location.filter(F.col("loc_type") == loc_type).select("store_id")
