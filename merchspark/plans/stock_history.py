"""Stock history with one figure a day for every location and item.

Loads that ran twice, and rows that were corrected without ending the old one,
leave days with several stock rows.  The repair keeps the newest row of each
day.  It never expands history to days: a location and item's rows only change
places where one of them starts or has ended, so each row is cut there, and the
pieces that begin on the same day compete in an aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import conform
from ..sources.tables import RetailTables

_PAIR = ["store_id", "item_id"]
_VALUES = ["on_hand", "on_order", "inv_value", "tg_prc"]
_OPEN_END = date(9999, 12, 31)


def stock_history_repair(t: RetailTables) -> DataFrame:
    """Next state of the stock history, without overlaps and repeats.

    On each day the row with the latest start counts; of rows that start
    together, the one with the highest stock, orders, value and price.  Days in
    a row with the same values become one row.  A null end means that the row
    still holds, and rows that end before they start are dropped.  A location
    and item's cuts are held as one list of days, at most two a calendar day.
    """
    rows = (
        t.stock_interval.withColumn("beyond", F.date_add(F.coalesce("inv_end_date", F.lit(_OPEN_END)), 1))
        .where("beyond > inv_start_date")
        .groupBy(*_PAIR, "inv_start_date", "beyond")
        .agg(F.max(F.struct(*_VALUES)).alias("held"))
    )
    cuts = (
        rows.select(*_PAIR, F.explode(F.array("inv_start_date", "beyond")).alias("day"))
        .groupBy(*_PAIR)
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
    )
    first, last = F.array_position("days", F.col("inv_start_date")), F.array_position("days", F.col("beyond"))
    pieces = rows.join(cuts, _PAIR).select(
        *_PAIR,
        F.struct("inv_start_date", "held").alias("row"),
        F.inline(F.arrays_zip(F.slice("days", first, last - first).alias("day"), F.slice("days", first + 1, last - first).alias("until"))),
    )
    newest = pieces.groupBy(*_PAIR, "day", "until").agg(F.max("row").alias("row")).select(*_PAIR, "day", "until", "row.held")
    history = Window.partitionBy(*_PAIR).orderBy("day")
    goes_on = (F.lag("until").over(history) == F.col("day")) & F.lag("held").over(history).eqNullSafe(F.col("held"))
    runs = newest.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("begins").over(history))
    repaired = runs.groupBy(*_PAIR, "run").agg(
        F.min("day").alias("inv_start_date"), F.date_sub(F.max("until"), 1).alias("inv_end_date"), F.first("held").alias("held")
    )
    return conform(
        repaired.select("*", "held.*"),
        "store_id bigint, item_id bigint, inv_start_date date, inv_end_date date, on_hand int, on_order int, "
        "tg_prc decimal(18,2), inv_value decimal(18,2)",
    )
