"""Data-quality reviews of the sales and stock facts.

Each review is one aggregation.  Where a fact meets a dimension, the fact
is first counted down to the dimension's key per day, so the join runs on
counts rather than on lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.dates import in_period, trailing_months
from ..functions.measures import conform
from ..sources.tables import RetailTables

OPEN_END = date(9999, 12, 31)


def identical_till_lines(t: RetailTables) -> DataFrame:
    """Till lines identical in every column that occur more than once (NULL equals NULL).

    Lines are first counted by a 64-bit hash, so only hashes are shuffled;
    whole lines are compared where a hash occurs more than once.
    """
    pos = t.pos_line
    lines = pos.withColumn("_hash", F.xxhash64(*pos.columns))
    repeated = lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).filter(F.col("_lines") > 1)
    df = (
        lines.join(repeated, "_hash", "left_semi")
        .groupBy(*pos.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return conform(
        df,
        "pos_trans_id bigint, store_id bigint, item_id bigint, bus_date date, load_ts timestamp_ntz, copies bigint",
    )


def stock_interval_conflicts(t: RetailTables) -> DataFrame:
    """Stock rows whose validity interval overlaps another row of the same location and item.

    Within each (location, item) history, sorted by start, a row overlaps an
    earlier row when the latest end among the earlier rows reaches its
    start, and a later row when the next start falls within it.  This finds
    every overlap with one sort per history, without pairing rows.
    """
    end = F.coalesce(F.col("inv_end_date"), F.lit(OPEN_END))
    hist = Window.partitionBy("store_id", "item_id").orderBy("inv_start_date", "_end")
    earlier = hist.rowsBetween(Window.unboundedPreceding, -1)
    rows = t.stock_interval.select("store_id", "item_id", "inv_start_date", "on_hand", end.alias("_end"))
    flagged = rows.withColumn(
        "_overlaps",
        F.coalesce(F.max("_end").over(earlier) >= F.col("inv_start_date"), F.lit(False))
        | F.coalesce(F.lead("inv_start_date").over(hist) <= F.col("_end"), F.lit(False)),
    )
    df = (
        flagged.groupBy("store_id", "item_id", "inv_start_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("on_hand").alias("distinct_on_hand"),
            F.max("_overlaps").alias("_any"),
        )
        .filter("_any")
    )
    return conform(df, "store_id bigint, item_id bigint, inv_start_date date, rows bigint, distinct_on_hand bigint")


def dangling_till_lines(t: RetailTables) -> DataFrame:
    """Per business date, lines whose item or store is not in the master tables.

    Lines are counted per (date, item) and per (date, store), each count
    table is anti-joined to its master, and the two are combined by date.
    A line with both keys unknown counts in both columns.
    """
    def unknown(key: str, master: DataFrame, name: str) -> DataFrame:
        return (
            t.pos_line.groupBy("bus_date", key)
            .agg(F.count(F.lit(1)).alias("n"))
            .join(master.select(key), key, "left_anti")
            .groupBy("bus_date")
            .agg(F.sum("n").alias(name))
        )

    df = unknown("item_id", t.merch_item, "unknown_item_lines").join(
        unknown("store_id", t.store_location, "unknown_store_lines"), "bus_date", "full"
    )
    df = df.select(
        "bus_date",
        F.coalesce("unknown_item_lines", F.lit(0)).alias("unknown_item_lines"),
        F.coalesce("unknown_store_lines", F.lit(0)).alias("unknown_store_lines"),
    )
    return conform(df, "bus_date date, unknown_item_lines bigint, unknown_store_lines bigint")


def late_line_restatement(t: RetailTables) -> DataFrame:
    """Per business date, lines loaded more than a day late and what they add to the day."""
    late = F.datediff(F.to_date("load_ts"), F.col("bus_date")) > 1
    df = (
        t.pos_line.groupBy("bus_date")
        .agg(
            F.count(F.when(late, F.lit(1))).alias("late_lines"),
            F.sum(F.when(late, F.col("qty_sold"))).alias("late_units"),
            F.sum(F.when(late, F.col("net_sales_amt"))).alias("late_net_sales"),
            F.count(F.lit(1)).alias("all_lines"),
        )
        .filter(F.col("late_lines") > 0)
    )
    return conform(
        df, "bus_date date, late_lines bigint, late_units bigint, late_net_sales decimal(28,2), all_lines bigint"
    )


def item_store_reach_approx(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, relative_error: float = 0.02, rules: Rules = RULES
) -> DataFrame:
    """Approximate distinct selling stores per item over the trailing year (HyperLogLog++).

    A sketch takes about 3 KB at a 2% relative error, whose estimates stay
    within 5% of the exact count for well over 95% of items.  Lines are first
    reduced to distinct pairs of item and store, so an item sold everywhere
    has no more rows than there are stores.  The window then goes through the
    pairs item by item, so a task holds one sketch and not one for each item.
    """
    after, through = trailing_months(as_of, 12)
    sold = t.pos_line.filter(in_period("bus_date", after, through) & (F.col("is_ovrng") == "N"))
    stores = F.approx_count_distinct("store_id", relative_error).over(Window.partitionBy("item_id"))
    df = (
        sold.select("item_id", "store_id")
        .distinct()
        .select("item_id", F.greatest(stores, F.lit(1)).alias("stores_approx"))
        .distinct()
    )
    return conform(df, "item_id bigint, stores_approx bigint")
