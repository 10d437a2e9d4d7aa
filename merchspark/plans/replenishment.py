"""Weeks of supply: which store and music-item pairs need replenishing.

Current positive stock per store and item is set against the last four
weeks of in-store unit sales.  Only pairs that both stock and sell the item
are listed; ``wos = st_inv / (wk4_pos / 4)`` weeks of cover, and
``title_wos`` is the same ratio over all listed stores of the item.

Stock is already near (store, item) grain, so the facts are cut down to music
items first and then summed to that grain, where they meet.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.measures import conform, ratio_if_positive
from ..operators.stock import stock_rows_at
from ..sources.tables import RetailTables

WOS_SCHEMA = (
    "store_id bigint, item_id bigint, upc string, ean string, prod_code int, artist_lname string, "
    "title string, wk4_pos bigint, avg_wk_pos double, st_inv bigint, wos double, title_wos double"
)


def _music_items(t: RetailTables, rules: Rules) -> DataFrame:
    return t.merch_item.filter(
        (F.col("grp_dept_id") == rules.replenishment.group)
        & ~F.col("grp_dept_id").isin(*rules.scope.excluded_groups)
    ).select("item_id")


def store_item_stock(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Positive current stock per store and music item: ``(store_id, item_id, st_inv)``."""
    return (
        stock_rows_at(t.stock_interval, as_of)
        .join(_music_items(t, rules), "item_id", "left_semi")
        .groupBy("store_id", "item_id")
        .agg(F.sum("on_hand").cast("bigint").alias("st_inv"))
        .filter(F.col("st_inv") > 0)
    )


def store_item_sales_velocity(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing four-week in-store units per store and music item, and their weekly mean."""
    r = rules.replenishment
    start = as_of - timedelta(days=r.days)
    sales = (
        t.pos_line.filter(
            F.col("bus_date").between(F.lit(start), F.lit(as_of))
            & (F.col("is_ovrng") == "N")
            & (F.col("mkt_plc_id") == r.in_store_marketplace)
        )
        .join(_music_items(t, rules), "item_id", "left_semi")
        .groupBy("store_id", "item_id")
        .agg(F.sum("qty_sold").cast("bigint").alias("wk4_pos"))
        .withColumn("avg_wk_pos", F.col("wk4_pos").cast("double") / r.weeks)
    )
    return conform(sales, "store_id bigint, item_id bigint, wk4_pos bigint, avg_wk_pos double")


def _pairs(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Pairs with both stock and sales."""
    return store_item_stock(t, as_of, rules).join(
        store_item_sales_velocity(t, as_of, rules), ["store_id", "item_id"]
    )


def store_item_weeks_of_supply(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Weeks of cover per store and music item, with the item's cover over all its stores."""
    by_item = Window.partitionBy("item_id")
    df = (
        _pairs(t, as_of, rules)
        .withColumn("wos", ratio_if_positive("st_inv", "avg_wk_pos"))
        .withColumn(
            "title_wos",
            ratio_if_positive(
                F.sum("st_inv").over(by_item),
                F.sum("wk4_pos").over(by_item).cast("double") / rules.replenishment.weeks,
            ),
        )
        .join(
            t.merch_item.select("item_id", "upc", "ean", "prod_code", "artist_lname", "title"),
            "item_id",
        )
    )
    return conform(df, WOS_SCHEMA)


def replenishment_candidates(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Pairs under the cover threshold; the item figure is taken over all pairs first."""
    wos = store_item_weeks_of_supply(t, as_of, rules)
    return wos.filter(F.col("wos") < rules.replenishment.below).select(
        "store_id", "item_id", "wk4_pos", "st_inv", "wos", "title_wos"
    )


def title_weeks_of_supply(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Cover per music item over all stores that both stock and sell it."""
    weeks = rules.replenishment.weeks
    df = (
        _pairs(t, as_of, rules)
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.sum("st_inv").alias("st_inv"),
            F.sum("wk4_pos").alias("wk4_pos"),
        )
        .withColumn("title_wos", ratio_if_positive("st_inv", F.col("wk4_pos").cast("double") / weeks))
    )
    return conform(df, "item_id bigint, stores bigint, st_inv bigint, wk4_pos bigint, title_wos double")


def store_item_weeks_of_supply_as_written(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES
) -> DataFrame:
    """The older report: sales over stock, every pair twice, item figure a sum of pair ratios.

    Kept so its numbers can be reproduced next to the corrected report.
    """
    pairs = _pairs(t, as_of, rules)
    # The item figure adds floating-point ratios; adding them in store order
    # keeps the sum the same however the pairs are partitioned.
    stores_in_order = (
        Window.partitionBy("item_id")
        .orderBy("store_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    df = (
        pairs.withColumn("avg_wk_pos", F.col("wk4_pos").cast("double") / 2)
        .withColumn("wos", F.col("wk4_pos").cast("double") / F.col("st_inv").cast("double"))
        .withColumn("title_wos", 2 * F.sum("wos").over(stores_in_order))
        .filter(F.col("wos") < rules.replenishment.below)
        .withColumn("_copy", F.explode(F.array(F.lit(1), F.lit(2))))
    )
    return conform(
        df,
        "store_id bigint, item_id bigint, wk4_pos bigint, avg_wk_pos double, st_inv bigint, "
        "wos double, title_wos double",
    )
