"""Items that are bought together, mined from baskets.

An item in too few baskets can't be in a frequent pair, so such items go before
any pairs are made.  Baskets of many items are cut into parts, each of which
meets the whole basket in a task of its own.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.dates import trailing_months
from ..functions.measures import conform
from ..operators.sales import merchandise_items, scoped_lines
from ..sources.staging import stage_result
from ..sources.tables import RetailTables

BASKET = ["pos_trans_id", "store_id"]
PART_ITEMS = 100  # about as many items of a basket are paired with all its items in one go


def item_pair_affinity(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, min_baskets: int = 5, rules: Rules = RULES
) -> DataFrame:
    """Pairs of items that share at least ``min_baskets`` baskets of the trailing year, with confidence and lift.

    A basket is a transaction at a store; an item counts once in it.
    """
    after, through = trailing_months(as_of)
    lines = scoped_lines(
        t, after + timedelta(days=1), through, rules.baskets.channel_group, rules.scope, rules.baskets.excluded_stores
    ).where("qty_sold > 0")
    bought = lines.select(*BASKET, "item_id").distinct()
    bought = stage_result(
        bought.join(merchandise_items(t.merch_item, rules.scope).select("item_id"), "item_id", "left_semi"), "basket_items"
    )
    count = bought.select(*BASKET).distinct().agg(F.count(F.lit(1)).alias("all_baskets"))
    reach = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_baskets)

    frequent = bought.join(reach.select("item_id"), "item_id", "left_semi")
    sized = frequent.withColumn("parts", F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*BASKET)) / PART_ITEMS))
    one = sized.select(*BASKET, F.pmod(F.xxhash64("item_id"), "parts").alias("part"), F.col("item_id").alias("item_a"))
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    other = sized.where("parts > 0").select(*BASKET, every_part.alias("part"), F.col("item_id").alias("item_b"))
    pairs = (
        one.join(other, [*BASKET, "part"])
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("pair_baskets"))
        .where(F.col("pair_baskets") >= min_baskets)
    )
    shared = F.col("pair_baskets").cast("double")
    found = (
        pairs.join(reach.select(F.col("item_id").alias("item_a"), F.col("baskets").alias("baskets_a")), "item_a")
        .join(reach.select(F.col("item_id").alias("item_b"), F.col("baskets").alias("baskets_b")), "item_b")
        .crossJoin(F.broadcast(count))  # one row
        .withColumns(
            {
                "confidence_ab": shared / F.col("baskets_a"),
                "confidence_ba": shared / F.col("baskets_b"),
                "lift": shared * F.col("all_baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b")),
            }
        )
    )
    return conform(
        found,
        "item_a bigint, item_b bigint, pair_baskets bigint, baskets_a bigint, baskets_b bigint, "
        "confidence_ab double, confidence_ba double, lift double",
    )
