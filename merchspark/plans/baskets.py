"""Market baskets of yesterday: promoted-title labels, reservations and value.

A basket is a transaction at a store.  Each in-scope line gets the first
promoted-title label whose title pattern matches an item released
yesterday; the basket takes the first label in rule order among its lines,
and is a reservation basket when any line collected a reservation.  Labels,
flag, revenue and margin all come out of one aggregation over one scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.measures import conform, line_margin, line_revenue
from ..operators.sales import merchandise_items, scoped_lines
from ..sources.tables import RetailTables

VALUE_SCHEMA = (
    "pos_trans_id bigint, store_id bigint, title_type string, reservation_flag string, "
    "lines bigint, revenue decimal(28,2), margin_dlr decimal(28,2)"
)


def reservation_pickups(t: RetailTables) -> DataFrame:
    """Distinct (transaction, store) pairs that collected a reservation."""
    return (
        t.pos_line.filter(F.col("resv_pickup_no").isNotNull())
        .select("pos_trans_id", "store_id")
        .distinct()
    )


def _labelled_items(t: RetailTables, day: date, rules: Rules) -> DataFrame:
    """Merchandise items with the rank of their promoted-title label (rules + 1 for none)."""
    b = rules.baskets
    eligible = (F.col("street_date") == F.lit(day)) & ~F.col("prod_dept_id").isin(*b.excluded_departments)
    rank = F.lit(len(b.title_rules) + 1)
    for i, (_, pattern) in reversed(list(enumerate(b.title_rules, start=1))):
        rank = F.when(eligible & F.col("title").like(pattern), F.lit(i)).otherwise(rank)
    return merchandise_items(t.merch_item, rules.scope).select("item_id", rank.alias("label_rank"))


def _label_name(rank_col: str, rules: Rules):
    b = rules.baskets
    name = F.lit(b.other_label)
    for i, (label, _) in reversed(list(enumerate(b.title_rules, start=1))):
        name = F.when(F.col(rank_col) == i, F.lit(label)).otherwise(name)
    return name


def basket_value(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Yesterday's baskets with label, reservation flag, line count, revenue and margin."""
    day = as_of - timedelta(days=1)
    b = rules.baskets
    lines = scoped_lines(t, day, day, b.channel_group, rules.scope, b.excluded_stores).join(
        _labelled_items(t, day, rules), "item_id"
    )
    df = (
        lines.groupBy("pos_trans_id", "store_id")
        .agg(
            F.min("label_rank").alias("label_rank"),
            F.max(F.col("resv_pickup_no").isNotNull()).alias("reserved"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_revenue()).alias("revenue"),
            F.sum(line_margin()).alias("margin_dlr"),
        )
        .withColumn("title_type", _label_name("label_rank", rules))
        .withColumn(
            "reservation_flag",
            F.when(F.col("reserved"), F.lit("Reservation")).otherwise(F.lit("Non Reservation")),
        )
    )
    return conform(df, VALUE_SCHEMA)


def basket_labels(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """One promoted-title label and one reservation flag per basket of yesterday."""
    return basket_value(t, as_of, rules).select("pos_trans_id", "store_id", "title_type", "reservation_flag")


def basket_value_summary(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Basket count, lines, revenue, margin and mean basket revenue per label and flag."""
    df = (
        basket_value(t, as_of, rules)
        .groupBy("title_type", "reservation_flag")
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("margin_dlr").alias("margin_dlr"),
        )
        .withColumn("avg_basket_revenue", F.col("revenue").cast("double") / F.col("baskets"))
    )
    return conform(
        df,
        "title_type string, reservation_flag string, baskets bigint, lines bigint, "
        "revenue decimal(28,2), margin_dlr decimal(28,2), avg_basket_revenue double",
    )
