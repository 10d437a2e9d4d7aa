"""Laws the jobs must keep on the stored tables: idempotence, disjointness, sums that add up."""

from __future__ import annotations

import os
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from merchspark.config import DEFAULT_AS_OF
from merchspark.functions.measures import line_revenue
from merchspark.operators.sales import scoped_lines
from merchspark.plans import baskets, pricing, reorder, replenishment, selloff
from merchspark.plans.quality import item_store_reach_approx
from merchspark.sources.tables import RetailTables
from merchspark.functions.dates import in_period, trailing_months


@pytest.fixture(scope="module")
def t(spark, data_root) -> RetailTables:
    return RetailTables.at(spark, os.path.join(data_root, "sf0.01"))


def _with(t: RetailTables, **frames) -> RetailTables:
    names = ["merch_item", "merch_vendor", "store_location", "merch_hierarchy", "pos_line",
             "stock_interval", "stock_movement", "po_line", "no_reorder_period", "map_price",
             "ad_agreement", "upload_line"]
    return RetailTables.from_frames(t.spark, **{n: frames.get(n, t.table(n)) for n in names})


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("release", [False, True])
def test_no_reorder_upkeep_is_idempotent(t, release):
    first = reorder.no_reorder_upkeep(t, release=release)
    second = reorder.no_reorder_upkeep(_with(t, no_reorder_period=first), release=release)
    assert _bag(first) == _bag(second)
    if not release:
        inserts = reorder.no_reorder_inserts(t).count()
        assert inserts > 0 and first.count() == t.no_reorder_period.count() + inserts


def test_basket_revenue_adds_up_to_line_revenue(t):
    day = DEFAULT_AS_OF - timedelta(days=1)
    value = baskets.basket_value(t)
    rules = baskets.RULES
    lines = scoped_lines(t, day, day, rules.baskets.channel_group, rules.scope, rules.baskets.excluded_stores).join(
        t.merch_item.filter(~F.col("grp_dept_id").isin(*rules.scope.excluded_groups)).select("item_id"), "item_id"
    )
    assert value.agg(F.sum("revenue")).first()[0] == lines.agg(F.sum(line_revenue())).first()[0]
    assert value.agg(F.sum("lines")).first()[0] == lines.count()


def test_store_plus_dc_stock_is_total_stock(t):
    split = pricing.stock_by_location_class(t).agg(
        F.sum(F.coalesce("st_oh", F.lit(0)) + F.coalesce("dc_oh", F.lit(0)))
    ).first()[0]
    total = t.stock_interval.filter(
        (F.col("inv_start_date") <= F.lit(DEFAULT_AS_OF)) & (F.col("inv_end_date") >= F.lit(DEFAULT_AS_OF))
    ).agg(F.sum("on_hand")).first()[0]
    assert split == total


def test_approximate_reach_is_within_five_percent_for_most_items(t):
    after, through = trailing_months(DEFAULT_AS_OF, 12)
    exact = (
        t.pos_line.filter(in_period("bus_date", after, through) & (F.col("is_ovrng") == "N"))
        .groupBy("item_id")
        .agg(F.count_distinct("store_id").alias("exact"))
    )
    both = item_store_reach_approx(t).join(exact, "item_id", "full").collect()
    assert both and all(r["stores_approx"] is not None and r["exact"] is not None for r in both)
    good = sum(abs(r["stores_approx"] - r["exact"]) <= 0.05 * r["exact"] for r in both)
    assert good >= 0.95 * len(both)
    assert min(r["stores_approx"] for r in both) >= 1


def test_sums_keep_two_decimals(t):
    row = baskets.basket_value_summary(t).first()
    assert isinstance(row["revenue"], Decimal) and row["revenue"].as_tuple().exponent == -2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorecard_movement_pass_equals_its_sections(spark, data_root, folder):
    from merchspark.config import RULES
    from merchspark.plans import vendors

    tt = RetailTables.at(spark, os.path.join(data_root, folder))
    measures = ["receipt_value", "return_units", "return_cost", "writeoff_value"]

    def per_vendor(df):
        return _bag(df.groupBy("vendor_id").agg(*[F.sum(m).alias(m) for m in measures]))

    sections = (
        vendors.vendor_receipts(tt).select("vendor_id", "receipt_value")
        .unionByName(vendors.vendor_returns(tt).select("vendor_id", "return_units", "return_cost"), allowMissingColumns=True)
        .unionByName(
            vendors.vendor_writeoffs(tt).select(F.col("buy_vendor_id").alias("vendor_id"), "writeoff_value"),
            allowMissingColumns=True,
        )
    )
    one_pass = vendors._movement_measures(tt, DEFAULT_AS_OF, RULES)
    expected = per_vendor(sections)
    assert per_vendor(one_pass) == expected and (expected or folder == "odd")
