"""Vendor scorecard: stock, sales, receipts, returns, advertising money and write-offs.

Each section is a vendor-grain summary over the trailing year (or a stock
snapshot at the run date).  Facts are summed per item (or per document
vendor and item) before meeting the item master, and the scorecard joins
the vendor-grain sections by one union and one group-by rather than a
chain of outer joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DC, DEFAULT_AS_OF, RULES, STORE, Rules
from ..functions.dates import in_period, trailing_months
from ..functions.measures import conform, schema_fields, sum_where
from ..operators.stock import stock_rows_at
from ..sources.tables import RetailTables
from .advertising import vendor_advertising_totals

BUCKETS_SCHEMA = (
    "buy_vendor_id bigint, name string, cost decimal(18,2), del_nonrtn_inv decimal(38,2), "
    "nonrtn_notavl_inv decimal(38,2), curr_avl_inv decimal(38,2)"
)


def _period(as_of: date, rules: Rules) -> tuple[date, date]:
    return trailing_months(as_of, rules.scorecard.months)


def _vendor_names(t: RetailTables, key: str) -> DataFrame:
    return t.merch_vendor.select(F.col("vendor_id").alias(key), "name")


def _stock_by_item(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Units and stored value per item and location kind, video-game items, at ``as_of``.

    One scan serves the store and DC sections alike.
    """
    kinds = t.store_location.filter(F.col("loc_type").isin(STORE, DC)).select("store_id", "loc_type")
    return (
        stock_rows_at(t.stock_interval, as_of)
        .join(kinds, "store_id")
        .groupBy("item_id", "loc_type")
        .agg(F.sum("on_hand").alias("units"), F.sum("inv_value").alias("inv_value"))
        .join(
            t.merch_item.filter(F.col("grp_dept_id") == rules.scorecard.stock_group).select(
                "item_id", "buy_vendor_id", "mfr_id", "cost", "availability", "returnable"
            ),
            "item_id",
        )
    )


def _bucket_values(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Stock value in the three availability buckets per location kind, buying vendor and cost.

    Cost is one value per item, so stock is summed per item first and valued
    once: ``sum(on_hand) * cost`` equals ``sum(on_hand * cost)``.
    """
    avail, rtn = F.col("availability"), F.col("returnable")
    value = F.col("units") * F.col("cost")
    return (
        _stock_by_item(t, as_of, rules)
        .groupBy("loc_type", "buy_vendor_id", "cost")
        .agg(
            sum_where(avail.startswith("DELETED") & (rtn == 2), value).alias("del_nonrtn_inv"),
            sum_where(avail.startswith("NOT AVAILABLE") & (rtn == 2), value).alias("nonrtn_notavl_inv"),
            sum_where(avail.startswith("AVAILABLE"), value).alias("curr_avl_inv"),
        )
    )


def stock_buckets(t: RetailTables, loc_type: str, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Stock value per buying vendor and unit cost in three availability buckets, one location kind."""
    df = (
        _bucket_values(t, as_of, rules)
        .filter(F.col("loc_type") == loc_type)
        .join(_vendor_names(t, "buy_vendor_id"), "buy_vendor_id", "left")
    )
    return conform(df, BUCKETS_SCHEMA)


def vendor_store_stock_buckets(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    return stock_buckets(t, STORE, as_of, rules)


def vendor_dc_stock_buckets(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    return stock_buckets(t, DC, as_of, rules)


def _sales_by_item(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    after, through = _period(as_of, rules)
    rev = F.col("net_sales_amt") + F.col("coup_amt")
    return (
        t.pos_line.filter(
            in_period("bus_date", after, through)
            & (F.col("store_id") >= rules.scorecard.sales_store_floor)
            & (F.col("is_ovrng") == "N")
        )
        .groupBy("item_id")
        .agg(F.sum(rev).alias("revenue"), F.sum("net_cost").alias("cogs"))
        .join(
            t.merch_item.filter(~F.col("grp_dept_id").isin(*rules.scope.excluded_groups)).select(
                "item_id", "buy_vendor_id", "mfr_id"
            ),
            "item_id",
        )
    )


def vendor_sales(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing-year revenue and cost of goods sold per buying vendor."""
    df = (
        _sales_by_item(t, as_of, rules)
        .groupBy("buy_vendor_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
        .join(_vendor_names(t, "buy_vendor_id"), "buy_vendor_id", "left")
    )
    return conform(df, "buy_vendor_id bigint, name string, revenue decimal(28,2), cogs decimal(28,2)")


def _movement(t: RetailTables, doc_type: str, as_of: date, rules: Rules) -> DataFrame:
    """Trailing-year lines of one document kind, summed per document vendor, ship-to and item.

    Kind and period are literal filters on the scan, so each section reads
    only its own kind's lines and columns.
    """
    after, through = _period(as_of, rules)
    return (
        t.stock_movement.filter((F.col("doc_type") == doc_type) & in_period("doc_date", after, through))
        .groupBy("vendor_id", "shipto", "item_id")
        .agg(F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("std_cost")).alias("value"))
    )


def _counted_buy_vendors(t: RetailTables, rules: Rules) -> DataFrame:
    """Buying vendors whose items' receipts count: a known subtype that is no trade or store kind."""
    sub = F.col("vend_subtype_id")
    cond = sub.isNotNull()
    for frag in rules.scorecard.receipt_excluded_subtypes:
        cond = cond & ~sub.contains(frag)
    return t.merch_vendor.filter(cond).select(F.col("vendor_id").alias("buy_vendor_id"))


def _receipts_by_vendor_item(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    return (
        _movement(t, "RCV", as_of, rules)
        .filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", "item_id")
        .agg(F.sum("value").alias("receipt_value"))
        .join(t.merch_item.select("item_id", "buy_vendor_id", "mfr_id", "grp_dept_id"), "item_id")
        .join(_counted_buy_vendors(t, rules), "buy_vendor_id", "left_semi")
    )


def vendor_receipts(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing-year value received per document vendor, items of trade or store vendors left out."""
    df = (
        _receipts_by_vendor_item(t, as_of, rules)
        .groupBy("vendor_id")
        .agg(F.sum("receipt_value").alias("receipt_value"))
        .join(_vendor_names(t, "vendor_id"), "vendor_id", "left")
    )
    return conform(df, "vendor_id bigint, name string, receipt_value decimal(38,2)")


def _return_vendors(t: RetailTables, rules: Rules) -> DataFrame:
    """Active outside vendors other than the company's own, with their names."""
    s = rules.scorecard
    return t.merch_vendor.filter(
        (F.col("vend_type_id") == s.outside_vendor_type)
        & F.col("inactv_date").isNull()
        & ~F.col("name").contains(s.own_name)
    ).select(F.col("vendor_id"), "name")


def vendor_returns(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing-year units and cost returned to active outside vendors."""
    vendors = _return_vendors(t, rules)
    df = (
        _movement(t, "RTN", as_of, rules)
        .groupBy(F.col("shipto").alias("vendor_id"))
        .agg(F.sum("qty").alias("return_units"), F.sum("value").alias("return_cost"))
        .join(vendors, "vendor_id")
    )
    return conform(df, "vendor_id bigint, name string, return_units bigint, return_cost decimal(38,2)")


def vendor_writeoffs(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing-year markdown value per buying vendor, sign kept."""
    df = (
        _movement(t, "MKD", as_of, rules)
        .groupBy("item_id")
        .agg(F.sum("value").alias("writeoff_value"))
        .join(t.merch_item.select("item_id", "buy_vendor_id"), "item_id")
        .groupBy("buy_vendor_id")
        .agg(F.sum("writeoff_value").alias("writeoff_value"))
        .join(_vendor_names(t, "buy_vendor_id"), "buy_vendor_id", "left")
    )
    return conform(df, "buy_vendor_id bigint, name string, writeoff_value decimal(38,2)")


def _listed(col: str, rules: Rules) -> Column:
    return F.col(col).isin(*rules.scorecard.mfr_vendors)


def mfr_store_stock(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Store stock at item cost per listed vendor and manufacturer, video-game items."""
    df = (
        _stock_by_item(t, as_of, rules)
        .filter((F.col("loc_type") == STORE) & _listed("buy_vendor_id", rules))
        .groupBy("buy_vendor_id", "mfr_id")
        .agg(F.sum(F.col("units") * F.col("cost")).alias("store_inv"))
    )
    return conform(df, "buy_vendor_id bigint, mfr_id int, store_inv decimal(38,2)")


def mfr_dc_stock(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """DC stock at its stored value per listed vendor and manufacturer, video-game items."""
    df = (
        _stock_by_item(t, as_of, rules)
        .filter((F.col("loc_type") == DC) & _listed("buy_vendor_id", rules))
        .groupBy("buy_vendor_id", "mfr_id")
        .agg(F.sum("inv_value").alias("dc_inv"))
    )
    return conform(df, "buy_vendor_id bigint, mfr_id int, dc_inv decimal(38,2)")


def mfr_sales(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing-year revenue and cost of goods sold per listed vendor and manufacturer."""
    df = (
        _sales_by_item(t, as_of, rules)
        .filter(_listed("buy_vendor_id", rules))
        .groupBy("buy_vendor_id", "mfr_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    )
    return conform(df, "buy_vendor_id bigint, mfr_id int, revenue decimal(28,2), cogs decimal(28,2)")


def mfr_receipts(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing-year receipt value per listed document vendor and manufacturer, video-game items."""
    df = (
        _receipts_by_vendor_item(t, as_of, rules)
        .filter((F.col("grp_dept_id") == rules.scorecard.stock_group) & _listed("vendor_id", rules))
        .groupBy("vendor_id", "mfr_id")
        .agg(F.sum("receipt_value").alias("receipt_value"))
    )
    return conform(df, "vendor_id bigint, mfr_id int, receipt_value decimal(38,2)")


def _left_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` that spreads rows without a key over all tasks, by their ``_row`` hash."""
    place = F.xxhash64(F.coalesce(F.col(key).cast("bigint"), F.col("_row")))
    found = lookup.withColumn("_place", F.xxhash64(F.col(key).cast("bigint")))
    return rows.withColumn("_place", place).join(found, [key, "_place"], "left").drop("_place")


def _movement_measures(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Receipt, return and write-off measures of the scorecard from one pass over the document lines.

    The trailing year's receipt, return and markdown lines are read once and
    summed per (document vendor, ship-to, item) with one conditional sum per
    kind.  Each summed row then yields one row per kind it holds, keyed as
    that section keys it: receipts by document vendor (items of counted buying
    vendors), returns by the ship-to vendor (active outside vendors),
    write-offs by the item's buying vendor.  Left joins with match flags keep
    exactly the rows, and the repeats, that each section's own inner or semi
    join keeps, so the sums equal vendor_receipts, vendor_returns and
    vendor_writeoffs.
    """
    after, through = _period(as_of, rules)
    kind = F.col("doc_type")
    value = F.col("qty") * F.col("std_cost")
    summed = (
        t.stock_movement.filter(kind.isin("RCV", "RTN", "MKD") & in_period("doc_date", after, through))
        .groupBy("vendor_id", "shipto", "item_id")
        .agg(
            F.max(kind == "RCV").alias("_rcv"),
            F.sum(F.when(kind == "RCV", value)).alias("_rcv_value"),
            F.max(kind == "RTN").alias("_rtn"),
            F.sum(F.when(kind == "RTN", F.col("qty"))).alias("_rtn_units"),
            F.sum(F.when(kind == "RTN", value)).alias("_rtn_cost"),
            F.max(kind == "MKD").alias("_mkd"),
            F.sum(F.when(kind == "MKD", value)).alias("_mkd_value"),
        )
    )
    none_id, none_units = F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
    none_money = F.lit(None).cast("decimal(38,2)")

    def section(name, keep, key, item, to, receipt, units, cost, writeoff):
        return F.struct(
            F.lit(name).alias("_section"),
            keep.alias("_keep"),
            key.alias("_key"),
            item.alias("_item_id"),
            to.alias("_to"),
            receipt.cast("decimal(38,2)").alias("receipt_value"),
            units.cast("bigint").alias("return_units"),
            cost.cast("decimal(38,2)").alias("return_cost"),
            writeoff.cast("decimal(38,2)").alias("writeoff_value"),
        )

    rows = summed.withColumn("_row", F.xxhash64("vendor_id", "shipto", "item_id")).select(
        "_row",
        F.inline(
            F.array(
                section("RCV", F.col("_rcv") & F.col("vendor_id").isNotNull(), F.col("vendor_id"),
                        F.col("item_id"), none_id, F.col("_rcv_value"), none_units, none_money, none_money),
                section("RTN", F.col("_rtn"), F.col("shipto"), none_id, F.col("shipto"),
                        none_money, F.col("_rtn_units"), F.col("_rtn_cost"), none_money),
                section("MKD", F.col("_mkd"), none_id, F.col("item_id"), none_id,
                        none_money, none_units, none_money, F.col("_mkd_value")),
            )
        ),
    ).filter("_keep")
    items = t.merch_item.select(F.col("item_id").alias("_item_id"), "buy_vendor_id", F.lit(True).alias("_item"))
    counted = _counted_buy_vendors(t, rules).distinct().withColumn("_counted", F.lit(True))
    returnable = _return_vendors(t, rules).select(F.col("vendor_id").alias("_to"), F.lit(True).alias("_returnable"))
    section_name = F.col("_section")
    kept = (
        ((section_name == "RCV") & F.col("_item") & F.col("_counted"))
        | ((section_name == "RTN") & F.col("_returnable"))
        | ((section_name == "MKD") & F.col("_item"))
    )
    return (
        _left_lookup(_left_lookup(_left_lookup(rows, items, "_item_id"), counted, "buy_vendor_id"), returnable, "_to")
        .filter(F.coalesce(kept, F.lit(False)))
        .select(
            F.when(section_name == "MKD", F.col("buy_vendor_id")).otherwise(F.col("_key")).alias("vendor_id"),
            "receipt_value",
            "return_units",
            "return_cost",
            "writeoff_value",
        )
    )


SCORECARD_SCHEMA = (
    "vendor_id bigint, name string, del_nonrtn_inv_st decimal(38,2), "
    "nonrtn_notavl_inv_st decimal(38,2), curr_avl_inv_st decimal(38,2), "
    "del_nonrtn_inv_dc decimal(38,2), nonrtn_notavl_inv_dc decimal(38,2), "
    "curr_avl_inv_dc decimal(38,2), revenue decimal(28,2), cogs decimal(28,2), "
    "receipt_value decimal(38,2), return_units bigint, return_cost decimal(38,2), "
    "ad_funds decimal(28,2), writeoff_value decimal(38,2)"
)


def vendor_scorecard(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """One row per vendor with every section's measures, 0 where a section has no row."""
    bucket_cols = ("del_nonrtn_inv", "nonrtn_notavl_inv", "curr_avl_inv")
    buckets = _bucket_values(t, as_of, rules).select(
        F.col("buy_vendor_id").alias("vendor_id"),
        *[
            F.when(F.col("loc_type") == kind, F.col(c)).alias(f"{c}_{suffix}")
            for kind, suffix in ((STORE, "st"), (DC, "dc"))
            for c in bucket_cols
        ],
    )
    sections = [
        buckets,
        vendor_sales(t, as_of, rules).select(F.col("buy_vendor_id").alias("vendor_id"), "revenue", "cogs"),
        _movement_measures(t, as_of, rules),
        vendor_advertising_totals(t, as_of, rules).select("vendor_id", "ad_funds"),
    ]
    measures = [n for n, _ in schema_fields(SCORECARD_SCHEMA)[2:]]
    union = sections[0]
    for s in sections[1:]:
        union = union.unionByName(s, allowMissingColumns=True)
    df = (
        union.groupBy("vendor_id")
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
        .join(_vendor_names(t, "vendor_id"), "vendor_id", "left")
    )
    return conform(df, SCORECARD_SCHEMA)
