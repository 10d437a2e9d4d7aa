"""Item master views: enrichment of an uploaded item list, fact sheets, hierarchy checks, uploaded files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DC, DEFAULT_AS_OF, RULES, STORE, Rules
from ..functions.dates import in_period, trailing_months
from ..functions.measures import conform, line_revenue, sum_where
from ..operators.stock import stock_rows_at
from ..sources.tables import RetailTables
from ..sources.uploads import (
    load_age_limits,
    load_change_requests,
    load_item_ids,
    load_item_list,
    parse_item_list,
    file_lines,
)
from .purchase_orders import units_on_order

ENRICHMENT_SCHEMA = (
    "item_id bigint, title string, artist_lname string, artist_fname string, prod_code int, "
    "prod_cat1_descr string, prod_cat2_descr string, prod_dept_id int, grp_dept_id int, "
    "vendor_name string, grp_dept_descr string, prod_dept_descr string"
)


def item_list_load(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Every line of the uploaded item list after its header: key or rejection reason.

    Fails when rejected lines reach the upload error budget.
    """
    u = rules.uploads
    return load_item_list(t.upload_line, u.item_list, u.max_errors)


def rejected_item_list_lines(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Side output of the item-list load: rejected lines with their text and reason."""
    lines = file_lines(t.upload_line, rules.uploads.item_list)
    parsed = parse_item_list(lines).filter(F.col("status") != "ok")
    return parsed.join(lines, "line_no").select("line_no", "line", "status")


def po_age_limits_load(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Both uploaded age-limit files, one row per line with its validity."""
    u = rules.uploads
    return load_age_limits(t.upload_line, u.age_by_code, u.age_by_dept)


def po_change_requests_load(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Uploaded PO change requests, typed, collapsed and checked for conflicts."""
    return load_change_requests(t.upload_line, rules.uploads.change_requests)


def reorder_exemptions_load(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Distinct exempted item ids with the number of lines giving each."""
    return conform(load_item_ids(t.upload_line, rules.uploads.reorder_exempt), "item_id bigint, lines bigint")


def item_enrichment(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Hierarchy descriptions and return-vendor name of the items in the uploaded list.

    Repeated list keys repeat; unknown keys, items outside the listed group
    departments and items whose category does not resolve are left out.
    """
    keys = (
        item_list_load(t, rules)
        .filter(F.col("item_key").isNotNull())
        .select(F.col("item_key").alias("item_id"))
    )
    items = t.merch_item.filter(F.col("grp_dept_id").isin(*rules.enrichment.groups)).select(
        "item_id", "title", "artist_lname", "artist_fname", "prod_code", "prod_cat1_key",
        "prod_cat2_key", "rtn_vendor_id",
    )
    hierarchy = t.merch_hierarchy.select(
        "prod_cat2_key", "prod_code", "prod_cat1_key", "prod_cat1_descr", "prod_cat2_descr",
        "prod_dept_id", "grp_dept_id", "grp_dept_descr", "prod_dept_descr",
    )
    vendors = t.merch_vendor.select(
        F.col("vendor_id").alias("rtn_vendor_id"), F.trim("name").alias("vendor_name")
    )
    df = (
        keys.join(items, "item_id")
        .join(hierarchy, ["prod_cat2_key", "prod_code", "prod_cat1_key"])
        .join(vendors, "rtn_vendor_id", "left")
    )
    return conform(df, ENRICHMENT_SCHEMA)


# What a written report says about an item, beside its own figures.
DESCRIPTION = [
    "title", "artist_lname", "artist_fname", "upc", "ean", "isbn", "status", "availability", "returnable", "street_date",
    "cost", "buy_vendor_id", "grp_dept_descr", "prod_dept_descr", "prod_cat1_descr", "prod_cat2_descr",
]


def _items_with_categories(t: RetailTables) -> DataFrame:
    categories = t.merch_hierarchy.select(
        "prod_cat2_key", "prod_cat1_key", "prod_code", "grp_dept_descr", "prod_dept_descr", "prod_cat1_descr", "prod_cat2_descr"
    )
    return t.merch_item.join(categories, ["prod_cat2_key", "prod_cat1_key", "prod_code"], "left")


def _with_vendor_name(rows: DataFrame, t: RetailTables, vendor: str) -> DataFrame:
    return rows.join(t.merch_vendor.select(F.col("vendor_id").alias(vendor), F.col("name").alias("vendor_name")), vendor, "left")


def describe_items(report: DataFrame, t: RetailTables, vendor: str = "buy_vendor_id") -> DataFrame:
    """Adds names, codes, categories and vendor to the items of a report, for people to read.

    Columns that the report has stay as they are.  ``vendor`` is the column
    whose vendor is named.  Rows of unknown items stay, with nulls.
    """
    added = [name for name in DESCRIPTION if name not in report.columns]
    described = report.join(_items_with_categories(t).select("item_id", *added), "item_id", "left")
    return _with_vendor_name(described, t, vendor).select(*report.columns, *added, "vendor_name")


FACT_SHEET_SCHEMA = (
    "item_id bigint, title string, artist_lname string, artist_fname string, upc string, ean string, isbn string, "
    "status string, availability string, returnable int, street_date date, cost decimal(18,2), vendor_name string, "
    "prod_dept_descr string, prod_cat1_descr string, prod_cat2_descr string, qty_sold bigint, revenue decimal(28,2), "
    "baskets bigint, store_stock bigint, dc_stock bigint, on_order bigint"
)


def item_fact_sheet(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Every item with its names, codes, categories and vendor, its trailing-year sales, its stock and open orders.

    A basket is a transaction at a store, as stores number their transactions
    themselves.  Figures without anything to count are 0, and names that are
    not found are null.
    """
    sales = (
        t.pos_line.where(in_period("bus_date", *trailing_months(as_of)) & (F.col("is_ovrng") == "N"))
        .groupBy("item_id", "store_id", "pos_trans_id")
        .agg(F.sum("qty_sold").alias("qty_sold"), F.sum(line_revenue()).alias("revenue"))
        .groupBy("item_id")
        .agg(F.sum("qty_sold").alias("qty_sold"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("baskets"))
    )
    stock = (
        stock_rows_at(t.stock_interval, as_of)
        .join(t.store_location.select("store_id", "loc_type"), "store_id")
        .groupBy("item_id")
        .agg(
            sum_where(F.col("loc_type") == STORE, "on_hand").alias("store_stock"),
            sum_where(F.col("loc_type") == DC, "on_hand").alias("dc_stock"),
        )
    )
    sheet = (
        _with_vendor_name(_items_with_categories(t), t, "buy_vendor_id")
        .join(sales, "item_id", "left")
        .join(stock, "item_id", "left")
        .join(units_on_order(t, rules), "item_id", "left")
        .fillna(0, ["qty_sold", "revenue", "baskets", "store_stock", "dc_stock", "on_order"])
    )
    return conform(sheet, FACT_SHEET_SCHEMA)


def hierarchy_orphan_items(t: RetailTables) -> DataFrame:
    """Items whose category 2 is missing from the hierarchy or sits elsewhere in it."""
    h = t.merch_hierarchy.select(
        "prod_cat2_key",
        F.col("prod_code").alias("h_code"),
        F.col("prod_cat1_key").alias("h_cat1"),
        F.col("prod_dept_id").alias("h_dept"),
        F.col("grp_dept_id").alias("h_grp"),
        F.lit(True).alias("found"),
    )
    differs = (
        ~F.col("prod_code").eqNullSafe(F.col("h_code"))
        | ~F.col("prod_cat1_key").eqNullSafe(F.col("h_cat1"))
        | ~F.col("prod_dept_id").eqNullSafe(F.col("h_dept"))
        | ~F.col("grp_dept_id").eqNullSafe(F.col("h_grp"))
    )
    problem = F.when(F.col("found").isNull(), F.lit("missing")).when(differs, F.lit("mismatch"))
    df = (
        t.merch_item.join(h, "prod_cat2_key", "left")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )
    return conform(df, "item_id bigint, prod_cat2_key bigint, problem string")
