"""Receipts from outside vendors, per purchase-order line, with a new-release flag."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.measures import conform
from ..sources.tables import RetailTables

SCHEMA = (
    "shipto bigint, shipfrom bigint, vendor_id bigint, vendor_name string, prod_dept_id int, "
    "po_no bigint, po_line_no int, nr_flag string, doc_date date, amt decimal(38,2)"
)


def outside_vendor_receipts(
    t: RetailTables,
    start: date | None = None,
    end: date = DEFAULT_AS_OF,
    rules: Rules = RULES,
) -> DataFrame:
    """Receipt value per PO line from outside vendors, flagged 'NR' for new releases.

    A vendor counts when its subtype is neither a trade kind nor exactly
    'STORE', or when its name marks a receiving exception; an unknown vendor
    or subtype never counts.  The item must resolve in the hierarchy on its
    category 2, category 1 and product code; the department is that
    hierarchy row's.
    """
    r = rules.receiving
    start = r.default_start if start is None else start
    lines = t.stock_movement.filter(
        (F.col("doc_type") == "RCV")
        & F.col("doc_date").between(F.lit(start), F.lit(end))
        & ~F.col("store_id").isin(*r.excluded_locations)
        & F.col("item_class").isin(*r.item_classes)
    )
    items = t.merch_item.select("item_id", "prod_cat2_key", "prod_cat1_key", "prod_code", "street_date").join(
        t.merch_hierarchy.select("prod_cat2_key", "prod_cat1_key", "prod_code", "prod_dept_id"),
        ["prod_cat2_key", "prod_cat1_key", "prod_code"],
    )
    sub, name = F.col("vend_subtype_id"), F.col("name")
    vendors = t.merch_vendor.filter(
        (~sub.contains(r.excluded_subtype_fragment) & (sub != r.excluded_subtype)) | name.contains(r.override_name)
    ).select("vendor_id", F.trim(name).alias("vendor_name"))
    nr_flag = F.when(F.col("street_date") >= F.col("doc_date"), F.lit("NR")).otherwise(F.lit(" Not NR"))
    df = (
        lines.join(items, "item_id")
        .join(vendors, "vendor_id")
        .groupBy(
            "shipto", "shipfrom", "vendor_id", "vendor_name", "prod_dept_id", "po_no", "po_line_no",
            nr_flag.alias("nr_flag"), "doc_date",
        )
        .agg(F.sum(F.col("qty") * F.col("std_cost")).alias("amt"))
    )
    return conform(df, SCHEMA)
