"""Minimum advertised prices (MAP) of a vendor's items, with barcodes and stock.

Barcodes are spread into named columns with array functions on each item
row, so the spread needs no shuffle; stock is split into store and DC
totals in one conditional aggregate over one scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.measures import conform
from ..operators.stock import stock_rows_at
from ..sources.tables import RetailTables

MAP_SCHEMA = "item_id bigint, sdate date, edate date, min_prc decimal(18,2), actv string"
REPORT_SCHEMA = (
    "item_id bigint, upc string, item_number string, artist_lname string, title string, "
    "status string, availability string, sdate date, edate date, min_prc decimal(18,2), "
    "actv string, st_oh bigint, dc_oh bigint"
)


def vendor_map_prices(t: RetailTables, vendor_id: int | None = None, rules: Rules = RULES) -> DataFrame:
    """Every price row of the vendor's items, whatever its dates or active flag."""
    vendor = rules.pricing.vendor_id if vendor_id is None else vendor_id
    items = t.merch_item.filter(F.col("buy_vendor_id") == vendor).select("item_id")
    return conform(t.map_price.join(items, "item_id", "left_semi"), MAP_SCHEMA)


def barcode_of_type(type_id: int):
    """The greatest barcode of one type in the item's barcode list, NULL if none."""
    return F.array_max(
        F.transform(
            F.filter("barcodes", lambda b: b["barcode_type_id"] == type_id), lambda b: b["barcode"]
        )
    )


def item_barcode_columns(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """One row per item with any barcode, one column per barcode type."""
    cols = [barcode_of_type(i).alias(name) for i, name in enumerate(rules.pricing.barcode_columns, start=1)]
    return t.merch_item.filter(F.size("barcodes") > 0).select("item_id", *cols)


def stock_by_location_class(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Current on hand per item split into store and DC totals (NULL when a class has no row)."""
    is_dc = F.col("store_id").isin(*rules.pricing.dcs)
    df = (
        stock_rows_at(t.stock_interval, as_of)
        .groupBy("item_id")
        .agg(
            F.sum(F.when(~is_dc, F.col("on_hand"))).alias("st_oh"),
            F.sum(F.when(is_dc, F.col("on_hand"))).alias("dc_oh"),
        )
    )
    return conform(df, "item_id bigint, st_oh bigint, dc_oh bigint")


def map_pricing_report(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, vendor_id: int | None = None, rules: Rules = RULES
) -> DataFrame:
    """Price floors of the vendor's barcoded items with item number, attributes and stock."""
    item_number_type = rules.pricing.barcode_columns.index("item_number") + 1
    items = t.merch_item.filter(F.size("barcodes") > 0).select(
        "item_id", "upc", barcode_of_type(item_number_type).alias("item_number"),
        "artist_lname", "title", "status", "availability",
    )
    df = (
        vendor_map_prices(t, vendor_id, rules)
        .join(items, "item_id")
        .join(stock_by_location_class(t, as_of, rules), "item_id", "left")
    )
    return conform(df, REPORT_SCHEMA)


def map_pricing_report_as_written(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, vendor_id: int | None = None, rules: Rules = RULES
) -> DataFrame:
    """The older report, reproduced: rows multiplied by price periods and barcode entries.

    An item with m price rows and b barcode entries gives m * b rows for each
    price row, with m times its true stock.  The rows are generated per
    price row with ``explode``; no self-join of price rows is needed.
    """
    item_number_type = rules.pricing.barcode_columns.index("item_number") + 1
    prices = vendor_map_prices(t, vendor_id, rules)
    periods = prices.groupBy("item_id").agg(F.count(F.lit(1)).alias("m"))
    entries = t.merch_item.filter(F.size("barcodes") > 0).select("item_id", "barcodes")
    stock = stock_by_location_class(t, as_of, rules)
    df = (
        prices.join(periods, "item_id")
        .join(entries, "item_id")
        .join(stock, "item_id", "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("m").cast("int"))))
        .withColumn("entry", F.explode("barcodes"))
        .select(
            "item_id",
            F.when(F.col("entry.barcode_type_id") == item_number_type, F.col("entry.barcode")).alias("item_number"),
            "sdate",
            "min_prc",
            (F.col("st_oh") * F.col("m")).alias("st_oh"),
            (F.col("dc_oh") * F.col("m")).alias("dc_oh"),
        )
    )
    return conform(
        df, "item_id bigint, item_number string, sdate date, min_prc decimal(18,2), st_oh bigint, dc_oh bigint"
    )


def export_map_pricing_report(report: DataFrame, path: str) -> str:
    """Writes the price-floor report as a delimited file sorted by item."""
    from ..sources.sinks import export_delimited

    return export_delimited(report, path, ["item_id", "sdate"])


def map_price_breaches(t: RetailTables) -> DataFrame:
    """Items sold online below the minimum advertised price in force on the day, with what was missing.

    An item's price periods come as one list, so a till line stays one row
    however many periods overlap; the highest price of the day is its floor.
    """
    periods = t.map_price.groupBy("item_id").agg(F.collect_list(F.struct("sdate", "edate", "min_prc")).alias("periods"))
    online = F.col("mkt_plc_id") != RULES.replenishment.in_store_marketplace
    lines = t.pos_line.where(online & (F.col("is_ovrng") == "N") & (F.col("qty_sold") > 0)).select(
        "item_id", "bus_date", "qty_sold", (F.col("net_sales_amt") + F.col("coup_amt")).alias("charged")
    )
    in_force = F.filter("periods", lambda p: (p["sdate"] <= F.col("bus_date")) & (F.col("bus_date") <= F.coalesce(p["edate"], F.col("bus_date"))))
    floor = F.array_max(F.transform(in_force, lambda p: p["min_prc"])) * F.col("qty_sold")
    priced = lines.where("charged is not null").join(periods, "item_id").withColumn("floor", floor).where("floor is not null")
    breach = F.col("charged") < F.col("floor")
    items = priced.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.count_if(breach).alias("breach_lines"),
        F.sum(F.when(breach, F.col("qty_sold"))).alias("breach_units"),
        F.sum(F.when(breach, F.col("floor") - F.col("charged"))).alias("shortfall"),
    )
    named = items.where("breach_lines > 0").join(t.merch_item.select("item_id", "buy_vendor_id", "title"), "item_id", "left")
    return conform(
        named,
        "item_id bigint, buy_vendor_id bigint, title string, priced_lines bigint, breach_lines bigint, "
        "breach_units bigint, shortfall decimal(38,2)",
    )
