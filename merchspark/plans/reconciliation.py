"""What the books say against what the documents say: store stock, and received orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, STORE, Rules
from ..functions.dates import in_period, valid_at
from ..functions.measures import conform, sum_where
from ..operators.stock import locations_of_type, stock_position
from ..sources.tables import RetailTables

DOCUMENT = ["doc_no", "doc_line"]


def store_stock_variance(t: RetailTables, start: date = date(2016, 5, 10), end: date = DEFAULT_AS_OF) -> DataFrame:
    """Recorded stock at ``end`` less what the stock at ``start`` and all flows since then imply.

    Stock rows, document lines, and till lines become one stream of quantities
    by kind, which one aggregation sums by store and item.  Where stock rows of
    a day disagree, the figure and the variance are null.
    """

    def quantities(rows: DataFrame, kind: Column, quantity: str) -> DataFrame:
        return rows.select("store_id", "item_id", kind.alias("kind"), F.col(quantity).alias("quantity"))

    stock = t.stock_interval
    moves = t.stock_movement.where(in_period("doc_date", start, end) & F.col("doc_type").isin("RCV", "RTN", "MKD")).dropDuplicates(DOCUMENT)
    sales = t.pos_line.where(in_period("bus_date", start, end) & (F.col("is_ovrng") == "N"))
    rows = (
        quantities(stock.where(valid_at(start)), F.lit("opening"), "on_hand")
        .unionByName(quantities(stock.where(valid_at(end)), F.lit("closing"), "on_hand"))
        .unionByName(quantities(moves, F.col("doc_type"), "qty"))
        .unionByName(quantities(sales, F.lit("sold"), "qty_sold"))
    )

    def agreed(kind: str) -> list[Column]:
        figure = F.when(F.col("kind") == kind, F.col("quantity"))
        same = F.min(figure) == F.max(figure)
        return [F.when(same, F.min(figure)).alias(f"{kind}_units"), F.count(figure).alias(kind)]

    sums = {"received": "RCV", "returned": "RTN", "adjusted": "MKD", "sold": "sold"}
    ledger = (
        rows.groupBy("store_id", "item_id")
        .agg(*agreed("opening"), *agreed("closing"), *[sum_where(F.col("kind") == k, "quantity").alias(n) for n, k in sums.items()])
        .where("opening > 0 and closing > 0")
        .join(locations_of_type(t.store_location, STORE), "store_id", "left_semi")
        .join(t.merch_item.select("item_id", "cost"), "item_id", "left")
        .withColumn("variance", F.expr("closing_units - (opening_units + received - returned + adjusted - sold)"))
        .withColumn("variance_value", F.col("variance") * F.col("cost"))
    )
    return conform(
        ledger,
        "store_id bigint, item_id bigint, opening_units bigint, received bigint, returned bigint, adjusted bigint, "
        "sold bigint, closing_units bigint, variance bigint, variance_value decimal(38,2)",
    )


def po_receipt_reconciliation(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Booked against documented quantity of every order line, and of lines that only receipts name.

    The status is the first that applies: ``no_order``, ``match``,
    ``no_document``, ``over``, or ``under``.
    """
    line = ["po_id", "line_num"]
    receipts = (
        t.stock_movement.where("doc_type = 'RCV' and po_no is not null and po_line_no is not null")
        .dropDuplicates(DOCUMENT)
        .groupBy(F.col("po_no").alias("po_id"), F.col("po_line_no").alias("line_num"), "item_id")
        .agg(F.sum("qty").alias("qty"))
        .groupBy(*line)
        .agg(F.sum("qty").alias("documented"), F.collect_list(F.struct("item_id", "qty")).alias("received"))
    )
    prepriced = t.merch_item.where(F.col("status") == rules.purchase_orders.prepriced_status).select("item_id", F.lit(True).alias("prepriced"))
    orders = t.po_line.join(prepriced, "item_id", "left").select(
        *line,
        F.col("item_id").alias("ordered"),
        F.when(F.col("prepriced") & (F.col("recv_qty") != 0), F.col("po_qty")).otherwise(F.col("recv_qty")).alias("booked_qty"),
    )
    others = F.filter("received", lambda r: r["item_id"] != F.col("ordered"))
    other = F.aggregate(others, F.lit(0).cast("bigint"), lambda total, r: total + r["qty"])
    status = (
        F.when(F.col("ordered").isNull(), "no_order")
        .when(F.col("documented_qty") == F.col("booked_qty"), "match")
        .when(F.col("documented").isNull(), "no_document")
        .when(F.col("documented_qty") > F.col("booked_qty"), "over")
        .otherwise("under")
    )
    compared = (
        orders.join(receipts, line, "full")
        .withColumn("documented_qty", F.coalesce("documented", F.lit(0)))
        .withColumns({"other_item_qty": F.coalesce(other, F.lit(0)), "status": status})
    )
    return conform(
        compared, "po_id bigint, line_num int, booked_qty bigint, documented_qty bigint, other_item_qty bigint, status string"
    )


def stock_receipt_age(t: RetailTables, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How long the stock of each location and item has been lying there, by the receipts it came from.

    What is on hand is taken to be what came last, so each day's receipts count
    as far as later ones leave stock open.  Units beyond all receipts have no date.
    """
    pair = ["store_id", "item_id"]
    stock = stock_position(t.stock_interval, as_of).where("on_hand > 0").select(*pair, F.col("on_hand").alias("stock"))
    days = (
        t.stock_movement.where((F.col("doc_type") == "RCV") & (F.col("qty") > 0) & (F.col("doc_date") <= F.lit(as_of)))
        .dropDuplicates(DOCUMENT)
        .groupBy(*pair, "doc_date")
        .agg(F.sum("qty").alias("qty"))
    )
    later = Window.partitionBy(*pair).orderBy(F.desc("doc_date")).rowsBetween(Window.unboundedPreceding, -1)
    after = F.coalesce(F.sum("qty").over(later), F.lit(0))
    held = days.withColumn("after", after).join(stock, pair).withColumn("units", F.least("qty", F.col("stock") - F.col("after"))).where("units > 0")
    age = F.datediff(F.lit(as_of), "doc_date")
    bands = {"units_0_90": age <= 90, "units_91_180": age.between(91, 180), "units_181_365": age.between(181, 365), "units_over_365": age > 365}
    dated = held.groupBy(*pair).agg(*[sum_where(band, "units").alias(name) for name, band in bands.items()])
    aged = (
        stock.join(dated, pair, "left")
        .fillna(0, list(bands))
        .join(t.merch_item.select("item_id", "cost"), "item_id", "left")
        .withColumns({"units_undated": F.expr(f"stock - ({' + '.join(bands)})"), "stock_value": F.col("stock") * F.col("cost")})
    )
    return conform(
        aged,
        "store_id bigint, item_id bigint, stock bigint, units_0_90 bigint, units_91_180 bigint, units_181_365 bigint, "
        "units_over_365 bigint, units_undated bigint, stock_value decimal(38,2)",
    )
