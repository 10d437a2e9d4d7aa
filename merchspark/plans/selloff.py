"""Weekly sell-off: what sold unusually fast or slowly last week.

For the last full Sunday-Saturday week, items of the reported departments
are measured on sales against the stock they started with and received:
``sell_off_pct = units sold / (opening stock + receipts)``.  Items outside
the normal band are ranked by revenue within their department, and the ten
best fast sellers of each department form the buyers' top-ten report.

Every stage aggregates its fact (till lines, stock rows, receipt lines) to
item grain before any join, so all joins between stages are item-grain.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DC, DEFAULT_AS_OF, RULES, STORE, Rules
from ..functions.dates import reported_week, valid_at, weeks_before
from ..functions.measures import conform, ratio_if_positive, ratio_or_null, ratio_or_zero
from ..operators.ranking import row_number_within, top_k_per_group
from ..operators.sales import item_sales_aggregates, merchandise_items, qualified_sales, scoped_lines
from ..operators.stock import locations_of_type, stock_rows_at
from ..sources.staging import stage_result
from ..sources.tables import RetailTables

SUMMARY_SCHEMA = (
    "item_id bigint, revenue decimal(28,2), margin_dlr decimal(28,2), qty_sold bigint, "
    "store_units bigint, online_units bigint, selling_stores bigint"
)
SCOPE_LINES_SCHEMA = (
    "pos_trans_id bigint, store_id bigint, item_id bigint, bus_date date, qty_sold int, "
    "net_sales_amt decimal(18,2), coup_amt decimal(18,2), net_cost decimal(18,2), mkt_plc_id int, "
    "is_ovrng string, is_goshp_id int, resv_pickup_no bigint, load_ts timestamp_ntz, "
    "prod_dept_id int, grp_dept_id int"
)
METRICS_SCHEMA = (
    "item_id bigint, revenue decimal(28,2), margin_pct double, total_units bigint, "
    "avg_units_per_store double, opening_units bigint, receipt_units bigint, current_units bigint, "
    "dc_on_hand bigint, wos double, sell_off_pct double"
)
OUTLIERS_SCHEMA = (
    "item_id bigint, title string, buy_vendor_id bigint, prod_dept_descr string, "
    "revenue decimal(28,2), margin_pct double, total_units bigint, avg_units_per_store double, "
    "opening_units bigint, receipt_units bigint, current_units bigint, stores_in_stock bigint, "
    "avg_retail double, dc_on_hand bigint, wos double, sell_off_pct double, sales_rank int"
)
SELL_THROUGH_SCHEMA = (
    "store_id bigint, prod_dept_id int, week_start date, units_sold bigint, opening_units bigint, "
    "receipt_units bigint, sell_through double"
)
TOP_TEN_SCHEMA = (
    "item_id bigint, title string, prod_dept_descr string, revenue decimal(28,2), "
    "sell_off_pct double, wos double, sales_rank int, top_rank int"
)


def sales_scope_lines(
    t: RetailTables,
    start: date = date(2016, 5, 29),
    end: date = date(2016, 6, 4),
    channel: int = 40,
    rules: Rules = RULES,
) -> DataFrame:
    """Till lines that count for merchandising reports, with the item's department and group."""
    return conform(qualified_sales(t, start, end, channel, rules.scope), SCOPE_LINES_SCHEMA)


def _reported_items(t: RetailTables, rules: Rules) -> DataFrame:
    return (
        merchandise_items(t.merch_item, rules.scope)
        .filter(F.col("prod_dept_id").isin(*rules.selloff.departments))
        .select("item_id")
    )


def item_sales_summary(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Week's revenue, margin, units by channel and selling stores per item with positive net units."""
    return conform(_sold_items(t, as_of, rules), SUMMARY_SCHEMA)


def weekly_item_sales_history(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, weeks: int = 52, rules: Rules = RULES
) -> DataFrame:
    """The item sales summary for each of ``weeks`` weeks, in one pass over the lines."""
    periods = weeks_before(as_of, weeks)
    lines = scoped_lines(t, periods[0][0], periods[-1][1], 40, rules.scope)
    week_start = F.date_sub(F.col("bus_date"), F.dayofweek("bus_date") - 1).alias("week_start")
    summary = (
        item_sales_aggregates(lines, [week_start, "item_id"])
        .join(_reported_items(t, rules), "item_id", "left_semi")
        .filter(F.col("qty_sold") > 0)
    )
    return conform(summary, "week_start date, " + SUMMARY_SCHEMA)


def _sold_items(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """The week's sales summary with the item fields later stages read (one item join)."""
    start, end = reported_week(as_of)
    lines = scoped_lines(t, start, end, 40, rules.scope)
    items = (
        merchandise_items(t.merch_item, rules.scope)
        .filter(F.col("prod_dept_id").isin(*rules.selloff.departments))
        .select("item_id", "title", "buy_vendor_id", "prod_dept_id", "cost")
    )
    return item_sales_aggregates(lines, ["item_id"]).join(items, "item_id").filter(F.col("qty_sold") > 0)


def _stock_by_item(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Opening, current and main-DC stock figures per item from one scan of the stock history.

    Store figures count positive stock outside the excluded store block and
    outside DCs; the DC figure counts the main DC where on hand or on order
    is positive.  ``has_*`` flags tell which figures the item has rows for.
    """
    r = rules.selloff
    start, _ = reported_week(as_of)
    lo, hi = rules.scope.excluded_store_range
    dcs = locations_of_type(t.store_location, DC).withColumn("_dc", F.lit(True))
    rows = (
        t.stock_interval.filter(valid_at(start) | valid_at(as_of))
        .join(_reported_items(t, rules), "item_id", "left_semi")
        .join(dcs, "store_id", "left")
    )
    store_row = (F.col("on_hand") > 0) & ~F.col("store_id").between(lo, hi) & F.col("_dc").isNull()
    opening = store_row & valid_at(start)
    current = store_row & valid_at(as_of)
    main_dc = (
        (F.col("store_id") == r.main_dc)
        & ((F.col("on_hand") > 0) | (F.col("on_order") > 0))
        & valid_at(as_of)
    )
    # Mean tag price from the exact decimal sum, so it does not depend on the order rows are added in.
    current_price = F.when(current, F.col("tg_prc"))
    return rows.groupBy("item_id").agg(
        F.max(opening).alias("has_opening"),
        F.sum(F.when(opening, F.col("on_hand"))).cast("bigint").alias("opening_units"),
        F.max(current).alias("has_current"),
        F.count_distinct(F.when(current, F.col("store_id"))).alias("stores_in_stock"),
        F.try_divide(F.sum(current_price).cast("double"), F.count(current_price)).alias("avg_retail"),
        F.sum(F.when(current, F.col("on_hand"))).cast("bigint").alias("current_units"),
        F.max(main_dc).alias("has_dc"),
        F.sum(F.when(main_dc, F.col("on_hand"))).cast("bigint").alias("dc_on_hand"),
        F.sum(F.when(main_dc, F.col("on_order"))).cast("bigint").alias("dc_on_order"),
    )


def _receipts_by_item(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    start, end = reported_week(as_of)
    return (
        t.stock_movement.filter(
            (F.col("doc_type") == "RCV")
            & F.col("doc_date").between(F.lit(start), F.lit(end))
            & (F.col("store_id") > rules.selloff.receipt_store_floor)
        )
        .groupBy("item_id")
        .agg(
            F.sum("qty").cast("bigint").alias("receipt_units"),
            F.sum(F.col("qty") * F.col("std_cost")).alias("receipt_cost"),
        )
    )


def _sold_with_stock(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Sold items with their stock figures; store figures only outside excluded departments.

    Cost is one value per item, so ``units * cost`` equals the sum of row
    values, and stock is valued after it is summed.
    """
    stocked = ~F.col("prod_dept_id").isin(*rules.selloff.stock_excluded_departments)
    df = _sold_items(t, as_of, rules).join(_stock_by_item(t, as_of, rules), "item_id", "left")
    for flag in ("has_opening", "has_current"):
        df = df.withColumn(flag, F.coalesce(F.col(flag) & stocked, F.lit(False)))
    return df.withColumn("has_dc", F.coalesce(F.col("has_dc"), F.lit(False)))


def opening_store_inventory(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Store units and extended cost on the week's first day, for items sold that week."""
    df = _sold_with_stock(t, as_of, rules).filter("has_opening").withColumn(
        "opening_ext_cost", F.col("opening_units") * F.col("cost")
    )
    return conform(df, "item_id bigint, opening_units bigint, opening_ext_cost decimal(38,2)")


def store_inventory_position(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Current store stock of sold items: stores in stock, mean tag price, units, extended cost."""
    df = _sold_with_stock(t, as_of, rules).filter("has_current").withColumn(
        "current_ext_cost", F.col("current_units") * F.col("cost")
    )
    return conform(
        df,
        "item_id bigint, stores_in_stock bigint, avg_retail double, current_units bigint, "
        "current_ext_cost decimal(38,2)",
    )


def dc_inventory_position(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Main-DC on hand and on order of sold items, in units and at cost."""
    df = (
        _sold_with_stock(t, as_of, rules)
        .filter("has_dc")
        .withColumn("dc_on_hand_cost", F.col("dc_on_hand") * F.col("cost"))
        .withColumn("dc_on_order_cost", F.col("dc_on_order") * F.col("cost"))
    )
    return conform(
        df,
        "item_id bigint, dc_on_hand bigint, dc_on_order bigint, dc_on_hand_cost decimal(38,2), "
        "dc_on_order_cost decimal(38,2)",
    )


def weekly_store_receipts(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Units and cost received by stores in the week, for items sold that week."""
    df = _receipts_by_item(t, as_of, rules).join(
        _sold_items(t, as_of, rules).select("item_id"), "item_id", "left_semi"
    )
    return conform(df, "item_id bigint, receipt_units bigint, receipt_cost decimal(38,2)")


def _metrics_wide(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Every sold item with its stock and receipt figures and the sell-off measures."""
    df = _sold_with_stock(t, as_of, rules).join(
        _receipts_by_item(t, as_of, rules).select("item_id", "receipt_units"), "item_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    df = (
        df.withColumn("opening_units", F.when(F.col("has_opening"), F.col("opening_units")).otherwise(zero))
        .withColumn("current_units", F.when(F.col("has_current"), F.col("current_units")).otherwise(zero))
        .withColumn("stores_in_stock", F.when(F.col("has_current"), F.col("stores_in_stock")))
        .withColumn("avg_retail", F.when(F.col("has_current"), F.col("avg_retail")))
        .withColumn("dc_on_hand", F.when(F.col("has_dc"), F.col("dc_on_hand")).otherwise(zero))
        .withColumn("receipt_units", F.coalesce(F.col("receipt_units"), zero))
    )
    total = F.col("store_units") + F.col("online_units")
    return (
        df.withColumn("total_units", total)
        .withColumn("margin_pct", ratio_or_zero("margin_dlr", "revenue"))
        .withColumn("avg_units_per_store", ratio_or_null("store_units", "selling_stores"))
        .withColumn("wos", ratio_or_null(F.col("current_units") + F.col("dc_on_hand"), "total_units"))
        .withColumn(
            "sell_off_pct",
            ratio_or_zero("total_units", F.col("opening_units") + F.col("receipt_units")),
        )
    )


def weekly_selloff_metrics(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Sell-off measures of every item sold in the reported week, before the band filter."""
    return conform(_metrics_wide(t, as_of, rules), METRICS_SCHEMA)


def department_names(merch_hierarchy: DataFrame) -> DataFrame:
    """One description per department."""
    return merch_hierarchy.groupBy("prod_dept_id").agg(F.max("prod_dept_descr").alias("prod_dept_descr"))


def weekly_selloff_outliers(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Items outside the normal sell-off band, ranked by revenue within their department."""
    ranked = row_number_within(unranked_outliers(t, as_of, rules), ["prod_dept_descr"], _by_revenue(), "sales_rank")
    return conform(ranked, OUTLIERS_SCHEMA)


def unranked_outliers(t: RetailTables, as_of: date, rules: Rules = RULES) -> DataFrame:
    """Items outside the normal sell-off band, with their department's name."""
    r = rules.selloff
    return (
        _metrics_wide(t, as_of, rules)
        .filter((F.col("sell_off_pct") < r.low) | (F.col("sell_off_pct") > r.high))
        .join(department_names(t.merch_hierarchy), "prod_dept_id", "left")
    )


def _by_revenue() -> list[Column]:
    return [F.col("revenue").desc_nulls_last(), F.col("item_id").asc()]


def weekly_selloff_top_ten(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """The ten best-revenue fast sellers of each department.

    ``sales_rank`` counts all outliers of the department.  Every fast seller
    ahead of a top-ten item is itself in the top ten, so its rank there plus
    the slow sellers ahead of it give the rank without sorting them all.
    """
    r = rules.selloff
    columns = ["prod_dept_descr", "revenue", "item_id", "title", "sell_off_pct", "wos"]
    outliers = stage_result(unranked_outliers(t, as_of, rules).select(*columns), "selloff_outliers")
    fast = outliers.filter(F.col("sell_off_pct") > r.high)
    top = top_k_per_group(fast, ["prod_dept_descr"], _by_revenue(), r.top_n, "top_rank")
    slow = outliers.filter(F.col("sell_off_pct") < r.low).select(
        F.col("prod_dept_descr").alias("_dept"), F.col("revenue").alias("_revenue"), F.col("item_id").alias("_item")
    )
    ahead = (
        (F.col("_revenue") > F.col("revenue"))
        | (F.col("_revenue").isNotNull() & F.col("revenue").isNull())
        | (F.col("_revenue").eqNullSafe(F.col("revenue")) & (F.col("_item") < F.col("item_id")))
    )
    places = top.select("prod_dept_descr", "revenue", "item_id", "top_rank")
    counts = (
        slow.join(places, F.col("_dept").eqNullSafe(F.col("prod_dept_descr")) & ahead)
        .groupBy("_dept", F.col("top_rank").alias("_top"))
        .agg(F.count(F.lit(1)).alias("_ahead"))
    )
    same = F.col("_dept").eqNullSafe(F.col("prod_dept_descr")) & (F.col("_top") == F.col("top_rank"))
    ranked = top.join(counts, same, "left").withColumn(
        "sales_rank", F.col("top_rank") + F.coalesce(F.col("_ahead"), F.lit(0))
    )
    return conform(ranked, TOP_TEN_SCHEMA)


def top_ten_of(outliers: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The same top ten from outliers that are ranked already."""
    fast = outliers.filter(F.col("sell_off_pct") > rules.selloff.high)
    top = top_k_per_group(
        fast, ["prod_dept_descr"], [F.col("sales_rank").asc()], rules.selloff.top_n, "top_rank"
    )
    return conform(top, TOP_TEN_SCHEMA)


def store_department_sell_through(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES
) -> DataFrame:
    """Weekly in-store units sold against opening stock plus receipts, per store and department.

    For the reported week, ``sell_through = units_sold / (opening_units +
    receipt_units)``, NULL unless that sum is positive.  Units are in-store
    (marketplace 3), non-overring till lines; opening stock is positive on
    hand on the week's first day; receipts are the week's receiving lines.
    Rows are summed as stored.

    The three facts are projected to one shape and unioned, so a single
    aggregation (partially combined map-side) brings them to store-item
    grain; the item master is joined at that grain and a second, small
    aggregation rolls items up to departments.
    """
    start, end = reported_week(as_of)
    zero = F.lit(0).cast("bigint")

    def shaped(df: DataFrame, sold: Column, opening: Column, received: Column) -> DataFrame:
        return df.select(
            "store_id",
            "item_id",
            sold.cast("bigint").alias("units_sold"),
            opening.cast("bigint").alias("opening_units"),
            received.cast("bigint").alias("receipt_units"),
        )

    sold = t.pos_line.filter(
        (F.col("is_ovrng") == "N")
        & (F.col("mkt_plc_id") == 3)
        & F.col("bus_date").between(F.lit(start), F.lit(end))
    )
    opening = stock_rows_at(t.stock_interval, start).filter(F.col("on_hand") > 0)
    received = t.stock_movement.filter(
        (F.col("doc_type") == "RCV") & F.col("doc_date").between(F.lit(start), F.lit(end))
    )
    facts = (
        shaped(sold, F.col("qty_sold"), zero, zero)
        .unionByName(shaped(opening, zero, F.col("on_hand"), zero))
        .unionByName(shaped(received, zero, zero, F.col("qty")))
        .join(locations_of_type(t.store_location, STORE), "store_id", "left_semi")
    )
    measures = ["units_sold", "opening_units", "receipt_units"]
    per_item = facts.groupBy("store_id", "item_id").agg(*[F.sum(m).alias(m) for m in measures])
    items = merchandise_items(t.merch_item, rules.scope).select("item_id", "prod_dept_id")
    df = (
        per_item.join(items, "item_id")
        .groupBy("store_id", "prod_dept_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumn("week_start", F.lit(start))
        .withColumn(
            "sell_through",
            ratio_if_positive("units_sold", F.col("opening_units") + F.col("receipt_units")),
        )
    )
    return conform(df, SELL_THROUGH_SCHEMA)


def export_selloff_reports(outliers: DataFrame, top_ten: DataFrame, folder: str) -> tuple[str, str]:
    """Writes the top ten and the full outlier list, each sorted by department and rank."""
    from ..sources.sinks import export_delimited

    top = export_delimited(top_ten, f"{folder}/top_ten", ["prod_dept_descr", "top_rank"])
    out = export_delimited(outliers, f"{folder}/outliers", ["prod_dept_descr", "sales_rank"])
    return top, out
