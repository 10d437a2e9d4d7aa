"""Advertising money that vendors pay or secure for adverts.

An advert-agreement row carries its claims and secured funds as arrays.
The fund-line view expands each row to every claim-fund combination and
sorts the money into six measures, as the scorecard always has.  The
vendor total counts each claim and fund once; it is computed on each row
with array functions, so no combination is ever materialised and no row
leaves its partition before the vendor aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.dates import in_period, trailing_months
from ..functions.measures import conform, line_revenue, ratio_if_positive, sum_where
from ..sources.tables import RetailTables

MONEY_SUM = "decimal(28,2)"
FUND_LINES_SCHEMA = (
    "adv_id bigint, rtp_id bigint, vendor_id bigint, prod_dept_id int, adv_clm_id bigint, "
    "placement_funds decimal(28,2), non_placement_funds decimal(28,2), "
    "secured_placement_funds decimal(28,2), secured_non_placement_funds decimal(28,2), "
    "total_rda decimal(28,2), total_co_op decimal(28,2)"
)
MEASURES = (
    "placement_funds", "non_placement_funds", "secured_placement_funds",
    "secured_non_placement_funds", "total_rda", "total_co_op",
)


def qualifying_agreements(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Agreements of adverts starting in the trailing year, approved, with vendor and department."""
    after, through = trailing_months(as_of, rules.scorecard.months)
    return t.ad_agreement.filter(
        in_period("adv_sdate", after, through)
        & F.col("rtp_stat_id").isin(*rules.scorecard.agreement_statuses)
        & F.col("vendor_id").isNotNull()
        & F.col("prod_dept_id").isNotNull()
    )


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(MONEY_SUM)


def advertising_fund_lines(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """One row per claim-fund combination of each agreement, with six fund measures."""
    rows = (
        qualifying_agreements(t, as_of, rules)
        .select("adv_id", "rtp_id", "vendor_id", "prod_dept_id", F.explode_outer("claims").alias("c"), "funds")
        .select("*", F.explode_outer("funds").alias("f"))
    )
    ct, camt = F.col("c.fund_type_id"), F.col("c.clm_amt")
    ft, famt = F.col("f.fund_type_id"), F.col("f.fund_amt")
    no_claim = F.col("c.adv_clm_id").isNull()
    placement = _or_zero(F.when(ct == 2, camt))
    secured_placement = _or_zero(F.when((ft == 2) & no_claim, famt))
    df = rows.select(
        "adv_id", "rtp_id", "vendor_id", "prod_dept_id",
        F.col("c.adv_clm_id").alias("adv_clm_id"),
        placement.alias("placement_funds"),
        _or_zero(F.when(ct.isin(1, 3, 4), camt)).alias("non_placement_funds"),
        secured_placement.alias("secured_placement_funds"),
        _or_zero(F.when(ft.isin(3, 4) & ct.isNull(), famt)).alias("secured_non_placement_funds"),
        (placement + secured_placement).alias("total_rda"),
        (_or_zero(F.when(ct == 1, camt)) + _or_zero(F.when((ft == 1) & no_claim, famt))).alias("total_co_op"),
    )
    return conform(df, FUND_LINES_SCHEMA)


def _array_total(arr: Column, keep, amount: str) -> Column:
    """Sum of ``amount`` over array elements meeting ``keep``; 0 for none."""
    zero = F.lit(0).cast(MONEY_SUM)
    return F.aggregate(
        F.filter(arr, keep), zero, lambda acc, x: (acc + F.coalesce(x[amount], F.lit(0))).cast(MONEY_SUM)
    )


def agreement_ad_money(agreements: DataFrame) -> DataFrame:
    """Money of each agreement row with every claim and fund counted once.

    Claims of type 1-4 count by amount.  Funds of type 1 or 2 count when the
    row has no claim; funds of type 3 or 4 count when it has no claim with a
    known type.
    """
    claims, funds = F.col("claims"), F.col("funds")
    claimed = _array_total(claims, lambda c: c["fund_type_id"].isin(1, 2, 3, 4), "clm_amt")
    no_claims = F.size(claims) == 0
    untyped_only = F.forall(claims, lambda c: c["fund_type_id"].isNull())
    fund12 = F.when(no_claims, _array_total(funds, lambda f: f["fund_type_id"].isin(1, 2), "fund_amt"))
    fund34 = F.when(untyped_only, _array_total(funds, lambda f: f["fund_type_id"].isin(3, 4), "fund_amt"))
    return agreements.select(
        "adv_id", "rtp_id", "vendor_id",
        (claimed + _or_zero(fund12) + _or_zero(fund34)).cast(MONEY_SUM).alias("ad_money"),
    )


def vendor_advertising_totals(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Trailing-year advertising money per vendor, each claim and fund counted once."""
    df = (
        agreement_ad_money(qualifying_agreements(t, as_of, rules))
        .groupBy("vendor_id")
        .agg(F.sum("ad_money").alias("ad_funds"))
    )
    return conform(df, "vendor_id bigint, ad_funds decimal(28,2)")


def vendor_advertising_totals_as_written(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES
) -> DataFrame:
    """The older total: the six measures summed over claim-fund combinations.

    Subtotals are added to their parts and combinations repeat amounts; kept
    so the older figure can be reproduced next to the corrected one.
    """
    lines = advertising_fund_lines(t, as_of, rules)
    total = sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0]))
    df = lines.groupBy("vendor_id").agg(F.sum(total).alias("ad_funds"))
    return conform(df, "vendor_id bigint, ad_funds decimal(28,2)")


def advert_sales_lift(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Sales of the paying vendor's department during each finished advert, against as many days just before.

    Till lines are summed by vendor, department, and day first.  Each advert
    then looks up its own days, so lines and adverts never meet in pairs.
    """
    adverts = qualifying_agreements(t, as_of, rules).where(F.col("adv_edate") <= F.lit(as_of))
    length = F.datediff("adv_edate", "adv_sdate") + 1
    days = adverts.where("adv_edate >= adv_sdate").select(
        "adv_id", "rtp_id", "vendor_id", "prod_dept_id", "adv_sdate",
        F.explode(F.sequence(F.date_sub("adv_sdate", length), "adv_edate")).alias("bus_date"),
    )
    daily = (
        t.pos_line.where((F.col("is_ovrng") == "N") & (F.col("bus_date") <= F.lit(as_of)))
        .groupBy("item_id", "bus_date")
        .agg(F.sum("qty_sold").alias("units"), F.sum(line_revenue()).alias("revenue"))
        .join(t.merch_item.select("item_id", F.col("buy_vendor_id").alias("vendor_id"), "prod_dept_id"), "item_id")
        .groupBy("vendor_id", "prod_dept_id", "bus_date")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    running = F.col("bus_date") >= F.col("adv_sdate")
    sales = days.join(daily, ["vendor_id", "prod_dept_id", "bus_date"]).groupBy("adv_id", "rtp_id").agg(
        *[sum_where(when, measure).alias(f"{kind}_{measure}") for kind, when in (("advert", running), ("prior", ~running)) for measure in ("units", "revenue")]
    )
    money = agreement_ad_money(adverts).select("adv_id", "rtp_id", F.col("ad_money").alias("ad_funds"))
    measures = ["advert_units", "prior_units", "advert_revenue", "prior_revenue"]
    lifted = (
        adverts.select("adv_id", "rtp_id", "vendor_id", "prod_dept_id")
        .join(sales, ["adv_id", "rtp_id"], "left")
        .withColumns({m: _or_zero(F.col(m)) for m in measures})
        .withColumn("lift", ratio_if_positive("advert_revenue", "prior_revenue"))
        .join(money, ["adv_id", "rtp_id"])
    )
    return conform(
        lifted,
        "adv_id bigint, rtp_id bigint, vendor_id bigint, prod_dept_id int, advert_units bigint, prior_units bigint, "
        "advert_revenue decimal(28,2), prior_revenue decimal(28,2), lift double, ad_funds decimal(28,2)",
    )
