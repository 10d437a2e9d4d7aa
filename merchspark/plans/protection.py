"""Price protection: what vendors owe for stock that lost value when they cut a cost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.dates import in_period, trailing_months
from ..functions.measures import conform
from ..operators.intervals import total_on_dates
from ..sources.tables import RetailTables


def price_protection_claims(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Each vendor's cost cuts of the trailing year, times the units held on the day each took effect.

    A change that was loaded twice counts once.  Stock rows with nothing on hand don't count.
    """
    after, through = trailing_months(as_of, rules.scorecard.months)
    cuts = (
        t.vendor_cost_change.where((F.col("new_cost") < F.col("old_cost")) & in_period("effective_date", after, through))
        .dropDuplicates(["change_id"])
        .join(t.merch_item.select("item_id", F.col("buy_vendor_id").alias("vendor_id")), "item_id")
    )
    # Only items with a cut need their stock history summed.
    stock = t.stock_interval.where("on_hand > 0").join(cuts.select("item_id"), "item_id", "left_semi")
    held = total_on_dates(stock, cuts, "item_id", "effective_date", F.col("on_hand"), "inv_start_date", "inv_end_date")
    claims = (
        cuts.join(held, ["item_id", "effective_date"])
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.sum("total").alias("protected_units"),
            F.sum((F.col("old_cost") - F.col("new_cost")) * F.col("total")).alias("claim_value"),
        )
        .join(t.merch_vendor.select("vendor_id", "name"), "vendor_id", "left")
    )
    return conform(claims, "vendor_id bigint, name string, changes bigint, protected_units bigint, claim_value decimal(38,2)")
