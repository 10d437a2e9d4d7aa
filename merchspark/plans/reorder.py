"""Weekly upkeep of no-reorder periods.

Plain-status books and music items must stay out of automatic reordering
until ten days past the run date (the horizon), unless a buyer exempted
them or the main DC stocks them.  Items not yet covered to the horizon get
their existing periods pushed out to it, or a new period when they have
none to extend.  The job returns the next state of the period table; run
twice on one day, it changes nothing the second time.

Every step is a semi- or anti-join on ``item_id``; the period table is
rewritten in one pass (a left join to the candidate items and a union).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, RULES, Rules
from ..functions.measures import conform
from ..operators.changes import delete_where_in, insert_rows, subtract_keys, update_where_in
from ..operators.stock import stock_rows_at
from ..sources.staging import stage_result
from ..sources.tables import RetailTables
from ..sources.uploads import load_item_ids

PERIOD_SCHEMA = "item_id bigint, sdate date, edate date, no_reord_id int"


def horizon(as_of: date, rules: Rules = RULES) -> date:
    return as_of + timedelta(days=rules.reorder.horizon_days)


def exempt_items(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Item ids buyers exempted, from the uploaded list."""
    return load_item_ids(t.upload_line, rules.uploads.reorder_exempt).select("item_id")


def dc_stocked_items(t: RetailTables, as_of: date, rules: Rules = RULES) -> DataFrame:
    """Items with positive stock at the main DC on ``as_of``."""
    return (
        stock_rows_at(t.stock_interval, as_of)
        .filter((F.col("store_id") == rules.reorder.main_dc) & (F.col("on_hand") > 0))
        .select("item_id")
    )


def _uncovered_items(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Plain-status books and music items without a period reaching the horizon, not exempt."""
    r = rules.reorder
    items = t.merch_item.filter(
        (F.col("status") == r.status) & F.col("grp_dept_id").isin(*r.groups)
    ).select("item_id")
    covered = t.no_reorder_period.filter(F.col("edate") >= F.lit(horizon(as_of, rules)))
    return subtract_keys(items, "item_id", covered, exempt_items(t, rules))


def _by_dc_stock(t: RetailTables, as_of: date, rules: Rules) -> DataFrame:
    """Uncovered, non-exempt items, each with whether the main DC stocks it (``stocked``)."""
    stocked = dc_stocked_items(t, as_of, rules).distinct().withColumn("_stocked", F.lit(True))
    return (
        _uncovered_items(t, as_of, rules)
        .join(stocked, "item_id", "left")
        .select("item_id", F.coalesce("_stocked", F.lit(False)).alias("stocked"))
    )


def no_reorder_candidates(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Items that need a no-reorder period: uncovered, not exempt, not stocked at the main DC."""
    df = subtract_keys(_uncovered_items(t, as_of, rules), "item_id", dc_stocked_items(t, as_of, rules))
    return conform(df, "item_id bigint")


def no_reorder_extensions(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Periods of candidate items ending before the horizon, with their new end date."""
    h = horizon(as_of, rules)
    df = (
        t.no_reorder_period.filter(F.col("edate") < F.lit(h))
        .join(no_reorder_candidates(t, as_of, rules), "item_id", "left_semi")
        .select("item_id", "sdate", "no_reord_id", F.col("edate").alias("old_edate"), F.lit(h).alias("new_edate"))
    )
    return conform(df, "item_id bigint, sdate date, no_reord_id int, old_edate date, new_edate date")


def no_reorder_inserts(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """New periods from the day before the run to the horizon for candidates with nothing to extend."""
    return _new_periods(t, no_reorder_candidates(t, as_of, rules), as_of, rules)


def _new_periods(t: RetailTables, candidates: DataFrame, as_of: date, rules: Rules) -> DataFrame:
    h = horizon(as_of, rules)
    extendable = t.no_reorder_period.filter(F.col("edate") < F.lit(h))
    df = subtract_keys(candidates, "item_id", extendable).select(
        "item_id",
        F.lit(as_of - timedelta(days=1)).alias("sdate"),
        F.lit(h).alias("edate"),
        F.lit(rules.reorder.new_reason).alias("no_reord_id"),
    )
    return conform(df, PERIOD_SCHEMA)


def released_items(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Uncovered, non-exempt items that the main DC now stocks."""
    return _uncovered_items(t, as_of, rules).join(dc_stocked_items(t, as_of, rules), "item_id", "left_semi")


def no_reorder_releases(t: RetailTables, as_of: date = DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Periods to drop because their item is now stocked at the main DC."""
    df = t.no_reorder_period.join(released_items(t, as_of, rules), "item_id", "left_semi")
    return conform(df, PERIOD_SCHEMA)


def no_reorder_upkeep(
    t: RetailTables, as_of: date = DEFAULT_AS_OF, release: bool = False, rules: Rules = RULES
) -> DataFrame:
    """Next state of the period table: extensions applied, new periods added.

    Candidate items' periods ending before the horizon move out to it (an
    update keyed by item), new periods are appended, and with ``release``
    the periods of items now stocked at the main DC are deleted.  Items are
    sorted into these cases once, and all changes follow from that result.
    """
    items = stage_result(_by_dc_stock(t, as_of, rules), "no_reorder_items")
    candidates = items.filter(~F.col("stocked")).select("item_id")
    h = F.lit(horizon(as_of, rules))
    periods = t.no_reorder_period.select("item_id", "sdate", "edate", "no_reord_id")
    state = update_where_in(
        periods,
        candidates,
        ["item_id"],
        {"edate": F.when(F.col("edate") < h, h).otherwise(F.col("edate"))},
    )
    if release:
        state = delete_where_in(state, items.filter("stocked"), ["item_id"])
    return conform(insert_rows(state, _new_periods(t, candidates, as_of, rules)), PERIOD_SCHEMA)
