"""Item enrichment, upload loads, receipts and data-quality jobs over ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..plans import catalog, quality, receiving
from ..sources.sinks import export_delimited, write_table_state
from ..sources.tables import RetailTables


def _t(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables.at(spark, data_dir)


def item_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant load of the uploaded item list; fails at the error budget."""
    return catalog.item_list_load(_t(spark, data_dir))


def item_list_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the uploaded item list, and its rejected lines with their text and reason.

    The rejected lines are written first, so they are there for the sender
    when the load fails at the error budget.
    """
    t = _t(spark, data_dir)
    return {
        "rejected": export_delimited(catalog.rejected_item_list_lines(t), f"{out_dir}/rejected", ["line_no"]),
        "items": write_table_state(catalog.item_list_load(t).filter("status = 'ok'"), f"{out_dir}/items"),
    }


def po_age_limits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the two uploaded age-limit files."""
    return catalog.po_age_limits_load(_t(spark, data_dir))


def po_change_requests_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and check of the uploaded PO change requests."""
    return catalog.po_change_requests_load(_t(spark, data_dir))


def reorder_exemptions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exempted item ids from the uploaded list."""
    return catalog.reorder_exemptions_load(_t(spark, data_dir))


def item_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy descriptions and return-vendor name of the uploaded item list."""
    return catalog.item_enrichment(_t(spark, data_dir))


def item_fact_sheet(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Everything a buyer looks up about an item, on one line."""
    return catalog.item_fact_sheet(_t(spark, data_dir), as_of)


def item_fact_sheet_export(spark: SparkSession, data_dir: str, out_dir: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Writes the fact sheets as a delimited UTF-8 file sorted by item; codes keep their leading zeros."""
    return export_delimited(catalog.item_fact_sheet(_t(spark, data_dir), as_of), out_dir, ["item_id"])


def hierarchy_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose category keys do not resolve, or resolve elsewhere."""
    return catalog.hierarchy_orphan_items(_t(spark, data_dir))


def outside_vendor_receipts(
    spark: SparkSession, data_dir: str, start: date = date(2015, 6, 8), end: date = DEFAULT_AS_OF
) -> DataFrame:
    """Receipt value from outside vendors per PO line with a new-release flag."""
    return receiving.outside_vendor_receipts(_t(spark, data_dir), start, end)


def identical_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines identical in every column that occur more than once."""
    return quality.identical_till_lines(_t(spark, data_dir))


def stock_interval_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows whose interval overlaps another of the same location and item."""
    return quality.stock_interval_conflicts(_t(spark, data_dir))


def dangling_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, till lines with an unknown item or store."""
    return quality.dangling_till_lines(_t(spark, data_dir))


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, lines loaded late and what they add."""
    return quality.late_line_restatement(_t(spark, data_dir))


def item_store_reach_approx(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct selling stores per item over the trailing year."""
    return quality.item_store_reach_approx(_t(spark, data_dir), as_of)
