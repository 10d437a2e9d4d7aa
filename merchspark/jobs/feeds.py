"""Jobs that load files from other systems, over the tables stored under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import RULES
from ..plans import feeds
from ..sources.sinks import export_delimited, write_table_state
from ..sources.staging import stage_result, stages_removed
from ..sources.tables import RetailTables
from ..sources.uploads import refused_files


def till_resend_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and values of every till line that stores sent again."""
    return feeds.till_resend_load(RetailTables.at(spark, data_dir))


@stages_removed()
def till_resend_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the new till lines as a table, and malformed and unknown ones with their text to a quarantine."""
    lines = stage_result(feeds.checked_till_lines(RetailTables.at(spark, data_dir)), "checked_till_lines")
    new = lines.where("status = 'new'").select("line_id", *feeds.LINE_COLUMNS)
    held = lines.where("status not in ('new', 'loaded')").select("line_id", "status", "line")
    return {
        "new": write_table_state(new, f"{out_dir}/new", partition_by=["bus_date"]),
        "quarantine": write_table_state(held, f"{out_dir}/quarantine"),
    }


def reservation_pickup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation pickups by the exported files, the tills, or both."""
    return feeds.reservation_pickup_reconciliation(RetailTables.at(spark, data_dir))


def reservation_pickup_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the comparison, the rejected lines with their reason and text, and the refused files."""
    t = RetailTables.at(spark, data_dir)
    lines = feeds.exported_pickups(t)
    rejected = lines.where("status != 'ok'").select("file_name", "line_no", "status", "line")
    return {
        "pickups": write_table_state(feeds.reservation_pickup_reconciliation(t), f"{out_dir}/pickups"),
        "rejected": export_delimited(rejected, f"{out_dir}/rejected", ["file_name", "line_no"]),
        "refused": export_delimited(refused_files(lines, RULES.uploads.max_errors), f"{out_dir}/refused", ["file_name"]),
    }
