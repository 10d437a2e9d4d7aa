"""No-reorder upkeep jobs over the tables stored under ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF, RULES
from ..plans import reorder
from ..sources.sinks import write_table_state
from ..sources.tables import RetailTables


def _t(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables.at(spark, data_dir)


def no_reorder_candidates(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Items that need a no-reorder period."""
    return reorder.no_reorder_candidates(_t(spark, data_dir), as_of)


def no_reorder_extensions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Periods whose end moves out to the horizon."""
    return reorder.no_reorder_extensions(_t(spark, data_dir), as_of)


def no_reorder_inserts(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """New periods for candidates with nothing to extend."""
    return reorder.no_reorder_inserts(_t(spark, data_dir), as_of)


def no_reorder_releases(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Periods of items now stocked at the main DC."""
    return reorder.no_reorder_releases(_t(spark, data_dir), as_of)


def no_reorder_upkeep(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Next state of the period table after the weekly upkeep."""
    return reorder.no_reorder_upkeep(_t(spark, data_dir), as_of)


def no_reorder_upkeep_release(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Weekly upkeep that also drops periods of items now stocked at the main DC."""
    return reorder.no_reorder_upkeep(_t(spark, data_dir), as_of, release=True)


def no_reorder_upkeep_run(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date = DEFAULT_AS_OF, release: bool = False
) -> str:
    """Writes the next period table to ``out_dir``, at most 163,000 rows per file."""
    state = reorder.no_reorder_upkeep(_t(spark, data_dir), as_of, release=release)
    return write_table_state(state, out_dir, max_rows_per_file=RULES.reorder.max_rows_per_file)
