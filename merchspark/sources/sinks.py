"""Report files and new table states.

Reports are delimited files sorted for people.  A table change is never
written over its input: the next state goes to a new folder, and Spark's
job commit publishes it whole (all files and ``_SUCCESS``) or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def export_delimited(
    df: DataFrame,
    path: str,
    order_by: list[str | Column],
    sep: str = "|",
    header: bool = True,
    partition_by: list[str] | None = None,
) -> str:
    """Writes ``df`` sorted by ``order_by`` as delimited text under ``path``.

    The sort is a range-partitioned global sort, so part files read in name
    order give the full sorted report.  Each value of the ``partition_by``
    columns gets a folder of its own; ``order_by`` should begin with them.
    """
    files = df.orderBy(*order_by).write.mode("errorifexists").option("sep", sep).option("header", header)
    (files.partitionBy(*partition_by) if partition_by else files).csv(path)
    return path


def write_table_state(
    df: DataFrame,
    path: str,
    max_rows_per_file: int | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Writes the next state of a table to a new folder, never over an existing one."""
    w = df.write.mode("errorifexists")
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
