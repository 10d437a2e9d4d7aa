"""Named intermediate results shared by several outputs of one run.

A run that writes several outputs from one stage (a cancel file, a review
report and a new table state, say) writes that stage once to the cluster's
shared checkpoint folder and reads it back.  Every output then sees the
same snapshot, the stage is computed once, and a lost executor costs a
re-read rather than a recomputation of the whole lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from ..session import remove_folder, run_folder

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_BLOCKS: list[list[DataFrame]] = []


def stage_result(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Writes ``df`` under a fresh folder of ``spark.checkpoint.dir`` and returns it read back.

    A task that writes or reads arrays holds a whole row group of them, which
    Parquet closes after a hundred rows at the earliest.  For rows of megabytes,
    ``rows_at_once`` says after how many rows to close it.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "stages")
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(f"{folder}/{name}")
    staged = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    _FOLDERS[staged] = folder
    for block in _BLOCKS[-1:]:
        block.append(staged)
    return staged


def drop_stage(staged: DataFrame) -> None:
    """Removes the files of a staged result that nothing will read again."""
    remove_folder(staged.sparkSession, _FOLDERS.pop(staged))


@contextmanager
def stages_removed() -> Iterator[None]:
    """Removes at its end what was staged within it, for runs that have written all their results by then.

    Without it, staged results stay until this Python process ends.
    """
    _BLOCKS.append([])
    try:
        yield
    finally:
        for staged in _BLOCKS.pop():
            if staged in _FOLDERS:
                drop_stage(staged)
