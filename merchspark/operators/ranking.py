"""Ranking within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import stage_result


def row_number_within(
    df: DataFrame, partition: list[str], order: list[Column], name: str, number_type: str = "int"
) -> DataFrame:
    """Adds a 1-based row number within each partition in ``order``.

    ``order`` must be a total order within a group (end it with a key) so
    the numbers are reproducible.

    A plain window would gather each group into one task, and one group (a
    department holding a third of all items, say) can be most of the data.
    Rows are instead range-partitioned on (group, order), so a large group
    spans several tasks.  Each task numbers its sorted rows by position, and
    the numbered rows are written once to the shared checkpoint folder, so
    every later reader sees the same task split even if an executor is lost.
    A small table of per-task group counts (at most one row per group plus
    one per task, since a group's rows are contiguous in the range order)
    turns those positions into numbers within the whole group.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(p) for p in partition]
    spread = stage_result(
        df.repartitionByRange(parts, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "ranked_rows",
    )
    earlier_tasks = Window.partitionBy(*partition).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        spread.groupBy("_task", *partition)
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier_tasks), F.lit(0)))
        .select(
            F.col("_task").alias("_of_task"),
            *[F.col(p).alias(f"_of_{i}") for i, p in enumerate(partition)],
            "_first",
            "_before",
        )
    )
    same = F.col("_task") == F.col("_of_task")
    for i, p in enumerate(partition):
        same = same & F.col(p).eqNullSafe(F.col(f"_of_{i}"))
    return (
        spread.join(offsets, same, "left")
        .withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast(number_type))
        .drop("_task", "_pos", "_of_task", "_first", "_before", *[f"_of_{i}" for i in range(len(partition))])
    )


def top_k_per_group(
    df: DataFrame, partition: list[str], order: list[Column], k: int, name: str
) -> DataFrame:
    """Best ``k`` rows of each group with their rank.

    Written as a window ``row_number <= k`` so Spark plans a per-partition
    group limit before the window's shuffle: each task forwards at most
    ``k`` rows per group, so even a group holding most rows sends only
    ``k`` rows per task to the final ranking.
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
    return ranked.filter(F.col(name) <= k)
