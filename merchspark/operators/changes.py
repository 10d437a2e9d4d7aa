"""Table changes as functions from one table state to the next.

Plain Parquet has no UPDATE or MERGE, so each change returns the next
state as a DataFrame; callers write it to a new location.  All of them are
joins that keep the target's rows and partitioning key, so a change costs
one shuffle (or none, when the change set is small enough to broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCHED = "__matched"


def merge_update(target: DataFrame, source: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Sets ``cols`` of target rows matched by ``source`` on ``keys``; never inserts.

    ``source`` must hold at most one row per key.  A NULL in the source wins
    over the target value: the match marker, not ``coalesce``, decides.
    """
    src = source.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in cols]).withColumn(
        _MATCHED, F.lit(True)
    )
    joined = target.join(src, keys, "left")
    hit = F.col(_MATCHED).isNotNull()
    return joined.select(
        *[
            (F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)) if c in cols else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def update_where_in(
    target: DataFrame, keys_df: DataFrame, keys: list[str], values: dict[str, Column]
) -> DataFrame:
    """Sets columns to ``values`` on target rows whose keys appear in ``keys_df``."""
    marks = keys_df.select(*keys).distinct().withColumn(_MATCHED, F.lit(True))
    joined = target.join(marks, keys, "left")
    hit = F.col(_MATCHED).isNotNull()
    return joined.select(
        *[
            (F.when(hit, values[c]).otherwise(F.col(c)) if c in values else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def delete_where_in(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Removes target rows whose keys appear in ``keys_df``."""
    return target.join(keys_df.select(*keys), keys, "left_anti")


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Appends ``rows`` (by column name) to the target."""
    return target.unionByName(rows.select(*target.columns))


def subtract_keys(df: DataFrame, key: str | list[str], *exclusions: DataFrame) -> DataFrame:
    """Successive set differences on ``key`` that keep the survivors' duplicates."""
    keys = [key] if isinstance(key, str) else key
    for ex in exclusions:
        df = df.join(ex.select(*keys), keys, "left_anti")
    return df
