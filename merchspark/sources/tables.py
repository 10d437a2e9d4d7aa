"""The retail table catalog: one lazily read DataFrame per table.

Plans take a ``RetailTables`` rather than a path, so the same logic runs on
a folder of Parquet tables, on a metastore database, or on small frames a
test builds by hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


class RetailTables:
    """Resolves table names to DataFrames, reading each one at most once."""

    def __init__(self, spark: SparkSession, resolve: Callable[[str], DataFrame]):
        self.spark = spark
        self._resolve = resolve
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "RetailTables":
        """Tables stored as ``<data_dir>/<name>.parquet``, read against declared schemas."""
        root = data_dir.rstrip("/")

        def read(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")

        return cls(spark, read)

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "RetailTables":
        """Tables registered in the session catalog under ``database``."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "RetailTables":
        """Tables given as DataFrames; a missing table is an empty frame of its schema."""

        def read(name: str) -> DataFrame:
            if name in frames:
                return frames[name]
            return spark.createDataFrame([], SCHEMAS[name])

        return cls(spark, read)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown retail table {name!r}")
        if name not in self._frames:
            self._frames[name] = self._resolve(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
