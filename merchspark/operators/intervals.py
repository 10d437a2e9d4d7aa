"""Values that hold from one date to another, looked up on many dates at once.

A row that holds for a while adds its value on its first day and takes it away
after its last.  Summed by day, these steps give the total on any date as a
running sum, so dates never meet the intervals one by one, and a key has at
most one row a day, however many intervals it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_on_dates(
    intervals: DataFrame, dates: DataFrame, key: str, date: str, value: Column, start: str, end: str
) -> DataFrame:
    """The sum of ``value`` over the intervals that hold each distinct ``key`` and ``date`` of ``dates``, as ``total``.

    Both ends belong to an interval, and a null end never holds.  Dates that no
    interval holds have a total of 0.
    """
    held = intervals.where((F.col(end) >= F.col(start)) & value.isNotNull())
    steps = held.select(
        F.col(key),
        F.inline(
            F.array(
                F.struct(F.col(start).alias(date), value.cast("bigint").alias("step")),
                F.struct(F.date_add(end, 1).alias(date), (-value.cast("bigint")).alias("step")),
            )
        ),
        F.lit(False).alias("asked"),
    )
    asked = dates.select(key, date, F.lit(0).cast("bigint").alias("step"), F.lit(True).alias("asked"))
    by_day = steps.unionByName(asked).groupBy(key, date).agg(F.sum("step").alias("step"), F.max("asked").alias("asked"))
    total = F.sum("step").over(Window.partitionBy(key).orderBy(date))
    return by_day.withColumn("total", total).where("asked").select(key, date, "total")
