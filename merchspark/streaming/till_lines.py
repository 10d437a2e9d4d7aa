"""Till lines as a stream: exactly-once ingest and running daily sales.

Nightly loads land as Parquet files in a landing folder, oldest first.  Two
Structured Streaming jobs consume them:

* ``start_ingest`` appends every line, unchanged, to a sales table
  partitioned by business date.  The file sink's commit log makes the table
  exactly-once: a stopped job restarts from its checkpoint, and readers of
  the table see only committed batches.
* ``start_daily_sales`` keeps running totals per business date, store and
  item.  Its event time is the business date with a 45-day watermark, so a
  line loaded up to 45 days late still restates its day, while older state
  is dropped.  Every micro-batch writes the restated totals it changed to
  its own folder of a change log (rewritten whole if the batch is retried),
  and ``latest_daily_sales`` reads the newest restatement of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import conform
from ..sources.schemas import SCHEMAS

LINE_SCHEMA = (
    "pos_trans_id bigint, store_id bigint, item_id bigint, bus_date date, qty_sold int, "
    "net_sales_amt decimal(18,2), coup_amt decimal(18,2), net_cost decimal(18,2), mkt_plc_id int, "
    "is_ovrng string, is_goshp_id int, resv_pickup_no bigint, load_ts timestamp_ntz"
)
DAILY_SCHEMA = (
    "bus_date date, store_id bigint, item_id bigint, units bigint, net_sales decimal(28,2), "
    "coupons decimal(28,2), cost decimal(28,2), lines bigint"
)
FILES_PER_DAY = 8  # of one batch; large days are written by this many tasks
DAILY_MEASURES = ("units", "net_sales", "coupons", "cost", "lines")


def arriving_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Till-line files of the landing folder (a path or glob) as a stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS["pos_line"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def start_ingest(
    spark: SparkSession,
    landing: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts appending arriving lines to a bus_date-partitioned table, exactly once.

    A batch writes at most ``FILES_PER_DAY`` files for each business date.
    """
    part_of_day = F.pmod(F.xxhash64("pos_trans_id", "item_id"), F.lit(FILES_PER_DAY))
    writer = (
        arriving_lines(spark, landing, files_per_batch)
        .repartition("bus_date", part_of_day)
        .writeStream.format("parquet")
        .partitionBy("bus_date")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def loaded_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed contents of an ingested sales table."""
    return conform(spark.read.schema(SCHEMAS["pos_line"]).parquet(table_dir), LINE_SCHEMA)


def daily_totals(lines: DataFrame, lateness: str = "45 days") -> DataFrame:
    """Running totals per business date, store and item, with a watermark on the business date."""
    return (
        lines.withColumn("event_time", F.col("bus_date").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .groupBy("event_time", "bus_date", "store_id", "item_id")
        .agg(
            F.sum("qty_sold").alias("units"),
            F.sum("net_sales_amt").alias("net_sales"),
            F.sum("coup_amt").alias("coupons"),
            F.sum("net_cost").alias("cost"),
            F.count(F.lit(1)).alias("lines"),
        )
        .drop("event_time")
    )


def start_daily_sales(
    spark: SparkSession,
    landing: str,
    changes_dir: str,
    checkpoint_dir: str,
    lateness: str = "45 days",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the running daily totals; each batch writes the keys it restated."""

    def write_restatements(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .parquet(f"{changes_dir}/batch={batch_id:012d}")
        )

    writer = (
        daily_totals(arriving_lines(spark, landing, files_per_batch), lateness)
        .writeStream.outputMode("update")
        .foreachBatch(write_restatements)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def latest_daily_sales(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The newest restatement of every (business date, store, item) in the change log."""
    log = spark.read.parquet(f"{changes_dir}/batch=*")
    latest = log.groupBy("bus_date", "store_id", "item_id").agg(
        F.max_by(F.struct(*DAILY_MEASURES), F.col("batch_id")).alias("m")
    )
    df = latest.select(
        "bus_date", "store_id", "item_id",
        F.col("m.units").alias("units"),
        F.col("m.net_sales").alias("net_sales"),
        F.coalesce(F.col("m.coupons"), F.lit(0)).alias("coupons"),
        F.coalesce(F.col("m.cost"), F.lit(0)).alias("cost"),
        F.col("m.lines").alias("lines"),
    )
    return conform(df, DAILY_SCHEMA)
