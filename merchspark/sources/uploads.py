"""Loading comma-separated files that buyers upload.

Uploaded files arrive as rows of ``(file_name, line_no, line)``, either from
the ``upload_line`` table or from text files via ``text_file_lines``.  Each
loader parses against the file's declared columns with built-in
expressions, keeps every rejected line with its reason, and never drops a
line silently.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import as_integer, as_number, field, strip_line


log = logging.getLogger(__name__)


class UploadRejected(ValueError):
    """Raised when an upload has as many bad lines as its error budget allows."""


def file_lines(upload_line: DataFrame, file_name: str) -> DataFrame:
    """``(line_no, line)`` of one uploaded file."""
    return upload_line.filter(F.col("file_name") == file_name).select("line_no", "line")


def text_file_lines(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Reads a text file as ``(file_name, line_no, line)`` with 1-based line numbers.

    Lines are numbered within each block of the file, then shifted by the
    number of lines in earlier blocks, so no task holds the whole file.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    )
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_block").agg(F.count(F.lit(1)).alias("_lines"))
    shifts = blocks.select("_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy("_place"))
    return (
        lines.withColumn("_number", within)
        .join(shifts, "_block")
        .select(F.lit(file_name).alias("file_name"), (F.col("_number") + F.col("_before")).cast("int").alias("line_no"), "line")
    )


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False) -> DataFrame:
    """Strict load of a delimited file into declared columns: any malformed row fails the job."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


def check_error_budget(lines: DataFrame, max_errors: int, what: str) -> int:
    """Counts rejected lines (``status`` other than 'ok'); fails once they reach ``max_errors``."""
    bad = lines.filter(F.col("status") != "ok").count()
    log.info("%s: %d rejected lines (error budget %d)", what, bad, max_errors)
    if bad >= max_errors:
        raise UploadRejected(f"{what}: {bad} rejected lines reach the error budget of {max_errors}")
    return bad


def parse_keys(lines: DataFrame, columns: list[str], header_lines: int = 1) -> DataFrame:
    """Tolerant parse of comma-separated 64-bit keys.

    The header is skipped.  Fields are stripped of spaces and carriage returns;
    each must be a signed integer or empty.  Short rows are padded with null
    keys.  A line of more fields than ``columns`` is 'extra_field'; one with
    anything else in a field is 'bad_value'.  Returns ``line_no``, the columns
    (null in rejected lines), and ``status``.
    """
    fields = F.split(strip_line(F.col("line")), ",", -1)
    texts = [F.coalesce(strip_line(F.get(fields, F.lit(i))), F.lit("")) for i in range(len(columns))]
    keys = [as_integer(text, "bigint") for text in texts]
    good = F.lit(True)
    for text, key in zip(texts, keys):
        good = good & ((text == "") | key.isNotNull())
    status = (
        F.when(F.size(fields) > len(columns), F.lit("extra_field"))
        .when(F.col("line").isNotNull() & good, F.lit("ok"))
        .otherwise(F.lit("bad_value"))
    )
    return lines.filter(F.col("line_no") > header_lines).select(
        F.col("line_no").cast("int").alias("line_no"),
        *[F.when(status == "ok", key).alias(name) for name, key in zip(columns, keys)],
        status.alias("status"),
    )


def parse_item_list(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Tolerant parse of a one-column item-key list: ``(line_no, item_key, status)``."""
    return parse_keys(lines, ["item_key"], header_lines)


def parse_reservation_pickups(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Tolerant parse of exported files of the transactions and stores that collected a reservation.

    Each file begins with a header, which is skipped.  Fields are stripped of
    spaces and carriage returns, and a missing or empty one is null.  A line of
    more than two fields is ``extra_field``, one with anything but 64-bit
    integers ``bad_value``; both keep their text and have no values.
    """
    fields = F.split("line", ",", -1)
    texts = [F.coalesce(strip_line(F.get(fields, F.lit(i))), F.lit("")) for i in range(2)]
    trans, store = (as_number(text, "bigint") for text in texts)
    good = ((texts[0] == "") | trans.isNotNull()) & ((texts[1] == "") | store.isNotNull())
    status = F.when(F.size(fields) > 2, "extra_field").when(good, "ok").otherwise("bad_value")
    return lines.where(F.col("line_no") > header_lines).select(
        "file_name",
        "line_no",
        "line",
        F.when(status == "ok", trans).alias("pos_trans_id"),
        F.when(status == "ok", store).alias("store_id"),
        status.alias("status"),
    )


def refused_files(lines: DataFrame, max_errors: int) -> DataFrame:
    """Files whose rejected lines reach the error budget: ``file_name`` and ``rejected``."""
    rejected = lines.where("status != 'ok'").groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    return rejected.where(F.col("rejected") >= max_errors)


def load_item_list(upload_line: DataFrame, file_name: str, max_errors: int) -> DataFrame:
    """Parses the uploaded item list and fails when rejects reach the budget."""
    parsed = parse_item_list(file_lines(upload_line, file_name))
    check_error_budget(parsed, max_errors, file_name)
    return parsed


def parse_key_limits(lines: DataFrame, kind: str) -> DataFrame:
    """Strict parse of ``key,num_days`` lines of 16-bit integers.

    Returns ``(kind, line_no, key, num_days, valid)``; a rejected line keeps its
    number with null values.
    """
    text = strip_line(F.col("line"))
    pattern = r"^([+-]?[0-9]+),([+-]?[0-9]+)$"
    key = F.regexp_extract(text, pattern, 1).try_cast("smallint")
    days = F.regexp_extract(text, pattern, 2).try_cast("smallint")
    valid = text.rlike(pattern) & key.isNotNull() & days.isNotNull()
    return lines.select(
        F.lit(kind).alias("kind"),
        F.col("line_no").cast("int").alias("line_no"),
        F.when(valid, key.cast("int")).alias("key"),
        F.when(valid, days.cast("int")).alias("num_days"),
        valid.alias("valid"),
    )


def load_age_limits(upload_line: DataFrame, code_file: str, dept_file: str) -> DataFrame:
    """Both purchase-order age-limit files, kinds 'code' and 'dept'."""
    return parse_key_limits(file_lines(upload_line, code_file), "code").unionByName(
        parse_key_limits(file_lines(upload_line, dept_file), "dept")
    )


def limit_table(limits: DataFrame, kind: str, key_name: str) -> DataFrame:
    """Valid limits of one kind as ``(key_name, num_days)``; a repeated key keeps its smallest limit."""
    return (
        limits.filter((F.col("kind") == kind) & F.col("valid"))
        .groupBy(F.col("key").alias(key_name))
        .agg(F.min("num_days").alias("num_days"))
    )


def parse_change_requests(lines: DataFrame) -> DataFrame:
    """Typed purchase-order change requests with duplicates collapsed and conflicts flagged.

    A line needs four comma-separated fields: po_id and line_num (integers),
    po_stat_id (at most five characters, trailing spaces removed) and
    expd_recv_qty (integer).  Identical requests collapse to one row that
    keeps the smallest line number; different requests for one PO line are
    all 'conflict'; unparsable lines are 'rejected'.
    """
    fields = F.split(F.col("line"), ",", -1)
    po_id = as_integer(field(fields, 0), "bigint")
    line_num = as_integer(field(fields, 1), "int")
    raw_status = field(fields, 2)
    qty = as_integer(field(fields, 3), "int")
    valid = (
        (F.size(fields) == 4)
        & po_id.isNotNull()
        & line_num.isNotNull()
        & (F.length(raw_status) <= 5)
        & qty.isNotNull()
    )
    typed = lines.select(
        F.col("line_no").cast("int").alias("line_no"),
        po_id.alias("po_id"),
        line_num.alias("line_num"),
        F.rtrim(raw_status).alias("po_stat_id"),
        qty.alias("expd_recv_qty"),
        valid.alias("_valid"),
    )
    request = ["po_id", "line_num", "po_stat_id", "expd_recv_qty"]
    distinct = (
        typed.filter("_valid")
        .groupBy(*request)
        .agg(F.min("line_no").alias("line_no"))
        .withColumn(
            "status",
            F.when(
                F.count(F.lit(1)).over(Window.partitionBy("po_id", "line_num")) > 1,
                F.lit("conflict"),
            ).otherwise(F.lit("ok")),
        )
    )
    rejected = typed.filter(~F.col("_valid")).select(
        "line_no",
        F.lit(None).cast("bigint").alias("po_id"),
        F.lit(None).cast("int").alias("line_num"),
        F.lit(None).cast("string").alias("po_stat_id"),
        F.lit(None).cast("int").alias("expd_recv_qty"),
        F.lit("rejected").alias("status"),
    )
    return distinct.select("line_no", *request, "status").unionByName(rejected)


def load_change_requests(upload_line: DataFrame, file_name: str) -> DataFrame:
    return parse_change_requests(file_lines(upload_line, file_name))


def parse_item_ids(lines: DataFrame) -> DataFrame:
    """Distinct item ids of a one-id-per-line file, with the number of lines giving each.

    A line trimmed of spaces must be one integer; other lines are skipped.
    """
    item_id = as_integer(F.trim(F.col("line")), "bigint")
    return (
        lines.select(item_id.alias("item_id"))
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def load_item_ids(upload_line: DataFrame, file_name: str) -> DataFrame:
    return parse_item_ids(file_lines(upload_line, file_name))
