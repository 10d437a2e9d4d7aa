"""Uploaded-file parsing, report exports and new table states."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from merchspark.sources.schemas import SCHEMAS
from merchspark.sources.sinks import export_delimited, write_table_state
from merchspark.sources.uploads import (
    UploadRejected,
    check_error_budget,
    load_item_list,
    parse_change_requests,
    parse_item_ids,
    parse_item_list,
    parse_reservation_pickups,
    parse_key_limits,
    read_delimited,
    text_file_lines,
)

from .builders import frame, rows_of


def _lines(spark, values, file_name="f.csv"):
    return frame(
        spark, "upload_line", [dict(file_name=file_name, line_no=i + 1, line=v) for i, v in enumerate(values)]
    ).select("line_no", "line")


def test_item_list_statuses(spark):
    # Made-up upload with a header, padding, a carriage return, junk and extra fields.
    lines = _lines(spark, ["item_key", " 42 \r", "", "7,8", "N/A", "-", "+5", "99999999999999999999"])
    got = {r["line_no"]: (r["item_key"], r["status"]) for r in rows_of(parse_item_list(lines))}
    assert got == {
        2: (42, "ok"), 3: (None, "ok"), 4: (None, "extra_field"), 5: (None, "bad_value"),
        6: (None, "bad_value"), 7: (5, "ok"), 8: (None, "bad_value"),
    }


def test_pickup_files_name_transaction_and_store_and_pad_short_rows(spark):
    # Made-up export.
    values = ["trans,store", "1, 20 ", "3", "4,x", "5,6,7", ",8", "+9,1"]
    lines = frame(spark, "feed_line", [dict(file_name="f.csv", line_no=i + 1, line=v) for i, v in enumerate(values)])
    got = {r["line_no"]: (r["pos_trans_id"], r["store_id"], r["status"]) for r in rows_of(parse_reservation_pickups(lines))}
    assert got == {
        2: (1, 20, "ok"), 3: (3, None, "ok"), 4: (None, None, "bad_value"), 5: (None, None, "extra_field"), 6: (None, 8, "ok"),
        7: (None, None, "bad_value"),
    }


def test_item_list_fails_at_the_error_budget(spark):
    upload = frame(
        spark, "upload_line",
        [dict(file_name="l.csv", line_no=1, line="item_key")]
        + [dict(file_name="l.csv", line_no=i + 2, line="x") for i in range(10)],
    )
    with pytest.raises(UploadRejected):
        load_item_list(upload, "l.csv", 10)
    assert check_error_budget(parse_item_list(upload.select("line_no", "line")), 11, "l.csv") == 10


def test_age_limits_are_strict_16_bit_pairs(spark):
    lines = _lines(spark, ["0,60", " 2,120 ", "7,abc", "95;100", "106,", "12", "9999999,30", "  "])
    got = {r["line_no"]: (r["key"], r["num_days"], r["valid"]) for r in rows_of(parse_key_limits(lines, "code"))}
    assert got[1] == (0, 60, True) and got[2] == (2, 120, True)
    assert all(got[i] == (None, None, False) for i in range(3, 9))


def test_change_requests_collapse_duplicates_and_flag_conflicts(spark):
    # Made-up requests: a padded duplicate, a conflicting pair, a stray header and a short row.
    lines = _lines(spark, [
        "10,1,CAN  ,0", "10,1,CAN,0", "11,2,CAN  ,0", "11,2,OPN  ,5",
        "po_id,line_num,po_stat_id,expd_recv_qty", "12,1,CAN  ", "13,1,CANCEL,0",
    ])
    got = sorted((r["line_no"], r["po_id"], r["po_stat_id"], r["status"]) for r in rows_of(parse_change_requests(lines)))
    assert got == [
        (1, 10, "CAN", "ok"), (3, 11, "CAN", "conflict"), (4, 11, "OPN", "conflict"),
        (5, None, None, "rejected"), (6, None, None, "rejected"), (7, None, None, "rejected"),
    ]


def test_item_ids_count_lines_and_skip_junk(spark):
    lines = _lines(spark, ["5", " 5 ", "", "abc", "6"])
    assert sorted((r["item_id"], r["lines"]) for r in rows_of(parse_item_ids(lines))) == [(5, 2), (6, 1)]


def test_text_file_lines_keep_file_order(spark, tmp_path):
    path = tmp_path / "upload.csv"
    path.write_text("\n".join(f"line{i}" for i in range(1, 501)) + "\n")
    got = text_file_lines(spark, str(path), "upload.csv").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got[:2]] == [(1, "line1"), (2, "line2")]
    assert len(got) == 500 and got[-1].line == "line500"


def test_export_is_sorted_and_round_trips(spark, tmp_path):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), F.lit("x|y").alias("v"))
    out = export_delimited(df, str(tmp_path / "report"), ["k"])
    back = spark.read.option("sep", "|").option("header", True).schema("k long, v string").csv(out)
    assert back.count() == 1000
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    keys = [int(line.split("|")[0]) for f in files for line in open(f).read().splitlines()[1:]]
    assert keys == sorted(keys)


def test_table_state_is_bounded_per_file_and_never_overwrites(spark, tmp_path):
    df = spark.range(0, 1050).coalesce(1)
    out = write_table_state(df, str(tmp_path / "state"), max_rows_per_file=100)
    counts = [spark.read.parquet(f).count() for f in glob.glob(os.path.join(out, "part-*.parquet"))]
    assert sum(counts) == 1050 and max(counts) <= 100
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    with pytest.raises(Exception):
        write_table_state(df, out)


def test_declared_schemas_read_the_stored_tables(spark, data_root):
    for name, schema in SCHEMAS.items():
        df = spark.read.schema(schema).parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        assert df.limit(1).count() == 1, name


def test_strict_delimited_load_fails_on_a_bad_row(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("1,60\n2,120\n")
    rows = read_delimited(spark, str(good), "prod_code smallint, num_days smallint").collect()
    assert [(r.prod_code, r.num_days) for r in rows] == [(1, 60), (2, 120)]
    bad = tmp_path / "bad.csv"
    bad.write_text("1,60\n7,abc\n")
    with pytest.raises(Exception):
        read_delimited(spark, str(bad), "prod_code smallint, num_days smallint").collect()
