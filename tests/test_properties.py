"""Property tests on generated small inputs: brute-force answers and table-change laws."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from merchspark.operators.changes import merge_update
from merchspark.operators.ranking import row_number_within
from merchspark.plans.quality import stock_interval_conflicts
from merchspark.sources.uploads import parse_change_requests

from .builders import frame, tables
from .test_quality import _brute_conflicts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = date(2016, 1, 1)

interval = st.tuples(
    st.integers(1, 2), st.integers(1, 2), st.integers(0, 12),
    st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 2),
)


@SETTINGS
@given(st.lists(interval, min_size=1, max_size=12))
def test_stock_conflicts_agree_with_brute_force(spark, raw):
    rows = [
        (s, i, BASE + timedelta(a), None if n is None else BASE + timedelta(a + n), oh)
        for s, i, a, n, oh in raw
    ]
    stock = [
        dict(store_id=s, item_id=i, inv_start_date=a, inv_end_date=b, on_hand=oh, on_order=0, inv_value=0)
        for s, i, a, b, oh in rows
    ]
    got = {
        (r["store_id"], r["item_id"], r["inv_start_date"]): (r["rows"], r["distinct_on_hand"])
        for r in stock_interval_conflicts(tables(spark, stock_interval=stock)).collect()
    }
    assert got == _brute_conflicts(rows)


request_line = st.builds(
    lambda po, ln, stat, qty, tail: f"{po},{ln},{stat},{qty}{tail}",
    st.sampled_from(["1", "2", "x"]),
    st.sampled_from(["1", "2"]),
    st.sampled_from(["CAN", "CAN  ", "OPN  ", "TOOLONG"]),
    st.sampled_from(["0", "5", ""]),
    st.sampled_from(["", ",9"]),
)


def _model(lines):
    valid, rejected = {}, []
    for no, line in enumerate(lines, start=1):
        f = line.split(",")
        ok = (
            len(f) == 4 and f[0].isdigit() and f[1].isdigit() and len(f[2]) <= 5 and f[3].isdigit()
        )
        if not ok:
            rejected.append(no)
            continue
        key = (int(f[0]), int(f[1]), f[2].rstrip(" "), int(f[3]))
        valid.setdefault(key, no)
    per_line = Counter((k[0], k[1]) for k in valid)
    out = [
        (no, k[0], k[1], k[2], k[3], "conflict" if per_line[(k[0], k[1])] > 1 else "ok")
        for k, no in valid.items()
    ]
    return sorted(out + [(no, None, None, None, None, "rejected") for no in rejected], key=lambda r: r[0])


@SETTINGS
@given(st.lists(request_line, min_size=1, max_size=10))
def test_change_requests_agree_with_a_plain_model(spark, lines):
    df = frame(spark, "upload_line", [dict(file_name="r", line_no=i + 1, line=v) for i, v in enumerate(lines)])
    got = sorted((tuple(r) for r in parse_change_requests(df.select("line_no", "line")).collect()), key=lambda r: r[0])
    assert got == _model(lines)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["OPN", "CAN  ", None])), min_size=1, max_size=8, unique_by=lambda r: r[0]),
    st.lists(st.tuples(st.integers(1, 9), st.sampled_from(["CAN", None])), max_size=5, unique_by=lambda r: r[0]),
)
def test_merge_keeps_rows_lets_source_nulls_win_and_is_idempotent(spark, target, source):
    t = spark.createDataFrame(target, "k int, s string")
    src = spark.createDataFrame(source, "k int, s string")
    once = merge_update(t, src, ["k"], ["s"])
    twice = merge_update(once, src, ["k"], ["s"])
    got = dict(tuple(r) for r in once.collect())
    expected = dict(target)
    expected.update({k: s for k, s in source if k in expected})
    assert got == expected and once.count() == len(target)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


ranked_row = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "cold", None]),
    st.one_of(st.none(), st.integers(-3, 3)),
)


@SETTINGS
@given(st.lists(ranked_row, min_size=1, max_size=60))
def test_row_numbers_within_groups_agree_with_sorting(spark, raw):
    rows = [(g, v, i) for i, (g, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "grp string, v int, id long").repartition(3)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["rn"] for r in row_number_within(df, ["grp"], order, "rn").collect()}
    expected = {}
    for g in {g for g, _, _ in rows}:
        members = sorted(
            (r for r in rows if r[0] == g),
            key=lambda r: (r[1] is None, -(r[1] or 0), r[2]),
        )
        expected.update({r[2]: n for n, r in enumerate(members, start=1)})
    assert got == expected
