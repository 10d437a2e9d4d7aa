"""Data-quality reviews against brute-force answers on small hand-built tables."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import date, datetime

from merchspark.plans.catalog import hierarchy_orphan_items
from merchspark.plans.quality import (
    dangling_till_lines,
    identical_till_lines,
    late_line_restatement,
    stock_interval_conflicts,
)

from .builders import item, rows_of, store, tables

D = date
OPEN = date(9999, 12, 31)


def _brute_conflicts(rows):
    keyed = list(enumerate(rows))
    hit = set()
    for (i, a), (j, b) in itertools.permutations(keyed, 2):
        ea, eb = a[3] or OPEN, b[3] or OPEN
        if a[:2] == b[:2] and a[2] <= eb and b[2] <= ea:
            hit.add(a[:3])
    out = {}
    for k in hit:
        same = [r for r in rows if r[:3] == k]
        out[k] = (len(same), len({r[4] for r in same}))
    return out


def test_stock_conflicts_match_brute_force(spark):
    rows = [
        (1, 1, D(2016, 1, 1), D(2016, 1, 31), 5),
        (1, 1, D(2016, 1, 31), D(2016, 2, 10), 6),   # touches the first on its last day
        (1, 1, D(2016, 3, 1), D(2016, 3, 5), 1),
        (1, 1, D(2016, 3, 6), None, 2),              # open-ended, after a gap
        (1, 1, D(2016, 4, 1), D(2016, 4, 2), 3),     # inside the open-ended row
        (2, 1, D(2016, 1, 1), D(2016, 1, 5), 4),
        (2, 1, D(2016, 1, 1), D(2016, 1, 5), 4),     # exact repeat
        (2, 1, D(2016, 1, 1), D(2016, 1, 9), 8),     # same start, other on_hand
        (3, 1, D(2016, 1, 1), D(2016, 1, 5), 1),
        (3, 1, D(2016, 1, 6), D(2016, 1, 9), 1),     # adjacent, no overlap
        (3, 2, D(2015, 1, 1), D(2020, 1, 1), 1),
        (3, 2, D(2016, 1, 1), D(2016, 1, 2), 1),     # nested
    ]
    stock = [
        dict(store_id=s, item_id=i, inv_start_date=a, inv_end_date=b, on_hand=oh, on_order=0, inv_value=0)
        for s, i, a, b, oh in rows
    ]
    got = {
        (r["store_id"], r["item_id"], r["inv_start_date"]): (r["rows"], r["distinct_on_hand"])
        for r in rows_of(stock_interval_conflicts(tables(spark, stock_interval=stock)))
    }
    assert got == _brute_conflicts(rows)
    assert (3, 1, D(2016, 1, 1)) not in got and (2, 1, D(2016, 1, 1)) in got


def _line(trans, store_id, item_id, day, loaded, qty=1, amt=1, coup=None):
    return dict(pos_trans_id=trans, store_id=store_id, item_id=item_id, bus_date=day, qty_sold=qty,
                net_sales_amt=amt, coup_amt=coup, net_cost=None, mkt_plc_id=None, is_ovrng="N",
                is_goshp_id=0, load_ts=loaded)


def test_identical_lines_treat_null_as_equal(spark):
    a = _line(1, 9001, 1, D(2016, 1, 1), datetime(2016, 1, 2, 2))
    b = _line(2, 9001, 1, D(2016, 1, 1), datetime(2016, 1, 2, 2))
    got = rows_of(identical_till_lines(tables(spark, pos_line=[a, a, a, b])))
    assert [(r["pos_trans_id"], r["copies"]) for r in got] == [(1, 3)]


def test_different_lines_with_equal_hashes_are_not_identical(spark):
    # The hash passes over NULLs, so a value that moves to the next column leaves it as it is.
    a = dict(_line(1, 5, None, D(2016, 1, 1), datetime(2016, 1, 2, 2)))
    b = dict(a, store_id=None, item_id=5)
    lines = tables(spark, pos_line=[a, b, b])
    hashes = lines.pos_line.selectExpr("xxhash64(*) AS h").distinct().count()
    got = rows_of(identical_till_lines(lines))
    assert hashes == 1 and [(r["store_id"], r["item_id"], r["copies"]) for r in got] == [(None, 5, 2)]


def test_late_lines_per_business_date(spark):
    lines = [
        _line(1, 9001, 1, D(2016, 1, 1), datetime(2016, 1, 2, 3), qty=2, amt=10),   # next night: on time
        _line(2, 9001, 1, D(2016, 1, 1), datetime(2016, 1, 3, 0, 5), qty=3, amt=7),  # two days: late
        _line(3, 9001, 1, D(2016, 1, 1), datetime(2016, 2, 14), qty=-1, amt=-2),     # 44 days: late
        _line(4, 9001, 1, D(2016, 1, 5), datetime(2016, 1, 6, 1)),
    ]
    got = rows_of(late_line_restatement(tables(spark, pos_line=lines)))
    assert len(got) == 1
    r = got[0]
    assert (r["bus_date"], r["late_lines"], r["late_units"], str(r["late_net_sales"]), r["all_lines"]) == (
        D(2016, 1, 1), 2, 2, "5.00", 3,
    )


def test_dangling_lines_count_unknown_items_and_stores(spark):
    lines = [
        _line(1, 9001, 1, D(2016, 1, 1), None),
        _line(2, 9999, 1, D(2016, 1, 1), None),   # unknown store
        _line(3, 9001, 77, D(2016, 1, 1), None),  # unknown item
        _line(3, 9999, 77, D(2016, 1, 1), None),  # both
        _line(3, 9999, 77, D(2016, 1, 1), None),  # both, repeated
        _line(4, 9001, 1, D(2016, 1, 2), None),
    ]
    t = tables(spark, pos_line=lines, merch_item=[item(1)], store_location=[store(9001)])
    got = [(r["bus_date"], r["unknown_item_lines"], r["unknown_store_lines"]) for r in rows_of(dangling_till_lines(t))]
    assert got == [(D(2016, 1, 1), 3, 3)]


def test_hierarchy_orphans(spark):
    h = dict(prod_cat2_key=100, prod_code=1, prod_code_descr="P", prod_cat1_key=10, prod_cat1_descr="C1",
             prod_cat2_descr=None, prod_dept_id=117, prod_dept_descr="D", grp_dept_id=5, grp_dept_descr="G")
    items = [item(1), item(2, prod_cat2_key=555), item(3, prod_dept_id=6), item(4, grp_dept_id=19)]
    got = Counter((r["item_id"], r["problem"]) for r in rows_of(hierarchy_orphan_items(tables(spark, merch_item=items, merch_hierarchy=[h]))))
    assert got == Counter({(2, "missing"): 1, (3, "mismatch"): 1, (4, "mismatch"): 1})
