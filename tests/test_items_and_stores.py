"""Fact sheets, order proposals, repaired stock history, and store groups on hand-built rows."""

from __future__ import annotations

import csv
import glob
import os
import random
from datetime import date, timedelta

import pytest

from merchspark.jobs.catalog import item_fact_sheet, item_fact_sheet_export
from merchspark.jobs.replenishment import purchase_order_proposals, purchase_order_proposals_export
from merchspark.jobs.stock import stock_history_repair, stock_history_repair_run
from merchspark.plans import catalog
from merchspark.plans.clusters import store_clusters, store_mixes
from merchspark.plans.planning import purchase_order_proposals as proposals
from merchspark.plans.stock_history import stock_history_repair as repaired
from merchspark.sources.tables import RetailTables

from .builders import AS_OF, dc, item, money, rows_of, store, tables

FOREVER = date(9999, 12, 31)
VALUES = ("on_hand", "on_order", "inv_value", "tg_prc")


def sale(trans: int, store_id: int, item_id: int, qty: int = 1, day: date = date(2016, 6, 1), **kw) -> dict:
    return dict(pos_trans_id=trans, store_id=store_id, item_id=item_id, bus_date=day, qty_sold=qty, net_sales_amt=5,
                coup_amt=0, mkt_plc_id=3, is_ovrng="N", is_goshp_id=0) | kw


def stock(store_id: int, item_id: int, on_hand: int, start: date = date(2016, 1, 1), end: date | None = FOREVER) -> dict:
    return dict(store_id=store_id, item_id=item_id, inv_start_date=start, inv_end_date=end, on_hand=on_hand, on_order=0, inv_value=0)


def order(po_id: int, item_id: int, expected: int, header: str = "OPN", line: str = "OPN") -> dict:
    return dict(po_id=po_id, line_num=1, item_id=item_id, expd_recv_qty=expected, po_hdr_stat_id=header, po_stat_id=line)


def _by_day(rows: list[dict], first: date, days: int) -> dict:
    """The values of each location, item and day, found day by day."""
    found = {}
    for day in (first + timedelta(days=n) for n in range(days)):
        for r in rows:
            if r["inv_start_date"] <= day <= (r["inv_end_date"] or FOREVER):
                rank = (r["inv_start_date"], *((r[v] is not None, r[v] or 0) for v in VALUES))
                key = r["store_id"], r["item_id"], day
                found[key] = max(found.get(key, (rank, ())), (rank, tuple(r[v] for v in VALUES)))
    return {key: values for key, (_, values) in found.items()}


def test_repaired_history_has_the_newest_row_of_each_day(spark):
    dice, first = random.Random(6), date(2016, 1, 1)
    rows = []
    for _ in range(400):
        start = first + timedelta(days=dice.randrange(60))
        end = dice.choice([None, *[start + timedelta(days=dice.randint(-3, 25))] * 9])
        rows.append(dict(store_id=dice.randint(1, 4), item_id=dice.randint(1, 6), inv_start_date=start, inv_end_date=end,
                         on_hand=dice.randint(0, 2), on_order=dice.randint(0, 1), inv_value=money(dice.randint(0, 1)),
                         tg_prc=dice.choice([None, money(1), money(2)])))
    result = repaired(tables(spark, stock_interval=rows + rows[:50]))
    got = rows_of(result)
    assert _by_day(got, first, 100) == _by_day(rows, first, 100)
    assert len({(r["store_id"], r["item_id"], r["inv_start_date"]) for r in got}) == len(got)
    for one in got:
        for other in got:
            if one is not other and (one["store_id"], one["item_id"]) == (other["store_id"], other["item_id"]):
                assert one["inv_end_date"] < other["inv_start_date"] or other["inv_end_date"] < one["inv_start_date"]
                adjacent = one["inv_end_date"] < FOREVER and one["inv_end_date"] + timedelta(days=1) == other["inv_start_date"]
                assert not adjacent or any(one[v] != other[v] for v in VALUES)
    again = rows_of(repaired(RetailTables.from_frames(spark, stock_interval=result)))
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert repaired(tables(spark)).count() == 0


def test_orders_cover_what_stock_and_open_orders_do_not(spark):
    t = tables(
        spark,
        merch_item=[item(i, status="P", cost=2, buy_vendor_id=i % 2) for i in range(1, 6)]
        + [item(6, status="A"), item(7, status="P", availability="NOT AVAILABLE"), item(8, status="P", grp_dept_id=13), item(9, status="P", cost=None)],
        pos_line=[sale(1, 1, i, 10) for i in range(1, 10)] + [sale(2, 1, 1, 5, date(2016, 5, 9)), sale(3, 1, 1, 5, is_ovrng="Y")],
        stock_interval=[stock(1, 1, 3), stock(7100, 1, 1), stock(1, 2, -4), stock(1, 3, 10), stock(1, 9, 99, end=None)],
        po_line=[order(1, 1, 2), order(2, 1, 50, header="CLS"), order(3, 1, 50, line="CAN "), order(4, 2, -1), order(5, 9, 1)],
        no_reorder_period=[dict(item_id=4, sdate=AS_OF, edate=None, no_reord_id=1), dict(item_id=5, sdate=date(2016, 1, 1), edate=date(2016, 6, 6), no_reord_id=1)],
    )
    got = {r["item_id"]: (r["vendor_id"], r["stock"], r["on_order"], r["order_qty"], r["order_value"]) for r in rows_of(proposals(t, AS_OF))}
    assert got == {1: (1, 4, 2, 4, 8), 2: (0, 0, 0, 10, 20), 5: (1, 0, 0, 10, 20), 9: (1, 0, 1, 9, None)}


def test_fact_sheet_counts_baskets_by_store(spark):
    t = tables(
        spark,
        merch_item=[item(1, buy_vendor_id=5), item(2, buy_vendor_id=6, prod_cat2_key=7)],
        merch_vendor=[dict(vendor_id=5, name=" Müller ", vend_type_id=1)],
        merch_hierarchy=[dict(prod_cat2_key=100, prod_cat1_key=10, prod_code=1, prod_dept_descr="D", prod_cat1_descr="C1", prod_cat2_descr="C2")],
        store_location=[store(1), store(11), dc(7100)],
        # Transaction 11 at store 1 and 1 at store 11 are different baskets.
        pos_line=[sale(11, 1, 1), sale(11, 1, 1), sale(1, 11, 1, coup_amt=None), sale(5, 1, 1, day=date(2015, 6, 7))],
        stock_interval=[stock(1, 1, 3), stock(11, 1, 4), stock(7100, 1, 9)],
        po_line=[order(1, 1, 2)],
    )
    one, two = sorted(rows_of(catalog.item_fact_sheet(t, AS_OF)), key=lambda r: r["item_id"])
    assert (one["vendor_name"], one["prod_dept_descr"], one["prod_cat2_descr"]) == (" Müller ", "D", "C2")
    assert [one[n] for n in ("qty_sold", "revenue", "baskets", "store_stock", "dc_stock", "on_order")] == [3, 10, 2, 7, 9, 2]
    assert (two["vendor_name"], two["prod_cat1_descr"]) == (None, None)
    assert [two[n] for n in ("qty_sold", "revenue", "baskets", "store_stock", "dc_stock", "on_order")] == [0] * 6


def test_stores_are_grouped_by_their_mix(spark):
    shares = {1: (9, 1), 2: (8, 2), 3: (85, 15), 4: (1, 9), 5: (2, 8), 6: (5, 5)}
    lines = [sale(1, s, i + 1, n) for s, mix in shares.items() for i, n in enumerate(mix)] + [sale(2, 6, 1, -3), sale(3, 7, 1, -1)]
    t = tables(spark, pos_line=lines, store_location=[store(s) for s in range(1, 8)], merch_item=[item(1, grp_dept_id=5), item(2, grp_dept_id=6)])
    assert {r["store_id"]: r["mix"] for r in rows_of(store_mixes(t))}[3] == pytest.approx([0.85, 0.15])
    got = {r["store_id"]: r for r in rows_of(store_clusters(t, k=3))}
    groups = {frozenset(s for s in got if got[s]["cluster"] == c) for c in (1, 2, 3)}
    assert groups == {frozenset({1, 2, 3}), frozenset({4, 5}), frozenset({6})}
    assert got[3]["distance"] == pytest.approx(0) and got[1]["distance"] == pytest.approx(0.05 * 2**0.5)
    alone = rows_of(store_clusters(t, k=20))
    assert len({r["cluster"] for r in alone}) == 6 and max(r["distance"] for r in alone) < 1e-9
    assert {r["cluster"] for r in rows_of(store_clusters(t, k=1))} == {1}
    assert store_clusters(tables(spark)).count() == 0


def _files(folder: str) -> list[dict]:
    found = []
    for name in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        with open(name, encoding="utf-8", newline="") as lines:
            found += [r | {"folder": os.path.basename(os.path.dirname(name))} for r in csv.DictReader(lines, delimiter="|", escapechar="\\")]
    return found


def test_written_sheets_orders_and_history(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    sheet = {int(r["item_id"]): r for r in _files(item_fact_sheet_export(spark, data_dir, str(tmp_path / "sheet")))}
    items = item_fact_sheet(spark, data_dir).collect()
    assert len(sheet) == len(items)
    assert any((r.upc or "").startswith("0") for r in items) and any(not (r.title or "").isascii() for r in items)
    for r in items:
        assert sheet[r.item_id]["upc"] == (r.upc or "") and sheet[r.item_id]["title"].strip() == r.title.strip()
    orders = _files(purchase_order_proposals_export(spark, data_dir, str(tmp_path / "orders")))
    wanted = {(f"vendor_id={r.vendor_id}", str(r.item_id), str(r.order_qty)) for r in purchase_order_proposals(spark, data_dir).collect()}
    assert {(r["folder"], r["item_id"], r["order_qty"]) for r in orders} == wanted and wanted
    history = stock_history_repair_run(spark, data_dir, str(tmp_path / "history"))
    assert spark.read.parquet(history).count() == stock_history_repair(spark, data_dir).count() > 0
