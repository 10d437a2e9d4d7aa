"""Pairs, allocations, forecasts, claims, price floors, and reconciliations on hand-built rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from merchspark.jobs.feeds import reservation_pickup_run, till_resend_run
from merchspark.operators.intervals import total_on_dates
from merchspark.plans.affinity import item_pair_affinity
from merchspark.plans.growth import comparable_sales_growth
from merchspark.plans.feeds import reservation_pickup_reconciliation, till_resend_load
from merchspark.plans.planning import dc_stock_allocation, item_demand_forecast
from merchspark.plans.pricing import map_price_breaches
from merchspark.plans.protection import price_protection_claims
from merchspark.plans.quality import item_store_reach_approx
from merchspark.plans.reconciliation import po_receipt_reconciliation, stock_receipt_age, store_stock_variance
from merchspark.plans.stockouts import stockout_lost_sales
from merchspark.session import shared_folder
from merchspark.sources.staging import stage_result, stages_removed
from merchspark.sources.tables import RetailTables

from .builders import AS_OF, dc, frame, item, money, rows_of, store, tables

FOREVER = date(9999, 12, 31)


def sale(trans: int, store_id: int, item_id: int, day: date = date(2016, 6, 1), qty: int = 1, **kw) -> dict:
    return dict(pos_trans_id=trans, store_id=store_id, item_id=item_id, bus_date=day, qty_sold=qty, net_sales_amt=5,
                coup_amt=0, mkt_plc_id=3, is_ovrng="N", is_goshp_id=0) | kw


def stock(store_id: int, item_id: int, on_hand: int, start: date = date(2016, 1, 1), end: date | None = FOREVER) -> dict:
    return dict(store_id=store_id, item_id=item_id, inv_start_date=start, inv_end_date=end, on_hand=on_hand, on_order=0, inv_value=0)


def test_pairs_match_brute_force_also_in_a_basket_of_thousands(spark):
    dice = random.Random(3)
    baskets = {(t, s): dice.sample(range(1, 40), dice.randint(1, 6)) for t in (1, 11, 111, 7, 8, 9) for s in (1, 11, 111, 5)}
    baskets[99, 5] = list(range(1, 3001))
    lines = [sale(t, s, i) for (t, s), items in baskets.items() for i in items + items[:2]]
    t = tables(spark, pos_line=lines, merch_item=[item(i) for i in range(1, 3001)], store_location=[store(s) for s in (1, 5, 11, 111)])
    got = rows_of(item_pair_affinity(t, min_baskets=2))
    reach = Counter(i for items in baskets.values() for i in set(items))
    pairs = Counter(p for items in baskets.values() for p in combinations(sorted(set(items)), 2))
    want = {p: n for p, n in pairs.items() if n >= 2}
    assert want and {(r["item_a"], r["item_b"]): r["pair_baskets"] for r in got} == want
    for r in got:
        # Transaction 1 at store 11 and 11 at store 1 are different baskets.
        a, b, n = reach[r["item_a"]], reach[r["item_b"]], r["pair_baskets"]
        assert (r["baskets_a"], r["baskets_b"]) == (a, b)
        assert (r["confidence_ab"], r["lift"]) == pytest.approx((n / a, n * len(baskets) / (a * b)))


def test_barest_store_is_served_first_and_nothing_is_lost(spark):
    lines = [sale(1, s, 1, qty=q) for s, q in [(1, 10), (2, 10), (3, 4), (4, 5)]] + [sale(1, 1, 2, qty=3), sale(1, 1, 3, qty=-3)]
    held = [stock(1, 1, 5), stock(3, 1, -2), stock(4, 1, 5), stock(7100, 1, 13), stock(7100, 2, 2, end=None)]
    t = tables(spark, pos_line=lines, stock_interval=held, merch_item=[item(1), item(2), item(3)],
               store_location=[store(1), store(2), store(3), store(4), dc(7100)])
    got = {(r["store_id"], r["item_id"]): (r["need"], r["allocated"], r["shortage"]) for r in rows_of(dc_stock_allocation(t))}
    assert got == {(2, 1): (10, 10, 0), (3, 1): (4, 3, 1), (1, 1): (5, 0, 5), (1, 2): (3, 0, 3)}


def test_allocations_add_up_to_the_smaller_of_supply_and_need(spark, data_root):
    t = RetailTables.at(spark, os.path.join(data_root, "sf0.01"))
    supply = {r["item_id"]: r["n"] for r in t.stock_interval.where(
        f"store_id = 7100 and inv_start_date <= '{AS_OF}' and inv_end_date >= '{AS_OF}'").groupBy("item_id").agg(F.sum("on_hand").alias("n")).collect()}
    items = dc_stock_allocation(t).groupBy("item_id").agg(F.sum("allocated").alias("given"), F.sum("need").alias("need")).collect()
    assert items and all(r["given"] == min(max(supply.get(r["item_id"], 0), 0), r["need"]) for r in items)


@pytest.mark.parametrize("as_of", [date(2016, 5, 10), date(2016, 3, 1), date(2015, 9, 1)])
def test_forecast_errs_little_and_ignores_later_lines(spark, data_root, as_of):
    t = RetailTables.at(spark, os.path.join(data_root, "sf0.01"))
    got = item_demand_forecast(t, as_of).collect()
    past = RetailTables.from_frames(spark, pos_line=t.pos_line.where(F.col("bus_date") <= F.lit(as_of)))
    assert sorted(got) == sorted(item_demand_forecast(past, as_of).collect())
    units = Counter()
    for r in t.pos_line.where("is_ovrng = 'N' and mkt_plc_id = 3").groupBy("item_id", "bus_date").agg(F.sum("qty_sold").alias("n")).collect():
        units[r["item_id"], (r["bus_date"] - as_of).days] += r["n"]
    errors = simple = 0.0
    for r in got:
        first = (r["week_start"] - as_of).days
        true = sum(units[r["item_id"], first + k] for k in range(7))
        errors += (r["forecast_units"] - true) ** 2
        simple += (sum(units[r["item_id"], -k] for k in range(28)) / 4 - true) ** 2
    assert got and errors <= 1.1 * simple


def test_totals_on_dates_match_all_pairs(spark):
    dice = random.Random(6)
    day = date(2016, 1, 1)
    spans = [(dice.randint(1, 3), day + timedelta(dice.randint(0, 9)), dice.choice([None, FOREVER, day + timedelta(dice.randint(0, 12))]),
              dice.choice([None, 1, 5, -2])) for _ in range(200)]
    asked = [(k, day + timedelta(d)) for k in range(1, 5) for d in range(-1, 14)]
    intervals = spark.createDataFrame(spans * 2, "k int, s date, e date, n int")
    got = total_on_dates(intervals, spark.createDataFrame(asked * 2, "k int, d date"), "k", "d", F.col("n"), "s", "e").collect()
    want = {(k, d): 2 * sum(n or 0 for i, s, e, n in spans if i == k and e and s <= d <= e) for k, d in asked}
    assert len(got) == len(want) and {(r["k"], r["d"]): r["total"] for r in got} == want


def test_claims_use_the_stock_of_each_change(spark):
    changes = [
        dict(change_id=1, item_id=1, effective_date=date(2016, 2, 1), old_cost=10, new_cost=8),
        dict(change_id=1, item_id=1, effective_date=date(2016, 2, 1), old_cost=10, new_cost=8),
        dict(change_id=2, item_id=1, effective_date=date(2016, 3, 1), old_cost=8, new_cost=7),
        dict(change_id=3, item_id=1, effective_date=date(2016, 4, 1), old_cost=7, new_cost=9),
        dict(change_id=4, item_id=2, effective_date=date(2016, 3, 1), old_cost=3, new_cost=1),
        dict(change_id=5, item_id=9, effective_date=date(2016, 3, 1), old_cost=3, new_cost=1),
        dict(change_id=6, item_id=1, effective_date=date(2015, 6, 7), old_cost=3, new_cost=1),
    ]
    held = [stock(1, 1, 4, end=date(2016, 2, 1)), stock(1, 1, 4, end=date(2016, 2, 1)), stock(2, 1, 10), stock(3, 1, -6), stock(4, 1, 99, end=None)]
    t = tables(spark, vendor_cost_change=changes, stock_interval=held, merch_item=[item(1), item(2, buy_vendor_id=2)],
               merch_vendor=[dict(vendor_id=1, name=" V1", vend_type_id=1)])
    got = {r["vendor_id"]: (r["name"], r["changes"], r["protected_units"], r["claim_value"]) for r in rows_of(price_protection_claims(t))}
    assert got == {1: (" V1", 2, 28, money(2 * 18 + 10)), 2: (None, 1, 0, money(0))}


def test_the_highest_price_of_overlapping_periods_is_the_floor(spark):
    prices = [
        dict(item_id=1, sdate=date(2016, 1, 1), edate=date(2016, 1, 31), min_prc=10, actv="N"),
        dict(item_id=1, sdate=date(2016, 1, 15), edate=None, min_prc=8, actv="Y"),
        dict(item_id=2, sdate=date(2016, 1, 1), edate=date(2016, 1, 31), min_prc=5, actv="Y"),
    ]
    def online(item_id, day, paid, qty=1, **kw):
        return sale(1, 1, item_id, date(2016, 1, 1) + timedelta(day), qty, **(dict(net_sales_amt=paid, mkt_plc_id=1) | kw))
    lines = [online(1, 20, 9), online(1, 20, 9), online(1, 31, 9), online(1, 31, 15, 2), online(1, 31, 7, coup_amt=1), online(1, -1, 1),
             online(1, 20, 1, coup_amt=None), online(1, 20, 1, mkt_plc_id=3), online(1, 20, 1, mkt_plc_id=None), online(1, 20, -9, -1),
             online(2, 3, 5), online(3, 3, 1)]
    got = rows_of(map_price_breaches(tables(spark, pos_line=lines, map_price=prices)))
    assert got == [dict(item_id=1, buy_vendor_id=None, title=None, priced_lines=5, breach_lines=3, breach_units=4, shortfall=money(3))]


def test_resent_lines_are_checked_written_and_quarantined(spark, tmp_path, data_root):
    # Made-up files in the layouts that stores send.
    values = ["1, 1 ,1,2016/06/01,2,9.5\r", "1,1,1,2016-02-30,2,9.5", "5,1,1,06/02/2016,-2,-9", "6,1,8,2016-06-01,1,1", "6,9,1,2016-06-01,1,1",
              "7,1,1,2016/06-01,1,1", "7,1,1,2016-06-01,1,1.234", "7,1,1,2016-06-01,1", "7,1,1,2016-06-01,1,1,", "7,1,1,2016-06-01,99999999999,1", ""]
    feed = [dict(line_id=i, file_name="till_resend_01.csv", line_no=i, line=v) for i, v in enumerate(values, 1)]
    t = tables(spark, feed_line=feed, pos_line=[sale(1, 1, 2)], merch_item=[item(1)], store_location=[store(1)])
    got = {r["line_id"]: r for r in rows_of(till_resend_load(t))}
    assert [got[i]["status"] for i in range(1, 12)] == ["loaded", "malformed", "new", "unknown_item", "unknown_store"] + 6 * ["malformed"]
    assert got[3]["bus_date"] == date(2016, 6, 2) and got[3]["net_sales_amt"] == money(-9) and got[2]["store_id"] is None

    data_dir = os.path.join(data_root, "sf0.001")
    out = till_resend_run(spark, data_dir, str(tmp_path))
    sent = till_resend_load(RetailTables.at(spark, data_dir)).groupBy("status").count().collect()
    counts = {r["status"]: r["count"] for r in sent}
    held = spark.read.parquet(out["quarantine"])
    assert spark.read.parquet(out["new"]).count() == counts["new"] > 0
    assert held.count() == sum(n for s, n in counts.items() if s not in ("new", "loaded")) > 0
    assert not held.where("line is null").count()


def test_files_with_too_many_bad_lines_are_refused(spark, tmp_path, data_root):
    # Made-up exports: one with nine bad lines, one with ten.
    def export(name, bad):
        values = ["trans,store", "1,1", "2,1", "3"] + bad * ["x,1"]
        return [dict(line_id=n, file_name=name, line_no=n, line=v) for n, v in enumerate(values, 1)]
    more = [dict(line_id=99, file_name="pickup_trans_02b.csv", line_no=50, line="8,8")]
    feed = export("pickup_trans_01a.csv", 9) + export("pickup_trans_02b.csv", 10) + more
    t = tables(spark, feed_line=feed, pos_line=[sale(2, 1, 1, resv_pickup_no=5), sale(4, 1, 1, resv_pickup_no=6), sale(5, 1, 1)])
    got = {(r["pos_trans_id"], r["store_id"]): (r["exported"], r["at_till"]) for r in rows_of(reservation_pickup_reconciliation(t))}
    assert got == {(1, 1): (True, False), (2, 1): (True, True), (4, 1): (False, True)}

    out = reservation_pickup_run(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    refused = spark.read.option("sep", "|").option("header", True).csv(out["refused"]).collect()
    assert refused and all(int(r["rejected"]) >= 10 for r in refused)
    assert spark.read.option("sep", "|").option("header", True).csv(out["rejected"]).count() >= sum(int(r["rejected"]) for r in refused)


def test_variance_is_what_the_flows_do_not_explain(spark):
    start, end = date(2016, 5, 10), AS_OF
    held = [stock(1, 1, 10, end=date(2016, 5, 20)), stock(1, 1, 6, start=date(2016, 5, 21)), stock(1, 2, 3), stock(1, 2, 4), stock(1, 3, 1, end=start), stock(7100, 1, 5)]
    def document(no, kind, qty, day=date(2016, 5, 20)):
        return dict(doc_no=no, doc_line=1, doc_type=kind, doc_date=day, store_id=1, item_id=1, qty=qty)
    moves = [document(1, "RCV", 5), document(1, "RCV", 5), document(2, "RTN", 2), document(3, "MKD", -1), document(4, "RCV", 50, start), document(5, "RCV", 1, end)]
    t = tables(spark, stock_interval=held, stock_movement=moves, pos_line=[sale(1, 1, 1, end, 4), sale(1, 1, 1, end, 4, is_ovrng="Y")],
               merch_item=[item(1, cost="2.50"), item(2)], store_location=[store(1), dc(7100)])
    got = {r["item_id"]: tuple(r.values())[2:] for r in rows_of(store_stock_variance(t, start, end))}
    assert got == {1: (10, 6, 2, -1, 4, 6, -3, money("-7.50")), 2: (None, 0, 0, 0, 0, None, None, None)}


def test_orders_and_receipts_are_compared_from_both_sides(spark):
    def order(po, qty, received, item_id=1):
        return dict(po_id=po, line_num=1, item_id=item_id, po_qty=qty, recv_qty=received, po_stat_id="OPN")
    def receipt(no, po, qty, item_id=1, line=1):
        return dict(doc_no=no, doc_line=1, doc_type="RCV", po_no=po, po_line_no=line, item_id=item_id, qty=qty)
    orders = [order(1, 9, 5), order(2, 9, 5), order(3, 9, 5), order(4, 9, 5), order(5, 9, 0), order(6, 9, 1, 2)]
    receipts = [receipt(1, 1, 3), receipt(1, 1, 3), receipt(2, 1, 2, 7), receipt(3, 2, 6), receipt(4, 3, 4), receipt(5, 7, 1), receipt(6, 6, 9, 2), receipt(7, 1, 8, line=None)]
    t = tables(spark, po_line=orders, stock_movement=receipts, merch_item=[item(1), item(2, status="PP")])
    got = {r["po_id"]: (r["booked_qty"], r["documented_qty"], r["other_item_qty"], r["status"]) for r in rows_of(po_receipt_reconciliation(t))}
    assert got == {1: (5, 5, 2, "match"), 2: (5, 6, 0, "over"), 3: (5, 4, 0, "under"), 4: (5, 0, 0, "no_document"), 5: (0, 0, 0, "match"),
                   6: (9, 9, 0, "match"), 7: (None, 1, 0, "no_order")}


def test_stock_is_dated_by_its_last_receipts(spark):
    def receipt(no, days, qty, item_id=1):
        return dict(doc_no=no, doc_line=1, doc_type="RCV", doc_date=AS_OF - timedelta(days), store_id=1, item_id=item_id, qty=qty)
    moves = [receipt(1, 400, 9), receipt(2, 365, 3), receipt(3, 181, 2), receipt(4, 90, 1), receipt(4, 90, 1), receipt(5, 90, 1), receipt(6, -1, 50),
             receipt(7, 5, 50, 2), receipt(8, 91, 1, 3)]
    held = [stock(1, 1, 8), stock(1, 2, 7), stock(1, 3, 4), stock(1, 4, -1)]
    t = tables(spark, stock_interval=held, stock_movement=moves, merch_item=[item(1, cost=2), item(2, cost=None)])
    got = {r["item_id"]: tuple(r.values())[2:] for r in rows_of(stock_receipt_age(t))}
    assert got == {1: (8, 2, 0, 5, 1, 0, money(16)), 2: (7, 7, 0, 0, 0, 0, None), 3: (4, 0, 1, 0, 0, 3, None)}


def test_empty_days_lose_what_stocked_days_sell(spark):
    held = [stock(1, 1, 3, date(2016, 5, 1), date(2016, 5, 10)), stock(1, 1, 0, date(2016, 5, 11), date(2016, 5, 15)),
            stock(1, 1, 2, date(2016, 5, 20)), stock(1, 1, 9, date(2015, 1, 1), date(2015, 6, 7)), stock(1, 2, 5), stock(7100, 1, 0)]
    lines = [sale(1, 1, 1, date(2016, 5, 2), 4), sale(1, 1, 1, date(2016, 5, 12), 7), sale(1, 1, 1, date(2016, 5, 17), 7), sale(2, 1, 1, AS_OF, 1, coup_amt=None)]
    t = tables(spark, stock_interval=held, pos_line=lines, store_location=[store(1), dc(7100)])
    got = rows_of(stockout_lost_sales(t))
    assert got == [dict(store_id=1, item_id=1, stocked_days=29, out_days=5, stocked_units=5, stocked_revenue=money(5),
                        lost_units=pytest.approx(25 / 29), lost_revenue=pytest.approx(25 / 29))]


def _lost_sales_by_day(held: list[dict], lines: list[dict]) -> dict:
    """Stocked and empty days, units and revenue of each store and item, counted day by day."""
    found = {}
    for n in range(366):
        day = AS_OF - timedelta(days=n)
        for store_id, item_id in {(r["store_id"], r["item_id"]) for r in held}:
            key = dict(store_id=store_id, item_id=item_id)
            rows = [r for r in held if key.items() <= r.items() and r["inv_end_date"] and r["inv_start_date"] <= day <= r["inv_end_date"]]
            stock_there = sum(r["on_hand"] or 0 for r in rows)
            sums = found.setdefault((store_id, item_id), [0, 0, 0, 0])
            if stock_there > 0:
                sold = [r for r in lines if (key | dict(bus_date=day)).items() <= r.items()]
                sums[0] += 1
                sums[2] += sum(r["qty_sold"] for r in sold)
                sums[3] += sum(r["net_sales_amt"] + r["coup_amt"] for r in sold if r["coup_amt"] is not None)
            elif rows:
                sums[1] += 1
    return {key: tuple(sums) for key, sums in found.items() if sums[1] > 0 and sums[2] > 0}


def test_lost_sales_match_a_count_day_by_day(spark):
    dice, held, lines = random.Random(8), [], []
    for _ in range(120):
        start = AS_OF - timedelta(days=dice.randint(-5, 420))
        end = dice.choice([FOREVER, None, *[start + timedelta(days=dice.randint(-2, 130))] * 6])
        held.append(stock(dice.randint(1, 3), dice.choice([None, *range(1, 6)]), dice.choice([None, -1, 0, 0, 0, 2]), start, end))
    for n in range(900):
        lines.append(sale(n, dice.choice([None, 1, 2, 3, 4]), dice.choice([None, *range(1, 7)]), AS_OF - timedelta(days=dice.randint(-3, 370)),
                          dice.randint(-1, 3), coup_amt=dice.choice([None, 0, -1])))
    held, lines = held + held[:9], lines + lines[:30]
    got = rows_of(stockout_lost_sales(tables(spark, stock_interval=held, pos_line=lines, store_location=[store(1), store(2), store(3)])))
    want = _lost_sales_by_day(held, lines)
    assert {(r["store_id"], r["item_id"]): tuple(r.values())[2:6] for r in got} == want and len(got) == len(want) > 5
    assert any(item_id is None for _, item_id in want)


def test_each_level_of_the_chain_adds_up(spark, data_root):
    rows = rows_of(comparable_sales_growth(RetailTables.at(spark, os.path.join(data_root, "sf0.01"))))
    for measure in ("units", "units_last_year", "revenue", "revenue_last_year"):
        totals = {level: sum(r[measure] for r in rows if r["level"] == level) for level in ("store_department", "store", "department", "chain")}
        assert len(set(totals.values())) == 1 and totals["chain"] > 0


def test_nothing_staged_is_left_after_a_run(spark):
    def staged_folders():
        root = f"{shared_folder(spark)}/stages".removeprefix("file:")
        return set(os.listdir(root)) if os.path.isdir(root) else set()

    before = staged_folders()
    with stages_removed():
        assert stage_result(spark.range(3), "numbers").count() == 3
        assert len(staged_folders() - before) == 1
    assert staged_folders() == before


def test_jobs_run_on_tables_of_a_database(spark, scratch):
    spark.sql(f"create database if not exists retail_test location '{scratch}/retail_test'")
    frame(spark, "vendor_cost_change", []).write.saveAsTable("retail_test.vendor_cost_change")
    frame(spark, "map_price", [dict(item_id=1, sdate=date(2016, 1, 1), min_prc=9, actv="Y")]).write.saveAsTable("retail_test.map_price")
    frame(spark, "pos_line", [sale(1, 1, 1, mkt_plc_id=1)]).write.saveAsTable("retail_test.pos_line")
    frame(spark, "merch_item", [item(1)]).write.saveAsTable("retail_test.merch_item")
    got = rows_of(map_price_breaches(RetailTables.in_database(spark, "retail_test")))
    assert [(r["item_id"], r["title"], r["shortfall"]) for r in got] == [(1, "TITLE 1", money(4))]


def test_store_reach_keeps_one_sketch_at_a_time(spark):
    lines = [sale(t, s, i) for t in (1, 2) for i in (1, 2, 3) for s in range(1, i + 1)]
    reach = item_store_reach_approx(tables(spark, pos_line=lines))
    assert {(r["item_id"], r["stores_approx"]) for r in rows_of(reach)} == {(1, 1), (2, 2), (3, 3)}
    steps = reach._jdf.queryExecution().sparkPlan().toString().splitlines()
    # An aggregation would keep the sketches of all its items in memory.
    assert [step.strip(" :+-").split(" ")[0] for step in steps if "approx_count_distinct(" in step] == ["Window"]
