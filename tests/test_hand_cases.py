"""Hand-worked cases: boundaries, NULLs, and the older reports' arithmetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from merchspark.functions.dates import months_back, reported_week, trailing_months, weeks_before
from merchspark.operators.stock import stock_rows_at
from merchspark.plans import advertising, replenishment, selloff, vendors
from merchspark.plans.catalog import item_enrichment
from merchspark.plans.receiving import outside_vendor_receipts

from .builders import AS_OF, dc, frame, item, money, rows_of, store, tables

WEEK_START, WEEK_END = date(2016, 5, 29), date(2016, 6, 4)


@pytest.mark.parametrize("as_of", [date(2016, 6, 5), date(2016, 6, 7), date(2016, 6, 11)])
def test_reported_week_is_last_full_sunday_to_saturday(as_of):
    assert reported_week(as_of) == (WEEK_START, WEEK_END)


def test_weeks_before_ends_with_reported_week():
    weeks = weeks_before(AS_OF, 52)
    assert len(weeks) == 52 and weeks[-1] == (WEEK_START, WEEK_END)
    assert weeks[0][0] == date(2015, 6, 7)
    assert all(b[0] - a[0] == timedelta(days=7) for a, b in zip(weeks, weeks[1:]))


def test_months_back_clamps_to_month_end():
    assert months_back(date(2016, 2, 29), 12) == date(2015, 2, 28)
    assert months_back(date(2016, 3, 31), 1) == date(2016, 2, 29)
    assert trailing_months(AS_OF) == (date(2015, 6, 7), AS_OF)


def test_interval_holds_both_ends_and_never_a_null_end(spark):
    rows = [
        dict(store_id=1, item_id=1, inv_start_date=date(2016, 1, 1), inv_end_date=AS_OF, on_hand=1),
        dict(store_id=1, item_id=2, inv_start_date=AS_OF, inv_end_date=date(9999, 12, 31), on_hand=1),
        dict(store_id=1, item_id=3, inv_start_date=date(2016, 1, 1), inv_end_date=AS_OF - timedelta(1), on_hand=1),
        dict(store_id=1, item_id=4, inv_start_date=date(2016, 1, 1), inv_end_date=None, on_hand=1),
    ]
    got = {r["item_id"] for r in rows_of(stock_rows_at(frame(spark, "stock_interval", rows), AS_OF))}
    assert got == {1, 2}


def test_enrichment_repeats_keys_drops_unknown_and_unresolved(spark):
    # Made-up upload: header, keys 1, 1, 2, 9.
    uploads = [
        dict(file_name="item_list_nonmedia.csv", line_no=i + 1, line=v)
        for i, v in enumerate(["item_key", "1", "1", "2", "9"])
    ]
    hierarchy = [dict(prod_cat2_key=100, prod_code=1, prod_cat1_key=10, prod_cat1_descr="C1",
                      prod_cat2_descr="C2", prod_dept_id=117, prod_dept_descr="D", grp_dept_id=5,
                      grp_dept_descr="G", prod_code_descr="P")]
    t = tables(
        spark,
        upload_line=uploads,
        merch_item=[item(1, rtn_vendor_id=None), item(2, prod_cat2_key=999, rtn_vendor_id=7)],
        merch_hierarchy=hierarchy,
        merch_vendor=[dict(vendor_id=7, name=" V7 ", vend_type_id=1)],
    )
    got = rows_of(item_enrichment(t))
    assert [r["item_id"] for r in got] == [1, 1]
    assert all(r["vendor_name"] is None and r["prod_cat2_descr"] == "C2" for r in got)


def _sales_line(item_id, store_id, qty, amt, cost, mkt=3, day=date(2016, 6, 1), coup=0):
    return dict(pos_trans_id=1, store_id=store_id, item_id=item_id, bus_date=day, qty_sold=qty,
                net_sales_amt=amt, coup_amt=coup, net_cost=cost, mkt_plc_id=mkt, is_ovrng="N",
                is_goshp_id=0, load_ts=None)


def _stock(store_id, item_id, on_hand, start, end, on_order=0, tg_prc=None):
    return dict(store_id=store_id, item_id=item_id, inv_start_date=start, inv_end_date=end,
                on_hand=on_hand, on_order=on_order, tg_prc=tg_prc, inv_value=0)


def test_selloff_measures_of_a_worked_item(spark):
    # 8 store and 2 online units in 2 stores, revenue 100, cost 60; opening 80,
    # receipts 20, current store stock 70, main DC 30.
    lines = [
        _sales_line(1, 9001, 4, 40, 24), _sales_line(1, 9002, 4, 40, 24),
        _sales_line(1, 9001, 2, 20, 12, mkt=1),
    ]
    stock = [
        _stock(9001, 1, 80, WEEK_START, WEEK_START),
        _stock(9001, 1, 70, AS_OF, AS_OF),
        _stock(7100, 1, 30, AS_OF, AS_OF),
    ]
    receipts = [dict(doc_no=1, doc_line=1, doc_type="RCV", doc_date=date(2016, 6, 2), store_id=9400,
                     item_id=1, qty=20, std_cost=1, shipfrom=1, shipto=9400)]
    t = tables(spark, pos_line=lines, merch_item=[item(1)], store_location=[store(9001), store(9002), store(9400), dc(7100)],
               stock_interval=stock, stock_movement=receipts)
    (m,) = rows_of(selloff.weekly_selloff_metrics(t, AS_OF))
    assert m["total_units"] == 10 and m["avg_units_per_store"] == 4.0
    assert m["margin_pct"] == pytest.approx(0.4)
    assert m["wos"] == pytest.approx(10.0) and m["sell_off_pct"] == pytest.approx(0.1)
    (o,) = rows_of(selloff.weekly_selloff_outliers(t, AS_OF))
    assert o["sales_rank"] == 1
    assert [r["item_id"] for r in rows_of(selloff.weekly_selloff_top_ten(t, AS_OF))] == [1]


def test_band_edges_and_zero_availability(spark):
    # Units 1, 2, 8, 9 against 100 available; item 5 sells 5 with nothing available.
    units = {1: 1, 2: 2, 3: 8, 4: 9, 5: 5}
    lines = [_sales_line(i, 9001, q, 10 * i, 1) for i, q in units.items()]
    stock = [_stock(9001, i, 100, WEEK_START, WEEK_START) for i in range(1, 5)]
    t = tables(spark, pos_line=lines, merch_item=[item(i) for i in units], store_location=[store(9001)],
               stock_interval=stock)
    got = {r["item_id"]: r["sell_off_pct"] for r in rows_of(selloff.weekly_selloff_outliers(t, AS_OF))}
    assert got == {1: pytest.approx(0.01), 4: pytest.approx(0.09), 5: 0.0}
    assert [r["item_id"] for r in rows_of(selloff.weekly_selloff_top_ten(t, AS_OF))] == [4]


def test_null_marketplace_counts_in_qty_but_not_in_total_units(spark):
    t = tables(spark, pos_line=[_sales_line(1, 9001, 3, 30, 1, mkt=None)], merch_item=[item(1)],
               store_location=[store(9001)])
    (s,) = rows_of(selloff.item_sales_summary(t, AS_OF))
    assert (s["qty_sold"], s["store_units"], s["online_units"]) == (3, 0, 0)
    (m,) = rows_of(selloff.weekly_selloff_metrics(t, AS_OF))
    assert m["total_units"] == 0 and m["wos"] is None


def test_null_coupon_drops_the_line_from_revenue_only(spark):
    lines = [_sales_line(1, 9001, 1, 10, 4), _sales_line(1, 9001, 1, 10, 4, coup=None)]
    t = tables(spark, pos_line=lines, merch_item=[item(1)], store_location=[store(9001)])
    (s,) = rows_of(selloff.item_sales_summary(t, AS_OF))
    assert s["revenue"] == money(10) and s["margin_dlr"] == money(6) and s["qty_sold"] == 2


def _wos_tables(spark, stock_units, sold_units):
    music = item(1, grp_dept_id=20)
    lines = [_sales_line(1, 9001, sold_units, 10, 1, day=AS_OF - timedelta(days=3))]
    stock = [_stock(9001, 1, stock_units, AS_OF, AS_OF)]
    return tables(spark, pos_line=lines, merch_item=[music], stock_interval=stock)


def test_slow_seller_weeks_of_supply(spark):
    t = _wos_tables(spark, 10, 8)
    (w,) = rows_of(replenishment.store_item_weeks_of_supply(t, AS_OF))
    assert w["avg_wk_pos"] == 2.0 and w["wos"] == 5.0 and w["title_wos"] == 5.0
    assert rows_of(replenishment.replenishment_candidates(t, AS_OF)) == []
    written = rows_of(replenishment.store_item_weeks_of_supply_as_written(t, AS_OF))
    assert len(written) == 2 and all(r["avg_wk_pos"] == 4.0 and r["wos"] == 0.8 for r in written)
    assert written[0]["title_wos"] == pytest.approx(1.6)


def test_fast_seller_weeks_of_supply(spark):
    t = _wos_tables(spark, 2, 16)
    (c,) = rows_of(replenishment.replenishment_candidates(t, AS_OF))
    assert c["wos"] == 0.5
    assert rows_of(replenishment.store_item_weeks_of_supply_as_written(t, AS_OF)) == []


def test_sales_window_is_28_days_plus_the_run_day(spark):
    music = item(1, grp_dept_id=20)
    lines = [_sales_line(1, 9001, 1, 1, 1, day=AS_OF - timedelta(days=d)) for d in (0, 28, 29)]
    lines.append(_sales_line(1, 9001, 1, 1, 1, day=AS_OF + timedelta(days=1)))
    t = tables(spark, pos_line=lines, merch_item=[music])
    (v,) = rows_of(replenishment.store_item_sales_velocity(t, AS_OF))
    assert v["wk4_pos"] == 2


def test_stock_buckets(spark):
    # 10 units at cost 2 of: deleted and non-returnable, deleted and returnable, available.
    items = [
        item(1, grp_dept_id=3, availability="DELETED - VENDOR", returnable=2, cost=2),
        item(2, grp_dept_id=3, availability="DELETED - VENDOR", returnable=1, cost=2),
        item(3, grp_dept_id=3, availability="AVAILABLE", returnable=1, cost=2),
    ]
    stock = [_stock(9001, i, 10, AS_OF, AS_OF) for i in (1, 2, 3)]
    t = tables(spark, merch_item=items, stock_interval=stock, store_location=[store(9001)],
               merch_vendor=[dict(vendor_id=1, name="V", vend_type_id=1)])
    (b,) = rows_of(vendors.vendor_store_stock_buckets(t, AS_OF))
    assert (b["del_nonrtn_inv"], b["nonrtn_notavl_inv"], b["curr_avl_inv"]) == (money(20), money(0), money(20))
    assert rows_of(vendors.vendor_dc_stock_buckets(t, AS_OF)) == []


def _agreement(claims, funds):
    return dict(adv_id=1, rtp_id=1, adv_descr="A", adv_sdate=date(2016, 1, 1), adv_edate=date(2016, 1, 15),
                vendor_id=5, prod_dept_id=1, rtp_stat_id=2, claims=claims, funds=funds)


def test_single_placement_claim_counts_once(spark):
    t = tables(spark, ad_agreement=[_agreement([(11, 2, money(100))], [])])
    assert rows_of(advertising.vendor_advertising_totals(t, AS_OF))[0]["ad_funds"] == money(100)
    assert rows_of(advertising.vendor_advertising_totals_as_written(t, AS_OF))[0]["ad_funds"] == money(200)


def test_claim_with_two_funds_counts_once(spark):
    funds = [(3, money(40)), (4, money(60))]
    t = tables(spark, ad_agreement=[_agreement([(11, 3, money(100))], funds)])
    assert rows_of(advertising.vendor_advertising_totals(t, AS_OF))[0]["ad_funds"] == money(100)
    assert rows_of(advertising.vendor_advertising_totals_as_written(t, AS_OF))[0]["ad_funds"] == money(200)
    assert len(rows_of(advertising.advertising_fund_lines(t, AS_OF))) == 2


def test_unclaimed_and_untyped_funds(spark):
    # No claims: type-1 and type-3 funds count.  Only an untyped claim: the
    # type-3 fund counts, the type-1 fund does not.
    rows = [
        _agreement([], [(1, money(5)), (3, money(7))]),
        dict(_agreement([(12, None, money(50))], [(1, money(5)), (3, money(7))]), adv_id=2, vendor_id=6),
    ]
    t = tables(spark, ad_agreement=rows)
    got = {r["vendor_id"]: r["ad_funds"] for r in rows_of(advertising.vendor_advertising_totals(t, AS_OF))}
    assert got == {5: money(12), 6: money(7)}


def _document(**kw):
    base = dict(doc_no=1, doc_line=1, doc_type="RCV", doc_date=WEEK_START, vendor_id=7, shipfrom=7, shipto=9400,
                store_id=9400, item_id=1, po_no=5, po_line_no=1, qty=2, std_cost=3, item_class=10)
    return {**base, **kw}


def test_store_receipts_of_the_week(spark):
    documents = [
        _document(), _document(),                                    # repeats count: 4 units, 12
        _document(doc_date=WEEK_END, std_cost=None),                 # last day: 2 units without a value
        _document(qty=None),                                         # no units, no value
        _document(doc_date=WEEK_START - timedelta(days=1)), _document(doc_date=WEEK_END + timedelta(days=1)),
        _document(store_id=9348), _document(store_id=9349, qty=1),   # stores above 9348 only: 1 unit, 3
        _document(doc_type="RTN"), _document(item_id=2), _document(item_id=None),
    ]
    t = tables(spark, pos_line=[_sales_line(1, 9001, 1, 10, 4)], merch_item=[item(1), item(2)],
               store_location=[store(9001)], stock_movement=documents)
    got = rows_of(selloff.weekly_store_receipts(t, AS_OF))
    assert [(r["item_id"], r["receipt_units"], r["receipt_cost"]) for r in got] == [(1, 7, money(15))]


HIERARCHY = [dict(prod_cat2_key=100, prod_code=1, prod_cat1_key=10, prod_dept_id=117, grp_dept_id=5)]


def test_outside_vendor_receipts_by_vendor_rule_and_release_date(spark):
    vendor = lambda i, subtype, name: dict(vendor_id=i, name=name, vend_subtype_id=subtype)
    day = date(2016, 1, 5)
    documents = [_document(vendor_id=v, doc_date=day) for v in (1, 1, 2, 3, 4, 5, 99)]
    documents += [
        _document(vendor_id=1, doc_date=day, item_id=2),                 # released that day
        _document(vendor_id=1, doc_date=day, item_class=12), _document(vendor_id=1, doc_date=day, store_id=7200),
        _document(vendor_id=1, doc_date=day, item_id=3),                 # no such category
        _document(vendor_id=1, doc_date=date(2015, 6, 7)), _document(vendor_id=1, doc_date=date(2015, 6, 8), po_no=6),
    ]
    t = tables(
        spark, stock_movement=documents, merch_hierarchy=HIERARCHY,
        merch_item=[item(1), item(2, street_date=day), item(3, prod_cat2_key=101)],
        merch_vendor=[vendor(1, "OUTSIDE", " ONE "), vendor(2, "TRADE A", "TWO"), vendor(3, "STORE", "THREE"),
                      vendor(4, None, "FOUR"), vendor(5, None, "A CROSSDOCK")],
    )
    got = {(r["vendor_id"], r["vendor_name"], r["po_no"], r["nr_flag"]): r["amt"] for r in rows_of(outside_vendor_receipts(t))}
    assert got == {
        (1, "ONE", 5, " Not NR"): money(12), (1, "ONE", 5, "NR"): money(6), (1, "ONE", 6, " Not NR"): money(6),
        (5, "A CROSSDOCK", 5, " Not NR"): money(6),
    }


def _order_line(n, **kw):
    base = dict(po_id=n, line_num=1, item_id=1, po_dt=date(2016, 1, 1), po_type_id="A", po_hdr_stat_id="OPN", po_stat_id="OPN",
                shipto_id=9001, vendor_id=7, po_qty=10, recv_qty=4, expd_recv_qty=6, po_cost=1, expd_ship_dt=date(2016, 1, 2))
    return {**base, **kw}


def test_manufacturer_cuts_of_listed_vendors(spark):
    game = dict(grp_dept_id=3, buy_vendor_id=10000, mfr_id=4)
    t = tables(
        spark, merch_item=[item(1, **game), item(2, **{**game, "grp_dept_id": 5}), item(3, **{**game, "buy_vendor_id": 8})],
        merch_vendor=[dict(vendor_id=10000, name="V", vend_subtype_id="OUTSIDE"), dict(vendor_id=8, name="T", vend_subtype_id="TRADE")],
        stock_movement=[_document(vendor_id=10000), _document(vendor_id=10000, doc_date=date(2015, 6, 7)),
                        _document(vendor_id=10000, item_id=2), _document(vendor_id=10000, item_id=3), _document(vendor_id=9)],
        pos_line=[_sales_line(1, 9401, 1, 10, 4, coup=1), _sales_line(2, 9401, 1, 5, None), _sales_line(1, 9400, 1, 9, 9),
                  _sales_line(3, 9401, 1, 9, 9), _sales_line(1, 9401, 1, 9, 9, day=date(2015, 6, 7))],
    )
    assert [(r["vendor_id"], r["mfr_id"], r["receipt_value"]) for r in rows_of(vendors.mfr_receipts(t, AS_OF))] == [(10000, 4, money(6))]
    assert [(r["buy_vendor_id"], r["mfr_id"], r["revenue"], r["cogs"]) for r in rows_of(vendors.mfr_sales(t, AS_OF))] == [
        (10000, 4, money(16), money(4))
    ]
