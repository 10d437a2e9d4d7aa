"""Streaming till lines: exactly-once ingest across restarts, late lines restating their day."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

from merchspark.streaming.till_lines import (
    latest_daily_sales,
    loaded_lines,
    start_daily_sales,
    start_ingest,
)

from .builders import frame

DAY = date(2016, 3, 1)


def _line(trans, day, loaded, qty=1, coup=None):
    return dict(pos_trans_id=trans, store_id=9001, item_id=5, bus_date=day, qty_sold=qty,
                net_sales_amt=qty * 2, coup_amt=coup, net_cost=None, mkt_plc_id=3, is_ovrng="N",
                is_goshp_id=0, load_ts=loaded)


def _arrive(spark, landing, name, rows):
    frame(spark, "pos_line", rows).coalesce(1).write.parquet(f"{landing}/{name}")


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_resumes_without_loss_or_double_count(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "sales"), str(tmp_path / "ckpt")
    first = [_line(1, DAY, datetime(2016, 3, 2, 2)), _line(1, DAY, datetime(2016, 3, 2, 2))]  # identical lines are legitimate
    _arrive(spark, landing, "a", first)
    _run(start_ingest(spark, f"{landing}/*", table, ckpt))
    assert loaded_lines(spark, table).count() == 2

    later = [_line(2, DAY + timedelta(1), datetime(2016, 3, 3, 2)), _line(3, DAY, datetime(2016, 3, 20, 2))]
    _arrive(spark, landing, "b", later[:1])
    _arrive(spark, landing, "c", later[1:])
    _run(start_ingest(spark, f"{landing}/*", table, ckpt, files_per_batch=1))
    _run(start_ingest(spark, f"{landing}/*", table, ckpt))  # nothing new: no change

    got = Counter((r.pos_trans_id, r.bus_date) for r in loaded_lines(spark, table).collect())
    assert got == Counter({(1, DAY): 2, (2, DAY + timedelta(1)): 1, (3, DAY): 1})


def test_late_lines_restate_their_day(spark, tmp_path):
    landing, changes, ckpt = str(tmp_path / "landing"), str(tmp_path / "changes"), str(tmp_path / "ckpt")
    _arrive(spark, landing, "a", [_line(1, DAY, datetime(2016, 3, 2, 2), qty=2)])
    _run(start_daily_sales(spark, f"{landing}/*", changes, ckpt))
    _arrive(spark, landing, "b", [
        _line(2, DAY + timedelta(40), datetime(2016, 4, 11, 2), qty=1),
        _line(3, DAY, datetime(2016, 4, 11, 2), qty=5, coup=1),   # 41 days late
    ])
    _run(start_daily_sales(spark, f"{landing}/*", changes, ckpt, files_per_batch=1))
    _arrive(spark, landing, "c", [_line(4, DAY + timedelta(1), datetime(2016, 4, 12, 2), qty=3)])
    _run(start_daily_sales(spark, f"{landing}/*", changes, ckpt))

    got = {r.bus_date: (r.units, r.lines, str(r.coupons), str(r.cost)) for r in latest_daily_sales(spark, changes).collect()}
    assert got == {
        DAY: (7, 2, "1.00", "0.00"),
        DAY + timedelta(1): (3, 1, "0.00", "0.00"),
        DAY + timedelta(40): (1, 1, "0.00", "0.00"),
    }
