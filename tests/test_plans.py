"""Physical-plan checks: no Python in the hot path, no pairing of rows, filters at the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from merchspark.jobs import baskets, reorder, replenishment, selloff, stock, vendors

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_outlier_plan_before_ranking_has_no_python_or_pairing(spark, data_root):
    from merchspark.config import DEFAULT_AS_OF
    from merchspark.plans.selloff import unranked_outliers
    from merchspark.sources.tables import RetailTables

    text = plan_text(unranked_outliers(RetailTables.at(spark, os.path.join(data_root, "sf0.01")), DEFAULT_AS_OF))
    assert "stock_interval" in text and not [w for w in FORBIDDEN if w in text]


@pytest.mark.parametrize("job", [replenishment.store_item_sales_velocity, selloff.weekly_selloff_metrics])
def test_items_are_filtered_before_the_facts_are_summed(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above: list[str] = []  # the operators that a line's rows go on to
    found = []
    for line in plan:
        above = [a for a in above if depth(a) < depth(line)] + [line]
        if "Join LeftSemi" in line and "item_id" in line:
            found.append(any("Aggregate" in a for a in above))
    assert any(found)


def test_till_lines_stay_out_of_the_stock_history(spark, data_root):
    plan = stock.stockout_lost_sales(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above: list[str] = []  # the operators that a line's rows go on to
    for line in plan:
        above = [a for a in above if depth(a) < depth(line)] + [line]
        if "Relation" in line and "bus_date" in line:
            break
    # Ordered by day with the stock rows, every till line would be dealt out twice.
    assert "bus_date" in above[-1] and not [a for a in above if "Window" in a]


def test_week_filter_reaches_the_till_line_scan(spark, data_root):
    text = plan_text(selloff.item_sales_summary(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "bus_date" in line]
    assert scan and "GreaterThanOrEqual(bus_date,2016-05-29)" in scan[0]


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(vendors.vendor_sales(spark, os.path.join(data_root, "sf0.01")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "net_sales_amt" in line]
    assert schemas and "load_ts" not in schemas[0] and "resv_pickup_no" not in schemas[0]


def test_date_filters_prune_a_partitioned_sales_table(spark, data_root, tmp_path):
    from merchspark.plans import selloff as plan
    from merchspark.sources.schemas import SCHEMAS
    from merchspark.sources.tables import RetailTables

    src = os.path.join(data_root, "sf0.01")
    flat = RetailTables.at(spark, src)
    flat.pos_line.write.partitionBy("bus_date").parquet(str(tmp_path / "pos_line"))
    partitioned = spark.read.schema(SCHEMAS["pos_line"]).parquet(str(tmp_path / "pos_line"))
    names = ["merch_item", "store_location", "merch_hierarchy", "stock_interval", "stock_movement"]
    t = RetailTables.from_frames(spark, pos_line=partitioned, **{n: flat.table(n) for n in names})
    text = plan_text(plan.weekly_selloff_metrics(t))
    pruned = [line for line in text.splitlines() if "PartitionFilters" in line and "bus_date" in line]
    assert pruned and "2016-05-29" in pruned[0]
    df = plan.weekly_selloff_outliers(t)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, plan.weekly_selloff_outliers(flat).collect()))


def test_stock_date_test_reaches_the_scan(spark, data_root):
    from merchspark.jobs import stock

    text = plan_text(stock.stock_position_at_date(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "inv_start_date" in line]
    assert scan and "LessThanOrEqual(inv_start_date,2016-06-07)" in scan[0]
    assert "GreaterThanOrEqual(inv_end_date,2016-06-07)" in scan[0]
