"""Jobs that write reports and table states: sorted files, bounded files, new folders only."""

from __future__ import annotations

import glob
import os

import pytest

from merchspark.jobs import baskets, catalog, reorder, replenishment, selloff, vendors
from merchspark.sources.schemas import SCHEMAS
from merchspark.sources.uploads import UploadRejected


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _lines(folder: str) -> list[list[str]]:
    rows = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        text = open(f).read().splitlines()
        rows.extend(line.split("|") for line in text[1:])
    return rows


def _header(folder: str) -> list[str]:
    first = sorted(f for f in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(f) > 0)[0]
    return open(first).readline().rstrip("\n").split("|")


def test_selloff_reports_are_sorted_by_department_and_rank(spark, data_dir, tmp_path):
    top, out = selloff.weekly_selloff_reports(spark, data_dir, str(tmp_path))
    rows = _lines(out)
    assert len(rows) == selloff.weekly_selloff_outliers(spark, data_dir).count() > 0
    h = _header(out)
    keys = [(r[h.index("prod_dept_descr")], int(r[h.index("sales_rank")])) for r in rows]
    assert keys == sorted(keys)
    assert len(_lines(top)) == selloff.weekly_selloff_top_ten(spark, data_dir).count()
    named = {"buy_vendor_id", "vendor_name", "status", "availability", "prod_cat1_descr", "prod_cat2_descr", "grp_dept_descr"}
    assert named <= set(h) and named <= set(_header(top)) and len(set(h)) == len(h)


def test_item_list_run_writes_rejected_lines_even_when_the_load_fails(spark, data_dir, tmp_path):
    paths = catalog.item_list_run(spark, data_dir, str(tmp_path / "good"))
    loaded = catalog.item_list_load(spark, data_dir)
    assert spark.read.parquet(paths["items"]).count() == loaded.filter("status = 'ok'").count() > 0
    assert len(_lines(paths["rejected"])) == loaded.filter("status <> 'ok'").count()

    # Made-up upload in which no line is a key.
    lines = [("item_list_nonmedia.csv", i, "item_key" if i == 1 else f"junk{i}") for i in range(1, 401)]
    upload = spark.createDataFrame(lines, SCHEMAS["upload_line"])
    upload.write.parquet(str(tmp_path / "tables" / "upload_line.parquet"))
    with pytest.raises(UploadRejected):
        catalog.item_list_run(spark, str(tmp_path / "tables"), str(tmp_path / "bad"))
    assert len(_lines(str(tmp_path / "bad" / "rejected"))) == 399


def test_no_reorder_run_bounds_files_and_refuses_to_overwrite(spark, data_dir, tmp_path):
    out = reorder.no_reorder_upkeep_run(spark, data_dir, str(tmp_path / "periods"))
    assert spark.read.parquet(out).count() == reorder.no_reorder_upkeep(spark, data_dir).count()
    for f in glob.glob(os.path.join(out, "part-*.parquet")):
        assert spark.read.parquet(f).count() <= 163000
    with pytest.raises(Exception):
        reorder.no_reorder_upkeep_run(spark, data_dir, out)


def test_other_reports(spark, data_dir, tmp_path):
    card = vendors.vendor_scorecard_report(spark, data_dir, str(tmp_path / "card"))
    ids = [int(r[0]) for r in _lines(card)]
    assert ids == sorted(ids) and len(ids) == vendors.vendor_scorecard(spark, data_dir).count()
    prices = baskets.map_pricing_export(spark, data_dir, str(tmp_path / "map"))
    items = [int(r[0]) for r in _lines(prices)]
    assert items == sorted(items) and len(items) == baskets.map_pricing_report(spark, data_dir).count()
    repl = replenishment.replenishment_report(spark, data_dir, str(tmp_path / "repl"))
    assert len(_lines(repl)) == replenishment.replenishment_candidates(spark, data_dir).count() > 0
