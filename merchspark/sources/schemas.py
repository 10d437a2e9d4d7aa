"""Declared schemas of the retail tables.

Tables are always read against these schemas; nothing is inferred.  Money
is decimal(18,2), ids are 64-bit unless the business keeps them small.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BARCODE = _struct(("barcode_type_id", I), ("barcode", S))
CLAIM = _struct(("adv_clm_id", L), ("fund_type_id", I), ("clm_amt", MONEY))
FUND = _struct(("fund_type_id", I), ("fund_amt", MONEY))

SCHEMAS: dict[str, T.StructType] = {
    "merch_item": _struct(
        ("item_id", L), ("title", S), ("artist_lname", S), ("artist_fname", S),
        ("upc", S), ("ean", S), ("isbn", S), ("prod_code", I), ("prod_dept_id", I),
        ("grp_dept_id", I), ("prod_cat1_key", I), ("prod_cat2_key", L), ("status", S),
        ("availability", S), ("returnable", I), ("street_date", D), ("cost", MONEY),
        ("buy_vendor_id", L), ("rtn_vendor_id", L), ("mfr_id", I),
        ("barcodes", T.ArrayType(BARCODE, True)),
    ),
    "merch_vendor": _struct(
        ("vendor_id", L), ("name", S), ("vend_type_id", I), ("vend_subtype_id", S),
        ("inactv_date", D),
    ),
    "store_location": _struct(
        ("store_id", L), ("store_name", S), ("loc_type", S), ("comp_flg", S),
        ("comp_type", I), ("store_grp_all_id", I), ("open_date", D), ("close_date", D),
    ),
    "merch_hierarchy": _struct(
        ("prod_cat2_key", L), ("prod_code", I), ("prod_code_descr", S),
        ("prod_cat1_key", I), ("prod_cat1_descr", S), ("prod_cat2_descr", S),
        ("prod_dept_id", I), ("prod_dept_descr", S), ("grp_dept_id", I),
        ("grp_dept_descr", S),
    ),
    "pos_line": _struct(
        ("pos_trans_id", L), ("store_id", L), ("item_id", L), ("bus_date", D),
        ("qty_sold", I), ("net_sales_amt", MONEY), ("coup_amt", MONEY), ("net_cost", MONEY),
        ("mkt_plc_id", I), ("is_ovrng", S), ("is_goshp_id", I), ("resv_pickup_no", L),
        ("load_ts", T.TimestampNTZType()),
    ),
    "stock_interval": _struct(
        ("store_id", L), ("item_id", L), ("inv_start_date", D), ("inv_end_date", D),
        ("on_hand", I), ("on_order", I), ("tg_prc", MONEY), ("inv_value", MONEY),
    ),
    "stock_movement": _struct(
        ("doc_no", L), ("doc_line", I), ("doc_type", S), ("doc_date", D), ("vendor_id", L),
        ("shipfrom", L), ("shipto", L), ("store_id", L), ("item_id", L), ("po_no", L),
        ("po_line_no", I), ("qty", I), ("std_cost", MONEY), ("item_class", I),
    ),
    "po_line": _struct(
        ("po_id", L), ("line_num", I), ("item_id", L), ("po_dt", D), ("po_type_id", S),
        ("po_hdr_stat_id", S), ("shipto_id", L), ("vendor_id", L), ("po_xmit_type_id", S),
        ("po_stat_id", S), ("po_qty", I), ("recv_qty", I), ("expd_recv_qty", I),
        ("po_cost", MONEY), ("ship_dt", D), ("expd_ship_dt", D),
    ),
    "no_reorder_period": _struct(
        ("item_id", L), ("sdate", D), ("edate", D), ("no_reord_id", I),
    ),
    "map_price": _struct(
        ("item_id", L), ("sdate", D), ("edate", D), ("min_prc", MONEY), ("actv", S),
    ),
    "ad_agreement": _struct(
        ("adv_id", L), ("rtp_id", L), ("adv_descr", S), ("adv_sdate", D), ("adv_edate", D),
        ("vendor_id", L), ("prod_dept_id", I), ("rtp_stat_id", I),
        ("claims", T.ArrayType(CLAIM, True)), ("funds", T.ArrayType(FUND, True)),
    ),
    "upload_line": _struct(("file_name", S), ("line_no", I), ("line", S)),
    "vendor_cost_change": _struct(
        ("change_id", L), ("item_id", L), ("effective_date", D), ("old_cost", MONEY), ("new_cost", MONEY),
    ),
    "feed_line": _struct(("line_id", L), ("file_name", S), ("line_no", I), ("line", S)),
}

TABLES = tuple(SCHEMAS)
