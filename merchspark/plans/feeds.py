"""Files that other systems send: till lines sent again, and exported reservation pickups.

Lines are checked with built-in expressions and none is lost: each has a status
that says why it was taken or not.  The files are small next to the till lines,
which are only reduced to the transactions that the files name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RULES, Rules
from ..functions.measures import conform
from ..functions.text import as_date, as_number, strip_line
from ..sources.tables import RetailTables
from ..sources.uploads import parse_reservation_pickups, refused_files
from .baskets import reservation_pickups

LINE_SCHEMA = "pos_trans_id bigint, store_id bigint, item_id bigint, bus_date date, qty_sold int, net_sales_amt decimal(18,2)"
LINE_COLUMNS = ["pos_trans_id", "store_id", "item_id", "bus_date", "qty_sold", "net_sales_amt"]


def _known(lines: DataFrame, others: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds whether ``others`` has a row with the keys of a line."""
    wanted = lines.select(*keys).distinct()
    found = others.select(*keys).join(wanted, keys, "left_semi").distinct().withColumn(name, F.lit(True))
    return lines.join(found, keys, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def checked_till_lines(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Till lines that stores sent again, with their status and raw text.

    The status is the first that applies: ``malformed``, ``unknown_item``,
    ``unknown_store``, ``loaded`` for a transaction whose day is there already,
    or ``new``.  Malformed lines have no values.
    """
    fields = F.split("line", ",", -1)
    text = [strip_line(F.get(fields, F.lit(i))) for i in range(len(LINE_COLUMNS))]
    values = [
        as_number(text[0], "bigint"), as_number(text[1], "bigint"), as_number(text[2], "bigint"),
        as_date(text[3]), as_number(text[4], "int"), as_number(text[5], "decimal(18,2)", 2),
    ]
    sent = t.feed_line.where(F.col("file_name").startswith(rules.feeds.till_lines))
    parsed = sent.select("line_id", "line", F.size(fields).alias("fields"), *[v.alias(n) for v, n in zip(values, LINE_COLUMNS)])
    good = F.col("fields") == len(LINE_COLUMNS)
    for name in LINE_COLUMNS:
        good = good & F.col(name).isNotNull()
    typed = parsed.where(good).drop("fields")
    typed = _known(typed, t.merch_item, ["item_id"], "item_known")
    typed = _known(typed, t.store_location, ["store_id"], "store_known")
    typed = _known(typed, t.pos_line, ["pos_trans_id", "store_id", "bus_date"], "loaded")
    status = (
        F.when(~F.col("item_known"), "unknown_item").when(~F.col("store_known"), "unknown_store").when(F.col("loaded"), "loaded").otherwise("new")
    )
    bad = parsed.where(~F.coalesce(good, F.lit(False))).select("line_id", "line", F.lit("malformed").alias("status"))
    return typed.withColumn("status", status).drop("item_known", "store_known", "loaded").unionByName(bad, allowMissingColumns=True)


def till_resend_load(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Status and values of every till line that was sent again."""
    return conform(checked_till_lines(t, rules), f"line_id bigint, status string, {LINE_SCHEMA}")


def exported_pickups(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Every line of the exported pickup files but their headers, parsed, with its status and text."""
    return parse_reservation_pickups(t.feed_line.where(F.col("file_name").startswith(rules.feeds.pickups)))


def reservation_pickup_reconciliation(t: RetailTables, rules: Rules = RULES) -> DataFrame:
    """Transactions that collected a reservation, by the exported files, the tills, or both.

    A file with too many rejected lines is refused as a whole.
    """
    lines = exported_pickups(t, rules)
    taken = lines.where("status = 'ok'").join(refused_files(lines, rules.uploads.max_errors), "file_name", "left_anti")
    exported = taken.select("pos_trans_id", "store_id").dropna().withColumns({"exported": F.lit(True), "at_till": F.lit(False)})
    tills = reservation_pickups(t).withColumns({"exported": F.lit(False), "at_till": F.lit(True)})
    pairs = exported.unionByName(tills).groupBy("pos_trans_id", "store_id").agg(F.max("exported").alias("exported"), F.max("at_till").alias("at_till"))
    return conform(pairs, "pos_trans_id bigint, store_id bigint, exported boolean, at_till boolean")
