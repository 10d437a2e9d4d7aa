"""Removal of boilerplate lines: those on many sites, in as many different texts.

HyperLogLog sketches per line count its sites and texts; sketches merge in the
aggregation, so a line on every page of the web costs one small row a task.
Where an estimate is near the threshold both are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SITES = 5
SKETCH_BITS = 9
NEAR = 0.25  # estimates this far from the threshold are settled by exact counts


def _line_hashes(text: str) -> str:
    return f"transform(filter(transform(split({text}, '\\n'), l -> trim(l)), l -> l != ''), l -> xxhash64(l))"


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines found on at least ``min_sites`` sites, with the smallest ``doc_id`` that has each.

    Blank lines don't count, nor do rows without a site.  A line must also be
    in ``min_sites`` different texts: one that only comes with copies of a few
    texts is left to the removal of near duplicates.
    """
    lines = docs.select(
        "doc_id",
        F.col(site).alias("site"),
        F.when(F.col(site).isNotNull(), F.xxhash64("text")).alias("text_id"),
        F.explode(F.expr(f"array_distinct({_line_hashes('text')})")).alias("line"),
    )
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg("text_id", SKETCH_BITS)).alias("texts"),
        F.min("doc_id").alias("keeper"),
    )
    fewer = F.least("sites", "texts")
    wide = sketched.where(fewer >= (1 - NEAR) * min_sites)
    near = wide.where(fewer <= (1 + NEAR) * min_sites)
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), F.count_distinct("text_id").alias("texts"), F.min("doc_id").alias("keeper"))
        .where(fewer >= min_sites)
    )
    return wide.where(fewer > (1 + NEAR) * min_sites).select("line", "keeper").unionByName(exact.select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Takes boilerplate lines out of ``text`` and adds ``n_lines`` and ``n_removed``.

    The document with the smallest ``doc_id`` keeps its lines.  A null text
    stays null and counts no lines; an empty one has one empty line.  Columns
    ``n_lines`` and ``n_removed`` that ``docs`` already has are replaced.
    """
    found = boilerplate_lines(docs, site, min_sites)
    drops = (
        docs.select(F.col("doc_id").alias("doc"), F.explode(F.expr(f"array_distinct({_line_hashes('text')})")).alias("line"))
        .join(found, "line")
        .where(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy(F.xxhash64("doc").alias("key"))
        .agg(F.collect_set("line").alias("drop"))
    )
    names = [n for n in docs.columns if n not in ("n_lines", "n_removed")]
    # The columns of docs travel as one, so that none can clash with those used here.
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64("doc_id").alias("key")).join(drops, "key", "left")
    rows = rows.select("row", "drop", F.split("row.text", "\n").alias("lines"))
    clean = F.expr(
        "if(drop is null, row.text, array_join(filter(lines, l -> trim(l) = '' or not array_contains(drop, xxhash64(trim(l)))), '\n'))"
    )
    gone = F.expr("if(drop is null, 0, size(filter(lines, l -> trim(l) != '' and array_contains(drop, xxhash64(trim(l))))))")
    return rows.select(
        *[clean.alias(n) if n == "text" else F.col("row")[n].alias(n) for n in names],
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(gone, F.lit(0)).alias("n_removed"),
    )
