"""Removal of passages that repeat an earlier part of the corpus, judged by every string of 100 bytes.

The strings of a text are grouped into runs by the smallest hash among their
32-byte parts.  Equal strings have the same smallest part, so only runs with
the same part need to meet.  A run whose bytes all occur earlier is repeated
as a whole; where runs share the part but differ, their strings are compared
one by one, in the order of the corpus.

A part that very many runs have in common, such as a stock phrase, would bring
them all to one task.  Runs of such parts are cut into single strings, which
are grouped by their own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import stage_result
from .texts import Prefixes, TextSlice, mixed, text_slices

LENGTH = 100
PART = 32
TAG_BITS = 16  # tell texts apart whose rows have the same doc_id
# Runs of a part with about this many are cut up.  One text in SAMPLED is looked at to find such parts; which
# ones are found changes how the work is spread, never the result.
MANY_RUNS = 2_000
SAMPLED = 32
MOST_PARTS = 500_000  # bounds what is broadcast: the parts with the most runs, of 8 bytes each


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    return np.minimum(hashes[: len(hashes) - width + size], hashes[width - size :]) if width > size else hashes


def _ranges(marked: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring numbers; a number in ``breaks`` begins a new one."""
    new = np.append(True, (np.diff(marked) > 1) | np.isin(marked[1:], breaks)) if len(marked) else np.zeros(0, bool)
    firsts = np.flatnonzero(new)
    return marked[firsts], marked[np.append(firsts[1:], len(marked))[: len(firsts)] - 1]


def _runs(part: TextSlice, frequent: np.ndarray) -> list[np.ndarray]:
    """Text, first string, number of strings, smallest part, and hash of every run; a hash of 0 marks strings
    that occur earlier in the same text.

    Runs of ``frequent`` parts have one string each, and its hash for a part.
    """
    size = len(part.data)
    starts, ends = part.bounds[:-1], part.bounds[1:]
    if size < LENGTH:
        return [np.zeros(0, np.int64)] * 5
    prefixes = Prefixes(part.data)
    at = np.arange(size - PART + 1)
    least = _smallest(prefixes.hashes(at, at + PART), LENGTH - PART + 1)
    whole = np.zeros(len(least) + 1, dtype=np.int8)
    long_ = ends - starts >= LENGTH
    np.add.at(whole, starts[long_], 1)
    np.add.at(whole, ends[long_] - LENGTH + 1, -1)
    inside = np.flatnonzero(np.cumsum(whole[:-1]))
    new = np.append(True, (least[inside[1:]] != least[inside[:-1]]) | (np.diff(inside) > 1))
    new |= np.isin(inside, starts)
    heads = np.flatnonzero(new)
    cut_up = np.isin(least[inside[heads]], frequent)
    if cut_up.any():
        lengths = np.diff(np.append(heads, len(inside)))
        heads = np.flatnonzero(new | np.repeat(cut_up, lengths))
        cut_up = np.repeat(cut_up, np.where(cut_up, lengths, 1))
    first, count = inside[heads], np.diff(np.append(heads, len(inside)))
    run = prefixes.hashes(first, first + count - 1 + LENGTH) | np.uint64(1)
    shared = np.where(cut_up, run, least[first])

    text = np.searchsorted(starts, inside, side="right") - 1
    strings = prefixes.hashes(inside, inside + LENGTH) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(strings, kind="stable")
    again = np.sort(order[1:][strings[order[1:]] == strings[order[:-1]]])
    own_first, own_last = _ranges(inside[again], starts)
    firsts = np.append(first, own_first)
    texts = np.searchsorted(starts, firsts, side="right") - 1
    counts = np.append(count, own_last - own_first + 1)
    # Strings found here already are dealt out evenly.
    parts = np.append(shared, own_first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return [texts, firsts - starts[texts], counts, parts.view(np.int64), np.append(run, np.zeros(len(own_first), np.uint64)).view(np.int64)]


def _repeated_here(ids: pa.Array, places: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Marks runs that equal an earlier one of the same slice."""
    ranks = pc.rank(ids, null_placement="at_start", tiebreaker="dense").to_numpy()
    order = np.lexsort((places, ranks, runs))
    runs, ranks, places = runs[order], ranks[order], places[order]
    heads = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.zeros(0, np.int64)
    first = np.repeat(heads, np.diff(np.append(heads, len(runs))))
    marks = np.zeros(len(runs), dtype=bool)
    marks[order] = (ranks != ranks[first]) | (places != places[first])
    return marks


def _find_runs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        texts, firsts, counts, parts, runs = _runs(part, frequent)
        ids = part.rows.column("doc_id").take(pa.array(texts))
        places = firsts << TAG_BITS | part.rows.column("tag").to_numpy()[texts]
        # Only the first of equal runs has to meet those of other slices; the others are dealt out evenly.
        again = np.flatnonzero(_repeated_here(ids, places, runs))
        runs[again] = 0
        parts[again] = mixed(again.astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts), pa.array(runs), ids, pa.array(places), pa.array(counts.astype(np.int32))],
            ["part", "run", "doc_id", "place", "strings"],
        )


def _frequent_parts(texts: DataFrame, schema: str) -> np.ndarray:
    """The parts that about ``MANY_RUNS`` runs or more have, judged by a sample of the texts."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "tag"), F.lit(SAMPLED)) == 0)
    runs = sample.mapInArrow(lambda batches: _find_runs(batches, np.zeros(0, np.uint64)), schema).where("run != 0")
    counts = runs.groupBy("part").count().where(F.col("count") >= MANY_RUNS / SAMPLED)
    found = counts.orderBy(F.desc("count"), "part").limit(MOST_PARTS).select("part").toPandas()["part"]
    return found.to_numpy(dtype=np.int64).view(np.uint64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs of each text."""
    for part in text_slices(batches):
        rows = part.rows.select(["doc_id", "runs"]).to_pylist()
        parts, ids, places, pieces = [], [], [], []
        for row, start in zip(rows, part.bounds):
            for run in row["runs"]:
                first = start + (run["place"] >> TAG_BITS)
                parts.append(run["part"])
                ids.append(row["doc_id"])
                places.append(run["place"])
                pieces.append(part.data[first : first + run["strings"] - 1 + LENGTH].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int64()), pa.array(ids, part.rows.column("doc_id").type), pa.array(places, pa.int64()), pa.array(pieces, pa.binary())],
            ["part", "doc_id", "place", "piece"],
        )


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that occur in an earlier piece of the same part; pieces come by part, then in corpus order."""
    last, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            rows = batch.slice(at, 8192)
            pieces = rows.column("piece").to_pylist()
            parts = rows.column("part").to_numpy()
            bounds = np.cumsum([0, *map(len, pieces)])
            counts = np.diff(bounds) - LENGTH + 1
            owner = np.repeat(np.arange(len(pieces)), counts)
            starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - bounds[:-1], counts)
            strings = Prefixes(np.frombuffer(b"".join(pieces), np.uint8)).hashes(starts, starts + LENGTH)
            values, firsts = np.unique(strings, return_index=True)
            again = np.ones(len(strings), dtype=bool)
            again[firsts] = False
            if parts[0] == last:
                again |= np.isin(strings, seen)
            ending = np.unique(strings[parts[owner] == parts[-1]])
            seen = np.union1d(seen, ending) if parts[0] == last == parts[-1] else ending
            last = parts[-1]
            first, end = _ranges(starts[again], bounds[:-1])
            piece = np.searchsorted(bounds, first, side="right") - 1
            moved = (first - bounds[piece]) << TAG_BITS
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(piece)), pa.array(rows.column("place").to_numpy()[piece] + moved), pa.array((end - first + 1).astype(np.int32))],
                ["doc_id", "place", "strings"],
            )


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        n_removed, n_spans, hashes, kept = [], [], [], []
        found = part.rows.column("found")
        for i, (start, end) in enumerate(zip(part.bounds, part.bounds[1:])):
            data = part.data[start:end]
            ranges = found[i].as_py() or []
            change = np.zeros(len(data) + 1, dtype=np.int32)
            for r in ranges:
                first = r["place"] >> TAG_BITS
                change[first] += 1
                change[first + r["strings"] - 1 + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            rest = data[~gone].tobytes() if ranges else data.tobytes()
            n_removed.append(len(data) - len(rest))
            n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            hashes.append(hashlib.sha256(rest).hexdigest())
            kept.append(rest)
        columns = [part.rows.column("doc_id"), pa.array(np.diff(part.bounds)), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(hashes, pa.string()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        )


def _tag(place: str) -> Column:
    return F.col(place).bitwiseAND((1 << TAG_BITS) - 1)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every byte in a string of ``LENGTH`` bytes that also starts earlier in the corpus.

    Earlier means at a smaller ``doc_id`` (null is the smallest) or further
    left in the same document; rows that repeat an id and its text count as
    one document.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256``, and ``kept`` (the bytes left; cut inside
    a character, they need not be valid text).  A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("tag", F.xxhash64("text").bitwiseAND((1 << TAG_BITS) - 1))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part bigint, run bigint, doc_id {id_type}, place bigint, strings int"
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_parts(texts, schema))
    runs = texts.mapInArrow(lambda batches: _find_runs(batches, frequent.value), schema)
    same_part, same_run = Window.partitionBy("part"), Window.partitionBy("part", "run")
    here = F.struct("doc_id", "place")
    met = (
        runs.withColumns({"_least": F.min("run").over(same_part), "_most": F.max("run").over(same_part)})
        .withColumn("_first", F.min(here).over(same_run))
        .withColumn("whole", (F.col("run") == 0) | (F.col("_first") < here))
        .where("whole or _least != _most")
        .select("part", "doc_id", "place", "strings", "whole")
    )
    met = stage_result(met, "shared_runs")
    keys = ["doc_id", "tag"]

    def by_text(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.groupBy(F.col("doc_id").alias("_id"), _tag("place").alias("_tag")).agg(F.collect_set(F.struct(*columns)).alias(name))

    def joined(lists: DataFrame, how: str) -> DataFrame:
        same = texts["doc_id"].eqNullSafe(lists["_id"]) & (texts["tag"] == lists["_tag"])
        return texts.join(lists, same, how)

    open_runs = joined(by_text(met.where("not whole"), "runs", "part", "place", "strings"), "inner").select(*keys, "text", "runs")
    pieces = open_runs.mapInArrow(_cut, f"part bigint, doc_id {id_type}, place bigint, piece binary")
    one_each = pieces.repartition("part").dropDuplicates(["part", "doc_id", "place"])
    ordered = one_each.sortWithinPartitions("part", "doc_id", "place")
    parts = ordered.mapInArrow(_seen_before, f"doc_id {id_type}, place bigint, strings int")
    found = by_text(met.where("whole").select("doc_id", "place", "strings").unionByName(parts), "found", "place", "strings")
    return joined(found, "left").select("doc_id", "text", "found").mapInArrow(
        _keep_rest, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
