"""The tree of all beginnings that conversations have in common.

Conversations are sorted by their turns, so those that begin alike lie side by
side and every beginning is an interval.  Between neighbours it is known how
many turns they share; with a sparse table of range minima over these numbers
each beginning finds both ends of its interval by binary search, on its own.

The sorted conversations are dealt into blocks of equal size.  Beginnings that
reach over the edge of a block are put together from what each block says of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import row_number_within
from ..sources.staging import stage_result

BLOCK = 4096  # conversations
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends string, whole boolean, block bigint"
)


def _name_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each turn's hash by one of all turns up to it."""
    for rows in batches:
        paths = [
            list(accumulate(turns or [], lambda before, turn: blake2b(before + turn, digest_size=16).digest(), initial=b""))[1:]
            for turns in rows.column("path").to_pylist()
        ]
        names = rows.schema.names
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.list_(pa.binary())) if n == "path" else rows.column(n) for n in names], names)


def _range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Table k holds at i the least of the ``2 ** k`` values from i on."""
    tables = [values]
    while 2 ** len(tables) <= len(values):
        half = 2 ** (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
    return tables


def _extents(shared: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row, and the one after the last, of those that begin with the same ``depth`` turns as ``row``.

    ``shared[i]`` is the number of turns that rows i - 1 and i share.
    """
    tables = _range_minima(shared)
    first, end = row.copy(), row + 1
    for k, least in reversed(list(enumerate(tables))):
        step = 2**k
        fits = end + step <= len(shared)
        fits[fits] = least[end[fits]] >= depth[fits]
        end[fits] += step
        fits = first >= step
        fits[fits] = least[first[fits] - step + 1] >= depth[fits]
        first[fits] -= step
    return first, end


def _common(one: list[bytes], other: list[bytes]) -> int:
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _block_nodes(rows: pa.Table, size: int) -> pa.Table:
    """What the conversations of one block say of each of their beginnings.

    ``rows`` also holds the neighbours at both edges, where there are any.
    """
    rows = rows.sort_by("place")
    block = rows.column("block")[0].as_py()
    own = np.flatnonzero(rows.column("place").to_numpy() // size == block)
    if not len(own):
        return pa.schema([]).empty_table()
    paths = [None, *rows.column("path").to_pylist(), None]
    paths = paths[own[0] : own[-1] + 3]
    edges = np.array([-1 if a is None or b is None else _common(a, b) for a, b in zip(paths, paths[1:])])
    paths, count = paths[1:-1], len(own)
    rows = rows.slice(own[0], count)
    convs = rows.column("conv_id").to_numpy()

    # Every beginning of every row, the empty one included.
    lengths = np.array([len(p) for p in paths])
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    row = np.repeat(np.arange(count), lengths + 1)
    depth = np.arange(at[-1]) - at[row]
    first, end = _extents(edges[:count], row, depth)
    words = np.zeros(at[-1], dtype=np.int64)
    words[depth > 0] = rows.column("words").combine_chunks().flatten().to_numpy()
    words = np.cumsum(words)
    words -= words[at[row]]  # of all turns up to this one
    place = at[first] + depth  # of the same beginning in the first row that has it

    node = np.flatnonzero(first == row)
    first, end, depth = first[node], end[node], depth[node]
    begins = (first > 0) | (depth > edges[0])
    finishes = (end < count) | (depth > edges[count])
    parent = np.where(depth > 0, place[node - (depth > 0)], -1)
    children = np.bincount(parent[begins & (depth > 0)], minlength=at[-1])[node]

    def total(values: np.ndarray, start: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[start]

    leaves = total(edges[1:] < lengths, first)
    spoken = words[at[1:] - 1]
    before = np.maximum(depth - 1, 0)
    new = spoken - words[at[:-1] + np.maximum(edges[:-1], 0)]
    unique = total(new, first + 1) + spoken[first] - words[at[first] + np.maximum(before, edges[first])]
    saved = total(spoken, first) - (end - first) * words[at[first] + before] - unique

    power = np.frexp(end - first)[1] - 1
    least = np.empty(len(node), dtype=np.int64)
    for k, table in enumerate(_range_minima(convs)):
        these = power == k
        least[these] = np.minimum(table[first[these]], table[end[these] - 2**k])
    whole = begins & finishes
    known = np.full(at[-1], False)
    known[node] = whole
    smallest = np.zeros(at[-1], dtype=np.int64)
    smallest[node] = least
    stop = np.bincount(place[at[1:] - 1], minlength=at[-1])[node]
    ids = list(map(str, convs.tolist()))

    def name(i: int, d: int) -> bytes | None:
        return None if d < 0 else paths[i][d - 1] if d else b""

    return pa.table(
        {
            "node": pa.array([name(i, d) for i, d in zip(first.tolist(), depth.tolist())], pa.binary()),
            "parent": pa.array([name(i, d - 1) for i, d in zip(first.tolist(), depth.tolist())], pa.binary()),
            "depth": depth,
            "conv_id": least,
            "parent_conv_id": pa.array(smallest[parent], mask=(depth == 0) | ~known[parent]),
            "n_convs": end - first,
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "ends": pa.array([",".join(ids[i : i + n]) for i, n in zip(first.tolist(), stop.tolist())], pa.string()),
            "whole": whole,
            "block": np.full(len(node), block),
        }
    )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, joined by commas; the lists of a node follow one another."""
    node = digest = None
    for rows in batches:
        done = []
        for name, ends in zip(rows.column("node").to_pylist(), rows.column("ends").to_pylist()):
            if name == node:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = name, sha256(ends.encode())
        yield _digests(done)
    if digest:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())], ["node", "ends_sha256"]
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role``, and ``text``; a missing role
    or text counts as an empty one, a missing ``turn`` comes first, and turns of
    equal number come in the order of their hashes.  Rows without a ``conv_id``
    are left out, other columns are ignored, and no conversation makes no tree.
    ``conversations`` names further ids, of conversations that may have no turn.

    - ``conv_id``: smallest id of the ``n_convs`` conversations that begin so
    - ``depth``: number of turns; ``parent_conv_id`` is the ``conv_id`` of the beginning that is one turn shorter
    - ``n_children``: beginnings that are one turn longer; ``n_leaves``: those that nothing continues, here or below
    - ``saved_tokens``: words that needn't be read again, here and below, if what conversations share is read once
    - ``ends_sha256``: digest of the ascending ids, joined by commas, of the conversations that end here

    Texts are hashed where they are read, however long.  Of each turn 30 bytes
    go on, and those of one conversation must fit in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    heard = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", said.alias("said"), words.alias("words")).alias("one")
    )
    paths = heard.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
        paths = paths.join(ids, "conv_id", "full")
    paths = paths.select(
        "conv_id",
        F.coalesce("all.said", F.array().cast("array<binary>")).alias("path"),
        F.coalesce("all.words", F.array().cast("array<int>")).alias("words"),
        F.lit(0).alias("_tree"),
    )
    named = paths.mapInArrow(_name_beginnings, paths.schema)
    placed = row_number_within(named, ["_tree"], [F.col("path"), F.col("conv_id")], "place", "bigint").withColumn("place", F.col("place") - 1)
    home, edge = F.floor(F.col("place") / block), F.col("place") % block
    seen_by = F.array(home, F.when((edge == 0) & (home > 0), home - 1), F.when(edge == block - 1, home + 1))
    dealt = placed.select("place", "conv_id", "path", "words", F.explode(F.array_compact(seen_by)).alias("block"))
    parts = stage_result(dealt.groupBy("block").applyInArrow(lambda rows: _block_nodes(rows, block), _PART), "beginnings")

    cut = parts.where("not whole")
    lists = cut.where("ends != ''").select("node", "block", "ends")
    digests = lists.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_digest_ends, "node binary, ends_sha256 string")
    joined = (
        cut.groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in _SUMS])
        .join(digests, "node", "left")
        .withColumns({"parent_conv_id": F.lit(None).cast("bigint"), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))})
    )
    nodes = parts.where("whole").withColumn("ends_sha256", F.sha2("ends", 256)).drop("ends", "whole", "block").unionByName(joined)
    settled = F.col("parent").isNull() | F.col("parent_conv_id").isNotNull()
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    looked_up = nodes.where(~settled).join(parents, "parent").withColumn("parent_conv_id", F.col("found")).drop("found")
    return nodes.where(settled).unionByName(looked_up).select("conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256")
