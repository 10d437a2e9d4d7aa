"""Groups of near-duplicate texts, by chosen paths through minwise tokens.

Texts are sets of word shingles.  A tree sends each set down a path that is
chosen by its smallest tokens under a few hash functions, so similar sets tend
to end in the same node.  Within a node all sets are compared by their tokens,
and on the full sets where these leave it open.  Several independent trees make
up for the links that one tree misses.  Linked texts form groups.

A text with many copies would need many full comparisons, so groups grow in
rounds.  At first each set is only compared with the most central one that it
resembles.  Sets that are then still apart are compared with all they resemble.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import drop_stage, stage_result
from .decontaminate import shingles
from .texts import TextSlice, mixed, text_slices, with_columns, words

SIMILARITY = 80  # least share of common shingles, in percent
WORDS = 5
TREES = 20
STEPS = 3  # tokens that choose a path; a link of the least similarity is missed by all trees once in 1.7 million
TOKENS = TREES * STEPS
MARKS = 192  # more smallest tokens, of sets that share a node with others
LIKE = 127  # least common marks of two sets that are compared in full; similar sets have fewer about once in a million
FIRST_TREES = 3  # trees that most links are found with
NODE_SETS = 2048  # most sets whose tokens are compared with one another in one go
BLOCK_SETS = 100  # most sets of a kind that are compared in full in one go
COLUMNS_AT_ONCE = 1 << 13

_SEEDS = np.random.default_rng(17).integers(1, 1 << 63, TOKENS + MARKS, dtype=np.uint64) | np.uint64(1)


def _sets(part: TextSlice, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text; fewer words than ``size`` make one, none make none."""
    hashes, firsts = words(part)
    return [np.unique(shingles(hashes[a:b], size)) for a, b in zip(firsts, firsts[1:])]


def _identities(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    return np.array([mixed(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)


def _smallest(sets: list[np.ndarray], seeds: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of each set under each seed; 0 for empty sets."""
    lengths = np.array([len(s) for s in sets])
    tokens = np.zeros((len(sets), len(seeds)), dtype=np.uint32)
    some = np.flatnonzero(lengths)
    if len(some):
        joined = np.concatenate(sets)
        starts = (np.cumsum(lengths) - lengths)[some]
        for k, seed in enumerate(seeds):
            tokens[some, k] = np.minimum.reduceat(((joined * seed) >> np.uint64(32)).astype(np.uint32), starts)
    return tokens


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _described(part: TextSlice, size: int) -> list[pa.Array]:
    sets = _sets(part, size)
    return [np.array([len(s) for s in sets]), _identities(sets), _lists(_smallest(sets, _SEEDS[:TOKENS]).view(np.int32))]


def _marked(part: TextSlice, size: int) -> list[pa.Array]:
    return [_lists(_smallest(_sets(part, size), _SEEDS[TOKENS:]).astype(np.uint16).view(np.int16))]


def _compare(rows: pa.Table, size: int) -> pa.Table:
    """Compares all sets of one node; links each group of similar sets to its smallest identity."""
    ids, sets = [], []
    for batch in rows.select(["set_id", "text"]).to_batches():
        for part in text_slices([batch]):
            found = _sets(part, size)
            ids += _identities(found).tolist()
            sets += found
    wanted = set(rows.column("set_id").to_pylist())
    first = {i: k for k, i in enumerate(ids) if i in wanted}
    ids, sets = np.array(list(first), dtype=np.int64), [sets[k] for k in first.values()]
    lengths = np.array([len(s) for s in sets])
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    shared = times[which] > 1
    number = np.cumsum(times > 1) - 1
    columns, owner = number[which[shared]], owner[shared]
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, [at, at + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), COLUMNS_AT_ONCE), dtype=np.float32)
        held[owner[a:b], columns[a:b] - at] = 1
        common += held @ held.T
    linked = 100 * common >= SIMILARITY * (lengths[:, None] + lengths - common)
    np.fill_diagonal(linked, True)
    least = ids.copy()
    while True:
        lower = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        if (lower == least).all():
            break
        least = lower
    moved = least != ids
    return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(least[moved], pa.int64())})


def _alike(marks: np.ndarray, paths: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
    """How many marks every two sets have in common, and whether a tree before ``tree`` brings them together too."""
    common = np.zeros((len(marks), len(marks)), dtype=np.uint8)
    before = np.zeros(common.shape, dtype=bool)
    rows = max(1, (1 << 22) // marks.size)
    for at in range(0, len(marks), rows):
        common[at : at + rows] = (marks[at : at + rows, None] == marks[None]).sum(axis=2, dtype=np.uint8)
    for t in range(tree):
        before |= paths[:, None, t] == paths[:, t]
    return common, before


def _around_centres(common: np.ndarray, alike: np.ndarray) -> Iterator[np.ndarray]:
    """Blocks in which each set meets one that it resembles, the most central ones first."""
    left = np.ones(len(common), dtype=bool)
    for centre in np.argsort(-common.sum(axis=1, dtype=np.int64), kind="stable"):
        near = np.flatnonzero(alike[centre] & left)
        left[near] = False
        left[centre] &= not len(near)
        for at in range(0, len(near), BLOCK_SETS):
            yield np.append(near[at : at + BLOCK_SETS], centre)


def _all_alike(alike: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
    """Blocks in which every two sets meet that resemble one another.

    Sets of one group needn't meet, so those of small groups are put together,
    and a large group is gone through once for all of them.
    """
    _, which, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((which, sizes[which]))
    some = order[alike.any(axis=1)[order]]
    parts = [some[at : at + BLOCK_SETS] for at in range(0, len(some), BLOCK_SETS)]
    for i, one in enumerate(parts):
        for other in parts[i:]:
            pairs = alike[np.ix_(one, other)]
            if pairs.any():
                yield np.union1d(one[pairs.any(axis=1)], other[pairs.any(axis=0)])


def _choose_blocks(rows: pa.Table, thorough: bool) -> pa.Table:
    """Blocks of sets to compare in full, chosen by the marks of one node's sets."""
    ids, groups = (rows.column(n).to_numpy() for n in ("set_id", "group"))
    marks, paths = (rows.column(n).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for n in ("marks", "paths"))
    common, before = _alike(marks, paths, rows.column("tree")[0].as_py() if thorough else 0)
    alike = (common >= LIKE) & (groups[:, None] != groups) & ~before
    blocks = list(_all_alike(alike, groups) if thorough else _around_centres(common, alike))
    node = rows.column("node")[0].as_py()
    return pa.table(
        {
            "node": np.full(sum(map(len, blocks)), node, dtype=np.int64),
            "block": np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]),
            "set_id": ids[np.concatenate(blocks)] if blocks else ids[:0],
        }
    )


def _dealt(members: DataFrame, thorough: bool) -> DataFrame:
    """Members of all nodes that hold sets of several groups, with nodes too large for one go dealt into parts.

    When ``thorough``, each set outside a node's largest group still meets all
    others: those sets go to several parts, and the largest group's to few.
    """
    sizes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("group").alias("least"), F.max("group").alias("most"))
    mixed = members.join(sizes.where("least < most").select("node", "size"), "node")
    small, large = mixed.where(F.col("size") <= NODE_SETS).drop("size"), mixed.where(F.col("size") > NODE_SETS)
    spread = F.xxhash64("set_id", "node")
    if not thorough:
        part = F.pmod(spread, F.ceil(F.col("size") / NODE_SETS))
        return small.unionByName(large.withColumn("node", F.xxhash64("node", part)).drop("size"))
    groups = large.groupBy("node", "group").agg(F.count("*").alias("size"))
    main = groups.groupBy("node").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.max("size").alias("inner"), F.sum("size").alias("all"))
    counts = main.select("node", "main", F.ceil((F.col("all") - F.col("inner")) / NODE_SETS).alias("outer_parts"), F.ceil(F.col("inner") / NODE_SETS).alias("inner_parts"))
    outside = F.col("group") != F.col("main")
    part = F.when(outside, F.pmod(spread, F.col("outer_parts"))).otherwise(F.col("outer_parts") + F.pmod(spread, F.col("inner_parts")))
    met = F.col("outer_parts") + F.when(outside, F.col("inner_parts")).otherwise(0)
    pairs = large.drop("size").join(counts, "node").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
    parts = pairs.withColumn("node", F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")))
    return small.unionByName(parts.select(*small.columns))


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (``a``, ``b``) is connected with: ``id`` and ``least``.

    Every round links the larger neighbours of an id to the smallest one, then
    the smaller ones; rounds end when links no longer change.
    """
    links, before = stage_result(links.where("a != b").distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = up.groupBy("a").agg(F.min("b").alias("least"))
        across = up.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = down.select("a", F.col("least").alias("b"))
        replaced, links = links, stage_result(across.unionByName(own).where("a != b").distinct(), "links")
        drop_stage(replaced)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
        before = now


def group_near_duplicates(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept``, and ``text_id`` for each row of ``docs``.

    Texts are linked when they share ``SIMILARITY`` percent of their shingles of
    ``size`` words; ``component_id`` is the smallest ``doc_id`` that a chain of
    links reaches, and ``kept`` marks that document.  A text without words is
    linked with nothing.  A row without a ``doc_id`` can be linked, but is kept
    only if no row of its group has one.  ``text_id`` is the text's ``xxhash64``.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    described = with_columns(texts, lambda part: _described(part, size), {"n_shingles": "bigint", "set_id": "bigint", "tokens": "array<int>"})
    rows = stage_result(described.drop("text"), "described_texts")
    sets = stage_result(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min_by(F.struct("doc_id", "text_id", "tokens"), F.struct("doc_id", "text_id")).alias("one"))
        .select("set_id", "one.*"),
        "distinct_sets",
    )

    nodes = [F.xxhash64(F.lit(t), *[F.col("tokens")[STEPS * t + i] for i in range(STEPS)]) for t in range(TREES)]
    paths = F.array(*[F.struct(F.lit(t).alias("tree"), node.alias("node")) for t, node in enumerate(nodes)])
    every = stage_result(sets.select("set_id", F.inline(paths)), "tree_members")
    shared = every.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    members = stage_result(every.join(shared.select("node"), "node", "left_semi"), "shared_nodes")
    drop_stage(every)

    # Only sets that share a node go on, with their texts: all others are linked with nothing.
    short = F.array(*[F.shiftright(node, 32).cast("int") for node in nodes]).alias("paths")
    going = stage_result(sets.join(members.select("set_id").distinct(), "set_id").select("set_id", "doc_id", "text_id", short), "sets_with_company")
    same = going["doc_id"].eqNullSafe(texts["doc_id"]) & (going["text_id"] == texts["text_id"])
    found = going.join(texts, same).select("set_id", "paths", "text").dropDuplicates(["set_id"])
    company = stage_result(with_columns(found, lambda part: _marked(part, size), {"marks": "array<smallint>"}), "texts_with_company")

    def links(trees: int, group: DataFrame | None, thorough: bool) -> DataFrame:
        """Links between sets that ``group`` leaves apart, found with some of the trees."""
        known = members.where(F.col("tree") < trees)
        if group is None:
            grouped = known.withColumn("group", F.col("set_id"))
        else:
            grouped = known.join(group, known["set_id"] == group["id"], "left").select(*known.columns, F.coalesce("least", "set_id").alias("group"))
        dealt = _dealt(grouped, thorough).join(company.select("set_id", "paths", "marks"), "set_id")
        blocks = dealt.groupBy("node").applyInArrow(lambda rows: _choose_blocks(rows, thorough), "node bigint, block bigint, set_id bigint")
        compared = stage_result(blocks, "blocks").join(company.select("set_id", "text"), "set_id")
        return stage_result(compared.groupBy("node", "block").applyInArrow(lambda rows: _compare(rows, size), "a bigint, b bigint"), "links")

    group = None
    for trees, thorough in [(FIRST_TREES, False), (TREES, False), (TREES, True)]:
        found = links(trees, group, thorough)
        if group is None or not found.isEmpty():
            joined = found if group is None else found.unionByName(group.select(F.col("id").alias("a"), F.col("least").alias("b")))
            group = stage_result(connected(joined), "groups")
    placed = rows.drop("tokens").join(group, rows["set_id"] == group["id"], "left")
    placed = placed.withColumn("_group", F.coalesce("least", "set_id")).drop("id", "least", "set_id")
    full, empty = placed.where("n_shingles > 0"), placed.where("n_shingles = 0")
    least = full.groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    named = full.join(least, "_group").unionByName(empty.withColumn("component_id", F.col("doc_id")))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_id")


def drop_near_duplicates(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one of rows that repeat its id and text."""
    kept = group_near_duplicates(docs, size).where("kept").select(F.col("doc_id").alias("id"), "text_id")
    # The columns of docs travel as one, so that none can clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_text"))
    same = rows["row_id"].eqNullSafe(kept["id"]) & (rows["row_text"] == kept["text_id"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["row_id", "row_text"]).select("row.*")
