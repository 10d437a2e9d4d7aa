"""Approximate nearest neighbours by inner product, over pruned neighbour graphs.

Vectors are dealt to shards of bounded size; each shard gets a directed graph.
Greedy searches over the graph so far propose a vector's neighbours, and
pruning with a relaxed distance keeps edges that lead in different directions.
A query walks every shard's graph with a beam, and its best finds are merged.

Inner products become distances by one more dimension that gives all vectors
of a shard the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
DEGREE = 32
BEAM = 64
STEP = 4  # vectors of the beam that are followed at once
RELAXED = 1.2
BATCH = 512


class NeighbourGraph:
    """A directed graph over the vectors of one shard."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None) -> None:
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.points = np.column_stack([vectors, extra]).astype(np.float32)
        self.start = int(np.argmax(self.points @ self.points.mean(axis=0)))
        self.edges = self._build() if edges is None else edges

    def _build(self) -> np.ndarray:
        size = len(self.points)
        random = np.random.default_rng(3)
        self.edges = random.integers(0, size, (size, min(DEGREE, size)), dtype=np.int32)
        for relaxed in (1.0, RELAXED):
            order = random.permutation(size)
            for at in range(0, size, BATCH):
                batch = order[at : at + BATCH]
                near, _ = self.search(self.points[batch], BEAM)
                self.edges[batch] = self._prune(batch, np.column_stack([near, self.edges[batch]]), relaxed)
                self._link_back(batch, relaxed)
        return self.edges

    def _link_back(self, batch: np.ndarray, relaxed: float) -> None:
        """Gives the batch's neighbours an edge back, and prunes them again."""
        ends, froms = self.edges[batch].ravel(), np.repeat(batch, self.edges.shape[1])
        order = np.argsort(ends, kind="stable")
        ends, froms = ends[order], froms[order]
        targets, firsts, counts = np.unique(ends, return_index=True, return_counts=True)
        for at in range(0, len(targets), BATCH):
            some, first, count = (x[at : at + BATCH] for x in (targets, firsts, counts))
            width = int(count.max())
            back = froms[np.minimum(first[:, None] + np.arange(width), (first + count - 1)[:, None])]
            self.edges[some] = self._prune(some, np.column_stack([self.edges[some], back]), relaxed)

    def _prune(self, of: np.ndarray, near: np.ndarray, relaxed: float) -> np.ndarray:
        """Up to ``DEGREE`` neighbours, nearest first, without those much nearer to one already taken."""
        points = self.points[near]
        far = ((points - self.points[of][:, None]) ** 2).sum(axis=2)
        far[near == of[:, None]] = np.inf
        rows = np.arange(len(of))
        left, chosen = far.copy(), np.empty((len(of), self.edges.shape[1]), dtype=np.int32)
        squares = (points**2).sum(axis=2)
        last = near[rows, far.argmin(axis=1)]
        for k in range(chosen.shape[1]):
            best = left.argmin(axis=1)
            open_ = np.isfinite(left[rows, best])
            last = np.where(open_, near[rows, best], last)
            chosen[:, k] = last  # a short list repeats its last neighbour
            if not open_.any():
                chosen[:, k:] = last[:, None]
                break
            taken = points[rows, best]
            between = squares + squares[rows, best][:, None] - 2 * np.matmul(points, taken[:, :, None])[:, :, 0]
            left[(relaxed**2 * between <= far) & open_[:, None]] = np.inf
            left[rows, best] = np.inf
        return chosen

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors met on each query's way, and their distances up to a constant."""
        count, size = len(queries), len(self.points)
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, size), dtype=bool)
        halves = (self.points**2).sum(axis=1) / 2
        ids = np.full((count, beam), self.start, dtype=np.int64)
        far = np.full((count, beam), np.inf, dtype=np.float32)
        far[:, 0] = halves[self.start] - queries @ self.points[self.start]
        followed = np.zeros((count, beam), dtype=bool)
        seen[:, self.start] = True
        while True:
            waiting = np.where(followed, np.inf, far)
            step = np.argpartition(waiting, min(STEP, beam - 1), axis=1)[:, :STEP]
            live = np.isfinite(np.take_along_axis(waiting, step, axis=1))
            if not live.any():
                return ids, far
            followed[rows, step] = True
            found = np.where(live[:, :, None], self.edges[ids[rows, step]], self.start).reshape(count, -1)
            found = np.sort(found, axis=1)
            new = ~seen[rows, found]
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[np.broadcast_to(rows, found.shape)[new], found[new]] = True
            reached = halves[found] - np.matmul(self.points[found], queries[:, :, None])[:, :, 0]
            reached[~new] = np.inf
            all_ids, all_far = np.column_stack([ids, found]), np.column_stack([far, reached])
            best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            followed = np.take_along_axis(np.column_stack([followed, np.zeros_like(new)]), best, axis=1)
            ids, far = np.take_along_axis(all_ids, best, axis=1), np.take_along_axis(all_far, best, axis=1)


def _usable(rows: DataFrame, vector: str) -> DataFrame:
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x != 0)"
    return rows.where(f"vec_id is not null and {vector} is not null and {finite}")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, its own id left out.

    Both tables have ``vec_id`` and ``vector``, all of one length.  Vectors
    that are null or zero, or hold a null or a value that isn't finite, take
    no part.  Of equal scores the smaller ``vec_id`` comes first.  Equal
    vectors stand in the graph once, with their ``k + 1`` smallest ids.
    """
    vectors, queries = _usable(vectors, vector), _usable(queries, vector)
    among = Window.partitionBy(vector).orderBy("vec_id")
    distinct = (
        vectors.select("vec_id", vector)
        .distinct()
        .withColumn("_n", F.row_number().over(among))
        .where(F.col("_n") <= k + 1)
        .groupBy(vector)
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    shards = vectors.count() // SHARD_VECTORS + 1
    blocks = queries.count() // QUERY_BLOCK + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows[vector].to_numpy()).astype(np.float64)
        ids = rows["ids"].to_numpy()
        graph = NeighbourGraph(points).edges
        packed = [points.tobytes(), graph.tobytes(), np.cumsum([0, *map(len, ids)]).tobytes(), np.concatenate(ids).astype(np.int64).tobytes()]
        return pd.DataFrame([[int(rows["shard"].iloc[0]), len(points), *packed]], columns=["shard", "size", "points", "graph", "ends", "ids"])

    graphs = distinct.withColumn("shard", F.pmod(F.xxhash64(vector), F.lit(shards))).groupBy("shard").applyInPandas(
        pack, "shard bigint, size bigint, points binary, graph binary, ends binary, ids binary"
    )
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", F.col(vector).alias("at"))).alias("queries"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.points).reshape(row.size, -1)
                graph = NeighbourGraph(points, np.frombuffer(row.graph, dtype=np.int32).reshape(row.size, -1))
                ends, ids = np.frombuffer(row.ends, dtype=np.int64), np.frombuffer(row.ids, dtype=np.int64)
                for at in range(0, len(row.queries), BATCH):
                    some = row.queries[at : at + BATCH]
                    yield _best(points, graph, ends, ids, np.array([q["vec_id"] for q in some]), np.array([q["at"] for q in some], dtype=np.float64), k)

    found = graphs.join(asked, "shard").select("size", "points", "graph", "ends", "ids", "queries")
    found = found.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _best(points, graph, ends, ids, query_ids, queries, k: int) -> pd.DataFrame:
    """The ``k`` best of one shard for some queries, by exact scores."""
    flat = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    near, far = graph.search(flat, max(BEAM, k + 1))
    scores = np.matmul(points[near], queries[:, :, None])[:, :, 0]
    counts = np.where(np.isfinite(far), ends[near + 1] - ends[near], 0)
    rows, places = np.nonzero(counts)
    lengths = counts[rows, places]
    first = ends[near[rows, places]]
    which = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    table = pd.DataFrame({"query_id": np.repeat(query_ids[rows], lengths), "vec_id": ids[which], "score": np.repeat(scores[rows, places], lengths)})
    table = table[table["query_id"] != table["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return table.groupby("query_id").head(k)
