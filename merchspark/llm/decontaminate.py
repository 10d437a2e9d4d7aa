"""Benchmark items inside training texts, found by BM25 over an inverted index of the items.

Every passage of a text is a query.  Items are retrieved when they reach a
share of the score that they give themselves; block-max WAND skips those that
can't.  What is retrieved is verified by the five-word sequences of question
and answer that the passage holds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import TextSlice, kept_in_worker, mixed, text_slices, unused_name, with_columns, words

K1, B = 1.2, 0.75
LEAST_SCORE = 0.5  # of the score that an item gives itself
LEAST_OVERLAP = 0.8
SHINGLE = 5
BLOCK = 16  # postings that share a bound
INDEX_BYTES = 32 << 20  # text of the items in one index; more items make more indexes
LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words are one run."""
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = mixed(total * np.uint64(31) + hashes[k : len(hashes) - size + 1 + k])
    return total


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    found = []
    for part in text_slices([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]):
        hashes, firsts = words(part)
        found += [hashes[a:b] for a, b in zip(firsts, firsts[1:])]
    return found


def _answer_words(text: str) -> int:
    """Words of the last sentence, which holds the answer; none if the text is one sentence."""
    parts = re.split(r"(?<=[.!?:])\s+", text.strip())
    return len(parts[-1].split()) if len(parts) > 1 else 0


class ItemIndex:
    """Postings of benchmark items by word, in blocks with the largest share of a score in each."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids = ids
        sequences = _word_hashes(texts)
        self.longest = max(map(len, sequences), default=0)
        self.parts = []
        for text, hashes in zip(texts, sequences):
            runs = shingles(hashes)
            cut = max(len(runs) - _answer_words(text), 0)
            self.parts.append((np.unique(runs[:cut]), np.unique(runs[cut:])))
        mean = np.mean([len(s) for s in sequences]) if sequences else 1
        spread = defaultdict(int)
        counts = [np.unique(s, return_counts=True) for s in sequences]
        for terms, _ in counts:
            for term in terms.tolist():
                spread[term] += 1
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        telling: list[tuple[int, int, float]] = []
        for item, (terms, times) in enumerate(counts):
            rarity = np.log(1 + (len(ids) - np.array([spread[t] for t in terms.tolist()]) + 0.5) / (np.array([spread[t] for t in terms.tolist()]) + 0.5))
            shares = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * len(sequences[item]) / mean))
            shares = shares / max(shares.sum(), 1e-9)
            for term, share in zip(terms.tolist(), shares.tolist()):
                postings[term].append((item, share))
            # Its commonest words give half the least score at most, so a passage needs the rest from the others.
            order = np.argsort(shares, kind="stable")
            for k in order[np.cumsum(shares[order]) >= LEAST_SCORE / 2].tolist():
                telling.append((int(terms[k]), item, float(shares[k])))
        self.postings = dict(postings)
        self.bounds = {t: [max(s for _, s in p[i : i + BLOCK]) for i in range(0, len(p), BLOCK)] for t, p in postings.items()}
        telling.sort()
        self.telling, self.first = np.unique(np.array([t for t, _, _ in telling], dtype=np.uint64), return_index=True)
        self.first = np.append(self.first, len(telling))
        self.items = np.array([i for _, i, _ in telling], dtype=np.int64)
        self.shares = np.array([s for _, _, s in telling])

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that reach ``LEAST_SCORE`` for a passage's distinct words, by block-max WAND."""
        lists = [[0, self.postings[t], self.bounds[t], max(self.bounds[t])] for t in terms if t in self.postings]
        found = []
        while lists:
            lists.sort(key=lambda x: x[1][x[0]][0])
            bound, pivot = 0.0, None
            for k, (_, _, _, most) in enumerate(lists):
                bound += most
                if bound >= LEAST_SCORE:
                    pivot = k
                    break
            if pivot is None:
                break
            item = lists[pivot][1][lists[pivot][0]][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]][0] == item:
                pivot += 1
            for entry in lists[: pivot + 1]:
                while entry[0] < len(entry[1]) and entry[1][entry[0]][0] < item:
                    entry[0] += 1
            at = [e for e in lists[: pivot + 1] if e[0] < len(e[1]) and e[1][e[0]][0] == item]
            if sum(e[2][e[0] // BLOCK] for e in at) >= LEAST_SCORE:
                score = sum(e[1][e[0]][1] for e in at)
                if score >= LEAST_SCORE:
                    found.append((item, score))
            for entry in at:
                entry[0] += 1
            lists = [e for e in lists if e[0] < len(e[1])]
        return found

    def _passages(self, hashes: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int]]:
        """Text and number of the passages in which some item can reach the least score.

        Passages overlap by half, so a whole item lies in one of them.
        """
        at = np.minimum(np.searchsorted(self.telling, hashes), len(self.telling) - 1)
        hits = np.flatnonzero(self.telling[at] == hashes)
        texts = np.searchsorted(firsts, hits, side="right") - 1
        places = (hits - firsts[texts]) // self.longest
        lengths = self.first[at[hits] + 1] - self.first[at[hits]]
        ends = np.cumsum(lengths)
        postings = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - self.first[at[hits]], lengths)
        # One number for text, passage, and item; a word also counts for the passage before.
        room = len(hashes) // self.longest + 2
        keys = (np.repeat(texts * room + places + 1, lengths)) * len(self.ids) + self.items[postings]
        keys, which = np.unique(np.concatenate([keys, keys - len(self.ids)]), return_inverse=True)
        sums = np.bincount(which, weights=np.tile(self.shares[postings], 2), minlength=len(keys))
        reached = np.unique(keys[sums >= LEAST_SCORE / 2 - 1e-9] // len(self.ids))
        return [(k // room, k % room - 1) for k in reached.tolist() if k % room]

    def leaks(self, part: TextSlice) -> list[list[dict]]:
        """The verified items of each text of a slice, in order of their ids."""
        found: list[dict[int, dict]] = [{} for _ in range(part.size)]
        if not len(self.telling):
            return [[] for _ in found]
        hashes, firsts = words(part)
        for text, place in self._passages(hashes, firsts):
            start = firsts[text] + place * self.longest
            passage = hashes[start : min(start + 2 * self.longest, firsts[text + 1])]
            runs = None
            for item, score in self.retrieve(np.unique(passage).tolist()):
                runs = shingles(passage) if runs is None else runs
                question, answer = (np.isin(p, runs).sum() for p in self.parts[item])
                sizes = [len(p) for p in self.parts[item]]
                if question + answer >= LEAST_OVERLAP * sum(sizes) > 0:
                    entry = {
                        "item_id": self.ids[item],
                        "score": score,
                        "question_overlap": float(question / max(sizes[0], 1)),
                        "answer_overlap": float(answer / max(sizes[1], 1)),
                    }
                    if item not in found[text] or found[text][item]["score"] < score:
                        found[text][item] = entry
        return [[x[i] for i in sorted(x, key=lambda i: self.ids[i])] for x in found]


def find_leaks(docs: DataFrame, items: DataFrame, name: str = "leaks") -> DataFrame:
    """Adds the benchmark items that each text holds: id, score, and overlaps of question and answer.

    Null and empty texts hold none; items without an id or words are never
    found.  An index takes ``INDEX_BYTES`` of item texts; a larger benchmark
    is searched index by index.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates(["item_id", "text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // INDEX_BYTES + 1
    names = [f"{unused_name(docs, name)}_{i}" for i in range(blocks)]
    found = docs.drop(name)
    spark = docs.sparkSession
    for i, block in enumerate(names):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).orderBy("item_id").collect()
        shared = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.text for r in rows]))
        found = with_columns(found, lambda part, s=shared: [pa.array(kept_in_worker(s).leaks(part), _LEAKS)], {block: LEAKS})
    return found.withColumn(name, reduce(F.concat, map(F.col, names))).drop(*names)


_LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
)
