"""Fingerprints that tell how much of one text another holds, however unequal their lengths.

Every short string of a text has a hash; those below a fixed fraction of the
hash range are kept.  A long text so keeps more than a short one, and what two
texts share of their kept hashes estimates what they share of their strings.
Fingerprints of several texts merge into that of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import Prefixes, TextSlice, text_slices

STRING_BYTES = 12
ONE_IN = 16  # one hash in so many is kept
_BELOW = (1 << 63) // ONE_IN


def _kept_hashes(part: TextSlice) -> pa.ListArray:
    prefixes, firsts, ends = Prefixes(part.data), part.bounds[:-1], part.bounds[1:]
    highest = np.iinfo(np.uint64).max
    hashes = np.full(len(part.data) + 1, highest, dtype=np.uint64)
    windows = max(len(part.data) - STRING_BYTES + 1, 0)
    hashes[:windows] = prefixes.hashes(slice(0, windows), slice(STRING_BYTES, STRING_BYTES + windows)) >> np.uint64(1)
    # The last bytes of a text begin no string, but a shorter text is one itself.
    last = np.maximum(ends - STRING_BYTES + 1, firsts)
    for offset in range(STRING_BYTES - 1):
        hashes[np.minimum(last + offset, ends - 1)] = highest
    short = np.flatnonzero((ends > firsts) & (ends - firsts < STRING_BYTES))
    hashes[firsts[short]] = prefixes.hashes(firsts[short], ends[short]) >> np.uint64(1)
    at = np.flatnonzero(hashes < _BELOW)
    owner = np.searchsorted(part.bounds, at, side="right") - 1
    some = np.flatnonzero(ends > firsts)
    least = np.minimum.reduceat(hashes, firsts[some]) if len(some) else hashes[:0]
    none_low = least >= _BELOW
    owner = np.concatenate([owner, some[none_low]])
    kept = np.concatenate([hashes[at], least[none_low]])
    order = np.lexsort((kept, owner))
    owner, kept = owner[order], kept[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (kept[1:] != kept[:-1])
    bounds = np.searchsorted(owner[new], np.arange(part.size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(kept[new].view(np.int64)))


def add_fingerprints(docs: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """Adds fingerprints as ascending 63-bit hashes, by default ``fingerprint`` of the column ``text``.

    ``texts`` maps names of new columns to the columns of text that they are
    for; columns that already have such a name are replaced.  Equal texts have
    equal fingerprints.  A text of which no hash is low enough keeps its smallest
    one, so only null and empty texts have none.  A long text is read whole, as a
    slice of its own.
    """
    texts = texts or {"fingerprint": "text"}
    names = [n for n in docs.columns if n not in texts]
    schema = docs.select(*names, *[F.array().cast("array<bigint>").alias(n) for n in texts]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                found = [pa.concat_arrays([_kept_hashes(part) for part in text_slices([rows], text)]) for text in texts.values()]
                yield pa.RecordBatch.from_arrays([*[rows.column(n) for n in names], *found], [*names, *texts])

    return docs.mapInArrow(run, schema)


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of two texts taken together."""
    both = F.array_sort(F.array_union(one, other))
    low = F.filter(both, lambda value: value < _BELOW)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the first text's strings that the second has too: 0 to 1.

    Nothing holds all of an empty text but another empty one.
    """
    share = F.size(F.array_intersect(one, other)) / F.size(one)
    return F.when(F.size(one) > 0, share).otherwise((F.size(other) == 0).cast("double"))


def likeness(one: Column, other: Column) -> Column:
    """How much of the shorter text the longer one holds: 0 to 1."""
    return F.when(F.size(one) <= F.size(other), containment(one, other)).otherwise(containment(other, one))
