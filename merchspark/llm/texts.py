"""Whole texts as flat byte arrays, for vectorised work inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class TextSlice:
    """Some rows of a batch: ``data`` holds their texts end to end, text i at ``bounds[i]:bounds[i + 1]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return self.rows.num_rows


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[TextSlice]:
    """Cuts batches into slices of about ``max_bytes`` of text; a longer text has a slice of its own.

    A null text counts as an empty one.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        flat = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(texts))
            yield TextSlice(
                batch.slice(start, end - start),
                flat[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )
            start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    if count:
        steps[0] = 1
    return np.multiply.accumulate(steps)


class Prefixes:
    """Prefix sums of a byte string, from which the hash of any substring follows in one step."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.undo = _powers(_BASE_INVERSE, len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[start:end]``; equal strings have equal hashes."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.undo[starts])


def words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word.

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed, and carriage return, with A-Z lower-cased.
    """
    space = _SPACE[part.data]
    begins = ~space
    begins[1:] &= space[:-1]
    cuts = part.bounds[1:-1][part.bounds[1:-1] < len(part.data)]
    begins[cuts] = ~space[cuts]
    starts = np.flatnonzero(begins)
    stops = space.copy()
    stops[cuts] = True
    stop_at = np.append(np.flatnonzero(stops), len(part.data))
    ends = stop_at[np.searchsorted(stop_at, starts, side="right")]
    hashes = Prefixes(_LOWER[part.data]).hashes(starts, ends)
    return hashes, np.searchsorted(starts, part.bounds)


_KEPT: dict[str, object] = {}


def kept_in_worker(shared: Broadcast, make: Callable = lambda value: value) -> object:
    """What ``make`` builds from a broadcast value, kept from task to task of a Python worker.

    It goes when another operator's value is asked for, so a worker that many
    stages use holds one at a time.
    """
    if shared._path not in _KEPT:
        _KEPT.clear()
        _KEPT[shared._path] = make(shared.value)
    return _KEPT[shared._path]


def with_columns(
    docs: DataFrame, compute: Callable[[TextSlice], list], fields: dict[str, str], text: str = "text"
) -> DataFrame:
    """Adds the columns that ``compute`` returns for each slice of texts.

    ``fields`` maps new names to types.  Columns of these names that ``docs``
    already has are replaced.
    """
    kept = docs.drop(*fields)
    schema = kept.withColumns({n: F.lit(None).cast(t) for n, t in fields.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            rows = part.rows
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, compute(part))], [*rows.schema.names, *fields])

    return kept.mapInArrow(run, schema)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes for no column of ``rows`` to begin so."""
    while any(column.lower().startswith(name) for column in rows.columns):
        name = f"_{name}"
    return name


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``rows`` labelled documents.

    The documents with the smallest hashes of their keys are taken, so the
    sample is the same in every run.  Rows without a key, label, or text drop
    out, and of texts that begin or end alike the one whose key has the smallest
    hash stays.
    """
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"))
        .where("_key is not null and label is not null")
        .orderBy(F.xxhash64("_key"), "_key", "label")
        .limit(rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.col("text")).where("text is not null")
    found = texts.join(F.broadcast(chosen), "_key").select("text", "label", F.xxhash64("_key", "text").alias("_turn"))
    for alike in (F.col("text"), F.substring("text", 1, 60), F.substring("text", -60, 60)):
        first = F.min_by(F.struct("text", "label", "_turn"), F.struct("_turn", "label"))
        found = found.groupBy(alike.alias("_alike")).agg(first.alias("one")).select("one.*")
    return found.drop("_turn")
