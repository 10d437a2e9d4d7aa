"""Byte-level byte-pair encoding by a lazily determinised transducer, and streaming decoding.

A rank file lists the tokens, lowest rank first; encoding merges the adjacent
pair of lowest rank until none is left.  The transducer finds the same tokens
in one pass over the bytes.  After each byte it gives the last token of what
was read so far.  A state holds the places where a longer token may have
begun; when only one is left, no later byte can change the tokens before it,
and they are emitted.  States and transitions are made when a text first
needs them, then kept.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import kept_in_worker

# How the tokenizer's authors split a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 150_000
MAX_PIECES = 450_000
MAX_KEPT_LENGTH = 64
NEVER = 1 << 60
# A token that may have begun is one number: what was read of it, then one more than the token before it.
BEFORE_BITS = 32
BEFORE_MASK = (1 << BEFORE_BITS) - 1
NOTHING = (-1, -1)


class _State(dict):
    """Maps a byte to the last token after it and the next state."""

    __slots__ = ("cuts",)

    def __init__(self, cuts: tuple[int, ...]) -> None:
        self.cuts = cuts  # for each place where a token may have begun: what was read since, and the token before


class MergeTransducer:
    """Turns the bytes of one piece into token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._number_openings()
        self.edges: tuple[dict, dict] = ({}, {})
        self.separate: dict[int, bool] = {}
        self._clear()

    def _number_openings(self) -> None:
        """Numbers every beginning of a token; ``grown`` leads from one and a byte to the next and its token."""
        numbers = {b"": 0}
        for token in self.ranks:
            for n in range(1, len(token)):
                numbers.setdefault(token[:n], len(numbers))
        # A number of -1 marks a token that begins no longer one, a token of -1 a beginning that is none.
        self.grown = {
            numbers[t[:-1]] << 8 | t[-1]: (numbers.get(t, -1), self.ranks.get(t, -1))
            for t in self.ranks.keys() | numbers.keys()
            if t
        }

    def _clear(self) -> None:
        self.start = _State((0,))
        self.states: dict[tuple, _State] = {}

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The parts that end up at one end of a token as it is merged.

        Each has the rank that makes it and the rank that absorbs it; side 0 is
        the left end, side 1 the right.
        """
        known = self.edges[side].get(token)
        if known is None:
            whole, known, absorbed = self.tokens[token], [], NEVER
            while len(whole) > 1:
                made = self.ranks[whole]
                known.append((whole, made, absorbed))
                parts = [whole[i : i + 1] for i in range(len(whole))]
                while len(parts) > 2:
                    options = (self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:]))
                    _, i = min((rank, i) for i, rank in enumerate(options))
                    parts[i : i + 2] = [parts[i] + parts[i + 1]]
                whole, absorbed = parts[-side], made
            known.append((whole, -1, absorbed))
            self.edges[side][token] = known
        return known

    def stay_separate(self, left: int, right: int) -> bool:
        """Whether the merge rules leave two tokens as they are when they stand side by side."""
        known = self.separate.get(pair := left << BEFORE_BITS | right)
        if known is None:
            if len(self.separate) > 4 * MAX_STATES:
                self.separate.clear()
            known = not any(
                made_a < gone_b and made_b < gone_a and (rank := self.ranks.get(a + b, NEVER)) < gone_a and rank <= gone_b
                for a, made_a, gone_a in self._edge(left, 1)
                for b, made_b, gone_b in self._edge(right, 0)
                if a + b in self.ranks
            )
            self.separate[pair] = known
        return known

    def _move(self, state: _State, byte: int) -> tuple[int, _State]:
        last, cuts, grown = None, [], self.grown
        for cut in state.cuts:
            since, token = grown.get((cut >> BEFORE_BITS) << 8 | byte, NOTHING)
            before = cut & BEFORE_MASK
            if last is None and token >= 0 and (not before or self.stay_separate(before - 1, token)):
                last = token
            if since >= 0:
                cuts.append(since << BEFORE_BITS | before)
        key = (*cuts, last + 1)
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = _State(key)
        state[byte] = move = (last, target)
        return move

    def _emitted(self, lasts: list[int]) -> list[int]:
        """The tokens of what was read since the last emission, from the last token after each byte."""
        ids, at = [], len(lasts)
        while at:
            ids.append(lasts[at - 1])
            at -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if len(self.states) > MAX_STATES:
            self._clear()
        state, lasts, ids = self.start, [], []
        for byte in piece:
            last, state = state.get(byte) or self._move(state, byte)
            lasts.append(last)
            if len(state.cuts) == 1 and len(lasts) > MAX_KEPT_LENGTH:
                ids += self._emitted(lasts)
                lasts = []
        return ids + self._emitted(lasts)


class _Pieces(dict):
    """Ids of text parts that were met before, as int32 bytes; ``lead`` stands before each part."""

    def __init__(self, transducer: MergeTransducer, pattern: regex.Pattern, lead: str) -> None:
        self.transducer, self.pattern, self.lead = transducer, pattern, lead

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise KeyError(part)  # white space beside a space may share a piece with it
        whole = self.lead + part
        # Letters alone, after one space at most, are always one piece.
        pieces = (whole,) if part.isalpha() else self.pattern.findall(whole)
        encode = self.transducer.encode
        ids = b"".join([array("i", encode(p.encode())).tobytes() for p in pieces])
        if len(part) <= MAX_KEPT_LENGTH and len(self) < MAX_PIECES:
            self[part] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.transducer = MergeTransducer(ranks)
        self.pattern = regex.compile(pattern)
        self.first = _Pieces(self.transducer, self.pattern, "")
        self.spaced = _Pieces(self.transducer, self.pattern, " ")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, every split piece encoded by itself."""
        head, *rest = text.split(" ")
        try:
            ids = self.first[head] + b"".join(map(self.spaced.__getitem__, rest))
        except KeyError:
            pieces = self.pattern.findall(text)
            ids = b"".join([array("i", self.transducer.encode(p.encode())).tobytes() for p in pieces])
        return np.frombuffer(ids, dtype=np.int32)

    def decode(self, ids: Iterable[int], step: int = 8192) -> Iterator[str]:
        """Yields text as tokens arrive; bytes of an unfinished character wait for the next tokens.

        Bytes that are no UTF-8 become U+FFFD.
        """
        waiting = codecs.getincrementaldecoder("utf-8")("replace")
        tokens, ids = self.transducer.tokens, list(ids)
        for at in range(0, len(ids), step):
            yield waiting.decode(b"".join(map(tokens.__getitem__, ids[at : at + step])))
        yield waiting.decode(b"", final=True)


def parse_ranks(lines: Iterable[str | bytes]) -> dict[bytes, int]:
    """Reads lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (array of int) and ``decoded_text``, decoded from these ids.

    A null text counts as an empty one: no ids and an empty decoded text.
    Columns of these two names that ``docs`` already has are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    kept = docs.drop("token_ids", "decoded_text")
    schema = kept.withColumns(
        {"token_ids": F.array().cast("array<int>"), "decoded_text": F.lit("")}
    ).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept_in_worker(shared, ByteBpe)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [coder.encode(t or "") for t in rows.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                back = pa.array(["".join(coder.decode(x.tolist())) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, back], [*rows.schema.names, "token_ids", "decoded_text"])

    return kept.mapInArrow(encode, schema)
