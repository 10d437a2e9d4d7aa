"""Token counts under a unigram vocabulary, without making the tokens.

A text is cut into the pieces with the largest sum of scores.  An Aho-Corasick
automaton finds every piece of the vocabulary in a string in one pass; going
along its matches, each place keeps the best score up to there and the number
of pieces that gives it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import TextSlice, kept_in_worker, text_slices, with_columns

SPACE = "▁"  # stands for a space in vocabularies
UNKNOWN_PENALTY = 10.0
KEPT_STRINGS = 500_000
LONGEST_KEPT = 64


class PieceCounter(dict):
    """Number of pieces of each string met before; makes that of a new one.

    Of two ways with the same score the one whose last piece begins first
    wins.  A character that no piece has costs ``UNKNOWN_PENALTY`` more than
    the worst piece; it counts one piece for each of its bytes if the
    vocabulary has bytes to fall back on, else a run of such characters is
    one piece.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self.byte_fallback = byte_fallback
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # Spaces only begin pieces, so what follows a run of spaces is counted by itself.
        self.apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores)

    def best(self, string: str) -> int:
        """Pieces in the best cut of a string."""
        size = len(string)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, match in self.automaton.iter(string):
            ending[end].append(match)
        scores, counts, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for i, matches in enumerate(ending):
            best = count = None
            single = False
            for length, score in matches:  # longest first
                single |= length == 1
                total = scores[i + 1 - length] + score
                if best is None or total > best:
                    best, count = total, counts[i + 1 - length] + 1
            if not single and (best is None or scores[i] + self.unknown > best):
                best, unknown[i + 1] = scores[i] + self.unknown, True
                more = len(string[i].encode()) if self.byte_fallback else not unknown[i]
                count = counts[i] + more
            scores[i + 1], counts[i + 1] = best, count
        return counts[size]

    def __missing__(self, string: str) -> int:
        count = self.best(string)
        if len(self) < KEPT_STRINGS and len(string) <= LONGEST_KEPT:
            self[string] = count
        return count

    def count(self, text: str) -> int:
        """Pieces of a whole text, which gets a space in front."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        if not self.apart:
            return self.best(SPACE + marked)
        if SPACE + SPACE in marked or marked[0] == SPACE or marked[-1] == SPACE:
            return sum(map(self.__getitem__, re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + marked)))
        return sum(map(self.__getitem__, (SPACE + marked.replace(SPACE, f" {SPACE}")).split(" ")))


def read_pieces(model: bytes) -> tuple[dict[str, float], bool]:
    """Scores of the ordinary pieces of a SentencePiece model, and whether it falls back on bytes."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    ids = range(pieces.get_piece_size())
    special = [pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i) or pieces.is_byte(i) for i in ids]
    return {pieces.id_to_piece(i): pieces.get_score(i) for i in ids if not special[i]}, any(map(pieces.is_byte, ids))


def estimate_scores(docs: DataFrame, model: bytes) -> dict[str, float]:
    """Log-probabilities of a SentencePiece model's ordinary pieces, from how often it uses each in all texts.

    For vocabularies made by merging pairs: their own scores are ranks of
    merges, whose sum says nothing about a cut.  Each piece counts once more
    than it is found, so that none is impossible.
    """
    from sentencepiece import SentencePieceProcessor

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = kept_in_worker(shared, lambda value: SentencePieceProcessor(model_proto=value))
        found = np.zeros(processor.get_piece_size(), dtype=np.int64)
        for part in text_slices(batches):
            strings = Counter(s for t in part.rows.column("text").to_pylist() if t for s in re.findall(" +[^ ]*", " " + t))
            cuts = processor.encode([s[1:] for s in strings])  # the model puts a space in front
            times = np.repeat(np.fromiter(strings.values(), np.int64, len(strings)), [len(c) for c in cuts])
            np.add.at(found, np.array([i for c in cuts for i in c], dtype=np.int64), times)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["id", "times"])

    pieces = SentencePieceProcessor(model_proto=model)
    counts = docs.select("text").mapInArrow(run, "id bigint, times bigint").groupBy("id").agg(F.sum("times").alias("times"))
    times = {pieces.id_to_piece(r.id): r.times for r in counts.collect()}
    ordinary = {piece: times.get(piece, 0) + 1 for piece in read_pieces(model)[0]}
    total = sum(ordinary.values())
    return {piece: float(np.log(n / total)) for piece, n in ordinary.items()}


def count_pieces(docs: DataFrame, scores: dict[str, float], byte_fallback: bool = False, name: str = "n_pieces") -> DataFrame:
    """Adds the number of tokens of each whole text; a null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast((scores, byte_fallback))

    def compute(part: TextSlice) -> list[np.ndarray]:
        count = kept_in_worker(shared, lambda value: PieceCounter(*value)).count
        texts = part.rows.column("text").to_pylist()
        return [np.array([count(t or "") for t in texts], dtype=np.int64)]

    return with_columns(docs, compute, {name: "bigint"})
