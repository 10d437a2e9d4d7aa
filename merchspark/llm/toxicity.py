"""Toxicity by a support vector machine on a gap-weighted subsequence kernel.

Two strings are alike as far as they share subsequences of three characters;
each costs a factor for every character that it skips, so an insult with
characters put in, left out, or set apart by spaces stays close to its plain
form.  The Nyström method takes the kernel to a few landmark strings.  The
machine learns which strings the sentences of toxic documents have more often
than those of clean ones.

Some insults also come about by chance, so one alone proves little.  A document
is as toxic as the run of its strings that has most insults for its length.

The decision is linear in the kernel to the landmarks, and the kernel linear
in its subsequences.  So the trained machine is one table with a weight for
every subsequence, and scoring a text takes one pass over its characters.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import TextSlice, kept_in_worker, labelled_sample, with_columns

SAMPLE_ROWS = 8_000  # labelled documents that are read to learn
STRINGS = 2_000  # strings of each label that the machine first learns on
CLEAN_STRINGS = 60_000  # clean strings among which it looks for hard ones
LANDMARKS = 160
GAP = 0.6
SPAN = 6  # a subsequence reaches over this many characters at most
LEVELS = np.array([0, 0.2, 0.4, 0.6, 0.8])  # distances from the machine's boundary that tell toxic strings apart
FULL = 6  # a longer string counts no more characters than this in its norm

_CLASSES = np.zeros(256, dtype=np.int32)
_CLASSES[97:123] = np.arange(1, 27)
_CLASSES[65:91] = np.arange(1, 27)
_CLASSES[128:] = 27 + np.arange(128) % 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEPS = [(a, b) for a in range(1, SPAN - 1) for b in range(1, SPAN - a)]
_NORM = np.sqrt([max(sum(max(n - a - b, 0) * GAP ** (2 * (a + b - 2)) for a, b in _STEPS), 1) for n in range(FULL + 1)])


def _strings(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character classes without white space, the string of each, and each text's first string.

    A string is a word, or a run of words of one character each.
    """
    space = _SPACE[data]
    inner = np.flatnonzero(~space)
    if not len(inner):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    begins = np.append(True, np.diff(inner) > 1)
    first_inner = np.searchsorted(inner, bounds)
    heads = first_inner[:-1][first_inner[:-1] < first_inner[1:]]
    begins[heads] = True
    starts = np.flatnonzero(begins)
    single = np.diff(np.append(starts, len(inner))) == 1
    joined = np.append(False, single[1:] & single[:-1])
    begins[starts[joined]] = False
    begins[heads] = True
    number = np.cumsum(begins) - 1
    return _CLASSES[data[inner]], number, np.append(number, number[-1] + 1)[first_inner]


def _subsequences(classes: np.ndarray, number: np.ndarray):
    """For each way to skip characters: places, codes, and the weight of subsequences within one string."""
    for a, b in _STEPS:
        if len(classes) > a + b:
            codes = (classes[: -a - b] << 10) | (classes[a : len(classes) - b] << 5) | classes[a + b :]
            yield np.flatnonzero(number[a + b :] == number[: -a - b]), codes, GAP ** (a + b - 2)


def _features(strings: list[str]) -> np.ndarray:
    """The kernel's feature vector of each string."""
    rows = np.zeros((len(strings), 1 << 15), dtype=np.float32)
    for row, string in zip(rows, strings):
        classes = _CLASSES[np.frombuffer(string.encode(), dtype=np.uint8)]
        for within, codes, weight in _subsequences(classes, np.zeros(len(classes), np.int64)):
            np.add.at(row, codes[within], weight)
        row /= _NORM[min(len(classes), FULL)]
    return rows


@dataclass
class ToxicityModel:
    """A weight for every subsequence of three characters, the bias, and what strings say about a text."""

    weights: np.ndarray
    bias: float
    evidence: np.ndarray  # of a string at each level for a toxic text
    slope: float = 1.0
    start: float = -1.0  # log odds of a text without evidence

    def score(self, part: TextSlice) -> np.ndarray:
        """Scores from 0 to 1 of a slice's texts."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst_run(part) + self.start, -30, 30)))

    def level_counts(self, part: TextSlice) -> list[np.ndarray]:
        """For each level, the number of strings in each text."""
        levels, firsts = self.levels(part)
        text = np.repeat(np.arange(part.size), np.diff(firsts))
        size = len(LEVELS) + 1
        return list(np.bincount(text * size + levels, minlength=part.size * size).reshape(-1, size).T.copy())

    def worst_run(self, part: TextSlice) -> np.ndarray:
        """The most evidence that a run of strings in each text adds up to, at least 0."""
        levels, firsts = self.levels(part)
        most = np.zeros(part.size)
        if len(levels):
            each = self.evidence[levels]
            sums = np.cumsum(each)
            sums -= np.repeat(np.arange(part.size), np.diff(firsts)) * (np.ptp(sums) + np.ptp(each) + 1)  # a text starts below those before
            texts = np.flatnonzero(firsts[1:] > firsts[:-1])
            most[texts] = np.maximum.reduceat(sums - np.minimum.accumulate(sums - each), firsts[texts])
        return np.maximum(most, 0)

    def levels(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """How toxic each string is, 0 for those on the clean side, and each text's first string."""
        margins, firsts = self.margins(part)
        return np.searchsorted(LEVELS, margins), firsts

    def margins(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """How far each string lies on the toxic side, and each text's first string."""
        classes, number, firsts = _strings(part.data, part.bounds)
        margins = np.zeros(0)
        if len(number):
            count = number[-1] + 1
            sums = np.zeros(len(classes), dtype=np.float32)
            for a, b in _STEPS:
                if len(classes) > a + b:
                    codes = (classes[: -a - b] << 10) | (classes[a : len(classes) - b] << 5) | classes[a + b :]
                    found = self.weights[codes]
                    found *= number[a + b :] == number[: -a - b]
                    found *= np.float32(GAP ** (a + b - 2))
                    sums[: -a - b] += found
            starts = np.searchsorted(number, np.arange(count))
            lengths = np.minimum(np.diff(np.append(starts, len(number))), FULL)
            margins = np.add.reduceat(sums, starts) / _NORM[lengths] + self.bias
        return margins, firsts


def _telling_strings(toxic: list[set[str]], chance: float, strings: int) -> list[str]:
    """Strings that together are in nearly all toxic texts, from those that hardly occur in clean ones.

    Each next string is the one in most toxic texts that no earlier one is in.
    It must be in three such texts, so copies of one text add little, and in
    more toxic texts than chance would put a string into, all of them toxic.
    Strings about as frequent as these follow at the end.
    """
    least = np.log(100 * max(strings, 1)) / np.log(1 / min(max(chance, 1e-3), 0.9))
    found: list[str] = []
    everywhere = Counter(s for text in toxic for s in text)
    while toxic:
        counts = Counter(s for text in toxic for s in text)
        best = max(counts, key=lambda s: (counts[s], len(s), s), default="")
        if counts[best] < 3 or everywhere[best] < max(3, least):
            break
        found.append(best)
        toxic = [text for text in toxic if best not in text]
    usual = np.median([everywhere[s] for s in found]) if found else 0
    often = [s for s in everywhere if everywhere[s] >= max(usual / 2, 2 * least)]
    whole = [s for s in often if not any(t != s and t.startswith(s) and everywhere[t] >= 0.9 * everywhere[s] for t in often)]
    return found + sorted(set(whole) - set(found))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Trains on the sentences of at most ``SAMPLE_ROWS`` labelled documents; without toxic ones nothing is toxic."""
    sample = labelled_sample(docs, labels, label, key, SAMPLE_ROWS).persist()
    words = r"filter(array_distinct(split(lower({}), '[^\\p{{L}}]+')), w -> length(w) between 4 and 24)"
    with_openings = F.expr("array_distinct(flatten(transform(words, w -> array(w, left(w, 4), left(w, 5), left(w, 6)))))")
    sentences = sample.select("label", F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
    parts = (
        sentences.withColumn("words", F.expr(words.format("sentence")))
        .select("label", F.explode(with_openings).alias("part"))
        .groupBy("part")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .persist()
    )
    toxic_texts, texts = sample.agg(F.sum("label"), F.count("label")).first()
    toxic_sentences, all_sentences = sentences.agg(F.sum("label"), F.count("label")).first()
    usual = (toxic_sentences or 0) / max(all_sentences - (toxic_sentences or 0), 1)
    telling = {r.part for r in parts.where((F.col("bad") >= 3) & (F.col("bad") > 20 * usual * F.col("good"))).select("part").toLocalIterator()}
    toxic = sample.where("label = 1").select(F.expr(words.format("text")).alias("words"))
    seen = [{s for w in r.words for s in (w, w[:4], w[:5], w[:6]) if s in telling} for r in toxic.toLocalIterator()]
    stems = _telling_strings(seen, (toxic_texts or 0) / max(texts, 1), parts.count())
    clean = [r.part for r in parts.where("good > 0 and bad <= good").orderBy(F.xxhash64("part")).limit(CLEAN_STRINGS).collect()]
    forms = [s for s in sorted(telling) if s.startswith(tuple(stems))] if stems else []
    parts.unpersist()
    model = _train(stems, forms[:STRINGS], clean)
    if stems:
        _weigh_strings(model, sample)
    sample.unpersist()
    return model


def _weigh_strings(model: ToxicityModel, sample: DataFrame) -> None:
    """Learns from labelled texts what strings of each level say, and how much evidence makes a text toxic."""
    names = [f"level_{i}" for i in range(len(LEVELS) + 1)]
    counted = with_columns(sample, model.level_counts, dict.fromkeys(names, "bigint")).groupBy("label").agg(*[F.sum(n).alias(n) for n in names])
    shares = {r.label: np.array([r[n] + 0.5 for n in names]) for r in counted.collect()}
    toxic, clean = shares[1.0], shares.get(0.0, np.ones(len(names)))
    model.evidence = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    rows = np.array(with_columns(sample, lambda part: [model.worst_run(part)], {"evidence": "double"}).select("evidence", "label").collect())
    points, wanted = np.column_stack([rows[:, 0], np.ones(len(rows))]), rows[:, 1]
    line, ridge = np.array([1.0, -4.0]), np.diag([0.01, 0.01])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ line, -30, 30)))
        step = np.linalg.solve((points * (chance * (1 - chance))[:, None]).T @ points + ridge, points.T @ (wanted - chance) - ridge @ line)
        line += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.start = float(line[0]), float(line[1])


def _train(stems: list[str], forms: list[str], clean: list[str]) -> ToxicityModel:
    """A squared-hinge machine in the Nyström space of the landmarks.

    It is trained again on the clean strings that the machine before took for
    the most toxic, until few are on the wrong side.
    """
    if not stems:
        return ToxicityModel(np.zeros(1 << 15, np.float32), -1.0, np.zeros(len(LEVELS) + 1))
    toxic = list(dict.fromkeys(stems + forms))
    bounds = np.cumsum([0, *(len(s.encode()) for s in clean)])
    rows = TextSlice(pa.RecordBatch.from_arrays([pa.array(clean, pa.string())], ["s"]), np.frombuffer("".join(clean).encode(), np.uint8), bounds)
    against = clean[:STRINGS]
    landmarks = _features(toxic[: LANDMARKS * 3 // 4] + against[: LANDMARKS // 4])
    values, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-3 * values[-1]
    to_space = axes[:, kept] / np.sqrt(values[kept])
    for _ in range(4):
        strings = toxic + against
        points = np.concatenate([_features(strings[i : i + 256]) @ landmarks.T for i in range(0, len(strings), 256)]) @ to_space
        plane = _separate(np.column_stack([points, np.ones(len(strings))]), np.arange(len(strings)) < len(toxic))
        model = ToxicityModel((landmarks.T @ (to_space @ plane[:-1])).astype(np.float32), float(plane[-1]), np.zeros(len(LEVELS) + 1))
        scores = model.margins(rows)[0]
        worst = np.argsort(-scores, kind="stable")[: STRINGS // 2]
        if not (scores[worst] > 0.3).any():
            break
        against = list(dict.fromkeys(against + [clean[i] for i in worst]))
    return model


def _separate(points: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The plane of least squared hinge loss, by Newton steps; both sides weigh alike."""
    wanted = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, len(toxic) / max(toxic.sum(), 1), len(toxic) / max((~toxic).sum(), 1)) / 2
    plane, ridge = np.zeros(points.shape[1]), np.diag(np.append(np.full(points.shape[1] - 1, 0.3), 1e-6))
    for _ in range(40):
        inside = wanted * (points @ plane) < 1
        weighted = points[inside] * cost[inside, None]
        solved = np.linalg.solve(weighted.T @ points[inside] + ridge, weighted.T @ wanted[inside])
        if np.allclose(solved, plane):
            break
        plane = solved
    return plane


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Adds each document's score from 0 to 1; a null or empty text gets the lowest."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_columns(docs, lambda part: [kept_in_worker(shared).score(part)], {name: "double"})
