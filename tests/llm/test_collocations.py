"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq

from merchspark.llm.collocations import collocations

SCHEMA = "lang string, text string, n string, rank int, block string, pair int, _all int"


def made_up_texts() -> list[tuple[str | None, str | None]]:
    """Made-up word salad of few words, so that many phrases are frequent, and odd rows."""
    dice = random.Random(5)
    words = ["new", "York", "city", "hall", "the", "of", "É", "é", "a", "fin\x85de", "x\x1cy"]
    rows = []
    for _ in range(300):
        picked = dice.choices(words, weights=range(len(words), 0, -1), k=dice.randint(1, 40))
        picked += dice.choice([["New", "york"], ["once\tupon", "a", "time"], []])
        rows.append((dice.choice(["en", "de", None]), dice.choice([" ", "  ", "\t"]).join(picked).replace("of", dice.choice(["of", "of.", "\rof,"]))))
    return [*rows, rows[0], rows[0], ("fr", ""), ("fr", None), ("xx", "once only"), (None, "la la " * 5000)]


def best_phrases(rows: list[tuple[str | None, str | None]], least: int, best: int) -> set[tuple]:
    found = set()
    for lang in {r[0] for r in rows}:
        n = Counter()
        for other, text in rows:
            if other == lang:
                text = "".join(c.lower() if c.isascii() else c for c in text or "")
                for piece in re.split("[.,;:!?\n-\r]", text):
                    words = re.findall("[^ \t]+", piece)
                    n.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        ranked = []
        for phrase, a in n.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(p) == 3 and phrase in (p[:2], p[1:]) and m >= least and 100 * m >= 50 * a for p, m in n.items()) and len(phrase) == 2:
                continue
            score, k = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        total = sum(m for p, m in n.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.add((lang or "und", rank, phrase.decode(), -a, left, right, total, -score))
    return found


def test_collocations_match_a_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1, "y", 2, 3) for r in rows], SCHEMA).repartition(6)
    for best in (2000, 5):
        got = collocations(docs, best=best).collect()
        assert len(got) > 10
        assert {tuple(r) for r in got} == best_phrases(rows, 10, best)


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from merchspark.llm.collocations import _score

    a, l, r = 9_876_543_210_123, 9_876_543_210_125, 9_999_999_999_999
    counts = spark.createDataFrame([(a, l, r)], "a bigint, l bigint, r bigint")
    assert counts.select(_score("a", F.col("l"), F.col("r"))).first()[0] == 1_000_000 * a * a // (l * r)


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_tasks_hold_the_words_of_one_block_at_a_time(spark):
    docs = spark.createDataFrame([(lang, "one two three") for lang in "abcdef"], "lang string, text string").coalesce(1)
    files = [pq.ParquetFile(urlparse(f).path).metadata for f in collocations(docs).inputFiles() if "/word_places/" in f]
    assert sum(f.num_rows for f in files) == 6
    assert all(f.row_group(i).num_rows == 1 for f in files for i in range(f.num_row_groups))
