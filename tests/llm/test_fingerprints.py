"""Fingerprints against the strings that texts have in common."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from merchspark.llm.fingerprints import STRING_BYTES, add_fingerprints, containment, likeness, merged

SCHEMA = "doc_id int, text string, fingerprint int, n string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up word salad, whole and in parts, and odd rows."""
    dice = random.Random(9)
    words = ["".join(dice.choices("abcdefghijklmné", k=dice.randint(2, 9))) for _ in range(3000)]
    long = " ".join(dice.choices(words, k=20_000))
    other = " ".join(dice.choices(words, k=3000))
    return [long, long[5000:9000], long[5000:7000] + other[:2000], other, long[40_000:], "", None, "a", "a", "exactly 12 b", long]


@pytest.fixture(scope="module")
def marked(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = add_fingerprints(docs)
    assert set(found.columns) == {"doc_id", "text", "n", "fingerprint"}
    return found


def test_equal_texts_have_equal_fingerprints(marked, texts):
    found = {r["doc_id"]: r["fingerprint"] for r in marked.collect()}
    assert found[0] == found[10] and found[7] == found[8]
    assert found[5] == found[6] == []
    assert all(f == sorted(set(f)) for f in found.values()) and all(found[i] for i, t in enumerate(texts) if t)


def test_containment_is_near_the_true_share(marked, texts):
    def strings(text):
        data = (text or "").encode()
        return {data[i : i + STRING_BYTES] for i in range(max(len(data) - STRING_BYTES + 1, 1))} if data else set()

    sets = [strings(t) for t in texts]
    one, other = marked.alias("a"), marked.alias("b")
    hashes = F.col("a.fingerprint"), F.col("b.fingerprint")
    pairs = one.join(other, F.col("a.doc_id") != F.col("b.doc_id")).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), containment(*hashes).alias("held"), likeness(*hashes).alias("like")
    )
    for row in pairs.collect():
        a, b = sets[row["a"]], sets[row["b"]]
        true = len(a & b) / len(a) if a else float(not b)
        assert abs(row["held"] - true) < 0.12, (row, true)
        assert 0 <= row["like"] <= 1


def test_merged_fingerprints_are_those_of_both_texts(spark):
    for one, other in [("first text that is short", "b"), ("word " * 50 + "end", "an other text of some length " * 3), ("", "x"), ("", "")]:
        rows = spark.createDataFrame([(one, other)], "one string, other string")
        found = add_fingerprints(rows, {"f": "one", "g": "other"})
        row = found.select("f", "g", merged(F.col("f"), F.col("g")).alias("m")).first()
        low = {v for v in row["f"] + row["g"] if v < (1 << 63) // 16}
        assert row["m"] == sorted(low or {min(row["f"] + row["g"])} if row["f"] + row["g"] else [])


def test_no_texts(spark):
    assert add_fingerprints(spark.createDataFrame([], SCHEMA)).isEmpty()
