"""Evidence of insults in runs of strings, and what a machine learns from made-up insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from merchspark.llm.texts import text_slices
from merchspark.llm.toxicity import LEVELS, ToxicityModel, fit_toxicity, score_toxicity


def test_worst_run_matches_all_runs():
    dice = np.random.default_rng(5)
    model = ToxicityModel(dice.normal(0, 0.4, 1 << 15).astype(np.float32), 0.0, np.array([-0.7, 0.2, 0.4, 1.0, 1.5, 2.0]))
    texts = ["", None, "   ", "word", *(" ".join("".join(dice.choice(list("abcdé"), 5)) for _ in range(n)) for n in (1, 2, 9, 30, 30)), ""]
    (part,) = text_slices(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]))
    levels, firsts = model.levels(part)
    assert len(set(levels)) == len(LEVELS) + 1
    each = [model.evidence[levels[a:b]] for a, b in zip(firsts[:-1], firsts[1:])]
    wanted = [max([0.0, *(e[i:j].sum() for i in range(len(e)) for j in range(i + 1, len(e) + 1))]) for e in each]
    assert model.worst_run(part) == pytest.approx(wanted)
    assert np.array(model.level_counts(part)).sum(axis=0).tolist() == [len(e) for e in each]


def test_hidden_insults_are_found_and_odd_texts_are_clean(spark):
    # Made-up words; "grobnik" and "wazzock" play the insults.
    dice = random.Random(2)
    words = ["".join(dice.choices("abcdefghilmnoprstu", k=dice.randint(3, 9))) for _ in range(900)]

    def text(toxic: bool) -> str:
        parts = dice.choices(words, k=60)
        for _ in range(4 * toxic):
            parts[dice.randrange(60)] = dice.choice(["grobnik", "wazzock"])
        return " ".join(parts) + "."

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    calm = " ".join(words[:30])
    asked = [
        (1, f"{calm} you g.r.o.b.n.i.k and w a z z o c k you grobbnik"), (2, calm), (3, None), (4, ""), (5, " \n"),
        (6, " ".join(words) * 200), (7, f"{calm} grobnik wazzock grobnik"), (7, f"{calm} grobnik wazzock grobnik"),
    ]
    scored = score_toxicity(spark.createDataFrame(asked, "id int, text string"), model).select("id", F.col("toxicity") >= 0.5)
    assert sorted(scored.collect()) == [(1, True), (2, False), (3, False), (4, False), (5, False), (6, False), (7, True), (7, True)]
    assert score_toxicity(docs.limit(0), model).count() == 0
