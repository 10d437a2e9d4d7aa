"""The text operators against brute force, other libraries, and held-out labels, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchspark.llm import passages, queries
from merchspark.llm.byte_bpe import SPLIT_PATTERN, encode_texts, parse_ranks
from merchspark.llm.decontaminate import find_leaks
from merchspark.llm.lines import remove_boilerplate
from merchspark.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from merchspark.llm.neighbours import nearest_vectors
from merchspark.llm.passages import remove_repeated_passages
from merchspark.llm.piece_counts import SPACE, PieceCounter, count_pieces, read_pieces
from merchspark.llm.quality import fit_quality, score_quality
from merchspark.llm.secrets import find_candidates, find_secrets, fit_forest, label_by_format
from merchspark.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, source string, n_removed int, score double, leaks string, token_ids string"


def texts_with_copies() -> list[tuple[int | None, str | None]]:
    """Made-up word salad with copies, near copies, periodic texts, and odd rows."""
    dice = random.Random(4)
    words = ["".join(dice.choices("abcdeéñ", k=dice.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(dice.choices(words, k=dice.randint(1, 160))) for _ in range(40)]
    for _ in range(60):
        parts = dice.choice(texts).split(" ")
        for _ in range(dice.randint(0, 6)):
            parts[dice.randrange(len(parts))] = dice.choice(words)
        texts.append(" ".join(parts))
    rows = list(enumerate(texts + ["", "   ", "one", "ONE", "a" * 500, "ab " * 200, "x\ny\t z", "long " * 30_000]))
    return [*rows, (200, None), rows[0], rows[0], (None, texts[1])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{k % 7}", k, 1.0, "x", "y") for k, (i, t) in enumerate(texts_with_copies())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, empty):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    known = {i: shingles(t) for i, t in texts_with_copies() if i is not None}
    group = {i: i for i in known}
    for _ in known:
        for a, x in known.items():
            for b, y in known.items():
                if group[b] < group[a] and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b]
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = [r for r in group_near_duplicates(docs, 4).collect() if r.doc_id is not None]
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in known.items()}
    kept = drop_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert group_near_duplicates(empty).count() == 0


def test_copies_that_only_resemble_their_original_join_it(spark):
    # Made-up words: 4,000 copies with a few words changed, 82 to 87 percent like the first text.
    dice = random.Random(8)
    original = [f"w{i}" for i in range(400)]
    texts = [original]
    for k in range(4_000):
        copy = list(original)
        for at in dice.sample(range(4, 396, 8), 7 + k % 4):
            copy[at] = f"c{k}x{at}"
        texts.append(copy)
    stars = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(8)
    assert group_near_duplicates(stars, 4).where("component_id != 0").count() == 0


def template_pairs(pairs: int) -> list[tuple[int, str]]:
    """Made-up pages that all share a template, 58 percent alike; each page and the next odd one are 80 to 82 percent alike."""
    rows = []
    for k in range(2 * pairs):
        common = [f"t{i}" for i in range(263)]
        rows.append((k, " ".join(common + [f"p{k // 2}x{i}" for i in range(60)] + [f"o{k}x{i}" for i in range(36 + k // 2 % 4)])))
    return rows


def test_pages_of_one_template_find_their_pairs(spark):
    pages = spark.createDataFrame(template_pairs(400), "doc_id bigint, text string").repartition(8)
    assert {(r.doc_id, r.component_id) for r in group_near_duplicates(pages, 4).collect()} == {(k, k - k % 2) for k in range(800)}


@pytest.mark.parametrize("many_runs", [1, passages.MANY_RUNS])
def test_repeated_passages_match_a_scan_of_all_strings(docs, empty, many_runs, monkeypatch):
    monkeypatch.setattr(passages, "MANY_RUNS", many_runs)
    monkeypatch.setattr(passages, "SAMPLED", 1)
    seen, wanted = set(), {}
    rows = sorted({(i is not None, i or 0, t or "") for i, t in texts_with_copies()})
    for known, i, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        rest = bytes(b for b, g in zip(data, gone) if not g)
        wanted[i if known else None] = (len(data), len(data) - len(rest), hashlib.sha256(rest).hexdigest())
    found = remove_repeated_passages(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == wanted
    assert remove_repeated_passages(empty).count() == 0


def test_token_ids_match_the_library_and_decode_to_the_text(docs, empty):
    import tiktoken

    with open(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = parse_ranks(lines)
    library = tiktoken.Encoding("check", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in encode_texts(docs, ranks).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded_text == (row.text or "")
    assert encode_texts(empty, ranks).count() == 0


def test_piece_counts_match_the_library(docs):
    from tokenizers import Tokenizer, models

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        scores, _ = read_pieces(file.read())
    library = Tokenizer(models.Unigram([("<unk>", min(scores.values())), *scores.items()], unk_id=0, byte_fallback=False))
    texts = [t for _, t in texts_with_copies() if t and len(t) < 5000] + ["a  b ", " ☃☃ 𐍈", "\n\n"]
    counter = PieceCounter(scores, False)
    assert [counter.count(t) for t in texts] == [len(library.encode(SPACE + t.replace(" ", SPACE)).ids) for t in texts]
    assert count_pieces(docs, scores).where("text is null").first().n_pieces == 0


def test_likeliest_cuts_are_about_as_short_as_the_vocabularys_own(spark, data_root):
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    texts = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()
    merged = sum(len(own.encode(r.text or "")) for r in texts)
    counted = queries.piece_counts(spark, f"{data_root}/sf0.01").agg(F.sum("n_pieces")).first()[0]
    assert abs(counted / merged - 1) < 0.03, counted / merged


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs, empty):
    item = "Which of the seven lakes lies highest above the old town? The answer is the small lake in the north."
    items = spark.createDataFrame([(1, item), (2, "Another question about rivers that nobody asked here. None of them."), (3, None), (None, item)], "item_id bigint, text string")
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(900, f"noise {item.upper()} noise " * 2), (901, item[:50])], "doc_id bigint, text string"))
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(more, items).collect() if r.leaks}
    assert found == {900: [1]}
    assert find_leaks(empty, items).count() == 0 and find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_boilerplate_lines_go_but_for_their_first_document(spark, empty):
    rows = [(i, f"unique opening number {i}\nAll rights reserved.\nunique ending number {i}", f"s{i}") for i in range(8)]
    rows += [(100 + i, "the same page everywhere\nwith the same second line", f"s{i}") for i in range(8)] + [(None, None, None)]
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert "All rights" in found[0].text and found[0].n_removed == 0
    assert all(found[i].text == f"unique opening number {i}\nunique ending number {i}" for i in range(1, 8))
    assert all(found[100 + i].n_removed == 0 for i in range(8)) and found[None].text is None
    assert remove_boilerplate(empty).count() == 0


def test_shared_lines_go_whatever_stands_around_them(spark):
    # Made-up pages: a notice between blank lines, a menu that never changes, and one page copied to many sites.
    menu = "Home\nAll our products\nContact and imprint"
    rows = [(i, f"{menu}\nown text of page {i}\n\nAll rights reserved.\n", f"s{min(i, 7)}") for i in range(60)]
    rows += [(100 + i, "a page that was copied\nas a whole", f"s{i}") for i in range(9)]
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert found[0].text == rows[0][1] and found[0].n_removed == 0
    assert all(found[i].text == f"own text of page {i}\n\n" and found[i].n_removed == 4 for i in range(1, 60))
    assert all(found[100 + i].n_removed == 0 for i in range(9))


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    points = np.random.default_rng(1).standard_normal((1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, points[7].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, some in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(some["vec_id"]))
    assert found.groupby("query_id").size().eq(10).all() and hits >= 0.9 * 750
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_secrets_are_told_from_numbers(spark, empty):
    # Credentials made up for this test.
    dice = random.Random(2)
    key = lambda: "".join(dice.choices("0123456789abcdef", k=32))
    rows = [(i, f"then the token = \"{key()}\" was set, call 4929{dice.randrange(10**12):012d} now", "a") for i in range(60)]
    docs = spark.createDataFrame(rows + [(None, None, None), (99, "", "a")], "doc_id bigint, text string, source string")
    labelled = find_candidates(docs).withColumn("label", F.col("finding").rlike("[a-f]").cast("double"))
    found = find_secrets(docs, fit_forest(labelled)).collect()
    assert len(found) == 60 and all(len(r.finding) == 32 for r in found)
    assert find_secrets(empty, None).count() == 0


def test_keys_in_one_line_and_passwords_of_letters_are_found(spark):
    # Credentials made up for this test.
    dice = random.Random(3)

    def code(signs: str, count: int) -> str:
        return "".join(dice.choices(signs, k=count))

    alphabet, hexadecimal = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef"
    rows, secret = [], set()
    for i in range(120):
        one, two, three = "AKIA" + code(alphabet[:26], 16), "ghp_" + code(alphabet, 36), code(alphabet[:52], 12)
        texts = [f'{{"id":"{one}","token":"{two}"}}', f"run with password={three} now", f"fixed in commit {code(hexadecimal, 40)} today",
                 f"open https://site.example/a{i}/page?x={i}&y=2 or call 4929{i:010d}"]
        rows += [(4 * i + k, t, "a") for k, t in enumerate(texts)]
        secret |= {one, two, three}
    rows.append((1000, "then password=CorrectHorseBatteryStaple, and user=somebody", "a"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {r.finding for r in find_secrets(docs, fit_forest(label_by_format(find_candidates(docs)))).collect()}
    assert found == secret | {"CorrectHorseBatteryStaple"}


def test_classifiers_agree_with_held_out_labels(spark, data_root, docs):
    quality = queries.quality_scores(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = quality.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    toxic = queries.toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    langs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    shares = toxic.join(langs, "doc_id").groupBy("lang", "toxic").agg(F.avg("predicted").alias("flagged")).where("lang is not null")
    for r in shares.collect():
        assert r.flagged >= 0.75 if r.toxic else r.flagged <= 0.03, r
    none = labels.limit(0)
    assert score_quality(docs, fit_quality(docs, none)).where("quality_score = 0.5").count() == docs.count()
    assert score_toxicity(docs, fit_toxicity(docs, none)).where("toxicity >= 0.5").count() == 0
