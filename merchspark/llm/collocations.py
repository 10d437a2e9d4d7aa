"""Phrases whose words keep company, mined from relations of where each phrase occurs.

A relation lists the places of all frequent phrases of one length.  Joining it
with itself where one phrase begins a word after the other gives the phrases
that are one word longer.  These are counted, and only the places of frequent
ones make the next relation: no phrase is more frequent than its parts.

Places are kept in blocks of some megabytes of text and one language.  Within a
block each phrase is one row, so a phrase on every page costs one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import row_number_within
from ..sources.staging import stage_result

LEAST = 10  # occurrences of a phrase that counts
BEST = 2000  # phrases of a language that are returned
INSIDE = 50  # percent of a phrase's occurrences that make it a mere part of a longer one
BLOCK_BYTES = 8 << 20

_END = b"\xff"  # stands for the end of a piece of text; no UTF-8 text has this byte
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", 10 * _END)


def _block(lang: str, texts: list[bytes]) -> dict[str, object]:
    joined = _END.join([b"", *texts]).lower().translate(_ENDS)
    coded = pa.array(joined.replace(_END, b" " + _END + b" ").split(), pa.binary()).dictionary_encode()
    places = coded.indices.to_numpy()
    return {"lang": lang, "words": coded.dictionary[1:].cast(pa.string()), "times": np.bincount(places)[1:], "places": places}


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their distinct words, how often each occurs, and the number of the word at each place.

    Words have numbers from 1 on; 0 stands between two pieces.
    """

    def blocks(waiting: dict[str, list[bytes]]) -> pa.RecordBatch:
        types = {"lang": pa.string(), "words": pa.list_(pa.string()), "times": pa.list_(pa.int64()), "places": pa.list_(pa.int32())}
        rows = [_block(lang, texts) for lang, texts in waiting.items()]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in types.items()], list(types))

    waiting, size = {}, 0
    for rows in batches:
        for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").cast(pa.binary()).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield blocks(waiting)
                waiting, size = {}, 0
    if waiting:
        yield blocks(waiting)


def _grouped(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal phrases together, and where each group of them begins in it."""
    order = np.argsort(phrases, kind="stable")
    sorted_phrases = phrases[order]
    return order, np.flatnonzero(np.append(True, sorted_phrases[1:] != sorted_phrases[:-1])[: len(phrases)])


def _join_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of two frequent words in a row, by pair: the numbers of both in one."""
    for rows in batches:
        for block, places, known in zip(rows.column("block"), rows.column("places"), rows.column("known")):
            places = places.values.to_numpy()
            ids = np.zeros(int(places.max()) + 1, dtype=np.int64)
            known = known.values.to_numpy()
            ids[known >> 32] = known & 0xFFFFFFFF
            words = ids[places]
            at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
            pairs = words[at] << 32 | words[at + 1]
            order, firsts = _grouped(pairs)
            lists = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(at)).astype(np.int32)), pa.array(at[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[order][firsts]), pa.array(np.full(len(firsts), block.as_py())), lists], ["pair", "block", "places"]
            )


def _join_pairs(rows: pa.Table) -> pa.Table:
    """Frequent pairs of one block that overlap by a word, as phrases of three words with their number."""
    lists = rows.column("places").combine_chunks()
    at = lists.flatten().to_numpy()
    pairs = np.repeat(rows.column("pair").to_numpy(), lists.value_lengths().to_numpy())
    order = np.argsort(at)
    at, pairs = at[order], pairs[order]
    next_to = np.flatnonzero(at[1:] == at[:-1] + 1)
    heads, thirds = pairs[next_to], pairs[next_to + 1] & 0xFFFFFFFF
    order = np.lexsort((thirds, heads))
    heads, thirds = heads[order], thirds[order]
    new = np.append(True, (heads[1:] != heads[:-1]) | (thirds[1:] != thirds[:-1]))[: len(heads)]
    firsts = np.flatnonzero(new)
    return pa.table({"pair": heads[firsts], "third": thirds[firsts], "times": np.diff(np.append(firsts, len(heads)))})


def _score(whole: str, left: Column, right: Column) -> Column:
    """Share of both parts' occurrences that the whole phrase makes up, in millionths, exactly."""
    a, l, r = (F.col(c).cast("decimal(16,0)") if isinstance(c, str) else c.cast("decimal(16,0)") for c in (whole, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two or three words of each language, by how much their parts occur together.

    Texts are cut at ``. , ; : ! ?`` and line ends, and words at spaces and tabs;
    A to Z count as lower case.  A phrase counts from ``least`` occurrences on.
    With ``a`` its occurrences, and ``l`` and ``r`` those of the parts before and
    after a cut, ``score`` is a * a / (l * r) in millionths for the cut where
    that is least.  A pair drops out if half of its occurrences are in one longer
    phrase.  ``n`` is the number of words of the language.

    A null ``lang`` is ``und``, and a null text is empty; other columns are
    ignored, repeated rows count each time, and equal scores are ranked by ``a``
    and then by phrase.  A long text is a block of its own.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = texts.mapInArrow(_number_words, "lang string, words array<string>, times array<bigint>, places array<int>")
    blocks = stage_result(numbered.withColumn("block", F.monotonically_increasing_id()), "word_places", rows_at_once=1)

    held = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "times")).alias("number", "one"))
    held = held.select("block", "lang", (F.col("number") + 1).alias("number"), F.col("one.words").alias("word"), F.col("one.times").alias("times"))
    counts = held.groupBy("lang", "word").agg(F.sum("times").alias("n"), F.lit(0).alias("_all")).where(F.col("n") >= least)
    words = stage_result(
        row_number_within(counts, ["_all"], [F.desc("n"), F.col("lang"), F.col("word")], "id").drop("_all"), "frequent_words"
    )

    both = F.shiftleft(F.col("number").cast("bigint"), 32).bitwiseOR(F.col("id"))  # in one number, as in pairs
    known = held.join(words, ["lang", "word"]).groupBy("block").agg(F.collect_list(both).alias("known"))
    joined = blocks.select("block", "places").join(known, "block").mapInArrow(_join_words, "pair bigint, block bigint, places array<int>")
    counted = joined.withColumn("n", F.sum(F.size("places")).over(Window.partitionBy("pair")))
    # In order of blocks the places take less room, here and on their way to their block.
    places = stage_result(counted.where(F.col("n") >= least).sortWithinPartitions("block", "pair"), "pair_places")

    longer = places.drop("n").groupBy("block").applyInArrow(_join_pairs, "pair bigint, third bigint, times bigint")
    triples = longer.groupBy("pair", "third").agg(F.sum("times").alias("a")).where(F.col("a") >= least)
    first, second = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    heads = words.select(F.col("id").cast("bigint").alias("first"), "lang", F.col("word").alias("head"), F.col("n").alias("head_n"))
    tails = words.select(F.col("id").cast("bigint").alias("second"), F.col("word").alias("tail"), F.col("n").alias("tail_n"))
    pairs = stage_result(
        places.select("pair", F.col("n").alias("a")).distinct().withColumns({"first": first, "second": second}).join(heads, "first").join(tails, "second"),
        "frequent_pairs",
    )
    triples = stage_result(triples.withColumn("rest", F.shiftleft(second, 32).bitwiseOR(F.col("third"))), "frequent_triples")

    inside = triples.select("pair", "a").unionByName(triples.select(F.col("rest").alias("pair"), "a"))
    inside = inside.groupBy("pair").agg(F.max("a").alias("longest"))
    twos = pairs.join(inside, "pair", "left").where(F.col("longest").isNull() | (100 * F.col("longest") < INSIDE * F.col("a")))
    twos = twos.select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a", F.col("head_n").alias("l"), F.col("tail_n").alias("r"))

    begin = pairs.select("pair", "lang", F.concat_ws(" ", "head", "tail").alias("two"), F.col("a").alias("begin_n"), "head_n")
    rest = pairs.select(F.col("pair").alias("rest"), "tail", F.col("a").alias("rest_n"), "tail_n")
    early, late = _score("a", F.col("head_n"), F.col("rest_n")), _score("a", F.col("begin_n"), F.col("tail_n"))
    cut = F.when(early <= late, F.struct(F.col("head_n").alias("l"), F.col("rest_n").alias("r")))
    cut = cut.otherwise(F.struct(F.col("begin_n").alias("l"), F.col("tail_n").alias("r")))
    threes = triples.join(begin, "pair").join(rest, "rest").select("lang", F.concat_ws(" ", "two", "tail").alias("phrase"), "a", cut.alias("cut"))

    phrases = twos.unionByName(threes.select("lang", "phrase", "a", "cut.*")).withColumn("score", _score("a", F.col("l"), F.col("r")))
    ranked = row_number_within(phrases, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], "rank", "bigint")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("times", F.lit(0).cast("bigint"), lambda x, y: x + y)).alias("n"))
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
