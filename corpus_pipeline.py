"""From raw documents to token ids: drops poor texts, boilerplate, copies, and benchmark leaks, then encodes.

Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchspark.llm.byte_bpe import encode_texts, parse_ranks
from merchspark.llm.decontaminate import find_leaks
from merchspark.llm.lines import remove_boilerplate
from merchspark.llm.near_duplicates import drop_near_duplicates
from merchspark.llm.quality import fit_quality, score_quality
from merchspark.llm.queries import GOOD, tokenizer_file
from merchspark.llm.texts import unused_name
from merchspark.sources.staging import stage_result


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused_name(docs, "quality")
    return score_quality(docs, model, score).where(F.col(score) >= GOOD).drop(score)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes boilerplate lines out of the texts; a document that held nothing else goes."""
    clean = remove_boilerplate(docs).where(r"n_removed = 0 or text rlike '\\S'")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = unused_name(docs, "leaks")
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), leaks).where(F.size(leaks) == 0).drop(leaks)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with what it is known by."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return encode_texts(docs, parse_ranks(lines)).drop("text", "decoded_text", "n_chars")


STAGES = [
    ("quality", keep_good_texts),
    ("lines", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_result(stage(spark, docs, sf_dir), name)
    return docs
