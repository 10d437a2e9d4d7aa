"""The operators on the tables ``documents``, ``embeddings``, ``benchmark``, and ``labels`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import encode_texts, parse_ranks
from .collocations import collocations
from .decontaminate import find_leaks
from .lines import remove_boilerplate
from .near_duplicates import group_near_duplicates
from .neighbours import nearest_vectors
from .passages import remove_repeated_passages
from .piece_counts import count_pieces, estimate_scores, read_pieces
from .quality import fit_quality, score_quality
from .secrets import find_candidates, find_secrets, fit_forest, label_by_format
from .toxicity import fit_toxicity, score_toxicity

GOOD = 0.7  # least quality score of a good document


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scored(docs: DataFrame, held_out: Column, score: str, least: float) -> DataFrame:
    return docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= least).cast("int").alias("predicted"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles."""
    return group_near_duplicates(_table(spark, data_dir, "documents"), size=4).drop("text_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(_fold(5) != 0))
    return _scored(score_toxicity(docs.select("doc_id", "text"), model, "score"), _fold(5) == 0, "score", 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(_fold(4) != 2))
    return _scored(score_quality(docs.select("doc_id", "text"), model, "score"), _fold(4) == 2, "score", GOOD)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites have in common."""
    docs = remove_boilerplate(_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_removed", "text")


def token_ids(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    with open(ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        docs = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), parse_ranks(lines))
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def piece_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Number of vocabulary pieces of every document, in the cut that is likeliest by all documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    with open(model or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return count_pieces(docs, estimate_scores(docs, pieces), read_pieces(pieces)[1]).drop("text")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it was found."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, _table(spark, data_dir, "benchmark")).select("doc_id", F.inline("leaks"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in documents; the forest learns from findings whose format says what they are."""
    docs = _table(spark, data_dir, "documents")
    return find_secrets(docs, fit_forest(label_by_format(find_candidates(docs))))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return collocations(_table(spark, data_dir, "documents"))
