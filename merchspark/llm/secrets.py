"""Secrets in texts: strings that look random, less the false findings that a random forest removes."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000  # labelled findings that the forest is trained on, at most
MIN_CHARS = 12
TELLING_WORDS = "key|token|secret|passw|pwd|auth|credential|bearer|private"
OTHER_WORDS = "phone|tel|fax|isbn|card|order|invoice|version|sha|md5|commit|uuid|http|www"
# Letter groups that are frequent in words of many languages; random strings have few of them.
WORD_PARTS = "the|ing|and|ion|ent|ter|ati|for|her|ver|sch|ein|che|ich|der|que|les|est|con|ado|men|ara|com|www|test|name|user|page|file|mail|data|example"
TEST_PATHS = "test|example|sample|doc|readme|mock"
# What separates values: spaces and the signs of quotes, lists, objects, and queries.  Assignments stay as words.
BETWEEN = r"""[\s"'`,;<>(){}\[\]&|?]+"""
ASSIGNMENT = r"=+|:(?!//)"
MIN_ASSIGNED = 6  # characters of a value that a telling word is given
# Formats that providers give their credentials, and ones that are never secret.
PROVIDERS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abps]-[A-Za-z0-9-]{10,})$"
KNOWN_OTHERS = r"^([0-9 ()+./-]+|[^@]+@[^@]+|(https?://|www\.).*|[A-Za-z]+-?[0-9]{1,4})$"
PLACEHOLDERS = r"(?i)^(true|false|null|none|required|optional|string|changeme|example.*|your.*|x+|\*+)$"
FEATURES = ["length", "transitions", "digits", "capitals", "coverage", "telling", "other", "assigned", "test_path"]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row for each value that could be a secret, with the forest's features.

    Texts are cut at spaces, quotes, commas, brackets, and the signs of
    assignments and queries, so keys side by side in one line are values of
    their own.  A value could be a secret if it has at least ``MIN_CHARS``
    characters and a digit or a provider's format, or if a telling word is given it, as in
    ``password=...``, and it has ``MIN_ASSIGNED``.

    Rows have ``doc_id``, ``finding``, and ``place`` (its number among the text's
    values and assignment signs, from 0).  Null and empty texts have none, long
    ones are read whole, and repeated rows are found each time.  A null path
    counts as an empty one.
    """
    apart = F.regexp_replace(F.regexp_replace("text", BETWEEN, " "), ASSIGNMENT, " = ")
    words = docs.select(
        "doc_id",
        F.lower(F.coalesce(F.col(path).cast("string"), F.lit(""))).alias("path"),
        F.split(F.trim(apart), " +").alias("words"),
    )
    given = f"i > 1 and words[i - 1] = '=' and lower(words[i - 2]) rlike '{TELLING_WORDS}' and length(w) >= {MIN_ASSIGNED}"
    rows = words.select(
        "doc_id",
        "path",
        F.explode(
            F.expr(
                f"filter(transform(words, (w, i) -> if((length(w) >= {MIN_CHARS} and w rlike '[0-9]|{PROVIDERS}') or ({given}), "
                "struct(i as place, regexp_replace(w, '[.!:/]+$', '') as finding, "
                "concat_ws(' ', slice(words, greatest(i - 2, 1), least(i, 3))) as before, "
                "coalesce(get(words, i + 1), '') as after), null)), x -> x is not null)"
            )
        ).alias("x"),
    ).select("doc_id", "path", "x.*")
    near = F.lower(F.concat_ws(" ", "before", "after"))
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace("finding", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    return rows.where(F.length("finding") >= MIN_ASSIGNED).select(
        "doc_id",
        "place",
        "finding",
        F.length("finding").cast("double").alias("length"),
        (F.length(runs) / F.length("finding")).alias("transitions"),
        _share("[0-9]").alias("digits"),
        _share("[A-Z]").alias("capitals"),
        _share(f"(?i){WORD_PARTS}").alias("coverage"),
        near.rlike(TELLING_WORDS).cast("double").alias("telling"),
        near.rlike(OTHER_WORDS).cast("double").alias("other"),
        F.col("before").endswith("=").cast("double").alias("assigned"),
        F.col("path").rlike(TEST_PATHS).cast("double").alias("test_path"),
    )


def _share(pattern: str) -> Column:
    """Share of the finding's characters that the pattern covers."""
    return 1 - F.length(F.regexp_replace("finding", pattern, "")) / F.length("finding")


def label_by_format(findings: DataFrame) -> DataFrame:
    """Findings whose format and neighbours say what they are, with ``label`` 1 for secrets and 0 for others.

    Random digits and letters are a secret only where a telling word is given
    them: next to words such as commit or md5 they are hashes that anyone may see.
    """
    told = (F.col("telling") == 1) & (F.col("assigned") == 1) & (F.col("other") == 0)
    hashed = F.col("finding").rlike("^[0-9a-fA-F]{16,128}$") & (F.col("other") == 1) & (F.col("telling") == 0)
    label = (
        F.when(F.col("finding").rlike(PROVIDERS), 1.0)
        .when(F.col("finding").rlike(KNOWN_OTHERS) | F.col("finding").rlike(PLACEHOLDERS) | hashed, 0.0)
        .when(told, 1.0)
    )
    return findings.withColumn("label", label).where("label is not null")


def fit_forest(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Trains on at most ``TRAINING_ROWS`` labelled findings; None if they don't have both labels."""
    sample = labelled.dropna(subset=["label"]).orderBy(F.xxhash64("finding", "doc_id", "place")).limit(TRAINING_ROWS)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select("features", "label").persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=24, maxDepth=6, seed=5, minInstancesPerNode=2).fit(rows)
    finally:
        rows.unpersist()


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel | None, path: str = "source") -> DataFrame:
    """Findings that the forest takes for secrets: ``doc_id``, ``place``, ``finding``, and ``score``.

    Without a forest every finding stays, with a null score.
    """
    found = find_candidates(docs, path)
    if forest is None:
        return found.select("doc_id", "place", "finding", F.lit(None).cast("double").alias("score"))
    scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return scored.select(
        "doc_id", "place", "finding", vector_to_array("probability")[1].alias("score")
    ).where("score >= 0.5")
