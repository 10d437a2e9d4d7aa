"""Clashing columns and repeatable samples of the text operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from merchspark.llm.lines import remove_boilerplate
from merchspark.llm.near_duplicates import drop_near_duplicates
from merchspark.llm.texts import labelled_sample, unused_name


def test_columns_of_documents_clash_with_nothing(spark):
    schema = "doc_id bigint, text string, source string, `drop` int, key int, row int, row_id int, text_id int, lines string, id int"
    rows = [(i, f"own line {i}\n\nshared by all sites", f"s{i}", 1, 2, 3, 4, 5, "6", 7) for i in range(8)]
    docs = spark.createDataFrame([*rows, (9, None, None, 1, 2, 3, 4, 5, "6", 7)], schema)
    clean = remove_boilerplate(docs)
    assert clean.columns == [*docs.columns, "n_lines", "n_removed"]
    got = {r.doc_id: tuple(r)[1:] for r in clean.collect()}
    assert got[3] == ("own line 3\n", "s3", 1, 2, 3, 4, 5, "6", 7, 3, 1) and got[9][0] is None
    assert got[0][0] == rows[0][1]
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == 9
    assert unused_name(docs, "key") == "_key"


def test_a_sample_does_not_depend_on_partitions(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.col("id") % 30, F.lit(" begins alike" * 6), F.repeat(F.col("id").cast("string"), 20)).alias("text"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    one, other = (sorted(labelled_sample(docs.repartition(n), labels.repartition(n), "toxic", "doc_id", 300).collect()) for n in (2, 9))
    assert one == other and len(one) > 5
