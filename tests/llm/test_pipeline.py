"""Stages of the corpus pipeline on small made-up documents, with repeated rows."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"
# The key is made up for the test.
ROWS = [(1, "Same text", "a"), (2, "same TEXT", "a"), (2, "same TEXT", "a"), (3, "token: abcdef123", "b"), (3, "token: abcdef123", "b"), (4, None, "b"), (5, "", "b")]


def test_one_row_of_equal_texts_stays(spark):
    kept = corpus_pipeline.keep_one_of_equal(spark, spark.createDataFrame(ROWS, COLUMNS), "")
    assert sorted(map(tuple, kept.collect())) == [ROWS[1], ROWS[3], ROWS[6]]


def test_masking_keeps_every_row(spark):
    masked = corpus_pipeline.mask_secrets(spark, spark.createDataFrame(ROWS, COLUMNS), "")
    expected = [(i, text and text.replace("token: abcdef123", "[secret]"), source) for i, text, source in ROWS]
    assert sorted(map(str, map(tuple, masked.collect()))) == sorted(map(str, expected))
    assert corpus_pipeline.mask_secrets(spark, masked.limit(0), "").count() == 0


def test_one_of_similar_documents_stays(spark):
    words = [f"w{i}" for i in range(60)]
    near = " ".join([*words[:-1], "other"])
    docs = spark.createDataFrame([(7, " ".join(words), "a"), (8, near, "a"), (9, " ".join(reversed(words)), "a"), (10, None, "a")], COLUMNS)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [7, 9, 10]
