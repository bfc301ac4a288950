"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before it kept and its result is written as Parquet
before the next begins, so a lost executor or a restart costs one stage at most. All
but the last return documents with the columns that they came with.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsense.llm import exact, neardup, packing, quality, secrets
from boxsense.sources.workspace import fresh_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on the labelled ones, rejects."""
    field = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(field)("text") >= quality.GOOD)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keeps the one with the largest id, and that once if its row is repeated."""
    kept = exact.mark_copies(docs.select("doc_id", "text")).where("kept").select("doc_id")
    stay = docs.join(kept, "doc_id", "left_semi").withColumn("__same", F.xxhash64(exact.normalised(F.col("text"))))
    return stay.dropDuplicates(["doc_id", "__same"]).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keeps the document with the smallest id."""
    groups = neardup.group_near_duplicates(docs, fresh_run_dir(spark, "near-duplicates"))
    return docs.join(groups.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every row stays, repeated ones too."""
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    found = secrets.find_secrets(rows, "__row").where(F.size("spans") > 0).select("__row", F.col("spans").alias("__spans"))
    masked = rows.join(found.dropDuplicates(["__row"]), "__row", "left").withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(secrets.mask(F.col("text"), F.col("__spans"))))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; returns the packed pieces."""
    folder = fresh_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = posixpath.join(folder, f"stage-{number}.parquet")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
