"""Ready-made reports of the text operators over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsense.llm import exact, infill, mixing, neardup, packing, personal, phrases, quality, rules, secrets, warc
from boxsense.llm.bpe import token_decoder, token_encoder
from boxsense.sources.workspace import fresh_run_dir


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids again and returns digests of both."""
    path = _tokenizer("byte_bpe_50k.json")
    ids = _documents(spark, sf_dir).select("doc_id", token_encoder(path)("text").alias("ids"))
    return ids.select("doc_id", "ids", token_decoder(path)("ids").alias("decoded")).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    docs = _documents(spark, sf_dir)
    return exact.mark_copies(docs.withColumn("text_sha256", F.sha2(exact.normalised(F.col("text")), 256)))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = packing.pack(_documents(spark, sf_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to web archives, reads these back and returns what each record says."""
    folder = warc.archive_folder(fresh_run_dir(spark, "archives"))
    index = warc.write_bundles(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return warc.read_bundles(index).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates."""
    return neardup.group_near_duplicates(_documents(spark, sf_dir), fresh_run_dir(spark, "near-duplicates"))


def _fold(of: int = 5) -> Column:
    """A stable split of documents by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model and unigram scores of every document, learnt from four fifths of them."""
    docs, folder = _documents(spark, sf_dir), fresh_run_dir(spark, "language-model")
    training = docs.where(_fold() != 1).select("text")
    words = mixing.count_words(training, folder)
    scores = mixing.score_texts(docs, mixing.train(training, words), words, folder)
    return scores.withColumn("held_out", _fold() == 1)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = _documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(_fold() != 0)
    field = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", (_fold() == 0).alias("held_out"), quality.quality_score(field)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def _spans_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(kinds)]


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions."""
    docs = _documents(spark, sf_dir)
    found = docs.select("doc_id", personal.span_finder(personal.fit_personal(docs))("text").alias("found"))
    return found.select(
        "doc_id",
        *_counts(F.col("found.fixed"), personal.KINDS[:4]),
        F.sha2(_spans_text(F.col("found.fixed"), personal.KINDS), 256).alias("base_sha256"),
        _spans_text(F.col("found.spans"), personal.KINDS).alias("spans"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and positions."""
    found = secrets.find_secrets(_documents(spark, sf_dir))
    return found.select(
        "doc_id",
        *_counts(F.col("fixed"), secrets.KINDS[:3]),
        F.sha2(_spans_text(F.col("fixed"), secrets.KINDS), 256).alias("base_sha256"),
        _spans_text(F.col("spans"), secrets.KINDS).alias("spans"),
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return phrases.collocations(phrases.count_phrases(docs, fresh_run_dir(spark, "phrases")))


def infill_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's fill-in-middle text and of the text restored from it."""
    return infill.fill_in_middle(_documents(spark, sf_dir), texts=False)


def adaptive_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    judged = rules.apply_rules(docs, fresh_run_dir(spark, "quality-rules"))
    return judged.select("doc_id", *rules.MEASURES, "base_failed", "kept")
