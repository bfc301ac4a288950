"""Collocations: phrases whose words stand together far more often than by chance.

Texts are lower-cased (A to Z), cut into pieces at punctuation and line ends, and pieces
into words at spaces and tabs. Counting goes over the texts three times: words, pairs,
then phrases of three to ``LONGEST`` words. A phrase can't be frequent unless the two
phrases one word shorter inside it are, so each time only windows made of frequent ones
are counted. What is frequent travels as a filter of fixed size; where it errs it lets a
window through, which the exact counts sort out afterwards.

The counts of frequent phrases are then read as sorted streams, in the order of their
first words and in the order of their last ones, and merge-joined: the first order gives
the count of a phrase's beginning, the second that of its end, and both the counts of the
phrases one word longer.

Null texts count as empty and null languages as ``und``. Repeated rows count each time.
Texts without words, and empty tables, give no phrases.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxsense.operators.joins import salted_join

LONGEST = 5
LEAST = 100
TOP = 2000
FILTER_BITS = 1 << 24
STEP = 1_000_003
BLOCK_BYTES = 1 << 22
SLICES = 64
COUNTS = "lang string, phrase string, words int, n long"

WORD, GAP, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = GAP
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK


def split_words(block: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Every word's place in the list of distinct words, that list, and the number of every word's piece."""
    data = np.frombuffer(block, np.uint8)
    kind = KIND[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind == WORD
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    letters = data[kind == WORD]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary, np.cumsum(kind == BREAK, dtype=np.int32)[starts]


def count_block(block: bytes, filters: Sequence[np.ndarray], longest: int) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    """Phrases of a block of text with their counts, for each length from one more than there are filters up to ``longest``."""
    codes, words, piece = split_words(block)
    if not len(codes):
        return
    if not filters:
        yield pa.array([""]), 0, np.array([len(codes)])
    sums = np.fromiter((zlib.crc32(w) for w in words.cast(pa.binary()).to_pylist()), np.int64, len(words))
    # The windows of the current length: where they start, which phrase each is, and their bits in the filter.
    at, ids, texts, counts = np.arange(len(codes)), codes, words, np.bincount(codes)
    place = sums[codes] % FILTER_BITS
    for length in range(1, longest + 1):
        if length > 1:
            open_ = np.zeros(len(codes) + 1, bool)
            open_[at] = True
            at = at[open_[at + 1]]
            at = at[piece[at] == piece[at + length - 1]]
            place[at] = (place[at] * STEP + sums[codes[at + length - 1]]) % FILTER_BITS
        if length <= len(filters):
            at = at[(filters[length - 1][place[at] >> 3] >> (place[at] & 7)) & 1 == 1]
        if length > 1:
            last = codes[at + length - 1]
            _, first, found, counts = np.unique(ids[at] * len(words) + last, return_index=True, return_inverse=True, return_counts=True)
            texts = pc.binary_join_element_wise(texts.take(pa.array(ids[at[first]])), words.take(pa.array(last[first])), " ")
            ids = np.zeros_like(codes)
            ids[at] = found
        if length > len(filters):
            yield texts, length, counts


def _blocks(langs: list[str | None], texts: list[str | None]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to blocks, so that a long table needs no more memory than a short one."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in zip(langs, texts):
        if text:
            lang, data = "und" if lang is None else lang, text.encode().lower()
            waiting.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, b"\n".join(waiting.pop(lang))
                del sizes[lang]
    yield from ((lang, b"\n".join(parts)) for lang, parts in waiting.items())


def _count(docs: DataFrame, filters: Sequence[np.ndarray], longest: int, least: int) -> DataFrame:
    """Counts of phrases longer than the filters know, from ``least`` on, and of all words under the empty phrase."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block in _blocks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for texts, length, counts in count_block(block, filters, longest):
                    same = [pa.repeat(pa.scalar(lang), len(texts)), texts, pa.repeat(pa.scalar(length, pa.int32()), len(texts)), pa.array(counts, pa.int64())]
                    yield pa.RecordBatch.from_arrays(same, names=["lang", "phrase", "words", "n"])

    found = docs.mapInArrow(read, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.col("words") == 0))


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for every phrase: ``FILTER_BITS`` bits, however many phrases there are."""
    place = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), lambda so_far, word: (so_far * STEP + F.crc32(word)) % FILTER_BITS)
    places = frequent.select(place.alias("place"))
    found = places.selectExpr("cast(place >> 3 as int) byte", "1 << cast(place & 7 as int) bit").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 3, np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bits


def count_phrases(docs: DataFrame, folder: str, lang_col: str = "lang", text_col: str = "text", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in a language, and that language's words in all as the empty phrase.

    Each of the three counts is written to ``folder``, a new one, before the next begins.
    """
    docs = docs.select(lang_col, text_col)
    filters: list[np.ndarray] = []
    paths = []
    for up_to in sorted({min(1, longest), min(2, longest), longest}):
        paths.append(posixpath.join(folder, f"up-to-{up_to}.parquet"))
        _count(docs, filters, up_to, least).write.parquet(paths[-1])
        if up_to < longest:
            filters.append(_filter(docs.sparkSession.read.parquet(paths[-1]).where(F.col("words") == up_to)))
    return docs.sparkSession.read.schema(COUNTS).parquet(*paths)


def score(a: Column, left: Column, right: Column, n: Column) -> Column:
    """1000 times how often a phrase occurs against what its two parts would give by chance, rounded down; exact up to 10**14 words."""
    a, left, right, n = (c.cast("decimal(15,0)") for c in (a, left, right, n))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (a * n), left * right)


def collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by the score of their weakest cut, without those that always stand in a longer one.

    ``counts`` is what ``count_phrases`` returns. Ties go to the more frequent phrase, then by spelling.
    """
    phrases, totals = counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("n").alias("total"))
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    # Two streams of the same counts: one meets the beginnings, one the ends of phrases.
    firsts = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    both = cuts.join(firsts.hint("merge"), ["lang", "first"]).join(rests.hint("merge"), ["lang", "rest"])
    both = salted_join(both, totals, ["lang"], salts=SLICES, salt_source=["phrase"])
    longer = cuts.where("cut = words - 1").select("lang", F.col("first").alias("phrase"), "a").union(cuts.where("cut = 1").select("lang", "rest", "a"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("a"))
    weakest = F.min(F.struct(score(F.col("a"), F.col("l"), F.col("r"), F.col("total")).alias("score"), "cut", "l", "r")).alias("weakest")
    scored = both.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(weakest).join(longer.hint("merge"), ["lang", "phrase", "a"], "left_anti")
    order = [F.col("weakest.score").desc(), F.col("a").desc(), "phrase"]
    # A language's best are among the best of its slices, so no task ranks all of a language's phrases.
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    near = scored.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
