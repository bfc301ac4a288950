"""Scoring texts with a language model of mixed bit predictors.

The ``HEAD`` most frequent words have binary codes (Huffman's, by their counts). Each bit of a code is
predicted three times: from its place in the code alone, from the word before and from
the two words before, the latter two in tables addressed by hashes. The predictions are
combined in the logistic domain; how much has been seen in each context picks the set of
weights, and each text moves the weights as it is read, block by block. It starts from the weights
that all training texts led to, each predicted from tables without its own counts. Other words are
an escape code and their bytes, each predicted from the three before it. The sum over all
bits is the model's probability of the text.

A plain unigram score stands beside it. Words are runs of characters other than white
space, A to Z in lower case; every text ends with an end token, so null and empty texts
are one token. All training texts count in the vocabulary and the tables. The table of
word counts stays distributed: only the ``HEAD`` most frequent words and the hashed
tables, whose sizes are bounded, go to every task, and rarer words get their counts by a join.
"""

from __future__ import annotations

import heapq
import math
import posixpath
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD = 200_000
MOST_SLOTS_LOG = 21
BLOCK_BITS = 4096
GATES = 4
START = 0.35
RATE = 0.02
CHUNK = 1 << 16
FLUSH = 400_000
END = b""
SPELL = 1 << 13

# The gate of a context by how often it was seen, up to 32 times.
GATE_OF = np.searchsorted([1, 4, 32], np.arange(33), side="right")

ODD1, ODD2, ODD3 = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text and the end token."""
    return [*(text or "").encode().lower().split(), END]


def huffman_codes(counts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of symbols by their counts: where each starts, all codes' bits (twice the tree node, plus the bit), and each node's share of ones."""
    n = len(counts)
    heap = [(c, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    above, ones = np.zeros(2 * n, np.int32), []
    for node in range(n - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = 2 * node, 2 * node + 1
        ones.append((b + 0.5) / (a + b + 1))
        heapq.heappush(heap, (a + b, n + node))
    # All symbols climb to the root together, so their last bits come first.
    at, symbols, climbed, sizes = np.arange(n), np.arange(n), [], np.zeros(n, np.int64)
    while len(symbols := symbols[at[symbols] != 2 * n - 2]):
        climbed.append((symbols, above[at[symbols]]))
        sizes[symbols] += 1
        at[symbols] = n + climbed[-1][1] // 2
    starts = np.append(0, np.cumsum(sizes))
    steps = np.zeros(starts[-1], np.int32)
    for back, (symbols, step) in enumerate(climbed, 1):
        steps[starts[symbols + 1] - back] = step
    return starts, steps, np.array(ones or [0.5], np.float32)


def spelling_slots(words: list[bytes]) -> np.ndarray:
    """The table places of the bytes of words, each behind the three bytes before it; a space ends a word."""
    now = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    one = np.append(32, now[:-1])
    two = np.append(32, one[:-1])
    two[one == 32] = 32
    three = np.append(32, two[:-1])
    three[two == 32] = 32
    return (one * 37 + two * 1031 + three * 5003) % SPELL * 256 + now


@dataclass
class MixingModel:
    """What a task needs to score texts."""

    index: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    coded: int
    slots_log: int
    starts: np.ndarray
    steps: np.ndarray
    shares: np.ndarray
    tables: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    spelling: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES * GATES, 3), START))

    def __post_init__(self) -> None:
        self.levels = np.log(self.shares / (1 - self.shares))
        self.sizes = np.diff(self.starts)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place among the coded ones."""
        known, other = self.index.get, self.coded
        return np.fromiter([known(w, other) for w in words], np.int64, len(words))

    def bits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each bit of these words' codes its node, its value and its two table places."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        step = self.steps.take(np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + sizes, sizes), mode="clip")
        node, value = step >> 1, (step & 1).astype(np.int8)
        one = np.append(0, ids[:-1] + 1).astype(np.uint32)
        two = np.append(0, one[:-1]).astype(np.uint32)
        near = one * ODD1
        far = near + (two + np.uint32(1)) * ODD3
        apart = node.astype(np.uint32) * ODD2
        places = []
        for x in (near, far):
            x = np.repeat(x ^ x >> np.uint32(15), sizes) + apart
            x ^= x >> np.uint32(13)
            x *= ODD1
            x >>= np.uint32(32 - self.slots_log)
            places.append(x.astype(np.int64))
        return node, value, places[0], places[1] + (1 << self.slots_log)

    def blocks(self, tables: np.ndarray, node: np.ndarray, value: np.ndarray, places: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of bits the three predictions, the sets of weights and the bits' values, as 1 or -1."""
        # A place's two counts lie side by side and are read at once.
        pairs = tables.view(np.uint64)
        for at in range(0, len(node), BLOCK_BITS):
            part = slice(at, at + BLOCK_BITS)
            share = self.shares.take(node[part], mode="clip")
            inputs = np.empty((3, len(share)), np.float32)
            inputs[0] = self.levels.take(node[part], mode="clip")
            gate = np.zeros(len(share), np.int64)
            for k, place in enumerate(places, 1):
                seen = pairs.take(place[part], mode="clip").view(np.uint32).astype(np.float32)
                zeros, ones = seen[::2], seen[1::2]
                inputs[k] = np.log((ones + share) / (zeros + 1 - share))
                gate = gate * GATES + GATE_OF.take(np.minimum(zeros + ones, 32).astype(np.int64), mode="clip")
            yield inputs, gate, (2 * value[part] - 1).astype(np.float32)

    def log10(self, words: list[bytes], ids: np.ndarray | None = None) -> float:
        """log10 of the model's probability of a text."""
        ids = self.places(words) if ids is None else ids
        node, value, *places = self.bits(ids)
        weights, cost, left = self.weights.copy(), 0.0, len(node)
        for inputs, gate, sign in self.blocks(self.tables, node, value, places):
            wrong = odds_against(weights, inputs, gate, sign)
            cost += float(np.log1p(wrong).sum(dtype=np.float64))
            left -= len(gate)
            if left:
                move(weights, inputs, gate, sign, wrong)
        spelled = [words[i] for i in np.flatnonzero(ids == self.coded)]
        if spelled:
            cost -= float(self.spelling[spelling_slots(spelled)].sum(dtype=np.float64))
        return -cost / math.log(10)


def odds_against(weights: np.ndarray, inputs: np.ndarray, gate: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """The odds that the mixed predictions give against each bit's true value."""
    rows = weights.T.astype(np.float32)
    mixed = sum(x * row.take(gate, mode="clip") for x, row in zip(inputs, rows))
    return np.exp(-sign * mixed.clip(-20, 20))


def move(weights: np.ndarray, inputs: np.ndarray, gate: np.ndarray, sign: np.ndarray, wrong: np.ndarray) -> np.ndarray:
    """Moves the weights towards those that would have predicted a block better; how many of its bits each set of weights had."""
    error = sign * wrong / (1 + wrong)
    used = np.bincount(gate, minlength=GATES * GATES)
    slope = np.stack([np.bincount(gate, error * x, GATES * GATES) for x in inputs], 1)
    weights += RATE * slope / np.sqrt(used + 1)[:, None]
    return used


def _summed(rows: DataFrame) -> np.ndarray:
    """The sum of count tables that tasks sent in parts (part, counts)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(data.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    parts = rows.repartition("part").mapInArrow(add, "part int, counts binary").toArrow().to_pylist()
    return np.concatenate([np.frombuffer(p["counts"], np.uint32) for p in sorted(parts, key=lambda p: p["part"])])


def _parts(table: np.ndarray) -> pa.RecordBatch:
    """A count table in parts. The counts' high bytes, mostly zeros, stand together, so they take little room when compressed."""
    rows = table.reshape(-1, min(CHUNK, len(table)))
    return pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([r.view(np.uint8).reshape(-1, 4).T.tobytes() for r in rows], pa.binary())], names=["part", "counts"])


def count_words(texts: DataFrame, folder: str) -> DataFrame:
    """Counts of all tokens of column ``text``, written below ``folder``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > FLUSH:
                    yield batch_of()
                    seen.clear()
        yield batch_of()

    path = posixpath.join(folder, "words.parquet")
    texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    return texts.sparkSession.read.schema("word binary, n long").parquet(path)


def train(texts: DataFrame, words: DataFrame) -> MixingModel:
    """Trains the model on column ``text``, whose word counts are given."""
    spark = texts.sparkSession
    spectrum = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    total, distinct, least, held = 0, 0, 1, 0
    for row in spectrum.toLocalIterator():
        total, distinct = total + row.n * row.words, distinct + row.words
        if distinct <= HEAD:
            least, held = row.n, distinct
    head = words.where(F.col("n") >= least).toArrow().to_pylist() if held else []
    head.sort(key=lambda r: (-r["n"], r["word"]))
    counts = np.array([r["n"] for r in head], np.int64)
    coded = len(head)
    escapes = total - int(counts.sum())
    weighted = [*counts.tolist(), max(escapes, 1)]
    model = MixingModel({r["word"]: i for i, r in enumerate(head)}, counts, total, distinct, coded, min(max(total.bit_length() + 2, 10), MOST_SLOTS_LOG), *huffman_codes(weighted))
    shared = spark.sparkContext.broadcast(model)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SPELL * 256, np.uint32)
        for batch in batches:
            rare = [w for w in batch.column(0).to_pylist() if shared.value.index.get(w, coded) >= coded]
            if rare:
                table += np.bincount(spelling_slots(rare), minlength=len(table)).astype(np.uint32)
        yield _parts(table)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, one = np.zeros(4 << model_log, np.uint32), np.uint32(1)
        for batch in batches:
            for text in batch.column(0):
                _, value, near, far = shared.value.bits(shared.value.places(words_of(text.as_py())))
                for place in (near, far):
                    np.add.at(table, place * 2 + value, one)
        yield _parts(table)

    model_log = model.slots_log
    schema = "part int, counts binary"
    seen = _summed(words.select("word").mapInArrow(spell, schema)) if held else np.zeros(SPELL * 256, np.uint32)
    seen = seen.reshape(SPELL, 256) + 0.05
    model.spelling = np.log(seen / seen.sum(1, keepdims=True)).astype(np.float32).ravel()
    model.tables = _summed(texts.select("text").mapInArrow(follow, schema)) if held else np.zeros(4 << model_log, np.uint32)
    shared.unpersist()
    if held:
        model.weights = starting_weights(texts, model)
    return model


def starting_weights(texts: DataFrame, model: MixingModel) -> np.ndarray:
    """The weights that column ``text`` leads to, the mean of those that its tasks end with."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        # astype, unlike copy, gives an unpickled array the plain type that numpy updates ten times faster.
        tables, weights, used, one = model.tables.astype(np.uint32), model.weights.copy(), np.zeros(GATES * GATES), np.uint32(1)
        for batch in batches:
            for text in batch.column(0):
                node, value, *places = model.bits(model.places(words_of(text.as_py())))
                own = [place * 2 + value for place in places]
                for counted in own:
                    np.subtract.at(tables, counted, one)
                for inputs, gate, sign in model.blocks(tables, node, value, places):
                    used += move(weights, inputs, gate, sign, odds_against(weights, inputs, gate, sign))
                for counted in own:
                    np.add.at(tables, counted, one)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([used.tobytes()])], names=["weights", "used"])

    rows = texts.select("text").mapInArrow(learn, "weights binary, used binary").collect()
    shared.unpersist()
    weights = np.stack([np.frombuffer(r.weights).reshape(-1, 3) for r in rows])
    used = np.stack([np.frombuffer(r.used) for r in rows])[:, :, None]
    return np.where(used.sum(0) > 0, (weights * used).sum(0) / np.maximum(used.sum(0), 1), START)


def score_texts(df: DataFrame, model: MixingModel, words: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with n_tokens, n_known, train_tokens, base_score, score and bits_per_byte."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model)
    floor = model.total + 0.5 * (model.distinct + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        logs = np.log10(np.append(model.counts, 0) + 0.5)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1)):
                words, last = words_of(text.as_py()), len(model.counts)
                ids = model.places(words)
                rare = [words[i] for i in np.flatnonzero(ids == last)]
                rows.append((key.as_py(), len(words), len(words) - len(rare), float(logs[ids[ids < last]].sum()), model.log10(words, ids), len((text.as_py() or "").encode()), rare))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["id", "n_tokens", "head_known", "head_log", "score", "bytes", "rare"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.binary())]
    schema = "id long, n_tokens long, head_known long, head_log double, score double, bytes long, rare array<binary>"
    path = posixpath.join(folder, "scores.parquet")
    df.select(id_col, text_col).mapInArrow(read, schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    rare = rows.select("id", F.explode("rare").alias("word")).groupBy("id", "word").agg(F.count("*").alias("times")).join(words, "word", "left")
    rare = rare.groupBy("id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) * F.col("times")).alias("rare_log"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    zero = F.lit(0)
    return rows.drop("rare").join(rare, "id", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("head_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("head_log") + F.coalesce("rare_log", zero) - F.col("n_tokens") * math.log10(floor)).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )
