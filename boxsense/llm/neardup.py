"""Near duplicates: an exact Jaccard join of word shingles by parity sketches.

A document's set holds its distinct runs of ``WORDS`` words. The set's sketch deals the
shingles to cells by their hashes; a cell is the XOR of the hashes that fall into it, so
shingles of both documents cancel out, and the number of cells in which two sketches
differ is at most the size of the sets' symmetric difference. Sets that are similar
enough differ in few shingles for their size, so by the pigeonhole principle they agree on
one of a known number of cells. These cells, the rarest first, are the keys of the
join. Sketches have as many cells as the largest set of their size band has shingles;
a set near the top of its band also has keys of the next band.

Every set that shares a key with others is compared with the most typical of them, the
key's centre. A second sketch, of single parity bits, goes first: sets whose bits differ in
more places than similar sets can are out. For the rest the shingles themselves decide.

Links between two sets of a key that aren't both linked with its centre come from three further
searches, which together miss none:

* sets far from the centre are paired with the others of the same key;
* sets near the same centre are paired directly where they are few;
* where they are many, only their differences from the centre are joined. The shingles in
  which two sets differ are those that only one of both differences holds, so similar sets
  of which one isn't linked with the centre have a known number of differences in common,
  and hence one among the rarest of each. Sets that links already bring together aren't paired.

Equal sets count as one throughout.

Null texts and texts without words have an empty set and no links. A text of fewer
words is one shingle. Ids must be distinct. Intermediate tables go to a new folder
below the one that the caller names.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxsense.llm.bpe import text_groups

WORDS = 5
SIMILAR = 75
KEY_BITS = 48
# Shingles that so many documents of every sixteenth hold make poor keys, however many documents there are.
EVERY = 16
COMMON = 4
MOST_COMMON = 200_000
MEMBERS_A_TASK = 2_000
# Sets near the same centre are paired directly up to this number; beyond it their differences are joined.
FEW = 32
# A set is near a centre if it differs from it in at most so many sevenths of both sizes, by estimate.
NEAR_SEVENTHS = 4
# Rows of three longs that may go to every task, 24 MB at most; beyond it both sides are shuffled.
MOST_SENT = 1_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the runs of words, A to Z in lower case."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - WORDS + 1, min(len(words), 1))
    mixed = np.full(runs, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for k in range(min(WORDS, len(words))):
        mixed = mixed * ODD + hashes[k : k + runs]
    return np.unique(_scramble(mixed))


def commonness(hashes: np.ndarray, common: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The level of every shingle, 0 for those that aren't common."""
    if not len(common):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[at] == hashes, levels[at], 0)


def sketch_keys(hashes: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Keys on which this set agrees with every set that is similar enough, made of its least common shingles."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    band = n.bit_length()
    largest = n * 100 // SIMILAR
    out = []
    for cells_log in (band, band + 1) if largest >= 1 << band else (band,):
        # Sets a and b differ in at most (a + b) (1 - s) / (1 + s) shingles.
        other = min(largest, (1 << cells_log) - 1)
        differ = (n + other) * (100 - SIMILAR) // (100 + SIMILAR)
        cell = (hashes >> np.uint64(64 - cells_log)).astype(np.int64)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        tokens = _scramble(np.bitwise_xor.reduceat(hashes, first) + cell[first].astype(np.uint64) * ODD + np.uint64(cells_log))
        tokens = (tokens >> np.uint64(65 - KEY_BITS)).astype(np.int64)
        if len(tokens) <= differ:
            # Too few cells are filled: empty ones count as well.
            empty = np.setdiff1d(np.arange(1 << cells_log), cell[first])
            out += [tokens, -1 - (empty << 6 | cells_log)]
        else:
            rank = tokens | np.minimum.reduceat(level, first) << KEY_BITS
            out.append(np.partition(rank, differ)[: differ + 1] & ((1 << KEY_BITS) - 1))
    return np.concatenate(out)


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """For each of two to four times as many cells as the set has shingles, whether an odd number fell into it; 64 cells a long."""
    cells = 1 << max(len(hashes).bit_length() + 1, 6)
    odd = np.bincount((hashes & np.uint64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def bits_apart(a: Column, b: Column) -> Column:
    """In how many cells two sets' parity bits differ, at most the number of shingles that only one of them has.

    The larger row of bits is folded to the size of the other, which may be half as long.
    """

    def fold(x: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(x) > half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(x)

    differing = F.zip_with(fold(a, b), fold(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(differing, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))


def common_shingles(df: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents of a sample hold, and how often each is held, as a power of two.

    They only steer which keys are used, never which links are found.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                found = np.concatenate([shingles(t.encode()) for t in texts])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    rows = df.where(F.pmod(F.xxhash64(id_col), F.lit(EVERY)) == 0).select(text_col).mapInArrow(spread, "shingle long")
    held = rows.groupBy("shingle").count().where(F.col("count") >= COMMON).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON)
    found = held.select("shingle", F.floor(F.log2("count")).alias("level")).toArrow()
    common, levels = (found.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(common.view(np.uint64))
    return common.view(np.uint64)[order], levels[order].astype(np.int64)


def _keyed(df: DataFrame, id_col: str, text_col: str, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """id, size of the set, a hash of the whole set, how many of a thousand shingles aren't common, its parity bits and the keys."""
    shared = df.sparkSession.sparkContext.broadcast(common)

    def lists(rows: list[np.ndarray]) -> pa.ListArray:
        ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            # Sets take several times the room of their texts, so few are held at once.
            for texts in text_groups(batch.column(1)):
                sets = [shingles(t.encode()) for t in texts]
                levels = [commonness(s, *shared.value) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets], pa.int64()),
                        pa.array([1000 * int(np.count_nonzero(x == 0)) // max(len(x), 1) for x in levels], pa.int64()),
                        lists([parity_bits(s) for s in sets]),
                        lists([sketch_keys(s, x) for s, x in zip(sets, levels)]),
                    ],
                    names=["id", "n", "whole", "rare", "bits", "keys"],
                )
                at += len(sets)

    return df.select(id_col, text_col).mapInArrow(read, "id long, n long, whole long, rare long, bits array<long>, keys array<long>")


class _Tables:
    """Tables of one run, each written once and read again."""

    def __init__(self, folder: str):
        self.folder, self.count = folder, 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = posixpath.join(self.folder, f"step-{self.count}.parquet")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, tables: _Tables) -> DataFrame:
    """id and the smallest id that it can reach, for every id in the links (a, b), by alternating star steps."""
    edges = tables.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = tables.keep(small.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select("b", "b").distinct().toDF("id", "component"))
        state = now


def _near_in_size(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= SIMILAR * F.greatest(a, b)


def _sketched(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) with both sizes, whether their parity bits allow a link, and whether they seem near each other."""
    sketch = lambda c: rows.select(F.col("id").alias(c), F.col("n").alias(f"{c}_n"), F.col("bits").alias(f"{c}_bits"))
    pairs = pairs.join(sketch("a"), "a").join(sketch("b"), "b").withColumn("apart", bits_apart(F.col("a_bits"), F.col("b_bits")))
    both, cells = F.col("a_n") + F.col("b_n"), 64 * F.least(F.size("a_bits"), F.size("b_bits"))
    # Shingles that meet in a cell cancel out; this is the number of them that leaves so many cells odd.
    differ = -cells / 2 * F.log(F.greatest(1 - 2 * F.col("apart") / cells, F.lit(1e-9)))
    sized = _near_in_size("a_n", "b_n")
    may_link = sized & ((100 + SIMILAR) * F.col("apart") <= (100 - SIMILAR) * both)
    return pairs.select("a", "b", "a_n", "b_n", may_link.alias("may_link"), (may_link | sized & (7 * differ <= NEAR_SEVENTHS * both)).alias("near"))


def _side_by_side(pairs: DataFrame, df: DataFrame, id_col: str, text_col: str, tables: _Tables, judge: Callable, schema: str) -> DataFrame:
    """What ``judge`` returns for the sets of each pair (a, b), after both ids; pairs with None are left out.

    The texts that are compared with the same one stream past it; a long row of them is split among tasks.
    """
    counts = pairs.groupBy("a").agg((F.floor(F.count("*") / MEMBERS_A_TASK) + 1).alias("share"))
    members = pairs.join(counts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "share").alias("part"))
    needs = members.select("a", "part", F.col("b").alias(id_col)).unionByName(members.select("a", "part", F.col("a").alias(id_col)).distinct())
    needs = tables.keep(needs)
    if needs.count() <= MOST_SENT:
        needs = F.broadcast(needs)
    texts = df.join(needs, id_col).select("a", "part", F.col(id_col).alias("b"), F.col(text_col).alias("text"))
    fields = f"a long, b long, {schema}"
    arrow = {"long": pa.int64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    kinds = pa.schema([(name, arrow[kind]) for name, kind in map(str.split, fields.split(", "))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        center, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, _, b, text in zip(*(batch.column(i) for i in range(4))):
                a, b, other = a.as_py(), b.as_py(), shingles((text.as_py() or "").encode())
                if a == b:
                    center, own = a, other
                elif a == center and (says := judge(own, other)) is not None:
                    found.append((a, b, *says))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.types)], schema=kinds)

    # The text that others are compared with comes first.
    along = texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return tables.keep(along.mapInArrow(compare, fields))


def _link(own: np.ndarray, other: np.ndarray) -> tuple[int] | None:
    both = len(np.intersect1d(own, other, assume_unique=True))
    return (both,) if 100 * both >= SIMILAR * (len(own) + len(other) - both) else None


def _difference(own: np.ndarray, other: np.ndarray) -> tuple[int, int, int, bool, np.ndarray]:
    """Size of the other set, of its difference from the centre, how much of it a similar set shares, whether both are linked, the difference.

    With s = SIMILAR / 100, sets x and y link when |x ^ y| (1 + s) <= (|x| + |y|) (1 - s), and
    |x ^ y| is the size of both differences less twice what they share. For a y without a link to the centre,
    what they share has a lower bound that doesn't depend on y.
    """
    differ = np.setxor1d(own, other, assume_unique=True)
    more, less = 100 + SIMILAR, 100 - SIMILAR
    shared = -(-(more * len(differ) + less * (len(own) - len(other)) + 1) // (2 * more))
    return len(other), len(differ), max(shared, 1), more * len(differ) <= less * (len(own) + len(other)), differ.view(np.int64)


def _pairs_by_difference(differences: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets near one centre that may link and lie in different components so far."""
    single = differences.select("a", "b", "component", F.explode("differ").alias("shingle"))
    # What two sets of different components share is held in both components, so the rest needn't be looked at.
    held = single.groupBy("a", "shingle").agg(F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high"))
    held = held.where("low < high").drop("low", "high")
    common = single.join(held, ["a", "shingle"]).groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common"))
    # Rarest first.
    placed = differences.drop("differ").join(common, ["a", "b"]).select("*", F.posexplode("common").alias("at", "one"))
    left = F.size("common") - F.col("at")
    placed = placed.select("a", "b", "component", "n", "apart", "linked", "one.shingle", left.alias("left"), (left >= F.col("shared")).alias("early"))
    x, y = placed.where("early").alias("x"), placed.where("not linked").alias("y")
    same = (F.col("x.a") == F.col("y.a")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
    once = F.col("x.linked") | F.col("y.early") & (F.col("x.b") < F.col("y.b"))
    more, less = 100 + SIMILAR, 100 - SIMILAR
    enough = 2 * more * F.least("x.left", "y.left") >= more * (F.col("x.apart") + F.col("y.apart")) - less * (F.col("x.n") + F.col("y.n"))
    return x.join(y, same & once & enough).select(F.col("x.b").alias("a"), F.col("y.b").alias("b"))


def group_near_duplicates(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, n_shingles and component_id, the smallest id that links lead to."""
    df, tables = df.select(id_col, text_col), _Tables(folder)
    rows = tables.keep(_keyed(df, id_col, text_col, common_shingles(df, id_col, text_col)))
    sets = rows.where("n > 0").groupBy("whole", "n").agg(F.min("id").alias("node"))
    nodes = tables.keep(rows.select("id", "n", "whole", "rare").join(sets, ["whole", "n"], "left").select("id", "n", "rare", F.coalesce("node", "id").alias("node")))
    keyed = rows.select("id", F.explode("keys").alias("key"))
    group = Window.partitionBy("key")
    shared = keyed.withColumns({"first": F.min("id").over(group), "last": F.max("id").over(group)}).where("first < last").select("key", "id")
    # Equal sets have equal keys; from here on their smallest id stands for them.
    shared = shared.join(nodes, "id").select("key", F.col("node").alias("id"), "n", "rare").distinct()
    shared = shared.withColumn("centre", F.min(F.struct("rare", "id")).over(group)["id"]).where("id != centre")
    shared = tables.keep(shared.select("key", "centre", "id", "n"))
    members = tables.keep(_sketched(shared.select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), rows))
    links = _side_by_side(members.where("may_link"), df, id_col, text_col, tables, _link, "both long").select("a", "b")
    found = components(links, tables)

    far = members.where("not near").select(F.col("a").alias("centre"), F.col("b").alias("id"))
    far = shared.join(far, ["centre", "id"]).select("key", F.col("id").alias("a"), F.col("n").alias("a_n"))
    others = shared.select("key", F.col("id").alias("b"), F.col("n").alias("b_n"))
    by_key = far.join(others, "key").where("a != b").where(_near_in_size("a_n", "b_n")).select("a", "b")

    near = members.where("near").select("a", "b", "b_n").join(found.withColumnRenamed("id", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    around = near.groupBy("a").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    near = tables.keep(near.join(around.select("a", "size"), "a"))
    left, right = (near.where(F.col("size") <= FEW).select("a", F.col("b").alias(c), F.col("b_n").alias(f"{c}_n"), F.col("component").alias(f"{c}_in")) for c in "xy")
    direct = left.join(right, "a").where("x < y and x_in != y_in").where(_near_in_size("x_n", "y_n")).select(F.col("x").alias("a"), F.col("y").alias("b"))

    crowded = near.where(F.col("size") > FEW).select("a", "b", "component")
    differences = _side_by_side(crowded.select("a", "b"), df, id_col, text_col, tables, _difference, "n long, apart long, shared long, linked boolean, differ array<long>").join(crowded, ["a", "b"])

    across = by_key.unionByName(direct).unionByName(_pairs_by_difference(differences)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    across = tables.keep(_sketched(across, rows).where("may_link"))
    more = _side_by_side(across, df, id_col, text_col, tables, _link, "both long").select("a", "b")
    found = components(links.unionByName(more), tables) if not more.isEmpty() else found
    return nodes.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id")
    )
