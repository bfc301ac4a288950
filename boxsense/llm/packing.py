"""Packing documents into training sequences by lexical retrieval.

Documents are first brought together by what they are about: the whole corpus is sorted by
each document's ``TOPIC_TERMS`` most telling terms, the most common of these first, so
documents that share them become neighbours wherever they stood. Ties are broken by a hash of the
id, so a topic of any size is dealt to several tasks.

Each task reads its documents in blocks of about ``BLOCK_TOKENS`` tokens. A block is
one shard of a BM25 index: an inverted list for each token id, with the usual
term-frequency and length weights. The first unused document seeds a window, its
unused neighbours follow in the order of their scores, and the document that
overruns the window is cut there; its rest seeds the next window. What remains of a
block goes into sequences whose lengths are powers of two, so nothing is padded.

A null or empty text is its end token alone. Rows that repeat are packed each. A
document of any length spans as many windows as it needs. An empty table gives no
pieces.
"""

from __future__ import annotations

import functools
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsense.llm.bpe import WHITE, BytePairEncoder, text_groups
from boxsense.sources.workspace import fresh_run_dir

WINDOW = 4096
END_TOKEN = 2
BLOCK_TOKENS = 1_500_000
TOPIC_TERMS = 4
CACHED_CHUNKS = 600_000
BEYOND_LATIN = "\u0180"
K1, B = 1.2, 0.75

# Words of tokenizers that drop white space and lower the case.
LATIN_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class ChunkTokenizer:
    """A tokenizer that drops white space, with the ids of runs of other characters kept for reuse."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = BytePairEncoder(path)
        self.chunks = re.compile(f"[^{WHITE}]+")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [self.chunks.findall(t) for t in texts]
        used = set().union(*chunks)
        if len(self.known) > CACHED_CHUNKS:
            self.known = {c: self.known[c] for c in used if c in self.known}
        new = used.difference(self.known)
        latin = [c for c in new if max(c) < BEYOND_LATIN and "<|" not in c]
        self._learn_latin(latin)
        others = list(new.difference(latin))
        for chunk, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[chunk] = np.array(found.ids, "<u4").tobytes()
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, text)), "<u4") for text in chunks]

    def _learn_latin(self, chunks: list[str]) -> None:
        """Latin letters need no normal form but lower case, and their new words merge side by side."""
        # Some capitals get an accent of its own in lower case, which is no letter.
        plain = [c for c in chunks if c.lower().isalpha()]
        mixed = [c for c in chunks if not c.lower().isalpha()]
        split = [LATIN_SPLIT.findall(c.lower()) for c in mixed]
        lower = [c.lower() for c in plain]
        words = list(set(lower).union(*split))
        ids = dict(zip(words, self.merges.merge_words([w.encode() for w in words]))).__getitem__
        self.known.update(zip(plain, map(ids, lower)))
        self.known.update([(c, b"".join(map(ids, group))) for c, group in zip(mixed, split)])


@functools.lru_cache(maxsize=1)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer per Python worker."""
    return ChunkTokenizer(path)


class LexicalIndex:
    """BM25 scores between the documents of one block."""

    def __init__(self, docs: list[np.ndarray]):
        found = [np.unique(d, return_counts=True) for d in docs]
        sizes = np.array([len(d) for d in docs], float)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t, _ in found])
        terms, counts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(terms, kind="stable")
        self.doc = doc[order]
        distinct, first, df = np.unique(terms[order], return_index=True, return_counts=True)
        idf = np.log(1 + (len(docs) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        tf = counts[order]
        self.weight = np.repeat(idf, df) * tf * (K1 + 1) / (tf + norm[self.doc])
        self.terms, self.first, self.df = distinct, first, df
        self.found = found

    def neighbours(self, seed: int) -> np.ndarray:
        """Documents that share terms with the seed, the best first."""
        at = np.searchsorted(self.terms, self.found[seed][0])
        at = at[self.df[at] > 1]
        if not len(at):
            return at
        rows = np.concatenate([np.arange(f, f + n) for f, n in zip(self.first[at], self.df[at])])
        scores = np.bincount(self.doc[rows], self.weight[rows])
        docs = np.flatnonzero(scores)
        return docs[np.argsort(-scores[docs], kind="stable")]


def pack_block(docs: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover all documents of a block."""
    index, unused = LexicalIndex(docs), [True] * len(docs)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = filled = opened = 0

    def place(doc: int, start: int) -> int:
        """Puts what fits of a document into the window; the tokens placed so far."""
        nonlocal filled
        unused[doc] = False
        length = min(WINDOW - filled, len(docs[doc]) - start)
        pieces.append((doc, start, length, sequence, filled))
        filled += length
        return start + length

    rest: tuple[int, int] | None = None
    following = iter(range(len(docs)))
    while True:
        seed = rest or next(((d, 0) for d in following if unused[d]), None)
        if seed is None:
            break
        rest = None
        end = place(*seed)
        last = seed[0]
        if filled < WINDOW:
            for near in index.neighbours(seed[0]).tolist():
                if unused[near]:
                    last, end = near, place(near, 0)
                    if filled == WINDOW:
                        break
        if end < len(docs[last]):
            rest = (last, end)
        if filled == WINDOW:
            sequence, filled, opened = sequence + 1, 0, len(pieces)
    return pieces[:opened] + _halved(pieces[opened:], sequence, filled)


def _halved(pieces: list[tuple[int, int, int, int, int]], sequence: int, filled: int) -> list[tuple[int, int, int, int, int]]:
    """An unfilled window dealt to sequences whose lengths are powers of two."""
    out, room, offset = [], 0, 0
    for doc, start, length, _, _ in pieces:
        while length:
            if not room:
                room, offset = 1 << (filled.bit_length() - 1), 0
            part = min(length, room)
            out.append((doc, start, part, sequence, offset))
            start, length, room, offset, filled = start + part, length - part, room - part, offset + part, filled - part
            sequence += not room
    return out


def write_tokens(df: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """The token ids of each document (id, text), written below ``folder``."""
    schema = T.StructType([df.schema[0], T.StructField("tokens", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = chunk_tokenizer(tokenizer), np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1)):
                found = pa.array([ids.tobytes() + end for ids in tokens.encode(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(found)), found], names=schema.names)
                at += len(found)

    path = posixpath.join(folder, "tokens.parquet")
    df.mapInArrow(encode, schema).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def term_weights(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each token id the number of documents that have it, and its inverse document frequency; 0 for ids that no two documents share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1, np.int64)
        for batch in batches:
            for data in batch.column(0):
                terms = np.unique(np.frombuffer(data.as_py(), "<u4"))
                if terms[-1] >= len(seen):
                    seen = np.append(seen, np.zeros(terms[-1] + 1, np.int64))
                seen[terms] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["term", "n"])

    rows = tokens.select("tokens").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = (rows.column(c).to_numpy() for c in ("term", "n"))
    df = np.zeros(int(terms.max(initial=0)) + 1, np.int64)
    df[terms] = n
    # Every document has the end token.
    return df, np.where(df > 1, np.log(1 + (df.max() - df + 0.5) / (df + 0.5)), 0)


def topic_key(tokens: np.ndarray, df: np.ndarray, idf: np.ndarray) -> bytes:
    """A document's most telling terms, the most common first, as bytes that sort like them."""
    terms, counts = np.unique(tokens, return_counts=True)
    weight = idf[terms] * counts / (counts + K1)
    top = terms[np.argsort(-weight, kind="stable")[:TOPIC_TERMS]]
    top = top[(idf[top] > 0) & (top != END_TOKEN)]
    return top[np.argsort(-df[top], kind="stable")].astype(">u4").tobytes()


def by_topic(tokens: DataFrame) -> DataFrame:
    """Documents in the order of their topics, over all tasks."""
    shared = tokens.sparkSession.sparkContext.broadcast(term_weights(tokens))

    @F.arrow_udf("binary")
    def key(documents: pa.Array) -> pa.Array:
        return pa.array([topic_key(np.frombuffer(d.as_py(), "<u4"), *shared.value) for d in documents], pa.binary())

    order = ["__topic", "__tie"]
    keyed = tokens.withColumns({"__topic": key("tokens"), "__tie": F.xxhash64(tokens.columns[0])})
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)


def pack(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document: its place in the document and in a sequence, and its packed ids."""
    schema = T.StructType([
        df.schema[id_col],
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("ids", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        ids: list = []
        docs: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal first, ids, docs, size
            pieces = pack_block(docs)
            doc, start, length, sequence, offset = np.array(pieces).T
            out = pa.RecordBatch.from_arrays([
                pa.array(ids, id_type).take(pa.array(doc)),
                *map(pa.array, (start, length, np.array([len(d) for d in docs])[doc], sequence + first, offset)),
                pa.array([docs[d][s : s + n].tobytes() for d, s, n, _, _ in pieces], pa.binary()),
            ], names=schema.names)
            first += int(sequence.max()) + 1
            ids, docs, size = [], [], 0
            return out

        for batch in batches:
            id_type = batch.column(0).type
            for key, data in zip(batch.column(0), batch.column(1)):
                docs.append(np.frombuffer(data.as_py(), "<u4"))
                ids.append(key.as_py())
                size += len(docs[-1])
                if size >= BLOCK_TOKENS:
                    yield packed()
        if docs:
            yield packed()

    tokens = write_tokens(df.select(id_col, text_col), tokenizer, fresh_run_dir(df.sparkSession, "packing"))
    return by_topic(tokens).mapInArrow(run, schema)
