"""Byte-pair encoding and decoding of text columns.

A short word is one contiguous row of parts and, beside it, the merge rank of
each neighbouring pair. The smallest rank is looked up, its boundary is deleted
and the ranks on both sides are refreshed, until no pair can merge. All new words
of a group of texts take these steps together, a row each. Words beyond
``SHORT_WORD`` bytes use a heap of pairs with the same result, so one endless run
of letters costs n log n rather than n squared.

Token ids travel as one binary value per text: unsigned 32-bit little-endian
integers, the layout training jobs map into memory.

A null or empty text gives no tokens and decodes to the empty text.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_WORD = 64
CACHED_CHUNKS = 150_000
GROUP_CHARS = 1_000_000

# Unicode white space, as the tokenizers' split patterns understand \s.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Words of byte-level tokenizers, and chunks of text that split into words on their own.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

# Marks of a pair that never merges and of a place behind the last part.
NO_MERGE = 1 << 40
NO_PART = (1 << 20) - 1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes texts by a tokenizer file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        ending = spec["model"].get("end_of_word_suffix") or ""
        self.letter_ids = np.array([vocab[c] for c in letters])
        self.last_ids = np.array([vocab[c + ending] for c in letters])
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        left, right, merged = np.array(merges).T
        keys, ranks = np.unique(left << 20 | right, return_index=True)
        self.keys, self.key_ranks, self.merged = np.append(keys, 1 << 41), np.append(ranks, NO_MERGE), np.append(merged, -1)
        self.ranks = dict(zip(keys.tolist(), ranks.tolist()))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        byte_of = {c: b for b, c in enumerate(letters)}
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.key_ranks[at], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word, the short ones merged side by side."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for high in (8, 16, SHORT_WORD):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(rows):
                self._merge_block(words, rows, sizes[rows], out)
            low = high
        for row in np.flatnonzero(sizes > SHORT_WORD):
            out[row] = self._merge_long(words[row])
        return out

    def _merge_block(self, words: list[bytes], rows: np.ndarray, sizes: np.ndarray, out: list[bytes]) -> None:
        width = int(sizes.max())
        at = np.arange(width)
        parts = np.full((len(rows), width + 1), NO_PART)
        letters = np.frombuffer(b"".join([words[r] for r in rows]), np.uint8)
        parts[:, :-1][at < sizes[:, None]] = self.letter_ids[letters]
        parts[np.arange(len(rows)), sizes - 1] = self.last_ids[letters[np.cumsum(sizes) - 1]]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            lowest = ranks.argmin(1)
            line = np.arange(len(rows))
            best = ranks[line, lowest]
            done = best == NO_MERGE
            if done.any():
                packed = parts[done].astype("<u4").tobytes()
                step = 4 * parts.shape[1]
                for k, (row, size) in enumerate(zip(rows[done].tolist(), sizes[done].tolist())):
                    out[row] = packed[k * step : k * step + 4 * size]
                going = ~done
                rows, sizes, parts, ranks, lowest, best = (x[going] for x in (rows, sizes, parts, ranks, lowest, best))
                line = line[: len(rows)]
                if not len(rows):
                    break
            # Delete the boundary: all that follows moves one place to the left.
            moved = at > lowest[:, None]
            parts[:, :-1] = np.where(moved, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_MERGE
            parts[line, lowest] = self.merged[best]
            sizes = sizes - 1
            # Refresh the ranks on both sides of the new part.
            ranks[line, lowest] = self._rank(parts[line, lowest], parts[line, lowest + 1])
            inner = np.flatnonzero(lowest)
            before = lowest[inner] - 1
            ranks[inner, before] = self._rank(parts[inner, before], parts[inner, before + 1])

    def _merge_long(self, word: bytes) -> bytes:
        parts = [*self.letter_ids[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.last_ids[word[-1]])]
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else end
            if j < end and (rank := self.ranks.get(parts[i] << 20 | parts[j])) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(end - 1):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= end or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Adds chunks to the cache, and the words that they split into."""
        words = {c for c in chunks if c.isalpha() or c[0] == " " and c[1:].isalpha()}
        mixed = list(chunks - words)
        split = [SPLIT.findall(c) for c in mixed]
        new = list(words.union(*split).difference(self.cache))
        self.cache.update(zip(new, self.merge_words([w.encode() for w in new])))
        ids = self.cache.__getitem__
        self.cache.update([(c, b"".join(map(ids, group))) for c, group in zip(mixed, split)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of whole texts; special tokens written in them get their own ids."""
        pieces = [self.special_split.split(t) if "<|" in t else [t] for t in texts]
        chunks = [[c for p in text for c in ([p] if p in self.special else CHUNKS.findall(p))] for text in pieces]
        used = set().union(*chunks)
        if len(self.cache) > CACHED_CHUNKS:
            self.cache = {c: self.cache[c] for c in used if c in self.cache}
        self.cache.update((s, i.to_bytes(4, "little")) for s, i in self.special.items())
        self._learn(used.difference(self.cache))
        ids = self.cache.__getitem__
        return [b"".join(map(ids, text)) for text in chunks]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(packed).cast("I"))).decode("utf-8", "replace")


def text_groups(texts: pa.Array, most: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``most`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """One encoder per tokenizer file and Python worker."""
    return BytePairEncoder(path)


def token_encoder(path: str) -> Callable[[Column | str], Column]:
    """A column function from text to packed token ids by the tokenizer file at ``path``."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(path)
        for texts in batches:
            for group in text_groups(texts):
                yield pa.array(bpe.encode(group), pa.binary())

    return encode


def token_decoder(path: str) -> Callable[[Column | str], Column]:
    """A column function from packed token ids back to text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(path)
        for ids in batches:
            yield pa.array((bpe.decode(i.as_py() or b"") for i in ids), pa.string(), size=len(ids))

    return decode
