"""Fill-in-middle training texts by piece tables.

A document is a list of pieces: spans of buffers that never change, one buffer being its
text and the others the sentinels. Cutting the text at line ends splits its piece in
three, and the two arrangements, prefix-suffix-middle (``psm``) and suffix-prefix-middle
(``spm``), only reorder pieces. Texts are hashed piece by piece and put together only
where they are returned. Reading an arranged text back finds the pieces between its
sentinels and undoes the order.

Where a document is cut, and whether and how it is rearranged, follows from the seed and
its id alone, so a lost task repeats itself exactly. Empty texts and texts that hold a
sentinel stay ``plain``. Null texts count as empty, a null id as an empty one; repeated
rows are handled alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)
# The order in which each form gives prefix (0), suffix (1) and middle (2).
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}


@dataclass(frozen=True)
class Piece:
    """A span of a buffer, in bytes."""

    buffer: bytes
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """The piece in parts, cut at these places of its buffer."""
        bounds = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(bounds, bounds[1:])]

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]

    def chars(self) -> int:
        """Code points: all bytes but those that continue one."""
        return int(np.count_nonzero(np.frombuffer(self.view(), np.int8) >= -64))


def arrange(prefix: Piece, middle: Piece, suffix: Piece, form: str) -> list[Piece]:
    """The three parts in the order of a form, each behind its sentinel."""
    parts = (prefix, suffix, middle)
    return [p for i in ORDERS[form] for p in (Piece(SENTINELS[i], 0, len(SENTINELS[i])), parts[i])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The original text's pieces, found in an arranged text."""
    if form == "plain":
        return [Piece(output, 0, len(output))]
    order = ORDERS[form]
    marks = [output.index(SENTINELS[i]) for i in order]
    spans = {i: Piece(output, mark + len(SENTINELS[i]), end) for i, mark, end in zip(order, marks, [*marks[1:], len(output)])}
    return [spans[0], spans[2], spans[1]]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the pieces' text, which is never put together for it."""
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece.view())
    return total.hexdigest()


def rearrange(text: bytes, key: str, rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, list[Piece]]:
    """Lines, form, code points of prefix and middle, and the pieces of a document's training text."""
    whole = Piece(text, 0, len(text))
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    lines = len(ends)
    drawn = hashlib.sha256(key.encode()).hexdigest()
    first, second, chosen, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(s in text for s in SENTINELS) or chosen % 100 >= rate:
        return lines, "plain", None, None, [whole]
    cuts = sorted((first % (lines + 1), second % (lines + 1)))
    prefix, middle, suffix = whole.cut(*(int(ends[c - 1]) if c else 0 for c in cuts))
    form = "spm" if order % 100 < spm_rate else "psm"
    return lines, form, prefix.chars(), middle.chars(), arrange(prefix, middle, suffix, form)


def fill_in_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100, spm_rate: int = 50, texts: bool = True) -> DataFrame:
    """A training text for each document: ``rate`` of 100 are rearranged, ``spm_rate`` of 100 of these suffix first.

    Returns the id, n (lines), form, prefix_chars, middle_chars, output_sha256 and
    restored_sha256, the digest of the text read back from the output; also the output
    itself unless ``texts`` is false.
    """
    fields = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())]
    schema = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    if texts:
        fields, schema = [*fields, ("output", pa.string())], f"{schema}, output string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, text in zip(batch.column(1), batch.column(2)):
                key = f"{seed}:{'' if (own := number.as_py()) is None else own}"
                *told, pieces = rearrange((text.as_py() or "").encode(), key, rate, spm_rate)
                output = b"".join(p.view() for p in pieces)
                rows.append((*told, digest(pieces), digest(restore(output, told[1])), *([output.decode()] if texts else [])))
            columns = list(zip(*rows)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, (_, t) in zip(columns, fields))], names=[id_col, *(n for n, _ in fields)])

    same = df.select(id_col, df[id_col].cast("string").alias("__key"), text_col)
    return same.mapInArrow(read, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, {schema}")
