"""Document fingerprints from closed syncmers of words.

Every run of ``RUN`` words is looked at; it is an anchor when the smallest word
hash among them stands first or last. Whether a run is chosen depends on its own
words alone, so an edit elsewhere in the text never adds or removes an anchor. A
fingerprint holds every anchor in text order, each with the position of its first
word: about two for five words, so a passage that two texts share shows however long
they are.

Words longer than ``PIECE`` characters count as several, so text without spaces
has anchors too. A text with too few words for a run has one anchor, the whole
text; null and texts of white space alone have none. Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsense.llm.text import WORD, whole_text

RUN = 5
PIECE = 12
POSITION_BITS = 24


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, POSITION_BITS)


def with_anchors(df: DataFrame, text: str, to: str) -> DataFrame:
    """Adds the fingerprint of column ``text`` as an array of longs: hash in the high bits, word position in the low."""
    words = f"__{to}_words"
    df = df.withColumn(words, F.transform(F.regexp_extract_all(whole_text(F.col(text)), F.lit(WORD + f"{{1,{PIECE}}}"), F.lit(0)), lambda w: F.xxhash64(w)))
    h = F.col(words)

    def anchor(first: Column, i: Column) -> Column:
        run = [first, *(F.get(h, i + k) for k in range(1, RUN))]
        lowest = F.least(*run)
        packed = F.shiftleft(F.xxhash64(*run), POSITION_BITS).bitwiseOR(F.least(i, F.lit((1 << POSITION_BITS) - 1)).cast("long"))
        return F.when((i + RUN <= F.size(h)) & ((lowest == first) | (lowest == run[-1])), packed)

    anchors = F.array_compact(F.transform(h, anchor))
    whole = F.array(F.shiftleft(F.xxhash64(h), POSITION_BITS))
    df = df.withColumn(to, anchors)
    return df.withColumn(to, F.when((F.size(to) == 0) & (F.size(h) > 0), whole).otherwise(F.col(to))).drop(words)


def fingerprint_text(anchors: Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits an anchor."""
    return F.array_join(F.transform(anchors, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchors that two texts have in common, wherever they stand: 0 to 1, and 1 for equal fingerprints."""
    left, right = F.transform(a, _hash), F.transform(b, _hash)
    shared = F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))
    return F.when(a == b, 1.0).otherwise(shared)


def in_place(a: Column, b: Column) -> Column:
    """Of the anchors that two fingerprints share, the number that stand at the same word of both texts."""
    return F.size(F.array_intersect(a, b)).cast("long")
