"""Finding secrets in texts: fixed patterns, and strings that pass for random.

Three patterns find assigned credentials, access keys and long hexadecimal runs.
Beyond these, every long run of token characters gets the encoding that its
characters suggest and three tests of randomness: chi-squared for an even use of
that encoding's alphabet, the runs test and serial correlation. A string is
dismissed as ordinary when the tests refute randomness; the Benjamini-Hochberg
procedure within each band of lengths bounds the share of random strings among the
dismissed. What can't be dismissed counts as a secret.

Null and empty texts have no spans. Positions are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxsense.llm.text import whole_text

# Kinds of secrets with a fixed form, in the order of their names in results.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

# Strings that may be encoded keys, and the alphabets of encodings, the narrowest first.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
PART = r"[A-Za-z0-9_-]{20,}"
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "upper_hex": DIGITS + "ABCDEF",
    "base32": LETTERS.upper() + "234567",
    "base36": DIGITS + LETTERS,
    "base62": DIGITS + LETTERS.upper() + LETTERS,
    "base64": DIGITS + LETTERS.upper() + LETTERS + "+/",
    "base64url": DIGITS + LETTERS.upper() + LETTERS + "-_",
    "any": DIGITS + LETTERS.upper() + LETTERS + "+/-_",
}
FALSE_DISMISSALS = 0.01

SPAN = "array<struct<start:long,rank:int,end:long,found:string>>"
GAPS = "array<struct<start:long,end:long>>"
BLOCK = 64


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value, which is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Goes through an array from position 0 on: a step turns position and item into the next position and an array of results.

    Returns the last position (``at``) and all results (``out``). Results are gathered in
    blocks, since an array that grows by one item is copied each time.
    """
    none = F.array().cast(kind)
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def one(so_far: Column, item: Column) -> Column:
        at, out = step(so_far["at"], item)
        return state(at, F.concat(so_far["out"], out))

    def several(so_far: Column, block: Column) -> Column:
        return _bound(F.aggregate(block, state(so_far["at"], none), one), lambda new: state(new["at"], F.concat(so_far["out"], new["out"])))

    def blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, F.lit(BLOCK)))

    return F.aggregate(_bound(items, blocks), state(F.lit(0).cast("long"), none), several)


def pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern from left to right, with their positions."""
    gaps = F.transform(F.split(text, pattern), lambda g: F.char_length(g).cast("long"))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + part["gap"]
        end = start + F.char_length(part["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), part["match"].alias("found"))
        return end, F.array(span)

    # Both results are walked at once, so that each pattern runs once; the last gap has no match behind it.
    parts = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda part: part["match"].isNotNull())
    return F.when(text.rlike(pattern), _walk(parts, place, SPAN)["out"]).otherwise(F.array().cast(SPAN))


def fixed_spans(text: Column) -> Column:
    """Spans of the three fixed kinds."""
    assigned = F.filter(pattern_spans(text, "assign", ASSIGN), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    return F.array_sort(F.concat(assigned, pattern_spans(text, "access", ACCESS), pattern_spans(text, "hex", HEX)))


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z >= 0 (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) * 0.3989422804 * series


def randomness(tokens: DataFrame) -> DataFrame:
    """Adds the encoding of column ``found`` and p_random, the probability of so odd a string under true randomness.

    Strings without both letters and digits have no encoding and are left out.
    """
    found = F.col("found")
    alphabet = F.lit(None).cast("string")
    for letters in reversed(ENCODINGS.values()):
        alphabet = F.when(F.translate(found, letters, "") == "", letters).otherwise(alphabet)
    codes = F.transform(F.split("found", ""), lambda c: F.instr(F.col("alphabet"), c) - 1)
    tokens = tokens.where(found.rlike("[0-9]") & found.rlike("[A-Za-z]")).withColumn("alphabet", alphabet).where("alphabet is not null")
    tokens = tokens.withColumns({"codes": codes, "n": F.char_length(found), "letters": F.char_length("alphabet")})
    c, n, k = F.col("codes"), F.col("n"), F.col("letters")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    squares = total(F.transform(F.array_distinct(c), lambda x: F.pow(F.size(F.filter(c, lambda y: y == x)), 2)))
    tokens = tokens.withColumns({"even": squares * k / n - n, "mean": total(c) / n, "high": F.transform(c, lambda x: (x * 2 >= k).cast("int"))})
    high, mean = F.col("high"), F.col("mean")
    up = total(high)
    apart = total(F.transform(c, lambda x: F.pow(x - mean, 2)))
    beside = total(F.transform(F.slice(c, 2, n), lambda x, i: (x - mean) * (F.get(c, i) - mean)))
    runs = 1 + total(F.transform(F.slice(high, 2, n), lambda x, i: (x != F.get(high, i)).cast("int")))
    tokens = tokens.withColumns({"runs": runs, "usual": 2 * up * (n - up) / n + 1, "serial": F.try_divide(beside, apart) * F.sqrt(n)})
    spread = F.sqrt((F.col("usual") - 1) * (F.col("usual") - 2) / (n - 1))
    free = k - 1
    z_even = (F.cbrt(F.greatest("even", F.lit(0.0)) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    z_runs = F.abs(F.try_divide(F.col("runs") - F.col("usual"), spread))
    never = F.lit(40.0)
    p = F.least(
        _tail(F.greatest(z_even, F.lit(0.0))),
        2 * _tail(F.coalesce(z_runs, never)),
        2 * _tail(F.coalesce(F.abs("serial"), never)),
    )
    return tokens.withColumn("p_random", F.least(3 * p, F.lit(1.0))).drop("codes", "letters", "even", "mean", "high", "runs", "usual", "serial")


def split_paths(tokens: DataFrame, id_col: str) -> DataFrame:
    """Strings that mix the signs of two encodings, like a key in a path, give way to their long parts between slashes and pluses, if there are any."""
    found, start = F.col("found"), F.col("start")
    parts = F.when(found.rlike("[+/]") & found.rlike("[_-]"), pattern_spans(found, "random", PART)).otherwise(F.array().cast(SPAN))
    moved = F.transform(parts, lambda s: F.struct((s["start"] + start).alias("start"), s["rank"].alias("rank"), (s["end"] + start).alias("end"), s["found"].alias("found")))
    return tokens.select(id_col, F.inline(F.when(F.size(parts) > 0, moved).otherwise(F.array(F.struct("start", "rank", "end", "found")))))


def random_strings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each string that passes for random: id, start, end, found, p_random."""
    text = whole_text(F.col(text_col))
    tokens = split_paths(df.select(id_col, F.inline(pattern_spans(text, "random", TOKEN))), id_col).drop("rank")
    # p-values count in steps of a tenth of a decade, so ranks need one small table of counts.
    step = F.least(F.floor(-10 * F.log10(F.greatest("p_random", F.lit(1e-40)))), F.lit(400))
    tested = randomness(tokens).withColumns({"band": F.floor(F.log2("n")), "step": step})
    from_top = Window.partitionBy("band").orderBy(F.desc("step"))
    counts = tested.groupBy("band", "step").agg(F.count("*").alias("here"))
    counts = counts.withColumns({"rank": F.sum("here").over(from_top), "all": F.sum("here").over(Window.partitionBy("band"))})
    refuted = F.pow(F.lit(10.0), -F.col("step") / 10) <= FALSE_DISMISSALS * F.col("rank") / F.col("all")
    limits = counts.where(refuted).groupBy("band").agg(F.min("step").alias("limit"))
    kept = tested.join(limits, "band", "left").where("limit is null or step < limit")
    return kept.select(id_col, "start", "end", "found", "p_random")


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``fixed``, the spans of fixed kinds, and ``spans``, these and the random strings outside them.

    Rows that share an id must have equal texts.
    """
    rank = KINDS.index("random")
    more = random_strings(df, id_col, text_col).groupBy(id_col).agg(
        F.array_sort(F.collect_set(F.struct("start", F.lit(rank).alias("rank"), "end", "found"))).alias("more")
    )
    fixed = df.select(id_col, fixed_spans(whole_text(F.col(text_col))).alias("fixed"))
    outside = F.filter(F.coalesce("more", F.array().cast(SPAN)), lambda m: ~F.exists("fixed", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return fixed.join(more, id_col, "left").select(id_col, "fixed", F.array_sort(F.concat("fixed", outside)).alias("spans"))


def mask(text: Column, spans: Column, by: str = "[secret]") -> Column:
    """The text with every span replaced; spans that overlap an earlier one extend it."""
    gap = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))

    def between(at: Column, span: Column) -> tuple[Column, Column]:
        apart = F.when(span["start"] >= at, gap(at, span["start"])).otherwise(F.array().cast(GAPS))
        return F.greatest(at, span["end"]), apart

    kept = _bound(_walk(spans, between, GAPS), lambda end: F.concat(end["out"], gap(end["at"], F.char_length(text).cast("long"))))
    parts = F.transform(kept, lambda g: F.substring(text, (g["start"] + 1).cast("int"), (g["end"] - g["start"]).cast("int")))
    return F.when(F.size(spans) > 0, F.array_join(parts, by)).otherwise(text)
