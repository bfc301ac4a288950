"""Quality rules whose limits follow from the corpus itself.

Fixed rules drop texts of fewer than ``FEWEST_WORDS`` words and those of which more than
``MOST_REPEATED`` percent of the words stand in repeated runs of five. The rest is
measured: word length, and the shares of symbols, repeated lines and repeated words.
Quantile sketches of each measure are kept per language and source. A text is dropped
where a measure lies further from the middle half of its group than ``REACH`` times that
half's width. Groups of fewer than ``LEAST`` texts are judged by their language, and
languages of fewer by the whole corpus; their sketches are merged from those at hand, so
texts are read once.

Null texts count as empty and fail the fixed rules. Null languages and sources count
as nameless ones. Repeated rows count each time; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsense.llm.text import whole_text

RUN = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20
REACH = 4.0
LEAST = 100
SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# For each measure: how it follows from the counts, the least width of a group's middle
# half, and whether low values are odd as well.
FEATURES = {
    "word_length": ("word_chars / n_words", 0.35, True),
    "symbols": ("n_symbols / n_words", 0.02, False),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, False),
    "repeated_words": ("n_repeat_words / n_words", 0.05, False),
}


def _rest(array: Column, start: int) -> Column:
    """An array without its first elements."""
    return F.slice(array, start + 1, F.greatest(F.size(array) - start, F.lit(0)))


def measure(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces the text by n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    text = whole_text(F.col(text_col))
    carried = [c for c in df.columns if c not in (text_col, "n_lines", *MEASURES)]
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    df = df.select(*carried, text.alias("__text"), lines.alias("__lines"), F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "").alias("__words"))
    text, lines, words = F.col("__text"), F.col("__lines"), F.col("__words")
    df = df.select(
        *carried,
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("__hashes"),
    )
    hashes = F.col("__hashes")
    windows = F.transform(_rest(hashes, RUN - 1), lambda last, i: F.xxhash64(last, *(F.get(hashes, i + k) for k in range(RUN - 1))))
    df = df.withColumn("__windows", windows).drop("__hashes")
    # Only texts that repeat a window sort theirs; equal ones are neighbours then.
    windows = F.col("__windows")
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("__sorted", F.when(F.size(F.array_distinct(windows)) < F.size(windows), numbered)).drop("__windows")
    ordered = F.col("__sorted")
    near = F.arrays_zip(ordered.alias("own"), _rest(ordered, 1).alias("next"), F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered).alias("last"))
    again = F.filter(near, lambda x: (x["own"]["h"] == x["next"]["h"]) | (x["own"]["h"] == x["last"]["h"]))
    df = df.withColumn("__starts", F.sort_array(F.transform(again, lambda x: x["own"]["i"]))).drop("__sorted")
    starts = F.col("__starts")
    gaps = F.zip_with(starts, _rest(starts, 1), lambda a, b: F.least(F.lit(RUN), b - a))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + F.coalesce(gap, F.lit(RUN)))
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("__starts")


def _base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _limits(sketch: str, least: float, low_too: bool) -> Column:
    """The range that a group's sketch allows a measure."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(p)) for p in (0.25, 0.75))
    reach = REACH * F.greatest(high - low, F.lit(least))
    return F.struct((low - reach if low_too else F.lit(float("-inf"))).alias("low"), (high + reach).alias("high"))


def fit_limits(measured: DataFrame, by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The range of each feature for every group of texts that pass the fixed rules."""
    passing = measured.where(~_base_failed()).select(*by, *(F.expr(how).alias(name) for name, (how, _, _) in FEATURES.items()))
    sketches = passing.groupBy(*by).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in FEATURES))
    limits = [_limits(name, least, low_too).alias(name) for name, (_, least, low_too) in FEATURES.items()]
    found = sketches.select(*by, "n", F.struct(*limits).alias("limits"))
    for depth in range(len(by) - 1, -1, -1):
        wider = by[:depth]
        sketches = sketches.groupBy(*wider).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in FEATURES)).where("n > 0")
        above = sketches.select(*wider, F.col("n").alias("__n"), F.struct(*limits).alias("__limits"))
        if not wider:
            # One row for the whole corpus: its few numbers join every group as constants.
            row = above.selectExpr("to_json(__limits) limits").first()
            above = found.withColumns({"__n": F.lit(LEAST), "__limits": F.from_json(F.lit(row and row.limits), found.schema["limits"].dataType)})
        else:
            above = found.join(above, list(wider), "left")
        small = F.col("n") < LEAST
        found = above.select(*by, F.when(small, F.col("__n")).otherwise(F.col("n")).alias("n"), F.when(small, F.col("__limits")).otherwise(F.col("limits")).alias("limits"))
    return found.drop("n")


def apply_rules(df: DataFrame, folder: str, text_col: str = "text", by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Every row without its text but with its counts, base_failed (the fixed rules) and kept (the verdict).

    The counts are written to ``folder``, a new one, so that texts are read once.
    """
    named = df.withColumns({f"__by_{c}": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in by})
    measure(named, text_col).write.parquet(folder)
    measured = df.sparkSession.read.parquet(folder)
    groups = [f"__by_{c}" for c in by]
    judged = measured.join(fit_limits(measured, groups), groups, "left").withColumn("base_failed", _base_failed())
    within = F.lit(True)
    for name, (how, _, _) in FEATURES.items():
        limit = F.col("limits")[name]
        within &= F.expr(how).between(limit["low"], limit["high"])
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(within)).drop("limits", *groups)
