"""Exact deduplication by progressive refinement.

Texts are equal when they match after lower-casing A to Z. Rows are grouped by
length and by a hash of the first characters; only groups of two or more go on to
a hash of the full text. Of equal texts the row with the largest id stays.

Null counts as the empty text, and all empty texts are equal. Rows that repeat an
id are rows of their own. Group sizes and survivors are counts and maxima, so a
group of any size costs no task more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsense.llm.text import ascii_lower, whole_text

PREFIX = 128


def normalised(text: Column) -> Column:
    """The text as it is compared: null as empty, A to Z in lower case."""
    return ascii_lower(whole_text(text))


def mark_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without its text but with keep_id, group_size and kept, which replace columns of these names."""
    text, carried = F.col(text_col), [c for c in df.columns if c not in (text_col, "keep_id", "group_size", "kept")]
    size = F.octet_length(whole_text(text))
    start = F.xxhash64(normalised(F.substring(text, 1, PREFIX)))
    rows = df.withColumns({"__size": size, "__start": start})
    crowded = rows.groupBy("__size", "__start").agg(F.count("*").alias("__rows")).where("__rows > 1")
    # Rows alone in their group have a null here, so their text isn't hashed.
    full = F.when(F.col("__rows").isNotNull(), F.sha2(normalised(text), 256))
    rows = rows.join(crowded, ["__size", "__start"], "left").withColumn("__full", full).drop(text_col, "__rows")
    same = ["__size", "__start", "__full"]
    groups = rows.where("__full is not null").groupBy(*same).agg(F.max(id_col).alias("__keep"), F.count("*").alias("__copies")).where("__copies > 1")
    return rows.join(groups, same, "left").select(
        *carried,
        F.coalesce("__keep", id_col).alias("keep_id"),
        F.coalesce("__copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col(id_col) == F.col("__keep"), F.lit(True)).alias("kept"),
    )
