"""Column expressions that read numbers out of device texts.

All matching is done by the JVM regex engine, whose ``\\d`` accepts ASCII digits only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pound figure of a weight text: digits, an optional point, more digits, optional
# white space, then "lbs". The first match wins.
WEIGHT_PATTERN = r"([0-9]+\.?[0-9]*)[ \t\n\x0B\f\r]*lbs"

# Counter of a clean-cycle text: the digits that end the text, or end it just
# before one final newline.
COUNTER_PATTERN = r"([0-9]+)\n?\z"


def _number(action: Column, pattern: str) -> Column:
    found = F.regexp_extract(action, pattern, 1)
    return F.when(found != "", found.try_cast("double"))


def weight_value(action: Column) -> Column:
    """Weight in pounds written in a weight text, NULL when it has no pound figure."""
    return _number(action, WEIGHT_PATTERN)


def counter_value(action: Column) -> Column:
    """Running clean-cycle count written at the end of a counter text, or NULL."""
    return _number(action, COUNTER_PATTERN)
