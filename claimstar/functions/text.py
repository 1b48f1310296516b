"""Text helpers for case-insensitive grouping.

Names, cities and codes arrive with mixed letter case and stray spaces. Jobs
compare such text through `fold` (lower case) and display a group by its
largest spelling, `F.max`, which orders UTF-8 strings by code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and other blanks stay)."""
    return F.trim(col(c))


def fold(c: Column | str) -> Column:
    """Case-folded comparison key; NULL stays NULL."""
    return F.lower(col(c))
