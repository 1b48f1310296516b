"""Top-n with ties.

Ranks are computed with `rank()`, so ties share a rank and leave gaps, and a
filter `rank <= n` keeps every tied row. Spark plans this filter as a partial
`WindowGroupLimit` before the shuffle, so each task forwards at most its own
top rows (with ties) per group, and a hot group never ships all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(
    df: DataFrame,
    order: list[Column],
    n: int,
    rank_col: str = "rank",
    partition_by: list[Column] | None = None,
) -> DataFrame:
    """Rows whose rank under `order` (within `partition_by`, if given) is <= n."""
    spec = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(spec)).where(F.col(rank_col) <= n)
