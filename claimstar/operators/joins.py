"""Dimension lookups that swap natural keys for surrogate keys.

A lookup is broadcast only after its row count is checked against a limit;
beyond the limit it is joined by a shuffle, and lines whose key is hot (one key
may carry a large share of all lines, such as a national laboratory) are split
off and joined against a broadcast of just the hot keys, whose number is
bounded by construction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default row limit for broadcasting a lookup of (key, surrogate id) pairs:
# about 40 bytes a row, so tens of megabytes at the limit.
MAX_BROADCAST_ROWS = 1_000_000


def unique_lookup(dim: DataFrame, key: Column, id_col: str, what: str) -> DataFrame:
    """(key, id) pairs of `dim`, one per non-NULL key.

    A key held by two dimension rows would make a line match both and
    multiply the fact, so evaluating such a key fails the job.
    """
    keyed = dim.select(key.alias("_lookup_key"), F.col(id_col)).where(F.col("_lookup_key").isNotNull())
    grouped = keyed.groupBy("_lookup_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(id_col).alias(id_col)
    )
    message = F.concat(F.lit(f"{what}: key matches two dimension rows: "), F.col("_lookup_key").cast("string"))
    # The check sits on the join key, so every join through the lookup runs
    # it, whichever columns the caller goes on to use.
    return grouped.select(
        F.when(F.col("_rows") > 1, F.raise_error(message)).otherwise(F.col("_lookup_key")).alias("_lookup_key"),
        F.col(id_col),
    )


def join_lookup(
    lines: DataFrame,
    line_key: str,
    lookup: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_keys: DataFrame | Callable[[], DataFrame] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join `lines` to a (`_lookup_key`, ...) lookup with unique keys on `line_key`.

    how: "inner", or "left" to keep lines without a match. The lookup is
    broadcast when its checked row count is within `max_broadcast_rows`.
    Otherwise it is shuffle-joined, and when `hot_keys` (a bounded one-column
    DataFrame of `_lookup_key` values, or a function computing it only when
    needed) is given, lines with those keys take a broadcast join against just
    the hot part of the lookup so that no single task receives a hot key's
    lines. Lines without a key take that way too.
    """
    renamed = lookup.withColumnRenamed("_lookup_key", line_key)
    if lookup.count() <= max_broadcast_rows:
        return lines.join(F.broadcast(renamed), line_key, how)
    if hot_keys is None:
        return lines.join(renamed, line_key, how)
    hot_frame = hot_keys() if callable(hot_keys) else hot_keys
    hot = F.broadcast(hot_frame.select(F.col("_lookup_key").alias(line_key)))
    hot_lookup = renamed.join(hot, line_key, "left_semi")
    keyed = lines.where(F.col(line_key).isNotNull())
    cold = keyed.join(hot, line_key, "left_anti").join(renamed, line_key, how)
    out = cold.unionByName(keyed.join(hot, line_key, "left_semi").join(F.broadcast(hot_lookup), line_key, how))
    if how == "left":
        out = out.unionByName(lines.where(F.col(line_key).isNull()), allowMissingColumns=True)
    return out


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only when its counted rows are within `max_rows`."""
    return F.broadcast(df) if df.count() <= max_rows else df
