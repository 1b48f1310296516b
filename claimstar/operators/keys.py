"""Surrogate keys.

`assign_surrogate_keys` numbers any DataFrame 1..n without moving it to one
partition: rows are spread over buckets by a hash of their content, numbered
within each bucket by a window, and shifted by the sizes of the buckets before
them. Buckets come from the data, not from the physical partitioning, so the
keys stay dense and unique however the input is partitioned and if a stage is
recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET, _POS, _OFFSET, _SIZE = "_sk_bucket", "_sk_pos", "_sk_offset", "_sk_size"


def _bucket_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _offsets(sizes: DataFrame, key: str) -> DataFrame:
    """Cumulative sizes of the groups before each group.

    `sizes` has one row per bucket, so this window over all of them
    handles a bounded number of rows, never the data itself.
    """
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(key, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: list[str | Column] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Append `key_col` holding the values 1..n, each once.

    order_by: columns ordering rows inside a bucket (default: all columns),
    which makes the numbering repeatable for distinct rows.
    buckets: number of hash buckets (default: spark.sql.shuffle.partitions).
    The offsets table has one row per bucket, so broadcasting it is bounded.
    """
    cols = list(df.columns)
    order = [F.col(c) if isinstance(c, str) else c for c in (order_by or cols)]
    n_buckets = buckets or _bucket_count(df)
    tagged = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n_buckets)))
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*[o.asc_nulls_first() for o in order])
    numbered = tagged.withColumn(_POS, F.row_number().over(in_bucket))
    # Bucket sizes come from the numbered rows themselves (the largest
    # position), so both uses share one shuffle of the input.
    sizes = numbered.groupBy(_BUCKET).agg(F.max(_POS).alias(_SIZE))
    offsets = _offsets(sizes, _BUCKET)
    return numbered.join(F.broadcast(offsets), _BUCKET).select(
        *[F.col(c) for c in cols],
        (F.col(_OFFSET) + F.col(_POS)).cast("long").alias(key_col),
    )
