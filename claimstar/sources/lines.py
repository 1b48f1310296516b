"""Delivered CSV lines that are not split into fields yet.

Files sometimes arrive as a table of whole lines (source, raw_line). Lines cut off,
run together or exported with another separator show by their number of fields.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions.csv import count_fields, split_fields
from claimstar.schemas import ENFORCEMENT_COLUMNS, SERVICE_LINE_COLUMNS

#: Fields of a sound line, per source.
FIELDS = {"medicare": len(SERVICE_LINE_COLUMNS), "hospitals": len(ENFORCEMENT_COLUMNS)}


def with_field_count(lines: DataFrame) -> DataFrame:
    """Lines of the known sources with `fields`, their number of fields, and
    `expected`, the number their source needs. NULL lines are left out."""
    expected = F.create_map(*[F.lit(x) for pair in FIELDS.items() for x in pair])
    known = lines.where(F.col("source").isin(list(FIELDS)) & F.col("raw_line").isNotNull())
    return known.withColumn("fields", count_fields("raw_line")).withColumn("expected", expected[F.col("source")])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines with too few or too many fields: source, fields, raw_line."""
    return with_field_count(lines).where("fields != expected").select("source", "fields", "raw_line")


def _row_hashes(source: str, values: list[Column]) -> list[Column]:
    """Two 64-bit hashes of a source's row, from its values in order and in reverse.

    Together they tell rows apart: among a billion rows, the odds that any two different
    ones agree in both are below one in 10^20. The hash passes over NULL, so the places
    of the NULLs are hashed too.
    """
    nulls = F.concat(F.lit(source), *[F.when(v.isNull(), F.lit("-")).otherwise(F.lit("+")) for v in values])
    return [F.xxhash64(nulls, *values).alias("_hash"), F.xxhash64(*reversed(values), nulls).alias("_other_hash")]


@dataclass
class Merged:
    """A re-delivery laid over staging: how often each distinct re-delivered row was
    delivered, staged and added; the lines set apart; and staging with the added rows."""

    rows: DataFrame
    malformed: DataFrame
    staging: dict[str, DataFrame]


def merge_redelivered(lines: DataFrame, staging: dict[str, DataFrame],
                      store: Callable[..., DataFrame] = lambda df, name: df) -> Merged:
    """Add to staging what a re-delivery of its files holds beyond it.

    staging: each source's all-text table, its columns in the order of the files.
    Rows are equal if all values agree exactly, NULL with NULL. A row delivered n
    times and staged m times gains n - m copies, so a second run adds nothing.
    Staging may be far larger than the re-delivery: only hashes of its rows are moved.
    """
    counted = with_field_count(lines)
    delivered = counted.where("fields = expected").select("source", split_fields("raw_line").alias("fields")).groupBy(
        "source", "fields").agg(F.count(F.lit(1)).alias("delivered"))
    hashed = reduce(DataFrame.unionAll, [delivered.where(F.col("source") == source).select(
        "*", *_row_hashes(source, [F.col("fields")[i] for i in range(n)])) for source, n in FIELDS.items()])
    keys = ["_hash", "_other_hash"]
    held = [df.select(*_row_hashes(source, [F.col(c) for c in df.columns])) for source, df in staging.items()]
    staged = reduce(DataFrame.unionAll, held).groupBy(*keys).agg(F.count(F.lit(1)).alias("staged"))
    # Rows of two numbers look small to the planner, but there is one for every row of staging: no broadcast.
    both = hashed.join(staged.hint("merge"), keys, "left").select(
        "source", "fields", "delivered", F.coalesce("staged", F.lit(0).cast("long")).alias("staged"))
    rows = store(both.withColumn("added", F.greatest(F.col("delivered") - F.col("staged"), F.lit(0).cast("long"))), "redelivered")

    def enlarged(source: str, df: DataFrame) -> DataFrame:
        copies = rows.where((F.col("source") == source) & (F.col("added") > 0)).select(
            "fields", F.explode(F.sequence(F.lit(1), F.col("added"))))
        return df.unionAll(copies.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(df.columns)]))

    return Merged(rows, counted.where("fields != expected").select("source", "fields", "raw_line"),
                  {source: enlarged(source, df) for source, df in staging.items()})
