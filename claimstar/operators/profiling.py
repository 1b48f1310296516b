"""Column profiles of a table: non-NULL counts, NULL counts, duplicates and
numeric summaries. Each profile is one aggregation pass over the table whose
single result row is unpivoted into one row per column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _per_column(df: DataFrame, names: list[str], fields: dict[str, list]) -> DataFrame:
    """Unpivot per-column aggregates held in one wide row.

    fields maps an output column to a list of per-input-column expressions, in
    the order of `names`. Returns one row per input column.
    """
    aggs = []
    for out, exprs in fields.items():
        for i, e in enumerate(exprs):
            aggs.append(e.alias(f"{out}__{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            *[F.col(f"{out}__{i}").alias(out) for out in fields],
        )
        for i, name in enumerate(names)
    ])
    return wide.select(F.inline(rows))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, position, Spark type, non-NULL count, and the
    table's row and column counts."""
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    prof = _per_column(df, names, {
        "non_null": [F.count(F.col(c)) for c in names],
        "total_rows": [F.count(F.lit(1)) for _ in names],
    })
    type_map = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(types[c]))])
    return prof.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        type_map[F.col("column_name")].alias("data_type"),
        F.col("non_null").cast("long").alias("non_null"),
        F.col("total_rows").cast("long").alias("total_rows"),
        F.lit(len(names)).cast("int").alias("total_columns"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name and nulls, its NULL count."""
    names = df.columns
    prof = _per_column(df, names, {"nulls": [F.count_if(F.col(c).isNull()) for c in names]})
    return prof.select("column_name", F.col("nulls").cast("long").alias("nulls"))


def duplicate_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One row: duplicates = rows minus distinct rows over `subset` (default:
    every column but claim_id; NULL equals NULL). Map-side partial counts collapse repeated rows before the
    shuffle, so a row repeated a billion times moves as one count."""
    cols = subset or [c for c in df.columns if c != "claim_id"]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def describe_numeric(df: DataFrame, columns: list[str],
                     store: Callable[..., DataFrame] = lambda df, name: df) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and
    max of each column, as doubles. Quartile q is interpolated at position
    q*(count-1) of the sorted values; NULLs are ignored.

    The quartiles are exact and found by distributed selection (see
    operators.quantiles), so no task holds a whole column. With a `store`, the
    table is read twice: for the moments and for the counts of values.
    """
    d = {c: F.col(c).cast("double") for c in columns}
    prof = _per_column(df, columns, {
        "count": [F.count(d[c]) for c in columns],
        "mean": [F.avg(d[c]) for c in columns],
        "std": [F.stddev_samp(d[c]) for c in columns],
        "min": [F.min(d[c]) for c in columns],
        "max": [F.max(d[c]) for c in columns],
    })
    quartiles = exact_quantiles(df, columns, QUARTILES, store=store).drop("n")
    return prof.join(quartiles, "column_name", "left").select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
        "max",
    )


def approx_describe_numeric(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles.

    The quartiles come from mergeable sketches (`percentile_approx`) whose
    memory is fixed by `accuracy`; each is a value of the column whose rank is
    within count/accuracy of the exact rank.
    """
    d = {c: F.col(c).cast("double") for c in columns}
    prof = _per_column(df, columns, {
        "n": [F.count(d[c]) for c in columns],
        "mean": [F.avg(d[c]) for c in columns],
        "min": [F.min(d[c]) for c in columns],
        "max": [F.max(d[c]) for c in columns],
        "q": [F.percentile_approx(d[c], QUARTILES, accuracy) for c in columns],
    })
    return prof.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean", "min", "max",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns holding only NULL (one aggregation, one row back)."""
    if not df.columns:
        return []
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if row[c] == 0]
