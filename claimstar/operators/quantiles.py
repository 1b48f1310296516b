"""Exact interpolated quantiles without gathering a column in one task.

Quantile q of n sorted values is interpolated at position q*(n-1), between
the values of rank floor and ceil of it. The values are found by a
distributed selection:

1. count each distinct value per column (map-side partial counts) and store the
   counts, so that the table itself is read once;
2. cut each column's value range into `ranges` pieces at approximate
   quantiles (a bounded list of cut points per column);
3. total the counts per piece and accumulate them in value order, which
   locates the pieces holding the needed ranks;
4. sort only those pieces and read the values at the needed ranks. The number of
   pieces grows with the distinct values, so a piece stays small.

Only per-piece totals and the few needed pieces are ever ordered, so no task
holds a whole column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    return df.select(F.inline(rows)).where(F.col("v").isNotNull())


def _count_below(cuts: Column, value: Column, most: int) -> Column:
    """How many of the sorted `cuts`, `most` of them at most, lie below `value`: a
    binary search, as it runs for every distinct value."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, most.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(cuts, found + step - 1) < value, found + step).otherwise(found))


#: Fewest ranges of a column's values, and distinct values that one range holds at most, roughly.
RANGES, RANGE_VALUES = 256, 500_000


def exact_quantiles(df: DataFrame, columns: list[str], quantiles: list[float], ranges: int | None = None,
                    store: Callable[..., DataFrame] = lambda df, name: df) -> DataFrame:
    """One row per column with a non-NULL value: column_name, n and one
    double column q0, q1, ... per entry of `quantiles` (interpolated).

    ranges: pieces of each column's values (default: as many as its distinct values
    need). store writes the counts of values; without it they are computed for each use.
    """
    counts = store(_long_values(df, columns).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c")), "value_counts")
    if ranges is None:
        most = counts.groupBy("column_name").count().agg(F.max("count")).first()[0] or 0
        ranges = max(RANGES, most // RANGE_VALUES)
    # Cut points: approximate quantiles of the distinct values, a bounded list per column.
    probs = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy("column_name").agg(F.percentile_approx("v", probs, 10 * ranges).alias("cuts"))
    # The piece of a value: how many cut points lie below it.
    pieced = counts.join(F.broadcast(cuts), "column_name").select(
        "column_name", "v", "c", _count_below(F.col("cuts"), F.col("v"), ranges - 1).alias("piece"))
    per_piece = pieced.groupBy("column_name", "piece").agg(F.sum("c").alias("piece_n"))
    in_order = Window.partitionBy("column_name").orderBy("piece")
    pieces = per_piece.select(
        "column_name", "piece", "piece_n",
        (F.sum("piece_n").over(in_order) - F.col("piece_n")).alias("before"),
        F.sum("piece_n").over(Window.partitionBy("column_name")).alias("n"),
    )
    # Ranks needed per column (0-based): floor and ceil of q*(n-1).
    positions = F.array(*[F.lit(q) * (F.col("n") - 1) for q in quantiles])
    wanted_ranks = F.array_distinct(F.flatten(F.transform(positions, lambda p: F.array(F.floor(p), F.ceil(p)))))
    needed = pieces.select("column_name", "piece", "before", "n", F.explode(wanted_ranks).alias("rank")).where(
        (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("piece_n")))
    # At most two pieces per quantile and column, so broadcasting them is bounded.
    chosen = F.broadcast(needed.select("column_name", "piece", "before").distinct())
    # Sort just the chosen pieces and read each value's rank range.
    in_piece = Window.partitionBy("column_name", "piece").orderBy("v")
    ranked = pieced.join(chosen, ["column_name", "piece"]).select(
        "column_name", "piece", "v",
        (F.col("before") + F.sum("c").over(in_piece) - F.col("c")).alias("first_rank"),
        (F.col("before") + F.sum("c").over(in_piece)).alias("end_rank"),
    )
    at_rank = needed.join(ranked, ["column_name", "piece"]).where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    ).select("column_name", "n", "rank", "v")
    values = at_rank.groupBy("column_name", "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))
    out = []
    for i, q in enumerate(quantiles):
        pos = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.col("at")[F.floor(pos)], F.col("at")[F.ceil(pos)]
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(f"q{i}"))
    return values.select("column_name", F.col("n").cast("long").alias("n"), *out)


#: Width of the value ranges of group_middles. In cents, a range holds at most a million distinct amounts.
RANGE_WIDTH = 10_000


def group_middles(rows: DataFrame, keys: list[str], value: str, times: Column | None = None,
                  store: Callable[..., DataFrame] = lambda df, name: df) -> DataFrame:
    """The two middle values of a money column in every group: the keys, n, lower and upper.

    Each row counts once, or `times` times (a positive whole number). Of an odd n,
    both middle values are the same; the median is their mean. NULL keys form groups;
    NULL values are left out.

    Rows collapse to distinct amounts first. Their ranges are counted, and only the
    ranges holding a middle are sorted, so a group with most of the rows costs no task
    more than one range.
    """
    counted = store(
        rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value"))
        .agg(F.sum(F.lit(1) if times is None else times).alias("_n"))
        .withColumn("_range", F.floor(F.col("_value") / RANGE_WIDTH)), "distinct_amounts")
    group = Window.partitionBy(*keys)
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range")).select(
        *keys, "_range", F.sum("_in_range").over(group).alias("n"),
        F.sum("_in_range").over(group.orderBy("_range")).alias("_end"), "_in_range",
    ).where((F.col("_end") >= lower) & (F.col("_end") - F.col("_in_range") < upper))
    wanted = ranges.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_wanted"), "n",
                           (F.col("_end") - F.col("_in_range")).alias("_before"))
    same = F.col("_range") == F.col("_wanted")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    in_order = Window.partitionBy(*keys, "_range").orderBy("_value")
    last = counted.join(wanted, same).select(
        *keys, "n", "_value", "_n", (F.col("_before") + F.sum("_n").over(in_order)).alias("_last"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank), F.col("_value")))

    return last.groupBy(*keys, "n").agg(at(lower).alias("lower"), at(upper).alias("upper"))
