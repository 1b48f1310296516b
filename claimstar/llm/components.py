"""Connected components of links between ids, as repeated joins.

Each step links ids to the smallest id near them (the alternating large-star and
small-star steps), until nothing changes. No task holds a component and the
driver sees only one number a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.session import discard_tables, store_table


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each id to the smallest of them. A small star
    takes only smaller neighbours and the id itself, a large star only larger ones."""
    # Links run from the larger to the smaller id.
    down = links.select(F.col("a").alias("id"), F.col("b").alias("near"))
    if small:
        least = down.groupBy("id").agg(F.min("near").alias("least"))
        out = down.join(least, "id").select(F.col("near").alias("a"), F.col("least").alias("b"))
        return out.union(least.select("id", "least")).filter("a > b").distinct()
    up = links.select(F.col("b").alias("id"), F.col("a").alias("near"))
    least = (down.union(up).groupBy("id").agg(F.min("near").alias("near"))
             .select("id", F.least("id", "near").alias("least")))
    return up.join(least, "id").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    links: columns a and b, in any order and with repeats. Returns id and
    component for the ids that some link joins to another, except those that are
    their component's smallest.
    """
    links = store_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct(), "links")
    state = None
    while True:
        # Both stars keep a component connected; a fixed point is one star per component.
        before, links = links, store_table(_star(_star(links, small=False), small=True), "links")
        discard_tables(before)
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
