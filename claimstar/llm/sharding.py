"""Byte-balanced shards of documents whose groups must stay together.

Karmarkar-Karp differencing balances indivisible items: it repeatedly combines
the two partial partitions with the largest spread, joining the fullest parts
of one with the emptiest parts of the other. Small groups are first packed into
a fixed number of bundles, so the solver sees a bounded list however many
documents there are. A group above the bundle size stays an item of its own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.llm.text import read_documents, text_or_empty
from claimstar.session import store_table

SHARDS = 40
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16
BUNDLES_PER_SHARD = 64
#: Rows that one task numbers within a shard.
ROWS_PER_RUN = 100_000


def karmarkar_karp(sizes: list[int], parts: int) -> list[int]:
    """The part (0 to parts-1) of each item, with nearly equal part totals."""
    if not sizes:
        return []
    heap = []
    for i, size in enumerate(sizes):
        totals = [(0, ())] * (parts - 1) + [(size, (i, None))]
        heap.append((-size, i, totals))
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # Members are kept as a tree, so joining two parts copies nothing.
        joined = [(x + y, (p, q) if p and q else p or q) for (x, p), (y, q) in zip(a, reversed(b))]
        joined.sort(key=lambda part: part[0])
        low = joined[0][0]
        joined = [(x - low, p) for x, p in joined]
        heapq.heappush(heap, (-joined[-1][0], serial, joined))
        serial += 1
    out = [0] * len(sizes)
    for part, (_, members) in enumerate(heap[0][2]):
        stack = [members]
        while stack:
            node = stack.pop()
            if not node:
                continue
            if node[1] is None:
                out[node[0]] = part
            else:
                stack.extend(node)
    return out


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every document to a shard so that shard sizes are near equal and
    equal texts share a shard.

    Returns doc_id, size (UTF-8 bytes plus 16), text_crc32, shard and slot, the
    row's place in its shard, gapless from 0. A NULL text counts as an empty
    one. Repeated rows each get a slot of their own. An empty table gives an
    empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = store_table(docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ), "shard_rows")
    bundles = shards * BUNDLES_PER_SHARD
    groups = store_table(rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "shard_groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # At most `bundles` groups can exceed this size, so the list is bounded.
    large = groups.filter(F.col("bytes") > total / bundles).select("text_key", "bytes", "n")
    small = (groups.filter(F.col("bytes") <= total / bundles)
             .groupBy(F.pmod("text_key", F.lit(bundles)).alias("bundle"))
             .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")))
    items = [("group", *r) for r in large.collect()] + [("bundle", *r) for r in small.collect()]
    items.sort(key=lambda x: (-x[2], x[0], x[1]))
    placed = karmarkar_karp([x[2] for x in items], shards)

    runs = [(kind, key, shard, -(-n // ROWS_PER_RUN)) for (kind, key, _, n), shard in zip(items, placed)]
    plan = spark.createDataFrame(runs, "kind string, key long, shard int, pieces long")
    alone = F.broadcast(plan.filter("kind = 'group'").select(F.col("key").alias("text_key"), F.lit(True).alias("is_large")))
    placed_rows = (
        rows.join(alone, "text_key", "left")
        .withColumn("kind", F.when(F.col("is_large"), "group").otherwise("bundle"))
        .withColumn("key", F.when(F.col("is_large"), F.col("text_key")).otherwise(F.pmod("text_key", F.lit(bundles))))
        .join(F.broadcast(plan), ["kind", "key"])
        .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    )
    run_key = ["shard", "kind", "key", "piece"]
    offsets = (placed_rows.groupBy(*run_key).count()
               .withColumn("before", F.sum("count").over(
                   Window.partitionBy("shard").orderBy("kind", "key", "piece").rowsBetween(Window.unboundedPreceding, -1)))
               .select(*run_key, F.coalesce("before", F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy(*run_key).orderBy("doc_id", "text_key"))
    return (placed_rows.withColumn("place", place).join(offsets, run_key)
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the documents table under the `bytes` law: shard sizes near equal."""
    out = balanced_shards(read_documents(spark, folder))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
