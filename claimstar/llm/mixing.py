"""Mix overlapping sources to target weights.

Documents are aggregated by membership pattern (the set of sources that hold
them). A min-cost flow then routes each pattern's words to the sources' quotas:
a first copy is free and every further copy costs more, so nothing is repeated
while unused text is left. Within a pattern, documents are picked in a seeded
order until its share is filled.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.text import WORD_PATTERN, read_documents, text_or_empty
from claimstar.session import store_table

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2


def capped_shares(sizes: list[int], weights: list[float], total: float, copies: int = MAX_COPIES) -> list[float]:
    """Split `total` by weight; no share exceeds `copies` times its size, and
    the excess goes to the other shares by weight."""
    shares = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    left = float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= copies * sizes[i]}
        if not full:
            for i in free:
                shares[i] = left * weights[i] / weight
            break
        for i in full:
            shares[i] = float(copies * sizes[i])
            left -= shares[i]
        free -= full
    return shares


def route_words(patterns: list[tuple[int, list[int]]], quotas: list[int], copies: int = MAX_COPIES) -> list[list[int]]:
    """Min-cost flow from patterns to source quotas.

    patterns: words and member sources of each pattern. The k-th copy of a
    pattern's words costs k. Returns the words that each pattern gives to each
    of its members, in the members' order. Paths are found shortest first, so
    the repetition cost is minimal for the words routed.
    """
    first_source, sink = 1 + len(patterns), 1 + len(patterns) + len(quotas)
    arcs: list[list] = []
    out: list[list[int]] = [[] for _ in range(sink + 1)]

    def arc(a: int, b: int, room: int, cost: int) -> int:
        out[a].append(len(arcs))
        arcs.append([b, room, cost])
        out[b].append(len(arcs))
        arcs.append([a, 0, -cost])
        return len(arcs) - 2

    given = []
    for p, (words, members) in enumerate(patterns):
        for copy in range(copies):
            arc(0, 1 + p, words, copy)
        given.append([arc(1 + p, first_source + s, copies * words, 0) for s in members])
    for s, quota in enumerate(quotas):
        arc(first_source + s, sink, quota, 0)

    while True:
        cost, via, queue = {0: 0}, {}, deque([0])
        queued = {0}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for k in out[a]:
                b, room, price = arcs[k]
                if room > 0 and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], via[b] = cost[a] + price, k
                    if b not in queued:
                        queued.add(b)
                        queue.append(b)
        if sink not in via:
            break
        path, at = [], sink
        while at:
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        step = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= step
            arcs[k ^ 1][1] += step
    return [[arcs[k ^ 1][1] for k in ks] for ks in given]


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Pick rows in their seeded order while they fit into what is left."""
    rows = rows.sort_values(["pick", "doc_id", "size"], kind="stable")
    left, fits = int(rows["left"].iloc[0]) if len(rows) else 0, []
    for size in rows["size"]:
        fits.append(size <= left)
        left -= size if fits[-1] else 0
    return rows.loc[fits, ["row", "pattern", "size"]]


def pick_rows(ranged: DataFrame, rests: dict[int, int]) -> DataFrame:
    """Pick each pattern's rows in order of range and seed while they fit into
    its rest, until no unused row does. One more row may exceed the rest where
    that ends nearer to it.

    ranged: row, pattern, range, pick, doc_id and size. Returns the picked rows'
    `row`. A turn takes the ranges that fit whole and fills up from the next
    one; rows that no longer fit are left out of the later turns.
    """
    spark = ranged.sparkSession
    left, begin = {p: rest for p, rest in rests.items() if rest > 0}, dict.fromkeys(rests, 0)
    whole, parts, active = [], [], set(left)
    while active:
        turn = spark.createDataFrame([(p, begin[p], left[p]) for p in sorted(active)], "pattern int, begin long, most long")
        fitting = ranged.join(F.broadcast(turn), "pattern").filter("range >= begin AND size > 0 AND size <= most")
        sums = fitting.groupBy("pattern", "range").agg(F.sum("size").alias("words")).orderBy("pattern", "range").collect()
        most, split = dict(left), {}
        for p, k, words in sums:
            if p not in split and words <= left[p]:
                left[p] -= words
            else:
                split.setdefault(p, k)
        whole += [(p, begin[p], split.get(p, 1 << 62), most[p]) for p in active]
        active = set(split)
        if split:
            ends = spark.createDataFrame([(p, k, left[p]) for p, k in split.items()], "pattern int, range long, left long")
            parts.append(store_table(fitting.join(F.broadcast(ends), ["pattern", "range"])
                                     .select("row", "pattern", "doc_id", "size", "pick", "left")
                                     .groupBy("pattern").applyInPandas(_fill, "row long, pattern int, size long"), "mix_fill"))
            for p, words in parts[-1].groupBy("pattern").agg(F.sum("size")).collect():
                left[p] -= words
            begin |= {p: k + 1 for p, k in split.items()}
            active = {p for p in split if left[p] > 0}

    taken = spark.createDataFrame(whole, "pattern int, begin long, end long, most long")
    picked = ranged.join(F.broadcast(taken), "pattern").filter(
        "range >= begin AND range < end AND size > 0 AND size <= most").select("row")
    for part in parts:
        picked = picked.union(part.select("row"))
    picked = store_table(picked, "mix_picked")
    # Every unused row is longer than what is left.
    over = spark.createDataFrame([(p, n) for p, n in left.items() if n > 0], "pattern int, left long")
    nearest = (ranged.join(F.broadcast(over), "pattern").filter("size > left AND size < 2 * left")
               .join(picked, "row", "left_anti").groupBy("pattern").agg(F.min(F.struct("size", "pick", "row")).alias("least")))
    return picked.union(nearest.select("least.row"))


def mix_sources(docs: DataFrame, members: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
                share: float = MIX_SHARE, seed: int = 7) -> DataFrame:
    """How often a mix with the given source weights takes each document.

    members: array of the sources that hold a document (default: its `source`).
    Sources rank by code point, NULL last, and take the weights in turn. The
    mix holds `share` times all words; a source's target never exceeds twice
    its own words.

    Returns one row per document: doc_id, members, size (words), taken (words
    with repeats) and copies (0 to 2), with the source totals `source_size` and
    `target` of its first member. A NULL text has no words. Repeated rows are
    separate documents. The patterns' and sources' totals go through the
    driver, so their number must fit there; documents do not.
    """
    spark = docs.sparkSession
    members = F.array("source") if members is None else members
    rows = store_table(docs.select(
        "doc_id", F.array_sort(F.array_distinct(members)).alias("members"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    ).withColumns({
        "pick": F.xxhash64("doc_id", F.lit(seed)),
        "row": F.monotonically_increasing_id(),
    }), "mix_rows")
    found = sorted(((list(m), size or 0, n) for m, size, n in
                    rows.groupBy("members").agg(F.sum("size"), F.count("*")).collect()), key=repr)
    sources = sorted({s for m, _, _ in found for s in m}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(sources)}
    sizes = [0] * len(sources)
    for m, size, _ in found:
        for s in m:
            sizes[place[s]] += size
    total = sum(size for _, size, _ in found)
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * total)
    routed = route_words([(size, [place[s] for s in m]) for m, size, _ in found], [round(t) for t in targets])

    plan = []
    for pattern, ((m, size, n), given) in enumerate(zip(found, routed)):
        whole, rest = divmod(sum(given), size) if size else (0, 0)
        # About sqrt(n) ranges of sqrt(n) documents: neither list outgrows a task.
        plan.append((pattern, m, whole, rest, max(1, int(n**0.5) // 8), sizes[place[m[0]]] if m else 0,
                     targets[place[m[0]]] if m else 0.0))
    planned = F.broadcast(spark.createDataFrame(
        plan, "pattern int, members array<string>, whole long, rest long, ranges long, source_size long, target double"))
    same = rows["members"].eqNullSafe(planned["members"])
    ranged = rows.join(planned, same).drop(planned["members"]).withColumn(
        "range", F.pmod(F.shiftright("pick", 8), F.col("ranges")))

    picked = pick_rows(ranged, {p[0]: p[3] for p in plan}).withColumn("extra", F.lit(1))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return (ranged.join(picked, "row", "left").withColumn("copies", copies)
            .select("doc_id", "members", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), F.col("copies").cast("int").alias("copies")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all documents takes from each one."""
    return mix_sources(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "copies")
