"""Near-duplicate documents by MinHash, with exact verification.

1. Every text becomes the set of its five-word shingles and a MinHash signature.
   Texts with equal sets are one node from then on.
2. Nodes that agree in a band of their signatures are candidates. A band's
   bucket first compares its members with its smallest and largest id, then with
   a few others. By then a large group of near copies mostly is one component.
   Last, the members outside a bucket's largest component are compared with the
   whole bucket, as any link still missing has one of them at an end.
3. Signatures are compared batch by batch. A pair is given up once the posterior
   probability of reaching the threshold is below the chosen miss probability.
4. The survivors' whole shingle sets decide. Large buckets are compared in blocks,
   each of which gives only links that join components, never all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.components import components
from claimstar.llm.text import column_values, read_documents, shingle_hashes, text_or_empty, word_hashes
from claimstar.session import discard_tables, store_table

#: A pair at the threshold shares no band with a probability of 5 in a million.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Documents are linked from 75 shared shingles in 100.
SHARED, OF = 75, 100
MISS = 1e-6
BATCH = 16
#: A task compares up to about so many members of a bucket with as many others.
BLOCK = 500
#: Members that a bucket's others are compared with first.
PIVOTS = 8
#: Shingles counted at once when blocks are compared.
COLUMNS = 4096

_RANDOM = np.random.default_rng(8)
_FACTORS = _RANDOM.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(word_hashes(text)))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a shingle set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 2**32 - 1, np.uint32)
    for k in range(0, len(values), 512):
        np.minimum(out, (values[k : k + 512, None] * _FACTORS + _TERMS).min(0), out=out)
    return out


def fewest_matches(n: int, threshold: float = SHARED / OF, miss: float = MISS) -> int:
    """Matches among n hashes below which a pair reaches the threshold with a
    probability under `miss`, all similarities being equally likely before."""
    x = (np.arange(20_000) + 0.5) / 20_000
    for m in range(n + 1):
        density = m * np.log(x) + (n - m) * np.log1p(-x)
        density = np.exp(density - density.max())
        if density[x >= threshold].sum() / density.sum() >= miss:
            return m
    return n


_FEWEST = [(k, fewest_matches(k)) for k in range(BATCH, HASHES + 1, BATCH)]


def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row numbers of signature pairs that no batch rules out."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for upto, fewest in _FEWEST:
        same = left[alive, upto - BATCH : upto] == right[alive, upto - BATCH : upto]
        matches = matches + same.sum(1)
        keep = matches >= fewest
        alive, matches = alive[keep], matches[keep]
    return alive


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, HASHES)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in column_values(batch, "text"):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(minhash(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "digest", "signature"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keep = may_match(*(_signatures(column_values(batch, c)) for c in ("left", "right")))
            yield batch.select(["a", "b"]).take(pa.array(keep))


def _shared_shingles(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """How many shingles each set of the left shares with each of the right."""
    sets = [np.frombuffer(x, np.uint64) for x in (*left, *right)]
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shingles, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set are shared with none.
    number = np.cumsum(times > 1) - 1
    keep = times[columns] > 1
    owners, columns = owners[keep], number[columns[keep]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        low, high = np.searchsorted(columns, [at, at + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owners[low:high], columns[low:high] - at] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def _in_play(rows: pd.DataFrame) -> pd.DataFrame:
    """Pivots and members of a block that signatures may link across components."""
    pivots, members = (rows[rows["pivot"] == x] for x in (True, False))
    if pivots.empty or members.empty:
        return rows.iloc[:0].drop(columns="signature")
    left, right = _signatures(pivots["signature"]), _signatures(members["signature"])
    components = members["component"].to_numpy()
    some, others = np.zeros(len(left), bool), np.zeros(len(right), bool)
    for i, component in enumerate(pivots["component"]):
        j = np.flatnonzero(components != component)
        found = j[may_match(np.broadcast_to(left[i], (len(j), HASHES)), right[j])]
        some[i], others[found] = len(found) > 0, True
    return pd.concat([pivots[some], members[others]]).drop(columns="signature")


def _links_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between pivots and members of a bucket that join different components."""
    pivots, members = (rows[rows["pivot"] == x].reset_index(drop=True) for x in (True, False))
    found = []
    if len(pivots) and len(members):
        sizes = [x["shingles"].str.len().to_numpy() // 8 for x in (pivots, members)]
        both = _shared_shingles(pivots["shingles"].tolist(), members["shingles"].tolist())
        component, joined = members["component"].to_numpy(), {}
        linked = (pivots["component"].to_numpy()[:, None] != component) & (OF * both >= SHARED * (sizes[0][:, None] + sizes[1] - both))

        def top(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c
        for node, own, row in zip(pivots["node"], pivots["component"], linked, strict=True):
            at = np.flatnonzero(row)
            for c, k in zip(*np.unique(component[at], return_index=True), strict=True):
                if top(own) != top(int(c)):
                    joined[top(int(c))] = top(own)
                    found.append((node, members["node"].iloc[at[k]]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t).tobytes() for t in column_values(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(column_values(batch, "left"), column_values(batch, "right")):
            both = len(np.intersect1d(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64), True))
            keep.append(OF * both >= SHARED * (len(left) // 8 + len(right) // 8 - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of both their nodes."""
    left = nodes.select(F.col("node").alias("a"), F.col(column).alias("left"))
    right = nodes.select(F.col("node").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of the wanted nodes."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    # Of the rows of a repeated id, the one with the greatest set stands for it, as in the nodes.
    return store_table(texts.join(wanted.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                       .mapInArrow(_sets, "node long, shingles binary").groupBy("node").agg(F.max("shingles").alias("shingles")), "shingle_sets")


def _confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose whole shingle sets reach the threshold."""
    pairs = store_table(pairs, "likely_pairs")
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = store_table(_with_both(pairs, sets, "shingles").mapInArrow(_linked, "a long, b long"), "links")
    discard_tables(pairs, sets)
    return links


def _open_buckets(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Members of buckets that may still join two components, with the bucket's
    largest component. Up to three members were all compared with each other
    through the smallest and the largest."""
    waiting = (shared.filter("members > 3").join(found, shared["node"] == found["id"], "left")
               .select("band", "members", "node", F.coalesce("component", "node").alias("component")))
    parts = waiting.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")).filter("parts > 1")
    return store_table(waiting.join(parts.select("band", "largest"), "band"), "open_buckets")


def _bucket_links(rows: DataFrame, is_pivot: F.Column, pivots: F.Column, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between the pivots of each open bucket and all its members.

    Both sides are dealt into blocks, and each block of pivots meets each of members.
    Signatures meet first, so that whole sets travel only for texts still in play.
    """
    across, down = F.ceil(pivots / BLOCK).cast("int"), F.ceil(F.col("members") / BLOCK).cast("int")
    own, other = (F.pmod(F.xxhash64("node", F.lit(i)), n).cast("int") for i, n in ((0, down), (1, across)))

    def place(p, m, pivot):
        return F.struct(p.alias("p"), m.alias("m"), F.lit(pivot).alias("pivot"))
    as_member = F.transform(F.sequence(F.lit(0), across - 1), lambda p: place(p, own, False))
    as_pivot = F.transform(F.sequence(F.lit(0), down - 1), lambda m: place(other, m, True))
    dealt = rows.withColumn("to", F.explode(F.when(is_pivot, F.concat(as_member, as_pivot)).otherwise(as_member)))
    block = ["band", "p", "m"]
    in_play = store_table(
        dealt.select("band", "to.*", "node", "component").join(nodes.select("node", "signature"), "node")
        .select(*block, "pivot", "node", "component", "signature").groupBy(*block)
        .applyInPandas(_in_play, "band long, p int, m int, pivot boolean, node long, component long"), "in_play")
    sets = _shingle_sets(docs, in_play.select("node").distinct())
    links = store_table(in_play.join(sets, "node").groupBy(*block).applyInPandas(_links_of_block, "a long, b long"), "links")
    discard_tables(in_play, sets)
    return links


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components with further links."""
    if links.isEmpty():
        return found
    out = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))
    discard_tables(found, links)
    return out


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that share at least 75 % of their five-word shingles.

    Returns one row per input row: doc_id, n_shingles (size of the set),
    component_id (the smallest doc_id reachable over links) and kept (whether
    that is the document itself). Words ignore the case of A-Z. A text of one to
    four words is one shingle. NULL and blank texts have none and link with
    nothing. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    sketches = store_table(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, signature binary"), "sketches")
    nodes = store_table(
        sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
        .select("digest", F.col("first.doc_id").alias("node"), F.col("first.signature").alias("signature")), "nodes")
    width = 4 * BAND_ROWS
    bands = nodes.select("node", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS)])).alias("band"))
    # Of buckets with the same members, one is enough. Two hashes of 64 bits tell them apart.
    same = ["members", "low", "high", "one", "two"]
    buckets = store_table(bands.groupBy("band").agg(
        F.count("*").alias("members"), F.min("node").alias("low"), F.max("node").alias("high"),
        F.bit_xor(F.xxhash64("node", F.lit(3))).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(4))).alias("two"),
    ).filter("members > 1").groupBy(*same).agg(F.min("band").alias("band")).drop("one", "two"), "buckets")
    shared = store_table(bands.join(buckets, "band"), "shared_bands")
    pairs = (shared.select("node", F.explode(F.array("low", "high")).alias("other")).filter("node <> other")
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    links = _confirm(_with_both(pairs, nodes, "signature").mapInArrow(_likely, "a long, b long"), docs)

    found = components(links)
    discard_tables(links, buckets)
    rows = _open_buckets(shared, found)
    if not rows.isEmpty():
        turn = F.pmod(F.xxhash64("node", F.lit(2)), F.col("members"))
        links = _bucket_links(rows, turn < PIVOTS, F.lit(PIVOTS), nodes, docs)
        found = _joined(found, links)
        discard_tables(rows)
        rows = _open_buckets(shared, found)
        links = _bucket_links(rows, F.col("component") != F.col("largest.component"),
                              F.col("members") - F.col("largest.n"), nodes, docs)
        found = _joined(found, links)
    discard_tables(rows, shared)

    classes = nodes.select("digest", "node").join(found, nodes["node"] == found["id"], "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_documents(spark, folder))
