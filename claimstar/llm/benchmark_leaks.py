"""Find benchmark items inside documents.

Windows as long as the items slide over each document. A window can only match
if most of its five-word shingles occur in the benchmark, so a fixed-size bit
filter of those picks the windows. Windows and items that are similar enough
always share one of the rarest quarter of their shingles, so they meet through
these. The weighted shingles then decide exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.text import (SHINGLE_WORDS, column_values, mix, read_documents, shingle_hashes, text_or_empty,
                                word_hashes)
from claimstar.session import store_table

SIMILARITY = 0.75
#: Bits of the filter, whatever the size of the benchmark; it may pass too much, never too little.
FILTER_BITS = 24

#: Shingles whose frequency among the items is known. It keeps common shingles
#: from bringing pairs together and changes no result.
COMMON = 1 << 16


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each weighing as often as it occurs."""
    kinds, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(at[: len(a)], minlength=len(kinds)), np.bincount(at[len(a) :], minlength=len(kinds))
    return float(np.minimum(left, right).sum() / max(np.maximum(left, right).sum(), 1))


def window_starts(hits: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of `size` shingles with enough hits to match,
    where no window next to it has more."""
    if len(hits) < size:
        return np.empty(0, np.int64)
    total = np.concatenate([[0], np.cumsum(hits)])
    held = total[size:] - total[:-size]
    near = np.concatenate([[0], held, [0]])
    return np.flatnonzero((held >= SIMILARITY * size) & (held >= near[:-2]) & (held >= near[2:]))


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(t.lower()) for t in column_values(batch, "text")]
        shingles = [shingle_hashes(w) for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(w) for w in words], pa.int32()),
             pa.array([x.view(np.int64).tolist() for x in shingles], pa.list_(pa.int64()))],
            ["item_id", "words", "shingles"])


#: Shingles of windows that a task gives out at once.
PIECE = 250_000


class WindowFinder:
    """Windows of a document that may match an item."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits

    def _seen(self, shingles: np.ndarray) -> np.ndarray:
        at = shingles >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1

    def windows(self, text: str) -> Iterator[tuple]:
        """First word, words and shingles of each window."""
        words = word_hashes(text.lower())
        n = len(words)
        whole = shingle_hashes(words) if n >= SHINGLE_WORDS else words[:0]
        hits = self._seen(whole).astype(np.int64)
        spans = set()
        for size in self.sizes:
            if size < SHINGLE_WORDS:
                # An item this short is one shingle of its own length.
                if n >= size:
                    short = shingle_hashes(words, size)
                    for s in np.flatnonzero(self._seen(short)).tolist():
                        yield s, size, short[s : s + 1]
            elif hits.any():
                # A shorter document is compared whole.
                spans |= {(s, min(size, n)) for s in window_starts(hits, min(size, n) - SHINGLE_WORDS + 1).tolist()}
        for s, size in sorted(spans):
            own = whole[s : s + size - SHINGLE_WORDS + 1]
            yield s, size, own

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                for window in self.windows(text):
                    rows.append((doc_id, *window))
                    held += len(window[2])
                    if held >= PIECE:
                        yield _window_batch(rows)
                        rows, held = [], 0
            if rows:
                yield _window_batch(rows)


def _window_batch(rows: list[tuple]) -> pa.RecordBatch:
    docs, starts, words, shingles = zip(*rows)
    ends = np.cumsum([0, *map(len, shingles)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(shingles).view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(words, pa.int32()), lists.cast(_WINDOW.field(3).type)],
        schema=_WINDOW)


_WINDOW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.int32()),
                     ("shingles", pa.list_(pa.int64()))])


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(2), batch.column(3))
        near = pa.array([weighted_similarity(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs], pa.float64())
        out = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), near], ["content", "item_id", "similarity"])
        yield out.filter(pa.array([x >= SIMILARITY for x in near.to_pylist()], pa.bool_()))


class KeyFinder:
    """Keys of which any two similar lists of shingles share one.

    Similar lists share at least three quarters of the longer one. Whatever the
    order of all shingles, both then hold a shared one among their first quarter.
    """

    def __init__(self, items: DataFrame):
        common = (items.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
                  .filter("n > 1").orderBy(F.desc("n")).limit(COMMON).toArrow())
        shingles = common["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        # The last entry stands for every other shingle.
        self.shingles = np.append(shingles[order], np.uint64(2**64 - 1))
        self.counts = np.append(common["n"].to_numpy()[order], 1)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        kinds = np.sort(shingles)
        at = np.searchsorted(self.shingles, kinds)
        seen = np.where(self.shingles[at] == kinds, self.counts[at], 1)
        # Each repeat of a shingle is a key of its own.
        keys = mix(kinds + (np.arange(len(kinds)) - np.searchsorted(kinds, kinds)).astype(np.uint64))
        return keys[np.lexsort((keys, seen))[: len(kinds) - math.ceil(SIMILARITY * len(kinds)) + 1]]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x.values.to_numpy().view(np.uint64) for x in batch.column(1)]
            keys = [self.keys(x) for x in lists]
            counts = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts), batch.column(0).type),
                 pa.array(np.repeat([len(x) for x in lists], counts), pa.int32()),
                 pa.array(np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64))],
                [batch.schema.names[0], "size", "key"])


def _filter_bits(items: DataFrame) -> np.ndarray:
    """The items' shingles as a bit filter of fixed size."""
    at = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    found = (items.select(F.explode("shingles").alias("shingle"))
             .groupBy(F.shiftright(at, 5).alias("at"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - FILTER_BITS}) & 31 as int)))").alias("bits"))
             .collect())
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for r in found:
        out[r["at"]] = r["bits"]
    return out.view(np.uint8)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents, whole or nearly so.

    An item matches a window of its own length (or a shorter document) that
    shares at least 75 % of its five-word shingles, repeats counted.

    Returns one row per document and item: doc_id, item_id, similarity, and the
    best window's first word (`start`) and length (`words`). Words ignore
    case. An item of one to four words is one shingle. NULL and blank
    texts and items match nothing, and so does an empty benchmark. A doc_id or
    item_id that repeats gives one row for all its texts.
    """
    items = store_table(benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text"))
                        .mapInArrow(_item_rows, "item_id long, words int, shingles array<long>")
                        .filter("words > 0"), "benchmark_items")
    sizes = sorted(r[0] for r in items.select("words").distinct().collect())
    windows = store_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
        .mapInArrow(WindowFinder(sizes, _filter_bits(items)),
                    "doc_id long, start long, words int, shingles array<long>")
        .withColumn("content", F.xxhash64("shingles")), "windows")
    # A passage that many documents hold is compared once.
    contents = store_table(windows.groupBy("content").agg(F.any_value("shingles").alias("shingles")), "window_contents")
    finder = KeyFinder(items)
    shorter, longer = F.least("size", "item_size"), F.greatest("size", "item_size")
    near = (contents.select("content", "shingles").mapInArrow(finder, "content long, size int, key long")
            .join(items.select("item_id", "shingles").mapInArrow(finder, "item_id long, size int, key long")
                  .withColumnRenamed("size", "item_size"), "key")
            .filter(shorter >= SIMILARITY * longer)
            .select("content", "item_id").distinct())
    matches = (near.join(contents.select("content", "shingles"), "content")
               .join(items.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
               .select("content", "item_id", "shingles", "item_shingles")
               .mapInArrow(_matching, "content long, item_id long, similarity double"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "words"))
    return (windows.select("doc_id", "start", "words", "content").join(matches, "content")
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start"), "best.words"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table in the documents table."""
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
