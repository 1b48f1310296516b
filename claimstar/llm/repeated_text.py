"""Remove long byte strings that occur more than once in a corpus.

A suffix array finds every repeat within the text it covers. To keep each array
small, texts are first cut at content-chosen anchors, so that equal strings meet:

1. Every 400-byte window holds 301 strings of 100 bytes; the one with the least
   hash is its anchor. Equal windows have equal anchors at equal places, so a
   window is only compared with others of its anchor.
2. The windows of an anchor at one place form a stretch of text. Stretches that
   occur twice are repeated as a whole. Of each different one, one copy goes on.
3. Stretches of the same anchor share a shard. The shard's suffix array and common
   prefixes show which windows repeat.
4. An anchor that very many texts hold fills several shards. These also give their
   distinct windows in order, cut into ranges; the windows of each shard are found
   in those of the others by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.suffixes import common_prefixes, suffix_array
from claimstar.llm.text import RangeHash, column_values, mix, read_documents, text_or_empty
from claimstar.session import store_table

LENGTH = 400
ANCHOR = 100
#: Stretches in one suffix array, about 1.1 MB.
SHARD_ROWS = 2_000
#: Keys with more than this share of all rows are joined by broadcast, so at most 1,000 are.
HOT_SHARE = 0.001
#: Stands between texts in a suffix array; no UTF-8 text holds it.
_END = 0xFF

_ID = "doc_id long, key long"
#: A window that other shards may hold; settled ones are known to repeat and only serve as partners.
_WINDOW = np.dtype([("digest", "<u8"), ("doc_id", "<i8"), ("key", "<i8"), ("start", "<i4"), ("settled", "?")])


def anchors(hashes: RangeHash, size: int, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of `length` bytes in a text of `size` bytes: their places,
    their hashes, and the first and last window that each is the anchor of."""
    if size < length:
        return (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    places = np.arange(size - anchor + 1)
    found = hashes.of(places, places + anchor)
    # The position in the low half makes the first of equal hashes the least.
    ranked = (found >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    width = length - anchor + 1
    # Least of every `width` neighbours, from running minima inside blocks.
    blocks = np.full(-(-len(ranked) // width) * width, 2**64 - 1, np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = size - length + 1
    least = np.minimum(back[:count], ahead[width - 1 : width - 1 + count])
    # An anchor's windows are neighbours, as the least place never moves back.
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    at = (least[first] & np.uint64(2**32 - 1)).astype(np.int64)
    return at, found[at], first, np.r_[first[1:], count] - 1


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, key, text in zip(*(column_values(batch, c) for c in ("doc_id", "key", "text"))):
            data = np.frombuffer(text.encode(), np.uint8)
            hashes = RangeHash(data)
            places, found, starts, last = anchors(hashes, len(data))
            ends = last + LENGTH
            # Equal stretches hold the anchor at the same place.
            stretch = mix(hashes.of(starts, ends) + (places - starts).astype(np.uint64)) ^ found
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), doc_id)), pa.array(np.full(len(places), key)), pa.array(found.view(np.int64)),
                 pa.array(stretch.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))],
                ["doc_id", "key", "anchor", "stretch", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed with each text."""
    for batch in batches:
        for doc_id, key, text, parts in zip(*(column_values(batch, c) for c in ("doc_id", "key", "text", "parts"))):
            raw = text.encode()
            yield pa.RecordBatch.from_pylist(
                [p | {"doc_id": doc_id, "key": key, "bytes": raw[p["start"] : p["end"]]} for p in parts], _CUT)


_CUT = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("copies", pa.int64()),
                  ("shard", pa.int64()), ("piece", pa.int32()), ("pieces", pa.int32()), ("bytes", pa.binary())])


def _spans(positions: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Runs of consecutive window starts as the byte ranges they cover."""
    if len(positions):
        breaks = np.flatnonzero(np.diff(positions) > 1)
        firsts, lasts = positions[np.r_[0, breaks + 1]], positions[np.r_[breaks, len(positions) - 1]]
        yield from zip(firsts.tolist(), (lasts + length).tolist())


def _search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated ranges among the stretches of one shard. One of several shards of an
    anchor also gives its distinct windows by ranges of their digests."""
    rows = rows.sort_values(["doc_id", "key", "start"], kind="stable").reset_index(drop=True)
    data = np.frombuffer(b"".join(x + b"\xff" for x in rows["bytes"]), np.uint8)
    sizes = rows["bytes"].str.len().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    owner = np.repeat(np.arange(len(rows)), sizes + 1)
    order = suffix_array(data)
    prefixes = common_prefixes(data, order, LENGTH)
    fits = (np.arange(len(data)) - offsets[owner] + LENGTH <= sizes[owner])[order]
    # Suffixes in between are too short to hold a window, so they end a run of equal ones.
    order, opens = order[fits], (prefixes < LENGTH)[fits]
    first = np.flatnonzero(opens)
    several = np.repeat(np.diff(np.r_[first, len(order)]) > 1, np.diff(np.r_[first, len(order)]))
    repeated = np.zeros(len(data), bool)
    repeated[order] = several
    single = rows["copies"].to_numpy() == 1
    begins, ids, keys = rows["start"].to_numpy(), rows["doc_id"].to_numpy(), rows["key"].to_numpy()
    out = []
    for i in np.flatnonzero(single & np.logical_or.reduceat(repeated, offsets)).tolist():
        starts = np.flatnonzero(repeated[offsets[i] : offsets[i] + sizes[i]])
        out += [(ids[i], keys[i], s + begins[i], e + begins[i], 0, 0, None) for s, e in _spans(starts, LENGTH)]
    pieces = int(rows["pieces"].iat[0])
    if pieces > 1:
        at = order[opens]
        windows = np.empty(len(at), _WINDOW)
        windows["digest"] = RangeHash(data).of(at, at + LENGTH)
        windows["doc_id"], windows["key"] = ids[owner[at]], keys[owner[at]]
        windows["start"] = begins[owner[at]] + at - offsets[owner[at]]
        windows["settled"] = several[opens] | ~single[owner[at]]
        windows = windows[np.argsort(windows["digest"])]
        cuts = [i * 2**64 // pieces for i in range(1, pieces)]
        parts = np.split(windows, np.searchsorted(windows["digest"], np.array(cuts, np.uint64)))
        out += [(0, 0, 0, 0, rows["shard"].iat[0], i, part.tobytes()) for i, part in enumerate(parts) if len(part)]
    return pd.DataFrame(out, columns=["doc_id", "key", "start", "end", "anchor", "range", "windows"])


def _search_others(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of one range of digests that several shards of an anchor hold."""
    windows = np.concatenate([np.frombuffer(w, _WINDOW) for w in rows["windows"]])
    ordered = np.sort(windows["digest"])
    # Distinct within each shard, so a second one is another shard's.
    held = np.searchsorted(ordered, windows["digest"], "right") - np.searchsorted(ordered, windows["digest"], "left")
    found = windows[(held > 1) & ~windows["settled"]]
    return pd.DataFrame({"doc_id": found["doc_id"], "key": found["key"], "start": found["start"], "end": found["start"] + LENGTH})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, spans in zip(column_values(batch, "text"), column_values(batch, "spans")):
            raw, kept, at, removed, runs, last = text.encode(), hashlib.sha256(), 0, 0, 0, -1
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > last:
                    kept.update(raw[at:start])
                    runs += 1
                removed += max(0, end - max(start, at))
                at = last = max(at, end)
            kept.update(raw[at:])
            found.append((len(raw), removed, runs, kept.hexdigest()))
        columns = list(zip(*found)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _join_counted(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """Join to a table that counts the rows (n) of each key. Keys with a large share
    of them are few and joined by broadcast, so no task gets all rows of one."""
    limit = (counted.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    hot, others = F.broadcast(counted.where(F.col("n") > limit)), counted.where(F.col("n") <= limit)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(others, key))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte ranges covered by a 400-byte string that also starts elsewhere.

    texts: doc_id, key and text, where doc_id and key, both never NULL, name a text.
    Returns doc_id, key, start and end; ranges may overlap.
    """
    found = store_table(texts.filter(F.octet_length("text") >= LENGTH).mapInArrow(
        _anchor_rows, f"{_ID}, anchor long, stretch long, start int, end int"), "anchors")
    one = F.min(F.struct("doc_id", "key", "start", "end")).alias("one")
    kinds = store_table(found.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), one), "stretches")
    copied = kinds.filter("copies > 1").select("stretch", F.col("copies").alias("n"))
    whole = _join_counted(found, copied, "stretch").select("doc_id", "key", "start", "end")

    varied = store_table(kinds.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "varied_anchors")
    shards = max(1, -(-(varied.agg(F.sum("n")).first()[0] or 0) // SHARD_ROWS))
    pieces = F.ceil(F.col("n") / SHARD_ROWS).cast("int")
    parts = _join_counted(kinds, varied, "anchor").select(
        "one.doc_id", "one.key", F.struct(
            "one.start", "one.end", "copies", pieces.alias("pieces"),
            F.when(pieces > 1, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(shards))).alias("shard"),
            F.when(pieces > 1, F.pmod("stretch", pieces) + 1).otherwise(0).cast("int").alias("piece")).alias("part"))
    listed = parts.groupBy("doc_id", "key").agg(F.collect_list("part").alias("parts"))
    cut = texts.join(listed, ["doc_id", "key"]).select("doc_id", "key", "text", "parts").mapInArrow(
        _cut, f"{_ID}, start int, end int, copies long, shard long, piece int, pieces int, bytes binary")
    searched = store_table(cut.groupBy("shard", "piece").applyInPandas(
        _search_shard, f"{_ID}, start int, end int, anchor long, range int, windows binary"), "shard_repeats")
    across = (searched.filter("windows is not null").groupBy("anchor", "range")
              .applyInPandas(_search_others, f"{_ID}, start int, end int"))
    return whole.union(searched.filter("windows is null").select("doc_id", "key", "start", "end")).union(across)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 400-byte string that starts anywhere else too.

    Texts are taken as UTF-8 bytes, NULL as empty. Strings never cross texts and
    are judged on the input, not on what is left of it.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept_sha256 (of the remaining bytes). Rows that repeat a
    whole row are removed in full like any other copy. Other columns are ignored.
    """
    given = F.col("doc_id").cast("long")
    # NULL ids count as 0; the key tells them apart from it.
    texts = docs.select(given.alias("given"), F.coalesce(given, F.lit(0)).alias("doc_id"), text_or_empty().alias("text")).withColumn(
        "key", F.xxhash64("given", F.col("given").isNull(), "text"))
    spans = (repeated_spans(texts.select("doc_id", "key", "text")).groupBy("doc_id", "key")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (texts.join(spans, ["doc_id", "key"], "left").select(F.col("given").alias("doc_id"), "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated text."""
    return remove_repeats(read_documents(spark, folder))
