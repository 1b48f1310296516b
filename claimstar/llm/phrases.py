"""Lempel-Ziv phrase fingerprints: how much of their dictionaries two texts share.

A text is parsed left to right into phrases, each the shortest string not yet in
its dictionary. The phrases are hashed and the smallest hashes kept. The share
of common values among the smallest of two signatures estimates the Jaccard
similarity of the dictionaries, which behaves like a compression distance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.text import RangeHash, column_values, read_documents, text_or_empty

SIGNATURE = 128
#: Least number of documents that one task compares with their neighbours.
ROWS_PER_RUN = 500


def parse_phrases(text: str, phrases: dict[str, None], pending: str = "") -> str:
    """Add the phrases of `text` to the dictionary, in order; return the
    unfinished one."""
    for c in text:
        pending += c
        if pending not in phrases:
            phrases[pending] = None
            pending = ""
    return pending


def signature(text: str, phrases: dict[str, None], size: int = SIGNATURE) -> np.ndarray:
    """The smallest 32-bit hashes of the phrases of a text, in order."""
    # Phrases follow one another in the text, so their lengths give their places.
    ends = np.cumsum(np.fromiter(map(len, phrases), np.int64, len(phrases)))
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = RangeHash(points).of(np.r_[0, ends[:-1]].astype(np.int64), ends) if len(ends) else ends
    hashes = (hashes.astype(np.uint64) >> np.uint64(32)).astype(np.uint32)
    if len(hashes) > 2 * size:
        hashes = np.partition(hashes, 2 * size - 1)[: 2 * size]
    return np.unique(hashes)[:size]


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIGNATURE) -> float:
    """Estimated Jaccard similarity of two phrase sets; 1 when both are empty."""
    if not len(a) and not len(b):
        return 1.0
    both = np.union1d(a, b)[:size]
    return float(np.isin(both, np.intersect1d(a, b, True), True).sum() / len(both))


def fingerprint_text(sign: np.ndarray) -> str:
    """A signature as text."""
    return base64.b64encode(sign.astype(">u4").tobytes()).decode()


def fingerprint(text: str | None) -> np.ndarray:
    """The signature of a whole text; NULL counts as empty."""
    phrases: dict[str, None] = {}
    parse_phrases(text or "", phrases)
    return signature(text or "", phrases)


def _edited_pair(text: str, other: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Signatures of a text and of its edited text, and the edited text: its
    last third replaced by as much of `other`. The common start is parsed once."""
    cut = len(text) - len(text) // 3
    edited = text[:cut] + other[: len(text) // 3]
    phrases: dict[str, None] = {}
    pending = parse_phrases(text[:cut], phrases)
    edited_phrases = phrases.copy()
    parse_phrases(text[cut:], phrases, pending)
    parse_phrases(edited[cut:], edited_phrases, pending)
    return signature(text, phrases), signature(edited, edited_phrases), edited


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compared(rows: Iterator[tuple]) -> Iterator[dict]:
    """Rows are (doc_id, text, guest) in order. The guest at the end is only the
    text that follows the last document."""
    held = waiting = None
    for doc_id, text, guest in rows:
        if held:
            sign, edited_sign, edited = _edited_pair(held[1], text)
            if waiting:
                yield waiting[0] | {"near_next": likeness(waiting[1], sign)}
            waiting = ({"doc_id": held[0], "n_chars": len(held[1]),
                        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                        "fingerprint": fingerprint_text(sign), "edited_fingerprint": fingerprint_text(edited_sign),
                        "near_edited": likeness(sign, edited_sign)}, sign)
        if guest:
            yield waiting[0] | {"near_next": likeness(waiting[1], fingerprint(text))}
            return
        held = (doc_id, text)


def _compare_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column_values(batch, c) for c in ("doc_id", "text", "guest"))))
    done = _compared(rows)
    while part := list(islice(done, 1000)):
        yield pa.RecordBatch.from_pylist(part, _RESULT)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and compare neighbours.

    The next document is the one with the next smaller doc_id; after the
    smallest comes the largest. The edited text has its last third replaced by
    the start of the next document.

    Returns doc_id, n_chars (code points), edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. NULL texts count as empty;
    two texts without phrases are fully alike. Rows that share a doc_id follow
    one another by their texts' hashes. An only document is its own next. An
    empty table gives an empty result.

    The texts are shuffled once, into runs of consecutive ids. The first text of
    each run is also sent to the run before it, so no task needs another's data.
    """
    spark = docs.sparkSession
    most = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    count = docs.count()
    runs = max(1, min(most, count // ROWS_PER_RUN))
    cuts = docs.stat.approxQuantile("doc_id", [k / runs for k in range(1, runs)], 0.1 / runs) if runs > 1 else []
    # The zero cut serves tables of one run, as there have to be two ranges.
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    ranged = (Bucketizer(splits=splits, inputCol="id", outputCol="range", handleInvalid="keep")
              .transform(ranged.withColumn("id", F.col("doc_id").cast("double")))
              # NULL ids form the lowest range.
              .select("doc_id", "text", F.xxhash64("text").alias("key"),
                      F.when(F.col("doc_id").isNull(), 0).otherwise(F.col("range").cast("int") + 1).alias("run")))
    firsts = (ranged.groupBy("run").agg(F.max(F.struct("doc_id", "key")).alias("first"))
              .orderBy("run").collect())
    guests = spark.createDataFrame(
        [(*r["first"], firsts[(k + 1) % len(firsts)]["run"]) for k, r in enumerate(firsts)],
        "first_id long, first_key long, before int")
    is_first = ranged["doc_id"].eqNullSafe(guests["first_id"]) & (ranged["key"] == guests["first_key"])
    sent = (ranged.join(F.broadcast(guests), is_first, "left")
            .select("doc_id", "text", "key", F.explode(F.when(F.col("before").isNull(), F.array(
                F.struct("run", F.lit(False).alias("guest")))).otherwise(F.array(
                    F.struct("run", F.lit(False).alias("guest")),
                    F.struct(F.col("before").alias("run"), F.lit(True).alias("guest"))))).alias("to"))
            .select("doc_id", "text", "key", "to.run", "to.guest"))
    ordered = (sent.repartitionById(len(splits), F.col("run"))
               .sortWithinPartitions("guest", F.col("doc_id").desc_nulls_last(), F.col("key").desc())
               .select("doc_id", "text", "guest"))
    return ordered.mapInArrow(_compare_run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double")


def document_phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of all documents, their edited texts and neighbours."""
    return compare_with_next(read_documents(spark, folder))
