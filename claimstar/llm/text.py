"""Text helpers shared by the corpus operators: words, 64-bit hashes of byte
ranges and word shingles, and the documents table.

Hashes are polynomials over bytes modulo 2**64, so the hash of any range comes
from two prefix sums. They are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_SHINGLE_WEIGHTS = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_or_empty(name: str = "text"):
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def column_values(batch: pa.RecordBatch, name: str) -> Iterator:
    """The Python values of a column, one at a time, so that a batch's texts
    are never all held twice."""
    return (x.as_py() for x in batch.column(batch.schema.get_field_index(name)))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(1 << 16, 2 * (n + 1)), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
        if len(have) > 1 << 23:
            del _powers[base]
    return have[: n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """Hashes of any ranges of one text, given as bytes or as code points."""

    def __init__(self, data: np.ndarray):
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(data))[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a UTF-8 text."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, with A-Z read as a-z."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    starts, ends = word_bounds(data)
    return RangeHash(data).of(starts, ends)


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of `width` words, in order. A shorter text is one
    shingle; a text without words has none."""
    n = len(words)
    if n == 0:
        return words
    length = min(n, width)
    out = np.full(n - length + 1, length, np.uint64)
    for k in range(length):
        out += words[k : n - length + 1 + k] * _SHINGLE_WEIGHTS[k]
    return mix(out)
