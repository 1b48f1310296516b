"""Count tokens of a piece tokenizer without running it text by text.

A text splits into pre-tokens that no vocabulary piece can span. The distinct
pre-tokens of a batch lie end to end in numpy arrays of symbols. In each round,
every pre-token merges its best-ranked pair (the leftmost among equals) at the
same time as all others, until none has a pair left. The symbols that survive
are its tokens. Unknown characters count one token per UTF-8 byte.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.text import column_values, read_documents, text_or_empty

TOKEN_LIMIT = 4096
#: Pre-tokens whose counts a task remembers.
REMEMBERED = 400_000
#: Longer pre-tokens are merged from a queue: rounds over them would repeat a long array.
ROUND_SYMBOLS = 256

_NONE = np.iinfo(np.int64).max


class PieceCounter:
    """Token counts under the vocabulary of a sentencepiece BPE model with byte
    fallback, an identity normaliser and a space put before each text."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = {i for i in range(model.get_piece_size()) if model.is_control(i) or model.is_byte(i) or model.is_unknown(i)}
        pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if i not in special}
        self.width = model.get_piece_size()
        self.ids = {p: i for p, i in pieces.items() if len(p) == 1}
        # No piece holds a space mark after another character. A line break is a
        # boundary too where the vocabulary has it only as a byte.
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece of this vocabulary spans words")
        lines = not any("\n" in p for p in pieces)
        self.pretokens = re.compile("▁+[^▁\n]*|[^▁\n]+|\n" if lines else "▁+[^▁]*").findall
        pairs = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                left, right = pieces.get(piece[:k]), pieces.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = (-model.get_score(i), i)
        self.keys = np.array(sorted(pairs), np.int64)
        by_rank = {score: rank for rank, score in enumerate(sorted({s for s, _ in pairs.values()}))}
        self.ranks = np.array([by_rank[pairs[k][0]] for k in self.keys.tolist()] + [_NONE], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()] + [-1], np.int64)
        self.counts: dict[str, int] = {}

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the merge table; its last entry stands for none."""
        key = left * self.width + right
        at = np.searchsorted(self.keys, key)
        hit = self.keys[np.minimum(at, len(self.keys) - 1)] == key
        return np.where(hit & (left >= 0) & (right >= 0), at, len(self.keys))

    def count_symbols(self, tokens: list[str]) -> np.ndarray:
        """Surviving symbols of each pre-token; all are merged in step."""
        sizes = np.array([len(t) for t in tokens])
        chars = np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(tokens)), sizes)
        kinds, where = np.unique(chars, return_inverse=True)
        ids = np.array([self.ids.get(chr(c), -1) for c in kinds.tolist()], np.int64)
        cost = np.array([1 if i >= 0 else len(chr(c).encode()) for i, c in zip(ids.tolist(), kinds.tolist())])
        total = np.bincount(owner, cost[where], len(tokens)).astype(np.int64)
        sym = ids[where]
        # pair[i] joins symbols i and i + 1 of one pre-token.
        pair = np.full(len(sym), len(self.keys))
        pair[:-1] = self._find(sym[:-1], sym[1:])
        pair[:-1][owner[:-1] != owner[1:]] = len(self.keys)
        while len(sym):
            rank = self.ranks[pair]
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(rank, first)
            lengths = np.diff(np.r_[first, len(sym)])
            live = np.repeat(best != _NONE, lengths)
            at = np.flatnonzero((rank == np.repeat(best, lengths)) & live)
            if not len(at):
                break
            at = at[np.r_[True, owner[at][1:] != owner[at][:-1]]]
            total[owner[at]] -= 1
            sym[at] = self.merged[pair[at]]
            keep = live
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            at = place[at]
            sym, owner, pair = sym[keep], owner[keep], pair[keep]
            for i in (at, at[at > 0] - 1):
                j = np.minimum(i + 1, len(sym) - 1)
                found = self._find(sym[i], sym[j])
                pair[i] = np.where((owner[i] == owner[j]) & (i != j), found, len(self.keys))
        return total

    def count_long(self, token: str) -> int:
        """The same count for one long pre-token, from a queue of its pairs."""
        sym = [self.ids.get(c, -1) for c in token]
        total = sum(1 if i >= 0 else len(c.encode()) for i, c in zip(sym, token))
        after, before = list(range(1, len(sym) + 1)), list(range(-1, len(sym) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] < len(sym)]
            if lefts:
                a = np.array([sym[i] for i in lefts])
                b = np.array([sym[after[i]] for i in lefts])
                for i, k, x, y in zip(lefts, self._find(a, b).tolist(), a.tolist(), b.tolist()):
                    if k < len(self.keys):
                        heapq.heappush(queue, (int(self.ranks[k]), i, x, y))

        offer(list(range(len(sym))))
        while queue:
            _, i, x, y = heapq.heappop(queue)
            j = after[i]
            if sym[i] != x or j >= len(sym) or sym[j] != y:
                continue
            sym[i] = int(self.merged[np.searchsorted(self.keys, x * self.width + y)])
            sym[j] = -2
            after[i] = after[j]
            if after[j] < len(sym):
                before[after[j]] = i
            total -= 1
            offer([i, before[i]])
        return total

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        parts = [self.pretokens("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
        if len(self.counts) > REMEMBERED:
            self.counts = {}
        new = list({p for part in parts for p in part} - self.counts.keys())
        short = [p for p in new if len(p) <= ROUND_SYMBOLS]
        if short:
            self.counts.update(zip(short, self.count_symbols(short).tolist()))
        self.counts.update((p, self.count_long(p)) for p in new if len(p) > ROUND_SYMBOLS)
        return [sum(map(self.counts.__getitem__, part)) for part in parts]


@lru_cache(1)
def piece_counter(model_file: str) -> PieceCounter:
    """The counter of a model file, kept for the later batches of a Python worker."""
    return PieceCounter(model_file)


def _blocks(texts: Iterator[str], chars: int = 1 << 21) -> Iterator[list[str]]:
    """Texts in lists of about `chars` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of whole texts under a sentencepiece BPE model.

    model_file must be readable on every executor. Returns one row per input
    row: doc_id, n_bytes (UTF-8), n_tokens and over_limit. NULL and empty texts
    have no tokens; names of special tokens inside a text are plain text.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for batch in batches:
            counts = [n for block in _blocks(column_values(batch, "text")) for n in counter.count_texts(block)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), text_or_empty().alias("text"))
    return (texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; `tokenizers` is the folder of vocabulary
    files (default: TOKENIZER_DIR)."""
    folder_of_files = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, folder), f"{folder_of_files}/piece_bpe_32k.model")
