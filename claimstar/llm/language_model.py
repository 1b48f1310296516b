"""Log-likelihood of whole documents under a gated recurrent language model.

The words of all training documents are counted. The most frequent ones form
classes of equal length and one further class holds all other words. The
recurrent network predicts the next word's class from the document so far, then
the word within its class. In the class of other words, counts decide.

Each task trains a copy of the network on all its training documents, by
backpropagation through windows of a few words. The copies' mean, weighted by
words, is the model. Words are known by 64-bit hashes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.text import column_values, read_documents, text_or_empty, word_hashes
from claimstar.session import store_table

CLASSES, MEMBERS, HIDDEN = 32, 32, 16
#: Documents that run side by side, and words between two weight updates of each.
LANES, WINDOW = 256, 16
RATE = 0.05
#: Training reads a longer document as several, side by side.
PIECE = 1024
#: Counts of words with at least one in so many of all tokens travel with the
#: model. There can't be more such words than this; the rest are joined.
LOOKUP = 1 << 18
#: Partial sums of trained copies that reach the driver.
MEANS = 8
END = np.uint64(0x656E64)

_SHAPES = {
    "inputs": (CLASSES * MEMBERS + 1, 3 * HIDDEN),
    "state": (HIDDEN, 3 * HIDDEN),
    # The last row of both output layers is the bias.
    "classes": (HIDDEN + 1, CLASSES + 1),
    "members": (CLASSES, HIDDEN + 1, MEMBERS),
}
_SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())


def _layers(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        out[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
        at += out[name].size
    return out


def side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order in which lanes read the tokens of consecutive documents.

    Documents go whole to the least filled lane, longest first. Returns the
    token positions step by step, and where each step starts. The lanes still
    running at a step are always the first ones, so nothing is padded.
    """
    lanes = [(0, k) for k in range(min(LANES, len(lengths)))]
    lane, first = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for d in np.argsort(-lengths, kind="stable"):
        filled, k = lanes[0]
        lane[d], first[d] = k, filled
        heapq.heapreplace(lanes, (filled + int(lengths[d]), k))
    rank = np.zeros(len(lanes), np.int64)
    rank[[k for _, k in sorted(lanes, key=lambda x: (-x[0], x[1]))]] = np.arange(len(lanes))
    starts = np.cumsum(lengths) - lengths
    step = np.arange(lengths.sum()) + np.repeat(first - starts, lengths)
    order = np.argsort(step * len(lanes) + np.repeat(rank[lane], lengths), kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(step))])


def _choose(weights: np.ndarray, states: np.ndarray, chosen: np.ndarray, learn: bool):
    """Log-probability of each state's chosen output; to learn, also the error of
    every output. Outputs run down and states across, which sums fastest."""
    logits = weights.T @ states.T
    logits -= logits.max(0)
    at = np.arange(len(chosen))
    found = logits[chosen, at]
    np.exp(logits, out=logits)
    total = logits.sum(0)
    if learn:
        logits /= total
        logits[chosen, at] -= 1
    return found - np.log(total), logits


class Network:
    """Gated recurrent network over word numbers: class * MEMBERS + member for
    frequent words and CLASSES * MEMBERS for all others."""

    OTHER = CLASSES * MEMBERS

    def __init__(self, weights: np.ndarray):
        self.weights, self.layers = weights, _layers(weights)

    @classmethod
    def from_counts(cls, frequent: np.ndarray, others: float) -> Network:
        """A network that predicts each word by its share of all words."""
        net = cls(np.zeros(_SIZE, np.float32))
        random = np.random.default_rng(6)
        for name in ("inputs", "state"):
            net.layers[name][:] = random.normal(0, 0.2, _SHAPES[name])
        counts = np.zeros(cls.OTHER)
        counts[: len(frequent)] = frequent + 1
        counts = counts.reshape(CLASSES, MEMBERS)
        with np.errstate(divide="ignore"):
            net.layers["members"][:, -1] = np.maximum(np.log(counts), -50)
            net.layers["classes"][-1] = np.maximum(np.log(np.append(counts.sum(1), others)), -50)
        return net

    def _forward(self, x: np.ndarray, opens: np.ndarray, steps: np.ndarray, h: np.ndarray, keep: bool):
        """States after each token of a window, and what the way back needs."""
        w, u = self.layers["inputs"][x], self.layers["state"]
        out, trace = np.ones((len(x), HIDDEN + 1), np.float32), []
        go = (~opens).astype(np.float32)[:, None]
        for a, b in zip(steps[:-1], steps[1:]):
            h = h[: b - a] * go[a:b]
            own = h @ u
            gates = own[:, : 2 * HIDDEN] + w[a:b, : 2 * HIDDEN]
            # Beyond 80, the logistic function is 0 in single precision anyway.
            np.minimum(np.negative(gates, out=gates), 80, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            z, r, own = gates[:, :HIDDEN], gates[:, HIDDEN:], own[:, 2 * HIDDEN :]
            new = r * own
            new += w[a:b, 2 * HIDDEN :]
            np.tanh(new, out=new)
            if keep:
                trace.append((h, z, r, new, own))
            h = h - new
            h *= z
            h += new
            out[a:b, :HIDDEN] = h
        return out, trace, h

    def _outputs(self, states: np.ndarray, y: np.ndarray, slopes: dict | None):
        """Log-probability of each next word; with `slopes`, also their slope by state."""
        kind, learn = y // MEMBERS, slopes is not None
        found, error = _choose(self.layers["classes"], states, kind, learn)
        back = None
        if learn:
            slopes["classes"] += (error @ states).T
            back = error.T @ self.layers["classes"].T
        order = np.argsort(kind, kind="stable")
        ends = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            at = order[ends[k] : ends[k + 1]]
            if len(at):
                own, weights = states[at], self.layers["members"][k]
                logs, error = _choose(weights, own, y[at] % MEMBERS, learn)
                found[at] += logs
                if learn:
                    slopes["members"][k] += (error @ own).T
                    back[at] += error.T @ weights.T
        return found, back

    def _backward(self, x, opens, steps, trace, back, slopes) -> None:
        u, gates = self.layers["state"], np.empty((len(x), 3 * HIDDEN), np.float32)
        later = np.zeros((0, HIDDEN), np.float32)
        for a, b, (h, z, r, new, own) in reversed(list(zip(steps[:-1], steps[1:], trace))):
            slope = back[a:b, :HIDDEN].copy()
            slope[: len(later)] += later
            inner = slope * (1 - z) * (1 - new * new)
            gates[a:b, :HIDDEN] = slope * (h - new) * z * (1 - z)
            gates[a:b, HIDDEN : 2 * HIDDEN] = inner * own * r * (1 - r)
            gates[a:b, 2 * HIDDEN :] = inner
            by_state = gates[a:b].copy()
            by_state[:, 2 * HIDDEN :] *= r
            slopes["state"] += h.T @ by_state
            later = (slope * z + by_state @ u.T) * ~opens[a:b, None]
        order = np.argsort(x, kind="stable")
        heads = np.flatnonzero(np.diff(x[order], prepend=-1))
        slopes["inputs"][x[order[heads]]] += np.add.reduceat(gates[order], heads)

    def read(self, words: np.ndarray, lengths: np.ndarray, squares: np.ndarray | None = None) -> np.ndarray:
        """Natural log-probability of every word of consecutive documents, each
        ending in its end token. The state carries over from window to window
        until the document ends. With `squares` (past squared slopes), the
        weights learn after each window."""
        out = np.zeros(len(words), np.float32)
        if not len(words):
            return out
        order, steps = side_by_side(lengths)
        opens = np.zeros(len(words), bool)
        opens[np.cumsum(lengths) - lengths] = True
        before = np.where(opens, 0, np.roll(words, 1))
        h = np.zeros((LANES, HIDDEN), np.float32)
        for t in range(0, len(steps) - 1, WINDOW):
            part = steps[t : t + WINDOW + 1]
            at, part = order[part[0] : part[-1]], part - part[0]
            x, first = before[at], opens[at]
            states, trace, h = self._forward(x, first, part, h, squares is not None)
            if squares is None:
                out[at], _ = self._outputs(states, words[at], None)
                continue
            change = np.zeros(_SIZE, np.float32)
            slopes = _layers(change)
            out[at], back = self._outputs(states, words[at], slopes)
            self._backward(x, first, part, trace, back, slopes)
            change /= LANES * WINDOW
            squares += change * change
            self.weights -= RATE * change / np.sqrt(squares + 1e-6)
        return out


def _tokens(texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end after each, and the texts' token counts."""
    parts = [np.append(word_hashes(t), END) for t in texts]
    return np.concatenate(parts or [np.empty(0, np.uint64)]), np.array([len(p) for p in parts], np.int64)


def _pieces(lengths: np.ndarray) -> np.ndarray:
    """Lengths of consecutive documents after cutting them into pieces."""
    parts = -(-lengths // PIECE)
    out = np.full(parts.sum(), PIECE)
    out[np.cumsum(parts) - 1] = lengths - (parts - 1) * PIECE
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(_tokens(column_values(batch, "text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, weights = 0, np.zeros(_SIZE)
    for batch in batches:
        for n, copy in zip(column_values(batch, "n"), column_values(batch, "weights")):
            total += n
            weights += np.frombuffer(copy, np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([total], pa.int64()), pa.array([weights.tobytes()], pa.binary())], ["n", "weights"])


class LanguageModel:
    """Word counts and the network trained on them."""

    def __init__(self, counts: DataFrame):
        """counts: word and n of all training tokens."""
        self.tokens, self.kinds = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
        common = counts.filter(~self.is_rare()).toArrow()
        words = common["word"].to_numpy().view(np.uint64)
        n = common["n"].to_numpy()
        # The end token always leads, also where nothing was counted.
        ends = int(n[words == END].sum())
        words, n = np.append(words[words != END], END), np.append(n[words != END], ends)
        order = np.lexsort((words, -n, words != END))
        number = np.full(len(words), Network.OTHER)
        frequent = order[: Network.OTHER]
        number[frequent] = np.arange(len(frequent))
        by_word = np.argsort(words)
        self.words, self.counts, self.number = words[by_word], n[by_word], number[by_word]
        #: Tokens and kinds of all other words, one unseen word included.
        self.others = max(1, self.tokens - int(n[frequent].sum()) + self.kinds - len(frequent) + 1)
        self.network = Network.from_counts(n[frequent], self.others)

    def is_rare(self) -> Column:
        """Whether a counted word is left to the join."""
        return F.col("n") * LOOKUP < self.tokens

    def numbers(self, words: np.ndarray) -> np.ndarray:
        at, known = _find(self.words, words)
        return np.where(known, self.number[at], Network.OTHER)

    def _train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, squares, n = Network(self.network.weights.copy()), np.zeros(_SIZE, np.float32), 0
        for batch in batches:
            words, lengths = _tokens(column_values(batch, "text"))
            net.read(self.numbers(words), _pieces(lengths), squares)
            n += len(words)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([n], pa.int64()), pa.array([(net.weights.astype(np.float64) * n).tobytes()], pa.binary())], ["n", "weights"])

    def train(self, texts: DataFrame) -> None:
        """Train on every text, each task for itself, and take the mean."""
        form = "n long, weights binary"
        sums = texts.mapInArrow(self._train, form).repartition(MEANS).mapInArrow(_add_up, form).collect()
        if total := sum(r["n"] for r in sums):
            self.network = Network((sum(np.frombuffer(r["weights"]) for r in sums) / total).astype(np.float32))

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: tokens, known tokens, log10 sums of the counts and of the
        model, and the words whose counts have to be joined."""
        for batch in batches:
            words, lengths = _tokens(column_values(batch, "text"))
            at, common = _find(self.words, words)
            common &= self.counts[at] > 0
            numbers = self.numbers(words)
            logs = self.network.read(numbers, lengths).astype(np.float64) / np.log(10)
            other = numbers == Network.OTHER
            weight = np.where(common, np.log10(self.counts[at] + 1.0), 0.0)
            logs += np.where(other, weight - np.log10(self.others), 0.0)
            starts = np.cumsum(lengths) - lengths

            def summed(x: np.ndarray) -> pa.Array:
                return pa.array(np.add.reduceat(x, starts) if len(starts) else x[:0])

            open_words = ~common & (words != END)
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(open_words.astype(np.int64), starts))]) if len(starts) else [0]
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[open_words].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths), summed(common.astype(np.int64)), summed(weight), summed(logs), rare],
                ["doc_id", "held_out", "n_tokens", "known", "weight", "logs", "rare"])


def held_out() -> Column:
    """Documents that are kept out of training: a seventh, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Log10 probability of whole texts under a model of the documents themselves.

    held_out: documents that the model must not learn from (default: none).

    Returns one row per input row: doc_id, held_out, n_tokens (words and one
    end), n_known (tokens that occur in training), train_tokens, base_score (by
    smoothed word counts alone) and score (by the recurrent model). Words ignore
    the case of A-Z. A NULL text is an empty one: its only token is the end.
    Repeated rows are scored each. Without training text, every word is unseen.
    Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.lit(False) if held_out is None else held_out).alias("held_out"), text_or_empty().alias("text"))
    training = rows.filter(~F.col("held_out")).select("text")
    counts = store_table(training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    model = LanguageModel(counts)
    model.train(training)
    scored = store_table(
        rows.mapInArrow(model.score, "doc_id long, held_out boolean, n_tokens long, known long, weight double, logs double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    # A word without a count adds log10(0 + 1), so only words with one matter.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.filter(model.is_rare()), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_weight")))
    more = F.coalesce("rare_weight", F.lit(0.0))
    base = F.col("weight") + more - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.kinds + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("logs") + more).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, a seventh of them held out of training."""
    return score_documents(read_documents(spark, folder), held_out())
