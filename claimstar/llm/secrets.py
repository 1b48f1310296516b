"""Secrets in documents: passwords, tokens and keys.

Three patterns find secrets with a telling form: values assigned to a name such as
"token", cloud access keys, and long hexadecimal strings. A convolutional network
then judges every other string that could be a credential, by its characters and
those around it, and adds those that look like the patterns' findings.

The network learns from all candidates, equal ones counting once: those that a
pattern found, and the rest. Each is also shown without its surroundings, so that
the form of a secret counts as well as its name. Copies of the network learn from
parts of the candidates, and their mean goes on after each pass. Scores are
calibrated on the third of all candidates that is kept out of training. The
threshold must find RECALL of the kept-out secrets of every kind, and where that
allows, no more than ALARMS of the other strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.char_network import BATCH, CharNetwork
from claimstar.llm.text import column_values, read_documents
from claimstar.session import store_table

KINDS = ["assign", "access", "hex", "network"]
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that could be credentials: 12 or more of their characters, with a letter and a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")

#: A window: characters before a candidate, of it, and after it. Longer candidates take several windows.
BEFORE, INSIDE, AFTER = 24, 40, 8
WINDOW = BEFORE + INSIDE + AFTER
#: Windows that one copy of the network learns from, about, and passes over all of them.
PART, PASSES = 4000, 8
#: Training steps of a pass; a copy reads fewer windows several times.
LEAST_STEPS = 20
#: Sums of trained copies that reach the driver.
SUMS = 8
#: Scores are told apart in steps of one in so many, up to FARTHEST, so that those of any number of windows can be counted.
STEPS, FARTHEST = 64, 50
#: With fewer different secrets there is nothing to learn from, and only the patterns count.
LEAST_SECRETS = 40
RECALL = 0.95
ALARMS = 0.01
#: Strings that the training takes for harmless look less like secrets than all but this share of the known ones.
CLEAR = 0.01

_FOUND = ("doc_id long, spans array<struct<start: long, end: long, kind: int>>, "
          "candidates array<struct<start: long, end: long, kind: int, windows: binary>>")
_SPAN = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())]
_FOUND_SCHEMA = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct(_SPAN))),
                           ("candidates", pa.list_(pa.struct([*_SPAN, ("windows", pa.binary())])))])
RESULT = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_network long")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of the patterns' findings, in order of start, then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((points >= 32) & (points < 127), points, 2)
    return np.where((points == 32) | ((points >= 9) & (points <= 13)), 1, codes).astype(np.uint8)


def _windows(text: str, start: int, end: int) -> bytes:
    """The windows over a candidate: codes, with 128 added to those inside it."""
    out = []
    for at in [*range(start, max(end - INSIDE, start), INSIDE), max(end - INSIDE, start)]:
        low, high = max(at - BEFORE, 0), min(at + INSIDE + AFTER, len(text))
        window = np.zeros(WINDOW, np.uint8)
        place = low - (at - BEFORE)
        window[place : place + high - low] = _codes(text[low:high])
        window[BEFORE : BEFORE + min(end - at, INSIDE)] |= 128
        out.append(window.tobytes())
    return b"".join(out)


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int | None, bytes]]:
    """Every candidate with the kind of the finding it overlaps, if any."""
    at = 0
    for m in CANDIDATE.finditer(text):
        if _DIGIT.search(m[0]) and _LETTER.search(m[0]):
            while at < len(spans) and spans[at][1] <= m.start():
                at += 1
            kinds = [k for s, e, k in spans[at : at + 8] if s < m.end() and e > m.start()]
            yield m.start(), m.end(), min(kinds, default=None), _windows(text, m.start(), m.end())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, size = [], 0
        for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text"), strict=True):
            text = text or ""
            spans = pattern_spans(text)
            found = list(_candidates(text, spans))
            rows.append((doc_id, [dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans],
                         [dict(zip(("start", "end", "kind", "windows"), c, strict=True)) for c in found]))
            size += len(found)
            if size > 20_000:
                yield _table(rows, _FOUND_SCHEMA)
                rows, size = [], 0
        if rows:
            yield _table(rows, _FOUND_SCHEMA)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _arrays(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
    return both & 127, both >> 7


def _places(scores: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(scores, -FARTHEST, FARTHEST) * STEPS).astype(np.int32)


@dataclass
class Judge:
    """A trained network, the calibration of its scores, and the threshold on them."""

    network: CharNetwork
    slope: float
    shift: float
    threshold: float

    def chances(self, places: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * places / STEPS + self.shift, -50, 50)))

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        return self.chances(_places(self.network.scores(*_arrays(windows))))


def _calibrated(scores: np.ndarray, labels: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's
    method. n: how many windows have each score and label."""
    x, at = np.stack([scores, np.ones_like(scores)], 1).astype(float), np.zeros(2)
    # Targets short of 0 and 1 keep the curve finite where scores part the labels.
    target = np.where(labels, (n[labels].sum() + 1) / (n[labels].sum() + 2), 1 / (n[~labels].sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (n * (p - target)))
        at = at - np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def labelled_windows(found: DataFrame) -> DataFrame:
    """Every different window over all candidates: window, kind of the secret it
    belongs to (-1: none found), and fold, 0 to 2. Fold 2 is kept out of training."""
    each = found.select(F.explode("candidates").alias("c")).select(
        F.coalesce("c.kind", F.lit(-1)).alias("kind"), "c.windows",
        F.explode(F.sequence(F.lit(0), (F.length("c.windows") / WINDOW).cast("int") - 1)).alias("i"))
    return each.groupBy(F.substr("windows", F.col("i") * WINDOW + 1, F.lit(WINDOW)).alias("window")).agg(
        F.max("kind").alias("kind")).withColumn("fold", F.pmod(F.xxhash64("window"), F.lit(3)).cast("int"))


def _learn(network: CharNetwork, number: int, counts: tuple[float, float]):
    """Train a copy on one part of the windows. number: of the pass; counts: how much
    a window without and with a secret counts."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("window")
        codes, marks = _arrays(list(part["window"]))
        codes, marks = np.concatenate([codes, np.where(marks == 1, codes, 0)]), np.concatenate([marks] * 2)
        secret = np.tile(part["kind"].to_numpy() >= 0, 2)
        copy = CharNetwork().unpack(network.packed())
        for again in range(max(1, LEAST_STEPS * BATCH // len(codes))):
            copy.train(codes, marks, secret.astype(np.float32), np.where(secret, counts[1], counts[0]).astype(np.float32), (number, again))
        return pd.DataFrame({"part": [part["part"].iloc[0]], "n": [len(part)], "sums": [(copy.packed() * len(part)).tobytes()]})
    return run


def _add_up(copies: pd.DataFrame) -> pd.DataFrame:
    copies = copies.sort_values("part")
    return pd.DataFrame({"part": copies["part"].iloc[:1], "n": [copies["n"].sum()],
                         "sums": [sum(np.frombuffer(s) for s in copies["sums"]).tobytes()]})


def train_network(windows: DataFrame) -> CharNetwork:
    """A network trained on all windows. Secrets and other windows count the same in all."""
    secrets, n = windows.agg(F.count_if(F.col("kind") >= 0), F.count("*")).first()
    counts = (n / 2 / max(n - secrets, 1), n / 2 / max(secrets, 1))
    parts, form = max(-(-n // PART), 1), "part int, n long, sums binary"
    dealt = windows.select("window", "kind", F.pmod(F.xxhash64("window", F.lit(1)), F.lit(parts)).cast("int").alias("part")).repartition(parts, "part")
    network = CharNetwork()
    for number in range(PASSES):
        copies = dealt.groupBy("part").applyInPandas(_learn(network, number, counts), form)
        sums = sorted(copies.groupBy(F.col("part") % SUMS).applyInPandas(_add_up, form).collect())
        if sums:
            network.unpack(sum(np.frombuffer(r["sums"]) for r in sums) / sum(r["n"] for r in sums))
    return network


def _with_places(windows: DataFrame, network: CharNetwork, bare: bool) -> DataFrame:
    """Add each window's score by the network as `place`; bare: without its surroundings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, marks = _arrays(column_values(batch, "window"))
            places = _places(network.scores(np.where(marks == 1, codes, 0) if bare else codes, marks))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int32())], [*batch.schema.names, "place"])
    return windows.select("window", "kind", "fold").mapInArrow(run, "window binary, kind int, fold int, place int")


def _counted(scored: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, places and numbers of windows that share both, by place."""
    rows = sorted((r["place"], r["kind"], r["count"]) for r in scored.groupBy("place", "kind").count().collect())
    places, kinds, n = np.array(rows, int).reshape(-1, 3).T
    return kinds, places, n


def _lowest_found(places: np.ndarray, n: np.ndarray, missed: float) -> int:
    """The place below which no more than a share of `missed` of the windows lie. places: ascending."""
    if not len(n):
        return FARTHEST * STEPS + 1
    return int(places[np.searchsorted(np.cumsum(n), np.floor(missed * (n.sum() - 1)), side="right")])


def train_judge(windows: DataFrame) -> Judge | None:
    """Train on all labelled windows, if there are enough of both labels.

    Some of those without a label are secrets that no pattern finds. Those that look
    like secrets even without their surroundings are set aside first, so that the
    network does not learn to reject them. Networks that never saw them tell which.
    """
    secrets, others = windows.agg(F.count_if(F.col("kind") >= 0), F.count_if(F.col("kind") < 0)).first()
    if min(secrets, others) < LEAST_SECRETS:
        return None
    clear = []
    for fold, unseen in ((0, "fold > 0"), (1, "fold = 0")):
        first = train_network(windows.where(F.col("fold") == fold))
        scored = store_table(_with_places(windows.where(unseen), first, bare=True), "scored_windows")
        _, places, n = _counted(scored.where("kind >= 0"))
        # At 0, a string is as likely a secret as not.
        clear.append(scored.where((F.col("kind") >= 0) | (F.col("place") < min(_lowest_found(places, n, CLEAR), 0))))
    learned = clear[0].unionByName(clear[1])
    if learned.where("kind < 0").select(F.col("fold") == 2).distinct().count() < 2:
        learned = windows
    network = train_network(learned.where("fold < 2"))
    kinds, places, n = _counted(_with_places(learned.where("fold = 2"), network, bare=False))
    judge = Judge(network, *_calibrated(places / STEPS, kinds >= 0, n), 0.5)
    highest = min((judge.chances(np.array(_lowest_found(places[kinds == k], n[kinds == k], 1 - RECALL))) for k in set(kinds) - {-1}), default=0.5)
    # A few of the other strings are secrets themselves, so the greatest chance among them says little.
    alarms = judge.chances(np.array(_lowest_found(places[kinds < 0], n[kinds < 0], 1 - ALARMS)))
    judge.threshold = float(min(highest, max(0.5, np.nextafter(alarms, 1))))
    return judge


def _judged(judge: Judge | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                yield _digest(batch.slice(at, 2000).to_pylist(), judge)
    return run


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in sorted(spans, key=lambda s: (s[0], s[2])))


def _digest(rows: list[dict], judge: Judge | None) -> pa.RecordBatch:
    open_ = [(i, c) for i, r in enumerate(rows) for c in r["candidates"] if c["kind"] is None] if judge else []
    added: dict[int, list] = {}
    if open_:
        chances = judge.probabilities([c["windows"] for _, c in open_])
        ends = np.cumsum([len(c["windows"]) // WINDOW for _, c in open_])
        for (i, c), chance in zip(open_, np.maximum.reduceat(chances, np.concatenate([[0], ends[:-1]])), strict=True):
            if chance >= judge.threshold:
                added.setdefault(i, []).append((c["start"], c["end"], 3))
    out = []
    for i, r in enumerate(rows):
        spans = [(s["start"], s["end"], s["kind"]) for s in r["spans"]]
        counts = [sum(k == kind for _, _, k in spans) for kind in range(3)]
        out.append((r["doc_id"], *counts, hashlib.sha256(_joined(spans).encode()).hexdigest(), _joined(spans + added.get(i, [])),
                    len(added.get(i, []))))
    return pa.RecordBatch.from_arrays([pa.array(c) if j else pa.array(c, pa.int64()) for j, c in enumerate(zip(*out, strict=True))],
                                      [f.split()[0] for f in RESULT.split(", ")])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document.

    docs: doc_id and text; other columns are ignored. A NULL text counts as empty.
    Repeated rows each give a result, an empty table gives none. Long texts are
    scanned whole, and long candidates judged window by window.

    Returns per document: doc_id; n_assign, n_access and n_hex, the patterns'
    findings; base_sha256, the SHA-256 of them as kind:start:end, joined by commas;
    spans, all findings written likewise, with those that the network adds
    (network); n_network. Places count code points, ends are exclusive.
    """
    found = store_table(docs.select("doc_id", "text").mapInArrow(_scan, _FOUND), "candidates")
    judge = train_judge(store_table(labelled_windows(found), "windows"))
    return found.mapInArrow(_judged(judge), RESULT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in a folder's documents table."""
    return find_secrets(read_documents(spark, folder))
