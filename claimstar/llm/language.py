"""Identify the language of whole texts in two steps.

Linear support vector machines first tell language families apart. Within the
winning family, one machine per pair of languages separates the close
relatives. Texts are described by their letter pairs and triples, hashed into a
fixed number of slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.llm.text import column_values, read_documents, text_or_empty

SLOTS = 1 << 12
#: Labelled texts per language that the machines are trained on.
SAMPLE_PER_LANGUAGE = 300
UNDETERMINED = "und"

#: Languages of the larger European and Asian families, by ISO 639-1 code. A
#: language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "semitic": ["ar", "he", "mt"],
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


@lru_cache(1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 for anything but a letter."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (ch := chr(c)).isalpha():
            out[c] = ord(ch.lower()[0])
    return out


def describe(text: str) -> np.ndarray | None:
    """Unit-length vector of a text's letter pairs and triples; None without a letter."""
    if not text:
        return None
    points = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    if not points.any():
        return None
    points = np.concatenate([[0], points, [0]]).astype(np.uint32)
    pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + points[2:]
    counts = np.zeros(SLOTS)
    for grams in (pairs, triples):
        counts += np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(20), minlength=SLOTS)
    # A run of other characters tells nothing about the language.
    counts[0] = 0
    out = np.sqrt(counts).astype(np.float32)
    return out / max(np.sqrt((out * out).sum()), 1e-9)


def train_machine(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss; y is +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = ahead = np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (balance * y * slack))
        ahead = new + (step - 1) / (step + 2) * (new - w)
        w = new
    return w.astype(np.float32)


class LanguageModel:
    """Machines between families and between the languages of each family."""

    def __init__(self, vectors: np.ndarray, languages: list[str]):
        families = [family_of(x) for x in languages]
        self.families = self._machines(vectors, families)
        self.members = {}
        for family in self.families[0]:
            rows = [i for i, f in enumerate(families) if f == family]
            self.members[family] = self._machines(vectors[rows], [languages[i] for i in rows])

    @staticmethod
    def _machines(vectors: np.ndarray, labels: list[str]):
        names, own = sorted(set(labels)), np.array(labels)
        pairs = list(combinations(range(len(names)), 2))
        weights = []
        for a, b in pairs:
            rows = (own == names[a]) | (own == names[b])
            weights.append(train_machine(vectors[rows], np.where(own[rows] == names[a], 1.0, -1.0)))
        return names, pairs, np.array(weights, np.float32).reshape(len(pairs), SLOTS + 1)

    @staticmethod
    def _vote(machines, vector: np.ndarray) -> tuple[str, float]:
        """The label with most votes (then the larger margins) and the
        probability of its weakest win."""
        names, pairs, weights = machines
        if not pairs:
            return names[0], 1.0
        margins = weights[:, :-1] @ vector + weights[:, -1]
        votes, weakest = [[0, 0.0] for _ in names], [np.inf] * len(names)
        for (a, b), m in zip(pairs, margins.tolist()):
            votes[a if m >= 0 else b][0] += 1
            for k, own in ((a, m), (b, -m)):
                votes[k][1] += own
                weakest[k] = min(weakest[k], own)
        best = max(range(len(names)), key=lambda k: (votes[k], -k))
        return names[best], float(1 / (1 + np.exp(-3 * weakest[best])))

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its probability; `und` and 0 for a text without letters."""
        vector = describe(text)
        if vector is None or not self.families[0]:
            return UNDETERMINED, 0.0
        family, p = self._vote(self.families, vector)
        language, q = self._vote(self.members[family], vector)
        return language, p * q


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(lang, v.tobytes()) for lang, text in zip(column_values(batch, "lang"), column_values(batch, "text"))
                 if (v := describe(text)) is not None]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                          pa.array([x[1] for x in found], pa.binary())], ["lang", "vector"])


def train_languages(docs: DataFrame, usable: Column, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on at most `sample` texts of each language, among rows where
    `usable` holds. Only their fixed-size vectors reach the driver."""
    labelled = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(by_language))
              .filter(F.col("place") <= sample).select("doc_id").distinct())
    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
            .select("lang", "text").mapInArrow(_describe_batches, "lang string, vector binary").collect())
    rows.sort(key=lambda r: (r["lang"], bytes(r["vector"])))
    vectors = np.array([np.frombuffer(r["vector"], np.float32) for r in rows], np.float32).reshape(len(rows), SLOTS)
    return LanguageModel(vectors, [r["lang"] for r in rows])


def held_out() -> Column:
    """Documents that are kept out of training: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Predict the language of whole texts from the text alone.

    Returns one row per input row: doc_id, lang_pred and score (0 to 1).
    lang_pred is one of the languages that the model has learned, or `und` with
    score 0 where the text is NULL or has no letter, or no language was learned.
    Without a model, one is trained on the rows that are not held out.
    """
    model = model or train_languages(docs, ~held_out())

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in column_values(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(predicted, "doc_id long, lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_documents(spark, folder)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
