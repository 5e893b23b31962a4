"""Toxicity scores by logistic regression over hashed n-grams and skip-grams.

The weights are fitted by FTRL-proximal: every weight has its own learning
rate, and the L1 term keeps weights without clear evidence at exactly zero.
What remains is a small table of weights that every executor can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import LETTERS_DIGITS, Words, chunks, documents, lists, mix
from vigil.session import ship_package

#: Hashed features; the last one is the constant term.
FEATURES = 1 << 20
#: Labelled texts that the weights are fitted on, at most (about; drawn by a hash).
TRAINING_TEXTS = 20_000
PASSES = 6
RATE, SMOOTH, L2 = 2.0, 1.0, 0.01
#: The L1 term for one training text. It grows with the square root of their
#: number, as the chance sums do that it has to suppress.
L1_PER_ROOT = 0.085


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs around one word: the text of each feature, and the feature."""
    words = Words(texts, LETTERS_DIGITS, lower=True)
    h, text = words.hashes(), np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    owners, found = [text], [mix(h)]
    for gap, salt in ((1, 3), (2, 5)):
        same = text[gap:] == text[:-gap]
        owners.append(text[gap:][same])
        found.append(mix(h[:-gap] * np.uint64(salt) + h[gap:])[same])
    return np.concatenate(owners), (np.concatenate(found) % np.uint64(FEATURES - 1)).astype(np.int64)


@dataclass
class Ftrl:
    """FTRL-proximal state: per feature the shifted gradient sum and the squared gradient sum."""

    z: np.ndarray
    n: np.ndarray
    l1: float

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2))

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a text with the distinct features ``at``."""
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / RATE * w
        self.n[at] = n + slope * slope


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches):
        text, feature = text_features(table["text"])
        pairs = np.unique(text * FEATURES + feature)
        ends = np.searchsorted(pairs, np.arange(len(table) + 1) * FEATURES)
        yield pa.RecordBatch.from_arrays(
            [table["turn"].combine_chunks(), table["label"].combine_chunks(), lists((pairs % FEATURES).astype(np.int32), ends)],
            ["turn", "label", "features"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = [(turn, label, np.append(at.values.to_numpy(), FEATURES - 1)) for batch in batches for turn, label, at in
             zip(batch["turn"].to_pylist(), batch["label"].to_pylist(), batch["features"])]
    texts.sort(key=lambda x: x[:2])
    state = Ftrl(np.zeros(FEATURES), np.zeros(FEATURES), L1_PER_ROOT * len(texts)**0.5)
    for _ in range(PASSES):
        for _, label, at in texts:
            state.learn(at, label)
    w = state.weights()
    at = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["feature", "weight"])


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 training_texts: int = TRAINING_TEXTS, id_col: str = "doc_id") -> dict[int, float]:
    """Fit the weights on about ``training_texts`` of the labelled texts, drawn by a hash of id and text.

    So a large group of equal texts is drawn in proportion, not as a whole.

    Rows without a label are left out. Without labelled rows there are no weights.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(labelled[label_col].isNotNull()).select(
        labelled[id_col].alias("doc_id"), labelled[text_col].cast("string").alias("text"), (labelled[label_col] > 0).cast("int").alias("label"))
    share = min(1.0, training_texts / max(1, rows.count()))
    sample = rows.withColumn("turn", F.xxhash64("doc_id", "text")).where(F.pmod("turn", F.lit(1_000_003)) < share * 1_000_003)
    # One task fits the weights; its input is bounded by the size of the sample.
    weights = (sample.select("turn", "label", "text").mapInArrow(_featurize, "turn long, label int, features array<int>")
               .repartition(1).mapInArrow(_fit, "feature long, weight double"))
    return {r.feature: r.weight for r in weights.collect()}


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(FEATURES)
        dense[list(model.value)] = list(model.value.values())
        for table in chunks(batches):
            text, feature = text_features(table["text"])
            telling = dense[feature] != 0
            pairs = np.unique(text[telling] * FEATURES + feature[telling])  # each feature counts once per text
            total = np.bincount(pairs // FEATURES, dense[pairs % FEATURES], len(table)) + dense[-1]
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, weights: dict[int, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every text, 0 to 1, higher for likelier toxic.

    A null or empty text gets the score of the constant term alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    return documents(docs, id_col, text_col).mapInArrow(_score(model), "doc_id long, score double")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled two thirds that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    weights = fit_toxicity(docs.select("doc_id", "text").join(labels.where(~held_out), "doc_id"))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
