"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label: one garbled passage can spoil it.
Each passage is encoded by a small network; a gated attention weighs the passages, and the weighted
sum decides.  Weights and encoder are learned together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.llm.characters import character_counts
from pacekeep.llm.words import small_batches, words_of
from pacekeep.sources.io import materialize

PASSAGE_WORDS = 32
SAMPLE_ROWS = 6000
ACCEPT = 0.7
_HIDDEN = 12
_STEPS = 900
_BAGS = 256


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the first passage of every text (one more for the end).

    A text without words is one passage of zeros.
    """
    words = words_of(texts)
    sizes = np.diff(words.first)
    passages = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    if not len(words.hashes):
        return np.zeros((first[-1], 14)), first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - words.first[owner]
    passage = first[owner] + place // PASSAGE_WORDS
    total = lambda values: np.bincount(passage, values, minlength=first[-1])
    counts = character_counts(words)
    n, length = total(np.ones(len(owner))), words.ends - words.starts
    size = np.maximum(1, total(length))
    letters = np.maximum(1, total(counts["upper"] + counts["lower"]))
    grid = np.zeros((first[-1], PASSAGE_WORDS), np.uint64)
    grid[passage, place % PASSAGE_WORDS] = words.hashes
    grid.sort(axis=1)
    distinct = (np.diff(grid, axis=1, prepend=np.uint64(0)) != 0).sum(axis=1)
    repeated = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1]))
    capitals = (counts["upper"] > 1) & (counts["lower"] == 0)
    share = np.maximum(1, n)
    return np.stack(
        [
            total(counts["upper"]) / letters,
            *(10 * total(counts[name]) / size for name in ("digit", "stop", "shout", "bar", "symbol")),
            total(counts["other"]) / size,
            total(length) / share / 10,
            distinct / share,
            total(repeated) / share,
            total(capitals) / share,
            total(counts["symbol"] > 1) / share,
            np.log1p(n) / 4,
            (n > 0).astype(float),
        ],
        axis=1,
    ), first


class AttentionModel:
    """Encoder, gated attention and output of the bag classifier, with its training."""

    def __init__(self, n_features: int, seed: int = 7):
        draw = np.random.default_rng(seed).standard_normal
        shapes = {"encode": (n_features + 1, _HIDDEN), "look": (_HIDDEN, _HIDDEN), "gate": (_HIDDEN, _HIDDEN)}
        self.weights = {name: draw(shape) / np.sqrt(shape[0]) for name, shape in shapes.items()}
        self.weights |= {"attend": draw(_HIDDEN) / 4, "decide": draw(_HIDDEN) / 4, "bias": np.zeros(1)}
        self.center, self.scale = np.zeros(n_features), np.ones(n_features)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.column_stack([np.clip((x - self.center) / self.scale, -8, 8), np.ones(len(x))])
        h = np.tanh(x @ w["encode"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = (look * gate) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
        a = e / np.add.reduceat(e, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(z @ w["decide"] + w["bias"], -30, 30)))
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "z": z, "score": score, "bag": bag}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every bag."""
        return self._forward(x, first)["score"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, first)
        wrong = (f["score"] - labels) / len(labels)
        to_z = wrong[f["bag"]][:, None] * w["decide"]
        pull = (to_z * f["h"]).sum(axis=1)
        to_e = f["a"] * (pull - np.add.reduceat(f["a"] * pull, first[:-1])[f["bag"]])
        to_look = to_e[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
        to_gate = to_e[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        to_h = (f["a"][:, None] * to_z + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ to_h,
            "look": f["h"].T @ to_look,
            "gate": f["h"].T @ to_gate,
            "attend": to_e @ (f["look"] * f["gate"]),
            "decide": wrong @ f["z"],
            "bias": np.array([wrong.sum()]),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
        """Learn from bags of passages by Adam with a falling step size."""
        everything = np.concatenate(bags)
        self.center, self.scale = everything.mean(axis=0), everything.std(axis=0) + 0.05
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, _STEPS + 1):
            chosen = rng.integers(0, len(bags), _BAGS)
            first = np.cumsum([0, *(len(bags[i]) for i in chosen)])
            slopes = self._gradients(np.concatenate([bags[i] for i in chosen]), first, labels[chosen])
            for name, slope in slopes.items():
                slope = slope + 1e-4 * self.weights[name]
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                size = 0.02 * (1 - step / (_STEPS + 1)) / (1 - 0.9**step)
                self.weights[name] -= size * mean[name] / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AttentionModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1), at most ``sample_rows`` of them, drawn by hash.

    Rows with a null id or label are ignored.  Without any usable label, every score is 0.5 or near it.
    """
    chosen = labels.where("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = materialize(chosen.select("doc_id", F.col("label").cast("double").alias("label")), "quality-labels")
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(chosen, "doc_id")
        .mapInArrow(_bags, "doc_id long, label double, features array<double>")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    model = AttentionModel(passage_features(pa.array([b""]))[0].shape[1])
    if len(rows):
        model.fit([np.asarray(x).reshape(-1, len(model.center)) for x in rows["features"]], rows["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, from its whole text; null counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            score = model.score(*passage_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(scored, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: AttentionModel, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accept``, with all their columns."""
    schema = docs.schema

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            score = model.score(*passage_features(batch.column("text").cast(pa.binary())))
            yield batch.filter(pa.array(score >= accept))

    return docs.mapInArrow(accepted, schema)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        features, first = passage_features(batch.column("text"))
        flat = pa.ListArray.from_arrays(pa.array(first * features.shape[1], pa.int32()), pa.array(features.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), flat], ["doc_id", "label", "features"])
