"""Toxic texts by gradient-boosted trees over a few dense features, with calibrated scores.

The features describe insults, how closely they follow words that address somebody, capitals,
exclamation marks, and letters that were swapped or split to hide a word.  A short list of insults is
extended with words that the labelled texts show to be as telling.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.llm.characters import character_counts
from pacekeep.llm.words import IS_SPACE, hash_ranges, small_batches, words_of
from pacekeep.sources.io import materialize

SAMPLE_ROWS = 12000
#: Insults in the languages at hand.
INSULTS = """
arse arsehole asshole bastard bitch bullshit clown coward creep cretin crap cunt damn dickhead disgusting dumb dumbass
dumbfuck filth filthy fool freak fuck fucked fucker fucking garbage hate idiot idiotic idiots imbecile jerk liar loser losers
moron morons motherfucker pathetic pig prick retard retarded scum scumbag shit shithead shitty shut slut stupid suck sucks
trash twat ugly vermin vile wanker whore worthless
arschloch blödmann dreck dreckig dumm fotze hurensohn idioten missgeburt scheiße scheisse schlampe trottel verdammt wichser
connard connasse con crétin débile enculé imbécile merde ordure pute putain salaud salope
basura cabrón estúpido gilipollas hijoputa idiota imbécil maldito mierda pendejo puta puto
""".split()
SECOND_PERSON = """
you your yours yourself u ur du dich dir dein deine euch ihr tu toi te ton ta tes vous votre vos tú ti tuyo usted vosotros
""".split()
_NEAR = 6
_WINDOW = 16
#: Signs and digits that stand for letters.
_SWAPPED = dict(zip(b"013457@$", b"oieastas", strict=True))
FEATURES = 12


class ToxicityModel(NamedTuple):
    """The words counted as insults, the trees, and the map from tree scores to probabilities.

    Without trees every text scores ``share``, the toxic share of the labels.
    """

    insults: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _plain_letters() -> np.ndarray:
    """Each byte's letter in lower case; 0 for signs that only hide a word."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    for sign, letter in _SWAPPED.items():
        table[sign] = letter
    return table


_PLAIN = _plain_letters()


def plain_words(texts: pa.Array):
    """All words, their hashes with swapped letters restored and other signs left out, and whether that changed them."""
    words = words_of(texts)
    letters = _PLAIN[words.data]
    letters[IS_SPACE[words.data]] = 0
    kept = np.concatenate([[0], np.cumsum(letters > 0)])
    starts, ends = kept[words.starts], kept[words.ends]
    hashes = np.zeros(len(starts), np.uint64)
    some = ends > starts
    hashes[some] = hash_ranges(letters[letters > 0], starts[some], ends[some])
    counts = character_counts(words)
    # Signs at a word's end are punctuation; those inside, and digits among letters, hide it.
    last = words.data[np.maximum(words.ends - 1, 0)] if len(words.data) else np.zeros(0, np.uint8)
    signs = counts["digit"] + counts["symbol"] + counts["stop"] - (_PLAIN[last] == 0)
    return words, hashes, counts, (signs > 0) & (counts["lower"] + counts["upper"] > 0)


def _hashes(listed: list[str]) -> np.ndarray:
    return np.unique(plain_words(pa.array([" ".join(listed).encode()]))[1])


def text_features(texts: pa.Array, insults: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; zeros for a text without words."""
    words, hashes, counts, hidden = plain_words(texts)
    out = np.zeros((len(texts), FEATURES))
    insult, address = np.isin(hashes, insults), np.isin(hashes, _hashes(SECOND_PERSON))
    for row, (begin, end) in enumerate(words.texts()):
        if begin == end:
            continue
        n, hits, addressed = end - begin, np.flatnonzero(insult[begin:end]), np.flatnonzero(address[begin:end])
        own = {name: counts[name][begin:end] for name in ("upper", "lower", "shout", "stop", "symbol")}
        letters = max(1.0, own["upper"].sum() + own["lower"].sum())
        close = 0
        if len(hits) and len(addressed):
            at = np.searchsorted(addressed, hits)
            before, after = addressed[np.maximum(at - 1, 0)], addressed[np.minimum(at, len(addressed) - 1)]
            close = np.minimum(np.abs(hits - before), np.abs(after - hits)) <= _NEAR
        crowd = np.searchsorted(hits, hits + _WINDOW) - np.arange(len(hits))
        out[row] = (
            len(hits),
            100 * len(hits) / n,
            len(np.unique(hashes[begin:end][hits])),
            crowd.max(initial=0),
            np.sum(close),
            100 * len(addressed) / n,
            own["upper"].sum() / letters,
            100 * own["shout"].sum() / n,
            own["stop"].sum() / n,
            own["symbol"].sum() / n,
            hidden[begin:end][hits].sum(),
            np.log1p(n),
        )
    return out


def _features(docs: DataFrame, insults: np.ndarray, *more: str) -> DataFrame:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            features = text_features(batch.column("text"), insults)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(features) + 1) * FEATURES, pa.int32()), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", *more]).columns, flat], ["doc_id", *more, "values"])

    kinds = "".join(f", {name} double" for name in more)
    rows = docs.select("doc_id", *more, F.col("text").cast("binary").alias("text"))
    rows = rows.mapInArrow(described, f"doc_id long{kinds}, values array<double>")
    return rows.withColumn("features", array_to_vector("values")).drop("values")


def telling_words(docs: DataFrame, least_texts: int = 8, share: float = 0.7) -> np.ndarray:
    """Hashes of words most of whose texts (by ``label``) are toxic, seen in ``least_texts`` or more of them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, hashes, _, _ = plain_words(batch.column("text"))
            for label, (begin, end) in zip(batch.column("label").to_pylist(), words.texts(), strict=True):
                own = np.unique(hashes[begin:end]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), label))], ["word", "label"])

    rows = docs.select("label", F.col("text").cast("binary").alias("text")).mapInArrow(found, "word long, label double")
    rows = rows.where("word != 0").groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    rows = rows.where((F.col("toxic") >= least_texts) & (F.col("toxic") >= share * F.col("texts")))
    return rows.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1), at most ``sample_rows`` of them, drawn by hash.

    A quarter of them only calibrates the scores.  Rows with a null id or label are ignored.  If the others do
    not show both labels, there is nothing to tell apart and every text scores the toxic share (0 without labels).
    """
    chosen = labels.where("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = materialize(chosen.select("doc_id", F.col("label").cast("double").alias("label")), "toxicity-labels")
    sample = materialize(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    insults = np.union1d(_hashes(INSULTS), telling_words(sample.where(~aside)))
    rows = materialize(_features(sample, insults, "label").withColumn("aside", aside), "toxicity-features").coalesce(2)
    seen = {(row["aside"], row["label"]): row["count"] for row in rows.groupBy("aside", "label").count().collect()}
    share = sum(count for (_, label), count in seen.items() if label) / max(1, sum(seen.values()))
    if not seen.keys() >= {(False, 0.0), (False, 1.0)}:
        return ToxicityModel(insults, None, None, share)
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=7).fit(rows.where("not aside"))
    held = rows.where("aside") if any(aside for aside, _ in seen) else rows
    calibration = IsotonicRegression(featuresCol="score").fit(_tree_scores(held, trees).select("label", "score"))
    return ToxicityModel(insults, trees, calibration, share)


def _tree_scores(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("score", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, from its whole text; null counts as empty."""
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.share).alias("score"))
    rows = _tree_scores(_features(docs, model.insults), model.trees).select("doc_id", "score")
    rows = model.calibration.transform(rows)
    # The calibrated steps are flat; a trace of the tree score keeps the order within a step.
    return rows.select("doc_id", (0.99 * F.col("prediction") + 0.01 * F.col("score")).alias("score"))
