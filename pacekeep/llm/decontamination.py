"""Find benchmark passages in documents, even where some words were changed.

Contiguous word runs miss a passage with a substitution in every run.  Spaced seeds look only at the
marked positions of a few fixed masks, so a changed word in a gap does no harm.  Seeds of
benchmark items and documents are joined by hash; each hit fixes how the two texts line up, and the
words around it are then compared position by position.

Documents yield a row only where a seed passes a filter that has three bits for each of the benchmark's
seeds, so a growing corpus ships hits, not positions.  The filter grows with the benchmark up to 4 MB; with
more than some two million seeds it lets more positions pass, but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.llm.words import lists, mix, small_batches, words_of
from pacekeep.sources.io import materialize

#: 1: the word counts, 0: any word may stand here.
MASKS = ("11111", "1101011", "11001101", "101100011")
#: Items under ``SHORT`` words with a changed word may hold none of those masks, but hold one of these.
LIGHT_MASKS = ("1111", "10111", "11011", "11101")
SHORT = 8
WINDOW = 20
PERCENT = 80
#: The filter's size as a power of two: at least, and at most.
FILTER_BITS = (16, 25)
_BITS_PER_SEED = 16
#: Where in a seed's hash each of its three places in the filter begins.
_SHIFTS = (0, 19, 38)
_SPAN = max(map(len, MASKS))
_REACH = WINDOW + _SPAN


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    A document holds an item if the two line up such that, in some window of 20 words (or the whole
    item, if shorter), at least 80 percent of the words agree, ASCII case aside.  Returns one row
    per document and item: ``doc_id``, ``item_id``, ``matched_words`` (most in a window),
    ``window_words`` and ``doc_word`` (the first position of such a window in the document).
    Items under five words are too short to tell from chance and match nothing; null texts and rows
    with null ids match nothing either.  Repeated rows give the same findings once.
    """
    seeds = materialize(
        benchmark.where("item_id is not null")
        .select(F.col("item_id").alias("id"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(lambda batches: _seeds(batches, None, MASKS + LIGHT_MASKS), _SEED_SCHEMA),
        "benchmark-seeds",
    )
    masks = MASKS if seeds.where(F.col("length") < SHORT).isEmpty() else MASKS + LIGHT_MASKS
    known = docs.sparkSession.sparkContext.broadcast(_seed_filter(seeds.select("seed")))
    hits = (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(lambda batches: _seeds(batches, known, masks), _SEED_SCHEMA)
    )
    hits = hits.select(F.col("id").alias("doc_id"), "seed", F.col("at").alias("doc_at"), F.col("around").alias("doc_around"))
    seeds = seeds.select(F.col("id").alias("item_id"), "seed", F.col("length").alias("item_length"), F.col("around").alias("item_around"))
    return (
        hits.join(seeds, "seed")
        .mapInArrow(_verify, "doc_id long, item_id long, matched_words int, window_words int, doc_word int")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched_words", "window_words", (-F.col("doc_word")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", "best.matched_words", "best.window_words", (-F.col("best.before")).alias("doc_word"))
    )


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit array in which all places of all seeds are set; at most 2 ** 25 places reach Spark's driver."""
    least, most = FILTER_BITS
    bits = min(max(int(seeds.count() * _BITS_PER_SEED).bit_length(), least), most)
    places = F.array(*[F.shiftright("seed", shift).bitwiseAND((1 << bits) - 1).cast("int") for shift in _SHIFTS])
    marked = np.zeros(1 << bits, bool)
    marked[seeds.select(F.explode(places).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)] = True
    return np.packbits(marked, bitorder="little")


def _passes(known: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Which seeds have all their places set in the filter."""
    last, found = np.uint64(8 * len(known) - 1), np.arange(len(seeds))
    for shift in _SHIFTS:
        place = seeds[found] >> np.uint64(shift) & last
        found = found[known[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``."""
    found = materialize(find_benchmark_passages(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


_SEED_SCHEMA = "id long, seed long, at int, length int, around array<int>"


def _seeds(batches: Iterator[pa.RecordBatch], known, masks: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Each seed with the words around it; of documents, only seeds that the filter ``known`` has.

    Without a filter the texts are benchmark items: those under five words have no seeds, and light masks
    apply to short ones only.
    """
    for batch in small_batches(batches, "text"):
        words = words_of(batch.column("text"), lower=True)
        hashes = words.hashes
        owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        seeds, places = [], []
        for number, mask in enumerate(masks):
            count = max(0, len(hashes) - len(mask) + 1)
            seed = np.full(count, number, np.uint64)
            for i, used in enumerate(mask):
                if used == "1":
                    seed = seed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
                    seed ^= seed >> np.uint64(29)
            seed = mix(seed)
            place = np.flatnonzero(owner[:count] == owner[len(mask) - 1 :][:count]) if count else np.zeros(0, int)
            if known is None:
                length = np.diff(words.first)[owner[place]]
                place = place[(length >= len(MASKS[0])) & ((length < SHORT) | (mask in MASKS))]
            else:
                place = place[_passes(known.value, seed[place])]
            seeds.append(seed[place])
            places.append(place)
        place = np.concatenate(places)
        own = owner[place]
        short = np.maximum(hashes >> np.uint64(32), 1).astype(np.uint32).view(np.int32)  # 0: no word
        around = np.zeros((len(place), 2 * _REACH), np.int32)
        for i in range(2 * _REACH):
            at = place + i - _REACH
            inside = (at >= words.first[own]) & (at < words.first[own + 1])
            around[inside, i] = short[at[inside]]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(own)),
                pa.array(np.concatenate(seeds).view(np.int64)),
                pa.array((place - words.first[own]).astype(np.int32)),
                pa.array(np.diff(words.first)[own].astype(np.int32)),
                lists(around.ravel(), np.arange(len(place) + 1) * 2 * _REACH),
            ],
            ["id", "seed", "at", "length", "around"],
        )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * _REACH)
        doc, item = flat("doc_around"), flat("item_around")
        agree = np.cumsum(np.pad((doc == item) & (item != 0), ((0, 0), (1, 0))), axis=1)
        window = np.minimum(batch.column("item_length").to_numpy(), WINDOW)
        starts = np.arange(2 * _REACH + 1)
        ends = np.minimum(starts + window[:, None], 2 * _REACH)
        matched = np.take_along_axis(agree, ends, axis=1) - agree
        best = matched.argmax(axis=1)
        most = matched[np.arange(len(best)), best]
        first = batch.column("doc_at").to_numpy() + best - _REACH
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("item_id"),
                pa.array(most.astype(np.int32)),
                pa.array(window.astype(np.int32)),
                pa.array(np.maximum(first, 0).astype(np.int32)),
            ],
            ["doc_id", "item_id", "matched_words", "window_words", "doc_word"],
        ).filter(pa.array(100 * most >= PERCENT * window))
