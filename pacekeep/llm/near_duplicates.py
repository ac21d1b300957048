"""Near-duplicate documents by MinHash, odd sketches and an exact check.

1. Every document's set of word shingles gets 240 MinHash samples.  Documents with equal sets
   become one class at once, so thousands of copies cost one row each and no pairs.
2. Six samples at a time form a band; classes that agree on a band are candidates.  At a
   similarity of 0.8 all 40 bands differ with a probability of about 5e-6.
3. The samples are also folded into a 1024-bit parity map, an odd sketch.  The bits in which two
   sketches differ tell the number of differing samples, which rules out most chance candidates.
4. The similarity of the remaining pairs is computed on the full sets.

Within a band, members are compared with one of them only: its hub, the member that shares most bands
with others, which is usually the text that the others were copied from.  A group of close copies thus
stays linear.  Two members may also be linked while one of them is too far from the hub.  Both then
differ from the hub in many of the same shingles.  Those differences are short, so an index of the rarest
ones finds such pairs without comparing all members; see ``_around_hubs``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.llm.components import connected_components
from pacekeep.llm.lookups import look_up
from pacekeep.llm.words import lists, mix, runs_of, small_batches, words_of
from pacekeep.sources.io import materialize

SAMPLES = 240
PER_BAND = 6
SKETCH_BITS = 1024
_CHUNK = 2048
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))[:, None]
_FACTORS = (mix(np.arange(1001, SAMPLES + 1001, dtype=np.uint64)) | np.uint64(1))[:, None]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether the row is that document).  ASCII case is
    ignored.  A text with fewer words than a shingle is one shingle; null and blank texts have
    none and are linked with nothing.  Rows with a null ``doc_id`` take no part: they are kept, with
    a null component.  Rows with one ``doc_id`` are one document.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = materialize(
        docs.mapInArrow(
            lambda batches: _sign(batches, shingle_words),
            "doc_id long, n_shingles long, high long, low long, bands array<long>, sketch array<long>",
        ),
        "near-signed",
    )
    taking_part = signed.where("doc_id is not null and n_shingles > 0")
    classes = taking_part.groupBy("high", "low").agg(F.min("doc_id").alias("item"), F.count("*").alias("copies"))
    items = look_up(taking_part, classes, ["high", "low"]).where("doc_id = item")

    members = items.select("item", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(sizes, "band"), "near-members")
    reach = members.groupBy("item").agg(F.sum("size").alias("reach"))
    hubs = members.join(reach, "item").groupBy("band").agg(F.max(F.struct("reach", "item")).getField("item").alias("hub"))
    members = materialize(members.join(hubs, "band").select("item", "hub").distinct(), "near-hubs")
    sketches = items.select("item", "sketch")
    links = _links(_likely(members.select("item", F.col("hub").alias("other")), sketches, percent), docs, shingle_words, percent)
    components = materialize(connected_components(links), "near-components")

    settled = F.coalesce("component", "item").alias("component")
    unsettled = members.join(components, "item", "left").select("item", "hub", settled)
    rest = _around_hubs(unsettled, docs, shingle_words, percent)
    more = _links(_likely(rest, sketches, percent), docs, shingle_words, percent)
    if not more.isEmpty():
        components = materialize(connected_components(links.union(more)), "near-components")

    component = F.coalesce("component", "item").alias("component_id")
    labels = classes.join(components, "item", "left").select("high", "low", "copies", component)
    columns = ["doc_id", "n_shingles", "component_id"]
    alone = signed.where("doc_id is null or n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return (
        look_up(taking_part, labels, ["high", "low"])
        .select(columns)
        .union(alone.select(columns))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a document with a smaller id."""
    gone = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(materialize(gone, "near-gone"), "doc_id", "left_anti").select(*docs.columns)


def most_odd_bits(percent: int) -> int:
    """Differing sketch bits that a pair at the wanted similarity stays below (six deviations)."""
    differ = 1 - percent / 100
    samples = 2 * SAMPLES * differ + 12 * math.sqrt(SAMPLES * differ * (1 - differ))
    bits = SKETCH_BITS / 2 * (1 - math.exp(-2 * samples / SKETCH_BITS))
    return math.ceil(bits + 3 * math.sqrt(bits))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose odd sketches allow the wanted similarity."""
    pairs = pairs.where("item != other").select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b"))
    odd = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    return (
        pairs.distinct()
        .join(sketches.select(F.col("item").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("item").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .where(odd <= most_odd_bits(percent))
        .select("a", "b")
    )


def _around_hubs(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of different components around one hub that may be similar enough although one is not linked to the hub.

    Let a member of ``size`` shingles differ from its hub in ``differ`` shingles.  Two sets are similar enough
    if they differ from each other in at most (100 - percent) / (100 + percent) of their sizes' sum, so they
    must share at least half of ``need_1 + need_2`` differences (``need`` is scaled by 100 + percent).
    With the differences of each member in one order, rarest first, the first shared one must therefore have
    enough others after it (``room``).  Differences that only one member has are counted, not joined.
    """
    mixed = members.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = materialize(members.join(mixed.select("hub"), "hub"), "near-unsettled")
    pairs = members.where("item != hub").select(F.col("item").alias("a"), F.col("hub").alias("b"))
    apart = materialize(
        _with_texts(pairs, docs).mapInArrow(
            lambda batches: _differences(batches, shingle_words), "item long, hub long, size long, hub_size long, apart array<long>"
        ),
        "near-differences",
    )
    apart = apart.withColumn("differ", F.size("apart")).withColumn("need", F.expr(f"{100 + percent} * differ - {100 - percent} * size"))
    apart = apart.withColumn("far", F.expr(f"need > {100 - percent} * hub_size"))
    each = apart.withColumn("shingle", F.explode("apart")).drop("apart")
    shared = each.groupBy("hub", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    order = Window.partitionBy("hub", "item").orderBy(F.desc("holders"), "shingle")
    each = each.join(shared, ["hub", "shingle"]).withColumn("room", F.row_number().over(order))
    each = each.join(members, ["hub", "item"])
    first = each.where("far").where(f"{percent} * room >= {percent} * differ - {100 - percent} * size")
    second = each.where(f"{2 * (100 + percent)} * room >= need + {100 - percent} * hub_size")
    enough = f"{2 * (100 + percent)} * least(x.room, y.room) >= x.need + y.need"
    met = (F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle")) & F.expr(enough)
    once = F.expr("x.component != y.component and (not y.far or x.item < y.item)")
    return first.alias("x").join(second.alias("y"), met & once).select("x.item", F.col("y.item").alias("other"))


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` with the texts of both."""
    pairs = materialize(pairs, "near-pairs")
    wanted = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "near-wanted")
    texts = materialize(docs.join(wanted, "doc_id"), "near-texts")
    return pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )


def _links(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = _with_texts(pairs, docs)
    return materialize(both.mapInArrow(lambda batches: _compare(batches, shingle_words, percent), "a long, b long"), "near-links")


def _shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words = words_of(texts, lower=True)
    runs = runs_of(words.hashes, size)
    for begin, end in words.texts():
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        else:
            yield runs_of(words.hashes[begin:end], end - begin) if end > begin else words.hashes[:0]


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    n_bands, empty = SAMPLES // PER_BAND, np.zeros(0, np.uint64)
    for batch in small_batches(batches, "text"):
        counts, keys, bands, sketches = [], [], [], []
        for shingles in _shingles(batch.column("text"), size):
            counts.append(len(shingles))
            if not len(shingles):
                keys.append((0, 0))
                bands.append(empty)
                sketches.append(empty)
                continue
            keys.append((int(np.sum(mix(shingles))), int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1))))))
            samples = np.full(SAMPLES, ~np.uint64(0))
            for i in range(0, len(shingles), _CHUNK):
                samples = np.minimum(samples, ((shingles[i : i + _CHUNK] ^ _SEEDS) * _FACTORS).min(axis=1))
            numbered = mix(samples + _SEEDS[:, 0])
            bands.append(mix(numbered.reshape(n_bands, PER_BAND).sum(axis=1, dtype=np.uint64)))
            odd = np.bincount((numbered % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
            sketches.append(np.packbits(odd.astype(np.uint8)).view(np.uint64))
        keys = np.array(keys, np.uint64).view(np.int64).reshape(-1, 2)
        ends = lambda parts: np.cumsum([0, *map(len, parts)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(keys[:, 0].copy()),
                pa.array(keys[:, 1].copy()),
                lists(np.concatenate(bands), ends(bands)),
                lists(np.concatenate(sketches), ends(sketches)),
            ],
            ["doc_id", "n_shingles", "high", "low", "bands", "sketch"],
        )


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text_a", 1 << 20):
        same = []
        for a, b in zip(_shingles(batch.column("text_a"), size), _shingles(batch.column("text_b"), size), strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            same.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def _differences(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text_a", 1 << 20):
        sizes, apart = [], []
        for a, b in zip(_shingles(batch.column("text_a"), size), _shingles(batch.column("text_b"), size), strict=True):
            sizes.append((len(a), len(b)))
            apart.append(np.setxor1d(a, b, assume_unique=True))
        sizes = np.array(sizes, np.int64)
        differences = lists(np.concatenate(apart), np.cumsum([0, *map(len, apart)]))
        columns = [batch.column("a"), batch.column("b"), pa.array(sizes[:, 0].copy()), pa.array(sizes[:, 1].copy()), differences]
        yield pa.RecordBatch.from_arrays(columns, ["item", "hub", "size", "hub_size", "apart"])
