"""Remove long word sequences that an earlier document already holds.

Two suffixes with the same first ``length`` words are leaves below one deep node of the suffix tree of all
documents.  That tree is never built whole: suffixes are split into groups that fit in memory, so that
leaves below a deep node always meet.

1. A group is named by a short word run inside the first ``length`` words of a suffix, the one with the smallest
   hash.  Neighbouring suffixes mostly share it and travel as one stretch of words.  Groups seen in one document
   only hold no repeat and go no further.
2. Each other group becomes a tree of its own: its suffixes in order, where neighbours that agree in ``length``
   words lie below one deep node.  All but the smallest document of a node repeat it, and repeats of
   consecutive suffixes join into the longest possible ones.
3. A group beyond the size of a tree, such as a passage in a third of all documents, is split by all ``length``
   words instead of the short run.  Its groups then are deep nodes already, and all that matters is
   their smallest document, which is aggregated before the shuffle.

Exact copies of a whole text are settled first, by a digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.llm.lookups import look_up
from pacekeep.llm.words import lists, runs_of, small_batches, words_of
from pacekeep.sources.io import materialize

LENGTH = 50
BRANCH = 20
#: Words of all stretches in a group, up to which it becomes a tree in the memory of one task.
TREE_WORDS = 1 << 16
_LAST = (1 << 63) - 1
_EMPTY = hashlib.sha256(b"").hexdigest()


def remove_repeats(docs: DataFrame, length: int = LENGTH, tree_words: int = TREE_WORDS) -> DataFrame:
    """Cut every word that lies in a ``length``-word run also starting in a smaller ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the kept
    words joined by one space; null where nothing was removed, so that whole texts are not
    copied) and ``kept_sha256``.  Null texts have no words.  Rows with a null ``doc_id`` count as later
    than all others and are not compared among themselves; rows with one ``doc_id`` are parts of
    one document.  Other columns of ``docs`` are ignored.  ``tree_words`` bounds the memory of a task and
    changes no result.
    """
    docs = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("place"), F.col("text").cast("binary").alias("text")
    ).withColumn("digest", F.xxhash64(F.lit(length), "text"))
    described = materialize(
        docs.mapInArrow(
            lambda batches: _describe(batches, length),
            "doc_id long, place long, digest long, n_words long, sha256 string, branches array<long>, sizes array<long>",
        ),
        "repeats-described",
    )
    firsts = described.groupBy("digest", "sha256").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    described_firsts = look_up(described, firsts, ["digest", "sha256"]).where("place = first")

    branches = described_firsts.select("place", "digest", F.inline(F.arrays_zip("branches", "sizes"))).withColumnsRenamed(
        {"branches": "branch", "sizes": "size"}
    )
    shared = (
        branches.groupBy("branch")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"), F.sum("size").alias("words"))
        .where("low < high")
        .select("branch", (F.col("words") <= tree_words).alias("fits"))
    )
    marked = (
        branches.join(shared, "branch")
        .groupBy("place", "digest")
        .agg(
            F.collect_set(F.when(F.col("fits"), F.col("branch"))).alias("trees"),
            F.collect_set(F.when(~F.col("fits"), F.col("branch"))).alias("large"),
        )
    )
    suspects = materialize(
        docs.join(marked, ["place", "digest"]).select("place", "digest", "text", "trees", "large"), "repeats-suspects"
    )
    repeats = _repeats_in_trees(suspects, length).union(_repeats_in_large_groups(suspects, length))
    cut = (
        suspects.select("place", "digest", "text")
        .join(
            repeats.groupBy("place", "digest").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")),
            ["place", "digest"],
        )
        .mapInArrow(_cut, "place long, digest long, n_cut long, kept string, kept_sha256 string")
        .dropDuplicates(["place", "digest"])
    )
    whole_copy = (F.col("place") > F.col("first")) & (F.col("n_words") >= length)
    return (
        look_up(described.drop("branches", "sizes"), firsts, ["digest", "sha256"])
        .join(cut, ["place", "digest"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(whole_copy, F.col("n_words")).otherwise(F.coalesce("n_cut", F.lit(0))).alias("n_removed"),
            F.when(whole_copy, F.lit("")).otherwise(F.col("kept")).alias("kept"),
            F.when(whole_copy, F.lit(_EMPTY)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        )
    )


def _repeats_in_trees(suspects: DataFrame, length: int) -> DataFrame:
    """Repeats (``place``, ``digest``, ``begin``, ``end``) in the groups that fit in memory."""
    stretches = suspects.where(F.size("trees") > 0).mapInArrow(
        lambda batches: _stretches(batches, length), "branch long, place long, digest long, start int, words array<long>"
    )
    return (
        stretches.repartition("branch")
        .sortWithinPartitions("branch")
        .mapInArrow(lambda batches: _deep_nodes(batches, length), "place long, digest long, begin int, end int")
    )


def _repeats_in_large_groups(suspects: DataFrame, length: int) -> DataFrame:
    """Repeats in all other groups, whose suffixes are named by their first ``length`` words."""
    suffixes = materialize(
        suspects.where(F.size("large") > 0).mapInArrow(
            lambda batches: _suffixes(batches, length), "node long, place long, digest long, begin int"
        ),
        "repeats-suffixes",
    )
    nodes = (
        suffixes.groupBy("node")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"), F.count("*").alias("copies"))
        .where("low < high")
    )
    found = look_up(suffixes, materialize(nodes.drop("high"), "repeats-nodes"), ["node"]).where("place > low")
    return found.select("place", "digest", "begin", (F.col("begin") + length).alias("end"))


def _branches(hashes: np.ndarray, length: int) -> np.ndarray:
    """For every run of ``length`` words, the smallest hash among the short runs inside it."""
    low = runs_of(hashes, min(BRANCH, length))
    size, reach = 1, length - min(BRANCH, length) + 1
    while size * 2 <= reach:
        low = np.minimum(low[:-size], low[size:]) if len(low) > size else low[:0]
        size *= 2
    rest = reach - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if len(low) > rest else low[:0]


def _describe(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        words = words_of(batch.column("text"))
        low = _branches(words.hashes, length)
        branches, sizes, offsets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [0]
        for begin, end in words.texts():
            suffixes = low[begin : max(begin, end - length + 1)]
            own, at = np.unique(suffixes, return_inverse=True)
            branches.append(own)
            sizes.append(np.bincount(at, 1 + (length - 1) * _breaks(suffixes, length)).astype(np.int64))
            offsets.append(offsets[-1] + len(own))
        digests = [
            hashlib.sha256(b" ".join((text or b"").split())).hexdigest() for text in batch.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("place"),
                batch.column("digest"),
                pa.array(np.diff(words.first)),
                pa.array(digests, pa.string()),
                lists(np.concatenate(branches), np.array(offsets)),
                lists(np.concatenate(sizes), np.array(offsets)),
            ],
            ["doc_id", "place", "digest", "n_words", "sha256", "branches", "sizes"],
        )


def _breaks(branches: np.ndarray, length: int) -> np.ndarray:
    """Where a new stretch begins: at another group, and now and then in texts that repeat themselves for long."""
    new = np.arange(len(branches)) % (4 * length) == 0
    new[1:] |= branches[1:] != branches[:-1]
    return new


def _members(branches: np.ndarray, groups: pa.Scalar) -> np.ndarray:
    """Which suffixes belong to one of ``groups``."""
    return np.isin(branches, groups.values.to_numpy(zero_copy_only=False).view(np.uint64))


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring suffixes of one group as a stretch of word hashes, from the first one's start to the last one's end."""
    for batch in small_batches(batches, "text", 1 << 20):
        words = words_of(batch.column("text"))
        low = _branches(words.hashes, length)
        rows, starts, ends, branches = [], [], [], []
        for row, (begin, end) in enumerate(words.texts()):
            own = low[begin : max(begin, end - length + 1)]
            first = np.flatnonzero(_breaks(own, length))
            last = np.append(first[1:], len(own))
            member = _members(own[first], batch.column("trees")[row])
            rows.append(np.full(member.sum(), row))
            starts.append(begin + first[member])
            ends.append(begin + last[member] + length - 1)
            branches.append(own[first[member]])
        rows, starts, ends = map(np.concatenate, (rows, starts, ends))
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        taken = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(branches).view(np.int64)),
                batch.column("place").take(pa.array(rows)),
                batch.column("digest").take(pa.array(rows)),
                pa.array((starts - words.first[rows]).astype(np.int32)),
                lists(words.hashes[taken], offsets),
            ],
            ["branch", "place", "digest", "start", "words"],
        )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``branch``, cut between groups into tables of a few trees at most."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        branch = held.column("branch").to_numpy()
        sizes = np.cumsum(pc.list_value_length(held.column("words")).to_numpy())
        begin, done = 0, 0
        for end in np.flatnonzero(branch[1:] != branch[:-1]) + 1:
            if sizes[end - 1] - done > TREE_WORDS:
                yield held.slice(begin, end - begin)
                begin, done = end, sizes[end - 1]
        held = held.slice(begin)
    if held is not None and held.num_rows:
        yield held


def _deep_nodes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The longest repeats in each group, from the deep nodes of its tree."""
    for group in _whole_groups(batches):
        stretches = group.column("words").combine_chunks()
        sizes = pc.list_value_length(stretches).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes - length + 1)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
        at = (np.cumsum(sizes) - sizes)[row] + inner
        place = group.column("place").to_numpy()[row]

        hashes = stretches.flatten().to_numpy()
        paths = np.lib.stride_tricks.sliding_window_view(hashes, length)[at]
        order = np.argsort(paths.view(np.dtype((np.void, 8 * length))).ravel(), kind="stable")
        paths = paths[order]
        node = np.concatenate([[0], np.cumsum((paths[1:] != paths[:-1]).any(axis=1))])
        lowest = np.minimum.reduceat(place[order], np.flatnonzero(np.diff(node, prepend=-1)))
        again = np.zeros(len(row), bool)
        again[order] = place[order] > lowest[node]

        joined = again[1:] & again[:-1] & (row[1:] == row[:-1])
        first = np.flatnonzero(again & ~np.concatenate([[False], joined]))
        last = np.flatnonzero(again & ~np.concatenate([joined, [False]]))
        start = group.column("start").to_numpy()[row[first]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(place[first]),
                pa.array(group.column("digest").to_numpy()[row[first]]),
                pa.array((start + inner[first]).astype(np.int32)),
                pa.array((start + inner[last] + length).astype(np.int32)),
            ],
            ["place", "digest", "begin", "end"],
        )


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The suffixes of large groups, named by their first ``length`` words."""
    for batch in small_batches(batches, "text", 1 << 20):
        words = words_of(batch.column("text"))
        low, nodes = _branches(words.hashes, length), runs_of(words.hashes, length)
        for row, (begin, end) in enumerate(words.texts()):
            end = max(begin, end - length + 1)
            start = np.flatnonzero(_members(low[begin:end], batch.column("large")[row]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(nodes[begin:end][start].view(np.int64)),
                    pa.array(np.full(len(start), batch.column("place")[row].as_py())),
                    pa.array(np.full(len(start), batch.column("digest")[row].as_py())),
                    pa.array(start.astype(np.int32)),
                ],
                ["node", "place", "digest", "begin"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        counts, kept = [], []
        texts = zip(batch.column("text").to_pylist(), batch.column("begins"), batch.column("ends"), strict=True)
        for text, begins, ends in texts:
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, begins.values.to_numpy(zero_copy_only=False), 1)
            np.add.at(edges, ends.values.to_numpy(zero_copy_only=False), -1)
            stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
            counts.append(len(words) - len(stay))
            kept.append(b" ".join([words[i] for i in stay]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("place"),
                batch.column("digest"),
                pa.array(counts, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(text).hexdigest() for text in kept], pa.string()),
            ],
            ["place", "digest", "n_cut", "kept", "kept_sha256"],
        )
