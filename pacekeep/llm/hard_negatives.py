"""Hard negatives for contrastive training: rows of other labels almost as close to an anchor as its positives.

Vectors are dealt out in blocks that fit in memory, and each block is an inverted multi-index: one codebook
for the first half of the components and one for the second; each pair of codewords is a cell.  An anchor's
score with any row of a cell is at most the sum of two half scores, each the codeword's score plus the
anchor's length times the codeword's radius.  A heap yields the cells by falling bounds, and the search of a
block ends when no cell left can hold a better row.  So results are exact, whatever the codebooks.

Anchors with equal vectors and labels are searched once, and of rows with equal vectors and labels only as
many are indexed as a result can name.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.sources.io import materialize

STEPS = 256
#: Vector components in a block: at most, and at least if that gives up to ``SPREAD`` blocks to work on at once.
BLOCK = 1 << 23
SMALL_BLOCK = 1 << 18
SPREAD = 48
#: Rows of a block from which its codebooks are learned; every row is indexed.
CODEBOOK_SAMPLE = 4096
_CELL_ROWS = 64
_KEY = ["high", "low", "label"]


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, steps: int = STEPS
) -> DataFrame:
    """For each row of ``anchors`` and each of its nearest ``positives``, the nearest rows of other labels in reach.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a subset of its rows.  Entries count in whole
    steps of 1/``steps``, and a score is the inner product in these steps; ties go to the smaller ``vec_id``.  Positives
    are the first other rows of the anchor's label.  A negative's score is at most the positive's and at least
    ``least_percent`` of it.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives in reach gives no row.

    Rows with a null id, label or vector, or a null or non-finite entry, take no part.  Vectors are compared only with
    vectors of their own length.  Of rows with the same id the one with the smallest label and vector counts.  Scores are
    exact below 2^53.
    """
    first = F.min(F.struct("label", "x")).alias("row")
    rows, asking = (_usable(table, steps).groupBy("vec_id").agg(first).select("vec_id", "row.*") for table in (vectors, anchors))
    keyed = {"high": F.xxhash64("x"), "low": F.xxhash64(F.lit(1), "x")}
    most = max(positives, negatives) + 1
    copies = Window.partitionBy(*_KEY).orderBy("vec_id")
    indexed = materialize(
        rows.withColumns(keyed).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("copy"),
        "negatives-rows",
    )
    asking = materialize(asking.withColumns(keyed), "negatives-anchors")
    questions = asking.groupBy(*_KEY).agg(F.first("x").alias("x"))

    same = _search(indexed, questions.withColumn("limits", F.lit(None).cast("array<bigint>")), positives + 1, None)
    same = materialize(same.select(*_KEY, F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = same.groupBy(*_KEY).agg(F.sort_array(F.collect_set("positive_score")).alias("limits"))
    other = _search(indexed, questions.join(limits, _KEY), negatives, least_percent)
    found = other.groupBy(*_KEY, F.col("limit").alias("positive_score")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("behind"), "vec_id"))).alias("found")
    )

    pairs = asking.select(F.col("vec_id").alias("anchor_id"), *_KEY).join(same, _KEY).where("anchor_id != positive_id")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = pairs.withColumn("place", place).where(F.col("place") <= positives)
    return (
        pairs.join(found, [*_KEY, "positive_score"])
        .select("anchor_id", "positive_id", "positive_score", F.posexplode("found").alias("place", "negative"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("place") + 1).alias("rank"),
            F.col("negative.vec_id").alias("negative_id"),
            "positive_score",
            (-F.col("negative.behind")).alias("negative_score"),
        )
    )


def _usable(rows: DataFrame, steps: int) -> DataFrame:
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)
    return rows.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("x"))


def _search(indexed: DataFrame, questions: DataFrame, most: int, least_percent: int | None) -> DataFrame:
    """The best ``most`` rows for each question and limit, over all blocks.

    Without ``least_percent`` these are rows of the question's own label, and the limit is null.
    """
    size = F.size("x")
    stored = indexed.agg(F.sum(size)).first()[0] or 0
    asked = questions.agg(F.sum(size)).first()[0] or 0
    blocks = max(-(-stored // BLOCK), min(SPREAD, -(-stored // SMALL_BLOCK)), 1)
    parts = max(-(-asked // BLOCK), 1)

    def own(*key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = [*_KEY, "x", size.alias("size")]
    no_limits = F.lit(None).cast("array<bigint>").alias("limits")
    dealt = indexed.select(*columns, no_limits, "vec_id", own("vec_id", count=blocks).alias("block"), each(parts).alias("part"))
    no_id = F.lit(None).cast("long").alias("vec_id")
    asked_rows = questions.select(*columns, "limits", no_id, each(blocks).alias("block"), own(*_KEY, count=parts).alias("part"))
    found = (
        dealt.union(asked_rows)
        .groupBy("size", "block", "part")
        .applyInArrow(
            lambda table: _search_block(table, most, least_percent),
            "high long, low long, label long, limit long, vec_id long, score long",
        )
    )
    best = Window.partitionBy(*_KEY, "limit").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).drop("place")


def _search_block(table: pa.Table, most: int, least_percent: int | None) -> pa.Table:
    rows, asked = table.filter(pc.is_valid(table["vec_id"])), table.filter(pc.is_null(table["vec_id"]))
    out = []
    if len(rows) and len(asked):
        index = MultiIndex(_matrix(rows), rows["label"].to_numpy(), rows["vec_id"].to_numpy())
        keys = zip(*(asked[name].to_pylist() for name in [*_KEY, "limits"]), strict=True)
        for query, (high, low, label, limits) in zip(_matrix(asked), keys, strict=True):
            if least_percent is None:
                results = {None: index.nearest(query, most, lambda labels, own=label: labels == own)}
            else:
                results = index.windows(query, most, label, limits, least_percent)
            out += [(high, low, label, limit, *row) for limit, found in results.items() for row in found]
    columns = zip(*out, strict=True) if out else [[]] * 6
    return pa.table([pa.array(column, pa.int64()) for column in columns], [*_KEY, "limit", "vec_id", "score"])


def _matrix(table: pa.Table) -> np.ndarray:
    return table["x"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)


class MultiIndex:
    """Rows by the codewords of both halves of their vectors."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        words = max(1, int((len(x) / _CELL_ROWS) ** 0.5))
        self._middle = x.shape[1] // 2
        halves = x[:, : self._middle], x[:, self._middle :]
        self._books = [_codebook(half, words) for half in halves]
        cells = self._books[0][2] * len(self._books[1][0]) + self._books[1][2]
        order = np.argsort(cells, kind="stable")
        self._x, self._labels, self._ids = x[order], labels[order], ids[order]
        self._longest = np.linalg.norm(x, axis=1).max()
        self._starts = np.searchsorted(cells[order], np.arange(len(self._books[0][0]) * len(self._books[1][0]) + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """All cells with rows as (bound on their scores, begin, end), the highest bound first."""
        bounds, orders = [], []
        for half, (words, radii, _) in zip((query[: self._middle], query[self._middle :]), self._books, strict=True):
            bound = words @ half + np.linalg.norm(half) * radii
            order = np.argsort(-bound)
            bounds.append(bound[order].tolist())
            orders.append(order.tolist())
        (left, right), columns = bounds, len(bounds[1])
        # Each left codeword has one entry, its best right codeword not yet visited.
        heap = [(-(left[0] + right[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-(left[i + 1] + right[0]), i + 1, 0))
            if j + 1 < columns:
                heapq.heappush(heap, (-(left[i] + right[j + 1]), i, j + 1))
            cell = orders[0][i] * columns + orders[1][j]
            begin, end = self._starts[cell], self._starts[cell + 1]
            if begin < end:
                yield -bound, begin, end

    def _scored(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Rows and their scores in growing portions, each with a bound on the scores of all later ones."""
        portion, size, enough = [], 0, 4 * _CELL_ROWS
        slack = 1.0 + 1e-12 * np.linalg.norm(query) * self._longest  # for rounding in the bounds
        for bound, begin, end in self.cells(query):
            if size >= enough:
                rows = np.concatenate(portion)
                yield bound + slack, rows, self._x[rows] @ query
                portion, size, enough = [], 0, 2 * enough
            portion.append(np.arange(begin, end))
            size += end - begin
        rows = np.concatenate(portion)
        yield -np.inf, rows, self._x[rows] @ query

    def nearest(self, query: np.ndarray, most: int, wanted: Callable[[np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
        """The best ``most`` (vec_id, score) among rows whose label is ``wanted``."""
        best = np.empty(0, np.int64), np.empty(0)
        for later, rows, scores in self._scored(query):
            chosen = wanted(self._labels[rows])
            best = _best(*best, self._ids[rows[chosen]], scores[chosen], most)
            if len(best[1]) == most and best[1][-1] > later:
                break
        return [(int(i), int(s)) for i, s in zip(*best, strict=True)]

    def windows(self, query: np.ndarray, most: int, label: int, limits: list[int], percent: int) -> dict[int, list]:
        """For each limit, the best ``most`` rows of other labels with at most that score and ``percent`` of it at least."""
        best = {limit: (np.empty(0, np.int64), np.empty(0)) for limit in limits if limit >= 0}
        open_limits = set(best)
        for later, rows, scores in self._scored(query) if best else ():
            other = (self._labels[rows] != label) & (100 * scores >= percent * min(best)) & (scores <= max(best))
            ids, scores = self._ids[rows[other]], scores[other]
            for limit in list(open_limits):
                inside = (100 * scores >= percent * limit) & (scores <= limit)
                best[limit] = found = _best(*best[limit], ids[inside], scores[inside], most)
                if 100 * later < percent * limit or (len(found[1]) == most and found[1][-1] > later):
                    open_limits.remove(limit)
            if not open_limits:
                break
        return {limit: [(int(i), int(s)) for i, s in zip(*found, strict=True)] for limit, found in best.items()}


def _best(ids: np.ndarray, scores: np.ndarray, more_ids: np.ndarray, more_scores: np.ndarray, most: int) -> tuple:
    if len(more_scores) > 8 * most:  # leave out what is clearly too low before sorting
        least = np.partition(more_scores, len(more_scores) - most)[len(more_scores) - most]
        high = more_scores >= least
        more_ids, more_scores = more_ids[high], more_scores[high]
    ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more_scores])
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def _codebook(half: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords, the distance of each to its farthest row, and the codeword of every row."""
    draw = np.random.default_rng(len(half))
    sample = half[draw.choice(len(half), min(len(half), CODEBOOK_SAMPLE), replace=False)]
    centres = sample[draw.choice(len(sample), min(words, len(sample)), replace=False)]
    for _ in range(4):
        nearest = _nearest(sample, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    nearest = _nearest(half, centres)
    radii = np.zeros(len(centres))
    np.maximum.at(radii, nearest, np.linalg.norm(half - centres[nearest], axis=1))
    return centres, radii, nearest


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            ((centres**2).sum(axis=1) - 2 * rows[begin : begin + 4096] @ centres.T).argmin(axis=1)
            for begin in range(0, len(rows), 4096)
        ]
    )
