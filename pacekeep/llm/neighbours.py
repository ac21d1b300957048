"""Nearest neighbours with a forest of sorted hash strings.

Each tree describes a vector by a string of bits, the sides of random planes that it lies on.  Close
vectors share long prefixes, so in the sorted strings of a tree the candidates for a query lie next
to it.  A query ascends in all trees together, towards shorter prefixes and more candidates.  At each
level the angle to the worst neighbour found so far tells how likely a closer vector has shared a
prefix of that length in none of the trees; the query stops once that is rarer than the wanted recall
allows.  A query that would have to ascend near the roots is compared with all vectors instead, so
recall depends neither on the size of the table nor on how the vectors are spread.

Vectors are dealt out in blocks that fit in memory, each with a whole forest over its vectors, and
every block sees every query.  Of rows with the same vector only as many as a result can name are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.sources.io import materialize

TREES = 32
#: Prefix lengths at which a query looks for candidates, ascending.
LEVELS = (24, 18, 13, 10)
RECALL = 0.95
#: Vector components in a block: at most, and at least if that gives up to ``SPREAD`` blocks to work on at once.
BLOCK = 1 << 23
SMALL_BLOCK = 1 << 18
SPREAD = 48
_GROUP = 64


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by cosine, other than itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a subset of its rows.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties to the smaller ``vec_id``.
    Rows with a null id, or a vector that is null, zero or holds a null or non-finite component, take no
    part.  Vectors are compared only with vectors of their own length.  Repeated ids count once.
    Each true neighbour is found with a probability of at least ``recall``; 1 compares all vectors.
    """
    vectors, queries = (_valid(rows).dropDuplicates(["vec_id"]) for rows in (vectors, queries))
    copies = Window.partitionBy("high", "low").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    wanted = materialize(queries.select("vec_id", "high", "low"), "neighbour-queries")
    rows = materialize(
        vectors.join(wanted.select("high", "low").distinct().withColumn("asked", F.lit(True)), ["high", "low"], "left").select(
            "vec_id", "embedding", "high", "low", (F.coalesce("asked", F.lit(False)) & (F.col("copy") == 1)).alias("asked")
        ),
        "neighbour-rows",
    )
    size = F.size("embedding")
    stored, asking = rows.agg(F.sum(size), F.sum(F.when(F.col("asked"), size))).first()
    blocks = max(-(-(stored or 0) // BLOCK), min(SPREAD, -(-(stored or 0) // SMALL_BLOCK)), 1)
    parts = max(-(-(asking or 0) // BLOCK), 1)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["vec_id", "embedding", "high", "low", size.alias("size")]
    indexed = rows.select(*columns, F.lit(False).alias("query"), own(blocks).alias("block"), each(parts).alias("part"))
    asked = rows.where("asked").select(*columns, F.lit(True).alias("query"), each(blocks).alias("block"), own(parts).alias("part"))
    found = (
        indexed.union(asked)
        .groupBy("size", "block", "part")
        .applyInArrow(lambda table: _search(table, k, recall), "high long, low long, vec_id long, score double")
    )
    nearest = Window.partitionBy("high", "low").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        wanted.withColumnRenamed("vec_id", "query_id")
        .join(found, ["high", "low"])
        .where("query_id != vec_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _valid(rows: DataFrame) -> DataFrame:
    kind = "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    embedding = F.col("embedding").cast(f"array<{kind}>")
    usable = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(embedding, lambda x: x != 0)
    plain = F.transform(embedding, lambda x: x + F.lit(0.0).cast(kind))  # -0.0 and 0.0 are the same component
    return (
        rows.where(F.col("vec_id").isNotNull() & usable)
        .select("vec_id", plain.alias("embedding"))
        .withColumns({"high": F.xxhash64("embedding"), "low": F.xxhash64(F.lit(1), "embedding")})
    )


def _search(table: pa.Table, k: int, recall: float) -> pa.Table:
    """The best rows of a block for each of its queries."""
    asking = table["query"]
    queries, rows = table.filter(asking), table.filter(pc.invert(asking))
    out = [[np.empty(0, np.int64)] * 3 + [np.empty(0)]]
    if len(queries) and len(rows):
        ids, unit, wanted = rows["vec_id"].to_numpy(), _unit(rows), _unit(queries)
        high, low = queries["high"].to_numpy(), queries["low"].to_numpy()
        for query, near in _candidates(unit, wanted, k, recall):
            score = (unit[near] * wanted[query]).sum(axis=1)
            order = np.lexsort((ids[near], -score))[: k + 1]
            repeat = np.full(len(order), 1)
            out.append([repeat * high[query], repeat * low[query], ids[near][order], score[order]])
    return pa.table([pa.array(np.concatenate(column)) for column in zip(*out, strict=True)], ["high", "low", "vec_id", "score"])


def _unit(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)  # squares of very large components would overflow
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return values


def _candidates(unit: np.ndarray, wanted: np.ndarray, k: int, recall: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``wanted``, rows of ``unit`` among which its nearest are."""
    most = min(4 * (k + 1), len(unit))
    left = np.arange(len(wanted))
    if recall < 1:
        hashes, own = _hashes(unit), _hashes(wanted)
        order = np.argsort(hashes, axis=1)
        hashes = np.take_along_axis(hashes, order, axis=1)
        for level in LEVELS:  # ascend
            shift = LEVELS[0] - level
            prefix = own[:, left] >> shift << shift
            first = np.stack([np.searchsorted(*tree) for tree in zip(hashes, prefix, strict=True)])
            last = np.stack([np.searchsorted(*tree) for tree in zip(hashes, prefix + (1 << shift), strict=True)])
            # A vector at this cosine or above is in some tree's range with the wanted probability.
            assured = np.cos(np.pi * (1 - (1 - (1 - recall) ** (1 / TREES)) ** (1 / level)))
            stay = np.ones(len(left), bool)
            for i in np.flatnonzero((last - first).sum(axis=0) > k):
                near = np.unique(np.concatenate([order[tree, first[tree, i] : last[tree, i]] for tree in range(TREES)]))
                if len(near) > k:
                    score = unit[near] @ wanted[left[i]]
                    best = np.argpartition(-score, k)
                    if score[best[k]] >= assured:
                        stay[i] = False
                        yield left[i], near
            left = left[stay]
    # Only groups of rows with the highest maxima can hold the best rows.
    groups = -(-len(unit) // _GROUP)
    padded = np.zeros((groups * _GROUP, unit.shape[1]))
    padded[: len(unit)] = unit
    for begin in range(0, len(left), 32):
        part = left[begin : begin + 32]
        scores = wanted[part] @ padded.T
        scores[:, len(unit) :] = -np.inf
        scores = scores.reshape(len(part), groups, _GROUP)
        few = min(most, groups)
        top = np.argpartition(-scores.max(axis=2), few - 1, axis=1)[:, :few]
        places = (top[:, :, None] * _GROUP + np.arange(_GROUP)).reshape(len(part), -1)
        scores = np.take_along_axis(scores, top[:, :, None], axis=1).reshape(len(part), -1)
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        yield from zip(part, np.take_along_axis(places, best, axis=1), strict=True)


def _hashes(unit: np.ndarray) -> np.ndarray:
    """The hash string of every vector in every tree, as whole numbers."""
    bits = LEVELS[0]
    planes = np.random.default_rng(unit.shape[1]).standard_normal((TREES, unit.shape[1], bits))
    return np.stack([(unit @ tree > 0) @ (1 << np.arange(bits)[::-1]) for tree in planes])
