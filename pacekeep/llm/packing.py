"""Pack documents into training sequences of fixed length with little padding.

A document fills whole windows first; what is left of it is a short piece.  Which pieces go together
is planned once for the whole corpus: all combinations of two or three lengths that fill a
window are listed, and non-negative least squares finds how often to use each so that together they
use up the histogram of piece lengths.  Every task then follows the plan for its own share of the
pieces and packs the few that remain greedily, cutting where a window would stay open.

Only the histogram, one count for each length class, reaches Spark's driver, and no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.llm.tokens import encoder
from pacekeep.sources.io import shared_dir

WINDOW = 1024
CLASS = 8
END = b"\0\0\0\0"
_BLOCK_TOKENS = 4 << 20


def pack_documents(docs: DataFrame, rank_file: str, window: int = WINDOW) -> DataFrame:
    """Tokenise ``text`` and deal the tokens of all documents out to sequences of ``window`` tokens.

    ``rank_file`` is the path of a byte-level BPE rank file that every machine can read.  Each
    document is followed by token 0.  Returns one row per piece: ``doc_id``, ``start`` (in its
    document), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (in its sequence, without gaps).  Null and empty texts are the end token alone;
    repeated rows and null ids are packed like any others.  Other columns are ignored.
    """
    path = shared_dir(docs.sparkSession, "stages", "tokens", fresh=True)
    docs.select("doc_id", "text").mapInArrow(
        lambda batches: _tokenise(batches, rank_file), "doc_id long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    tokens = docs.sparkSession.read.parquet(path)
    rest = (F.length("ids") / 4).cast("long") % window
    counts = tokens.groupBy(F.ceil(rest / CLASS).cast("int").alias("size")).count().collect()
    plan = plan_combinations({row["size"]: row["count"] for row in counts if row["size"]}, -(-window // CLASS))
    return tokens.mapInArrow(
        lambda batches: _pack(batches, plan, window),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def plan_combinations(histogram: dict[int, int], full: int) -> list[tuple[tuple[int, ...], float]]:
    """How often to use each combination of up to three sizes that sum to ``full``.

    Returns the combinations in use with their repeats as a share of all pieces, frequent ones first.
    """
    combos = [(full,)]
    combos += [(a, full - a) for a in range(1, full // 2 + 1)]
    combos += [(a, b, full - a - b) for a in range(1, full // 3 + 1) for b in range(a, (full - a) // 2 + 1)]
    uses = np.zeros((full, len(combos)))
    for column, combo in enumerate(combos):
        for size in combo:
            uses[size - 1, column] += 1
    wanted = np.array([histogram.get(size, 0) for size in range(1, full + 1)], float)
    repeats = non_negative_least_squares(uses, wanted / max(1.0, wanted.sum()))
    order = np.argsort(-repeats, kind="stable")
    return [(combos[i], float(repeats[i])) for i in order if repeats[i] > 0]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest |a x - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= 1e-9:
            break
        active[gradient.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            solved[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (solved <= 1e-12)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - solved[below], 1e-300))
            x += step * (solved - x)
            active &= x > 1e-12
            x[~active] = 0
        x = solved
    return x


def _tokenise(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(rank_file).encode
    for batch in batches:
        for begin in range(0, batch.num_rows, 512):
            part = batch.slice(begin, 512)
            ids = [encode(text or "") + END for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _pack(batches: Iterator[pa.RecordBatch], plan: list, window: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's documents block by block; the last, open sequence moves on to the next block."""
    sequence = TaskContext.get().partitionId() << 32
    docs, size, open_pieces = [], 0, []
    for batch in batches:
        for doc in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            docs.append(doc)
            size += len(doc[1]) // 4
            if size >= _BLOCK_TOKENS:
                sequences, open_pieces = _pack_block(docs, open_pieces, plan, window)
                yield _pieces(sequences, sequence)
                sequence += len(sequences)
                docs, size = [], 0
    sequences, open_pieces = _pack_block(docs, open_pieces, plan, window)
    yield _pieces([*sequences, *[open_pieces][: bool(open_pieces)]], sequence)


def _pack_block(docs: list, pieces: list, plan: list, window: int) -> tuple[list, list]:
    """Full sequences, each a list of (doc, start, length), and the pieces of one that has room left."""
    sequences, pools = [], {}
    for doc in docs:
        length = len(doc[1]) // 4
        whole = length - length % window
        sequences += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            pools.setdefault(-(-(length - whole) // CLASS), []).append((doc, whole, length - whole))
    total = sum(map(len, pools.values()))
    for combo, share in plan:
        for _ in range(round(share * total)):
            if any(len(pools.get(size, ())) < combo.count(size) for size in combo):
                break
            sequences.append([pools[size].pop() for size in combo])
    room = window - sum(length for _, _, length in pieces)
    for size in sorted(pools, reverse=True):
        for doc, start, length in pools[size]:
            while length >= room:
                sequences.append([*pieces, (doc, start, room)])
                start, length, pieces, room = start + room, length - room, [], window
            if length:
                pieces = [*pieces, (doc, start, length)]
                room -= length
    return sequences, pieces


def _pieces(sequences: list, first: int) -> pa.RecordBatch:
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for (doc_id, ids), start, length in pieces:
            rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, number, offset))
            offset += length
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
