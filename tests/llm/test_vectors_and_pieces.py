import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pacekeep.llm.hard_negatives import MultiIndex, mine_hard_negatives
from pacekeep.llm.pieces import decode_pieces, encode_pieces, merge_encoder
from pacekeep.llm.queries import piece_model, sentence_pieces, whitened_vectors
from pacekeep.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten
from tests.llm.corpus import awkward, documents

VECTORS = "vec_id long, embedding array<float>, label int, x string, high double"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "", None) for i, v, label in rows], VECTORS)


def drawn(count: int, size: int = 6, seed: int = 1) -> list:
    """Rows around a few centres, with copies, and others that hold nothing usable."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((4, size)) * np.linspace(1, 0.3, size)
    rows = [(i, (centres[i % 4] + 0.4 * draw.standard_normal(size)).tolist(), i % 3) for i in range(count)]
    rows += [(count + i, rows[5][1], i % 2) for i in range(30)]  # a frequent vector under two labels
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size, []]
    return rows + [(2 * count + i, v, 1) for i, v in enumerate(odd)]


# --- pieces -------------------------------------------------------------------


def test_ids_and_texts_equal_those_of_the_library(spark):
    rows = [*awkward(), (30, "  two  spaces \t\n▁ and <s> </s> <0x41> ▁▁"), (31, "世界 ﬁ 🙂\0é"), (32, "1234567 " * 9)]
    model = SentencePieceProcessor(model_file=piece_model())
    encoded = encode_pieces(documents(spark, rows), piece_model())
    found = Counter((row.doc_id, tuple(row.ids), row.text) for row in decode_pieces(encoded, piece_model()).collect())
    expected = Counter()
    for doc, text in rows:
        ids = model.encode(text or "", add_eos=True)
        expected[doc, tuple(ids), model.decode(ids)] += 1
    assert found == expected
    assert encode_pieces(documents(spark, []), piece_model()).count() == 0


def test_texts_without_spaces_are_encoded_like_any_others():
    encoder, draw = merge_encoder(piece_model()), random.Random(3)
    texts = ["".join(draw.choice(letters) for _ in range(size)) for letters in ("aeinrst", "the", "a", "é世th\n1▁ ") for size in (1, 9, 60, 30000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == encoder.library.encode(text)


def test_digests_of_pieces(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    model = SentencePieceProcessor(model_file=piece_model())
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = sentence_pieces(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for row in found.collect():
        ids = model.encode(texts.pop(row.doc_id), add_eos=True)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (" ".join(map(str, ids)), model.decode(ids))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
    assert not texts


# --- whitening ----------------------------------------------------------------


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rows = drawn(200)
    found = defaultdict(dict)
    for row in whiten(vectors(spark, rows), components=3).collect():
        found[row.vec_id][row.component] = row
    usable = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    fit = np.unique(list(usable.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert found.keys() == usable.keys()
    for component in (1, 2, 3):
        expected = np.array([(x - total / n) @ directions[:, -component] / values[-component] ** 0.5 for x in usable.values()])
        own = np.array([found[i][component].whitened for i in usable])
        assert np.allclose(own, expected, atol=1e-9) or np.allclose(own, -expected, atol=1e-9)
        assert found[0][component].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
    for i, x in usable.items():
        assert (found[i][1].n, found[i][1].deviation) == (n, int(((n * x - total) ** 2).sum()))
    assert found[0][1].identity_error < 1e-9


def test_few_or_equal_vectors_have_no_directions(spark):
    assert whiten(vectors(spark, [])).count() == 0
    assert whiten(vectors(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, None, 0)])).count() == 0
    line = whiten(vectors(spark, [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (2, [2.0, 4.0], 0), (None, [3.0, 6.0], 0), (5, [9.0], 0)]))
    assert sorted((row.component, round(abs(row.whitened), 6)) for row in line.collect()) == [(1, 0.0), (1, 0.0), (1, 1.224745), (1, 1.224745)]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 3, 3], [7, 7, 7, 1, 1], [9, 0, 0, 0, 0], [4, 4 - 1e-7, 4 - 2e-7, 4 - 3e-7, 4 - 4e-7]])
def test_leading_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((5, 5)))
    matrix = turn * np.array(values, float) @ turn.T
    found, directions = leading_eigenpairs((matrix + matrix.T) / 2, 2)
    expected = [value for value in values[:2] if value]
    assert np.allclose(found, expected, rtol=1e-12)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-10)
    assert np.allclose(directions.T @ directions, np.eye(len(expected)), atol=1e-12)
    assert eigenvalues_above(matrix, 0.5) == sum(value > 0.5 for value in values)


def test_query_of_whitened_vectors(spark, data_root):
    found = whitened_vectors(spark, os.path.join(data_root, "sf0.001"))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(found.dtypes)["deviation"] == "bigint"
    assert found.groupBy("vec_id").count().where("count != 4").count() == 0


# --- hard negatives -----------------------------------------------------------


def plain_search(rows: list, anchors: set, positives: int, negatives: int) -> set:
    usable = {i: (np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    out = set()
    for anchor in anchors & usable.keys():
        x, own = usable[anchor]
        scores = sorted((-int(x @ y), i, label) for i, (y, label) in usable.items() if i != anchor)
        for score, positive, _ in [row for row in scores if row[2] == own][:positives]:
            reach = [(i, -s) for s, i, label in scores if label != own and 80 * -score <= 100 * -s <= 100 * -score]
            out |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(reach[:negatives], 1)}
    return out


@pytest.mark.parametrize("count", [40, 700])
def test_hard_negatives_equal_a_plain_search(spark, count):
    rows = [*drawn(count, seed=count), (None, [1.0] * 6, 1), (9000, [1.0] * 6, None)]
    table = vectors(spark, rows)
    found = mine_hard_negatives(table.union(table.limit(3)), table.where(f"vec_id % 5 = 0 or vec_id >= {count}"), 4, 3)
    anchors = {i for i, _, _ in rows if i is not None and (i % 5 == 0 or i >= count)}
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_search(rows, anchors, 4, 3)


def test_hard_negatives_of_an_empty_table(spark):
    empty = vectors(spark, [])
    assert mine_hard_negatives(empty, empty).count() == 0


def test_cells_are_visited_by_falling_bounds():
    draw = np.random.default_rng(2)
    x = draw.standard_normal((3000, 8)) * 100
    index = MultiIndex(x, np.zeros(3000, int), np.arange(3000))
    query = draw.standard_normal(8)
    visited = list(index.cells(query))
    assert sum(end - begin for _, begin, end in visited) == 3000
    assert all(a[0] >= b[0] for a, b in zip(visited, visited[1:]))
    assert all((index._x[begin:end] @ query).max() <= bound + 1e-9 for bound, begin, end in visited)
