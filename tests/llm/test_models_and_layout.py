import hashlib
import os
import random
import zipfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pacekeep.llm.archives import read_archives, write_archives, zip_members
from pacekeep.llm.neighbours import nearest_neighbours
from pacekeep.llm.packing import pack_documents
from pacekeep.llm.quality import drop_low_quality, fit_quality, score_quality
from pacekeep.llm.queries import rank_file
from pacekeep.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import awkward, documents, prose


def test_packed_pieces_restore_every_document(spark):
    rows = [*awkward(), (20, "  a \n  b   c  d \n\n e  "), *((100 + i, prose(i, 5 + 7 * i)) for i in range(150))]
    rows = [row for row in rows if row[0] not in (17, None)]
    pieces = pack_documents(documents(spark, rows), rank_file()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in rows:
        own = sorted((piece.start, bytes(piece.ids), piece.doc_tokens) for piece in pieces if piece.doc_id == doc)
        ids = np.frombuffer(b"".join(ids for _, ids, _ in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {tokens for _, _, tokens in own} == {len(ids)}
    fill = {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == fill.get(piece.sequence_id, 0)
        fill[piece.sequence_id] = piece.offset + piece.length
    assert max(fill.values()) <= 1024 and sum(fill.values()) > 0.95 * 1024 * len(fill)


def test_archives_give_back_all_payloads(spark, scratch_dir):
    long, short = "<p>ünï\r\n\r\n</p>" * 20, "<p>short</p>"
    rows = [(3, "http://a b/\n", long), (1, "http://b/", long), (2, None, long), (4, None, short), (5, "", short), (6, "x", None), (7, "x", "\n")]
    path = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {row.page_id: row for row in read_archives(spark, path).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[page].refers_to == (1 if page in (2, 3) else None)
        assert found[page].payload == (None if page in (2, 3) else payload)
    for package in (file for file in Path(path).glob("part-*") if file.stat().st_size):
        assert zipfile.ZipFile(package).testzip() is None


def test_zip64_directories_are_read(scratch_dir):
    path = os.path.join(scratch_dir, "many.zip")
    with zipfile.ZipFile(path, "w") as package:
        for i in range(70000):  # more members than the older directory format can count
            package.writestr(f"m{i}", b"x%d" % i)
    with pa.OSFile(path) as file:
        members = zip_members(file)
        offset, size = members["m69999"]
        assert len(members) == 70000 and file.read_at(size, offset) == b"x69999"


def test_neighbours_equal_a_full_search_on_small_tables(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.standard_normal(16).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[50] for i in range(20)}  # more copies than a result can hold
    odd = {400: None, 450: [0.0] * 16, 500: [float("nan")] * 16, 550: [None, *[1.0] * 15], 600: [float("inf")] * 16}
    rows = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).collect()
    ids = np.array(list(vectors))
    unit = np.array(list(vectors.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert {row.query_id for row in found} == {0, 50, 100, 150, 200, 250, 300}
    for query in {row.query_id for row in found}:
        score = np.round(unit @ unit[query], 12)
        order = [i for i in np.lexsort((ids, -score)) if i != query][:5]
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [(rank, vec) for rank, vec, _ in own] == list(enumerate(order, 1))
        assert np.allclose([value for _, _, value in own], score[order], atol=1e-12)


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_neighbours_are_found_in_large_tables(spark, spread):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((3000, 64)) * (spread < 1)
    vectors = (centres[np.arange(300000) % 3000] + spread * draw.standard_normal((300000, 64))).astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 64).cast(pa.list_(pa.float32()))})
    rows = spark.createDataFrame(table)
    found = nearest_neighbours(rows, rows.where("vec_id % 2000 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, len(vectors), 2000):
        score = unit @ unit[query]
        score[query] = -1
        hits += len(set(np.argsort(-score)[:5]) & {row.vec_id for row in found if row.query_id == query})
    assert len(found) == 750 and hits >= 0.9 * 750


def _folds(spark, spoil):
    """Made-up texts, every third of them spoiled; even ids teach, odd ids test."""
    draw = random.Random(5)
    texts = {i: prose(i, draw.randint(5, 400)) for i in range(600)}
    texts = {i: spoil(text, i) if i % 3 == 0 else text for i, text in texts.items()}
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in texts], "doc_id long, bad boolean").where("doc_id % 2 = 0")
    return documents(spark, {**texts, 1000: None, 1001: ""}), labels


def test_one_garbled_passage_marks_a_text(spark):
    def garble(text, i):
        return text + " " + [prose(i, 40).upper(), "spam " * 40, "| " + prose(i, 40).replace(" ", " | ")][i % 9 // 3]

    docs, labels = _folds(spark, garble)
    model = fit_quality(docs, labels.select("doc_id", (~F.col("bad")).cast("int").alias("label")))
    scores = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    right = [(scores[i] >= 0.7) == (i % 3 != 0) for i in range(1, 600, 2)]
    assert np.mean(right) > 0.95
    assert {row.doc_id for row in drop_low_quality(docs, model).collect()} == {i for i, score in scores.items() if score >= 0.7}


def test_insults_mark_a_text(spark):
    def insult(text, i):  # made-up abuse
        middle = len(text) // 2
        return text[:middle] + [" you idiot ", " p.a.t.h.e.t.i.c l0ser ", " SCUM! trash "][i % 9 // 3] + text[middle:]

    docs, labels = _folds(spark, insult)
    model = fit_toxicity(docs, labels.select("doc_id", F.col("bad").cast("int").alias("label")))
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in range(1, 600, 2)]) > 0.95


def test_empty_tables_and_missing_labels_have_defined_results(spark, scratch_dir):
    docs, none = documents(spark, awkward()), documents(spark, awkward()).limit(0)
    labels = lambda *rows: spark.createDataFrame(rows, "doc_id long, label int")
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        for known, text in ((labels(), docs), (labels((4, None), (None, 1)), docs), (labels((4, 1), (6, 1)), none)):
            model = fit(text, known)
            assert all(0 <= row.score <= 1 for row in score(docs, model).collect())
            assert score(none, model).collect() == []
    one_sided = score_toxicity(docs, fit_toxicity(docs, labels((4, 0), (6, 0), (10, 0)))).collect()
    assert len(one_sided) == docs.count() and {row.score for row in one_sided} == {0.0}
    assert pack_documents(none, rank_file()).collect() == []
    path = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).collect() == []
