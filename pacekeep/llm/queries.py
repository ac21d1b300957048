"""The corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeep.llm.archives import read_archives, write_archives
from pacekeep.llm.decontamination import find_benchmark_passages
from pacekeep.llm.licences import find_licences, known_licences
from pacekeep.llm.near_duplicates import near_duplicates
from pacekeep.llm.neighbours import nearest_neighbours
from pacekeep.llm.packing import pack_documents
from pacekeep.llm.personal_data import summarise_personal_data
from pacekeep.llm.pieces import decode_pieces, encode_pieces
from pacekeep.llm.quality import ACCEPT, AttentionModel, fit_quality, score_quality
from pacekeep.llm.repeats import remove_repeats
from pacekeep.llm.toxicity import fit_toxicity, score_toxicity
from pacekeep.llm.whitening import whiten
from pacekeep.sources.io import read_table, shared_dir


def rank_file() -> str:
    """The BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(parts: int) -> Column:
    """A document's cross-validation fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, places, and a digest of the places of the base kinds."""
    found = summarise_personal_data(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def quality_model(spark: SparkSession, sf_dir: str) -> AttentionModel:
    """The quality model learned from all folds but the third of four."""
    labels = read_table(spark, sf_dir, "labels").where(fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(read_table(spark, sf_dir, "documents"), labels)


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether its fold was held out of training."""
    scores = score_quality(read_table(spark, sf_dir, "documents"), quality_model(spark, sf_dir))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and describe the records read back from them."""
    path = shared_dir(spark, "archives", fresh=True)
    write_archives(read_table(spark, sf_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=2)


def licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return find_licences(read_table(spark, sf_dir, "documents"), known_licences(spark))


def text_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from all folds but the first of five."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(fold(5) != 0).select("doc_id", F.col("toxic").alias("label")))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, changed words allowed."""
    return find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they give back."""
    model = piece_model()
    texts = decode_pieces(encode_pieces(read_table(spark, sf_dir, "documents"), model), model)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector on the four widest directions of all, scaled to unit variance."""
    return whiten(read_table(spark, sf_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
