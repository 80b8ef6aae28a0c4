"""Runnable corpus jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import (alignment, collocations, extraction, language, minhash, mixing, neighbours, packing, quality, search, spans,
                           toxicity)
from matchlake.llm.sampling import fold
from matchlake.session import prepare_checkpoints

#: A text counts as good, or as toxic, from this score.
DECIDED = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_checkpoints(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract(table(spark, root, "pages"), keep=["page_id", "url"])


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in windows of 2,048 tokens, each with a checksum of its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(table(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, learned from three quarters of the labels; the rest are ``held_out``."""
    documents = table(spark, root, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 4) == 2).alias("held_out"))
    labels = table(spark, root, "labels").select("doc_id", "quality").where(fold(F.col("doc_id"), 4) != 2)
    scored = quality.score(documents, quality.fit(documents, labels), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= DECIDED).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels; the rest are ``held_out``."""
    documents = table(spark, root, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 3) == 1).alias("held_out"))
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(fold(F.col("doc_id"), 3) != 1)
    scored = toxicity.score(documents, toxicity.fit(documents, labels), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= DECIDED).cast("int"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest are ``held_out``."""
    documents = table(spark, root, "documents").select(
        "doc_id", "text", "lang", (fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    model = language.fit(documents.where("not held_out"))
    return language.identify(documents, model, keep=["doc_id", "held_out"])


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    return mixing.mix(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, root, "embeddings")
    return search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their runs of five words."""
    return neighbours.group(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that documents before it hold, as sizes and a checksum."""
    cut = spans.remove_repeats(table(spark, root, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def signed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words, and the one of each to keep."""
    return minhash.group(table(spark, root, "documents"))


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The two thousand phrases of each language that hold together best."""
    return collocations.mine(table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document, with a checksum of the groups."""
    byte_path, piece_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align(table(spark, root, "documents"), byte_path, piece_path, keep=["doc_id"])
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", checksum).drop("groups")
