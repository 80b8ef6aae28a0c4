"""From raw documents to training windows, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables. All but the last return documents with the columns of
the table ``documents``. ``run`` writes each stage's result as Parquet below
``spark.checkpoint.dir`` and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import language, mixing, neighbours, packing, sieve, spans
from matchlake.llm.jobs import table
from matchlake.session import prepare_checkpoints, work_root

#: Below this score no known language accounts for a text's words.
LEAST_LANGUAGE_SCORE = 0.3


def _whole(docs: DataFrame, *names: str) -> DataFrame:
    """Each row as one ``document``, next to the named columns, so that no other column can clash with those of an operator."""
    return docs.select(F.struct(*docs.columns).alias("document"), *names)


def _columns(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from each ``document``, but for the changed ones."""
    return rows.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; fill in a missing ``lang``.

    Documents without letters go, null and empty ones among them. Repeated rows and all columns stay as they are.
    """
    found = language.identify(_whole(docs, "text"), language.fit(docs), keep=["document"])
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _columns(known, docs, lang=F.coalesce("document.lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Texts without words are in no group and stay. Of rows with one id, those with different texts stay.
    """
    prepare_checkpoints(spark)
    same = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = neighbours.group(docs).groupBy("doc_id").agg(F.bool_or(same).alias("first"), F.count("*").alias("times"))
    # most ids have one row, which stays: only the others have to meet their rows, so most texts never move
    unsure = ids.where("not first or times > 1").select(F.col("doc_id").alias("id"), "first").checkpoint()
    held = sieve.build(unsure.select(F.xxhash64("id")))
    rows = _whole(docs, "doc_id", F.xxhash64("text").alias("text")).withColumn("unsure", sieve.may_hold(held, F.xxhash64("doc_id")))
    met = rows.where("unsure").join(unsure, F.col("doc_id").eqNullSafe(F.col("id")), "left").where(F.coalesce("first", F.lit(True)))
    kept = rows.where("not unsure").select("document").union(met.dropDuplicates(["doc_id", "text"]).select("document"))
    return _columns(kept, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left.

    Null and empty texts stay, as nothing is cut from them. Rows with the same id don't take from each other.
    """
    prepare_checkpoints(spark)
    others = docs.select(*[name for name in docs.columns if name not in ("text", "n_chars")])
    rows = docs.select(F.struct(*others.columns).alias("document"), "doc_id", "text")
    cut = spans.remove_repeats(rows, keep=["document"], whole_characters=True)
    text = F.col("kept").cast("string")
    left = cut.where("n_removed = 0 or length(kept) > 0")
    return _columns(left, docs, text=text, n_chars=F.length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for. A null source is one of its own."""
    prepare_checkpoints(spark)
    return mixing.mixed(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows, next to documents alike. A null or empty text is its end token alone."""
    prepare_checkpoints(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    folder = work_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
