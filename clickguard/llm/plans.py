"""Ready-made jobs over a folder of tables.

Each function reads ``<folder>/<table>.parquet``, applies one operator to the
whole table and returns compact rows (ids, counts, checksums) instead of the
texts, so that results can be stored, compared and joined cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import fingerprints, jaccard, language, mixing, nearest, packing, quality, token_files, vectors
from clickguard.llm.common import fold, stored
from clickguard.llm.tokens import read_definition
from clickguard.sources.tables import read_table
from clickguard.storage import work_folder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs.filter(fold(F.col("doc_id")) != 0), "text", "lang", "doc_id")
    return language.predict(docs, "text", model).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the trusted ones in four of five folds."""
    docs = read_table(spark, folder, "documents")
    weights = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.score(docs.select("doc_id", "text"), "text", weights)
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted")
    )


def fit_quality(docs: DataFrame, labels: DataFrame):
    """Quality weights from the documents outside the held-out fold."""
    seen = docs.filter(fold(F.col("doc_id")) != 0)
    return quality.fit(seen, "text", "doc_id", labels.filter("quality = 1").select("doc_id"))


def tokenizer_file(name: str) -> str:
    """The definition ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and describe what the files hold."""
    docs, out = read_table(spark, folder, "documents"), work_folder(spark, "token-files")
    token_files.write(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), end_id=2, folder=out)
    return token_files.read(spark, out).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents")
    docs = stored(docs.select(F.col("doc_id").alias("key"), "source", mixing.count_words(F.col("text")).alias("size")), "mixing")
    sources = stored(mixing.source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixing")
    words = mixing.mix(docs, sources).select("key", F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("size"), F.col("length").alias("taken"))
    per_doc = (
        docs.withColumn("taken", F.lit(0).cast("long"))
        .withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .unionByName(words)
        .groupBy("key")
        .agg(F.max("source").alias("source"), F.max("size").alias("size"), F.sum("taken").alias("taken"))
    )
    named = sources.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    return per_doc.join(named, "source").select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half is another's beginning."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = fingerprints.with_next(docs, "doc_id", ["text", "sketch"], derive=lambda rows: fingerprints.with_sketch(rows, "text", "sketch"))
    both = both.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("cut", F.expr("CAST(n_chars div 2 AS INT)"))
    edited = both.withColumn("edited", F.expr("concat(left(text, CAST(n_chars AS INT) - cut), left(next_text, cut))")).drop("text", "next_text")
    edited = fingerprints.with_sketch(edited, "edited", "edited_sketch")
    sketch, changed = F.col("sketch"), F.col("edited_sketch")
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(sketch).alias("fingerprint"),
        fingerprints.as_text(changed).alias("edited_fingerprint"),
        fingerprints.resemblance(sketch, changed).alias("near_edited"),
        fingerprints.resemblance(sketch, F.col("next_sketch")).alias("near_next"),
        fingerprints.containment(sketch, changed).alias("kept_share"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document's shingle set and the group of near copies it belongs to."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding its near duplicates of the same label, and whether it stays if one of each group does."""
    found = vectors.near_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest.nearest(rows, rows.filter("vec_id % 100 = 0"), "vec_id", "embedding", k=10)
