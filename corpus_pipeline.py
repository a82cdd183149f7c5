"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  Its result is written to the
shared folder before the next begins, so a lost executor never costs more than
one stage.

    import corpus_pipeline
    packed = corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import jaccard, language, mixing, packing, plans, quality
from clickguard.llm.common import stored
from clickguard.sources.tables import read_table

LEAST_CONFIDENCE = 0.5
"""Documents whose language is less certain are left out."""

REMEMBERED_WORDS = 250_000
"""Words whose ids a worker keeps while packing, as the earlier stages leave little of an executor's memory."""


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble the trusted ones of the table ``labels``."""
    weights = plans.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score(docs, "text", weights, out="_score")
    return scored.filter(F.col("_score") >= quality.ACCEPT).select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents have."""
    model = language.fit(docs, "text", "lang", "doc_id")
    guessed = language.predict(docs, "text", model)
    return guessed.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CONFIDENCE)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    groups = jaccard.near_duplicates(docs, "doc_id", "text")
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of the words."""
    return mixing.repeated_documents(docs, "doc_id", "text", "source")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in training sequences."""
    return packing.pack(docs, "doc_id", "text", plans.tokenizer_file("byte_bpe_50k.json"), end_id=1, words=REMEMBERED_WORDS)


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", known_languages),
    ("near-duplicate join", distinct_documents),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
