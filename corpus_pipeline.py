"""From raw documents to the token ids of a training corpus.

Each stage takes all that the one before has kept, from Parquet files that it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.llm import bpe, exact_dedup, language_id, mixing, near_duplicates, tables
from retailpulse.llm.queries import MIX_WEIGHTS


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the languages that the labelled ones have."""
    return language_id.drop_unknown_language(docs, language_id.default_model_file())


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those with the same text but for white space."""
    return exact_dedup.drop_duplicates(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents until the sources have their shares of the corpus."""
    return mixing.repeat_documents(docs, MIX_WEIGHTS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, decoded``: each document's token ids, and the bytes that they stand for."""
    return bpe.round_trip(docs, bpe.default_rank_file())


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
