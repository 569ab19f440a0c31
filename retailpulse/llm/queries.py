"""Named jobs over the ``documents`` and ``pages`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm import (bpe, centroid_clusters, exact_dedup, filter_audit, html_extraction, language_id, licence_scan, line_templates,
                             mixing, near_duplicates, quality_rules, repeated_passages, tables, token_store)
from retailpulse.sources.storage import job_folder

#: Source weights of the default mix, in turn over the sources in code point order.
MIX_WEIGHTS = [3.0, 1.0, 2.0]


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of those with the same text but for white space."""
    groups = exact_dedup.duplicate_groups(tables.documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return (mixing.mix(tables.documents(spark, data_dir), MIX_WEIGHTS)
            .select("doc_id", "size", "source_size", "target", "taken", "times"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the current policy keeps it."""
    return quality_rules.ledger(tables.documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
        "failed", "n_capitals", "n_lines")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    coded = bpe.round_trip(tables.documents(spark, data_dir), bpe.default_rank_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, from token files written in doc_id order."""
    path = job_folder(spark, "token-files")
    token_store.write_tokens(tables.documents(spark, data_dir), token_store.default_tokenizer_file(), path)
    return token_store.checksums(token_store.read_tokens(spark, path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that aren't held out."""
    docs, model = tables.documents(spark, data_dir), language_id.default_model_file()
    langs, log_probability = language_id.learn(docs, model)
    return (language_id.identify(docs, langs, log_probability, model)
            .select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and whether it is the one that stays."""
    return near_duplicates.duplicate_classes(tables.documents(spark, data_dir)).drop("row_key")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_extraction.extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template an earlier document has."""
    return line_templates.drop_repeated_lines(tables.documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    rows = repeated_passages.remove_repeats(tables.documents(spark, data_dir))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names a licence, by the base phrases and by the wordings of licences."""
    places = F.filter("spans", lambda span: span["phrase"])
    return (licence_scan.scan(tables.documents(spark, data_dir))
            .select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
                    F.array_min(F.transform(places, lambda span: span["first"])).cast("long").alias("first_word"),
                    F.array_max(F.transform(places, lambda span: span["first"])).cast("long").alias("last_word"),
                    licence_scan.labels(phrases_only=True).alias("base_labels"), licence_scan.labels().alias("labels"),
                    F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"),
                    "spans"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every whole vector, and how close the vectors lie to their centroids."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    return centroid_clusters.cluster(vectors).withColumnRenamed("id", "vec_id")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit(tables.documents(spark, data_dir), labels)
