"""Exact duplicates by chunk recipes.

A text without its white space is cut into chunks where its own content says so. A chunk's
identifier is the SHA-256 digest of its bytes, so equal identifiers mean equal chunks. The ordered
list of a text's identifiers is its recipe. Texts are equal when their recipes are, and only
recipes of some dozens of bytes per thousand characters are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.llm import tables

#: A chunk has 512 to 8192 characters and ends behind the first cut mark past its 512th.
CHUNK = "(?s).{512,8192}?(?:e[hkpv]|[,.][a-dA-D])|.+"


def recipe(text: Column) -> Column:
    """The ordered identifiers of a text's chunks; an empty list if the text is empty."""
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    return F.transform(chunks, lambda chunk: F.unhex(F.sha2(chunk, 256)))


def duplicate_groups(docs: DataFrame, row_key: Column | None = None) -> DataFrame:
    """Groups the rows of ``docs(doc_id, text)`` whose texts differ in white space at most.

    Returns a row for each row: ``row_key, doc_id, keep_id, group_size, kept, text_sha256``. Of a
    group, the row with the most characters stays, then the one with the smallest doc_id (null
    last), then the one with the smallest row key; so exactly one row stays, repeated rows included.
    A null text counts as empty, and all empty texts are one group. Columns of ``docs`` other than
    the two are not read.
    """
    text = F.col("text")
    bare = F.col("bare")
    rows = (docs.select(F.col("doc_id"), tables.whole_text().alias("text"),
                        (row_key if row_key is not None else F.monotonically_increasing_id()).alias("row_key"))
            .select("doc_id", "row_key", F.length(text).alias("n_chars"), tables.without_space(text).alias("bare"))
            .select("doc_id", "row_key", "n_chars", recipe(bare).alias("recipe"), F.sha2(bare, 256).alias("text_sha256")))
    rows = tables.stored(rows, "chunk-recipes")
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    groups = (rows.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
              .select("recipe", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row_key").alias("keep_key")))
    return (rows.join(groups, "recipe")
            .select("row_key", "doc_id", "keep_id", "group_size",
                    (F.col("row_key") == F.col("keep_key")).alias("kept"), "text_sha256"))


@tables.carrying_columns
def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    keyed = tables.with_row_key(docs)
    return tables.without_rows(keyed, duplicate_groups(keyed, F.col("row_key")).where("NOT kept"))
