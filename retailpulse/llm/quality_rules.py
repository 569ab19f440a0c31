"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document and leaves one bit in ``failed``, next to the
measurements it used. A policy is a bit mask: it rejects documents with a failure under the mask.
Policies can change, and be compared, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.llm import tables

#: Rules in the order of their bits: name and the condition under which a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "5 * n_symbols > 2 * n_words",
    "many_capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "n_dup_lines >= 5 AND 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
}

#: Policies by version, each the names of the rules that reject.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measured(docs: DataFrame) -> DataFrame:
    """Measurements of each row of ``docs(doc_id, text)``; a null text has no words and no lines."""
    text, words = F.col("text"), F.col("words")
    last = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.transform(F.slice(words, 1, last), lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    rows = (docs.select("doc_id", tables.whole_text().alias("text"))
            .select("doc_id", "text", tables.words(text).alias("words"))
            .select("doc_id", F.size(words).cast("long").alias("n_words"),
                    F.length(tables.without_space(text)).cast("long").alias("word_chars"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
                    lines.alias("lines"), windows.alias("windows"))
            .select("*", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    (F.size(F.array_distinct("windows")) < F.size("windows")).alias("repeats")))
    # Texts without a repeated window, most of them, are done; the others sort theirs.
    placed = F.when(F.col("repeats"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    rows = rows.withColumn("placed", placed)
    same = F.filter(F.transform("placed", lambda w, i: F.when(
        (w["hash"] == F.get("placed", i - 1)["hash"]) | (w["hash"] == F.get("placed", i + 1)["hash"]), w["at"])), lambda at: at.isNotNull())
    rows = rows.withColumn("at", F.sort_array(same))
    covered = F.aggregate(F.transform("at", lambda at, i: F.least(F.lit(3), at - F.coalesce(F.get("at", i - 1), F.lit(-3)))),
                          F.lit(0), lambda total, fresh: total + fresh)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines",
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed``, the bits of the rules that each document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs).withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy, ``n_failed`` documents and ``n_only``, those that no other rule rejects.

    Documents are first counted by their failure bits, of which there are few combinations.
    """
    combinations = (entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).count())
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
                      for bit, name in enumerate(RULES) if name in POLICIES[policy]))
    return (combinations.select("failed", "count", F.explode(rules).alias("rule")).select("failed", "count", "rule.*")
            .groupBy("rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only")))
