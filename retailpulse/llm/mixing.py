"""Mixing sources to target weights by capped water-filling.

A mix of a given size is shared among the sources by weight. A source is clamped at ``max_epochs``
times its own size, and what it can't take goes to the others by weight, until none is above its
clamp. Each source then repeats all its documents as often as fits whole, and a seeded share of
them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.llm import tables


def water_fill(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources(source_key, source_size, weight)``.

    Sources are taken in order of how soon a rising water level reaches their clamp. One is clamped
    if the level of what is left, shared by weight among those not yet clamped, is above its clamp;
    the others get their weight's share of the rest. The window holds one row per source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_clamp = Window.orderBy(cap / F.col("weight"), "source_key")
    before = by_clamp.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (sources.withColumn("cap", cap)
              .withColumn("clamped_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (budget - F.col("clamped_before")) / F.col("weight_left"))
              .withColumn("open_level", F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))))
    level = F.first("open_level", ignorenulls=True).over(by_clamp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (levels.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))))
            .select(*sources.columns, "target"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: int = 2, seed: int = 17,
        slices: int = 4096, row_key: Column | None = None) -> DataFrame:
    """How often a mix takes each row of ``docs(doc_id, text, source)``.

    Sources in code point order, null last, get ``weights`` in turn. The mix has ``share`` times the
    words of all documents. Returns for each row ``row_key, doc_id, size, source_size, target, times,
    taken``: words in the text, in its source, wanted of its source, repetitions, and words taken. A
    null or empty text has size 0 and is taken as often as the source's others.

    Which documents are taken once more is settled by their order under a seeded hash: those before
    the point where the source's running size meets its target. Running sizes come from ``slices``
    hash ranges in each source, so no task holds a source.
    """
    rows = tables.stored(
        docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), tables.whole_text().alias("text"),
                    (row_key if row_key is not None else F.monotonically_increasing_id()).alias("row_key"))
        .select("doc_id", "row_key",
                F.struct(F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name")).alias("source_key"),
                F.regexp_count("text", F.lit(tables.WORD)).cast("long").alias("size"),
                F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
        .withColumn("slice", F.pmod("draw", F.lit(slices)).cast("int")), "sized-documents")

    by_slice = tables.stored(rows.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size")), "slice-sizes")
    in_turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                           ((F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights) + 1).cast("int"))
    sources = by_slice.groupBy("source_key").agg(F.sum("slice_size").alias("source_size")).withColumn("weight", in_turn)
    budget = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
    targets = water_fill(sources.withColumn("budget", budget), F.col("budget"), max_epochs)
    running = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (by_slice.withColumn("size_before", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
            .join(targets.select("source_key", "source_size", "target"), "source_key")
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1)))
            .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
            .select("source_key", "slice", "size_before", "source_size", "target", "whole", "extra"))

    in_slice = (Window.partitionBy("source_key", "slice").orderBy("draw", "doc_id", "row_key")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("size_before") + F.col("size_to_here") - F.col("size") / 2
    times = (F.col("whole") + (middle < F.col("extra")).cast("long")).cast("long")
    return (rows.withColumn("size_to_here", F.sum("size").over(in_slice))
            .join(plan, ["source_key", "slice"])
            .withColumn("times", times)
            .select("row_key", "doc_id", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken")))


@tables.carrying_columns
def repeat_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, all columns as they were."""
    keyed = tables.with_row_key(docs)
    taken = mix(keyed, weights, row_key=F.col("row_key"), **options).where("times > 0").select("row_key", "times")
    repeated = keyed.join(taken, "row_key").withColumn("row_key", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return repeated.select(*(repeated[f"`{c}`"] for c in docs.columns))
