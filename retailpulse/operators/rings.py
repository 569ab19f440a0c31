"""Coupon rings: accounts linked by taking coupons on the same devices.

Accounts and devices form a bipartite graph (an edge per distinct account/device pair with a
coupon). Rings are its connected components, found by min-label propagation with label
jumping: each round every device takes the smallest label of its accounts, every account the
smallest label of its devices, and then the label of its label. No pairs of accounts are ever formed, so a device shared by many accounts
costs one row per account, not one per pair. Every round's labels are written as a reliable
checkpoint, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.sources.storage import ensure_checkpoint_dir


def coupon_edges(events: DataFrame) -> DataFrame:
    """Distinct (uid, mid) pairs of coupon events with non-empty device and account."""
    return (events.filter((F.col("event_id") == F.lit("coupon"))
                          & F.col("mid").isNotNull() & (F.col("mid") != F.lit(""))
                          & F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
            .select("uid", "mid").distinct())


def ring_labels(spark: SparkSession, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """uid, label: the smallest uid (text order) of each account's connected component.

    Each round moves labels two hops (account -> device -> account) and then jumps every
    account to the label of its label. Labels are accounts of the same ring, so the jump is
    safe, and it halves the remaining distance along long chains: the number of rounds grows
    with the logarithm of a ring's diameter, not with the diameter.
    """
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("uid").distinct().withColumn("label", F.col("uid"))
    for _ in range(max_rounds):
        device_label = (edges.join(labels, "uid")
                        .groupBy("mid").agg(F.min("label").alias("dlabel")))
        proposed = (edges.join(device_label, "mid")
                    .groupBy("uid").agg(F.min("dlabel").alias("proposed")))
        moved = (labels.join(proposed, "uid", "left")
                 .select("uid", "label", F.least("label", F.coalesce("proposed", "label")).alias("new")))
        hop = moved.select(F.col("uid").alias("new"), F.col("new").alias("jumped"))
        updated = (moved.join(hop, "new", "left")
                   .select("uid", F.least("new", F.coalesce("jumped", "new")).alias("new"), "label")
                   .select("uid", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed")))
        updated = updated.checkpoint()
        changed = updated.filter("changed").limit(1).count()
        labels = updated.select("uid", "label")
        if changed == 0:
            return labels
    raise RuntimeError(f"ring labels did not converge in {max_rounds} rounds")


def coupon_ring_components(spark: SparkSession, events: DataFrame) -> DataFrame:
    """uid, ring_id, ring_accounts, ring_devices for every account that took a coupon."""
    edges = coupon_edges(events)
    labels = ring_labels(spark, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_accounts"))
    devices = (edges.join(labels, "uid").select("label", "mid").distinct()
               .groupBy("label").agg(F.count(F.lit(1)).alias("ring_devices")))
    return (labels.join(sizes, "label").join(devices, "label")
            .select("uid", F.col("label").alias("ring_id"), "ring_accounts", "ring_devices"))
