"""Visits: stretches of a device's launches and events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.jsonlog import read_fields
from retailpulse.operators.ingest import EVENT, STARTUP, distinct_posts_by_id

GAP = "30 minutes"
STRETCH_HOURS = 6


def device_posts(posts: DataFrame) -> DataFrame:
    """post_id, mid, ts, launch, uid, viewed of every launch and event with a device; ``viewed`` is the item of a clickItem."""
    fields = read_fields(F.col("body"), ["logType", "mid", "uid", "eventId", "itemId"])
    launch = F.col("_j.logType") == F.lit(STARTUP)
    viewed = F.when(~launch & (F.col("_j.eventId") == F.lit("clickItem")), F.col("_j.itemId"))
    read = (posts.select("post_id", F.col("received_at").alias("ts"), fields.alias("_j"))
            .filter(F.col("_j.logType").isin(STARTUP, EVENT) & (F.col("_j.mid") != F.lit("")))
            .select("post_id", "_j.mid", "ts", launch.alias("launch"), F.nullif("_j.uid", F.lit("")).alias("uid"), viewed.alias("viewed")))
    return distinct_posts_by_id(read)


def app_visits(posts: DataFrame, gap: str = GAP, stretch_hours: int = STRETCH_HOURS) -> DataFrame:
    """mid, visit_start, visit_end, launches, events, accounts, items_viewed of every visit.

    A visit ends when its device is silent for more than ``gap``. Visits are first cut within stretches of a few
    hours, so a device with a large share of all posts is spread over many tasks. Only these parts, one row
    each, are then put in order for each device and joined where no long pause lies between them.
    """
    pause = F.expr(f"INTERVAL {gap}")
    in_stretch = Window.partitionBy("mid", "stretch").orderBy("ts")
    before = F.lag("ts").over(in_stretch)
    parts = (device_posts(posts)
             .withColumn("stretch", F.floor(F.unix_micros("ts") / F.lit(stretch_hours * 3_600_000_000)))
             .withColumn("begins", F.when(before.isNull() | (F.col("ts") > before + pause), F.col("ts")))
             .withColumn("part_start", F.max("begins").over(in_stretch))
             .groupBy("mid", "part_start")
             .agg(F.max("ts").alias("part_end"), F.count_if("launch").alias("launches"), F.count_if(~F.col("launch")).alias("events"),
                  F.collect_set("uid").alias("uid"), F.collect_set("viewed").alias("item")))
    by_start = Window.partitionBy("mid").orderBy("part_start")
    last_end = F.lag("part_end").over(by_start)
    joined = (parts.withColumn("begins", F.when(last_end.isNull() | (F.col("part_start") > last_end + pause), F.col("part_start")))
              .withColumn("visit_start", F.max("begins").over(by_start)))
    # A part's accounts and items become rows, of which the first carries its counts.
    seen = joined.select("mid", "visit_start", "part_end", "launches", "events", F.posexplode_outer(F.arrays_zip("uid", "item")).alias("at", "seen"))
    first = F.coalesce("at", F.lit(0)) == F.lit(0)
    return (seen.groupBy("mid", "visit_start")
            .agg(F.max("part_end").alias("visit_end"), F.sum(F.when(first, F.col("launches"))).alias("launches"),
                 F.sum(F.when(first, F.col("events"))).alias("events"),
                 F.count_distinct("seen.uid").alias("accounts"), F.count_distinct("seen.item").alias("items_viewed")))
