"""Daily and hourly device activity from typed launches.

The core table is ``first_launch_per_day``: one row per device and UTC day holding its earliest
launch. Daily active devices, the hourly split, running totals and dimension breakdowns are
all small aggregates over it. Grouping by (mid, day) uses partial aggregation, so a device that
sends a large share of all posts is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailpulse.functions.timeutil import hour_labels, utc_date

FIRST_LAUNCH_COLUMNS = ["mid", "log_date", "post_id", "uid", "area", "os", "channel",
                        "version", "ts", "log_hour"]
DIMENSIONS = ("area", "os", "channel", "version")


def with_device(launches: DataFrame) -> DataFrame:
    """Launches with a non-empty device id."""
    return launches.filter(F.col("mid").isNotNull() & (F.col("mid") != F.lit("")))


def first_launch_per_day(launches: DataFrame) -> DataFrame:
    """Each device's earliest launch of each UTC day; ties go to the smallest post_id.

    Copies of a post are harmless here (they carry the same ts and post_id), so the input
    need not be de-duplicated.
    """
    first = F.min(F.struct("ts", "post_id", "uid", "area", "os", "channel", "version", "log_hour"))
    return (with_device(launches)
            .groupBy("mid", "log_date")
            .agg(first.alias("f"))
            .select("mid", "log_date", "f.post_id", "f.uid", "f.area", "f.os", "f.channel",
                    "f.version", "f.ts", "f.log_hour"))


def dau_total(first: DataFrame, date: _dt.date) -> DataFrame:
    """log_date, dau: the number of devices active on ``date`` (0 on a day without launches)."""
    return (first.filter(F.col("log_date") == F.lit(date))
            .agg(F.count(F.lit(1)).alias("dau"))
            .select(F.lit(date).alias("log_date"), "dau"))


def dau_by_hour(first: DataFrame, date: _dt.date) -> DataFrame:
    """log_hour, dau: devices of ``date`` by the hour of their first launch; empty hours absent."""
    return (first.filter(F.col("log_date") == F.lit(date))
            .groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau")))


def dau_by_day_hour(first: DataFrame) -> DataFrame:
    """log_date, log_hour, dau for every day."""
    return first.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def hour_spine(spark: SparkSession, name: str = "log_hour") -> DataFrame:
    """The 24 hour labels '00'..'23' as a one-column DataFrame (fixed size)."""
    return spark.createDataFrame([(h,) for h in hour_labels()], f"{name} string")


def running_dau_by_hour(spark: SparkSession, first: DataFrame, date: _dt.date) -> DataFrame:
    """log_hour, dau_so_far: devices whose first launch on ``date`` is at or before each hour."""
    hourly = dau_by_hour(first, date)
    dense = hour_spine(spark).join(hourly, "log_hour", "left") \
        .select("log_hour", F.coalesce("dau", F.lit(0)).alias("dau"))
    # The frame spans 24 rows, so the single-partition window is bounded.
    w = Window.orderBy("log_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select("log_hour", F.sum("dau").over(w).cast("long").alias("dau_so_far"))


def dau_change_from_yesterday(first: DataFrame, date: _dt.date) -> DataFrame:
    """log_date, today, yesterday, change."""
    yesterday = date - _dt.timedelta(days=1)
    d = F.col("log_date")
    agg = (first.filter(d.isin(F.lit(date), F.lit(yesterday)))
           .agg(F.count(F.when(d == F.lit(date), 1)).alias("today"),
                F.count(F.when(d == F.lit(yesterday), 1)).alias("yesterday")))
    return agg.select(F.lit(date).alias("log_date"), "today", "yesterday",
                      (F.col("today") - F.col("yesterday")).alias("change"))


def dau_by_dimension(first: DataFrame) -> DataFrame:
    """log_date, dimension, value, devices: each day's devices by a field of their first launch."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                      for d in DIMENSIONS])
    return (first.select("log_date", F.explode(pairs).alias("p"))
            .groupBy("log_date", "p.dimension", "p.value")
            .agg(F.count(F.lit(1)).alias("devices")))


def new_devices(launches: DataFrame, date: _dt.date) -> DataFrame:
    """log_date, new_mid: devices whose first launch ever falls on ``date``.

    Only launches before the end of ``date`` can decide it, so later data is pruned.
    """
    first_seen = (with_device(launches)
                  .filter(F.col("log_date") <= F.lit(date))
                  .groupBy("mid").agg(F.min("ts").alias("first_ts")))
    return (first_seen.filter(utc_date(F.col("first_ts")) == F.lit(date))
            .agg(F.count(F.lit(1)).alias("new_mid"))
            .select(F.lit(date).alias("log_date"), "new_mid"))


def dau_and_new_devices(launches: DataFrame, date: _dt.date) -> DataFrame:
    """log_date, dau, new_mid in one pass: one grouping by device answers both whether it was
    active on ``date`` and whether its first launch ever falls on ``date``."""
    per_device = (with_device(launches)
                  .filter(F.col("log_date") <= F.lit(date))
                  .groupBy("mid")
                  .agg(F.min("ts").alias("first_ts"),
                       F.max(F.col("log_date") == F.lit(date)).alias("active")))
    return per_device.agg(
        F.count(F.when(F.col("active"), 1)).alias("dau"),
        F.count(F.when(utc_date(F.col("first_ts")) == F.lit(date), 1)).alias("new_mid"),
    ).select(F.lit(date).alias("log_date"), "dau", "new_mid")


def launch_count_by_hour(launches: DataFrame) -> DataFrame:
    """log_date, log_hour, launches, devices. ``launches`` must hold each post once."""
    return (with_device(launches)
            .groupBy("log_date", "log_hour")
            .agg(F.count(F.lit(1)).alias("launches"), F.countDistinct("mid").alias("devices")))


def hourly_active_accounts(activity: DataFrame) -> DataFrame:
    """log_date, log_hour, accounts: distinct non-empty uid per hour over launches and events."""
    return (activity.filter(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
            .groupBy("log_date", "log_hour")
            .agg(F.countDistinct("uid").alias("accounts")))


def approx_active_devices_by_hour(activity: DataFrame, lg_k: int = 14) -> DataFrame:
    """log_date, log_hour, devices: estimated distinct devices per hour, within about 1%.

    A sketch lists the hashes of its first devices, so small hours are counted, not estimated.
    """
    return (with_device(activity)
            .groupBy("log_date", "log_hour")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_k)).alias("devices")))


def active_accounts_by_day(activity: DataFrame) -> DataFrame:
    """log_date, accounts: distinct non-empty uid per UTC day over launches and events."""
    return (activity.filter(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
            .groupBy("log_date").agg(F.countDistinct("uid").alias("accounts")))


def device_retention(launches: DataFrame) -> DataFrame:
    """cohort_date, days_since, cohort_devices, devices, share: how many of a day's new devices launch again on later days.

    Each device is reduced to the days on which it was active, as bits of one number for every 64 days. Devices
    with the same days are counted together, so few rows are left to spread over the days.
    """
    day = F.unix_date("log_date")
    blocks = (with_device(launches).groupBy("mid", F.floor(day / F.lit(64)).alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, pmod(unix_date(log_date), 64))")).alias("days"), F.min(day).alias("first")))
    patterns = (blocks.groupBy("mid").agg(F.min("first").alias("cohort"), F.array_sort(F.collect_list(F.struct("block", "days"))).alias("pattern"))
                .groupBy("cohort", "pattern").agg(F.count(F.lit(1)).alias("n")))
    active = (patterns.select("cohort", "n", F.explode("pattern").alias("p"))
              .select("cohort", "n", "p.*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
              .filter(F.expr("getbit(days, bit) = 1"))
              .groupBy("cohort", (F.col("block") * F.lit(64) + F.col("bit") - F.col("cohort")).cast("int").alias("days_since"))
              .agg(F.sum("n").alias("devices")))
    # A row for each pair of days at most is left here, so one task can see the last day.
    last = F.max(F.col("cohort") + F.col("days_since")).over(Window.partitionBy(F.lit(1)))
    cohorts = (active.withColumn("last", last).filter(F.col("days_since") == 0)
               .select("cohort", F.col("devices").alias("cohort_devices"), F.explode(F.sequence(F.lit(0), (F.col("last") - F.col("cohort")).cast("int"))).alias("days_since")))
    devices = F.coalesce("devices", F.lit(0))
    return cohorts.join(active, ["cohort", "days_since"], "left").select(
        F.date_from_unix_date("cohort").alias("cohort_date"), "days_since", "cohort_devices", devices.alias("devices"),
        (devices / F.col("cohort_devices")).alias("share"))
