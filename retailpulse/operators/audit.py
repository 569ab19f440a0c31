"""Audit of how messages arrive: more than once, or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.timeutil import utc_date, utc_hour


def replayed_messages(df: DataFrame, id_col: str, source: str) -> DataFrame:
    """source, message_id, copies, identical for ids carried by more than one row.

    A first pass counts rows per id on the id column alone (combined map-side); only rows of
    repeated ids are then shuffled in full and compared.
    """
    repeated = (df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1))
    rows = df.join(repeated.select(id_col), id_col, "left_semi")
    whole = F.struct(*[F.col(c) for c in df.columns])
    compared = rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"),
                                        F.min(whole).alias("lo"), F.max(whole).alias("hi"))
    return compared.select(F.lit(source).alias("source"), F.col(id_col).alias("message_id"),
                           "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


def replayed_message_audit(posts: DataFrame, entries: DataFrame) -> DataFrame:
    return replayed_messages(posts, "post_id", "log_posts").unionByName(
        replayed_messages(entries, "entry_id", "binlog_entries"))


#: Posts whose lateness one task works out together, at most.
POSTS_PER_RANGE = 1 << 16


def late_log_share(posts: DataFrame, posts_per_range: int = POSTS_PER_RANGE) -> DataFrame:
    """collector, log_date, log_hour, posts, late_posts, late_share, max_delay_us: how many posts came after later ones.

    Being late depends on the latest receipt time among all posts that arrived before. So arrival numbers are
    cut into ranges: first each range's latest time is found, then what each range inherits from those before
    it, and last the running maximum within every range. Only one row for each range passes through one task.
    """
    number = F.floor(F.col("post_id") / F.lit(posts_per_range))
    rows = posts.select("post_id", "collector", "received_at", number.alias("range"))
    before = Window.partitionBy(F.lit(1)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("range").agg(F.max("received_at").alias("latest"))
              .select("range", F.max("latest").over(before).alias("inherited")))
    arrival = Window.partitionBy("range").orderBy("post_id")
    # Copies of a post follow each other; the first one counts.
    judged = (rows.withColumn("latest", F.max("received_at").over(arrival.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("copy", F.coalesce(F.lag("post_id").over(arrival) == F.col("post_id"), F.lit(False)))
              .filter(~F.col("copy")).join(ranges, "range"))
    delay = F.unix_micros(F.greatest("latest", "inherited")) - F.unix_micros("received_at")
    late = F.coalesce(F.col("delay") > 0, F.lit(False))
    return (judged.select("collector", utc_date(F.col("received_at")).alias("log_date"), utc_hour(F.col("received_at")).alias("log_hour"), delay.alias("delay"))
            .groupBy("collector", "log_date", "log_hour")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(late).alias("late_posts"), F.greatest(F.max("delay"), F.lit(0)).alias("max_delay_us"))
            .select("collector", "log_date", "log_hour", "posts", "late_posts", (F.col("late_posts") / F.col("posts")).alias("late_share"), "max_delay_us"))
