"""App log posts: stamping, routing, parsing and quarantine.

Input is a DataFrame shaped like ``log_posts``: ``post_id, collector, received_at, body``.
The receipt time ``received_at`` is the event time of every log. A post can be delivered
more than once; copies share their ``post_id`` and are identical, so operators that must count
posts drop copies after projecting to the few columns they need, which keeps the shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.jsonlog import is_object_fields, read_fields, stamp_body
from retailpulse.functions.rows import once_per_key
from retailpulse.functions.timeutil import utc_date, utc_hour

STARTUP = "startup"
EVENT = "event"
TOPICS = (STARTUP, EVENT)

STARTUP_FIELDS = {  # output column -> body field
    "mid": "mid", "uid": "uid", "app_id": "appId", "area": "area", "os": "os",
    "channel": "channel", "version": "version",
}
EVENT_FIELDS = {
    "mid": "mid", "uid": "uid", "area": "area", "os": "os", "event_id": "eventId",
    "page_id": "pageId", "next_page_id": "nextPageId", "item_id": "itemId",
}


def topic_of(log_type: Column) -> Column:
    """'startup' when logType is exactly 'startup', otherwise 'event'."""
    return F.when(log_type == F.lit(STARTUP), F.lit(STARTUP)).otherwise(F.lit(EVENT))


def _has_ts() -> Column:
    return F.array_contains(F.json_object_keys("body"), "ts")


def stamp_ingest_time(posts: DataFrame) -> DataFrame:
    """post_id, value (the body with ts = receipt time in epoch ms), ts; object bodies only."""
    ts = F.unix_millis(F.col("received_at"))
    p = posts.select("post_id", "body", ts.alias("ts"), read_fields(F.col("body"), ["logType"]).alias("_j"))
    out = p.filter(is_object_fields(F.col("_j"))) \
        .select("post_id", stamp_body(F.col("body"), _has_ts(), F.col("ts")).alias("value"), "ts")
    return distinct_posts_by_id(out)


def distinct_posts_by_id(df: DataFrame) -> DataFrame:
    return df if df.isStreaming else once_per_key(df, "post_id")


def route_logs(posts: DataFrame) -> DataFrame:
    """post_id, topic for every post whose body is a JSON object."""
    p = posts.select("post_id", read_fields(F.col("body"), ["logType"]).alias("_j"))
    p = p.filter(is_object_fields(F.col("_j")))
    return distinct_posts_by_id(p.select("post_id", topic_of(F.col("_j.logType")).alias("topic")))


def stamped_and_routed(posts: DataFrame) -> DataFrame:
    """post_id, topic, value, received_at, dt: the collector's output for object bodies.

    Copies of a post are not dropped here; batch callers drop them, streams use a watermark.
    """
    ts = F.unix_millis(F.col("received_at"))
    p = posts.select("post_id", "received_at", "body", read_fields(F.col("body"), ["logType"]).alias("_j"))
    return p.filter(is_object_fields(F.col("_j"))).select(
        "post_id",
        topic_of(F.col("_j.logType")).alias("topic"),
        stamp_body(F.col("body"), _has_ts(), ts).alias("value"),
        "received_at",
        utc_date(F.col("received_at")).alias("dt"),
    )


def _typed(posts: DataFrame, log_type: str, fields: dict[str, str]) -> DataFrame:
    j = read_fields(F.col("body"), ["logType", *fields.values()])
    p = posts.withColumn("_j", j).filter(F.col("_j.logType") == F.lit(log_type))
    cols = [F.col("_j").getField(src).alias(dst) for dst, src in fields.items()]
    ts = F.col("received_at")
    return p.select(
        "post_id", *cols, ts.alias("ts"),
        utc_date(ts).alias("log_date"), utc_hour(ts).alias("log_hour"),
    )


def parse_startup_logs(posts: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed launches: post_id, mid, uid, app_id, area, os, channel, version, ts, log_date, log_hour.

    ``distinct=False`` keeps delivered copies; use it where copies cannot change the result
    (minimum, distinct counts) to save the shuffle.
    """
    out = _typed(posts, STARTUP, STARTUP_FIELDS)
    return distinct_posts_by_id(out) if distinct else out


def parse_event_logs(posts: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed events: post_id, mid, uid, area, os, event_id, page_id, next_page_id, item_id,
    ts, log_date, log_hour. Numeric ids read as their decimal text."""
    out = _typed(posts, EVENT, EVENT_FIELDS)
    return distinct_posts_by_id(out) if distinct else out


def with_reject_reason(posts: DataFrame) -> DataFrame:
    """Adds ``reason``: 'unparseable', 'no_type', 'no_device', or null for a usable post."""
    j = F.col("_j")
    reason = (F.when(~is_object_fields(j), F.lit("unparseable"))
              .when(~F.coalesce(j["logType"].isin(*TOPICS), F.lit(False)), F.lit("no_type"))
              .when(F.coalesce(j["mid"], F.lit("")) == F.lit(""), F.lit("no_device")))
    return posts.withColumn("_j", read_fields(F.col("body"), ["logType", "mid"])) \
        .withColumn("reason", reason).drop("_j")


def log_parse_rejects(posts: DataFrame) -> DataFrame:
    """post_id, reason, received_at, body for posts that cannot be used."""
    out = with_reject_reason(posts).filter(F.col("reason").isNotNull()) \
        .select("post_id", "reason", "received_at", "body")
    return distinct_posts_by_id(out)


def posts_in_range(posts: DataFrame, start: Column, end: Column) -> DataFrame:
    """Posts received in [start, end); the bound reaches the parquet scan as a pushed filter."""
    return posts.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
