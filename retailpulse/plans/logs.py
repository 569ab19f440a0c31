"""Batch jobs over received app logs: stamping, routing, typing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import ingest
from retailpulse.plans.sql_fragments import EVENTS_CTE, LAUNCHES_CTE, POSTS_CTE, body_field
from retailpulse.sources.tables import log_posts


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_posts(spark, data_dir)


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log with its ts set to the receipt time in epoch milliseconds."""
    return ingest.stamp_ingest_time(_posts(spark, data_dir).select("post_id", "received_at", "body"))


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic, launch or event, of each received log."""
    return ingest.route_logs(_posts(spark, data_dir).select("post_id", "body"))


def parse_startup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launch rows with event time, UTC day and hour."""
    return ingest.parse_startup_logs(_posts(spark, data_dir).select("post_id", "received_at", "body"))


def parse_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event rows with event time, UTC day and hour."""
    return ingest.parse_event_logs(_posts(spark, data_dir).select("post_id", "received_at", "body"))


def log_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that cannot be used, with the first reason that applies."""
    return ingest.log_parse_rejects(_posts(spark, data_dir))


STAMP_INGEST_TIME_SQL = "WITH " + POSTS_CTE + """
SELECT post_id,
       CAST(json_merge_patch(body, json_object('ts', epoch_ms(received_at))) AS VARCHAR) AS value,
       epoch_ms(received_at) AS ts
FROM parsed WHERE is_object"""

ROUTE_LOGS_SQL = "WITH " + POSTS_CTE + """
SELECT post_id, CASE WHEN log_type = 'startup' THEN 'startup' ELSE 'event' END AS topic
FROM parsed WHERE is_object"""

PARSE_STARTUP_LOGS_SQL = "WITH " + LAUNCHES_CTE + """
SELECT post_id, mid, uid, app_id, area, os, channel, version, ts, log_date, log_hour FROM launches"""

PARSE_EVENT_LOGS_SQL = "WITH " + EVENTS_CTE + """
SELECT post_id, mid, uid, area, os, event_id, page_id, next_page_id, item_id, ts, log_date, log_hour
FROM events"""

LOG_PARSE_REJECTS_SQL = "WITH " + POSTS_CTE + f""",
r AS (
  SELECT post_id, received_at, body,
         CASE WHEN NOT is_object THEN 'unparseable'
              WHEN log_type IS NULL OR log_type NOT IN ('startup', 'event') THEN 'no_type'
              WHEN coalesce({body_field('mid')}, '') = '' THEN 'no_device' END AS reason
  FROM parsed)
SELECT post_id, reason, received_at, body FROM r WHERE reason IS NOT NULL"""

# The collector's output: stamped, routed, one row per post.
COLLECT_AND_ROUTE_LOGS_SQL = "WITH " + POSTS_CTE + """
SELECT post_id, CASE WHEN log_type = 'startup' THEN 'startup' ELSE 'event' END AS topic,
       CAST(json_merge_patch(body, json_object('ts', epoch_ms(received_at))) AS VARCHAR) AS value,
       received_at, log_date AS dt
FROM parsed WHERE is_object"""

TOPIC_SINK_SQL = "WITH " + POSTS_CTE + """
SELECT CASE WHEN log_type = 'startup' THEN 'startup' ELSE 'event' END AS topic,
       CAST(json_merge_patch(body, json_object('ts', epoch_ms(received_at))) AS VARCHAR) AS value
FROM parsed WHERE is_object"""

RAW_LOG_ARCHIVE_SQL = "WITH " + POSTS_CTE + """
SELECT log_date AS dt,
       CAST(json_merge_patch(body, json_object('ts', epoch_ms(received_at))) AS VARCHAR) AS line
FROM parsed WHERE is_object"""
