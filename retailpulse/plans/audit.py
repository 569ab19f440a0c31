"""Batch jobs on how messages arrive: more than once, or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import audit
from retailpulse.sources.tables import binlog_entries, log_posts


def replayed_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated post and entry ids with their copy count and whether the copies are identical."""
    return audit.replayed_message_audit(log_posts(spark, data_dir), binlog_entries(spark, data_dir))


def late_log_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of posts that arrive after posts with later receipt times, per collector and hour."""
    return audit.late_log_share(log_posts(spark, data_dir))


REPLAYED_MESSAGE_AUDIT_SQL = """
SELECT 'log_posts' AS source, post_id AS message_id, count(*) AS copies,
       count(DISTINCT (collector, received_at, body)) = 1 AS identical
FROM log_posts GROUP BY post_id HAVING count(*) > 1
UNION ALL
SELECT 'binlog_entries', entry_id, count(*),
       count(DISTINCT (entry_type, schema_name, table_name, event_type, executed_at, row_images)) = 1
FROM binlog_entries GROUP BY entry_id HAVING count(*) > 1"""


LATE_LOG_SHARE_SQL = """
WITH posts AS (SELECT DISTINCT post_id, collector, received_at FROM log_posts),
judged AS (
  SELECT collector, timezone('UTC', received_at) AS seen_at,
         epoch_us(max(received_at) OVER (ORDER BY post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(received_at) AS delay
  FROM posts)
SELECT collector, CAST(seen_at AS DATE) AS log_date, strftime(seen_at, '%H') AS log_hour, count(*) AS posts,
       count(*) FILTER (delay > 0) AS late_posts, count(*) FILTER (delay > 0) / count(*) AS late_share,
       greatest(coalesce(max(delay), 0), 0) AS max_delay_us
FROM judged GROUP BY ALL"""
