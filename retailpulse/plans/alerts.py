"""Batch jobs for coupon-abuse detection and coupon rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import alerts, ingest, rings
from retailpulse.plans.sql_fragments import EVENTS_CTE
from retailpulse.sources.tables import log_posts


def _events(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    posts = log_posts(spark, data_dir).select("post_id", "received_at", "body")
    return ingest.parse_event_logs(posts, distinct)


def sliding_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's events counted in five-minute windows sliding by three seconds."""
    return alerts.sliding_event_window(_events(spark, data_dir))


def device_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device window: coupon accounts and items, the action list, and whether an item was viewed."""
    return alerts.device_activity_profile(_events(spark, data_dir))


def coupon_abuse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device windows with three or more coupon accounts and no item viewed."""
    return alerts.coupon_abuse_alerts(_events(spark, data_dir, distinct=False))


def alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one alert document per device and clock minute."""
    return alerts.last_alerts(alerts.with_blocks(_events(spark, data_dir, distinct=False))).select(*alerts.DOC_COLUMNS)


def coupon_alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert documents and alerting devices per day, to watch the abuse rule's volume."""
    return alerts.coupon_alerts_by_day(alert_throttle(spark, data_dir))


def approx_coupon_accounts_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct coupon accounts per device and day."""
    posts = log_posts(spark, data_dir).select("post_id", "received_at", "body")
    return alerts.approx_coupon_accounts_per_device(ingest.parse_event_logs(posts, distinct=False))


def coupon_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into rings that took coupons on shared devices."""
    posts = log_posts(spark, data_dir).select("post_id", "received_at", "body")
    return rings.coupon_ring_components(spark, ingest.parse_event_logs(posts, distinct=False))


_WINDOWS = EVENTS_CTE + """,
dev AS (SELECT * FROM events WHERE mid IS NOT NULL AND mid <> ''),
win AS (
  SELECT d.*, make_timestamptz(CAST((floor(epoch_ms(ts) / 3000) - k) * 3000 * 1000 AS BIGINT)) AS window_start
  FROM dev d, range(100) r(k)
)"""

_PROFILE = _WINDOWS + """,
profile AS (
  SELECT mid, window_start, window_start + INTERVAL 300 SECOND AS window_end,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon' AND uid IS NOT NULL AND uid <> ''))), []) AS uids,
         coalesce(list_sort(list_distinct(list(item_id) FILTER (WHERE event_id = 'coupon' AND item_id IS NOT NULL))), []) AS item_ids,
         list(event_id ORDER BY ts, event_id) AS events,
         coalesce(bool_or(event_id = 'clickItem'), false) AS browsed
  FROM win GROUP BY mid, window_start
),
alerts AS (SELECT mid, window_start, window_end, uids, item_ids, events FROM profile
           WHERE len(uids) >= 3 AND NOT browsed)"""

SLIDING_EVENT_WINDOW_SQL = "WITH " + _WINDOWS + """
SELECT mid, window_start, window_start + INTERVAL 300 SECOND AS window_end, count(*) AS n_events
FROM win GROUP BY mid, window_start"""

DEVICE_ACTIVITY_PROFILE_SQL = "WITH " + _PROFILE + """
SELECT * FROM profile"""

COUPON_ABUSE_ALERTS_SQL = "WITH " + _PROFILE + """
SELECT * FROM alerts"""

ALERT_THROTTLE_SQL = "WITH " + _PROFILE + """,
docs AS (
  SELECT mid, CAST(floor(epoch_us(window_end - INTERVAL 1 MICROSECOND) / 60000000) AS BIGINT) AS alert_minute,
         window_end - INTERVAL 1 MICROSECOND AS alert_time, uids, item_ids, events, window_end
  FROM alerts
)
SELECT mid || ':' || CAST(alert_minute AS VARCHAR) AS doc_id, mid, alert_minute, alert_time, uids, item_ids, events
FROM docs QUALIFY row_number() OVER (PARTITION BY mid, alert_minute ORDER BY window_end DESC) = 1"""

# Exact distinct coupon accounts per device and day; the estimate is tested against it.
COUPON_ACCOUNTS_PER_DEVICE_EXACT_SQL = "WITH " + EVENTS_CTE + """
SELECT mid, log_date, count(DISTINCT uid) AS accounts FROM events
WHERE event_id = 'coupon' AND mid IS NOT NULL AND mid <> '' AND uid IS NOT NULL AND uid <> ''
GROUP BY mid, log_date"""

COUPON_EDGES_SQL = "WITH " + EVENTS_CTE + """
SELECT DISTINCT uid, mid FROM events
WHERE event_id = 'coupon' AND mid IS NOT NULL AND mid <> '' AND uid IS NOT NULL AND uid <> ''"""

COUPON_ALERTS_BY_DAY_SQL = ALERT_THROTTLE_SQL.replace(
    "SELECT mid || ':' || CAST(alert_minute AS VARCHAR) AS doc_id, mid, alert_minute, alert_time, uids, item_ids, events\n"
    "FROM docs QUALIFY row_number() OVER (PARTITION BY mid, alert_minute ORDER BY window_end DESC) = 1",
    """, thr AS (SELECT * FROM docs
             QUALIFY row_number() OVER (PARTITION BY mid, alert_minute ORDER BY window_end DESC) = 1)
SELECT CAST(timezone('UTC', alert_time) AS DATE) AS alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices
FROM thr GROUP BY ALL""")
