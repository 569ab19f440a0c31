"""Batch jobs on device activity: DAU, its hourly split, new devices and breakdowns.

Jobs that ask about one date read only the posts received in the days that can matter; the
bound on ``received_at`` reaches the parquet scan, so a date-partitioned or sorted log table
skips the rest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.operators import activity as act
from retailpulse.operators import ingest, visits
from retailpulse.plans.common import as_date, day_start, days_after
from retailpulse.plans.sql_fragments import EVENTS_CTE, LAUNCHES_CTE, POSTS_CTE, body_field
from retailpulse.sources.tables import log_posts


def _launches(spark: SparkSession, data_dir: str, start: _dt.date | None = None,
              end: _dt.date | None = None, distinct: bool = False) -> DataFrame:
    posts = log_posts(spark, data_dir).select("post_id", "received_at", "body")
    if start is not None or end is not None:
        lo = day_start(start) if start else F.lit(_dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc))
        posts = ingest.posts_in_range(posts, lo, day_start(end))
    return ingest.parse_startup_logs(posts, distinct=distinct)


def first_launch_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's first launch of each UTC day."""
    return act.first_launch_per_day(_launches(spark, data_dir))


def dau_total(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Devices that launched the app on ``date``."""
    d = as_date(date)
    first = act.first_launch_per_day(_launches(spark, data_dir, d, days_after(d, 1)))
    return act.dau_total(first, d)


def dau_by_hour(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """A day's active devices by the hour of their first launch."""
    d = as_date(date)
    first = act.first_launch_per_day(_launches(spark, data_dir, d, days_after(d, 1)))
    return act.dau_by_hour(first, d)


def running_dau_by_hour(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Cumulative active devices at the end of each of the 24 hours of ``date``."""
    d = as_date(date)
    first = act.first_launch_per_day(_launches(spark, data_dir, d, days_after(d, 1)))
    return act.running_dau_by_hour(spark, first, d)


def dau_change_from_yesterday(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """A day's active devices next to those of the day before."""
    d = as_date(date)
    first = act.first_launch_per_day(_launches(spark, data_dir, days_after(d, -1), days_after(d, 1)))
    return act.dau_change_from_yesterday(first, d)


def new_devices(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Devices whose first launch ever falls on ``date``."""
    d = as_date(date)
    return act.new_devices(_launches(spark, data_dir, None, days_after(d, 1)), d)


def dau_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's active devices by area, os, channel and version of their first launch."""
    return act.dau_by_dimension(act.first_launch_per_day(_launches(spark, data_dir)))


def launch_count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and launching devices per UTC day and hour."""
    return act.launch_count_by_hour(_launches(spark, data_dir, distinct=True))


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and events together: post_id, mid, uid, log_date, log_hour (copies kept)."""
    posts = log_posts(spark, data_dir).select("post_id", "received_at", "body")
    cols = ["post_id", "mid", "uid", "log_date", "log_hour"]
    return ingest.parse_startup_logs(posts, distinct=False).select(*cols).unionByName(
        ingest.parse_event_logs(posts, distinct=False).select(*cols))


def hourly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts active in each hour, from launches and events."""
    return act.hourly_active_accounts(_activity(spark, data_dir))


def active_accounts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts active on each UTC day, from launches and events."""
    return act.active_accounts_by_day(_activity(spark, data_dir))


def approx_active_devices_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct devices per hour (within about 1%)."""
    return act.approx_active_devices_by_hour(_activity(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new devices launch the app again on each later day."""
    return act.device_retention(_launches(spark, data_dir))


def app_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every device: how long they last and what is done in them."""
    return visits.app_visits(log_posts(spark, data_dir))


FIRST_LAUNCH_PER_DAY_SQL = "WITH " + LAUNCHES_CTE + """
SELECT mid, log_date, post_id, uid, area, os, channel, version, ts, log_hour FROM first_launch"""

DAU_TOTAL_SQL = "WITH " + LAUNCHES_CTE + """
SELECT DATE '2025-11-05' AS log_date,
       (SELECT count(*) FROM first_launch WHERE log_date = DATE '2025-11-05') AS dau"""

DAU_BY_HOUR_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_hour, count(*) AS dau FROM first_launch
WHERE log_date = DATE '2025-11-05' GROUP BY log_hour"""

RUNNING_DAU_BY_HOUR_SQL = "WITH " + LAUNCHES_CTE + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h)),
hourly AS (SELECT log_hour, count(*) AS dau FROM first_launch
           WHERE log_date = DATE '2025-11-05' GROUP BY log_hour)
SELECT h.log_hour,
       CAST(sum(coalesce(dau, 0)) OVER (ORDER BY h.log_hour) AS BIGINT) AS dau_so_far
FROM hours h LEFT JOIN hourly USING (log_hour)"""

DAU_CHANGE_FROM_YESTERDAY_SQL = "WITH " + LAUNCHES_CTE + """,
t AS (SELECT count(*) FILTER (WHERE log_date = DATE '2025-11-05') AS today,
             count(*) FILTER (WHERE log_date = DATE '2025-11-04') AS yesterday
      FROM first_launch)
SELECT DATE '2025-11-05' AS log_date, today, yesterday, today - yesterday AS change FROM t"""

NEW_DEVICES_SQL = "WITH " + LAUNCHES_CTE + """,
seen AS (SELECT mid, min(log_date) AS first_day FROM launches
         WHERE mid IS NOT NULL AND mid <> '' GROUP BY mid)
SELECT DATE '2025-11-05' AS log_date,
       (SELECT count(*) FROM seen WHERE first_day = DATE '2025-11-05') AS new_mid"""

DAU_BY_DIMENSION_SQL = "WITH " + LAUNCHES_CTE + """,
pairs AS (
  SELECT log_date, 'area' AS dimension, area AS value FROM first_launch
  UNION ALL SELECT log_date, 'os', os FROM first_launch
  UNION ALL SELECT log_date, 'channel', channel FROM first_launch
  UNION ALL SELECT log_date, 'version', version FROM first_launch)
SELECT log_date, dimension, value, count(*) AS devices FROM pairs GROUP BY ALL"""

LAUNCH_COUNT_BY_HOUR_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_date, log_hour, count(*) AS launches, count(DISTINCT mid) AS devices
FROM launches WHERE mid IS NOT NULL AND mid <> '' GROUP BY log_date, log_hour"""

HOURLY_ACTIVE_ACCOUNTS_SQL = "WITH " + POSTS_CTE + f""",
act AS (SELECT {body_field('uid')} AS uid, log_date, log_hour FROM parsed
        WHERE log_type IN ('startup', 'event'))
SELECT log_date, log_hour, count(DISTINCT uid) AS accounts FROM act
WHERE uid IS NOT NULL AND uid <> '' GROUP BY log_date, log_hour"""

# Exact distinct devices per hour; the approximate job is tested against these counts.
ACTIVE_DEVICES_BY_HOUR_EXACT_SQL = "WITH " + POSTS_CTE + f""",
act AS (SELECT {body_field('mid')} AS mid, log_date, log_hour FROM parsed
        WHERE log_type IN ('startup', 'event'))
SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM act
WHERE mid IS NOT NULL AND mid <> '' GROUP BY log_date, log_hour"""

# The daily activity table kept by the continuous DAU job.
DAU_TABLE_SQL = "WITH " + LAUNCHES_CTE + """
SELECT mid, log_date, uid, area, os, channel, version, ts, log_hour FROM first_launch"""

DAU_BY_DAY_HOUR_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_date, log_hour, count(*) AS dau FROM first_launch GROUP BY log_date, log_hour"""

ACTIVE_ACCOUNTS_BY_DAY_SQL = "WITH " + POSTS_CTE + f""",
act AS (SELECT {body_field('uid')} AS uid, log_date FROM parsed WHERE log_type IN ('startup', 'event'))
SELECT log_date, count(DISTINCT uid) AS accounts FROM act
WHERE uid IS NOT NULL AND uid <> '' GROUP BY log_date"""


DEVICE_RETENTION_SQL = "WITH " + LAUNCHES_CTE + """,
cohorts AS (SELECT mid, min(log_date) AS cohort_date FROM first_launch GROUP BY mid),
sizes AS (SELECT cohort_date, count(*) AS cohort_devices FROM cohorts GROUP BY cohort_date),
days AS (SELECT cohort_date, cohort_devices, unnest(range(0, date_diff('day', cohort_date, (SELECT max(log_date) FROM first_launch)) + 1)) AS days_since FROM sizes),
active AS (SELECT cohort_date, date_diff('day', cohort_date, log_date) AS days_since, count(*) AS n FROM first_launch JOIN cohorts USING (mid) GROUP BY ALL)
SELECT cohort_date, CAST(days_since AS INTEGER) AS days_since, cohort_devices, coalesce(n, 0) AS devices, coalesce(n, 0) / cohort_devices AS share
FROM days LEFT JOIN active USING (cohort_date, days_since)"""

APP_VISITS_SQL = f"""
WITH starts AS (WITH {LAUNCHES_CTE} SELECT mid, uid, ts, 1 AS launch, NULL AS item FROM launches),
acts AS (WITH {EVENTS_CTE} SELECT mid, uid, ts, 0 AS launch, CASE WHEN event_id = 'clickItem' THEN item_id END AS item FROM events),
device_posts AS (SELECT * FROM (SELECT * FROM starts UNION ALL SELECT * FROM acts) WHERE mid <> ''),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins FROM device_posts),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM marked)
SELECT mid, min(ts) AS visit_start, max(ts) AS visit_end, CAST(sum(launch) AS BIGINT) AS launches, CAST(sum(1 - launch) AS BIGINT) AS events,
       count(DISTINCT nullif(uid, '')) AS accounts, count(DISTINCT item) AS items_viewed
FROM numbered GROUP BY mid, visit"""
