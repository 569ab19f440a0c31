"""DuckDB SQL fragments shared by the reference SQL of the batch jobs.

The reference SQL restates what a job returns in plain SQL over the same tables, so tests can
compare the Spark job with an independent engine. Fragments are plain CTE text.
"""

# Distinct posts whose body is a JSON object, with logType, UTC day and hour.
POSTS_CTE = """
posts AS (
  SELECT DISTINCT post_id, received_at, body FROM log_posts
),
parsed AS (
  SELECT post_id, received_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.logType') END AS log_type,
         CAST(timezone('UTC', received_at) AS DATE) AS log_date,
         strftime(timezone('UTC', received_at), '%H') AS log_hour
  FROM posts
)"""


def body_field(name: str) -> str:
    return f"CASE WHEN json_valid(body) THEN json_extract_string(body, '$.{name}') END"


LAUNCHES_CTE = POSTS_CTE + f""",
launches AS (
  SELECT post_id, {body_field('mid')} AS mid, {body_field('uid')} AS uid,
         {body_field('appId')} AS app_id, {body_field('area')} AS area, {body_field('os')} AS os,
         {body_field('channel')} AS channel, {body_field('version')} AS version,
         received_at AS ts, log_date, log_hour
  FROM parsed WHERE log_type = 'startup'
),
first_launch AS (
  SELECT mid, log_date, post_id, uid, area, os, channel, version, ts, log_hour
  FROM launches WHERE mid IS NOT NULL AND mid <> ''
  QUALIFY row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, post_id) = 1
)"""

EVENTS_CTE = POSTS_CTE + f""",
events AS (
  SELECT post_id, {body_field('mid')} AS mid, {body_field('uid')} AS uid,
         {body_field('area')} AS area, {body_field('os')} AS os,
         {body_field('eventId')} AS event_id, {body_field('pageId')} AS page_id,
         {body_field('nextPageId')} AS next_page_id, {body_field('itemId')} AS item_id,
         received_at AS ts, log_date, log_hour
  FROM parsed WHERE log_type = 'event'
)"""
