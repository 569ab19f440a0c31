"""Batch jobs joining orders with their lines and buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import cdc, sales
from retailpulse.plans.cdc import ORDERS_AND_LINES_CTE
from retailpulse.sources import sinks
from retailpulse.sources.storage import job_folder
from retailpulse.sources.tables import binlog_entries, sku_info, user_info


def _orders_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    entries = binlog_entries(spark, data_dir)
    return cdc.parse_orders(entries), cdc.parse_order_details(entries)


def order_detail_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order/line pairs arriving within one 12 s window sliding by 3 s."""
    return sales.order_detail_window_join(*_orders_lines(spark, data_dir))


def dedupe_joined_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window-joined pair once, with its window count and earliest window."""
    return sales.dedupe_joined_pairs(*_orders_lines(spark, data_dir))


def order_detail_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines matched by order id: matched, order only, or line only."""
    return sales.order_detail_match_status(*_orders_lines(spark, data_dir))


def order_detail_buffered_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines arriving from 1 hour before to 30 minutes after their order."""
    return sales.order_detail_buffered_join(*_orders_lines(spark, data_dir))


def order_line_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after (or before) its order each line arrives."""
    return sales.order_line_arrival_lag(*_orders_lines(spark, data_dir))


def enrich_with_user(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Buffered-join pairs with the buyer's gender, level and age; unknown buyers dropped."""
    orders, lines = _orders_lines(spark, data_dir)
    pairs = sales.order_detail_buffered_join(orders, lines)
    with_order = pairs.join(orders.selectExpr("id AS order_id", "user_id", "create_date"), "order_id")
    return sales.enrich_with_user(with_order, user_info(spark, data_dir), as_of) \
        .select("order_id", "order_detail_id", "user_id", "user_gender", "user_level", "user_age")


def project_sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sale row for every match-status row."""
    orders, lines = _orders_lines(spark, data_dir)
    return sales.project_sale_detail(sales.order_detail_match_status(orders, lines), orders, lines)


def sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows of accepted orders joined to their lines and buyers (batch form of the stream)."""
    entries = binlog_entries(spark, data_dir)
    return sales.sale_details(cdc.accepted_orders(entries), cdc.parse_order_details(entries),
                              user_info(spark, data_dir))


def buyer_product_day_sales(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """What each buyer bought of each product per day, kept in a table by day.

    ``table`` names its folder. Days that a run has rows for are stored anew, and readers see their latest
    storing; other days stay as they are.
    """
    entries = binlog_entries(spark, data_dir)
    path = table or job_folder(spark, "buyer_product_day_sales")
    rows = sales.buyer_product_day_sales(cdc.order_table(entries), cdc.parse_order_details(entries), user_info(spark, data_dir), sku_info(spark, data_dir))
    sinks.write_keyed_batch(rows, path, "dt")
    return sinks.latest_snapshot(sinks.read_keyed(spark, path, rows.schema, "dt"), "dt").select(*sales.BUYER_PRODUCT_COLUMNS)


_PAIRS = """,
pairs AS (
  SELECT o.id AS order_id, l.id AS order_detail_id, o.arrived_at AS order_arrived_at,
         l.arrived_at AS line_arrived_at, o.user_id, o.create_date,
         floor(epoch_ms(o.arrived_at) / 3000) AS po, floor(epoch_ms(l.arrived_at) / 3000) AS pl
  FROM orders o JOIN lines l ON l.order_id = o.id
)"""

ORDER_DETAIL_WINDOW_JOIN_SQL = "WITH " + ORDERS_AND_LINES_CTE + _PAIRS + """
SELECT order_id, order_detail_id FROM pairs WHERE abs(po - pl) <= 3"""

DEDUPE_JOINED_PAIRS_SQL = "WITH " + ORDERS_AND_LINES_CTE + _PAIRS + """
SELECT order_id, order_detail_id, CAST(4 - abs(po - pl) AS INTEGER) AS windows,
       make_timestamptz(CAST((greatest(po, pl) - 3) * 3000 AS BIGINT) * 1000) AS first_window_start
FROM pairs WHERE abs(po - pl) <= 3"""

ORDER_DETAIL_MATCH_STATUS_SQL = "WITH " + ORDERS_AND_LINES_CTE + """
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.present AND l.present THEN 'matched'
            WHEN o.present THEN 'order_only' ELSE 'line_only' END AS status
FROM (SELECT *, true AS present FROM orders) o
FULL OUTER JOIN (SELECT *, true AS present FROM lines) l ON l.order_id = o.id"""

ORDER_DETAIL_BUFFERED_JOIN_SQL = "WITH " + ORDERS_AND_LINES_CTE + _PAIRS + """
SELECT order_id, order_detail_id, order_arrived_at, line_arrived_at FROM pairs
WHERE line_arrived_at BETWEEN order_arrived_at - INTERVAL 1 HOUR AND order_arrived_at + INTERVAL 30 MINUTE"""

ORDER_LINE_ARRIVAL_LAG_SQL = "WITH " + ORDERS_AND_LINES_CTE + """,
j AS (SELECT l.id AS order_detail_id, l.order_id, o.id AS o_id, epoch_us(l.arrived_at) - epoch_us(o.arrived_at) AS lag_us,
             CAST(trunc((epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) / 1000.0) AS BIGINT) AS lag_ms
      FROM lines l LEFT JOIN orders o ON o.id = l.order_id)
SELECT order_detail_id, order_id, lag_ms,
       CASE WHEN o_id IS NULL THEN 'orphan' WHEN lag_us < 0 THEN 'early'
            WHEN lag_us <= 1800000000 THEN 'on_time' ELSE 'late' END AS status
FROM j"""

ENRICH_WITH_USER_SQL = "WITH " + ORDERS_AND_LINES_CTE + _PAIRS + """
SELECT order_id, order_detail_id, user_id, u.gender AS user_gender, u.user_level,
       CAST(floor(date_diff('day', u.birthday, create_date) / 365) AS INTEGER) AS user_age
FROM pairs JOIN user_info u ON CAST(u.id AS VARCHAR) = pairs.user_id
WHERE line_arrived_at BETWEEN order_arrived_at - INTERVAL 1 HOUR AND order_arrived_at + INTERVAL 30 MINUTE"""

PROJECT_SALE_DETAIL_SQL = "WITH " + ORDERS_AND_LINES_CTE + """,
s AS (SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
             CASE WHEN o.id IS NOT NULL AND l.order_id IS NOT NULL THEN 'matched'
                  WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS status,
             o.order_status, o.create_time, o.user_id, o.create_date, l.sku_id, l.sku_name, l.order_price
      FROM orders o FULL OUTER JOIN lines l ON l.order_id = o.id)
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_name,
       CASE WHEN status = 'order_only' THEN CAST(0 AS DECIMAL(18,2)) ELSE order_price END AS sku_price,
       create_date AS dt
FROM s"""

SALES_CTE = ORDERS_AND_LINES_CTE + """,
sales AS (
  SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
         l.sku_id, l.sku_name, l.order_price AS sku_price, u.gender AS user_gender, u.user_level,
         CAST(floor(date_diff('day', u.birthday, o.create_date) / 365) AS INTEGER) AS user_age,
         o.create_date AS dt
  FROM order_table o JOIN lines l ON l.order_id = o.id
   AND l.arrived_at BETWEEN o.arrived_at - INTERVAL 1 HOUR AND o.arrived_at + INTERVAL 30 MINUTE
  JOIN user_info u ON CAST(u.id AS VARCHAR) = o.user_id
)"""

SALE_DETAILS_SQL = "WITH " + SALES_CTE + """
SELECT * FROM sales"""


BUYER_PRODUCT_DAY_SALES_SQL = "WITH " + ORDERS_AND_LINES_CTE + """,
bought AS (
  SELECT o.create_date AS dt, o.user_id, l.sku_id, CAST(sum(l.sku_num) AS BIGINT) AS sku_num, count(DISTINCT o.id) AS order_count,
         CAST(sum(l.order_price * l.sku_num) AS DECIMAL(38,2)) AS order_amount
  FROM order_table o JOIN lines l ON l.order_id = o.id GROUP BY ALL)
SELECT dt, user_id, sku_id, u.gender AS user_gender, CAST(floor(date_diff('day', u.birthday, dt) / 365) AS INTEGER) AS user_age,
       u.user_level, p.sku_name, p.spu_id, p.tm_id AS sku_tm_id, p.category3_id AS sku_category3_id, sku_num, order_count, order_amount
FROM bought JOIN user_info u ON CAST(u.id AS VARCHAR) = user_id LEFT JOIN sku_info p ON CAST(p.id AS VARCHAR) = sku_id"""
