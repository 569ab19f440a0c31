"""Batch jobs on order amounts and the dashboard's headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import activity as act
from retailpulse.operators import cdc
from retailpulse.operators import orders as ords
from retailpulse.plans import activity as activity_plans
from retailpulse.plans.cdc import ORDERS_AND_LINES_CTE, ORDER_MSGS_CTE, image_sql
from retailpulse.plans.common import as_date, days_after
from retailpulse.plans.sql_fragments import LAUNCHES_CTE
from retailpulse.sources.tables import base_province, binlog_entries, sku_info
from retailpulse.streaming.jobs import read_order_table


def _orders(spark: SparkSession, data_dir: str, order_table: str | None = None,
            days: list | None = None) -> DataFrame:
    """The order table: derived from the change log in ``data_dir``, or, when ``order_table``
    names the folder the continuous order job maintains, read from there (only the creation
    days in ``days``, so a serving query lists and reads one or two partitions)."""
    if order_table is not None:
        return read_order_table(spark, order_table, days)
    return cdc.order_table(binlog_entries(spark, data_dir))


def order_amount_total(spark: SparkSession, data_dir: str, date=None, order_table: str | None = None) -> DataFrame:
    """Sum of the amounts of orders created on ``date``."""
    d = as_date(date)
    return ords.order_amount_total(_orders(spark, data_dir, order_table, [d]), d)


def order_amount_by_hour(spark: SparkSession, data_dir: str, date=None, order_table: str | None = None) -> DataFrame:
    """A day's order amounts by hour of creation."""
    d = as_date(date)
    return ords.order_amount_by_hour(_orders(spark, data_dir, order_table, [d]), d)


def hourly_today_vs_yesterday(spark: SparkSession, data_dir: str, metric: str = "dau",
                              date=None, order_table: str | None = None) -> DataFrame:
    """Hourly values of ``metric`` ('dau' or 'order_amount') for a day and the day before."""
    ords.check_metric(metric)
    d = as_date(date)
    if metric == "dau":
        first = act.first_launch_per_day(
            activity_plans._launches(spark, data_dir, days_after(d, -1), days_after(d, 1)))
        return ords.hourly_today_vs_yesterday(metric, first, None, d)
    orders = _orders(spark, data_dir, order_table, [days_after(d, -1), d])
    return ords.hourly_today_vs_yesterday(metric, None, orders, d)


def hourly_dense_series(spark: SparkSession, data_dir: str, metric: str = "dau", date=None,
                        order_table: str | None = None) -> DataFrame:
    """The hourly today/yesterday series on all 24 hours, zeros where empty."""
    return ords.hourly_dense_series(spark, hourly_today_vs_yesterday(spark, data_dir, metric, date, order_table))


def hourly_today_vs_yesterday_amount(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return hourly_today_vs_yesterday(spark, data_dir, "order_amount", date)


def kpi_summary(spark: SparkSession, data_dir: str, date=None, order_table: str | None = None) -> DataFrame:
    """Active devices, new devices and order amount of a day, as three rows."""
    d = as_date(date)
    devices = act.dau_and_new_devices(activity_plans._launches(spark, data_dir, None, days_after(d, 1)), d)
    return ords.kpi_summary(devices, devices, order_amount_total(spark, data_dir, d, order_table))


def order_amount_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per creation day and hour, over all days."""
    return ords.order_amount_by_day_hour(_orders(spark, data_dir))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per day and province."""
    return ords.sales_by_province(_orders(spark, data_dir), base_province(spark, data_dir))


def user_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per buyer and day."""
    return ords.user_daily_orders(_orders(spark, data_dir))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders per creation day by their current status (created, paid, cancelled, shipped)."""
    entries = binlog_entries(spark, data_dir)
    return ords.order_status_funnel(cdc.order_state_upsert(entries), cdc.order_table(entries))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, order count and amount per product and day, with its category."""
    entries = binlog_entries(spark, data_dir)
    return ords.product_daily_sales(cdc.parse_order_details(entries), cdc.order_table(entries),
                                    sku_info(spark, data_dir))


ORDER_AMOUNT_TOTAL_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT DATE '2025-11-05' AS create_date,
       (SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) FROM order_table
        WHERE create_date = DATE '2025-11-05') AS total_amount"""

ORDER_AMOUNT_BY_HOUR_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT create_hour, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount FROM order_table
WHERE create_date = DATE '2025-11-05' GROUP BY create_hour"""

HOURLY_TODAY_VS_YESTERDAY_SQL = "WITH " + LAUNCHES_CTE + """,
h AS (SELECT log_date, log_hour, count(*) AS v FROM first_launch GROUP BY ALL)
SELECT log_hour AS hour,
       CAST(sum(v) FILTER (WHERE log_date = DATE '2025-11-05') AS DECIMAL(28,2)) AS today,
       CAST(sum(v) FILTER (WHERE log_date = DATE '2025-11-04') AS DECIMAL(28,2)) AS yesterday
FROM h WHERE log_date IN (DATE '2025-11-04', DATE '2025-11-05') GROUP BY log_hour"""

HOURLY_TODAY_VS_YESTERDAY_AMOUNT_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT create_hour AS hour,
       CAST(sum(total_amount) FILTER (WHERE create_date = DATE '2025-11-05') AS DECIMAL(28,2)) AS today,
       CAST(sum(total_amount) FILTER (WHERE create_date = DATE '2025-11-04') AS DECIMAL(28,2)) AS yesterday
FROM order_table WHERE create_date IN (DATE '2025-11-04', DATE '2025-11-05') GROUP BY create_hour"""

HOURLY_DENSE_SERIES_SQL = "WITH " + LAUNCHES_CTE + """,
h AS (SELECT log_date, log_hour, count(*) AS v FROM first_launch GROUP BY ALL),
hours AS (SELECT lpad(CAST(x AS VARCHAR), 2, '0') AS hour FROM range(24) t(x))
SELECT hour,
       CAST(coalesce(sum(v) FILTER (WHERE log_date = DATE '2025-11-05'), 0) AS DECIMAL(28,2)) AS today,
       CAST(coalesce(sum(v) FILTER (WHERE log_date = DATE '2025-11-04'), 0) AS DECIMAL(28,2)) AS yesterday
FROM hours LEFT JOIN h ON h.log_hour = hours.hour GROUP BY hour"""

ORDER_AMOUNT_BY_DAY_HOUR_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM order_table GROUP BY create_date, create_hour"""

SALES_BY_PROVINCE_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT create_date, province_id, p.name AS province_name, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM order_table o LEFT JOIN base_province p ON CAST(p.id AS VARCHAR) = o.province_id
GROUP BY create_date, province_id, p.name"""

USER_DAILY_ORDERS_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT user_id, create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM order_table WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id, create_date"""

PRODUCT_DAILY_SALES_SQL = "WITH " + ORDERS_AND_LINES_CTE + """
SELECT o.create_date, l.sku_id, s.category3_id, CAST(sum(l.sku_num) AS BIGINT) AS quantity,
       count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.order_price * l.sku_num) AS DECIMAL(38,2)) AS amount
FROM lines l JOIN order_table o ON o.id = l.order_id
LEFT JOIN sku_info s ON CAST(s.id AS VARCHAR) = l.sku_id
GROUP BY o.create_date, l.sku_id, s.category3_id"""

KPI_SUMMARY_SQL = "WITH " + LAUNCHES_CTE + "," + ORDER_MSGS_CTE.replace("\nentries AS", "\nentries AS", 1) + """,
seen AS (SELECT mid, min(log_date) AS first_day FROM launches WHERE mid IS NOT NULL AND mid <> '' GROUP BY mid)
SELECT * FROM (
  SELECT 1 AS k, 'dau' AS id, '新增日活' AS name,
         CAST((SELECT count(*) FROM first_launch WHERE log_date = DATE '2025-11-05') AS DECIMAL(28,2)) AS value
  UNION ALL
  SELECT 2, 'new_mid', '新增设备',
         CAST((SELECT count(*) FROM seen WHERE first_day = DATE '2025-11-05') AS DECIMAL(28,2))
  UNION ALL
  SELECT 3, 'order_amount', '新增交易额',
         (SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) FROM order_table WHERE create_date = DATE '2025-11-05')
) ORDER BY k"""
KPI_SUMMARY_SQL = KPI_SUMMARY_SQL.replace("SELECT * FROM (", "SELECT id, name, value FROM (")

# The stored order table kept by the continuous order job.
ORDER_TABLE_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT id, user_id, province_id, order_status, consignee, consignee_tel, total_amount,
       create_time, create_date, create_hour
FROM order_table"""

ORDER_STATUS_FUNNEL_SQL = "WITH " + ORDER_MSGS_CTE + f""",
changes AS (
  SELECT {image_sql('id')} AS id, event_type, {image_sql('order_status')} AS order_status
  FROM images WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY {image_sql('id')} ORDER BY executed_at DESC, entry_id DESC, row_index DESC) = 1
)
SELECT o.create_date, c.order_status, count(*) AS orders
FROM order_table o JOIN changes c ON c.id = o.id AND c.event_type <> 'DELETE'
GROUP BY o.create_date, c.order_status"""
