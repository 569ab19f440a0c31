"""The dashboard's figures of every day, worked out from the raw logs and the change log in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import dashboard
from retailpulse.plans import activity, alerts, cdc, sales
from retailpulse.plans.common import DEFAULT_KEYWORD
from retailpulse.plans.search import MATCHES_CTE


def daily_dashboard(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Active and new devices, orders, sales, keyword matches and coupon alerts of every day."""
    return dashboard.daily_dashboard(activity.first_launch_per_day(spark, data_dir), cdc.order_table(spark, data_dir),
                                     sales.sale_details(spark, data_dir), alerts.alert_throttle(spark, data_dir), keyword)


DAILY_DASHBOARD_SQL = f"""
WITH launches AS ({activity.DAU_TABLE_SQL}),
all_sales AS ({sales.SALE_DETAILS_SQL}),
all_matches AS (WITH {MATCHES_CTE.replace("WHERE dt = DATE '2025-11-05'", "WHERE true")} SELECT * FROM matches),
all_alerts AS ({alerts.ALERT_THROTTLE_SQL}),
all_orders AS (WITH {cdc.ORDER_MSGS_CTE} SELECT * FROM order_table),
counted AS (
  SELECT log_date, 'dau' AS name, count(*) AS n, NULL AS amount FROM launches GROUP BY log_date
  UNION ALL SELECT first_date, 'new_mid', count(*), NULL FROM (SELECT min(log_date) AS first_date FROM launches GROUP BY mid) GROUP BY first_date
  UNION ALL SELECT create_date, 'orders', count(*), sum(total_amount) FROM all_orders GROUP BY create_date
  UNION ALL SELECT dt, 'sales', count(*), NULL FROM all_sales GROUP BY dt
  UNION ALL SELECT dt, 'matches', count(*), NULL FROM all_matches GROUP BY dt
  UNION ALL SELECT CAST(timezone('UTC', alert_time) AS DATE), 'alerts', count(*), NULL FROM all_alerts GROUP BY ALL
)
SELECT log_date, CAST(coalesce(sum(n) FILTER (name = 'dau'), 0) AS BIGINT) AS dau,
       CAST(coalesce(sum(n) FILTER (name = 'new_mid'), 0) AS BIGINT) AS new_mid,
       CAST(coalesce(sum(n) FILTER (name = 'orders'), 0) AS BIGINT) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS order_amount,
       CAST(coalesce(sum(n) FILTER (name = 'sales'), 0) AS BIGINT) AS sales,
       CAST(coalesce(sum(n) FILTER (name = 'matches'), 0) AS BIGINT) AS matches,
       CAST(coalesce(sum(n) FILTER (name = 'alerts'), 0) AS BIGINT) AS alerts
FROM counted GROUP BY log_date"""
