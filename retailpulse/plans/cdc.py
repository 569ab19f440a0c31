"""Batch jobs over the order database's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.operators import accounts, cdc
from retailpulse.plans.common import as_date
from retailpulse.sources import sinks
from retailpulse.sources.storage import job_folder
from retailpulse.sources.tables import BINLOG_ENTRIES_SCHEMA, binlog_entries, user_info


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return binlog_entries(spark, data_dir)


def cdc_route_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries carrying new orders or new order lines, with their topic."""
    return cdc.cdc_route_inserts(_entries(spark, data_dir))


def cdc_flatten_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat name -> value record per changed row."""
    return cdc.cdc_flatten_rows(_entries(spark, data_dir))


def binlog_to_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per inserted order or line row, with its topic."""
    return cdc.binlog_to_order_messages(_entries(spark, data_dir))


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed new orders, one per order id."""
    return cdc.parse_orders(_entries(spark, data_dir))


def parse_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed new order lines, one per line id."""
    return cdc.parse_order_details(_entries(spark, data_dir))


def mask_order_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked consignee name and phone of each new order."""
    return cdc.mask_order_pii(cdc.parse_orders(_entries(spark, data_dir)))


def order_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-order messages whose id, amount or creation time cannot be read."""
    return cdc.order_parse_rejects(_entries(spark, data_dir))


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order table (accepted, masked, one row per order id)."""
    return cdc.order_table(_entries(spark, data_dir))


def merge_order_changes(entries: DataFrame, table: str) -> None:
    """Merges the order changes in ``entries`` into the order-state table at ``table``; changes may come again, or late."""
    sinks.write_keyed_batch(cdc.last_order_changes(entries), table)


def read_order_state(spark: SparkSession, table: str) -> DataFrame:
    """The current orders of an order-state table; deleted ones are kept there as markers only."""
    schema = cdc.last_order_changes(spark.createDataFrame([], BINLOG_ENTRIES_SCHEMA)).schema
    rows = sinks.read_keyed(spark, table, schema)
    return (sinks.resolve_latest(rows, ["id"], cdc.ORDER_STATE_VERSION, schema.names)
            .filter(~F.col("deleted")).select(*cdc.ORDER_STATE_COLUMNS))


def order_state_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current state of every order after its inserts, updates and deletes, merged into the table at ``table``."""
    path = table or job_folder(spark, "order_state")
    merge_order_changes(_entries(spark, data_dir), path)
    return read_order_state(spark, path)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured payments checked against the current orders."""
    return cdc.payment_reconciliation(_entries(spark, data_dir))


def user_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each user's level, gender and birthday stayed the same."""
    return accounts.user_dimension_history(cdc.user_versions(user_info(spark, data_dir), _entries(spark, data_dir)))


def user_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user snapshot brought up to date with user changes from the change log."""
    return cdc.user_dimension_refresh(user_info(spark, data_dir), _entries(spark, data_dir))


def jdbc_dimension_scan(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """The users referenced by the orders created on ``date``, read from the user dimension."""
    orders = cdc.parse_orders(_entries(spark, data_dir)).filter(F.col("create_date") == F.lit(as_date(date)))
    return cdc.users_for_orders(user_info(spark, data_dir), orders) \
        .select("id", "login_name", "user_level", "birthday", "gender")


def image_sql(name: str, col: str = "image") -> str:
    return f"list_filter({col}, lambda x: x.name = '{name}')[1].value"


def _dec2(expr: str, precision: int = 18) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+([.][0-9]{{1,2}})?') "
            f"THEN TRY_CAST(trim({expr}) AS DECIMAL({precision},2)) END")


def _utc_time(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END")


ENTRIES_CTE = """
entries AS (SELECT DISTINCT ON (entry_id) * FROM binlog_entries),
images AS (
  SELECT entry_id, entry_type, table_name, event_type, executed_at,
         unnest(row_images) AS image,
         CAST(unnest(generate_series(0, len(row_images) - 1)) AS INTEGER) AS row_index
  FROM entries WHERE entry_type = 'ROWDATA' AND len(row_images) > 0
)"""

ORDER_MSGS_CTE = ENTRIES_CTE + f""",
order_msgs AS (
  SELECT entry_id, row_index, {image_sql('id')} AS id, {image_sql('user_id')} AS user_id,
         {image_sql('province_id')} AS province_id, {image_sql('order_status')} AS order_status,
         {image_sql('payment_way')} AS payment_way, {image_sql('consignee')} AS consignee,
         {image_sql('consignee_tel')} AS consignee_tel,
         {_dec2(image_sql('total_amount'))} AS total_amount,
         {_utc_time(image_sql('create_time'))} AS create_time,
         executed_at AS arrived_at,
         {image_sql('total_amount')} AS raw_amount, {image_sql('create_time')} AS raw_create_time
  FROM images WHERE table_name = 'order_info' AND event_type = 'INSERT'
),
orders AS (
  SELECT id, user_id, province_id, order_status, payment_way, consignee, consignee_tel,
         total_amount, create_time, CAST(create_time AS DATE) AS create_date,
         strftime(create_time, '%H') AS create_hour, arrived_at
  FROM order_msgs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1
),
checked AS (
  SELECT *, nullif(concat_ws(',',
      CASE WHEN id IS NULL OR id = '' THEN 'id' END,
      CASE WHEN total_amount IS NULL THEN 'amount' END,
      CASE WHEN create_time IS NULL THEN 'create_time' END), '') AS reason
  FROM order_msgs
),
order_table AS (
  SELECT id, user_id, province_id, order_status,
         CASE WHEN consignee = '' THEN consignee ELSE substr(consignee, 1, 1) || '**' END AS consignee,
         regexp_replace(consignee_tel, '([0-9]{{3}})[0-9]{{4}}([0-9]{{4}})', '\\1****\\2', 'g') AS consignee_tel,
         total_amount, create_time, CAST(create_time AS DATE) AS create_date,
         strftime(create_time, '%H') AS create_hour, arrived_at
  FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1
)"""

LINES_CTE = f""",
line_msgs AS (
  SELECT entry_id, row_index, {image_sql('id')} AS id, {image_sql('order_id')} AS order_id,
         {image_sql('sku_id')} AS sku_id, {image_sql('sku_name')} AS sku_name,
         {_dec2(image_sql('order_price'))} AS order_price,
         CASE WHEN regexp_full_match(trim({image_sql('sku_num')}), '[+-]?[0-9]+')
              THEN TRY_CAST(trim({image_sql('sku_num')}) AS INTEGER) END AS sku_num,
         executed_at AS arrived_at
  FROM images WHERE table_name = 'order_detail' AND event_type = 'INSERT'
),
lines AS (
  SELECT id, order_id, sku_id, sku_name, order_price, sku_num, arrived_at FROM line_msgs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1
)"""

ORDERS_AND_LINES_CTE = ORDER_MSGS_CTE + LINES_CTE

CDC_ROUTE_INSERTS_SQL = """
SELECT DISTINCT entry_id, CASE WHEN table_name = 'order_info' THEN 'order' ELSE 'order_detail' END AS topic,
       CAST(len(row_images) AS INTEGER) AS n_rows, executed_at
FROM binlog_entries
WHERE entry_type = 'ROWDATA' AND event_type = 'INSERT'
  AND table_name IN ('order_info', 'order_detail') AND len(row_images) > 0"""

CDC_FLATTEN_ROWS_SQL = "WITH " + ENTRIES_CTE + """
SELECT entry_id, row_index, table_name, event_type, map_from_entries(image) AS cols FROM images"""

BINLOG_TO_ORDER_MESSAGES_SQL = "WITH " + ENTRIES_CTE + """
SELECT entry_id, row_index, CASE WHEN table_name = 'order_info' THEN 'order' ELSE 'order_detail' END AS topic,
       CAST(to_json(map_from_entries(image)) AS VARCHAR) AS value, executed_at
FROM images WHERE event_type = 'INSERT' AND table_name IN ('order_info', 'order_detail')"""

PARSE_ORDERS_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT * FROM orders"""

PARSE_ORDER_DETAILS_SQL = "WITH " + ORDERS_AND_LINES_CTE + """
SELECT * FROM lines"""

MASK_ORDER_PII_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT id,
       CASE WHEN consignee = '' THEN consignee ELSE substr(consignee, 1, 1) || '**' END AS consignee_masked,
       regexp_replace(consignee_tel, '([0-9]{3})[0-9]{4}([0-9]{4})', '\\1****\\2', 'g') AS consignee_tel_masked
FROM orders"""

ORDER_PARSE_REJECTS_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT entry_id, row_index, id, reason, raw_amount, raw_create_time FROM checked WHERE reason IS NOT NULL"""

ORDER_STATE_UPSERT_SQL = "WITH " + ENTRIES_CTE + f""",
changes AS (
  SELECT {image_sql('id')} AS id, event_type, executed_at, entry_id, row_index,
         {image_sql('order_status')} AS order_status, {image_sql('user_id')} AS user_id,
         {image_sql('operate_time')} AS operate_time, {_dec2(image_sql('total_amount'))} AS total_amount
  FROM images WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, entry_id DESC, row_index DESC) = 1
)
SELECT id, order_status, user_id, operate_time, total_amount, executed_at AS changed_at
FROM changes WHERE event_type <> 'DELETE'"""

USER_VERSIONS_CTE = ENTRIES_CTE + f""",
changes AS (
  SELECT TRY_CAST({image_sql('id')} AS BIGINT) AS id, {image_sql('id')} AS id_text, event_type,
         executed_at, entry_id, row_index,
         {image_sql('user_level')} AS user_level, {image_sql('gender')} AS gender,
         CASE WHEN regexp_full_match({image_sql('birthday')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({image_sql('birthday')} AS DATE) END AS birthday
  FROM images WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
all_rows AS (
  SELECT id, 0 AS rnk, NULL::TIMESTAMPTZ AS executed_at, NULL::BIGINT AS entry_id, NULL::INTEGER AS row_index,
         false AS deleted, user_level, gender, birthday FROM user_info
  UNION ALL
  SELECT id, 1, executed_at, entry_id, row_index, event_type = 'DELETE', user_level, gender, birthday
  FROM changes WHERE id IS NOT NULL AND CAST(id AS VARCHAR) = id_text
)"""

USER_DIMENSION_REFRESH_SQL = "WITH " + USER_VERSIONS_CTE + """,
last AS (
  SELECT * FROM all_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY rnk DESC, executed_at DESC NULLS LAST,
                                                       entry_id DESC NULLS LAST, row_index DESC NULLS LAST) = 1
)
SELECT id, user_level, gender, birthday FROM last WHERE NOT deleted"""

JDBC_DIMENSION_SCAN_SQL = "WITH " + ORDER_MSGS_CTE + """
SELECT id, login_name, user_level, birthday, gender FROM user_info
WHERE CAST(id AS VARCHAR) IN (SELECT user_id FROM orders WHERE create_date = DATE '2025-11-05')"""


USER_DIMENSION_HISTORY_SQL = "WITH " + USER_VERSIONS_CTE + """,
at_once AS (
  SELECT id, rnk, executed_at, deleted, CASE WHEN NOT deleted THEN user_level END AS user_level,
         CASE WHEN NOT deleted THEN gender END AS gender, CASE WHEN NOT deleted THEN birthday END AS birthday
  FROM all_rows QUALIFY row_number() OVER (PARTITION BY id, rnk, executed_at ORDER BY entry_id DESC, row_index DESC) = 1
),
changed AS (
  SELECT *, row_number() OVER w = 1 OR deleted <> lag(deleted) OVER w OR user_level IS DISTINCT FROM lag(user_level) OVER w
            OR gender IS DISTINCT FROM lag(gender) OVER w OR birthday IS DISTINCT FROM lag(birthday) OVER w AS begins
  FROM at_once WINDOW w AS (PARTITION BY id ORDER BY rnk, executed_at)
)
SELECT id, user_level, gender, birthday, valid_from, valid_to FROM (
  SELECT *, executed_at AS valid_from, lead(executed_at) OVER (PARTITION BY id ORDER BY rnk, executed_at) AS valid_to
  FROM changed WHERE begins)
WHERE NOT deleted"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH state AS ({ORDER_STATE_UPSERT_SQL}),
payment AS (WITH {ENTRIES_CTE} SELECT {image_sql('order_id')} AS order_id, {_dec2(image_sql('total_amount'))} AS amount
            FROM images WHERE table_name = 'payment_info' AND event_type = 'INSERT'),
paid AS (SELECT order_id, count(*) AS payments, CASE WHEN count(*) = count(amount) THEN CAST(sum(amount) AS DECIMAL(28,2)) END AS paid_amount
         FROM payment GROUP BY order_id),
joined AS (SELECT coalesce(p.order_id, o.id) AS order_id, o.id, order_status, total_amount AS order_amount, payments, paid_amount
           FROM (SELECT * FROM state WHERE id IS NOT NULL) o FULL OUTER JOIN paid p ON p.order_id = o.id)
SELECT order_id, order_status, order_amount, coalesce(payments, 0) AS payments, paid_amount,
       CASE WHEN id IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'no_payment'
            WHEN order_status IS NULL OR order_status NOT IN ('1002', '1004') THEN 'not_marked_paid'
            WHEN order_amount IS NULL OR paid_amount IS NULL THEN 'amount_unknown'
            WHEN order_amount <> paid_amount THEN 'amount_differs' ELSE 'ok' END AS result
FROM joined WHERE payments IS NOT NULL OR order_status IN ('1002', '1004')"""

UNPAID_ORDERS_SQL = f"""
WITH changes AS (WITH {ENTRIES_CTE} SELECT {image_sql('id')} AS id, event_type, executed_at, entry_id, row_index, {image_sql('order_status')} AS order_status,
                 {_utc_time(image_sql('expire_time'))} AS expire_time
                 FROM images WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
placed AS (WITH {ORDER_MSGS_CTE} SELECT id, user_id, total_amount, create_time, entry_id, row_index FROM checked WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1),
due AS (SELECT p.id, p.user_id, p.total_amount, p.create_time, c.expire_time FROM placed p JOIN changes c USING (entry_id, row_index)
        WHERE c.expire_time <= (SELECT max(timezone('UTC', executed_at)) FROM binlog_entries)),
last AS (SELECT d.*, c.event_type, c.order_status FROM due d JOIN changes c ON c.id = d.id AND timezone('UTC', c.executed_at) <= d.expire_time
         QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY c.executed_at DESC, c.entry_id DESC, c.row_index DESC) = 1)
SELECT id, user_id, total_amount, create_time, expire_time FROM last WHERE event_type <> 'DELETE' AND order_status = '1001'"""
