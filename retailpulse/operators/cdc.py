"""The order database's change log: routing, flattening, typing and keyed state.

Input is a DataFrame shaped like ``binlog_entries``: ``entry_id, entry_type, schema_name,
table_name, event_type, executed_at, row_images`` where ``row_images`` holds one list of
(name, value) pairs per changed row. An entry can be delivered twice; copies share their
``entry_id`` and are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.rows import once_per_key
from retailpulse.functions.text import is_decimal2, mask_name, mask_phone, parse_decimal2, parse_int
from retailpulse.functions.timeutil import parse_iso_date, parse_utc_datetime, utc_date, utc_hour

ORDER_TABLE = "order_info"
LINE_TABLE = "order_detail"
USER_TABLE = "user_info"
PAYMENT_TABLE = "payment_info"
UNPAID_STATUS = "1001"  # created
PAID_STATUSES = ("1002", "1004")  # paid, and shipped since
# Change-log table -> message topic for new orders and new order lines.
INSERT_TOPICS = {ORDER_TABLE: "order", LINE_TABLE: "order_detail"}

ORDER_TEXT_COLUMNS = ["id", "user_id", "province_id", "order_status", "payment_way",
                      "consignee", "consignee_tel"]
LINE_TEXT_COLUMNS = ["id", "order_id", "sku_id", "sku_name"]


def distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per entry_id (copies of an entry are identical)."""
    if entries.isStreaming:
        return entries.withWatermark("executed_at", "3 hours").dropDuplicatesWithinWatermark(["entry_id"])
    return once_per_key(entries, "entry_id")


def rowdata(entries: DataFrame, table: str | None = None, events: tuple[str, ...] | None = None) -> DataFrame:
    """Row-change entries, optionally of one table and some event types (exact match)."""
    cond = F.col("entry_type") == F.lit("ROWDATA")
    if table is not None:
        cond = cond & (F.col("table_name") == F.lit(table))
    if events is not None:
        cond = cond & F.col("event_type").isin(*events)
    return entries.filter(cond)


def image_value(image: Column, name: str) -> Column:
    """Value of column ``name`` in a row image, null when absent."""
    return F.try_element_at(F.filter(image, lambda e: e["name"] == F.lit(name)), F.lit(1))["value"]


def cdc_route_inserts(entries: DataFrame) -> DataFrame:
    """entry_id, topic, n_rows, executed_at for INSERT entries of orders and lines with rows."""
    topic = F.when(F.col("table_name") == F.lit(ORDER_TABLE), F.lit(INSERT_TOPICS[ORDER_TABLE])) \
        .otherwise(F.lit(INSERT_TOPICS[LINE_TABLE]))
    ins = (rowdata(entries, events=("INSERT",))
           .filter(F.col("table_name").isin(*INSERT_TOPICS) & (F.size("row_images") > 0))
           .select("entry_id", topic.alias("topic"), F.size("row_images").alias("n_rows"), "executed_at"))
    return ins if ins.isStreaming else ins.dropDuplicates(["entry_id"])


def exploded_images(entries: DataFrame) -> DataFrame:
    """One row per row image: entry columns plus row_index (0-based) and image."""
    return entries.select("entry_id", "table_name", "event_type", "executed_at",
                          F.posexplode("row_images").alias("row_index", "image"))


def cdc_flatten_rows(entries: DataFrame) -> DataFrame:
    """entry_id, row_index, table_name, event_type, cols (name -> text) per row image."""
    rows = exploded_images(distinct_entries(rowdata(entries).drop("schema_name")))
    return rows.select("entry_id", F.col("row_index").cast("int").alias("row_index"), "table_name",
                       "event_type", F.map_from_entries("image").alias("cols"))


def insert_messages(entries: DataFrame, table: str, distinct: bool = True) -> DataFrame:
    """Row images of INSERT entries on ``table``: entry_id, row_index, executed_at, image.

    ``distinct=False`` keeps delivered copies of an entry; callers that resolve one row per id
    with a struct maximum use it, since identical copies cannot change a maximum and the
    de-duplication shuffle of whole entries is saved.
    """
    ins = rowdata(entries, table, ("INSERT",)).select("entry_id", "executed_at", "row_images")
    ins = ins if ins.isStreaming or not distinct else once_per_key(ins, "entry_id")
    return ins.select("entry_id", "executed_at",
                      F.posexplode("row_images").alias("row_index", "image")) \
        .withColumn("row_index", F.col("row_index").cast("int"))


def binlog_to_order_messages(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """entry_id, row_index, topic, value (JSON of the image, all values text), executed_at.

    ``distinct=False`` keeps delivered copies, for callers that drop them by themselves.
    """
    ins = rowdata(entries, events=("INSERT",)).filter(F.col("table_name").isin(*INSERT_TOPICS))
    topic = F.when(F.col("table_name") == F.lit(ORDER_TABLE), F.lit(INSERT_TOPICS[ORDER_TABLE])) \
        .otherwise(F.lit(INSERT_TOPICS[LINE_TABLE]))
    ins = ins.select("entry_id", "executed_at", "row_images", topic.alias("topic"))
    ins = ins if ins.isStreaming or not distinct else once_per_key(ins, "entry_id")
    return ins.select("entry_id", F.posexplode("row_images").alias("row_index", "image"),
                      "topic", "executed_at") \
        .select("entry_id", F.col("row_index").cast("int").alias("row_index"), "topic",
                F.to_json(F.map_from_entries("image")).alias("value"), "executed_at")


def inserted_images(entries: DataFrame, tables: tuple[str, ...] = tuple(INSERT_TOPICS)) -> DataFrame:
    """topic, entry_id, row_index, executed_at, image of every row inserted into ``tables``, copies of entries included."""
    topic = F.coalesce(*(F.when(F.col("table_name") == F.lit(table), F.lit(INSERT_TOPICS[table])) for table in tables))
    return (rowdata(entries, events=("INSERT",)).filter(F.col("table_name").isin(*tables))
            .select(topic.alias("topic"), "entry_id", "executed_at", F.posexplode("row_images").alias("row_index", "image"))
            .withColumn("row_index", F.col("row_index").cast("int")))


def message_images(messages: DataFrame) -> DataFrame:
    """The same from messages of the order and line topics; ``image`` is null where the text is no JSON object."""
    columns = F.map_entries(F.from_json("value", "map<string,string>"))
    image = F.transform(columns, lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    return messages.select("topic", F.col("position").alias("entry_id"), "row_index", F.col("happened_at").alias("executed_at"), image.alias("image"))


def order_message_fields(msgs: DataFrame) -> DataFrame:
    """Typed order fields from order message images (one row per message)."""
    text = [image_value(F.col("image"), c).alias(c) for c in ORDER_TEXT_COLUMNS]
    raw_amount = image_value(F.col("image"), "total_amount")
    raw_create = image_value(F.col("image"), "create_time")
    create_time = parse_utc_datetime(raw_create)
    return msgs.select(
        "entry_id", "row_index", *text,
        parse_decimal2(raw_amount).alias("total_amount"),
        create_time.alias("create_time"),
        utc_date(create_time).alias("create_date"),
        utc_hour(create_time).alias("create_hour"),
        F.col("executed_at").alias("arrived_at"),
        raw_amount.alias("raw_amount"), raw_create.alias("raw_create_time"),
    )


ORDER_COLUMNS = ["id", "user_id", "province_id", "order_status", "payment_way", "consignee",
                 "consignee_tel", "total_amount", "create_time", "create_date", "create_hour",
                 "arrived_at"]


def latest_per_id(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: the message with the latest arrival, then greatest entry_id and row_index.

    ``max`` over a struct that leads with the ordering fields is a declarative aggregate, so it
    combines map-side before the shuffle.
    """
    order = ["arrived_at", "entry_id", "row_index"]
    payload = [c for c in columns if c not in ("id",) and c not in order]
    best = F.max(F.struct(*order, *payload)).alias("m")
    return df.groupBy("id").agg(best).select("id", *[f"m.{c}" for c in columns if c != "id"])


def parse_orders(entries: DataFrame) -> DataFrame:
    """One typed row per order id from INSERT messages on order_info."""
    typed = order_message_fields(insert_messages(entries, ORDER_TABLE, distinct=False))
    return latest_per_id(typed, ORDER_COLUMNS).select(*ORDER_COLUMNS)


def order_reject_reason(typed: DataFrame) -> Column:
    """Comma-joined failing checks ('id', 'amount', 'create_time'), or null when all pass."""
    bad_id = F.col("id").isNull() | (F.col("id") == F.lit(""))
    bad_amount = ~is_decimal2(F.col("raw_amount")) | F.col("total_amount").isNull()
    bad_time = F.col("create_time").isNull()
    parts = F.array_compact(F.array(F.when(bad_id, F.lit("id")), F.when(bad_amount, F.lit("amount")),
                                    F.when(bad_time, F.lit("create_time"))))
    return F.when(F.size(parts) > 0, F.array_join(parts, ","))


def checked_orders(msgs: DataFrame) -> DataFrame:
    """Order messages with their typed fields and ``reason`` (null when they pass)."""
    typed = order_message_fields(msgs)
    return typed.withColumn("reason", order_reject_reason(typed))


def typed_order_messages(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Every order message of the change log with its typed fields and ``reason``."""
    return checked_orders(insert_messages(entries, ORDER_TABLE, distinct))


def order_parse_rejects(entries: DataFrame) -> DataFrame:
    """entry_id, row_index, id, reason, raw_amount, raw_create_time of failing order messages."""
    return typed_order_messages(entries).filter(F.col("reason").isNotNull()) \
        .select("entry_id", "row_index", "id", "reason", "raw_amount", "raw_create_time")


STORED_ORDER_COLUMNS = ["id", "user_id", "province_id", "order_status", "consignee",
                        "consignee_tel", "total_amount", "create_time", "create_date", "create_hour"]


def mask_orders(orders: DataFrame) -> DataFrame:
    """Replaces consignee and consignee_tel by their masks."""
    return orders.withColumn("consignee", mask_name(F.col("consignee"))) \
        .withColumn("consignee_tel", mask_phone(F.col("consignee_tel")))


def mask_order_pii(orders: DataFrame) -> DataFrame:
    """id, consignee_masked, consignee_tel_masked."""
    return orders.select("id", mask_name(F.col("consignee")).alias("consignee_masked"),
                         mask_phone(F.col("consignee_tel")).alias("consignee_tel_masked"))


def accepted_order_messages(entries: DataFrame) -> DataFrame:
    """Order messages that pass every check, masked, with their ordering fields."""
    ok = typed_order_messages(entries, distinct=False).filter(F.col("reason").isNull())
    return mask_orders(ok).select("entry_id", "row_index", "arrived_at", *STORED_ORDER_COLUMNS)


def accepted_orders(entries: DataFrame) -> DataFrame:
    """One masked row per accepted order id, with its arrival time (latest message wins)."""
    msgs = accepted_order_messages(entries)
    return latest_per_id(msgs, ["id", "arrived_at", "entry_id", "row_index", *STORED_ORDER_COLUMNS[1:]]) \
        .select(*STORED_ORDER_COLUMNS, "arrived_at")


def order_table(entries: DataFrame) -> DataFrame:
    """The stored order table: one masked row per accepted order id (batch form)."""
    return accepted_orders(entries).select(*STORED_ORDER_COLUMNS)


LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "arrived_at"]


def line_message_fields(msgs: DataFrame) -> DataFrame:
    text = [image_value(F.col("image"), c).alias(c) for c in LINE_TEXT_COLUMNS]
    return msgs.select(
        "entry_id", "row_index", *text,
        parse_decimal2(image_value(F.col("image"), "order_price")).alias("order_price"),
        parse_int(image_value(F.col("image"), "sku_num")).alias("sku_num"),
        F.col("executed_at").alias("arrived_at"),
    )


def parse_order_details(entries: DataFrame) -> DataFrame:
    """One typed row per line id from INSERT messages on order_detail."""
    typed = line_message_fields(insert_messages(entries, LINE_TABLE, distinct=False))
    return latest_per_id(typed, LINE_COLUMNS).select(*LINE_COLUMNS)


ORDER_STATE_VERSION = ["changed_at", "entry_id", "row_index"]
ORDER_STATE_COLUMNS = ["id", "order_status", "user_id", "operate_time", "total_amount", "changed_at"]


def last_order_changes(entries: DataFrame) -> DataFrame:
    """The last change of every order in ``entries``, with its place in the change log and whether it is a deletion."""
    # Copies of an entry are identical, so they cannot change the last change per id.
    changes = rowdata(entries, ORDER_TABLE, ("INSERT", "UPDATE", "DELETE")) \
        .select("entry_id", "event_type", "executed_at", "row_images")
    rows = changes.select("entry_id", "event_type", "executed_at",
                          F.posexplode("row_images").alias("row_index", "image"))
    img = F.col("image")
    last = F.max(F.struct(
        F.col("executed_at").alias("changed_at"), F.col("entry_id"), F.col("row_index"),
        (F.col("event_type") == F.lit("DELETE")).alias("deleted"),
        image_value(img, "order_status").alias("order_status"),
        image_value(img, "user_id").alias("user_id"),
        image_value(img, "operate_time").alias("operate_time"),
        parse_decimal2(image_value(img, "total_amount")).alias("total_amount"),
    )).alias("c")
    return rows.withColumn("id", image_value(img, "id")).groupBy("id").agg(last).select("id", "c.*")


def order_state_upsert(entries: DataFrame) -> DataFrame:
    """Current state per order id after applying inserts, updates and deletes in change order."""
    return last_order_changes(entries).filter(~F.col("deleted")).select(*ORDER_STATE_COLUMNS)


PLACED_COLUMNS = ["user_id", "total_amount", "create_time", "expire_time"]


def order_changes(entries: DataFrame) -> DataFrame:
    """Every change of an order: id, changed_at, entry_id, row_index, deleted, order_status, accepted, and PLACED_COLUMNS.

    ``accepted`` is true for new orders that pass every check.
    """
    img = F.col("image")
    raw = {name: image_value(img, name) for name in ("id", "order_status", "user_id", "create_time", "total_amount", "expire_time")}
    rows = exploded_images(rowdata(entries, ORDER_TABLE, ("INSERT", "UPDATE", "DELETE"))).select(
        "entry_id", F.col("row_index").cast("int").alias("row_index"), "event_type", F.col("executed_at").alias("changed_at"),
        raw["id"].alias("id"), raw["order_status"].alias("order_status"), raw["user_id"].alias("user_id"),
        raw["total_amount"].alias("raw_amount"), parse_decimal2(raw["total_amount"]).alias("total_amount"),
        parse_utc_datetime(raw["create_time"]).alias("create_time"), parse_utc_datetime(raw["expire_time"]).alias("expire_time"))
    accepted = (F.col("event_type") == F.lit("INSERT")) & order_reject_reason(rows).isNull()
    return rows.select("id", *ORDER_STATE_VERSION, (F.col("event_type") == F.lit("DELETE")).alias("deleted"), "order_status",
                       accepted.alias("accepted"), *PLACED_COLUMNS)


def unpaid_at_expiry(changes: DataFrame, until: Column) -> DataFrame:
    """id and PLACED_COLUMNS of orders that were still unpaid when their time for payment ran out, at or before ``until``.

    ``changes`` are all of ``order_changes`` for the orders in question. The newest accepted message sets an
    order's time; what counts is the last change by then, whatever followed.
    """
    placed = F.max(F.when(F.col("accepted"), F.struct(*ORDER_STATE_VERSION, *PLACED_COLUMNS))).over(Window.partitionBy("id"))
    last = F.max(F.struct(*ORDER_STATE_VERSION, "deleted", "order_status"))
    return (changes.withColumn("placed", placed)
            .filter((F.col("changed_at") <= F.col("placed.expire_time")) & (F.col("placed.expire_time") <= until))
            .groupBy("id").agg(last.alias("last"), F.max("placed").alias("placed"))
            .filter(~F.col("last.deleted") & (F.col("last.order_status") == F.lit(UNPAID_STATUS)))
            .select("id", *(f"placed.{c}" for c in PLACED_COLUMNS)))


def payment_reconciliation(entries: DataFrame) -> DataFrame:
    """order_id, order_status, order_amount, payments, paid_amount, result for every order that is paid or should be.

    Payments are summed by order before they meet the orders. Payments without an order id form one row.
    """
    images = insert_messages(entries, PAYMENT_TABLE, distinct=False).dropDuplicates(["entry_id", "row_index"])
    amount = parse_decimal2(image_value(F.col("image"), "total_amount"))
    paid = (images.select(image_value(F.col("image"), "order_id").alias("order_id"), amount.alias("amount"))
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("sum"), F.count("amount").alias("readable"))
            .select("order_id", "payments", F.when(F.col("readable") == F.col("payments"), F.col("sum")).cast("decimal(28,2)").alias("paid_amount")))
    orders = (order_state_upsert(entries).filter(F.col("id").isNotNull())
              .select(F.col("id").alias("o_id"), "order_status", F.col("total_amount").alias("order_amount")))
    settled = F.coalesce(F.col("order_status").isin(*PAID_STATUSES), F.lit(False))
    result = (F.when(F.col("o_id").isNull(), F.lit("no_order"))
              .when(F.col("payments").isNull(), F.lit("no_payment"))
              .when(~settled, F.lit("not_marked_paid"))
              .when(F.col("order_amount").isNull() | F.col("paid_amount").isNull(), F.lit("amount_unknown"))
              .when(F.col("order_amount") != F.col("paid_amount"), F.lit("amount_differs"))
              .otherwise(F.lit("ok")))
    return (orders.join(paid, orders["o_id"] == paid["order_id"], "full").filter(F.col("payments").isNotNull() | settled)
            .select(F.coalesce("order_id", "o_id").alias("order_id"), "order_status", "order_amount",
                    F.coalesce("payments", F.lit(0)).alias("payments"), "paid_amount", result.alias("result")))


def decimal_id(text: Column) -> Column:
    """The BIGINT whose decimal text equals ``text``, else null ('007' names no id)."""
    as_long = text.try_cast("bigint")
    return F.when(as_long.cast("string") == text, as_long)


def user_versions(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Every known version of every user: id, rank, executed_at, entry_id, row_index, deleted, user_level, gender, birthday.

    The snapshot's rows have rank 0 and no time; changes from the change log have rank 1.
    """
    changes = rowdata(entries, USER_TABLE, ("INSERT", "UPDATE", "DELETE")) \
        .select("entry_id", "event_type", "executed_at", "row_images")
    rows = changes.select("entry_id", "event_type", "executed_at",
                          F.posexplode("row_images").alias("row_index", "image"))
    img = F.col("image")
    change_rows = rows.select(
        decimal_id(image_value(img, "id")).alias("id"),
        F.lit(1).alias("rank"), "executed_at", "entry_id", "row_index",
        (F.col("event_type") == F.lit("DELETE")).alias("deleted"),
        image_value(img, "user_level").alias("user_level"),
        image_value(img, "gender").alias("gender"),
        parse_iso_date(image_value(img, "birthday")).alias("birthday"),
    ).filter(F.col("id").isNotNull())
    snap = users.select(
        "id", F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("executed_at"),
        F.lit(None).cast("long").alias("entry_id"), F.lit(None).cast("int").alias("row_index"),
        F.lit(False).alias("deleted"), "user_level", "gender", "birthday")
    return snap.unionByName(change_rows)


def user_dimension_refresh(users: DataFrame, entries: DataFrame) -> DataFrame:
    """user_info snapshot with user changes from the change log applied (id, level, gender, birthday).

    The last version per id wins; the snapshot ranks before any change. This is one shuffle on id with
    map-side combining.
    """
    state = user_versions(users, entries).groupBy("id").agg(
        F.max(F.struct("rank", "executed_at", "entry_id", "row_index", "deleted",
                       "user_level", "gender", "birthday")).alias("s"))
    return state.filter(~F.col("s.deleted")).select("id", "s.user_level", "s.gender", "s.birthday")


def users_for_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """The user rows referenced by ``orders.user_id`` (compared as decimal text).

    A left-semi join: the distinct referenced ids are the small side, so adaptive execution
    can broadcast them and Spark can push a runtime filter into the user scan; nothing is
    collected to the driver however many ids a day has.
    """
    ids = orders.select(F.col("user_id").alias("ref")).filter(F.col("ref").isNotNull()).distinct()
    keyed = users.withColumn("_id_text", F.col("id").cast("string"))
    return keyed.join(ids, keyed["_id_text"] == ids["ref"], "left_semi").drop("_id_text")


def read_jdbc_users(spark, url: str, table: str, ids: DataFrame, properties: dict[str, str] | None = None,
                    num_partitions: int = 8, lower: int = 0, upper: int = 1 << 31) -> DataFrame:
    """Users of a JDBC table restricted to ``ids`` (a DataFrame with column ``ref``).

    The table is read in ``num_partitions`` range slices of ``id`` and semi-joined with the ids,
    so the key list never passes through the driver.
    """
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions, properties=properties or {})
    return users_for_orders(df, ids.withColumnRenamed("ref", "user_id"))
