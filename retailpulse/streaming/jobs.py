"""The continuous jobs of the shop.

* ``collect_and_route_logs``  stamp, route, publish and archive received logs
* ``binlog_to_order_messages`` relay inserted orders and lines as JSON messages
* ``dau_stream``              first launch per device and day, upserted by (mid, day)
* ``dau_hourly_stream``       hourly DAU, refreshed for the days a batch touches
* ``order_stream``            typed, masked orders upserted by id; rejects set aside
* ``order_amount_hourly_stream`` hourly order count and amount, refreshed per touched day
* ``coupon_alert_stream``     coupon-abuse alerts keyed by device and minute
* ``unpaid_order_stream``     orders still unpaid when their time for payment runs out
* ``sale_detail_stream``      orders joined to lines and buyers, upserted by pair

Each ``start_*`` function returns the started queries; each ``read_*`` function returns the
resolved output table. Jobs read the raw log or change log, or the messages of its topics.

What a job has to remember stands in its tables, not in streaming state: a batch adds its rows, and
whatever depends on them is worked out anew from the stored rows with the same keys. So the tables end up
the same however late or often a message comes, and wherever batches are cut.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailpulse.functions.rows import once_per_key
from retailpulse.functions.timeutil import utc_date
from retailpulse.operators import activity as act
from retailpulse.operators import accounts, alerts, cdc, ingest, orders, sales
from retailpulse.sources import sinks

#: How far the batches of a job have come in the time of its source.
PROGRESS_SCHEMA = T.StructType().add("run", "string").add("latest", "timestamp")
LATENESS = "12 hours"  # how long an alert waits for logs that come late
TRIGGER = "3 seconds"


@dataclass
class Folders:
    """Output and checkpoint folders of one job."""

    out: str
    checkpoint: str

    def at(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    def cp(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"


def _start(df: DataFrame, name: str, folders: Folders, handler: Callable[[DataFrame, str], None], once: bool) -> StreamingQuery:
    """Starts a query that gives each batch to ``handler``, with a name for the batch that it keeps when it is repeated.

    The source is read again for each use of a batch, as whole logs and changes take up many times the space
    in memory that they have in files. Handlers hold what they take from them, if they need it more than once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch, f"{query}-{batch_id}")

    w = (df.writeStream.queryName(f"{name}-{abs(hash(folders.checkpoint)) % 10**8}")
         .option("checkpointLocation", folders.cp(name)).foreachBatch(handle))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=TRIGGER)
    return w.start()


def _posts(source: DataFrame) -> DataFrame:
    """Received posts, from the log itself or from messages of its topics."""
    if "body" in source.columns:
        return source.select("post_id", "received_at", "body")
    return source.select(F.col("position").alias("post_id"), F.col("happened_at").alias("received_at"), F.col("value").alias("body"))


def _inserts(source: DataFrame, *tables: str) -> DataFrame:
    """Rows inserted into ``tables``, from the change log itself or from messages of their topics."""
    return cdc.inserted_images(source, tables) if "row_images" in source.columns else cdc.message_images(source)


def _days(rows: DataFrame, col: str) -> list:
    """The days of a micro-batch: a handful of values, bounded by the stream's time span."""
    return [r[0] for r in rows.select(col).distinct().collect() if r[0] is not None]


def _with_ids(stored: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The stored rows whose ``key`` is one of ``ids(key)``.

    The smallest and largest id bound the scan. Ids of one batch lie close together, so most files of a
    large table are skipped by their statistics.
    """
    low, high = ids.agg(F.min(key), F.max(key)).first()
    return stored.filter(F.col(key).between(F.lit(low), F.lit(high))).join(ids.select(key).distinct(), key, "left_semi")


# ---------------------------------------------------------------- collector

COLLECTED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("dt", T.DateType()),
])


def _not_stored(rows: DataFrame, source: DataFrame, time: str, table: str, schema: T.StructType, keys: list[str], run: str) -> DataFrame:
    """The rows of a micro-batch, once per key, that no other batch has stored in the table at ``table``.

    The table is partitioned by ``dt``, the day of the message's own time. Copies share that time,
    so only the batch's days are read, and a message counts however late it comes. Days and bounds of the keys
    come from two columns of the batch as its ``source`` has it, without reading any text.
    """
    low, high, days = source.agg(F.min(keys[0]), F.max(keys[0]), F.collect_set(utc_date(F.col(time)))).first()
    stored = (sinks.read_keyed(rows.sparkSession, table, T.StructType([*schema.fields, T.StructField("run", T.StringType())]), "dt")
              .filter((F.col("dt").isin(*days) | F.col("dt").isNull()) & (F.col("run") != F.lit(run)))
              .filter(F.col(keys[0]).between(F.lit(low), F.lit(high))))
    return once_per_key(rows, *keys).join(stored.select(*keys), keys, "left_anti")


def start_collect_and_route_logs(posts: DataFrame, folders: Folders, once: bool = False,
                                 kafka_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Stamps each log with its receipt time, publishes it to its topic, archives it by day,
    and sets unparseable bodies aside. Every post is published once, in whatever order posts and
    their copies arrive: the ``collected`` table, written last, tells which ones have been."""
    def handle(batch: DataFrame, run: str) -> None:
        rejects = ingest.with_reject_reason(batch).filter(F.col("reason") == F.lit("unparseable"))
        sinks.write_keyed_batch(rejects.select("post_id", "received_at", "body"), folders.at("rejects"))
        out = _not_stored(ingest.stamped_and_routed(batch), batch, "received_at", folders.at("collected"), COLLECTED_SCHEMA, ["post_id"], run).persist()
        sinks.write_topics(out.withColumnsRenamed({"post_id": "position", "received_at": "happened_at"}), folders.at("topics"), run, kafka_options)
        sinks.write_archive(out, folders.at("archive"), run)
        sinks.write_keyed_batch(out.withColumn("run", F.lit(run)), folders.at("collected"), "dt")
        out.unpersist()

    return [_start(posts.select("post_id", "received_at", "body"), "collect_and_route_logs", folders, handle, once)]


def read_collected(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = sinks.read_keyed(spark, folders.at("collected"), COLLECTED_SCHEMA, "dt")
    return sinks.resolve_latest(rows, ["post_id"], ["received_at"], COLLECTED_SCHEMA.fieldNames())


# ---------------------------------------------------------------- change-log relay

MESSAGE_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("row_index", T.IntegerType()),
    T.StructField("topic", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("executed_at", T.TimestampType()), T.StructField("dt", T.DateType()),
])


def start_binlog_to_order_messages(entries: DataFrame, folders: Folders, once: bool = False,
                                   kafka_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Relays inserted order and line rows as JSON messages on the 'order' and 'order_detail'
    topics. A replayed entry publishes nothing new, and a late one is published all the same."""
    def handle(batch: DataFrame, run: str) -> None:
        msgs = cdc.binlog_to_order_messages(batch, distinct=False).withColumn("dt", utc_date(F.col("executed_at")))
        msgs = _not_stored(msgs, batch, "executed_at", folders.at("messages"), MESSAGE_SCHEMA, ["entry_id", "row_index"], run).persist()
        sinks.write_topics(msgs.withColumnsRenamed({"entry_id": "position", "executed_at": "happened_at"}), folders.at("topics"), run, kafka_options)
        sinks.write_keyed_batch(msgs.withColumn("run", F.lit(run)), folders.at("messages"), "dt")
        msgs.unpersist()

    return [_start(entries, "binlog_to_order_messages", folders, handle, once)]


def read_order_messages(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = sinks.read_keyed(spark, folders.at("messages"), MESSAGE_SCHEMA, "dt")
    return sinks.resolve_latest(rows, ["entry_id", "row_index"], ["executed_at"], MESSAGE_SCHEMA.fieldNames()).drop("dt")


# ---------------------------------------------------------------- daily active devices

DAU_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), T.StructField("uid", T.StringType()),
    T.StructField("area", T.StringType()), T.StructField("os", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("post_id", T.LongType()),
    T.StructField("log_hour", T.StringType()), T.StructField("log_date", T.DateType()),
])
DAU_COLUMNS = ["mid", "log_date", "uid", "area", "os", "channel", "version", "ts", "log_hour"]
HOURLY_DAU_SCHEMA = T.StructType([
    T.StructField("log_hour", T.StringType()), T.StructField("dau", T.LongType()),
    T.StructField("log_date", T.DateType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("body", T.StringType()),
])


def start_dau_stream(posts: DataFrame, folders: Folders, once: bool = False, refresh_hourly: bool = True) -> list[StreamingQuery]:
    """Adds each batch's first launch per device and UTC day to a day-partitioned table keyed by
    (mid, log_date), where the earliest one counts, however late it comes. With ``refresh_hourly``
    the hourly DAU of the days a batch touched is recomputed from that table and stored as that
    batch's snapshot of those days. Unusable posts go to ``rejects``."""
    def handle(batch: DataFrame, run: str) -> None:
        rejects = ingest.with_reject_reason(batch).filter(F.col("reason").isNotNull())
        sinks.write_keyed_batch(rejects.select(*REJECT_SCHEMA.names), folders.at("rejects"))
        first = act.first_launch_per_day(ingest.parse_startup_logs(batch, distinct=False)).persist()
        sinks.write_keyed_batch(first.select(*DAU_SCHEMA.names), folders.at("dau"), "log_date")
        days = _days(first, "log_date") if refresh_hourly else []
        if days:
            hourly = act.dau_by_day_hour(read_dau(batch.sparkSession, folders, days)).select(*HOURLY_DAU_SCHEMA.names)
            sinks.write_keyed_batch(hourly, folders.at("dau_hourly"), "log_date")
        first.unpersist()

    return [_start(_posts(posts), "dau_stream", folders, handle, once)]


def read_dau(spark: SparkSession, folders: Folders, days: list | None = None) -> DataFrame:
    """Each device's first launch of every day, or of ``days``, whose partitions alone are then read."""
    rows = sinks.read_keyed(spark, folders.at("dau"), DAU_SCHEMA, "log_date")
    rows = rows if days is None else rows.filter(F.col("log_date").isin(*days))
    return sinks.resolve_latest(rows, ["mid", "log_date"], ["ts", "post_id"],
                                DAU_SCHEMA.fieldNames(), smallest=True).select(*DAU_COLUMNS)


def read_dau_hourly(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = sinks.read_keyed(spark, folders.at("dau_hourly"), HOURLY_DAU_SCHEMA, "log_date")
    return sinks.latest_snapshot(rows, "log_date").select("log_date", "log_hour", "dau")


# ---------------------------------------------------------------- orders

#: ``gone`` marks a day that an order has left, as a newer message gives it another creation day.
ORDER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("province_id", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("consignee", T.StringType()), T.StructField("consignee_tel", T.StringType()),
    T.StructField("total_amount", T.DecimalType(18, 2)), T.StructField("create_time", T.TimestampType()),
    T.StructField("create_hour", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("entry_id", T.LongType()), T.StructField("row_index", T.IntegerType()),
    T.StructField("gone", T.BooleanType()), T.StructField("create_date", T.DateType()),
])
ORDER_VERSION = ["arrived_at", "entry_id", "row_index"]
ORDER_REJECT_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("row_index", T.IntegerType()),
    T.StructField("id", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("raw_amount", T.StringType()), T.StructField("raw_create_time", T.StringType()),
])
HOURLY_ORDER_SCHEMA = T.StructType([
    T.StructField("create_hour", T.StringType()), T.StructField("orders", T.LongType()),
    T.StructField("total_amount", T.DecimalType(28, 2)), T.StructField("create_date", T.DateType()),
])


def _newest(columns: list[str]) -> Column:
    """The newest version of an order or line; a marker of the same version yields to the row itself."""
    return F.max(F.struct(*ORDER_VERSION, (~F.col("gone")).alias("here"), *columns))


def _orders_by_day(versions: DataFrame) -> DataFrame:
    """For each order in ``versions`` and each day it has had, a row: the newest version, ``gone`` from all days but its own."""
    payload = [c for c in ORDER_SCHEMA.names if c not in ("id", "gone", *ORDER_VERSION)]
    return (versions.groupBy("id").agg(_newest(payload).alias("o"), F.collect_set("create_date").alias("days"))
            .select("id", "o.*", F.explode("days").alias("day"))
            .withColumn("gone", F.col("day") != F.col("create_date"))
            .withColumn("create_date", F.col("day")).select(*ORDER_SCHEMA.names))


def start_order_stream(entries: DataFrame, folders: Folders, once: bool = False,
                       refresh_hourly: bool = True) -> list[StreamingQuery]:
    """Types new orders, sets rejected messages aside, masks name and phone before storage and
    upserts by order id into a table partitioned by creation day. With ``refresh_hourly``
    the hourly order count and amount of the touched days are recomputed from that table."""
    def handle(batch: DataFrame, run: str) -> None:
        typed = cdc.checked_orders(batch.filter(F.col("topic") == F.lit(cdc.INSERT_TOPICS[cdc.ORDER_TABLE]))).persist()
        sinks.write_keyed_batch(typed.filter(F.col("reason").isNotNull()).select(*ORDER_REJECT_SCHEMA.names), folders.at("rejects"))
        new = cdc.mask_orders(typed.filter(F.col("reason").isNull())).withColumn("gone", F.lit(False)).select(*ORDER_SCHEMA.names)
        known = _with_ids(sinks.read_keyed(batch.sparkSession, folders.at("orders"), ORDER_SCHEMA, "create_date"), "id", new)
        stored = _orders_by_day(new.unionByName(known.select(*ORDER_SCHEMA.names))).persist()
        sinks.write_keyed_batch(stored, folders.at("orders"), "create_date")
        days = _days(stored, "create_date") if refresh_hourly else []
        if days:
            table = read_order_table(batch.sparkSession, folders.at("orders"), days)
            # A day that its last order has left keeps one row, without an hour.
            hourly = (orders.order_amount_by_day_hour(table).select(*HOURLY_ORDER_SCHEMA.names)
                      .unionByName(stored.select("create_date").distinct(), allowMissingColumns=True))
            sinks.write_keyed_batch(hourly, folders.at("orders_hourly"), "create_date")
        stored.unpersist()
        typed.unpersist()

    return [_start(_inserts(entries, cdc.ORDER_TABLE), "order_stream", folders, handle, once)]


def read_order_table(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    """The resolved order table stored at ``path``; with ``days`` only those creation-day
    partitions are listed and read."""
    rows = sinks.read_keyed(spark, path, ORDER_SCHEMA, "create_date")
    if days is not None:
        rows = rows.filter(F.col("create_date").isin(*days))
    return (sinks.resolve_latest(rows, ["id", "create_date"], ORDER_VERSION, ORDER_SCHEMA.fieldNames())
            .filter(~F.col("gone")).select(*cdc.STORED_ORDER_COLUMNS))


def read_orders(spark: SparkSession, folders: Folders) -> DataFrame:
    return read_order_table(spark, folders.at("orders"))


def read_order_rejects(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = sinks.read_keyed(spark, folders.at("rejects"), ORDER_REJECT_SCHEMA)
    return sinks.resolve_latest(rows, ["entry_id", "row_index"], ["id"], ORDER_REJECT_SCHEMA.fieldNames())


def read_orders_hourly(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = sinks.read_keyed(spark, folders.at("orders_hourly"), HOURLY_ORDER_SCHEMA, "create_date")
    return (sinks.latest_snapshot(rows, "create_date").filter(F.col("create_hour").isNotNull())
            .select("create_date", "create_hour", "orders", "total_amount"))


# ---------------------------------------------------------------- unpaid orders

ORDER_CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("entry_id", T.LongType()), T.StructField("row_index", T.IntegerType()),
    T.StructField("deleted", T.BooleanType()), T.StructField("order_status", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("user_id", T.StringType()),
    T.StructField("total_amount", T.DecimalType(18, 2)), T.StructField("create_time", T.TimestampType()),
    T.StructField("expire_time", T.TimestampType()),
])
EXPIRY_SCHEMA = T.StructType([ORDER_CHANGE_SCHEMA["id"], ORDER_CHANGE_SCHEMA["expire_time"], T.StructField("expire_date", T.DateType())])
UNPAID_SCHEMA = T.StructType([ORDER_CHANGE_SCHEMA["id"], *(ORDER_CHANGE_SCHEMA[c] for c in cdc.PLACED_COLUMNS), T.StructField("gone", T.BooleanType())])


def start_unpaid_order_stream(entries: DataFrame, folders: Folders, once: bool = False) -> list[StreamingQuery]:
    """Flags orders that are still unpaid when their time for payment runs out.

    The change log's own latest time is the clock. A batch judges the orders whose time has run out since the
    last one, even if nothing else happened to them, and those that it brings changes of, which may be late.
    Orders are found by the day of their expiry, their changes by id."""
    def handle(batch: DataFrame, run: str) -> None:
        spark = batch.sparkSession
        new = cdc.order_changes(batch).filter(F.col("id").isNotNull()).select(*ORDER_CHANGE_SCHEMA.names).persist()
        sinks.write_keyed_batch(new, folders.at("changes"))
        expiring = new.filter(F.col("accepted") & F.col("expire_time").isNotNull()).withColumn("expire_date", utc_date(F.col("expire_time")))
        sinks.write_keyed_batch(expiring.select(*EXPIRY_SCHEMA.names), folders.at("expiries"), "expire_date")
        earlier = sinks.read_keyed(spark, folders.at("progress"), PROGRESS_SCHEMA).filter(F.col("run") != F.lit(run))
        was = earlier.agg(F.unix_micros(F.max("latest"))).first()[0]
        at = batch.agg(F.unix_micros(F.max("executed_at"))).first()[0]
        now = F.timestamp_micros(F.lit(max((t for t in (was, at) if t is not None), default=0)))
        due = sinks.read_keyed(spark, folders.at("expiries"), EXPIRY_SCHEMA, "expire_date") \
            .filter((F.col("expire_date") <= utc_date(now)) & (F.col("expire_time") <= now))
        if was is not None:
            since = F.timestamp_micros(F.lit(was))
            due = due.filter((F.col("expire_date") >= utc_date(since)) & (F.col("expire_time") > since))
        judged = due.select("id").union(new.select("id")).distinct().persist()
        changes = _with_ids(sinks.read_keyed(spark, folders.at("changes"), ORDER_CHANGE_SCHEMA), "id", judged)
        unpaid = cdc.unpaid_at_expiry(changes, now).withColumn("gone", F.lit(False))
        flags = judged.join(unpaid, "id", "left").withColumn("gone", F.col("gone").isNull())
        sinks.write_keyed_batch(flags.select(*UNPAID_SCHEMA.names), folders.at("unpaid"))
        sinks.write_keyed_batch(batch.agg(F.lit(run).alias("run"), F.max("executed_at").alias("latest")), folders.at("progress"))
        judged.unpersist()
        new.unpersist()

    return [_start(entries, "unpaid_order_stream", folders, handle, once)]


def read_unpaid_orders(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = sinks.read_keyed(spark, folders.at("unpaid"), UNPAID_SCHEMA)
    return (sinks.resolve_latest(rows, ["id"], [], UNPAID_SCHEMA.fieldNames())
            .filter(~F.col("gone")).select("id", *cdc.PLACED_COLUMNS))


# ---------------------------------------------------------------- coupon alerts

EVENT_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("mid", T.StringType()),
    T.StructField("uid", T.StringType()), T.StructField("event_id", T.StringType()),
    T.StructField("item_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("event_hour", T.LongType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("mid", T.StringType()),
    T.StructField("alert_minute", T.LongType()), T.StructField("alert_time", T.TimestampType()),
    T.StructField("uids", T.ArrayType(T.StringType())), T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("events", T.ArrayType(T.StringType())), T.StructField("window_end", T.TimestampType()),
    T.StructField("block", T.LongType()), T.StructField("dt", T.DateType()),
])


HOUR_MS = 3_600_000
BEFORE_ALL = -(1 << 40)  # a block before all others


def start_coupon_alert_stream(posts: DataFrame, folders: Folders, once: bool = False,
                              lateness: str = LATENESS) -> list[StreamingQuery]:
    """Stores device events by hour, and judges each five-minute block of windows once it is final: when logs
    received ``lateness`` after its last window have come, so that a late clickItem still cancels its alerts.
    If an event comes even later, its blocks are judged again. Alerting windows become documents keyed
    'mid:minute'; of a minute's windows the one that ends last counts. A block's documents are stored
    together, and its latest storing holds."""
    def handle(batch: DataFrame, run: str) -> None:
        spark = batch.sparkSession
        events = alerts.device_events(ingest.parse_event_logs(batch, distinct=False))
        events = events.withColumn("event_hour", F.floor(F.unix_millis("ts") / F.lit(HOUR_MS)))
        written = sinks.write_keyed_batch(events, folders.at("events"), "event_hour")
        stored = sinks.read_keyed(spark, folders.at("events"), EVENT_SCHEMA, "event_hour")

        def last_final(received: DataFrame, col: str) -> int | None:
            """The last block whose windows have all ended ``lateness`` before the latest log."""
            ready = alerts.block_of(F.unix_millis(F.max(col) - F.expr(f"INTERVAL {lateness}")))
            return received.agg((ready - F.lit(2)).alias("block")).first()["block"]

        progress = sinks.read_keyed(spark, folders.at("progress"), PROGRESS_SCHEMA)
        was = last_final(progress.filter(F.col("run") != F.lit(run)), "latest")
        was = BEFORE_ALL if was is None else was
        now = max(was, last_final(batch, "received_at") or was)
        new = stored.filter((F.col(sinks.BATCH_COL) == F.lit(written)) & (F.col("event_hour") <= F.lit((was + 2) * alerts.WINDOW_MS // HOUR_MS)))
        late = alerts.with_blocks(new).filter(F.col("_block") <= F.lit(was)).select("mid", "_block").distinct().persist()
        late_hours = [row[0] for row in late.select(F.floor(F.col("_block") * F.lit(alerts.WINDOW_MS) / F.lit(HOUR_MS))).distinct().collect()]
        if now > was or late_hours:
            hour = F.col("event_hour")
            hours = hour.between(was * alerts.WINDOW_MS // HOUR_MS, (now + 2) * alerts.WINDOW_MS // HOUR_MS)
            hours = hours | hour.isin(*late_hours, *(h + 1 for h in late_hours))
            tagged = alerts.with_blocks(stored.filter(hours)).join(late.withColumn("again", F.lit(True)), ["mid", "_block"], "left")
            due = tagged.filter(F.col("again") | ((F.col("_block") > F.lit(was)) & (F.col("_block") <= F.lit(now))))
            start = F.unix_millis("window_end") - F.lit(alerts.WINDOW_MS)
            docs = alerts.last_alerts(due).withColumn("block", alerts.block_of(start))
            # A block that is judged again may have no alert left, which a row without a document says.
            docs = docs.unionByName(late.select("mid", F.col("_block").alias("block")), allowMissingColumns=True)
            day = utc_date(F.timestamp_millis(F.col("block") * F.lit(alerts.WINDOW_MS)))
            sinks.write_keyed_batch(docs.withColumn("dt", day).select(*ALERT_SCHEMA.names), folders.at("alerts"), "dt")
        if now > was:
            sinks.write_keyed_batch(batch.agg(F.lit(run).alias("run"), F.max("received_at").alias("latest")), folders.at("progress"))
        late.unpersist()

    return [_start(_posts(posts), "coupon_alert_stream", folders, handle, once)]


def read_alerts(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = sinks.read_keyed(spark, folders.at("alerts"), ALERT_SCHEMA, "dt")
    docs = sinks.latest_snapshot(rows, "mid", "block").filter(F.col("doc_id").isNotNull())
    return sinks.resolve_latest(docs, ["doc_id"], ["window_end"], ALERT_SCHEMA.fieldNames()).select(*alerts.DOC_COLUMNS)


# ---------------------------------------------------------------- sales

SEEN_ORDER_SCHEMA = T.StructType([ORDER_SCHEMA[c] for c in ("id", "order_status", "create_time", "user_id", "create_date", *ORDER_VERSION)])
SEEN_LINE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("sku_id", T.StringType()), T.StructField("sku_name", T.StringType()),
    T.StructField("order_price", T.DecimalType(18, 2)), *(ORDER_SCHEMA[c] for c in ORDER_VERSION),
])
#: ``gone`` marks a pair that has come apart, or left the day, as a newer message changes its order or line.
SALE_SCHEMA = T.StructType([
    T.StructField("order_detail_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("order_status", T.StringType()), T.StructField("create_time", T.TimestampType()),
    T.StructField("user_id", T.StringType()), T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()), T.StructField("sku_price", T.DecimalType(18, 2)),
    T.StructField("user_gender", T.StringType()), T.StructField("user_level", T.StringType()),
    T.StructField("user_age", T.IntegerType()), T.StructField("doc_id", T.StringType()),
    T.StructField("gone", T.BooleanType()), T.StructField("dt", T.DateType()),
])


def start_sale_detail_stream(entries: DataFrame, load_users: Callable[[], DataFrame], folders: Folders,
                             once: bool = False) -> list[StreamingQuery]:
    """Joins new orders with their lines across batches (a line may come up to an hour before
    its order and up to 30 minutes after), adds the buyer from the current user table, read
    again for every batch by ``load_users()`` for the buyers at hand, and upserts sale documents keyed
    '<order_id>_<order_detail_id>' in a table by day. Orders and lines are stored as they come. A batch works
    out the sales of all orders that it touches, also of those that one of its lines has left."""
    def handle(batch: DataFrame, run: str) -> None:
        spark = batch.sparkSession
        typed = cdc.checked_orders(batch.filter(F.col("topic") == F.lit(cdc.INSERT_TOPICS[cdc.ORDER_TABLE])))
        new_orders = typed.filter(F.col("reason").isNull()).select(*SEEN_ORDER_SCHEMA.names).persist()
        new_lines = cdc.line_message_fields(batch.filter(F.col("topic") == F.lit(cdc.INSERT_TOPICS[cdc.LINE_TABLE]))) \
            .select(*SEEN_LINE_SCHEMA.names).persist()
        sinks.write_keyed_batch(new_orders, folders.at("seen_orders"))
        sinks.write_keyed_batch(new_lines, folders.at("seen_lines"))
        seen_orders = sinks.read_keyed(spark, folders.at("seen_orders"), SEEN_ORDER_SCHEMA)
        seen_lines = sinks.read_keyed(spark, folders.at("seen_lines"), SEEN_LINE_SCHEMA)

        touched = (new_orders.select(F.col("id").alias("order_id")).union(_with_ids(seen_lines, "id", new_lines).select("order_id"))
                   .filter(F.col("order_id").isNotNull()).distinct().persist())
        versions = _with_ids(seen_orders, "id", touched.withColumnRenamed("order_id", "id")).persist()
        ever = _with_ids(seen_lines, "order_id", touched).select("order_id", "id").distinct().persist()
        lines = cdc.latest_per_id(_with_ids(seen_lines, "id", ever), SEEN_LINE_SCHEMA.names)  # some now belong to other orders
        current = cdc.latest_per_id(versions, SEEN_ORDER_SCHEMA.names)
        buyers = cdc.users_for_orders(load_users(), current)
        found = sales.sale_details(current, lines, buyers).join(touched, "order_id", "left_semi").withColumn("gone", F.lit(False))
        # Every pair that may have been stored before, on each day that its order has had.
        days = versions.select(F.col("id").alias("order_id"), F.col("create_date").alias("dt")).distinct()
        pairs = days.join(ever.withColumnRenamed("id", "order_detail_id"), "order_id")
        keys = ["order_id", "order_detail_id", "dt"]
        docs = pairs.join(found, keys, "left").withColumn("gone", F.col("gone").isNull()) \
            .withColumn("doc_id", F.concat_ws("_", "order_id", "order_detail_id"))
        sinks.write_keyed_batch(docs.select(*SALE_SCHEMA.names), folders.at("sales"), "dt")
        for held in (new_orders, new_lines, touched, versions, ever):
            held.unpersist()

    return [_start(_inserts(entries, cdc.ORDER_TABLE, cdc.LINE_TABLE), "sale_detail_stream", folders, handle, once)]


def read_sale_table(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    """The sale documents stored at ``path``; with ``days`` only those partitions are read."""
    rows = sinks.read_keyed(spark, path, SALE_SCHEMA, "dt")
    if days is not None:
        rows = rows.filter(F.col("dt").isin(*days))
    return (sinks.resolve_latest(rows, ["doc_id", "dt"], [], SALE_SCHEMA.fieldNames())
            .filter(~F.col("gone")).select(*sales.SALE_COLUMNS))


def read_sales(spark: SparkSession, folders: Folders) -> DataFrame:
    return read_sale_table(spark, folders.at("sales"))


def rebuild_sale_table(entries: DataFrame, users: DataFrame, path: str, report: str) -> DataFrame:
    """Works out all sales anew and stores them in the sale table at ``path``, each under its day.

    Lines count whenever they came, and buyers are described as they were when they ordered. Sales that the
    table has besides are marked as gone. Returns the sales with ``added``, whether the table lacked them, from
    the folder ``report``, where they are written first.
    """
    spark = entries.sparkSession
    history = accounts.user_dimension_history(cdc.user_versions(users, entries))
    found = accounts.sales_as_ordered(cdc.order_table(entries), cdc.parse_order_details(entries), history)
    stored = read_sale_table(spark, path)
    pair = ["order_id", "order_detail_id"]
    found.join(stored.select(*pair, F.lit(False).alias("added")), pair, "left").withColumn("added", F.coalesce("added", F.lit(True))).write.parquet(report)
    rebuilt = spark.read.schema(T.StructType([*(SALE_SCHEMA[c] for c in sales.SALE_COLUMNS), T.StructField("added", T.BooleanType())])).parquet(report)
    gone = stored.join(rebuilt, [*pair, "dt"], "left_anti").withColumn("gone", F.lit(True))
    docs = rebuilt.drop("added").withColumn("gone", F.lit(False)).unionByName(gone).withColumn("doc_id", F.concat_ws("_", *pair))
    sinks.write_keyed_batch(docs.select(*SALE_SCHEMA.names), path, "dt")
    return rebuilt


def preview(df: DataFrame, rows: int = 10, once: bool = False) -> StreamingQuery:
    """Prints the first ``rows`` rows of every micro-batch to the console."""
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=TRIGGER)
    return w.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for ``availableNow`` queries to finish; re-raises a failed batch."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
