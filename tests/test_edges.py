"""Hand-built inputs for the boundaries of each rule."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from retailpulse.operators import activity as act
from retailpulse.operators import cdc, ingest, sales
from retailpulse.sources import sinks
from retailpulse.sources.tables import BINLOG_ENTRIES_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def entry(entry_id, table, event, at, *images):
    return (entry_id, "ROWDATA", "shop", table, event, ts(at),
            [[{"name": k, "value": v} for k, v in img.items()] for img in images])


def entries(spark, rows):
    return spark.createDataFrame(rows, BINLOG_ENTRIES_SCHEMA)


def test_order_state_applies_changes_in_order_and_deletes(spark):
    rows = [
        entry(1, "order_info", "INSERT", "2025-11-05 10:00:00", {"id": "1", "order_status": "1001"}),
        entry(2, "order_info", "UPDATE", "2025-11-05 10:05:00", {"id": "1", "order_status": "1002"}),
        entry(3, "order_info", "INSERT", "2025-11-05 10:00:00", {"id": "2", "order_status": "1001"}),
        entry(4, "order_info", "DELETE", "2025-11-05 10:09:00", {"id": "2", "order_status": "1001"}),
    ]
    e = entries(spark, rows + rows)  # replayed entries change nothing
    got = {r.id: r.order_status for r in cdc.order_state_upsert(e).collect()}
    assert got == {"1": "1002"}


def test_user_refresh(spark):
    users = spark.createDataFrame(
        [Row(id=1, user_level="1", gender="M", birthday=dt.date(2000, 1, 1)),
         Row(id=2, user_level="2", gender="F", birthday=None)])
    rows = [entry(1, "user_info", "UPDATE", "2025-11-05 10:00:00",
                  {"id": "1", "user_level": "3", "gender": "F", "birthday": "1999-02-30"}),
            entry(2, "user_info", "DELETE", "2025-11-05 10:00:00", {"id": "2"}),
            entry(3, "user_info", "INSERT", "2025-11-05 10:00:00", {"id": "007", "gender": "M"}),
            entry(4, "user_info", "INSERT", "2025-11-05 10:00:01", {"id": "5", "birthday": "1990-05-06"})]
    got = {r.id: (r.user_level, r.gender, r.birthday) for r in cdc.user_dimension_refresh(users, entries(spark, rows)).collect()}
    assert got == {1: ("3", "F", None), 5: (None, None, dt.date(1990, 5, 6))}


def _orders_lines(spark, order_times, line_times):
    o = spark.createDataFrame([(str(i), ts(t)) for i, t in order_times], "id string, arrived_at timestamp")
    ln = spark.createDataFrame([(f"l{i}-{j}", str(i), ts(t)) for j, (i, t) in enumerate(line_times)],
                               "id string, order_id string, arrived_at timestamp")
    return o, ln


def test_window_join_gaps(spark):
    o, ln = _orders_lines(spark, [(1, "2025-11-05 10:00:00"), (2, "2025-11-05 10:00:00")],
                          [(1, "2025-11-05 10:00:09"), (2, "2025-11-05 10:00:12")])
    assert [r.order_id for r in sales.order_detail_window_join(o, ln).collect()] == ["1"]
    pair = sales.dedupe_joined_pairs(o, ln).first()
    assert pair.windows == 1 and pair.first_window_start == dt.datetime(2025, 11, 5, 10, 0, 0)


def test_buffered_join_bounds(spark):
    o, ln = _orders_lines(spark, [(1, "2025-11-05 10:00:00")],
                          [(1, "2025-11-05 10:29:59"), (1, "2025-11-05 10:30:01"),
                           (1, "2025-11-05 09:00:00"), (1, "2025-11-05 08:59:59.999999")])
    got = sorted(r.line_arrived_at for r in sales.order_detail_buffered_join(o, ln).collect())
    assert got == [dt.datetime(2025, 11, 5, 9, 0), dt.datetime(2025, 11, 5, 10, 29, 59)]


def test_match_status(spark):
    o, ln = _orders_lines(spark, [(1, "2025-11-05 10:00:00"), (2, "2025-11-05 10:00:00")],
                          [(1, "2025-11-05 10:00:01"), (3, "2025-11-05 10:00:01")])
    got = sorted((r.order_id, r.status) for r in sales.order_detail_match_status(o, ln).collect())
    assert got == [("1", "matched"), ("2", "order_only"), ("3", "line_only")]


def test_user_age(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 10), dt.date(2020, 1, 5)), (dt.date(2030, 1, 1), dt.date(2020, 1, 1))],
                               "b date, a date")
    got = [r.age for r in df.select(sales.user_age(F.col("b"), F.col("a")).alias("age")).collect()]
    assert got == [20, -11]  # floor(-3653 / 365)


def _sales(spark, names, ages=None, genders=None):
    rows = []
    for i, name in enumerate(names):
        rows.append((f"d{i}", f"o{i:03d}", "1001", ts(f"2025-11-05 10:{i:02d}:00"), "u", "s", name, 1.0,
                     (genders or ["M"] * len(names))[i], "1", (ages or [30] * len(names))[i], dt.date(2025, 11, 5)))
    return spark.createDataFrame(rows, "order_detail_id string, order_id string, order_status string, create_time timestamp, "
                                       "user_id string, sku_id string, sku_name string, sku_price double, user_gender string, "
                                       "user_level string, user_age int, dt date")


def test_first_launch_takes_earliest_even_when_late(spark):
    launches = spark.createDataFrame(
        [(1, "m", "u", "a", "ios", "c", "v", ts("2025-11-05 14:00:00")),
         (2, "m", "u", "a", "ios", "c", "v", ts("2025-11-05 09:00:00")),
         (3, "m", "u", "a", "ios", "c", "v", ts("2025-11-06 00:00:00"))],
        "post_id long, mid string, uid string, area string, os string, channel string, version string, ts timestamp")
    from retailpulse.functions.timeutil import utc_date, utc_hour
    launches = launches.withColumn("log_date", utc_date(F.col("ts"))).withColumn("log_hour", utc_hour(F.col("ts")))
    got = sorted((r.log_date, r.log_hour) for r in act.first_launch_per_day(launches).collect())
    assert got == [(dt.date(2025, 11, 5), "09"), (dt.date(2025, 11, 6), "00")]


def test_keyed_sink_replay_and_newer_value(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    schema = "k string, v long, at timestamp, d date"
    batch = spark.createDataFrame([("a", 1, ts("2025-11-05 10:00:00"), dt.date(2025, 11, 5))], schema)
    sinks.write_keyed_batch(batch, path, "d")
    sinks.write_keyed_batch(batch, path, "d")  # a retried batch
    sinks.write_keyed_batch(batch, path, "d")  # the same row replayed in a later batch
    newer = spark.createDataFrame([("a", 2, ts("2025-11-05 11:00:00"), dt.date(2025, 11, 5))], schema)
    sinks.write_keyed_batch(newer, path, "d")
    st = spark.createDataFrame([], schema).schema
    rows = sinks.read_keyed(spark, path, st, "d")
    assert rows.count() == 4  # every write is stored; readers resolve the rows by key
    got = sinks.resolve_latest(rows, ["k"], ["at"], ["k", "v", "at", "d"]).collect()
    assert [(r.k, r.v) for r in got] == [("a", 2)]


def test_topic_sink_and_archive_are_idempotent(spark, sf0001):
    from retailpulse.plans import publish
    dest = tempfile.mkdtemp(prefix="topics-")
    first = publish.topic_sink(spark, sf0001, os.path.join(dest, "t")).count()
    again = publish.topic_sink(spark, sf0001, os.path.join(dest, "t")).count()
    assert first == again > 0
    arch = publish.raw_log_archive(spark, sf0001, os.path.join(dest, "a"))
    assert "ts" in json.loads(arch.first().line)
    archived = arch.count()
    assert publish.raw_log_archive(spark, sf0001, os.path.join(dest, "a")).count() == archived == first


def test_search_report_holds_its_parts(spark, sf001):
    from retailpulse.plans import search as plans
    rep = plans.sale_search_report(spark, sf001, page=1, size=3).collect()
    assert len(rep) == 1
    r = rep[0]
    assert r.total == plans.sale_match_count(spark, sf001).first().total
    gender = [(o.name, o.value) for o in r.stats[0].options]
    assert gender == [(x.label, x.n) for x in plans.sale_gender_facet(spark, sf001).orderBy("rank").collect()]
    bands = [(o.name, o.value) for o in r.stats[1].options]
    assert bands == [(x.band, x.n) for x in plans.sale_age_bands(spark, sf001).orderBy("position").collect()]
    page = plans.sale_page(spark, sf001, page=1, size=3).orderBy("position").collect()
    assert [d.order_detail_id for d in r.detail] == [p.order_detail_id for p in page]


def test_topic_source_reads_back_what_was_published(spark, sf0001):
    from retailpulse.plans import publish
    dest = tempfile.mkdtemp(prefix="topic-source-")
    got = publish.topic_source(spark, sf0001, os.path.join(dest, "x"))
    sent = publish.topic_sink(spark, sf0001, os.path.join(dest, "y"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, sent.collect()))


def test_compaction_keeps_the_resolved_rows(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    path, target = os.path.join(root, "t"), os.path.join(root, "c")
    schema = "k string, v long, at timestamp, d date"
    for b, (v, at) in enumerate([(1, "10:00:00"), (3, "12:00:00"), (2, "11:00:00")]):
        rows = [("a", v, ts(f"2025-11-05 {at}"), dt.date(2025, 11, 5)), (f"only{b}", b, ts("2025-11-05 09:00:00"), dt.date(2025, 11, 6))]
        sinks.write_keyed_batch(spark.createDataFrame(rows, schema), path, "d")
    st = spark.createDataFrame([], schema).schema
    sinks.compact(spark, path, target, st, ["k"], ["at"], "d")
    got = sorted((r.k, r.v) for r in sinks.read_keyed(spark, target, st, "d").collect())
    assert got == [("a", 3), ("only0", 0), ("only1", 1), ("only2", 2)]


def test_relay_publishes_only_inserted_order_rows(spark):
    rows = [
        entry(1, "order_info", "INSERT", "2025-11-05 10:00:00", {"id": "1", "note": None}, {"id": "2"}),
        entry(2, "order_info", "UPDATE", "2025-11-05 10:00:01", {"id": "1"}),
        entry(3, "order_info", "DELETE", "2025-11-05 10:00:02", {"id": "2"}),
        entry(4, "payment_info", "INSERT", "2025-11-05 10:00:03", {"id": "7"}),
        entry(5, "order_detail", "INSERT", "2025-11-05 10:00:04"),
        (6, "TRANSACTIONEND", "shop", "", None, ts("2025-11-05 10:00:05"), []),
    ]
    e = entries(spark, rows)
    msgs = sorted((r.entry_id, r.row_index, r.topic, r.value) for r in cdc.binlog_to_order_messages(e).collect())
    assert [(m[0], m[1], m[2]) for m in msgs] == [(1, 0, "order"), (1, 1, "order")]
    assert json.loads(msgs[0][3]) == {"id": "1", "note": None}
    routed = [(r.entry_id, r.topic, r.n_rows) for r in cdc.cdc_route_inserts(e).collect()]
    assert routed == [(1, "order", 2)]


def test_repeated_order_id_keeps_the_newest_passing_message(spark):
    rows = [
        entry(1, "order_info", "INSERT", "2025-11-05 10:00:00",
              {"id": "9", "total_amount": "5.00", "create_time": "2025-11-05 09:00:00", "consignee": "王五"}),
        entry(2, "order_info", "INSERT", "2025-11-05 10:01:00",
              {"id": "9", "total_amount": "N/A", "create_time": "2025-11-05 09:00:00", "consignee": "王五"}),
    ]
    e = entries(spark, rows)
    # The newest message fails the amount check: it is quarantined, and the table keeps the older one.
    assert [(r.entry_id, r.reason) for r in cdc.order_parse_rejects(e).collect()] == [(2, "amount")]
    kept = cdc.order_table(e).collect()
    assert [(r.id, float(r.total_amount), r.consignee) for r in kept] == [("9", 5.0, "王**")]
    # parse_orders types every message and keeps the newest, whatever its checks.
    assert cdc.parse_orders(e).first().total_amount is None


def test_order_without_an_id_is_an_order(spark):
    orders = spark.createDataFrame([(None, "1001", "t", "7", None), (1, "1002", "t", "8", None)],
                                   "id long, order_status string, create_time string, user_id string, create_date date")
    lines = spark.createDataFrame([(5, None, 9, "x", None), (6, 1, 9, "y", None)],
                                  "id long, order_id long, sku_id long, sku_name string, order_price decimal(18,2)")
    status = sales.order_detail_match_status(orders, lines)
    assert sorted((r.order_id or 0, r.order_detail_id or 0, r.status) for r in status.collect()) == [
        (0, 0, "order_only"), (0, 5, "line_only"), (1, 6, "matched")]
    wide = {r.order_detail_id: r for r in sales.project_sale_detail(status, orders, lines).collect()}
    assert wide[None].order_status == "1001" and wide[None].sku_price == 0 and wide[5].order_status is None


def test_other_messages_join_a_topic(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="topics-"), "t")
    for values in (["a", "b"], ["c"], ["a", "b"]):  # the last is a repetition
        sinks.write_topics(spark.createDataFrame([("x", v) for v in values], "topic string, value string"), path)
    assert sorted(r.value for r in sinks.read_topics(spark, path).collect()) == ["a", "b", "c"]


# Bodies made up for the test: none of them is one JSON object.
@pytest.mark.parametrize("body", ['{"a": 1} x', "{'a': 1}", '{"a": NaN}', "[1]", '{"a": 1', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}',
                                  '{"a": 1}],[{"a": 2}', "null", "", None])
def test_text_that_is_no_json_object_is_rejected_everywhere(spark, body):
    posts = spark.createDataFrame([(1, body), (2, '{"logType": "event", "mid": "m"}')], "post_id long, body string") \
        .withColumn("received_at", F.timestamp_millis(F.lit(1)))
    assert [r.post_id for r in ingest.stamp_ingest_time(posts).collect()] == [2]
    assert [r.post_id for r in ingest.route_logs(posts).collect()] == [2]
    assert [(r.post_id, r.reason) for r in ingest.log_parse_rejects(posts).collect()] == [(1, "unparseable")]


def test_stamp_replaces_every_ts_and_keeps_all_else(spark):
    # A body made up for the test, with ts and another field twice.
    body = '{"ts": 1, "n": {"ts": 3, "x": null}, "ts": 2, "Ts": 4, "z": null, "a": 1, "a": 1}'
    posts = spark.createDataFrame([(1, body), (2, " {} ")], "post_id long, body string").withColumn("received_at", F.timestamp_millis(F.lit(7)))
    values = {r.post_id: json.loads(r.value) for r in ingest.stamp_ingest_time(posts).collect()}
    assert values == {1: {"n": {"ts": 3, "x": None}, "Ts": 4, "z": None, "a": 1, "ts": 7}, 2: {"ts": 7}}
