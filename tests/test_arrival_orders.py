"""Tables of the continuous jobs after late, repeated and replaced messages, and a platform connected by topics."""

import datetime as dt
import itertools
import os
import tempfile

import pytest

from retailpulse.operators import activity as act
from retailpulse.operators import ingest
from retailpulse.plans.dashboard import daily_dashboard
from retailpulse.sources.tables import BINLOG_ENTRIES_SCHEMA, LOG_POSTS_SCHEMA
from retailpulse.streaming import jobs
from tests.test_edges import entry, ts
from tests.test_streaming import folders, rows, stream_of


def in_files(spark, batches, schema):
    """A stream with a micro-batch for each list of rows, in their order."""
    folder = tempfile.mkdtemp(prefix="stream-batches-")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
        for name in os.listdir(f"{folder}/part{i:03d}"):
            os.utime(f"{folder}/part{i:03d}/{name}", (i + 1, i + 1))
    return stream_of(spark, folder, schema)


def order(entry_id, at, order_id, created, amount="5.00", user="1"):
    return entry(entry_id, "order_info", "INSERT", at, {"id": order_id, "total_amount": amount, "create_time": created, "user_id": user})


def line(entry_id, at, line_id, order_id, price="1.00"):
    return entry(entry_id, "order_detail", "INSERT", at, {"id": line_id, "order_id": order_id, "sku_name": "x", "order_price": price})


# Made-up changes: order 1 moves to another day and back, order 2 loses a line to order 3, and a line comes before its order.
CHANGES = [
    [order(1, "2025-11-05 10:00:00", "1", "2025-11-05 09:00:00"), line(2, "2025-11-05 10:00:01", "11", "1")],
    [order(3, "2025-11-05 10:05:00", "1", "2025-11-06 09:00:00", "7.00"), order(4, "2025-11-05 10:06:00", "2", "2025-11-06 10:00:00"),
     line(5, "2025-11-05 10:06:00", "21", "2"), line(6, "2025-11-05 10:06:00", "22", "2")],
    [line(7, "2025-11-05 10:20:00", "21", "3"), order(8, "2025-11-05 10:21:00", "3", "2025-11-06 10:00:00", user="2")],
    [order(9, "2025-11-05 10:25:00", "1", "2025-11-05 09:30:00", "8.00")],
    [order(4, "2025-11-05 10:06:00", "2", "2025-11-06 10:00:00"), order(10, "2025-11-20 10:00:00", "4", "2025-11-07 10:00:00", user="9")],
]


def test_launches_count_however_late(spark):
    def launch(post_id, at):
        return (post_id, "c", ts(at), '{"logType": "startup", "mid": "m"}')

    batches = [[launch(1, "2025-11-09 10:00:00")], [launch(2, "2025-11-05 23:00:00")], [launch(3, "2025-11-05 01:00:00"), launch(3, "2025-11-05 01:00:00")]]
    f = folders()
    jobs.await_all(jobs.start_dau_stream(in_files(spark, batches, LOG_POSTS_SCHEMA), f, once=True))
    first = act.first_launch_per_day(ingest.parse_startup_logs(spark.createDataFrame(list(itertools.chain(*batches)), LOG_POSTS_SCHEMA)))
    assert rows(jobs.read_dau(spark, f)) == rows(first.select(*jobs.DAU_COLUMNS))
    assert [tuple(r)[1:] for r in jobs.read_dau_hourly(spark, f).orderBy("log_date").collect()] == [("01", 1), ("10", 1)]


def test_a_view_that_comes_late_cancels_alerts(spark):
    def event(post_id, at, uid, kind="coupon"):
        return (post_id, "c", ts(at), f'{{"logType": "event", "mid": "m", "uid": "{uid}", "eventId": "{kind}", "itemId": 1}}')

    coupons = [event(i, f"2025-11-05 10:04:{i:02d}", f"u{i}") for i in range(4)]
    later = [(9, "c", ts("2025-11-08 00:00:00"), "{}")]
    f = folders()
    jobs.await_all(jobs.start_coupon_alert_stream(in_files(spark, [coupons], LOG_POSTS_SCHEMA), f, once=True))
    assert jobs.read_alerts(spark, f).count() == 0  # windows aren't final yet
    f = folders()
    jobs.await_all(jobs.start_coupon_alert_stream(in_files(spark, [coupons, later], LOG_POSTS_SCHEMA), f, once=True))
    assert jobs.read_alerts(spark, f).count() == 5
    f = folders()
    batches = [coupons, later, [event(8, "2025-11-05 10:04:30", "u1", "clickItem")]]
    jobs.await_all(jobs.start_coupon_alert_stream(in_files(spark, batches, LOG_POSTS_SCHEMA), f, once=True))
    assert {r.alert_time.minute for r in jobs.read_alerts(spark, f).collect()} == {4}


def test_unpaid_orders_do_not_depend_on_batches(spark):
    def change(entry_id, kind, at, order_id, status, expires="2025-11-05 11:00:00"):
        return entry(entry_id, "order_info", kind, at, {"id": order_id, "order_status": status, "total_amount": "5.00",
                                                        "create_time": "2025-11-05 10:00:00", "expire_time": expires, "user_id": "1"})

    # Made-up changes: 1 is never paid, 2 is paid in time, 3 too late, 4 is deleted in time, 5 expires after all changes, 6 has no expiry.
    changes = [*(change(i, "INSERT", "2025-11-05 10:00:00", str(i), "1001") for i in range(1, 5)),
               change(5, "INSERT", "2025-11-05 10:00:00", "5", "1001", "2025-11-09 00:00:00"),
               change(6, "INSERT", "2025-11-05 10:00:00", "6", "1001", "0000-00-00 00:00:00"),
               change(7, "UPDATE", "2025-11-05 11:00:00", "2", "1002"), change(8, "UPDATE", "2025-11-05 11:00:01", "3", "1002"),
               change(9, "DELETE", "2025-11-05 10:30:00", "4", "1001"), entry(10, "cart_info", "INSERT", "2025-11-06 10:00:00", {"id": "1"})]
    late_payment = [[c for c in changes if c[0] != 7], [changes[6]], [changes[0]]]
    for batches in ([changes], [[c] for c in changes], [[c] for c in reversed(changes)], late_payment):
        f = folders()
        source = in_files(spark, batches, BINLOG_ENTRIES_SCHEMA)
        jobs.await_all(jobs.start_unpaid_order_stream(source, f, once=True))
        assert sorted(r.id for r in jobs.read_unpaid_orders(spark, f).collect()) == ["1", "3"]
