"""Jobs on accounts, payments, retention and lateness against their reference SQL, and the as-of join against brute force."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from retailpulse.operators import audit as audit_ops
from retailpulse.operators import cdc as cdc_ops
from retailpulse.operators import sales as sale_ops
from retailpulse.operators import visits
from retailpulse.operators.timeline import as_of_join
from retailpulse.plans import audit, cdc, sales
from retailpulse.sources.tables import read_table, stream_table, user_info
from retailpulse.streaming import jobs
from tests.test_edges import entries, entry
from tests.test_streaming import folders, rows


def test_as_of_join_matches_a_search_for_every_row(spark):
    draw = random.Random(4)
    keys = ["busy"] * 6 + ["a", "b", None]
    left = [(i, draw.choice(keys), draw.choice([None, *range(0, 400, 7)])) for i in range(300)]
    right = [(i, draw.choice(keys), draw.choice([None, *range(0, 400, 9)]), draw.choice("xyz")) for i in range(80)]

    def timed(data, schema):
        return spark.createDataFrame(data, schema).withColumn("at", F.timestamp_seconds(F.col("hour") * 3600)).drop("hour")

    found = as_of_join(timed(left, "id long, k string, hour long"), timed(right, "tie long, k string, hour long, v string"), "k", "at", "tie", ["v"])
    expected = {}
    for i, key, hour in left:
        before = [(h, tie, v) for tie, k, h, v in right if key is not None and k == key and hour is not None and h is not None and h <= hour]
        expected[i] = max(before)[2] if before else None
    assert {r.id: r.v for r in found.collect()} == expected


def test_order_state_in_two_halves_equals_one_run(spark, odd_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="order-state-"), "t")
    changes = read_table(spark, odd_dir, "binlog_entries")
    late = F.col("entry_id") % 3 == 0
    for part in (late, ~late, late):  # the last is a repetition
        cdc.merge_order_changes(changes.filter(part), table)
    assert rows(cdc.read_order_state(spark, table)) == rows(cdc_ops.order_state_upsert(changes))


def test_daily_wide_sales_stay_the_same_when_run_again(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="wide-sales-"), "t")
    first = rows(sales.buyer_product_day_sales(spark, sf0001, table))
    assert first and rows(sales.buyer_product_day_sales(spark, sf0001, table)) == first


def test_rebuilt_sales_replace_the_stored_ones(spark, odd_dir):
    f = folders()
    jobs.await_all(jobs.start_sale_detail_stream(stream_table(spark, odd_dir, "binlog_entries"), lambda: user_info(spark, odd_dir), f, once=True))
    changes = read_table(spark, odd_dir, "binlog_entries")
    first, again = (jobs.rebuild_sale_table(changes, user_info(spark, odd_dir), f.at("sales"), f.at(name)) for name in ("first", "again"))
    assert first.filter("added").count() > 0 and again.filter("added").count() == 0
    assert rows(first.drop("added")) == rows(again.drop("added")) == rows(jobs.read_sales(spark, f))


def test_visits_end_at_long_pauses_only(spark):
    # Made-up posts of one device; the third comes exactly half an hour after the second, the last a microsecond more after the fourth.
    times = ["23:45:00", "23:50:00", "24:20:00", "24:40:00", "25:10:00.000001"]
    bodies = ['{"logType":"event","mid":"m","uid":"1","eventId":"clickItem","itemId":7}', '{"logType":"startup","mid":"m","uid":""}',
              '{"logType":"event","mid":"m","uid":"2","eventId":"clickItem","itemId":8}', '{"logType":"event","mid":"m","uid":"2","eventId":"addCart","itemId":9}',
              '{"logType":"startup","mid":"m","uid":"2"}']
    seconds = [sum(float(x) * unit for x, unit in zip(t.split(":"), (3600, 60, 1))) for t in times]
    posts = (spark.createDataFrame([(i % 5, round(seconds[i % 5] * 1e6), bodies[i % 5]) for i in range(10)], "post_id long, at long, body string")
             .select("post_id", F.timestamp_micros("at").alias("received_at"), "body"))
    for stretch in (1, 6, 1000):
        found = visits.app_visits(posts, stretch_hours=stretch).orderBy("visit_start").drop("mid", "visit_start", "visit_end").collect()
        assert [tuple(r) for r in found] == [(1, 3, 2, 2), (1, 0, 1, 0)]


def test_lateness_does_not_depend_on_the_ranges(spark, sf0001):
    posts = read_table(spark, sf0001, "log_posts")
    assert rows(audit_ops.late_log_share(posts, 50)) == rows(audit_ops.late_log_share(posts))


def test_arrival_status_follows_the_exact_lag(spark):
    changes = entries(spark, [
        entry(1, "order_info", "INSERT", "2025-11-05 10:00:00.000400", {"id": "1"}),
        entry(2, "order_detail", "INSERT", "2025-11-05 10:00:00", {"id": "a", "order_id": "1"}),
        entry(3, "order_detail", "INSERT", "2025-11-05 10:30:00.000800", {"id": "b", "order_id": "1"}),
        entry(4, "order_detail", "INSERT", "2025-11-05 10:30:00.000400", {"id": "c", "order_id": "1"})])
    found = sale_ops.order_line_arrival_lag(cdc_ops.parse_orders(changes), cdc_ops.parse_order_details(changes))
    assert {r.order_detail_id: (r.lag_ms, r.status) for r in found.collect()} == {"a": (0, "early"), "b": (1_800_000, "late"), "c": (1_800_000, "on_time")}
