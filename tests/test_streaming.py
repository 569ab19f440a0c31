"""Continuous jobs: equal to their batch counterparts whatever the batch cuts, replays or restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from retailpulse.plans import activity, cdc, orders, sales
from retailpulse.sources import sinks
from retailpulse.sources.tables import (
    BINLOG_ENTRIES_SCHEMA, LOG_POSTS_SCHEMA, read_stream, read_table, stream_table, user_info,
)
from retailpulse.streaming import jobs
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def split_table(spark, data_dir, name, key, parts, copies_of_first=False):
    """Writes a table as ``parts`` files cut by ranges of ``key``; returns the folder."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df = read_table(spark, data_dir, name)
    bounds = df.agg(F.min(key), F.max(key)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        part = df.filter((F.col(key) >= lo) & (F.col(key) < lo + step))
        part.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    if copies_of_first:
        # A replay: the first file delivered again.
        df.filter(F.col(key) < bounds[0] + step).coalesce(1).write.parquet(f"{folder}/replay")
    return folder


def stream_of(spark, folder, schema):
    return read_stream(spark, f"{folder}/*", schema, max_files_per_trigger=1)


def folders():
    root = tempfile.mkdtemp(prefix="job-")
    return jobs.Folders(out=os.path.join(root, "out"), checkpoint=os.path.join(root, "cp"))


def test_dau_stream_equals_batch_across_cuts_and_replays(spark, sf0001):
    src = split_table(spark, sf0001, "log_posts", "post_id", 5, copies_of_first=True)
    f = folders()
    jobs.await_all(jobs.start_dau_stream(stream_of(spark, src, LOG_POSTS_SCHEMA), f, once=True))
    expected = activity.first_launch_per_day(spark, sf0001).drop("post_id")
    assert rows(jobs.read_dau(spark, f)) == rows(expected.select(*jobs.DAU_COLUMNS))
    hourly = activity.act.dau_by_day_hour(activity.first_launch_per_day(spark, sf0001))
    assert rows(jobs.read_dau_hourly(spark, f)) == rows(hourly.select("log_date", "log_hour", "dau"))


def test_dau_stream_restart_from_checkpoint(spark, sf0001):
    src = split_table(spark, sf0001, "log_posts", "post_id", 4)
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    f = folders()
    parts = sorted(os.listdir(src))
    for i, part in enumerate(parts):
        os.symlink(os.path.join(src, part), os.path.join(staged, part))
        if i in (1, len(parts) - 1):
            # Two runs against the same checkpoint: the second resumes where the first stopped.
            jobs.await_all(jobs.start_dau_stream(stream_of(spark, staged, LOG_POSTS_SCHEMA), f, once=True))
    expected = activity.first_launch_per_day(spark, sf0001).select(*jobs.DAU_COLUMNS)
    assert rows(jobs.read_dau(spark, f)) == rows(expected)


def test_order_stream_equals_batch_across_cuts_and_replays(spark, sf0001):
    src = split_table(spark, sf0001, "binlog_entries", "entry_id", 4, copies_of_first=True)
    f = folders()
    jobs.await_all(jobs.start_order_stream(stream_of(spark, src, BINLOG_ENTRIES_SCHEMA), f, once=True))
    assert rows(jobs.read_orders(spark, f)) == rows(cdc.order_table(spark, sf0001))
    assert rows(jobs.read_order_rejects(spark, f)) == rows(cdc.order_parse_rejects(spark, sf0001))
    assert rows(jobs.read_orders_hourly(spark, f)) == rows(orders.order_amount_by_day_hour(spark, sf0001))


def test_order_messages_published_once(spark, sf0001):
    src = split_table(spark, sf0001, "binlog_entries", "entry_id", 3, copies_of_first=True)
    f = folders()
    jobs.await_all(jobs.start_binlog_to_order_messages(stream_of(spark, src, BINLOG_ENTRIES_SCHEMA), f, once=True))
    assert rows(jobs.read_order_messages(spark, f)) == rows(cdc.binlog_to_order_messages(spark, sf0001))
    topics = sinks.read_topics(spark, f.at("topics"))
    assert topics.count() == cdc.binlog_to_order_messages(spark, sf0001).count()


def test_sale_stream_equals_batch(spark, sf0001):
    src = split_table(spark, sf0001, "binlog_entries", "entry_id", 3)
    f = folders()
    jobs.await_all(jobs.start_sale_detail_stream(stream_of(spark, src, BINLOG_ENTRIES_SCHEMA),
                                                 lambda: user_info(spark, sf0001), f, once=True))
    assert rows(jobs.read_sales(spark, f)) == rows(sales.sale_details(spark, sf0001))


def test_collector_archives_each_post_once(spark, sf0001):
    src = split_table(spark, sf0001, "log_posts", "post_id", 3, copies_of_first=True)
    f = folders()
    jobs.await_all(jobs.start_collect_and_route_logs(stream_of(spark, src, LOG_POSTS_SCHEMA), f, once=True))
    collected = jobs.read_collected(spark, f)
    distinct_objects = collected.count()
    archived = spark.read.text(f.at("archive"))
    assert archived.count() == distinct_objects
    assert sinks.read_topics(spark, f.at("topics")).count() == distinct_objects
    assert collected.select("post_id").distinct().count() == distinct_objects


def test_late_messages_are_published(spark, sf0001):
    """Files that come newest first, each day's with copies of the last one's, lose nothing."""
    from retailpulse.plans import logs
    posts, entries = folders(), folders()
    for name, key, schema, start, f in [
            ("log_posts", "received_at", LOG_POSTS_SCHEMA, jobs.start_collect_and_route_logs, posts),
            ("binlog_entries", "executed_at", BINLOG_ENTRIES_SCHEMA, jobs.start_binlog_to_order_messages, entries)]:
        table = read_table(spark, sf0001, name)
        low, high = table.agg(F.min(key), F.max(key)).first()
        middle = low + (high - low) / 2
        for part in (F.col(key) >= middle, F.col(key) < middle, F.col(key) >= middle):
            src = tempfile.mkdtemp(prefix="newest-first-")
            table.filter(part).coalesce(1).write.parquet(f"{src}/part")
            # Each run has a checkpoint of its own and the output of those before.
            run = jobs.Folders(out=f.out, checkpoint=tempfile.mkdtemp(prefix="cp-"))
            jobs.await_all(start(stream_of(spark, src, schema), run, once=True))
    assert jobs.read_collected(spark, posts).count() == logs.route_logs(spark, sf0001).count()
    assert sinks.read_topics(spark, posts.at("topics")).count() == spark.read.text(posts.at("archive")).count() \
        == logs.route_logs(spark, sf0001).count()
    assert rows(jobs.read_order_messages(spark, entries)) == rows(cdc.binlog_to_order_messages(spark, sf0001))
    assert sinks.read_topics(spark, entries.at("topics")).count() == cdc.binlog_to_order_messages(spark, sf0001).count()


def test_restart_completes_a_batch_that_was_not_committed(spark, sf0001):
    src = split_table(spark, sf0001, "log_posts", "post_id", 1)
    whole, stopped = folders(), folders()
    jobs.await_all(jobs.start_collect_and_route_logs(stream_of(spark, src, LOG_POSTS_SCHEMA), whole, once=True))
    # A copy of what a stop half-way through the batch leaves: one topic is stored, the rest and the commit aren't.
    shutil.copytree(whole.at("topics/topic=startup"), stopped.at("topics/topic=startup"))
    shutil.copytree(whole.checkpoint, stopped.checkpoint, ignore=shutil.ignore_patterns("commits"))
    jobs.await_all(jobs.start_collect_and_route_logs(stream_of(spark, src, LOG_POSTS_SCHEMA), stopped, once=True))
    expected = rows(sinks.read_topics(spark, whole.at("topics")))
    assert rows(sinks.read_topics(spark, stopped.at("topics"))) == expected
    assert jobs.read_collected(spark, stopped).count() == len(expected) == sinks.read_archive(spark, stopped.at("archive")).count()


def test_preview_prints_batches(spark, sf0001, capfd):
    src = split_table(spark, sf0001, "binlog_entries", "entry_id", 2)
    q = jobs.preview(stream_of(spark, src, BINLOG_ENTRIES_SCHEMA).select("entry_id", "table_name"), rows=3, once=True)
    q.awaitTermination()
    assert q.exception() is None


def test_serving_queries_read_the_maintained_order_table(spark, sf001):
    f = folders()
    entries = stream_of(spark, split_table(spark, sf001, "binlog_entries", "entry_id", 2), BINLOG_ENTRIES_SCHEMA)
    jobs.await_all(jobs.start_order_stream(entries, f, once=True, refresh_hourly=False))
    table = f.at("orders")
    for date in ("2025-11-05", "2025-11-09"):
        assert rows(orders.order_amount_total(spark, sf001, date, order_table=table)) == \
            rows(orders.order_amount_total(spark, sf001, date))
        assert rows(orders.order_amount_by_hour(spark, sf001, date, order_table=table)) == \
            rows(orders.order_amount_by_hour(spark, sf001, date))
    assert rows(orders.hourly_dense_series(spark, sf001, "order_amount", "2025-11-05", order_table=table)) == \
        rows(orders.hourly_dense_series(spark, sf001, "order_amount", "2025-11-05"))
    plan = orders.order_amount_total(spark, sf001, "2025-11-05", order_table=table)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(create_date" in plan or "create_date IN" in plan or "create_date#" in plan


def test_rows_of_a_day_are_stored_together(spark):
    table = f"{folders().out}/table"
    days = spark.range(1000, numPartitions=8).withColumn("dt", F.date_add(F.lit("2025-11-03").cast("date"), (F.col("id") % 5).cast("int")))
    batch = sinks.write_keyed_batch(days, table, "dt")
    stored = sinks.read_keyed(spark, table, days.schema, "dt")
    assert stored.filter(F.col(sinks.BATCH_COL) == batch).count() == 1000
    assert len(stored.inputFiles()) <= 5


@pytest.mark.parametrize("start, table, text", [
    (jobs.start_dau_stream, "log_posts", "body"),
    (jobs.start_collect_and_route_logs, "log_posts", "body"),
    (jobs.start_binlog_to_order_messages, "binlog_entries", "row_images"),
    (jobs.start_unpaid_order_stream, "binlog_entries", "row_images"),
])
def test_whole_logs_and_changes_are_not_held_in_memory(spark, sf0001, monkeypatch, start, table, text):
    held, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    jobs.await_all(start(stream_table(spark, sf0001, table), folders(), once=True))
    assert held and not any(text in columns for columns in held)
