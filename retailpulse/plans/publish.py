"""Batch jobs that publish stamped logs to topic destinations and to the day archive.

Both write under a new folder below the session's ``spark.checkpoint.dir`` (or a folder the
caller names) and return what was written, read back from storage. Running a job again over the same logs
into the same destination adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import ingest
from retailpulse.operators.ingest import TOPICS
from retailpulse.sources import sinks
from retailpulse.sources.storage import job_folder
from retailpulse.sources.tables import log_posts
from retailpulse.sources.topics import multi_topic_source


def _stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = log_posts(spark, data_dir).select("post_id", "received_at", "body")
    return ingest.distinct_posts_by_id(ingest.stamped_and_routed(posts)).withColumnsRenamed({"post_id": "position", "received_at": "happened_at"})


def topic_sink(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Publishes each stamped log, without a key, to its topic's destination and reads the
    messages back (topic, value). Only messages that the destination doesn't hold yet are added."""
    path = destination or job_folder(spark, "topic_sink")
    sinks.write_topics(_stamped(spark, data_dir), path)
    return sinks.read_topics(spark, path)


def raw_log_archive(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Archives each stamped log once as a JSON line in its receipt-day folder and reads the
    archive back (dt, line)."""
    path = destination or job_folder(spark, "raw_log_archive")
    sinks.write_archive(_stamped(spark, data_dir), path)
    return sinks.read_archive(spark, path)


def topic_source(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Publishes the stamped logs to their topics, then reads both topics back as streams
    (processing what is available) and returns the messages received: topic, value."""
    root = destination or job_folder(spark, "topic_source")
    sinks.write_topics(_stamped(spark, data_dir), f"{root}/topics")
    streams = multi_topic_source(spark, list(TOPICS), f"{root}/topics")
    for topic, stream in streams.items():
        q = (stream.writeStream.format("parquet").option("path", f"{root}/received/{topic}")
             .option("checkpointLocation", f"{root}/checkpoints/{topic}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.parquet(*[f"{root}/received/{t}" for t in TOPICS]).select("topic", "value")
