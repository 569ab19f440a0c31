"""Sinks: keyed tables, message topics and a text archive, all plain partitioned Spark writes.

Keyed tables take every write. Each gets a ``batch_id`` folder of its own, numbered by the time of the
write, below a day column where the layout asks for one. Rows of a repeated micro-batch are resolved by
their key when the table is read (``resolve_latest``), so restarts, half-written batches and new
checkpoints neither lose nor double anything; ``compact`` folds the writes into one new generation.

Topics and the archive have no keys. There the query and batch that write a row are a partition of the
destination, and a write replaces the partitions that it fills. A repeated batch so replaces itself only.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"

#: A message as topics hold it: its text, and where and when the logged row arose. Messages from elsewhere may lack the latter three.
MESSAGE_SCHEMA = (T.StructType().add("value", "string").add("position", "long").add("row_index", "integer").add("happened_at", "timestamp"))


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table; one that no batch has written to yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_keyed_batch(df: DataFrame, path: str, day_col: str | None = None) -> int:
    """Adds rows to the keyed table at ``path``; the same rows may come again. Returns the ``batch_id`` of the write.

    Rows of a day are brought together first, as each task otherwise writes a file for every day that it has rows of.
    """
    parts = ([day_col] if day_col else []) + [BATCH_COL]
    rows = df.hint("rebalance", day_col) if day_col else df
    batch = time.time_ns() // 1000
    rows.withColumn(BATCH_COL, F.lit(batch).cast("long")).write.mode("append").partitionBy(*parts).parquet(path)
    return batch


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, day_col: str | None = None) -> DataFrame:
    """All stored rows of a keyed table, with their ``batch_id``."""
    if day_col and day_col not in schema.fieldNames():
        raise ValueError(f"{day_col} must be in the schema")
    return _read_or_empty(spark, path, T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())]))


def resolve_latest(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str], smallest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) ``order``; ties go to the
    latest batch. Uses a struct max/min, which combines map-side."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tie = F.col(BATCH_COL) if not smallest else -F.col(BATCH_COL)
    payload = [c for c in columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], tie.alias("_tie"),
                      *[F.col(c) for c in payload])
    agg = (F.min if smallest else F.max)(packed).alias("_w")
    return rows.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload]) \
        .select(*columns)


def latest_snapshot(rows: DataFrame, *part_cols: str) -> DataFrame:
    """Rows of a per-batch snapshot table: for each value of ``part_cols``, those of its latest batch."""
    latest = rows.groupBy(*part_cols).agg(F.max(BATCH_COL).alias("_latest"))
    return rows.join(latest, [*part_cols]).filter(F.col(BATCH_COL) == F.col("_latest")).drop("_latest")


def compact(spark: SparkSession, path: str, target: str, schema: T.StructType, keys: Sequence[str],
            order: Sequence[str], day_col: str | None = None, smallest: bool = False) -> None:
    """Writes the resolved table of ``path`` to a new folder ``target`` as one generation."""
    rows = read_keyed(spark, path, schema, day_col)
    resolved = resolve_latest(rows, keys, order, schema.fieldNames(), smallest)
    write_keyed_batch(resolved, target, day_col)


def _replace_run(df: DataFrame, run: str, *outer: str):
    """A writer that replaces what the same run has written before."""
    return (df.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*outer, "run"))


def _message_key() -> Column:
    """What a message is known by: the row it stands for, or its text."""
    row = F.concat_ws("-", "position", F.coalesce("row_index", F.lit(0)))
    return F.when(F.col("position").isNull(), F.concat(F.lit("text "), "value")).otherwise(row)


def write_topics(messages: DataFrame, path: str, run: str | None = None,
                 kafka_options: dict[str, str] | None = None) -> None:
    """Publishes ``topic`` and the columns of MESSAGE_SCHEMA, as far as given, one destination per topic.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the rows go to Kafka topics without a key,
    and where they arose to headers; otherwise each topic is a folder under ``path``. There ``run`` names
    the query and batch that publish, and replaces what they have published before. Without it, messages
    are added that the topic doesn't hold yet.
    """
    missing = {f.name: F.lit(None).cast(f.dataType) for f in MESSAGE_SCHEMA if f.name not in messages.columns}
    messages = messages.withColumns(missing).select("topic", *MESSAGE_SCHEMA.names)
    if kafka_options:
        sources = {"position": F.col("position"), "row_index": F.col("row_index"), "happened_at": F.unix_micros("happened_at")}
        headers = F.array(*(F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")) for name, value in sources.items()))
        messages.select("topic", "value", headers.alias("headers")).write.format("kafka").options(**kafka_options).save()
    elif run is not None:
        _replace_run(messages, run, "topic").parquet(path)
    else:
        spark = messages.sparkSession
        held = _read_or_empty(spark, path, T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("topic", T.StringType())]))
        held = held.select("topic", _message_key().alias("key")).distinct()
        new = messages.withColumn("key", _message_key()).join(held, ["topic", "key"], "left_anti").drop("key")
        new.withColumn("run", F.lit("batch")).write.mode("append").partitionBy("topic", "run").parquet(path)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """topic, value of every message in the topic folders under ``path``."""
    return _read_or_empty(spark, path, T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("topic", T.StringType())])).select("topic", "value")


def write_archive(lines: DataFrame, path: str, run: str = "batch") -> None:
    """JSON lines (``dt, value``) archived in one folder per day; ``run`` replaces what it has archived of these days before."""
    _replace_run(lines.select("dt", "value"), run, "dt").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """dt, line of every archived log."""
    return spark.read.text(path).select(F.col("dt").cast("date").alias("dt"), F.col("value").alias("line"))
