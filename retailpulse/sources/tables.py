"""Batch and streaming readers for the shop's input tables.

Tables live in one folder as ``<name>.parquet`` (a file or a directory of part files).
Stream readers declare their schema, so no inference runs on a live source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ROW_IMAGE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

BINLOG_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("row_images", T.ArrayType(ROW_IMAGE)),
])

USER_INFO_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login_name", T.StringType()),
    T.StructField("nick_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone_num", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("user_level", T.StringType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("operate_time", T.TimestampType()),
])

STREAM_SCHEMAS = {
    "log_posts": LOG_POSTS_SCHEMA,
    "binlog_entries": BINLOG_ENTRIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def log_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_posts")


def binlog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binlog_entries")


def user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def sku_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_info")


def base_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_province")


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``path`` with a declared schema.

    ``path`` may be a directory that receives new part files, or a single parquet file
    (read as a one-file stream, e.g. for a backfill).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path) if "://" not in path else False:
        parent, base = os.path.split(path.rstrip("/"))
        # A one-character class turns the file name into a glob, which the file source accepts.
        return reader.option("basePath", parent).parquet(f"{parent}/{base[:-1]}[{base[-1]}]")
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the data folder read as a stream with its declared schema."""
    return read_stream(spark, table_path(data_dir, name), STREAM_SCHEMAS[name], max_files_per_trigger)
