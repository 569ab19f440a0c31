"""Shared steps of the text operators: white space, row identity and intermediate tables."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.sources.storage import job_folder

#: Characters that separate words: space and the control characters from tab to carriage return.
SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row, a null text being empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def without_space(text: Column) -> Column:
    return F.regexp_replace(text, SPACE + "+", "")


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the shared checkpoint folder and reads it back.

    Later steps then start from the written files: nothing upstream is computed twice, and a lost
    executor costs no more than the tasks it was running.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, key: str = "row_key") -> DataFrame:
    """Adds a key that is unique for each row and the same on every reading of the table.

    A table read from Parquet gets the file and the position in it. Any other DataFrame is written
    first, as its rows have no lasting position.
    """
    def keyed(table: DataFrame) -> DataFrame:
        return table.select(
            *(table[f"`{c}`"] for c in docs.columns),
            F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row")).alias(key))

    try:
        return keyed(docs)
    except AnalysisException:
        return keyed(stored(docs, "numbered-rows"))


#: Columns of a documents table that operators read.
READ_COLUMNS = ("doc_id", "text", "lang", "source")


def carrying_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator that returns rows of its first argument work with any further columns, whatever their names.

    While it works these have names of their own, so none can clash with those that the operator adds.
    """
    @functools.wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names = [c if c in READ_COLUMNS else f"carried_{i}" for i, c in enumerate(docs.columns)]
        return operator(docs.toDF(*names), *args, **options).toDF(*docs.columns)

    return run


#: Bits of a key filter: 2048 maps of 4 KB, whatever the number of keys.
FILTER_BITS = 1 << 26


def flagged(rows: DataFrame, keys: DataFrame, key: str, flag: str = "maybe") -> DataFrame:
    """Adds ``flag``: false only if a row's key isn't in ``keys``.

    The keys' hashes set bits in a filter of fixed size (8 MB), which is broadcast. Joins that few rows
    survive can drop most others before they are shuffled.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    maps = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("map_number"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map")))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("map", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(at, F.lit(8)))), F.lit(2)) == 1
    return (rows.withColumn("map_number", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "map_number", "left")
            .select(*(rows[f"`{c}`"] for c in rows.columns), F.coalesce(bit, F.lit(False)).alias(flag)))


def semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``keys``; most others are dropped before the shuffle."""
    return flagged(rows, keys, key).where("maybe").drop("maybe").join(keys, key, "left_semi")


def without_rows(docs: DataFrame, dropped: DataFrame, key: str = "row_key") -> DataFrame:
    """The rows of ``docs`` whose key isn't in ``dropped``, with the columns of ``docs`` but the key.

    Only rows that may be among the dropped ones are shuffled with their texts; all others stay where they are read.
    """
    dropped = stored(dropped.select(key), "dropped-rows")
    rows = flagged(docs, dropped, key)
    checked = rows.where("maybe").join(dropped, key, "left_anti").select(*(f"`{c}`" for c in docs.columns))
    return rows.where("NOT maybe").drop("maybe").union(checked).drop(key)
