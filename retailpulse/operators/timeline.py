"""Joining rows to the last earlier row of the same key.

Both sides are merged into one timeline for each key and stretch of time, where the latest right-hand row is
carried forward. What a stretch inherits from those before it comes from one row for each key and
stretch. So a key with a large share of all rows is spread over as many tasks as it has stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_HOURS = 24


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, ties: str, columns: list[str],
               stretch_hours: int = STRETCH_HOURS) -> DataFrame:
    """``left`` with ``columns`` of the row in ``right`` that has the same ``key`` and the latest ``time`` at or before its own.

    Of right-hand rows at the same time the one with the greatest ``ties`` counts. Left-hand rows without such
    a row, or without a key or time, get nulls.
    """
    stretch = F.floor(F.unix_micros(time) / F.lit(stretch_hours * 3_600_000_000))
    value = F.struct(*columns)
    rows = left.select(key, time, F.lit(True).alias("_left"), F.struct(*left.columns).alias("_row"))
    facts = right.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, time, F.lit(False).alias("_left"), F.col(ties).alias("_tie"), value.alias("_value"))
    line = rows.unionByName(facts, allowMissingColumns=True).withColumn("_stretch", stretch)
    # At equal times right-hand rows come first, so "at or before" holds.
    so_far = Window.partitionBy(key, "_stretch").orderBy(time, "_left", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = line.withColumn("_own", F.last("_value", ignorenulls=True).over(so_far)).filter("_left")
    last = F.max(F.when(~F.col("_left"), F.struct(time, "_tie", "_value"))).alias("_last")
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (line.groupBy(key, "_stretch").agg(last)
                 .select(key, "_stretch", F.last("_last", ignorenulls=True).over(before)["_value"].alias("_inherited"))
                 .filter(F.col("_inherited").isNotNull()))
    found = F.coalesce("_own", "_inherited")
    return carried.join(stretches, [key, "_stretch"], "left").select("_row.*", *(found[c].alias(c) for c in columns))
