"""Steps over whole rows that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def once_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for each value of ``keys``. Rows that are equal in them are copies, so any one of these will do.

    Rows are dealt out by key first. Each task would otherwise sort all texts that it reads, only to find
    the few copies among them, before it passes on the rest.
    """
    return rows.repartition(*keys).dropDuplicates([*keys])
