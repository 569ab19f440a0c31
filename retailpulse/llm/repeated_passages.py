"""Repeated passages, found by sorting few suffixes and inducing the others.

A string of ``length`` bytes occurs twice if two suffixes share it as a prefix. As in two-stage suffix
sorting, only suffixes smaller than those around them are compared directly. Order is that of a hash of
their first bytes, which serves as well as the alphabet's for finding equals. Every start between is
induced from the one such suffix that its string holds:

1. Starts that share their smallest suffix form a run. Equal strings lie at the same place of runs
   with equal smallest suffixes, so only runs in one bucket can repeat each other.
2. Runs with the same bytes all over repeat as a whole.
3. In buckets whose runs differ, one run of each kind is opened, and its strings are compared one by one.

Only hashes are shuffled for this, with partial counts, so a passage in a third of all documents is no
large group.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm import tables
from retailpulse.llm.near_duplicates import mixed

LENGTH = 400
#: Bytes of a suffix that order it.
HEAD = 240
BASE = 0x9E3779B97F4A7C15 | 5
PLACE = np.uint64((1 << 30) - 1)
SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@functools.lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))]) for b in (BASE, inverse))


class Hashed:
    """Hashes of any substring of a text in constant time."""

    def __init__(self, text: bytes):
        self.size = len(text)
        up, self.down = powers(1 << max(16, self.size.bit_length()))
        terms = SYMBOLS[np.frombuffer(text, np.uint8)] * up[:self.size]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts] + np.asarray(lengths, np.uint64))


def runs(text: bytes, length: int = LENGTH, head: int = HEAD) -> tuple[np.ndarray, ...]:
    """First and last start of each run, the hash of its smallest suffix's head, and of all its bytes."""
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    hashed = Hashed(text)
    order = hashed.of(np.arange(len(text) - head + 1), head)
    least = (order & ~PLACE) | np.arange(len(order), dtype=np.uint64)
    width, reach = length - head + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    smallest = (least & PLACE).astype(np.int64)
    first = np.concatenate([[0], np.nonzero(np.diff(smallest))[0] + 1])
    last = np.concatenate([first[1:] - 1, [len(smallest) - 1]])
    at = smallest[first]
    whole = mixed(hashed.of(first, last - first + length) + (at - first).astype(np.uint64))
    return first, last, order[at], whole



def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """``row_key, first, last, bucket, whole`` of each run in ``docs(row_key, text)``."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 500):
                some = part.slice(at, 500)
                found = [runs((text or "").encode(), length, length * HEAD // LENGTH) for text in some.column("text").to_pylist()]
                columns = [np.concatenate(c) for c in zip(*found)]
                owners = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [some.column("row_key").take(owners), pa.array(columns[0].astype(np.int32)), pa.array(columns[1].astype(np.int32)),
                     pa.array(columns[2].view(np.int64)), pa.array(columns[3].view(np.int64))], ["row_key", "first", "last", "bucket", "whole"])

    schema = docs.select("row_key").schema.add("first", "integer").add("last", "integer").add("bucket", "long").add("whole", "long")
    return docs.select("row_key", "text").mapInArrow(batches, schema)


def open_runs(chosen: DataFrame, length: int) -> DataFrame:
    """``row_key, start, string`` (a hash) of each start in the runs of ``chosen(row_key, text, runs)``."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for key, text, spans in zip(part.column("row_key"), part.column("text").to_pylist(), part.column("runs").to_pylist()):
                starts = np.concatenate([np.arange(run["first"], run["last"] + 1) for run in spans])
                strings = Hashed(text.encode()).of(starts, length)
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(starts), key.type), pa.array(starts.astype(np.int32)), pa.array(strings.view(np.int64))],
                                                 ["row_key", "start", "string"])

    return chosen.mapInArrow(batches, chosen.select("row_key").schema.add("start", "integer").add("string", "long"))


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row_key, first, last``: ranges of starts whose string of ``length`` bytes also starts elsewhere."""
    found = tables.stored(find_runs(docs, length), "suffix-runs")
    again = found.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    found = tables.stored(tables.flagged(found, again, "bucket").where("maybe").drop("maybe"), "repeated-runs")
    kinds = tables.stored(found.groupBy("bucket", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "first", "last")).alias("one")), "run-kinds")
    mixed_buckets = kinds.groupBy("bucket").agg(F.count("*").alias("n_kinds")).where("n_kinds > 1").select("bucket")
    opened = tables.stored(kinds.join(mixed_buckets, "bucket", "left_semi").select("one.*")
                           .groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "runs-to-open")
    texts = tables.flagged(docs.select("row_key", "text"), opened, "row_key").where("maybe").drop("maybe")
    strings = tables.stored(open_runs(texts.join(opened, "row_key"), length), "opened-runs")
    twice = tables.stored(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "repeated-strings")
    single = tables.semi_join(strings, twice, "string").select("row_key", F.col("start").alias("first"), F.col("start").alias("last"))
    whole = found.join(kinds.where("n > 1").select("bucket", "whole"), ["bucket", "whole"], "left_semi").select("row_key", "first", "last")
    return whole.union(single)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Removes each byte in a string of ``length`` bytes that also starts elsewhere in ``docs(doc_id, text)``.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for each row: size of the text in UTF-8,
    bytes and runs of bytes removed, and the bytes that remain. The same document counts as elsewhere,
    and overlaps count. A null text is empty; a text shorter than ``length`` stays whole.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                data, removed, n_spans = text.encode(), 0, 0
                if spans:
                    edges = np.zeros(len(data) + 1, np.int32)
                    np.add.at(edges, [s["first"] for s in spans], 1)
                    np.add.at(edges, [s["last"] + length for s in spans], -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    removed, n_spans = int(gone.sum()), int(gone[0]) + int((np.diff(gone.astype(np.int8)) == 1).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), removed, n_spans, kept if spans else data))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = tables.with_row_key(docs.select("doc_id", tables.whole_text().alias("text")))
    spans = repeated_starts(keyed, length).groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    schema = T.StructType([keyed.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    spans = tables.stored(spans, "repeated-spans")
    texts = tables.flagged(keyed, spans, "row_key")
    touched = texts.where("maybe").join(spans, "row_key", "left").select("doc_id", "text", "spans")
    whole = texts.where("NOT maybe").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return touched.union(whole).mapInArrow(batches, schema)
