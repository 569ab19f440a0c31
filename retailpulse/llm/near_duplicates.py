"""Near duplicates by DartMinHash signatures and banded joining.

Each shingle of a text owns a stretch of the weight axis as long as its weight. Hashed darts arrive on
every unit of it in the order of their height, the same in every text. Each dart also names one of the
signature's coordinates, where only the earliest dart stays. A text takes darts up to a height that
yields a few for every coordinate, so long texts cost hardly more than their shingles, and two
signatures agree in a coordinate as often as the texts' weighted shingle sets are alike.

Texts that agree in all coordinates of a band meet in a bucket. There each is first compared with four of
the bucket's texts, the first and last in two orders. The second order differs from band to band, so a text
that meets the same others in several bands is compared with different ones. Signatures settle most pairs,
the shingles themselves the rest. This joins most of a bucket into few classes. Texts of a bucket that are
still in different classes are then all compared with each other by their shingles, block by block, so every
two texts that meet are either compared or already in one class. Groups are the connected components of the
pairs that are alike enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm import tables
from retailpulse.operators.rings import ring_labels

BANDS = 20
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
#: Estimates scatter by 0.04. Pairs so far below the least similarity are dropped, pairs so far above it
#: are taken, and those between are settled by their shingles.
BELOW, ABOVE = 0.17, 0.14

#: The second order in a bucket is one of so many, by its band.
ORDERS = 4

#: Texts of a bucket are compared with each other in blocks of about so many.
BLOCK = 128
#: Shingles whose occurrences are multiplied at once when two blocks are compared.
COLUMNS = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys; the finalizer of the splitmix64 generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n_owners: int, k: int = COORDINATES) -> np.ndarray:
    """A row of ``k`` dart numbers (32 bits) for each owner of weighted elements.

    ``elements`` are 64-bit hashes, distinct within an owner; ``owners`` has their owner's row. An
    owner without weight gets zeros.
    """
    units = np.ceil(weights).astype(np.int64)  # an element of weight 2.5 owns two units and half of a third
    unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    part = np.minimum(np.repeat(weights, units) - unit, 1)
    cells = mixed(np.repeat(elements, units) + np.uint64(0x9E3779B97F4A7C15) * unit.astype(np.uint64))
    cell_owner = np.repeat(owners, units)
    total = np.bincount(owners, weights, minlength=n_owners)
    best = np.full(n_owners * k, np.iinfo(np.uint64).max, np.uint64)
    limit = np.divide(k * np.log(k) + 2 * k, total, out=np.zeros(n_owners), where=total > 0)
    open_ = total > 0
    while open_.any():
        live = np.nonzero(open_[cell_owner])[0]
        key, height = cells[live], np.zeros(len(live))
        while len(live):
            key = mixed(key + np.uint64(0x9E3779B97F4A7C15))
            height = height - np.log(((key >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            flying = height <= limit[cell_owner[live]]
            live, key, height = live[flying], key[flying], height[flying]
            dart = mixed(key ^ np.uint64(0xD6E8FEB86659FD93))
            inside = (dart >> np.uint64(40)).astype(np.float64) / (1 << 24) < part[live]
            place = cell_owner[live] * k + (dart & np.uint64(0xFFFFFFFF)).astype(np.int64) % k
            early = (height.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mixed(dart) & np.uint64(0xFFFFFFFF))
            np.minimum.at(best, place[inside], early[inside])
        empty = (best.reshape(n_owners, k) == np.iinfo(np.uint64).max).any(axis=1)
        open_ &= empty  # the few owners with an empty coordinate take higher darts too
        limit[open_] *= 2
    return np.where((total > 0)[:, None], best.reshape(n_owners, k) & np.uint64(0xFFFFFFFF), 0).astype(np.uint32)


def shingles(words: Column, size: int = 5) -> Column:
    """Hashes of the distinct runs of ``size`` words; shorter texts are one run."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.least(F.size(words), F.lit(1))))
    return F.array_distinct(F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, size)))))


def sketches(docs: DataFrame, row_key: Column | None = None) -> DataFrame:
    """``row_key, doc_id, node, bands, signature, shingles`` of each row of ``docs(doc_id, text)``.

    ``node`` is a hash of the text's set of shingles: texts with the same set share it.
    ``shingles`` are cut to 32 bits.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 100):
                some = part.slice(at, 100)
                lists = some.column("shingles")
                sizes = np.diff(lists.offsets.to_numpy())
                elements = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                found = signatures(elements, np.ones(len(elements)), owners, len(sizes))
                keys = np.zeros((len(sizes), BANDS), np.uint64)
                for r in range(BAND_ROWS):
                    keys = mixed(keys ^ found[:, r * BANDS:(r + 1) * BANDS])
                keys = mixed(keys + np.arange(BANDS, dtype=np.uint64))
                node = np.bincount(owners, minlength=len(sizes)).astype(np.uint64)
                np.add.at(node, owners, mixed(elements))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                short = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(elements.astype(np.uint32).view(np.int32)))
                signature = pa.array([row.tobytes() for row in found.astype(np.uint16)], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column("row_key"), some.column("doc_id"), pa.array(mixed(node).view(np.int64)), bands, signature, short],
                                                 ["row_key", "doc_id", "node", "bands", "signature", "shingles"])

    key = row_key if row_key is not None else F.monotonically_increasing_id()
    rows = (docs.select(key.alias("row_key"), "doc_id", tables.words(tables.whole_text()).alias("words"))
            .select("row_key", "doc_id", shingles(F.col("words")).alias("shingles")))
    schema = rows.select("row_key", "doc_id").schema.add("node", "long").add("bands", T.ArrayType(T.LongType())).add("signature", "binary").add("shingles", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(batches, schema)


def estimated(pairs: DataFrame, least: float) -> DataFrame:
    """``a, b, estimate`` of the pairs whose signatures agree in a share of ``least`` or more."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            one, other = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16).reshape(-1, COORDINATES) for c in ("one", "other"))
            share = (one == other).mean(axis=1)
            found = pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(share)], ["a", "b", "estimate"])
            yield found.filter(pa.array(share >= least))

    return pairs.select("a", "b", "one", "other").mapInArrow(batches, "a long, b long, estimate double")


def with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Adds ``one`` and ``other``, the column of either node of a pair."""
    return (pairs.join(nodes.select(F.col("node").alias("a"), F.col(column).alias("one")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col(column).alias("other")), "b"))


def band_buckets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, band`` of each node's bands, and the buckets of two or more nodes, from stored sketches."""
    members = rows.groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    members = tables.stored(members, "band-members")
    order = F.xxhash64("node", F.pmod("band", F.lit(ORDERS)))
    buckets = (members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                           F.min_by("node", order).alias("second"), F.max_by("node", order).alias("third"),
                                           F.count("*").alias("n_nodes"))
               .where(F.col("first") != F.col("last")))
    return members, tables.stored(buckets, "buckets")


def near_pairs(rows: DataFrame, members: DataFrame, buckets: DataFrame, least: float) -> DataFrame:
    """The ``a, b`` of nodes that are alike, of those that are compared with four of their bucket."""
    met = (tables.flagged(members, buckets, "band").where("maybe").join(buckets, "band")
           .select(F.col("node").alias("a"), F.explode(F.array_distinct(F.array("first", "last", "second", "third"))).alias("b"))
           .where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    met = tables.stored(met, "bucket-pairs")
    compared = tables.semi_join(members, buckets.select("band"), "band").select("node").distinct()
    signed = tables.semi_join(rows.select("node", "signature"), compared, "node").groupBy("node").agg(F.first("signature").alias("signature"))
    found = tables.stored(estimated(with_both(met, signed, "signature"), least - BELOW), "estimated-pairs")
    unsure = found.where(F.col("estimate") < least + ABOVE)
    in_unsure = unsure.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = tables.stored(tables.semi_join(rows.select("node", "shingles"), in_unsure, "node").groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    common = F.size(F.array_intersect("one", "other"))
    settled = with_both(unsure, sets, "shingles").where(common >= F.lit(least) * (F.size("one") + F.size("other") - common))
    return found.where(F.col("estimate") >= least + ABOVE).select("a", "b").union(settled.select("a", "b"))


def linked_classes(part: pa.Table, least: float) -> pa.Table:
    """``a, b``: links that join the classes of ``node_class, shingles`` with texts that are alike."""
    lists = part.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owners = np.repeat(np.arange(len(sizes)), sizes)
    _, place, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = uses > 1  # others are in no intersection
    owners, place = owners[several[place]], (np.cumsum(several) - 1)[place[several[place]]]
    order = np.argsort(place, kind="stable")
    owners, place = owners[order], place[order]
    common = np.zeros((len(sizes), len(sizes)))
    for start in range(0, int(several.sum()), COLUMNS):
        some = slice(*np.searchsorted(place, [start, start + COLUMNS]))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[owners[some], place[some] - start] = 1
        common += has @ has.T
    classes = part.column("node_class").to_numpy()
    linked = (common >= least * (sizes[:, None] + sizes - common)) | (classes[:, None] == classes)
    lowest, before = np.arange(len(sizes)), None
    while before is None or (lowest != before).any():
        before, lowest = lowest, np.where(linked, lowest, len(sizes)).min(axis=1)
    found = np.unique(np.stack([classes, classes[lowest]], axis=1)[classes != classes[lowest]], axis=0)
    return pa.table({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})


def class_links(rows: DataFrame, members: DataFrame, buckets: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The ``a, b`` of classes with texts that met in a bucket and are alike.

    In buckets of up to three nodes all pairs have been compared. In the others, nodes outside the bucket's
    largest class are compared with all of the bucket. Both kinds are dealt into blocks, and any two blocks
    are compared by themselves, so a large bucket is spread over many tasks.
    """
    large = buckets.where(F.col("n_nodes") > 3).select("band")
    placed = (tables.semi_join(members, large, "band").join(labels, "node", "left")
              .select("node", "band", F.coalesce("label", "node").alias("node_class")))
    placed = tables.stored(placed, "large-buckets")
    sizes = (placed.groupBy("band", "node_class").count().groupBy("band")
             .agg(F.max_by("node_class", F.struct("count", "node_class")).alias("largest"), F.max("count").alias("n_largest"), F.sum("count").alias("n"))
             .where(F.col("n_largest") < F.col("n"))
             .select("band", "largest", F.ceil((F.col("n") - F.col("n_largest")) / BLOCK).alias("others"), F.ceil(F.col("n_largest") / BLOCK).alias("blocks")))
    in_largest = F.col("node_class") == F.col("largest")
    block = F.when(in_largest, F.col("others") + F.pmod(F.xxhash64("node"), "blocks")).otherwise(F.pmod(F.xxhash64("node"), "others"))
    last = F.col("others") - 1 + F.when(in_largest, 0).otherwise(F.col("blocks"))
    dealt = (placed.join(sizes, "band").withColumn("block", block)
             .select("node", "node_class", "band", "block", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
             .where(F.col("block") != F.col("other"))
             .select("node", "node_class", "band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    dealt = tables.stored(dealt, "bucket-blocks")
    sets = (tables.semi_join(rows.select("node", "shingles"), dealt.select("node").distinct(), "node")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))
    return (dealt.join(sets, "node").select("band", "one", "two", "node_class", "shingles").groupBy("band", "one", "two")
            .applyInArrow(lambda part: linked_classes(part, least), "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, label`` of each node in the links ``a, b``; nodes of a connected component share a label."""
    # Both ends of a link hang on its second node, which is what links the components.
    edges = links.select(F.explode(F.array("a", "b")).alias("uid"), F.col("b").alias("mid")).distinct()
    return ring_labels(links.sparkSession, edges).withColumnRenamed("uid", "node")


def duplicate_classes(docs: DataFrame, row_key: Column | None = None, least: float = 0.8) -> DataFrame:
    """The class of near duplicates of each row of ``docs(doc_id, text)``.

    Returns ``row_key, doc_id, class_id, class_size, kept``: ``class_id`` is the smallest doc_id of
    the class, and the one row that stays has it (of rows with the same doc_id, the one with the
    smallest key; null is last). Texts count as near duplicates if their sets of five-word runs have
    a Jaccard similarity of ``least`` or more, or through others that do. Texts without a word form a class
    of their own, null included.
    """
    rows = tables.stored(sketches(docs, row_key), "dart-signatures")
    members, buckets = band_buckets(rows)
    labels = components(tables.stored(near_pairs(rows, members, buckets, least), "near-pairs"))
    joined = components(tables.stored(class_links(rows, members, buckets, labels, least), "class-links"))
    joined = joined.select(F.col("node").alias("class"), F.col("label").alias("joined"))
    classed = (rows.select("row_key", "doc_id", "node").join(labels, "node", "left")
               .select("row_key", "doc_id", F.coalesce("label", "node").alias("class")).join(joined, "class", "left")
               .select("row_key", "doc_id", F.coalesce("joined", "class").alias("class")))
    classed = tables.stored(classed, "near-classes")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    classes = classed.groupBy("class").agg(best.alias("best"), F.count("*").alias("class_size"))
    return (classed.join(classes, "class")
            .select("row_key", "doc_id", F.col("best.doc_id").alias("class_id"), "class_size",
                    (F.col("row_key") == F.col("best.row_key")).alias("kept")))


@tables.carrying_columns
def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, all columns as they were."""
    keyed = tables.with_row_key(docs)
    return tables.without_rows(keyed, duplicate_classes(keyed, F.col("row_key")).where("NOT kept"))
