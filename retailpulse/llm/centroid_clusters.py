"""Lloyd's clustering of integer vectors, with heap-ordered bounds.

Vectors lie in blocks, and a block keeps a heap for each cluster. A vector's key there is the gap between
its distance to the second nearest centroid and that to its own, plus the drift that the cluster had
accumulated when the key was made. Drift grows by how far the cluster's centroid moves, and by the farthest
move of any other. While a key is above its cluster's drift, the vector can't have come nearer to another
centroid; only vectors whose key has been reached are taken off the heap and compared with all centroids.

A heap is kept as a sorted array, so the vectors to take off are its first ones. Each round writes the
blocks anew and returns only what changed in the clusters' sums: nothing is shuffled but these. Sums, means
and distances are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from retailpulse.llm import tables

CLUSTERS = 16
ROUNDS = 3
#: Components of a usable vector, and what they are multiplied by before they are rounded down.
SIZE = 64
SCALE = 64
#: Scaled components end here, so that sums of squares stay within 64 bits.
LIMIT = 1 << 27
#: Vectors in a block.
BLOCK = 8192
#: Below this, sums of products of the components are exact in floating point, which is faster.
EXACT_AS_DOUBLE = 1 << 20
#: Relative margin that bounds leave for rounding.
MARGIN = 1e-9

#: A block has its vectors in the order of their clusters and keys. ``moved`` says what each cluster has gained and lost in the last round.
BLOCKS = (T.StructType().add("ids", T.ArrayType(T.LongType())).add("vectors", "binary").add("clusters", "binary").add("keys", "binary")
          .add("moved", T.ArrayType(T.StructType().add("cluster", "integer").add("n", "long").add("sums", T.ArrayType(T.LongType())))))

RESULT = (T.StructType().add("id", "long").add("cluster", "integer").add("distance", "long").add("cluster_inertia", "long")
          .add("inertia", "long").add("centroid_sha256", "string"))


def usable(embedding: Column, size: int = SIZE) -> Column:
    """Whether a vector has ``size`` components, none of them null, NaN or infinite."""
    return F.coalesce((F.size(embedding) == size) & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(components: np.ndarray, scale: int = SCALE) -> np.ndarray:
    return np.clip(np.floor(components.astype(np.float64) * scale), -LIMIT, LIMIT).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    a, b = (x.astype(np.float64 if largest < EXACT_AS_DOUBLE else np.int64) for x in (vectors, centroids))
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, on a tie the one with the smaller number, and the vector's key in that cluster's heap."""
    squares, each = squared_distances(vectors, centroids), np.arange(len(vectors))
    own = squares.argmin(axis=1)
    distances = np.sqrt(squares.astype(np.float64))
    to_own = distances[each, own]
    distances[each, own] = np.inf
    return own, distances.min(axis=1, initial=np.inf) * (1 - MARGIN) - to_own * (1 + MARGIN) + drift[own]


def block(ids: pa.Array, vectors: np.ndarray, before: np.ndarray, after: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row of BLOCKS: vectors that go from cluster ``before`` (-1: none) to cluster ``after``."""
    moved = []
    for cluster in np.unique(np.concatenate([before[before != after], after[before != after]])):
        come, gone = (after == cluster) & (before != cluster), (before == cluster) & (after != cluster)
        if cluster >= 0:
            moved.append({"cluster": cluster, "n": int(come.sum()) - int(gone.sum()), "sums": vectors[come].sum(axis=0) - vectors[gone].sum(axis=0)})
    order = np.lexsort((keys, after))
    ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(pa.array(order)))
    packed = [pa.array([x[order].astype(kind).tobytes()], pa.binary()) for x, kind in ((vectors, np.int32), (after, np.int32), (keys, np.float64))]
    return pa.RecordBatch.from_arrays([ids, *packed, pa.array([moved], to_arrow_type(BLOCKS["moved"].dataType))], BLOCKS.names)


def unpacked(blocks: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and keys of each block."""
    for at in range(blocks.num_rows):
        ids = blocks.column("ids")[at].values
        vectors, clusters, keys = (np.frombuffer(blocks.column(c)[at].as_buffer(), kind) for c, kind in (("vectors", np.int32), ("clusters", np.int32), ("keys", np.float64)))
        yield ids, vectors.reshape(len(ids), -1).astype(np.int64), clusters, keys


def first_blocks(vectors: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    """Blocks of ``vectors(id, embedding)``, each vector in the cluster of its nearest centroid."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, BLOCK):
                some = part.slice(at, BLOCK)
                components = some.column("embedding").flatten().to_numpy(zero_copy_only=False)
                components = scaled(components.reshape(some.num_rows, -1), scale)
                own, keys = nearest(components, centroids, np.zeros(len(centroids)))
                yield block(some.column("id"), components, np.full(len(own), -1), own, keys)

    return vectors.mapInArrow(batches, BLOCKS)


def next_blocks(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The blocks after the centroids have moved; only vectors whose key the drift has reached are compared again."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for ids, vectors, clusters, keys in unpacked(part):
                starts = np.searchsorted(clusters, np.arange(len(centroids) + 1))
                expired = np.concatenate([np.arange(start, start + np.searchsorted(keys[start:end], drift[c], side="right"))
                                          for c, (start, end) in enumerate(zip(starts, starts[1:]))])
                after, renewed = clusters.copy(), keys.copy()
                after[expired], renewed[expired] = nearest(vectors[expired], centroids, drift)
                yield block(ids, vectors, clusters, after, renewed)

    return blocks.select(*BLOCKS.names).mapInArrow(batches, BLOCKS)


def assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id, cluster, distance`` of each vector, the distance squared."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for ids, vectors, clusters, _ in unpacked(part):
                distances = ((vectors - centroids[clusters]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(clusters), pa.array(distances)], ["id", "cluster", "distance"])

    return blocks.select(*BLOCKS.names).mapInArrow(batches, "id long, cluster int, distance long")


def cluster(vectors: DataFrame, n_clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Clusters ``vectors(id, embedding)`` by squared distance of their components, times ``scale`` and rounded down.

    Returns ``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector with exactly
    ``size`` components that are finite; others are left out. The first centroids are the vectors whose seed
    and id have the smallest SHA-256. In each round every vector goes to its nearest centroid, then the
    centroids become the means, rounded down; one without vectors stays. Vectors are assigned once more at the
    end. Rows with the same id count by themselves, and so do equal vectors; a row without an id is never a
    first centroid. With fewer vectors than clusters, each is one; without any the result is empty. Components
    beyond 2**27 after scaling count as 2**27.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long").alias("id"), "embedding").where(usable(F.col("embedding"), size))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.where("id IS NOT NULL").orderBy(drawn, "embedding").limit(n_clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = scaled(np.array([row["embedding"] for row in first]), scale)
    sums = np.zeros_like(centroids).astype(object)  # integers of any size
    counts = np.zeros(len(centroids), object)
    drift = np.zeros(len(centroids))
    blocks = tables.stored(first_blocks(vectors, centroids, scale), "vector-blocks")
    for _ in range(rounds):
        moved = blocks.select(F.explode("moved").alias("moved")).select("moved.*")
        changes = moved.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(size))).alias("sums"))
        for row in changes.collect():  # a row for each cluster at most
            counts[row["cluster"]] += row["n"]
            sums[row["cluster"]] += np.array(row["sums"], object)
        means = np.array([total // n if n else old for total, n, old in zip(sums, counts, centroids)]).astype(np.int64)
        steps = np.sqrt(((means - centroids) ** 2).sum(axis=1).astype(np.float64)) * (1 + MARGIN)
        drift = drift + steps + [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        centroids = means
        blocks = tables.stored(next_blocks(blocks, centroids, drift), "vector-blocks")
    found = tables.stored(assigned(blocks, centroids), "clustered-vectors")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    clusters = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(*RESULT.names)
