"""Cluster vectors around centroids in exact integer arithmetic, with distances
looked up in dictionaries of subvectors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import release
from flowscope.session import work_dir

#: Vectors that share dictionaries. Codes of no more than these fit into 16 bits.
SHARD = 1 << 16
#: Components of a subvector.
BLOCK = 2
#: Largest component after scaling, so that distances fit a long.
LARGEST = 1 << 25

ENCODED = "ids array<long>, sizes array<int>, entries binary, codes binary"


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2, shard: int = SHARD) -> DataFrame:
    """Assign vectors (vec_id, embedding) to the nearest of ``clusters``
    centroids: (vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256), one row per vector of ``width`` components.

    Components count as whole numbers, floor(``scale`` * x), and beyond 2^25
    as that. The vectors with the smallest hash of seed and vec_id are the
    first centroids. Each of the ``rounds`` assigns all vectors and moves each
    centroid to the mean of its vectors, rounded down; one without vectors
    stays. Distances are squared; equal ones go to the smaller cluster.
    cluster_inertia and inertia sum them over the cluster and over all.

    Vectors that are null, of another width, or with a null or non-finite
    component are left out. One without a vec_id is assigned like any other
    but never starts a cluster. Fewer vectors than clusters make fewer
    clusters. Other columns are ignored.

    Vectors are stored once as codes: each pair of components is a number in a
    dictionary of the distinct pairs of its shard. A round measures every
    dictionary entry against the centroids once, and a vector's distances are
    sums of its entries' distances."""
    spark = vectors.sparkSession
    folder = work_dir(spark, "centroids")
    good = vectors.where(f"size(embedding) = {int(width)} and forall(embedding, x -> x is not null and abs(x) < double('inf'))")
    whole = F.expr(f"transform(embedding, x -> cast(greatest(least(floor({int(scale)} * cast(x as double)), {LARGEST}), -{LARGEST}) as int))")
    good = good.select("vec_id", whole.alias("embedding"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = good.where("vec_id is not null").orderBy(drawn, "embedding").limit(clusters).collect()
    centroids = np.array([x.embedding for x in first], np.int64).reshape(-1, width)
    encoded = store(good.mapInArrow(lambda batches: _encode(batches, width, shard), ENCODED), folder, "encoded")
    for _ in range(rounds):
        sums = encoded.mapInArrow(_summing(centroids), "cluster int, component int, total long, members long")
        # one row for each cluster and component
        sums = sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
        centroids = centroids.copy()
        for x in sums.collect():
            centroids[x.cluster, x.component] = int(x.total) // x.members
    assigned = store(encoded.mapInArrow(_assigning(centroids), "vec_id long, cluster int, distance long"), folder, "assigned")
    inertia = {x.cluster: int(x.total) for x in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    largest = (1 << 63) - 1
    names = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    ends = [(c, min(x, largest), min(sum(inertia.values()), largest), names[c]) for c, x in inertia.items()]
    ends = spark.createDataFrame(ends, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - count)
            held, count, batch = [*held, part], count + part.num_rows, batch.slice(part.num_rows)
            if count == size:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _encode(batches: Iterator[pa.RecordBatch], width: int, size: int) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches, size):
        points = shard["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        entries, codes = [], []
        for at in range(0, width, BLOCK):
            part = points[:, at : at + BLOCK].astype(np.int64)
            key = part @ (1 << 27) ** np.arange(part.shape[1])
            _, first, code = np.unique(key, return_index=True, return_inverse=True)
            entries.append(part[first].astype(np.int32))
            codes.append(code.astype(np.uint16))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard["vec_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([[len(x) for x in entries]], pa.list_(pa.int32())),
                pa.array([b"".join(x.tobytes() for x in entries)], pa.binary()),
                pa.array([b"".join(x.tobytes() for x in codes)], pa.binary()),
            ],
            names=["ids", "sizes", "entries", "codes"],
        )
        release()


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, list, np.ndarray, np.ndarray, np.ndarray]]:
    """For each shard its ids, dictionaries, codes, and each vector's nearest
    centroid with the distance."""
    width = centroids.shape[1]
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column("ids")[row].values
            sizes = batch.column("sizes")[row].values.to_numpy()
            flat = np.frombuffer(batch.column("entries")[row].as_buffer(), np.int32).astype(np.int64)
            codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.uint16).reshape(len(sizes), -1)
            entries, tables, done = [], [], 0
            for at, size in zip(range(0, width, BLOCK), sizes.tolist()):
                wide = min(BLOCK, width - at)
                entries.append(flat[done : done + size * wide].reshape(size, wide))
                tables.append(sum((entries[-1][:, i, None] - centroids[:, at + i]) ** 2 for i in range(wide)))
                done += size * wide
            cluster, distance = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
            for at in range(0, len(ids), 4096):
                total = np.zeros((min(4096, len(ids) - at), len(centroids)), np.int64)
                for table, code in zip(tables, codes):
                    total += table[code[at : at + 4096]]
                cluster[at : at + 4096], distance[at : at + 4096] = total.argmin(axis=1), total.min(axis=1)
            yield ids, entries, codes, cluster, distance


def _summing(centroids: np.ndarray):
    """Sums of each cluster's components over all shards of a task. They come
    from counts of the dictionary entries that each cluster holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, entries, codes, cluster, _ in _nearest(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            for block, (entry, code) in enumerate(zip(entries, codes)):
                held = np.bincount(cluster * len(entry) + code, minlength=len(centroids) * len(entry))
                total[:, block * BLOCK : block * BLOCK + entry.shape[1]] += held.reshape(len(centroids), -1) @ entry
        cluster, component = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
        columns = [cluster.astype(np.int32), component.astype(np.int32), total[cluster, component], count[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["cluster", "component", "total", "members"])

    return run


def _assigning(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, cluster, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run
