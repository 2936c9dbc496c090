"""Centroid clustering whose vectors are split by dimension: Lloyd's algorithm in exact integers.

The vectors lie in a table of pieces.  A piece holds some thousand vectors (a block) in some
dimensions (a shard), so neither the number of vectors nor their width has to fit a task.
In every round

1. each piece computes partial distances from its shard's slice of the centroids;
2. the partial distances of a block are added up over the shards, and each vector takes the
   nearest centroid;
3. the choices return to the pieces, which add up their vectors per centroid, and each shard
   moves its own slice.

The table is bucketed by piece, so the vectors stay where they are: a round moves a few bytes
for each vector and centroid.  Only the centroids, whose number is set, pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import save
from streamtally.llm.corpus_counts import pack, unpack

SCALE = 1024
BLOCK_ROWS = 4096
SHARD_WIDTH = 32
BUCKET_BYTES = 64 << 20
LARGEST = 1 << 17  # components from here on could overflow a sum of squares


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """(vec_id, x): the vectors with ``dims`` finite components below ``LARGEST``."""
    x = F.col("embedding").cast("array<double>")
    fine = (F.size(x) == dims) & F.forall(x, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).filter(fine)


def _pieces(dims: int, scale: int, width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(i, BLOCK_ROWS)
                x = np.floor(rows["x"].flatten().to_numpy().reshape(-1, dims) * scale).astype("<i4")
                shards = range(0, dims, width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * len(shards), pa.int64()), pa.array(range(len(shards)), pa.int32()),
                    pa.array([rows["vec_id"].to_pylist()] + [None] * (len(shards) - 1), pa.list_(pa.int64())),
                    pa.array([pack(x[:, s: s + width].ravel()) for s in shards], pa.binary()),
                ], ["block", "shard", "ids", "data"])
                block += 1
    return cut


def _vectors(data: bytes, width: int) -> np.ndarray:
    return unpack(data, "<i4").reshape(-1, width).astype(np.int64)


def _partial_distances(slices: list[np.ndarray]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for shard, data in zip(batch["shard"].to_pylist(), batch["data"].to_pylist(), strict=True):
                x = _vectors(data, slices[shard].shape[1])
                out.append(pack(np.concatenate([np.square(x - c).sum(1) for c in slices[shard]])))
            keep = [c for c in batch.schema.names if c != "data"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(out, pa.binary())], [*keep, "distances"])
    return measure


def _nearest(pieces: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of a block the nearest centroid, of equally near ones the first, and its distance."""
    total = sum(unpack(d, "<i8") for d in pieces["distances"].to_pylist()).reshape(k, -1)
    return total.argmin(0), total.min(0)


def _choose(k: int):
    def choose(pieces: pa.Table) -> pa.Table:
        choice = pack(_nearest(pieces, k)[0].astype("<i4"))
        return pieces.select(["block", "shard"]).append_column("choice", pa.array([choice] * len(pieces), pa.binary()))
    return choose


def _assign(k: int):
    def assign(pieces: pa.Table) -> pa.Table:
        ids = next(x for x in pieces["ids"] if x.is_valid).values
        cluster, distance = _nearest(pieces, k)
        return pa.table({"vec_id": ids, "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance, pa.int64())})
    return assign


def _sums(k: int, widths: list[int]):
    """Per task one row for each shard, centroid and dimension: the sum and number of its vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = {}, {}
        for batch in batches:
            for shard, data, choice in zip(*(batch[c].to_pylist() for c in ("shard", "data", "choice")), strict=True):
                x, choice = _vectors(data, widths[shard]), unpack(choice, "<i4")
                held = sums.setdefault(shard, np.zeros((k, widths[shard]), np.int64))
                for c in range(k):
                    held[c] += x[choice == c].sum(0)
                sizes[shard] = sizes.get(shard, 0) + np.bincount(choice, minlength=k)
        for shard, held in sums.items():
            cluster, dim = np.indices(held.shape)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(held.size, shard), pa.int32()), pa.array(cluster.ravel(), pa.int32()),
                pa.array(dim.ravel(), pa.int32()), pa.array(held.ravel()), pa.array(np.repeat(sizes[shard], held.shape[1]))],
                ["shard", "cluster", "dim", "total", "n"])
    return add_up


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3, scale: int = SCALE,
                    width: int = SHARD_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (vec_id, embedding); returns (vec_id, cluster, distance) and (cluster, centroid).

    Components are read as ``floor(scale * x)``.  The first centroids are the ``k`` vectors with the
    smallest sha256 of ``<seed>:<vec_id>``.  Each round assigns every vector to the nearest centroid
    (squared distance, ties to the smaller number) and moves centroids to the mean of their
    vectors, rounded down; a centroid without vectors stays.  The vectors are then assigned once more.

    Vectors of another length than ``dims``, or with a component that is null, not finite or
    131072 and more, have no row.  Repeated rows are vectors of their own, and a null vec_id comes
    last in the choice of first centroids.  With fewer than ``k`` vectors there are as many
    centroids as vectors.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(digest), "x").limit(k).collect()
    centroids = np.floor(np.array([r["x"] for r in first]).reshape(-1, dims) * scale).astype(np.int64)
    k = len(first)
    if not k:
        return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>"))

    buckets = max(spark.sparkContext.defaultParallelism, whole.count() * dims * 4 // BUCKET_BYTES)
    table = f"vector_pieces_{uuid.uuid4().hex}"
    (whole.mapInArrow(_pieces(dims, scale, width), "block long, shard int, ids array<long>, data binary")
          .repartition(buckets, "block", "shard").write.bucketBy(buckets, "block", "shard").saveAsTable(table))
    pieces = spark.table(table)
    slices = [centroids[:, s: s + width] for s in range(0, dims, width)]
    widths = [s.shape[1] for s in slices]
    for _ in range(rounds):
        partial = pieces.select("block", "shard", "data").mapInArrow(
            _partial_distances(slices), "block long, shard int, distances binary")
        chosen = partial.groupBy("block").applyInArrow(_choose(k), "block long, shard int, choice binary")
        moved = (pieces.select("block", "shard", "data").join(chosen.hint("shuffle_hash"), ["block", "shard"])
                 .mapInArrow(_sums(k, widths), "shard int, cluster int, dim int, total long, n long")
                 .groupBy("shard", "cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0")
                 .select("shard", "cluster", "dim", F.expr("(total - pmod(total, n)) div n").alias("mean")))
        slices = [s.copy() for s in slices]
        for r in moved.collect():  # one number for each centroid and dimension
            slices[r["shard"]][r["cluster"], r["dim"]] = r["mean"]
    partial = pieces.mapInArrow(_partial_distances(slices), "block long, shard int, ids array<long>, distances binary")
    assigned = save(partial.groupBy("block").applyInArrow(_assign(k), "vec_id long, cluster int, distance long"), "clustering")
    spark.sql(f"DROP TABLE {table}")
    centroids = np.concatenate(slices, 1).tolist()
    return assigned, spark.createDataFrame(list(enumerate(centroids)), "cluster int, centroid array<long>")
