"""Spherical k-means on TF-IDF vectors, for grouping topics or authors by what they post.

Features are hashed into a configurable number of slots, which bounds the vector and model sizes.
Spark's KMeans initializes from single rows, which barely overlap in data this sparse, and its
result depends on the partitioning. Here the initial centroids are the means of a hash-based split,
and sums use fixed-point integers, so the clustering is deterministic.
"""

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.operators.items import count_by

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default vector width. A model takes up to 8 bytes per slot and cluster in every task.
NUM_HASH_SLOTS = 1 << 20

_MODEL_SCHEMA = "width bigint, slot bigint, idf double, centres array<double>"
_FIXED_POINT = 1 << 20
_CELLS_PER_CHUNK = 1 << 16


def build_sparse_vectors(
    occurrences: DataFrame, key: str, feature_col: str, width: int = NUM_HASH_SLOTS
) -> DataFrame:
    """Return one row per ``key`` with its sorted ``slots``, their ``counts`` and the ``total``."""
    slot_counts = count_by(
        occurrences, key, F.expr(f"pmod(hash({feature_col}), {int(width)}) AS slot")
    )
    grouped = slot_counts.groupBy(key).agg(
        F.expr("sort_array(collect_list(struct(slot, n))) AS held"),
        F.expr("sum(n) AS total"),
    )
    return grouped.selectExpr(
        f"{key} AS key", "total", "held.slot AS slots", "held.n AS counts"
    )


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model: vector width, active slots, their IDF weights and unit-length centroids."""

    width: int
    slots: np.ndarray
    idf: np.ndarray
    centres: np.ndarray

    def place(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's cluster, and each entry's flat ``centres`` index and normalized weight.

        A row that overlaps no centroid is assigned a cluster by its hash, the ``lot`` column.
        """
        num_rows = batch.num_rows
        num_clusters = len(self.centres)
        slot_to_column = np.full(self.width, -1, np.int32)
        slot_to_column[self.slots] = np.arange(len(self.slots))
        column = slot_to_column[batch["slots"].flatten().to_numpy()]
        is_known = column >= 0
        row, column = (
            batch["slots"].value_parent_indices().to_numpy()[is_known],
            column[is_known],
        )
        weight = batch["counts"].flatten().to_numpy()[is_known] * self.idf[column]
        weight /= np.sqrt(np.bincount(row, weight**2, num_rows))[row]
        cosines = np.array(
            [np.bincount(row, weight * c[column], num_rows) for c in self.centres]
        )
        fallback_cluster = batch["lot"].to_numpy() % num_clusters
        cluster = np.where(
            cosines.any(axis=0), cosines.argmax(axis=0), fallback_cluster
        )
        return cluster, cluster[row] * len(self.slots) + column, weight


def _with_sampling_hash(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("lot", F.xxhash64("slots", "counts"))


def fit(
    vectors: DataFrame,
    num_clusters: int,
    width: int = NUM_HASH_SLOTS,
    min_doc_freq: int = 2,
    tolerance: float = 0.002,
    max_iterations: int = 200,
) -> ClusterModel:
    """Cluster materialized vectors until no centroid moves over ``tolerance`` in cosine distance.

    Each iteration reads the vectors once, shuffles only per-task sums, and collects only the deltas
    of the totals. Raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    Features in fewer than ``min_doc_freq`` rows are dropped: a feature unique to one row adds no
    similarity between rows, and only biases that row towards its current centroid.
    """
    doc_freqs = count_by(vectors.selectExpr("explode(slots) AS slot"), "slot")
    frequent = doc_freqs.filter(F.col("n") >= min_doc_freq).toArrow().sort_by("slot")
    slots = frequent["slot"].to_numpy()
    idf = np.log((vectors.count() + 1) / frequent["n"].to_numpy())
    model = ClusterModel(width, slots, idf, np.zeros((num_clusters, len(slots))))
    if not len(slots):
        return model
    sums = np.zeros(model.centres.shape, np.int64)
    for _ in range(max_iterations):
        sums = _cluster_sums(vectors, model, sums)
        previous = model
        model = replace(model, centres=_compute_centroids(sums.astype(np.float64)))
        if (previous.centres * model.centres).sum(axis=1).min() >= 1 - tolerance:
            return model
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _broadcast_model(spark: SparkSession, model: ClusterModel) -> Broadcast:
    """Broadcast the model's arrays, which hold at most ``width`` values per cluster."""
    return spark.sparkContext.broadcast(vars(model))


def _split_into_chunks(cells: np.ndarray) -> list[np.ndarray]:
    return np.split(cells, range(_CELLS_PER_CHUNK, len(cells), _CELLS_PER_CHUNK))


def _pack(strip: np.ndarray) -> bytes:
    """Compress a chunk's non-zero values and their delta-encoded indices to a few bytes each."""
    nonzero = np.flatnonzero(strip)
    encoded = np.array(
        [np.diff(nonzero, prepend=0), abs(strip[nonzero]), strip[nonzero] < 0], "<i8"
    )
    # Group bytes by significance so the high bytes, which are nearly all zero, compress well.
    return zlib.compress(encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed chunk into the indices and values of its non-zero cells."""
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    gaps, magnitudes, is_negative = np.frombuffer(
        byte_planes.T.tobytes(), "<i8"
    ).reshape(3, -1)
    return gaps.cumsum(), np.where(is_negative, -magnitudes, magnitudes)


def _cluster_sums(
    vectors: DataFrame, model: ClusterModel, before: np.ndarray
) -> np.ndarray:
    """Sum the vectors in each cluster, collecting only the compressed deltas from ``before``."""
    model_bc = _broadcast_model(vectors.sparkSession, model)
    previous_sums_bc = vectors.sparkSession.sparkContext.broadcast(
        [*map(_pack, _split_into_chunks(before.ravel()))]
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = ClusterModel(**model_bc.value)
        sums = np.zeros(local_model.centres.size, np.int64)
        for batch in batches:
            _, cell, weight = local_model.place(batch)
            np.add.at(sums, cell, np.rint(weight * _FIXED_POINT).astype(np.int64))
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero, "part": sums[nonzero]})

    def compute_delta(cell_sums: pa.Table) -> pa.Table:
        chunk_id = cell_sums["strip"][0].as_py()
        chunk = np.zeros(_CELLS_PER_CHUNK, np.int64)
        chunk[cell_sums["cell"].to_numpy() % _CELLS_PER_CHUNK] = cell_sums[
            "whole"
        ].to_numpy()
        np.subtract.at(chunk, *_unpack(previous_sums_bc.value[chunk_id]))
        return pa.table({"strip": [chunk_id], "change": [_pack(chunk)]})

    partial_sums = _with_sampling_hash(vectors.drop("key", "total")).mapInArrow(
        sum_partition, "cell bigint, part bigint"
    )
    partial_sums = partial_sums.selectExpr(
        "*", f"cell DIV {_CELLS_PER_CHUNK} AS strip"
    ).repartition("strip")
    cell_sums = partial_sums.groupBy("strip", "cell").agg(F.expr("sum(part) AS whole"))
    deltas = (
        cell_sums.groupBy("strip")
        .applyInArrow(compute_delta, "strip bigint, change binary")
        .collect()
    )
    model_bc.destroy()
    previous_sums_bc.destroy()
    sums = np.zeros_like(before)
    old_chunks = _split_into_chunks(before.ravel())
    new_chunks = _split_into_chunks(sums.ravel())
    for chunk_id, delta in deltas:
        new_chunks[chunk_id][:] = old_chunks[chunk_id]
        np.add.at(new_chunks[chunk_id], *_unpack(delta))
    return sums


def _compute_centroids(sums: np.ndarray) -> np.ndarray:
    """Normalize the sums, reseeding each empty cluster with about half of the heaviest one."""
    for empty in np.flatnonzero(~sums.any(axis=1)):
        heaviest = sums.sum(axis=1).argmax()
        sums[empty] = sums[heaviest] * np.random.default_rng(empty).uniform(
            0.4, 0.6, sums.shape[1]
        )
        sums[heaviest] -= sums[empty]
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def assign(vectors: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each vector's key and total, and the ``cluster`` with the nearest centroid."""
    model_bc = _broadcast_model(vectors.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = pa.array(
                ClusterModel(**model_bc.value).place(batch)[0], pa.int32()
            )
            yield batch.select(["key", "total"]).append_column("cluster", cluster)

    return _with_sampling_hash(vectors).mapInArrow(
        predict, "key string, total bigint, cluster int"
    )


def save(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Write the model as a table with one row per active slot."""
    centroids = pa.FixedSizeListArray.from_arrays(
        model.centres.T.ravel(), len(model.centres)
    )
    columns = [
        model.slots.astype(np.int64),
        model.idf,
        centroids.cast(pa.list_(pa.float64())),
    ]
    widths = np.full(len(model.slots), model.width)
    table = pa.table([widths, *columns], names=["width", "slot", "idf", "centres"])
    spark.createDataFrame(table, _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str, width: int = NUM_HASH_SLOTS) -> ClusterModel:
    """Read a model written by ``save``, checking that it matches the vector ``width``."""
    table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("slot")
    if (table["width"].to_numpy() != width).any():
        raise ValueError(
            f"the model in {path} has {table['width'][0]} slots, not {width}"
        )
    values = table["centres"].combine_chunks().flatten().to_numpy()
    centroids = (
        values.reshape(table.num_rows, -1).T if table.num_rows else np.zeros((1, 0))
    )
    return ClusterModel(
        width, table["slot"].to_numpy(), table["idf"].to_numpy(), centroids.copy()
    )
