"""Centroid clustering of embedding vectors in exact integer arithmetic.

Vectors are stored once as dictionaries: for every block of dimensions the distinct
subvectors, and per vector their codes. Blocks are as wide as subvectors still repeat. A round works out the distance of each
distinct subvector to the centroids once and adds up the parts by code; the new
centroids come from how often each code fell to each cluster. All sums are integers,
so results do not depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.storage import stored

#: Vectors that share their dictionaries; codes then fit 16 bits.
CHUNK = 1 << 16
#: Blocks widen while each distinct subvector still stands for so many vectors.
REPEATS = 4
#: Scaled components are held within this bound, so that a distance fits 64 bits.
BOUND = 1 << 27
_CHUNKS = "vec_id array<long>, width int, subvectors array<binary>, codes array<binary>"


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * scale), -BOUND, BOUND).astype(np.int64)


def _encode(vectors: np.ndarray, width: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct subvectors and codes of each block of ``width`` dimensions."""
    subvectors, codes = [], []
    for at in range(0, vectors.shape[1], width):
        block = np.ascontiguousarray(vectors[:, at : at + width].astype("<i4"))
        size = block.dtype.itemsize * block.shape[1]
        keys = block.view({4: "<i4", 8: "<i8"}.get(size, np.dtype((np.void, size)))).ravel()
        distinct, code = np.unique(keys, return_inverse=True)
        subvectors.append(distinct)
        codes.append(code.astype("<u2"))
    return subvectors, codes


def _widest(vectors: np.ndarray) -> tuple[int, list[np.ndarray], list[np.ndarray]]:
    """The encoding with the widest blocks, by doubling, whose subvectors repeat enough."""
    width, best = 1, _encode(vectors, 1)
    while 2 * width <= vectors.shape[1]:
        wider = _encode(vectors, 2 * width)
        if REPEATS * sum(map(len, wider[0])) > len(vectors) * len(wider[0]):
            break
        width, best = 2 * width, wider
    return width, *best


def dictionary_chunks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The vectors in chunks of up to ``CHUNK``, each block of dimensions dictionary-encoded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []

        def chunk() -> pa.RecordBatch:
            width, *lists = _widest(np.concatenate(held))
            columns = [pa.array([[x.tobytes() for x in found]], pa.list_(pa.binary())) for found in lists]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([width], pa.int32()), *columns],
                names=["vec_id", "width", "subvectors", "codes"],
            )

        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                some = batch.slice(at, CHUNK)
                if len(ids) + len(some) > CHUNK:
                    yield chunk()
                    ids, held = [], []
                ids += some.column(0).to_pylist()
                held.append(scaled(some.column(1).flatten().to_numpy(), scale).reshape(-1, dimensions))
        if ids:
            yield chunk()

    return vectors.mapInArrow(run, _CHUNKS)


def _blocks(chunk: dict, dimensions: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Dimensions, distinct subvectors and codes of each block."""
    for k, (values, codes) in enumerate(zip(chunk["subvectors"], chunk["codes"])):
        dims = slice(k * chunk["width"], min((k + 1) * chunk["width"], dimensions))
        yield dims, np.frombuffer(values, "<i4").reshape(-1, dims.stop - dims.start).astype(np.int64), np.frombuffer(codes, "<u2")


def _nearest(chunk: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and squared distance of every vector; the smaller number wins ties."""
    total = np.zeros((len(chunk["vec_id"]), len(centroids)), np.int64)
    for dims, values, codes in _blocks(chunk, centroids.shape[1]):
        parts = ((values[:, None, :] - centroids[None, :, dims]) ** 2).sum(2)
        total += parts[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _totals(chunks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Per cluster the sums of all components with the number of vectors behind them, and the summed distances."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                cluster, distance = _nearest(chunk, centroids)
                sums = np.zeros((k, dimensions + 1), np.int64)
                for dims, values, codes in _blocks(chunk, dimensions):
                    times = np.bincount(codes.astype(np.int64) * k + cluster, minlength=len(values) * k).reshape(-1, k)
                    sums[:, dims] = times.T @ values
                sums[:, dimensions] = np.bincount(cluster, minlength=k)
                inertia = [sum(distance[cluster == c].tolist()) for c in range(k)]
                rows = [str(x) for x in [*sums.ravel().tolist(), *inertia]]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows)], names=["place", "total"])

    added = chunks.mapInArrow(run, "place long, total string").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    found = [0] * (k * (dimensions + 2))
    for row in added.collect():  # k * (dimensions + 2) rows, whatever the number of vectors
        found[row["place"]] = int(row["total"])
    cut = k * (dimensions + 1)
    return np.array(found[:cut], object).reshape(k, dimensions + 1), found[cut:]


def centroid_clusters(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector.

    Components times ``scale`` are rounded down to integers. The first centroids are
    the ``k`` vectors whose SHA-256 of ``seed:vec_id`` is smallest. Each round gives
    every vector to its nearest centroid and moves the centroids to the rounded-down
    means; one that loses all its vectors stays. ``centroid_sha256`` digests a final
    centroid's components, joined by commas.

    Vectors of another length, or with a null or non-finite component, are left out.
    Repeated rows count as often as they occur; a null id takes part but starts no
    centroid while others can. Fewer than ``k`` vectors make fewer clusters, none make
    no rows. Scaled components beyond 2^27 either way are held there. Other columns
    are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", "embedding")
    chunks = stored(dictionary_chunks(kept, dimensions, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "embedding").limit(k).collect()
    centroids = scaled(np.array([row["embedding"] for row in first], np.float64).reshape(-1, dimensions), scale)
    if len(centroids):
        for _ in range(rounds):
            sums, _ = _totals(chunks, centroids)
            means = [[x // row[-1] for x in row[:-1]] if row[-1] else old for row, old in zip(sums.tolist(), centroids.tolist())]
            centroids = np.array(means, np.int64)
        _, inertia = _totals(chunks, centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                cluster, distance = _nearest(chunk, centroids)
                per_cluster = np.minimum(np.array([*inertia, sum(inertia)], object), (1 << 63) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk["vec_id"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance),
                     pa.array(per_cluster[cluster]), pa.array(np.full(len(cluster), per_cluster[-1])),
                     pa.array(digests).take(pa.array(cluster))],
                    names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
                )

    return chunks.mapInArrow(
        run, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    )
