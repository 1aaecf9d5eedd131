"""Clusters of vectors around centroids, with zone maps in Hilbert order.

Vectors are sorted along a Hilbert curve, which keeps near ones together, and
cut into blocks. Each block knows the smallest box around its vectors. The
distances from a centroid to the nearest and the farthest point of the box
bound those to all vectors inside, so a block is compared only with centroids
that can be the nearest to one of them. All arithmetic is on whole numbers:
results don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from boundshift.session import written

# Vectors of a block, and bits of each component that place it on the curve.
BLOCK_ROWS, CURVE_BITS = 512, 4


def whole_components(vector: Column, size: int, scale: int) -> Column:
    """floor(``scale`` * x) of each component; null unless there are ``size`` components, all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) == size) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def hilbert_keys(places: np.ndarray, bits: int) -> list[bytes]:
    """Positions on the Hilbert curve of rows of numbers under 2^bits (Skilling 2004), as sortable bytes."""
    x = places.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            turned = (row >> bit) & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turned, low, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    odd = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        odd ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= odd
    planes = np.stack([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)])  # bit, component, row
    return [row.tobytes() for row in np.packbits(planes.transpose(2, 0, 1).reshape(x.shape[1], -1).astype(np.uint8), axis=1)]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of (id, place), in Hilbert order, as blocks (ids, places, low, high)."""
    ends = vectors.agg(F.min(F.array_min("place")), F.max(F.array_max("place"))).first()
    least, step = ends[0] or 0, ((ends[1] or 0) - (ends[0] or 0)) // (1 << CURVE_BITS) + 1

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hilbert_keys((_matrix(batch.column(1), size) - least) // step, CURVE_BITS)
            yield pa.record_batch([*batch.columns, pa.array(keys, pa.binary())], ["id", "place", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                rows = _matrix(part.column(1), size)
                # A box of small numbers has its vectors in small ones too.
                narrow = np.result_type(np.min_scalar_type(rows.min()), np.min_scalar_type(rows.max()), np.int8)
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0))
                boxes = [pa.array([end(axis=0).tolist()], pa.list_(pa.int64())) for end in (rows.min, rows.max)]
                yield pa.record_batch([ids, pa.array([rows.astype(narrow).tobytes()]), pa.array([narrow.str]), *boxes], ["ids", "vectors", "number", "low", "high"])

    keyed = vectors.mapInArrow(placed, vectors.select("id", "place").schema.add("key", "binary"))
    # Equal vectors have one key; the id spreads them, however many there are.
    spread = keyed.repartitionByRange("key", F.xxhash64("id")).sortWithinPartitions("key").select("id", "place")
    columns = vectors.select(F.array("id").alias("ids")).schema.add("vectors", "binary").add("number", "string")
    return spread.mapInArrow(cut, columns.add("low", ArrayType(LongType())).add("high", ArrayType(LongType())))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest to a point of the box."""
    nearest = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    farthest = (np.maximum(np.abs(centroids - low), np.abs(high - centroids)) ** 2).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min())


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, cluster, distance) of each block; the smaller number wins a tie."""
    ids, vectors, number, low, high = batch.columns
    for i in range(len(batch)):
        rows = np.frombuffer(vectors[i].as_py(), number[i].as_py()).reshape(-1, centroids.shape[1]).astype(np.int64)
        near = candidates(np.array(low[i].as_py()), np.array(high[i].as_py()), centroids)
        apart = np.stack([((rows - centroids[c]) ** 2).sum(axis=1) for c in near])
        yield ids[i].values, rows, near[apart.argmin(axis=0)], apart.min(axis=0)


def totals(zones: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each cluster, the sum of its vectors, their number and their summed distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            for _, rows, cluster, distance in _assigned(batch, centroids):
                for c in np.unique(cluster):
                    own = cluster == c
                    sums[c] += np.concatenate((rows[own].sum(axis=0), [own.sum(), distance[own].sum()]))
        yield pa.record_batch([pa.array(range(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = zones.mapInArrow(run, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums").alias("at", "part"))
    out: dict[int, list[int]] = {c: [0] * (centroids.shape[1] + 2) for c in range(len(centroids))}
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")).collect():  # a few numbers a cluster
        out[row["cluster"]][row["at"]] = int(row["sum"])
    return out


@dataclass(frozen=True)
class Clusters:
    """Centroids and, for each, the summed squared distance of its vectors; ``members`` has (id, cluster, distance)."""

    centroids: list[list[int]]
    inertia: list[int]
    members: DataFrame


def clustered(vectors: DataFrame, id_col: str, vector_col: str, size: int, clusters: int = 8, rounds: int = 10, scale: int = 1024,
              seed: str = "0") -> Clusters:
    """Group the vectors of ``size`` finite components around centroids; other rows (null vectors too) are left out.

    Components become floor(``scale`` * x), whose squared distances must fit
    64 bits. The first centroids are the vectors whose ids, after ``seed``
    and a colon, have the smallest SHA-256. In each round every vector joins
    the nearest centroid, the one with the smaller number in a tie, and each
    centroid with vectors moves to the floor of their mean. Then all join once
    more. With fewer vectors there are fewer clusters; without any, none.
    Repeated rows count as often as they occur. Only centroids and their
    sums reach the driver.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_components(F.col(vector_col), size, scale).alias("place")).where("place is not null")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "place").limit(clusters).collect()
    centroids = np.array([r["place"] for r in first], np.int64).reshape(-1, size)
    if not first:
        return Clusters([], [], rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")))
    zones = written(blocks(rows, size), "zones")
    for _ in range(rounds):
        for c, (*sums, count, _) in totals(zones, centroids).items():
            if count:
                centroids[c] = [s // count for s in sums]
    last = totals(zones, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _assigned(batch, centroids):
                yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], [id_col, "cluster", "distance"])

    kind = rows.select(F.col("id").alias(id_col)).schema.add("cluster", "integer").add("distance", "long")
    return Clusters(centroids.tolist(), [last[c][-1] for c in range(len(centroids))], zones.mapInArrow(assign, kind))
