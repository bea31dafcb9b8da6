"""Centroid clustering with Orchard's search for the nearest centroid.

Every centroid keeps a list of the others, nearest first. A vector starts at some
centroid and walks its list; as soon as it meets a closer centroid, it goes on with
that one's list. Centroids that it has met before are passed over. It stops at a
listed centroid that lies strictly further than twice the current distance from
the current one, since by the triangle inequality neither that one nor any later
one can be as near. All vectors of a batch walk side by side.

Vectors are turned into integers, component x into floor(scale * x), so that
distances and means are exact and don't depend on how the data is partitioned.
Only centroids (``k`` vectors) and their sums ever reach the driver.

Vectors with a null, non-finite or missing component, or of another length, are left
out, and so are those with a component beyond 2^26 after scaling, whose distances
would not fit a long. Repeated rows each count. With fewer than ``k`` vectors, each
is a centroid. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import stored, table

MAX_COMPONENT = 1 << 26
ASSIGNED_SCHEMA = "vec_id long, cluster int, distance long"
QUERY_DIMENSIONS, QUERY_SCALE, QUERY_CENTROIDS, QUERY_ROUNDS, QUERY_SEED = 64, 64, 16, 3, 1


def integer_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions of the vectors to keep, their integer components)."""
    sized = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False))
    parts = column.take(pa.array(sized)).flatten().cast(pa.float64())
    values = np.floor(scale * parts.to_numpy(zero_copy_only=False).reshape(-1, dimensions))  # nulls become NaN
    fine = (np.abs(values) <= MAX_COMPONENT).all(axis=1)
    return sized[fine], values[fine].astype(np.int64)


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


class OrchardSearch:
    """Exact nearest centroid of many vectors; of equally near ones the smallest number."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        between = np.stack([square_distances(centroids, c) for c in centroids])
        own = np.eye(len(centroids), dtype=bool)
        self.lists = np.argsort(np.where(own, -1, between), axis=1, kind="stable")[:, 1:]
        self.reach = np.take_along_axis(between, self.lists, axis=1)
        self.compared = 0

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, square distance to it) of every vector."""
        n, others = len(vectors), self.lists.shape[1]
        best = np.zeros(n, np.int64)
        distance = square_distances(vectors, self.centroids[0])
        met = np.zeros((n, others + 1), bool)
        met[:, 0] = True
        at = np.zeros(n, np.int64)
        walking = np.arange(n if others else 0)
        while len(walking):
            here = best[walking], at[walking]
            # Strictly beyond twice the distance: four times its square.
            walking = walking[self.reach[here] <= 4 * distance[walking]]
            other = self.lists[best[walking], at[walking]]
            at[walking] += 1
            new = ~met[walking, other]
            who, other = walking[new], other[new]
            met[who, other] = True
            self.compared += len(who)
            there = square_distances(vectors[who], self.centroids[other])
            closer = (there < distance[who]) | ((there == distance[who]) & (other < best[who]))
            who = who[closer]
            best[who], distance[who], at[who] = other[closer], there[closer], 0
            walking = walking[at[walking] < others]
        return best, distance


def first_centroids(vectors: DataFrame, k: int, seed: int, dimensions: int, scale: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 together with ``seed``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = integer_vectors(batch.column("embedding"), dimensions, scale)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), pa.array(list(values), pa.list_(pa.int64()))], ["vec_id", "v"])

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    kept = vectors.mapInArrow(keep, "vec_id long, v array<long>")
    return np.array([r["v"] for r in kept.orderBy(key, "v").limit(k).collect()], np.int64).reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    dimensions = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = OrchardSearch(centroids)
        sums = np.zeros(centroids.shape, object)  # Python integers: no task is too large for them
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            _, values = integer_vectors(batch.column("embedding"), dimensions, scale)
            cluster, _ = search.nearest(values)
            for c in np.unique(cluster):
                sums[c] += values[cluster == c].sum(axis=0)
                counts[c] += (cluster == c).sum()
        rows = [(int(c), d, str(sums[c, d]), int(counts[c])) for c in np.flatnonzero(counts) for d in range(dimensions)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("cluster", "component", "total", "n"), r, strict=True)) for r in rows],
            pa.schema([("cluster", pa.int32()), ("component", pa.int32()), ("total", pa.string()), ("n", pa.int64())]),
        )

    parts = vectors.mapInArrow(add, "cluster int, component int, total string, n long")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(total, F.sum("n").alias("n")).collect():
        moved[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    """vec_id, cluster and square distance of every vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = OrchardSearch(centroids)
        for batch in batches:
            rows, values = integer_vectors(batch.column("embedding"), centroids.shape[1], scale)
            cluster, distance = search.nearest(values)
            ids = batch.column("vec_id").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(place, ASSIGNED_SCHEMA)


def cluster_vectors(
    embeddings: DataFrame, k: int, rounds: int, dimensions: int, scale: int, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster and square distance of every vector; the final centroids)."""
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    centroids = first_centroids(vectors, k, seed, dimensions, scale)
    if not len(centroids):
        return embeddings.sparkSession.createDataFrame([], ASSIGNED_SCHEMA), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids, scale)
    return assign(vectors, centroids, scale), centroids


def run_centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with how far its cluster's and all vectors lie from their centroids."""
    found, centroids = cluster_vectors(
        table(spark, tables_dir, "embeddings"), QUERY_CENTROIDS, QUERY_ROUNDS, QUERY_DIMENSIONS, QUERY_SCALE, QUERY_SEED
    )
    assigned = stored(found, "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [
        (c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for c, total in inertia.items()
    ]
    # One row for each centroid.
    facts = F.broadcast(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return assigned.join(facts, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
