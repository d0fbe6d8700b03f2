"""Cluster vectors around centroids in exact integers, finding the nearest centroid by Orchard's search.

For every centroid the others are listed by their distance from it. A vector
starts at one centroid and walks down its list. Whenever it meets a closer
centroid, it goes on with that one's list. It stops at a centroid more than
twice as far from the current one as the vector itself: by the triangle
inequality, no centroid after it can be closer or as close.

Vectors stay on the executors. Every round sends back one count and one sum per
centroid, and components are integers, so results do not depend on how rows are
dealt out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shared import stored
from kestrel.session import ship_package

COMPONENTS = 64
CENTROIDS = 40
ROUNDS = 5
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Up to this size of components, squared distances of 64 components fit in 63 bits.
LARGEST = 1 << 27
#: Vectors that are searched for at once.
BLOCK = 8_192


def whole_vectors(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Return key and integer vector of the rows that have ``components`` finite ones."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    return (rows.filter((F.size(vector) == components) & usable)
            .select(F.col(key).cast("long").alias("key"), F.transform(scaled, lambda x: x.cast("int")).alias("vector")))


class OrchardSearch:
    """The centroids' distances from each other, and for each centroid the others from near to far."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.near = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and squared distance; ties go to the smaller number.

        All vectors walk at the same time, one list entry a step.
        """
        n, k = len(vectors), len(self.centroids)
        at = np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        place = np.zeros(n, np.int64)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while len(walking):
            here = at[walking]
            other = self.near[here, place[walking]]
            # Strictly beyond twice the distance: apart > 4 * distance, without leaving 63 bits.
            going = (self.apart[here, other] + 3) // 4 <= distance[walking]
            walking, other = walking[going], other[going]
            place[walking] += 1
            fresh = ~visited[walking, other]
            seen, met = walking[fresh], other[fresh]
            visited[seen, met] = True
            found = ((vectors[seen] - self.centroids[met]) ** 2).sum(axis=1)
            closer = (found < distance[seen]) | ((found == distance[seen]) & (met < at[seen]))
            moved = seen[closer]
            at[moved], distance[moved], place[moved] = met[closer], found[closer], 0
            walking = walking[place[walking] < k]
        return at, distance


def _blocks(batches):
    """Yield keys and integer vectors, a bounded number at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield part.column("key"), values.astype(np.int64).reshape(part.num_rows, -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assign all vectors and return the centroids' new places; those without vectors stay."""
    search = vectors.sparkSession.sparkContext.broadcast(OrchardSearch(centroids))

    def add_up(batches):
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, block in _blocks(batches):
            at, _ = search.value.nearest(block)
            order = np.argsort(at, kind="stable")
            clusters, first = np.unique(at[order], return_index=True)
            total[clusters, 1:] += np.add.reduceat(block[order], first)
            total[:, 0] += np.bincount(at, minlength=len(total))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))], names=["cluster", "sums"])

    sums = vectors.mapInArrow(add_up, "cluster long, sums array<long>")
    found = sums.groupBy("cluster").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(centroids.shape[1] + 1)]).collect()
    moved = centroids.copy()
    for cluster, count, *total in found:
        moved[cluster] = np.array(total) // count
    return moved


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = CENTROIDS, rounds: int = ROUNDS,
                    seed: int = 2, components: int = COMPONENTS) -> tuple[DataFrame, np.ndarray]:
    """Return (key, cluster and squared distance of every vector, final centroids).

    Vectors take part if they have ``components`` components, none of them null or
    not finite. Components are rounded down to 1 / ``SCALE``. Those beyond
    ``LARGEST / SCALE`` (524,288) would have distances that no long can hold, so such
    vectors take no part either. The first centroids are the ``k`` vectors with the
    smallest SHA-256 of "seed:key" (all vectors, if fewer; of equal keys, the smaller
    vector comes first; a null key counts as empty). Repeated rows stay, other columns
    are ignored, and a table without vectors gives no rows and no centroids.
    """
    ship_package(rows.sparkSession)
    vectors = stored(whole_vectors(rows, key, vector, components), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), components)
    if not len(centroids):
        return vectors.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    search = rows.sparkSession.sparkContext.broadcast(OrchardSearch(centroids))

    def assign(batches):
        for keys, block in _blocks(batches):
            at, distance = search.value.nearest(block)
            yield pa.RecordBatch.from_arrays([keys, pa.array(at.astype(np.int32)), pa.array(distance)], names=["key", "cluster", "distance"])

    found = stored(vectors.mapInArrow(assign, "key long, cluster int, distance long"), "clusters")
    return found.select(F.col("key").alias(key), "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all embeddings, with each cluster's and the whole table's sum of squared distances."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sums = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row per centroid
    about = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), d) for i, d in digests],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
