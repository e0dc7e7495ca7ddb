"""k-means over whole-number vectors that rarely compares a vector with every centroid.

Each vector carries a lower bound on its distance to all centroids but its own.
When centroids have moved, that bound has to be loosened. All vectors of a
cluster lie in a sphere around its old centroid, and by planar geometry a
centroid can come closer to a point of that sphere by no more than its drift
times the cosine of the smallest angle between its direction and the sphere. So
the bound is loosened by less than the full drift, or even tightened if all
others move away. Vectors that are nearer to their own centroid than the bound
keep it; all others are compared with every centroid, exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import read_table, written
from dealscope.llm.vectors import matrix, squared_distances, whole_vectors

CLUSTERS, ROUNDS = 16, 3
COMPONENTS, SCALE = 64, 64
# Bounds are rounded floating point numbers; a vector is only kept unseen if it is clear of them by this share.
MARGIN = 1e-9


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much any other centroid can have come closer to a vector of each cluster at most.

    ``radius`` is the largest distance of a cluster's vectors to its old centroid.
    """
    path = (new - old).astype(float)
    drift = np.linalg.norm(path, axis=1)
    towards = (old[:, None] - old[None]).astype(float)  # from centroid j (second index) to cluster i
    apart = np.linalg.norm(towards, axis=2)
    with np.errstate(all="ignore"):
        angle = np.arccos(np.clip((towards * path).sum(2) / (apart * drift), -1, 1))
        half_width = np.arcsin(np.clip(radius[:, None] / apart, 0, 1))
        nearer = drift * np.cos(np.maximum(angle - half_width, 0))
    nearer = np.where(radius[:, None] >= apart, drift, nearer)
    nearer = np.where(drift == 0, 0, nearer)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(1)


def assign(points: np.ndarray, centres: np.ndarray, cluster: np.ndarray, bound: np.ndarray):
    """(cluster, squared distance, bound) of each point, given its last cluster and its loosened bound."""
    own = ((points - centres[cluster]) ** 2).sum(1)
    unsure = np.flatnonzero(np.sqrt(own) * (1 + MARGIN) >= bound * (1 - MARGIN) - MARGIN)
    found = squared_distances(points[unsure], centres)
    cluster, bound = cluster.copy(), bound.copy()
    cluster[unsure] = found.argmin(1)
    own[unsure] = found.min(1, initial=np.iinfo(np.int64).max)
    bound[unsure] = np.sqrt(np.partition(found, 1, axis=1)[:, 1]) if len(centres) > 1 else np.inf
    return cluster, own, bound


def _assigned(placed: DataFrame, centres: np.ndarray, loosened: np.ndarray) -> DataFrame:
    """``placed`` (vec_id, point, cluster, distance, bound) with its vectors assigned anew."""
    def step(batches):
        for batch in batches:
            if batch.num_rows:
                last = batch["cluster"].to_numpy().astype(np.int64)
                bound = batch["bound"].to_numpy() - loosened[last]
                cluster, distance, bound = assign(matrix(batch["point"]), centres, last, bound)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], pa.array(cluster, pa.int32()),
                                                  pa.array(distance), pa.array(bound)], names=batch.schema.names)

    return written(placed.mapInArrow(step, placed.schema), "clusters")


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
            scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Vectors (vec_id, point, cluster, distance) with their nearest centroid, and the centroids.

    Only vectors with ``components`` usable components count (see whole_vectors).
    The centroids start as the vectors whose ids have the smallest hashes; ids
    that are null come last, equal ids follow the order of their components. With
    fewer vectors than ``clusters`` each is a centroid, with none there is none.
    Equal vectors get equal results; of equally near centroids the first counts.
    """
    points = whole_vectors(vectors, scale).where(F.size("point") == components)
    first = points.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "point").limit(clusters)
    centres = np.array([r.point for r in first.select("point").collect()], np.int64).reshape(-1, components)
    placed = points.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("bound"))
    if not len(centres):
        return placed.drop("bound"), centres
    loosened = np.zeros(len(centres))
    for _ in range(rounds):
        placed = _assigned(placed, centres, loosened)
        sums = [F.sum(F.col("point")[n]).alias(f"sum_{n}") for n in range(components)]
        moved, radius = centres.copy(), np.zeros(len(centres))
        for r in placed.groupBy("cluster").agg(F.count("*").alias("size"), F.max("distance").alias("far"), *sums).collect():
            moved[r.cluster] = [r[f"sum_{n}"] // r["size"] for n in range(components)]
            radius[r.cluster] = np.sqrt(r.far) * (1 + MARGIN)
        loosened, centres = loosening(centres, moved, radius), moved
    return _assigned(placed, centres, loosened).drop("bound"), centres


def with_inertia(placed: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each vector's cluster and distance with the sums of distances and the digest of its centroid."""
    spark = placed.sparkSession
    sums = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(n, sums.get(n, 0), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(centres.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, centroid_sha256 string")  # a row for each centroid
    return placed.join(F.broadcast(about), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(sums.values())).cast("long").alias("inertia"), "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its distance to the centroid and the clusters' inertia."""
    return with_inertia(*cluster(read_table(spark, data_dir, "embeddings")))
