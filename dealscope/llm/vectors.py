"""Vectors of whole numbers: reading them, and exact squared distances between them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest component after scaling; squared distances of up to 127 components then fit a 64-bit integer.
MAX_COMPONENT = 2 ** 27


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, point): each component x of an embedding becomes floor(scale * x).

    Rows whose embedding is null, or has a component that is null, not finite or
    beyond MAX_COMPONENT after scaling, are left out. A table without labels gets null ones.
    """
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < MAX_COMPONENT))
    return vectors.where(F.col("embedding").isNotNull() & usable) \
        .select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).try_cast("int")).alias("point"))


def matrix(points: pa.Array) -> np.ndarray:
    """A list column whose rows are equally long as 64-bit integers, one row each."""
    return points.flatten().to_numpy().astype(np.int64).reshape(len(points), -1)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centre."""
    most = max(np.abs(points).max(initial=1), np.abs(centres).max(initial=1))
    kind = np.float64 if 4 * points.shape[1] * int(most) ** 2 < 2 ** 53 else np.int64
    a, b = points.astype(kind), centres.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)
