"""k-means clustering that is robust to poor initialization.

A single k-means run can converge to a poor local optimum, and each restart costs many passes over
the data. MLlib therefore first reduces the points to a coreset with many more centres than
requested. Restarts then run cheaply on that fixed-size coreset.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc
from pyspark.sql.types import ArrayType

SUMMARY_CENTRES_PER_CLUSTER = 12
SUMMARY_ITERATIONS = 2
RESTARTS = 40
RESTART_ITERATIONS = 15


def _build_coreset(points: DataFrame, size: int, seed: int) -> list[tuple]:
    """Summarize the points as at most ``2 * size`` weighted vectors.

    MLlib's initialization ignores weights, so the highest-weight points are kept unclustered.
    """
    is_array = isinstance(points.schema["features"].dataType, ArrayType)
    features = array_to_vector("features").alias("features") if is_array else "features"
    vectors = points.select(features, "weight")
    top_points = vectors.orderBy(desc("weight"), "features").take(size)
    if len(top_points) < size:
        return top_points
    weight_threshold = top_points[-1].weight
    low_weight = vectors.filter(col("weight") <= weight_threshold)
    model = KMeans(
        k=size, maxIter=SUMMARY_ITERATIONS, weightCol="weight", seed=seed
    ).fit(low_weight)
    mean = Summarizer.mean(col("features"), col("weight"))
    clusters = (
        model.transform(low_weight).groupBy("prediction").agg(mean, F.sum("weight"))
    )
    high_weight = [point for point in top_points if point.weight > weight_threshold]
    return high_weight + [cluster[1:] for cluster in sorted(clusters.collect())]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - centre).sum(axis=1) for centre in centres]
    )


def _fit_kmeans_once(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ initialization followed by Lloyd's algorithm."""
    centres, sampling_weights = points[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    for _ in range(RESTART_ITERATIONS):
        nearest = _squared_distances(points, centres).argmin(axis=1)
        members = (nearest == np.arange(len(centres))[:, None]) * weights
        nonempty = members.any(axis=1)
        centres[nonempty] = (
            members[nonempty] / members[nonempty].sum(axis=1, keepdims=True) @ points
        )
    return centres


def fit_centres(points: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Fit up to ``k`` centres to distinct ``features`` with a ``weight``, and return them sorted.

    The features are arrays or MLlib vectors, which may be sparse and of any length.
    """
    coreset = _build_coreset(points, k * SUMMARY_CENTRES_PER_CLUSTER, seed)
    if not coreset:
        return np.empty((0, 0))
    vectors = np.array([vector.toArray() for vector, _ in coreset])
    weights = np.array([weight for _, weight in coreset], float)
    # The coreset spans a low-dimensional subspace, and projecting onto it preserves distances.
    projected = np.linalg.qr(vectors.T, mode="r").T

    def inertia(centres: np.ndarray) -> float:
        return weights @ _squared_distances(projected, centres).min(axis=1)

    rng = np.random.default_rng(seed)
    best = min(
        (_fit_kmeans_once(projected, weights, k, rng) for _ in range(RESTARTS)),
        key=inertia,
    )
    labels = _squared_distances(projected, best).argmin(axis=1)
    means = [
        np.average(vectors[labels == n], 0, weights[labels == n])
        for n in np.unique(labels)
    ]
    return np.array(sorted(means, key=tuple))


def nearest_sparse_centre(
    centres: np.ndarray, indices_col: str, values_col: str
) -> Column:
    """Return the index of the centre nearest to a sparse vector. Ties go to the lowest index."""
    squared_norms = np.square(centres).sum(axis=1)

    @arrow_udf("int")
    def nearest(indices: pa.Array, values: pa.Array) -> pa.Array:
        row_idx = pc.list_parent_indices(indices).to_numpy()
        col_idx = indices.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        dot_products = [
            np.bincount(row_idx, centre[col_idx] * flat_values, len(indices))
            for centre in centres
        ]
        return pa.array(
            (squared_norms - 2 * np.column_stack(dot_products)).argmin(axis=1),
            pa.int32(),
        )

    return nearest(indices_col, values_col)


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the ``index`` and ``squared_distance`` of the centre nearest to ``features``.

    Ties go to the lowest index.
    """

    @arrow_udf("index int, squared_distance double")
    def nearest(features: pa.Array) -> pa.Array:
        points = features.flatten().to_numpy().reshape(len(features), -1)
        distances = _squared_distances(points, centres)
        fields = distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)
        return pa.StructArray.from_arrays(fields, ["index", "squared_distance"])

    return nearest("features")
