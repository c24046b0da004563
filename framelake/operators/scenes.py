"""Scene clustering: group videos by their class distributions."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    from_json,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField, StructType

from framelake.functions.predicates import is_video, not_null
from framelake.operators.kmeans import fit_centres, nearest_sparse_centre
from framelake.operators.ranking import with_position
from framelake.scratch import materialize


def class_distributions(detections: DataFrame) -> DataFrame:
    """Return each video's ``object_count`` and ``mix``, the ``share`` of each ``class_name``."""
    valid_detections = detections.filter(
        is_video() & not_null("source_id", "class_name")
    )
    counts = valid_detections.groupBy("source_id", "class_name").count()
    videos = counts.groupBy("source_id").agg(
        F.sum("count").alias("object_count"),
        sort_array(collect_list(struct("class_name", "count"))).alias("counts"),
    )
    entry = "struct(c.class_name AS class_name, c.count / object_count AS share)"
    return videos.selectExpr(
        "source_id", "object_count", f"transform(counts, c -> {entry}) AS mix"
    )


def _with_feature_indices(
    distributions: DataFrame, feature_indices: DataFrame
) -> DataFrame:
    """Add the class's feature index (``axis``) to each ``mix`` entry and sort entries by it."""
    entries = distributions.select("source_id", "object_count", inline("mix")).join(
        feature_indices, "class_name"
    )
    sorted_entries = sort_array(collect_list(struct("axis", "class_name", "share")))
    return entries.groupBy("source_id", "object_count").agg(sorted_entries.alias("mix"))


def _sparse_vector(num_features: int) -> Column:
    """Convert ``mix`` to an MLlib sparse vector, parsing its serialized form to stay in the JVM."""
    fields = (
        f"'type', 0, 'size', {num_features}, 'indices', mix.axis, 'values', mix.share"
    )
    vector_json = expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


def _distances_to_centroids(shares: DataFrame) -> DataFrame:
    """Compute each video's exact distance to its cluster centroid using only non-zero shares."""
    share_totals = shares.groupBy("cluster_id", "class_name").agg(
        F.sum("share").alias("mass")
    )
    # A video's shares sum to 1, so a cluster's shares sum to its video count.
    cluster_stats = share_totals.groupBy("cluster_id").agg(
        expr("rint(sum(mass)) AS videos"),
        expr("sum(mass * mass) / pow(rint(sum(mass)), 2) AS norm"),
        expr("count(*) AS classes"),
    )
    centroids = share_totals.join(cluster_stats, "cluster_id").withColumn(
        "mean", expr("mass / videos")
    )
    # Classes missing from a video contribute the remainder of the centroid's squared norm.
    missing_term = (
        "IF(count(*) = max(classes), 0, greatest(max(norm) - sum(mean * mean), 0))"
    )
    joined = shares.join(materialize(centroids), ["cluster_id", "class_name"])
    return joined.groupBy("source_id", "object_count", "cluster_id").agg(
        expr(f"sqrt(sum(pow(share - mean, 2)) + {missing_term}) AS distance")
    )


def cluster_videos(detections: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Assign each video to one of ``num_clusters`` clusters, with its distance to the centroid.

    Each class is a separate feature, regardless of the number of classes, and vectors stay sparse.
    """
    distributions = materialize(class_distributions(detections))
    classes = distributions.select(
        explode("mix.class_name").alias("class_name")
    ).distinct()
    numbered = with_position(classes, ["class_name"], "number")
    feature_indices = numbered.selectExpr("class_name", "int(number - 1) AS axis")
    videos = materialize(_with_feature_indices(distributions, feature_indices))
    weighted = videos.groupBy("mix").agg(count("*").alias("weight"))
    points = materialize(
        weighted.select(
            _sparse_vector(feature_indices.count()).alias("features"), "weight"
        )
    )
    cluster_id = nearest_sparse_centre(
        fit_centres(points, num_clusters), "mix.axis", "mix.share"
    )
    assigned = materialize(videos.withColumn("cluster_id", cluster_id))
    return _distances_to_centroids(assigned.select("*", inline("mix")))
