"""Connected components of graphs whose edges mostly join nearby node ids, such as long chains."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from framelake.scratch import materialize

EDGES_PER_TASK = 500_000
_LABELS_SCHEMA = "node bigint, component bigint"


def union_find(low: np.ndarray, high: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorised union-find: link each root to a smaller neighbour, compress paths, repeat."""
    parent = np.arange(num_nodes)
    while low.size:
        np.minimum.at(parent, np.maximum(low, high), np.minimum(low, high))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[low] != parent[high]
        low = parent[low[roots_differ]]
        high = parent[high[roots_differ]]
    return parent


def _compute_local_components(
    edge_arrays: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node in each one's component."""
    nodes, (low, high) = np.unique(np.hstack(edge_arrays), return_inverse=True)
    return nodes, nodes[union_find(low, high, len(nodes))]


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["low"], batch["high"]]) for batch in batches]:
        yield pa.record_batch(
            list(_compute_local_components(edge_arrays)), ["node", "component"]
        )


def _build_spanning_forest(edge_arrays: list[np.ndarray]) -> np.ndarray:
    nodes, roots = _compute_local_components(edge_arrays)
    return np.stack([roots, nodes])[:, roots != nodes]


def compute_spanning_edges(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce ``edges`` to about one ``low``-``high`` edge per node, preserving connectivity.

    Each task incrementally reduces its edges to a spanning forest of bounded size, so a dense
    component is never stored or shuffled as a full set of pairs.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([batch["low"], batch["high"]]))
            if sum(edge_array.shape[1] for edge_array in buffer) > edges_per_task:
                buffer = [_build_spanning_forest(buffer)]
                if buffer[0].shape[1] > edges_per_task / 2:
                    yield pa.record_batch(list(buffer.pop()), ["low", "high"])
        if buffer:
            yield pa.record_batch(list(_build_spanning_forest(buffer)), ["low", "high"])

    return edges.mapInArrow(reduce_partition, "low bigint, high bigint")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the ``low``-``high`` edges with the smallest id in its ``component``.

    Edges are range-partitioned by id and each partition is solved in memory. Nodes shared between
    partitions link the local components into a much smaller graph, which is solved recursively.
    A chain of any length thus takes a few passes instead of one per edge, and no component has to
    fit in a single task. The edges are read several times, so they should be materialized.
    """
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    if num_partitions == 1:
        return materialize(
            edges.coalesce(1).mapInArrow(_label_partition, _LABELS_SCHEMA)
        )

    partitioned = edges.repartitionByRange(num_partitions, "low", "high")
    local_labels = materialize(partitioned.mapInArrow(_label_partition, _LABELS_SCHEMA))
    min_labels = local_labels.groupBy("node").agg(F.min("component").alias("low"))
    conflicts = (
        local_labels.toDF("node", "high").join(min_labels, "node").filter("low < high")
    )
    component_edges = materialize(conflicts.select("low", "high").distinct())
    merged_labels = connected_components(component_edges, edges_per_task).toDF(
        "low", "component"
    )
    labelled = min_labels.join(merged_labels, "low", "left")
    return labelled.selectExpr("node", "coalesce(component, low) AS component")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the smallest id in each node's component. Isolated nodes get their own id."""
    labelled = df.join(
        connected_components(edges).toDF(node_col, output_col), node_col, "left"
    )
    return labelled.withColumn(output_col, coalesce(output_col, node_col))
