"""Approximate nearest-neighbour search over videos, by cosine similarity of class distributions.

Videos are sorted a fixed number of times, each time by a different locality-sensitive key, so that
similar videos tend to sort close together. Each small block of a sorted order is then searched
exactly with one matrix product. Refinement passes then group videos that share a neighbour, as in
NN-descent (Dong et al., 2011), which recovers most of the neighbours the initial search missed.

The same algorithm is used at every scale, and its cost is linear in the number of videos, even if
most of them have the same distribution.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from framelake.operators.ranking import top_per_group
from framelake.operators.scenes import class_distributions
from framelake.scratch import materialize

VIDEOS_PER_BLOCK = 256
ENTRIES_PER_TASK = 65_536
ORDERINGS = 16
REFINEMENTS = 2

_PAIR_SCHEMA = "source_id string, neighbor_id string, similarity double"


def _minhash_sort_key(seed_col: str) -> Column:
    """Build a sort key from the seed, a video's classes in weighted hash order, and their shares.

    All videos use the same hash values for a given seed, as in weighted MinHash, so similar
    distributions tend to start with the same classes.
    """
    uniform = f"(pmod(xxhash64(c.class_name, {seed_col}), 1e9) + 1) / (1e9 + 1)"
    weighted_hash = f"-ln({uniform}) / pow(c.share, 2)"
    entry = f"struct({weighted_hash} AS time, c.class_name AS name, c.share AS share)"
    ranked = sort_array(expr(f"transform(mix, c -> {entry})"))
    return struct(
        seed_col, ranked["name"].alias("classes"), ranked["share"].alias("shares")
    )


def _unit_vectors(distributions: pa.ListArray) -> np.ndarray:
    """L2-normalize each video's vector, then keep only classes present in at least two videos."""
    row_idx = pc.list_parent_indices(distributions).to_numpy()
    class_names, shares = distributions.flatten().flatten()
    class_codes = class_names.dictionary_encode().indices.to_numpy()
    weights = shares.to_numpy()
    norms = np.sqrt(np.bincount(row_idx, weights * weights))
    is_shared = np.bincount(class_codes)[class_codes] > 1
    shared_codes, col_idx = np.unique(class_codes[is_shared], return_inverse=True)
    vectors = np.zeros((len(distributions), len(shared_codes)))
    vectors[row_idx[is_shared], col_idx] = (weights / norms[row_idx])[is_shared]
    return vectors


def _nearest_neighbors_in_block(block: pa.Table, neighbors: int) -> pa.RecordBatch:
    """Find the nearest neighbours of each distinct video within a block."""
    source_ids = block["source_id"].unique()
    vectors = _unit_vectors(
        block["mix"].take(pc.index_in(source_ids, block["source_id"])).chunk(0)
    )
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    k = min(neighbors, len(source_ids))
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    similarity = np.take_along_axis(cosines, nearest, axis=1)
    rows, cols = np.nonzero(similarity > 0)
    return pa.record_batch(
        {
            "source_id": source_ids.take(rows),
            "neighbor_id": source_ids.take(nearest[rows, cols]),
            "similarity": np.minimum(similarity[rows, cols], 1.0),
        }
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], neighbors: int, stretch_videos: int
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        partition = pa.Table.from_batches(buffered).combine_chunks()
        for start in range(0, len(partition), stretch_videos):
            yield _nearest_neighbors_in_block(
                partition.slice(start, stretch_videos), neighbors
            )


def _search_sorted_blocks(
    keyed_videos: DataFrame, places: int, neighbors: int, stretch_videos: int
) -> DataFrame:
    """Sort videos by the ``place`` key and search each block of ``stretch_videos`` rows.

    A video may appear under several keys. ``places`` is the estimated total row count.
    """
    parallelism = keyed_videos.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(places / ENTRIES_PER_TASK),
        min(parallelism, places // stretch_videos),
        1,
    )
    sort_keys = ["place", "source_id"]
    sorted_videos = keyed_videos.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    search = partial(
        _search_partition, neighbors=neighbors, stretch_videos=stretch_videos
    )
    return sorted_videos.select("source_id", "mix").mapInArrow(search, _PAIR_SCHEMA)


def _rank_neighbors(candidates: DataFrame, neighbors: int) -> DataFrame:
    by_pair = candidates.repartition("source_id").groupBy("source_id", "neighbor_id")
    pairs = by_pair.agg(F.max("similarity").alias("similarity"))
    order_by = [desc("similarity"), "neighbor_id"]
    ranked = top_per_group(pairs, ["source_id"], order_by, neighbors, "neighbor_rank")
    return materialize(
        ranked.select("source_id", "neighbor_id", "neighbor_rank", "similarity")
    )


def _build_neighborhoods(candidates: DataFrame) -> DataFrame:
    """Return each video's forward and reverse neighbours, keyed by its id in ``place``."""
    edges = candidates.selectExpr(
        "stack(2, source_id, neighbor_id, neighbor_id, source_id)"
    )
    return edges.toDF("place", "source_id")


def similar_videos(
    detections: DataFrame,
    neighbors: int = 5,
    orderings: int = ORDERINGS,
    refinements: int = REFINEMENTS,
    stretch_videos: int = VIDEOS_PER_BLOCK,
) -> DataFrame:
    """Return each video's approximate nearest neighbours, ranked by exact cosine ``similarity``.

    A few true neighbours may be missed; more ``orderings`` and ``refinements`` improve recall.
    Intermediate passes keep ``2 * neighbors`` candidates per video.
    """
    videos = materialize(class_distributions(detections).select("source_id", "mix"))
    num_videos = videos.count()
    num_candidates = 2 * neighbors
    search = partial(
        _search_sorted_blocks, neighbors=num_candidates, stretch_videos=stretch_videos
    )
    replicated = videos.withColumn(
        "ordering", explode(sequence(lit(1), lit(orderings)))
    )
    keyed_videos = replicated.withColumn("place", _minhash_sort_key("ordering"))
    ranked = _rank_neighbors(
        search(keyed_videos, num_videos * orderings), num_candidates
    )
    for _ in range(refinements):
        keyed_videos = _build_neighborhoods(ranked).join(videos, "source_id")
        new_candidates = search(keyed_videos, 2 * num_videos * num_candidates)
        ranked = _rank_neighbors(
            ranked.drop("neighbor_rank").union(new_candidates), num_candidates
        )
    return ranked.filter(col("neighbor_rank") <= neighbors)
