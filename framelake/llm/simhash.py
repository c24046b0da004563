"""Detect near-duplicate documents by grouping SimHash fingerprints within a small Hamming distance."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
)
from pyspark.sql.types import LongType

from framelake.llm.columns import quoted_col, unique_column_name
from framelake.llm.gray_index import GrayIndex
from framelake.llm.workers import map_texts
from framelake.operators.components import union_find, with_component
from framelake.operators.lookup import MAX_BROADCAST_KEYS, join_lookup_table
from framelake.operators.ranking import top_per_group
from framelake.scratch import materialize

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for near-duplicate detection.

    ``bucket_size`` and ``broadcast_keys`` limit task memory usage and do not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 8192
    broadcast_keys: int = MAX_BROADCAST_KEYS

    def __post_init__(self):
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "a bucket must hold at least 2 ** max_distance fingerprints"
            )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[offset : offset + _SHINGLE_BATCH_SIZE]
            for offset in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def simhash(text_col: str, shingle_words: int = SimHashConfig.shingle_words) -> Column:
    """Compute a SimHash from the bits set in over half of the XXH64 hashes of a text's word shingles.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than a
    shingle is treated as a single shingle, and a null or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.StringArray) -> list[int]:
        return [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_texts(text_col, compute_fingerprints, LongType())


def _build_block_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``n_blocks`` masks."""
    all_bits = expr(f"transform(sequence(0, {_BITS - 1}), at -> shiftleft(1L, at))")
    set_bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _assign_buckets(df: DataFrame, parent: Column, masks: Column) -> DataFrame:
    """Assign each fingerprint to one bucket per mask, keyed by parent bucket, mask and masked bits."""
    exploded_df = df.select(
        "fingerprint", parent.alias("parent"), explode(masks).alias("mask")
    )
    return exploded_df.selectExpr(
        "fingerprint", "xxhash64(parent, mask, fingerprint & mask) AS bucket"
    )


def _build_bounded_buckets(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, int]:
    """Return size-limited buckets and an upper bound on their total row count.

    Every near-duplicate pair shares a bucket: when split into ``max_distance + 1`` blocks, the two
    fingerprints must match on at least one. Oversized buckets are split again in the same way,
    using the bits that still vary within the bucket.
    """
    n_blocks = config.max_distance + 1
    initial_masks = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    buckets_df = _assign_buckets(
        fingerprints_df, lit(0), lit(np.array(initial_masks, np.uint64).view(np.int64))
    )
    bounded_dfs = []
    max_rows = fingerprints_df.count() * n_blocks
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        sizes_df = buckets_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_df = sizes_df.filter(col("size") > config.bucket_size)
        oversized_df = materialize(
            oversized_df.withColumn(
                "masks", _build_block_masks(col("varying"), n_blocks)
            )
        )
        n_rows_to_split = oversized_df.agg(F.sum("size")).first()[0]
        if not n_rows_to_split:
            return reduce(DataFrame.unionByName, bounded_dfs, buckets_df), max_rows
        bounded_dfs.append(buckets_df.join(oversized_df, "bucket", "left_anti"))
        to_split_df = buckets_df.join(oversized_df, "bucket")
        buckets_df = materialize(
            _assign_buckets(to_split_df, col("bucket"), col("masks"))
        )
        max_rows += n_rows_to_split * (n_blocks - 1)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``low``-``high`` edges that connect distinct fingerprints into near-duplicate groups.

    The connected components match those of the full near-duplicate graph. Each task searches its
    buckets with a Gray-order index and keeps only a spanning forest, so the edge count grows
    linearly regardless of group size.
    """

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        codes = table["fingerprint"].to_numpy().view(np.uint64)
        index = GrayIndex(table["bucket"].to_numpy(), codes)
        nodes, leaf_to_node = np.unique(index.codes.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        for later, earlier in index.near_pairs(config.max_distance):
            endpoints = roots[leaf_to_node[later]], roots[leaf_to_node[earlier]]
            roots = union_find(*endpoints, len(nodes))[roots]
        is_child = nodes[roots] != nodes
        return pa.table({"low": nodes[roots][is_child], "high": nodes[is_child]})

    buckets_df, max_rows = _build_bounded_buckets(fingerprints_df, config)
    n_shards = max(math.ceil(max_rows / config.bucket_size), 1)
    sharded_df = buckets_df.withColumn("shard", pmod("bucket", lit(n_shards)))
    return sharded_df.groupBy("shard").applyInArrow(
        build_spanning_forest, "low long, high long"
    )


def _min_id_by_key(df: DataFrame, key_col: str) -> DataFrame:
    return materialize(
        df.groupBy(key_col).agg(F.min("id").alias("id"), count("*").alias("n_rows"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Texts are read once and
    never shuffled. Fingerprints are deduplicated before the search, so exact duplicates share one
    entry. The ids of the largest groups are broadcast back to their rows to avoid join skew.

    Null and blank texts have fingerprint zero and are matched as usual. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is. Other columns are ignored.
    """
    fingerprint = simhash(text_col, config.shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(quoted_col(id_col).alias("id"), fingerprint)
    )
    distinct_df = _min_id_by_key(fingerprints_df, "fingerprint")
    edges_df = materialize(find_near_duplicate_edges(distinct_df, config).distinct())
    components_df = materialize(
        with_component(distinct_df, "fingerprint", edges_df, "root")
    )
    min_ids_df = _min_id_by_key(components_df, "root").toDF(
        "root", "component_id", "n_prints"
    )
    lookup_df = join_lookup_table(
        components_df.drop("id"), min_ids_df, "root", "n_prints", config.broadcast_keys
    )
    lookup_df = materialize(lookup_df.drop("root"))
    groups_df = join_lookup_table(
        fingerprints_df, lookup_df, "fingerprint", "n_rows", config.broadcast_keys
    )
    return groups_df.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Rows that share an id (including null) are deduplicated to the one whose text sorts first.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_rank")
    groups_df = near_duplicate_groups(docs, config, id_col, text_col)
    id_stats_df = groups_df.groupBy(quoted_col(id_col).alias(key_col)).agg(
        bool_or(quoted_col(id_col).eqNullSafe(col("component_id"))).alias("leads"),
        count("*").alias("n_rows"),
    )
    affected_ids_df = materialize(id_stats_df.filter("n_rows > 1 OR NOT leads"))
    join_condition = quoted_col(id_col).eqNullSafe(col(key_col))
    unaffected_df = docs.join(
        affected_ids_df.select(key_col), join_condition, "left_anti"
    )
    tied_ids_df = affected_ids_df.filter("leads").select(key_col)
    if tied_ids_df.isEmpty():
        return unaffected_df
    tied_df = docs.join(tied_ids_df, join_condition, "left_semi")
    return unaffected_df.union(
        top_per_group(tied_df, [id_col], [quoted_col(text_col)], 1, rank_col).drop(
            rank_col
        )
    )
