import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from framelake.llm.gray_index import GrayIndex, gray_rank
from framelake.llm.queries import simhash_groups
from framelake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents_df,
    generate_text,
    make_documents_df_with_ids,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in fingerprints
    ]


def make_clustered_fingerprints(count):
    """Generate fingerprints clustered by Hamming distance to simulate near-duplicates."""
    rng = random.Random(8)
    centres = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(3))]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(count)
    )
    return sorted({rng.choice(centres) ^ mask for mask in masks})


def test_adjacent_gray_codes_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_gray_index_near_pairs_match_brute_force_per_bucket(distance):
    codes = make_clustered_fingerprints(1200)
    index = GrayIndex(
        np.array([code % 3 for code in codes]), np.array(codes, np.uint64)
    )
    actual = [
        tuple(sorted(pair))
        for later, earlier in index.near_pairs(distance)
        for pair in zip(index.codes[later].tolist(), index.codes[earlier].tolist())
    ]
    same_bucket_pairs = ((a, b) for a, b in combinations(codes, 2) if a % 3 == b % 3)
    assert sorted(actual) == [
        (a, b) for a, b in same_bucket_pairs if (a ^ b).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    "bucket_size", [100, 8192], ids=["split buckets", "whole buckets"]
)
def test_edges_are_sparse_and_preserve_connected_components(spark, bucket_size):
    codes = make_clustered_fingerprints(2000)
    signed_rows = [
        (code,) for code in np.array(codes, np.uint64).view(np.int64).tolist()
    ]
    fingerprints = spark.createDataFrame(signed_rows, "fingerprint long")
    edges = (
        find_near_duplicate_edges(fingerprints, SimHashConfig(bucket_size=bucket_size))
        .distinct()
        .collect()
    )
    pairs = [(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 3]
    unsigned_edges = [(low % 2**64, high % 2**64) for low, high in edges]
    assert find_connected_components(
        codes, unsigned_edges
    ) == find_connected_components(codes, pairs)
    assert len(edges) < 4 * len(codes) < len(pairs)


def test_corpus_groups_match_brute_force(spark, data_dir, tmp_path):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c a b c",
        generate_text(32_770),
        generate_text(70_000),
    ]
    make_documents_df(spark, edge_cases).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        texts = read_column_by_key(input_dir, "documents", "doc_id", "text")
        assert_rows_equal(simhash_groups(spark, input_dir), expected_groups(texts))


def test_large_groups_of_exact_and_near_duplicates_match_brute_force(spark):
    base = generate_text(600)
    texts = (
        [base] * 100
        + [f"{base} {n}" for n in range(100)]
        + [generate_text(9, n) for n in range(100)]
    )
    groups = near_duplicate_groups(
        make_documents_df(spark, texts), SimHashConfig(broadcast_keys=20)
    )
    expected = [
        (doc_id, group) for doc_id, _, group in expected_groups(dict(enumerate(texts)))
    ]
    assert_rows_equal(groups.select("doc_id", "component_id"), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = generate_text(3000)
    short_text = generate_text(50, 1)
    rows = [
        (5, long_text),
        (2, f"{long_text} more"),
        (9, long_text.upper()),
        (7, short_text),
        (7, short_text),
        (8, short_text),
    ]
    rows += [(3, None), (4, " "), (None, long_text), (1, "alone")]
    conflicting_cols = dict.fromkeys(
        ["fingerprint", "component_id", "_key", "_rank", "id"], lit("mine")
    )
    docs = make_documents_df_with_ids(spark, rows).withColumns(conflicting_cols)
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows_equal(
        groups, zip((row[0] for row in rows), [2, 2, 2, 7, 7, 7, 3, 3, 2, 1])
    )
    expected = [rows[1], rows[3], rows[6], rows[9]]
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, *["mine"] * 5) for row in expected]
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
