"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgerlens.llm import queries
from ledgerlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
    build_zone_masks,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    doc_id_sort_key,
    documents,
    generate_text,
    read_parquet_rows,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(fingerprints, radius=4):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {bits for _, bits in doc_fingerprints}
    components = partition(fingerprints, find_pairs_within_radius(fingerprints))
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in doc_fingerprints
                    if other_bits in components[bits]
                ),
                key=doc_id_sort_key,
            ),
        )
        for doc_id, bits in doc_fingerprints
    ]


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(small_dir, "documents")
    ]
    expected = [
        (i, f"{bits:016x}", component_id, i == component_id)
        for i, bits, component_id in brute_force_clusters(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(queries.simhash_near_dedup(spark, small_dir), expected)


def test_edge_cases_and_skewed_cluster_match_brute_force(spark, as_if_large):
    near_duplicates = [(n, generate_text(0, 300) + " x" * (n % 3)) for n in range(40)]
    actual = find_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + near_duplicates)
    ).collect()
    assert_same_rows(
        ((row.doc_id, row.bits & UINT64_MASK, row.component_id) for row in actual),
        brute_force_clusters(EDGE_CASE_ROWS + near_duplicates),
    )


@pytest.mark.parametrize(
    "radius, tile_size, zone_size", [(4, 4096, 65536), (4, 7, 9), (0, 5, 50)]
)
def test_tiles_and_zones_preserve_connected_components(
    spark, radius, tile_size, zone_size
):
    rng, fingerprints = random.Random(1), {0, -1}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(12):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(to_signed_int64(bits))
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "bits long")
    edges = collect_rows(
        find_spanning_edges(df, len(fingerprints), radius, tile_size, zone_size)
    )
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_yields_linear_edge_count(spark):
    fingerprints = [
        sum(1 << bit for bit in pair) for pair in combinations(range(60), 2)
    ]
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "bits long")
    assert find_spanning_edges(df, len(fingerprints)).count() < 2 * len(fingerprints)


@pytest.mark.parametrize("count", [10**6, 10**9, 10**11])
def test_zone_masks_bound_zone_size_and_cover_hamming_radius(count):
    masks = build_zone_masks(count, 4, 65_536)
    rng = random.Random(0)
    assert len(masks) <= 35
    assert all(
        count >> (mask & UINT64_MASK).bit_count() <= 4 * 65_536 for mask in masks
    )
    for _ in range(5_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:-1])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([901, None, 904, 905, 905, 906])
    )
