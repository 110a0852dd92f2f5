"""Near-duplicate document detection using SimHash and exact tiled comparison.

Distinct fingerprints are grouped by popcount and split into tiles. Two tiles whose popcounts differ
by more than the Hamming radius cannot contain a match and are skipped. All other tile pairs are
compared exhaustively with XOR and popcount, and emit only a spanning forest of their matches.

This comparison is quadratic, so large inputs are first divided into overlapping blocks (zones) of
bounded expected size, such that every matching pair shares a zone. Blocking does not change the
resulting components.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts
from ledgerlens.llm.documents import document_key, apply_keep_decisions
from ledgerlens.network.components import find_connected_components
from ledgerlens.operators.joins import lookup_join
from ledgerlens.session import get_shuffle_partitions
from ledgerlens.sources.storage import materialize, materialize_with_count

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TILE_SIZE = 4_096
ZONE_SIZE = 65_536

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
_ROWS_PER_CHUNK = 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() are ASCII-only, which is the intended tokenization.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of a text as a long: the bitwise majority of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(fingerprint_batch, text, "long")


def build_zone_masks(num_fingerprints: int, radius: int, zone_size: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    By the pigeonhole principle, at least ``n`` of ``radius + n`` disjoint bit bands match exactly,
    so each combination of ``n`` bands yields a mask. Returns ``[0]`` (a single zone) when blocking
    would not reduce the number of comparisons.
    """
    target_bits = ceil(log2(max(1, num_fingerprints / zone_size)))

    def mask_width(matching_bands: int) -> int:
        return min(target_bits, matching_bands * (64 // (radius + matching_bands)))

    def relative_cost(matching_bands: int) -> float:
        return (
            comb(radius + matching_bands, matching_bands)
            / 2 ** mask_width(matching_bands)
            if matching_bands
            else 1
        )

    matching_bands = min(range(65 - radius), key=relative_cost)
    masks = []
    for bands in combinations(range(radius + matching_bands), matching_bands):
        bits = [
            bit
            for bit in range(64)
            if matching_bands and bit % (radius + matching_bands) in bands
        ]
        masks.append(sum(1 << bit for bit in bits[:target_bits]))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the given node pairs in place in a fully path-compressed union-find forest."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> pa.RecordBatch:
    fingerprints = np.concatenate([left, right])
    roots = np.arange(len(fingerprints))
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        distances = np.bitwise_count(
            left[start : start + _ROWS_PER_CHUNK, None] ^ right
        )
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            _union_trees(roots, start + rows, len(left) + columns)
    has_edge = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"src": fingerprints[has_edge], "dst": fingerprints[roots[has_edge]]}
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    zone_size: int = ZONE_SIZE,
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be materialized, with ``num_fingerprints`` distinct values in ``bits``.
    """
    mask = F.explode(
        F.lit(build_zone_masks(num_fingerprints, radius, zone_size)).cast("array<long>")
    )
    zoned = fingerprints.select("bits", mask.alias("mask")).selectExpr(
        "bits", "xxhash64(mask, bits & mask) AS zone", "bit_count(bits) AS ones"
    )
    bucket_keys = ["zone", "ones"]
    tile_counts = materialize(
        zoned.groupBy(bucket_keys).agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiled = lookup_join(zoned, tile_counts, bucket_keys).withColumn(
        "tile", F.pmod(F.xxhash64("bits"), "tiles")
    )
    tiles = materialize(
        tiled.groupBy(*bucket_keys, "tile").agg(F.collect_list("bits").alias("host"))
    )

    probe_tiles = (
        tiles.selectExpr("*", f"explode(sequence(0, {radius})) AS gap")
        .selectExpr(
            "zone",
            "ones + gap AS ones",
            "IF(gap = 0, tile, 0) AS first",
            "host AS guest",
        )
        .join(tile_counts, bucket_keys)
        .selectExpr(
            *bucket_keys, "explode(sequence(first, tiles - 1)) AS tile", "guest"
        )
        .repartition(get_shuffle_partitions(tiles.sparkSession), *bucket_keys, "tile")
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["guest"], batch["host"]):
                yield _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    tile_pairs = probe_tiles.join(tiles, [*bucket_keys, "tile"]).select("guest", "host")
    return tile_pairs.mapInArrow(compare_tile_pairs, "src long, dst long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``(key, doc_id, bits, component_id, kept)`` for each ``(doc_id, text)`` row.

    Two documents are connected if the Hamming distance between their fingerprints (``bits``) is at
    most ``radius``. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    that document is marked ``kept``. Null and blank texts have fingerprint 0 and are matched like
    any other text. Duplicate rows get identical results.
    """
    if shingle_words < 1 or not 0 <= radius <= 64:
        raise ValueError(
            "shingles need at least one word, and the radius must lie from 0 to 64"
        )
    fingerprint = simhash_fingerprint("text", shingle_words).alias("bits")
    doc_fingerprints = materialize(docs.select(document_key(), fingerprint))
    fingerprints, count = materialize_with_count(
        doc_fingerprints.groupBy("bits").agg(F.min("key").alias("first"))
    )
    components = find_connected_components(
        find_spanning_edges(fingerprints, count, radius)
    ).toDF("bits", "group")
    clusters = materialize(
        fingerprints.join(components, "bits", "left").withColumn(
            "group", F.coalesce("group", "bits")
        )
    )
    representatives = clusters.groupBy("group").agg(F.min("first").alias("leader"))
    assignments = lookup_join(
        clusters.select("bits", "group"), representatives, "group"
    )
    return lookup_join(doc_fingerprints, assignments, "bits").selectExpr(
        "key",
        "key.doc_id",
        "bits",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns."""
    return apply_keep_decisions(docs, find_near_duplicates(docs, shingle_words, radius))
