"""An index of previously seen digests, backed by minimal perfect hashing.

Digests are hash-partitioned into small shards, stored one per row. Within a shard, a cascade of
bitmaps maps its n digests to slots 0 to n - 1 using about three bits per digest (Limasset et al.,
"Fast and scalable minimal perfect hashing for massive key sets", 2017). The hash function also maps
unknown digests to arbitrary slots, so each slot stores the full digest for lookups to verify.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import to_list_array, mix64
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import materialize, materialize_with_count

SHARD_SIZE = 2_048
_DIGEST_BYTES = 32
_LOOKUPS_PER_SLOT = 4


def digests_to_uint64(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert SHA-256 digests to an array with four 64-bit words per row."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(
        -1, _DIGEST_BYTES // 8
    )


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        hashes = mix64(hashes + word)
    return (hashes % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function, stored as concatenated bitmaps with sizes ``levels``.

    Each digest sets one bit, on the first level where it has no collision.
    """

    levels: list[int]
    bitmap: bytes

    @classmethod
    def of(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash function for a non-empty array of distinct digests."""
        bitmaps = []
        while len(digests):
            positions = _hash_positions(digests, len(bitmaps), len(digests))
            bitmaps.append(np.bincount(positions, minlength=len(digests)) == 1)
            digests = digests[~bitmaps[-1][positions]]
        return cls(
            [len(bits) for bits in bitmaps],
            np.packbits(np.concatenate(bitmaps)).tobytes(),
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot (the rank of its bit); unknown digests get arbitrary slots."""
        bits = np.unpackbits(np.frombuffer(self.bitmap, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(digests), np.int64)
        pending = np.arange(len(digests))
        offset = 0
        for level, size in enumerate(self.levels):
            positions = offset + _hash_positions(digests[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots


def _build_shard(entries: pa.Table) -> pa.Table:
    records = entries["slot"].combine_chunks()
    digests = digests_to_uint64(records.field("digest"))
    perfect_hash = PerfectHash.of(digests)
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "levels": [perfect_hash.levels],
            "bitmap": [perfect_hash.bitmap],
            "slots": to_list_array(
                records.take(np.argsort(perfect_hash.slots(digests))), [len(records)]
            ),
        }
    )


def _probe_shard(rows: pa.Table, shard: pa.Table) -> pa.Table:
    records = shard["slots"].combine_chunks().flatten()
    if not len(records):
        return rows.append_column("slot", pa.nulls(len(rows), records.type))
    digests = digests_to_uint64(rows["digest"])
    slots = PerfectHash(shard["levels"][0].as_py(), shard["bitmap"][0].as_py()).slots(
        digests
    )
    is_miss = (digests_to_uint64(records.field("digest"))[slots] != digests).any(axis=1)
    return rows.append_column("slot", records.take(pa.array(slots, mask=is_miss)))


def _get_shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count)).alias("shard")


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index with one ``(shard, levels, bitmap, slots)`` row per non-empty shard."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, entries: DataFrame, shard_size: int = SHARD_SIZE) -> "DigestIndex":
        """Build an index that stores each full row in a slot; ``digest`` must be unique."""
        entries, count = materialize_with_count(entries)
        shard_count = max(1, ceil(count / shard_size))
        sharded_df = entries.select(
            _get_shard_id(shard_count), F.struct("*").alias("slot")
        )
        slot_type = entries.schema.simpleString()
        schema = (
            f"shard long, levels array<long>, bitmap binary, slots array<{slot_type}>"
        )
        shards = sharded_df.groupBy("shard").applyInArrow(_build_shard, schema)
        return cls(materialize(shards), shard_count)

    def save(self, path: str) -> None:
        """Write the index as Parquet to ``path``, which must not already exist."""
        self.shards.withColumn("shard_count", F.lit(self.shard_count)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        index_df = spark.read.parquet(path)
        (shard_count,) = index_df.select("shard_count").head() or (1,)
        return cls(index_df.drop("shard_count"), shard_count)

    def lookup(
        self, rows: DataFrame, rows_per_salt: int = _LOOKUPS_PER_SLOT * SHARD_SIZE
    ) -> DataFrame:
        """Add a ``slot`` column with the entry for each row's ``digest``, or null if there is none.

        ``rows`` must be materialized and have a unique ``row_no``. To mitigate skew, hot shards
        are replicated and their lookups are salted by ``row_no`` into groups of about
        ``rows_per_salt`` rows. The ``lane`` column holds the salt.
        """
        probe_df = rows.select("*", _get_shard_id(self.shard_count))
        salt_counts = probe_df.groupBy("shard").agg(
            F.ceil(F.count("*") / rows_per_salt).alias("lanes")
        )
        hot_shards_df = materialize(salt_counts.filter("lanes > 1"))
        salt_counts = F.coalesce("lanes", F.lit(1))
        probe_df = lookup_join(probe_df, hot_shards_df, "shard", "left").select(
            *probe_df.columns, F.pmod(F.xxhash64("row_no"), salt_counts).alias("lane")
        )
        replicas_df = self.shards.join(hot_shards_df, "shard", "left").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), salt_counts - 1))
        )
        slot_type = self.shards.schema["slots"].dataType.elementType.simpleString()
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in [*probe_df.dtypes, ("slot", slot_type)]
        )
        cogrouped = probe_df.groupBy("shard", "lane").cogroup(
            replicas_df.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_shard, schema).drop("shard", "lane")
