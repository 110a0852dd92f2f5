"""An append-only Parquet table written in atomic, named batches."""

import re
import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.filters import bloom_prefilter
from ledgerlens.schema import InputError
from ledgerlens.sources.storage import list_child_names, list_committed_writes

_BATCH_FOLDER_PATTERN = re.compile(r"(\d+)\.(\d+)\.([\w-]+)\.[0-9a-f]{32}")
_BATCH_NUMBER_COLUMN = "batch_number"
_PARTITION_COLUMN = "part"

# Conventional name of the batch that holds the initial snapshot, before any incremental changes.
INITIAL_BATCH = "opening"

# This many batches at one level are compacted into one batch at the next level. This keeps both
# the number of batches per read and the number of rewrites per row logarithmic.
COMPACTION_THRESHOLD = 8


class Batch(NamedTuple):
    """A committed write. Above ``level`` 0, it supersedes the lower-level batches just before it."""

    number: int
    level: int
    name: str
    path: str


def _get_active_batches(batches: list[Batch]) -> list[Batch]:
    active: list[Batch] = []
    for batch in batches:
        while (
            active
            and active[-1].level < batch.level
            and active[-1].name != INITIAL_BATCH
        ):
            active.pop()
        active.append(batch)
    return active


class StoredTable:
    """A single-writer table with atomic, idempotent batch writes.

    Each batch is a plain Parquet write to its own directory and becomes visible only once Spark
    has committed it. Adding a batch under an existing name is a no-op. Files are never deleted,
    and the initial batch is never compacted.

    With a ``key``, reads return one row per key: the latest row, or the result of the ``combine``
    aggregates over all rows for that key. ``partition`` is a SQL expression that evaluates to a
    non-null integer. The large batches (initial and compacted) are partitioned by it to allow
    partition pruning on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        combine: Sequence[Column] = (),
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.combine = list(combine)
        self.partition = partition
        self._finished: list[Batch] = []

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        while True:
            next_prefix = (
                f"{self._finished[-1].number + 1:08d}." if self._finished else ""
            )
            dir_names = list_committed_writes(self.spark, self.path, next_prefix)
            matches = [
                match
                for match in map(_BATCH_FOLDER_PATTERN.fullmatch, dir_names)
                if match
            ]
            if not matches:
                return list(self._finished)
            self._finished += sorted(
                Batch(int(match[1]), int(match[2]), match[3], f"{self.path}/{match[0]}")
                for match in matches
            )

    def names(self) -> list[str]:
        """Return the names of the appended (level 0) batches, oldest first."""
        return [batch.name for batch in self.batches() if not batch.level]

    def add(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append ``df`` as a batch unless the name already exists, and return the stored batch."""
        stored_batch = next(
            (batch for batch in self.batches() if batch.name == name), None
        )
        if stored_batch is None:
            stored_batch = self._write(df, name, level=0)
            self._compact()
        return self.spark.read.schema(df.schema).parquet(
            *self._folders([stored_batch], None)
        )

    def read(
        self,
        before: str | None = None,
        like: DataFrame | None = None,
        needed: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table.

        Args:
            before: read the table as it was before the batch with this name was added.
            like: a DataFrame with the table's schema, used when there are no batches to read.
            needed: the caller's join keys; non-matching rows may be filtered out at the scan.
            near: rows that determine which partitions must be read; defaults to ``needed``.
        """
        batches = _get_active_batches(
            list(takewhile(lambda batch: batch.name != before, self.batches()))
        )
        df = self._scan(batches, like, needed if near is None else near)
        if needed is not None:
            df = bloom_prefilter(df, needed)
        return self._merged(df) if len(batches) > 1 else df.drop(_BATCH_NUMBER_COLUMN)

    def read_from(self, name: str) -> DataFrame:
        """Read the named batch and all later batches of a table without a key."""
        appended_batches = [batch for batch in self.batches() if not batch.level]
        return self._scan(appended_batches[self.names().index(name) :])

    def _compact(self) -> None:
        while True:
            active = [
                batch
                for batch in _get_active_batches(self.batches())
                if batch.name != INITIAL_BATCH
            ]
            candidates = [batch for batch in active if batch.level == active[-1].level]
            if len(candidates) < COMPACTION_THRESHOLD:
                return
            self._write(
                self._merged(self._scan(candidates)), None, candidates[0].level + 1
            )

    def _write(self, df: DataFrame, name: str | None, level: int) -> Batch:
        number = max((batch.number for batch in self.batches()), default=0) + 1
        name = name or f"unnamed-{number}"
        dir_name = f"{number:08d}.{level}.{name}.{uuid.uuid4().hex}"
        if not _BATCH_FOLDER_PATTERN.fullmatch(dir_name):
            raise InputError(
                f"a batch name may hold only letters, digits, - and _: {name!r}"
            )
        batch = Batch(number, level, name, f"{self.path}/{dir_name}")
        if self.key:
            df = df.withColumn(_BATCH_NUMBER_COLUMN, F.lit(number))
        writer = df.write
        if self._is_divided(batch):
            # An empty partition keeps the schema readable if there are no others or all are pruned.
            df.limit(0).write.parquet(f"{batch.path}/{_PARTITION_COLUMN}=none")
            partitioned_df = df.withColumn(_PARTITION_COLUMN, F.expr(self.partition))
            writer = partitioned_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).write.partitionBy(_PARTITION_COLUMN)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(batch.path)
        return batch

    def _is_divided(self, batch: Batch) -> bool:
        return bool(self.partition) and (batch.level > 0 or batch.name == INITIAL_BATCH)

    def _folders(self, batches: list[Batch], near: DataFrame | None) -> list[str]:
        """Return the paths to read: all unpartitioned batches, and partitions matching ``near``."""
        partitions = [
            (name.removeprefix(f"{_PARTITION_COLUMN}="), f"{batch.path}/{name}")
            for batch in filter(self._is_divided, batches)
            for name in list_child_names(self.spark, batch.path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        if partitions and near is not None:
            values_df = near.selectExpr(f"string({self.partition}) AS part")
            values_df = values_df.filter(
                F.col("part").isin(list(dict(partitions)))
            ).distinct()
            required_values = {"none", *(row.part for row in values_df.collect())}
            partitions = [
                partition for partition in partitions if partition[0] in required_values
            ]
        unpartitioned_paths = [
            batch.path for batch in batches if not self._is_divided(batch)
        ]
        return unpartitioned_paths + [path for _, path in partitions]

    def _scan(
        self,
        batches: list[Batch],
        like: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        if batches:
            return self.spark.read.parquet(
                *self._folders(batches, near), recursiveFileLookup=True
            )
        if like is None:
            raise InputError(f"nothing is stored at {self.path} yet")
        return like.limit(0)

    def _merged(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        if self.combine:
            return df.groupBy(*self.key).agg(*self.combine)
        columns = df.drop(_BATCH_NUMBER_COLUMN).columns
        values = F.struct(*(name for name in columns if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(
            F.max_by(values, _BATCH_NUMBER_COLUMN).alias("latest")
        )
        return latest_df.select(*self.key, "latest.*").select(*columns)
