"""Shared streaming infrastructure: the feed source, exactly-once batches and restart recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.operators.filters import FINGERPRINT_COLUMNS, build_fingerprint_columns
from ledgerlens.schema import TRANSFER_COLUMNS, require_columns
from ledgerlens.session import override_conf, get_shuffle_partitions
from ledgerlens.sources.storage import is_file, materialize, scratch_scope
from ledgerlens.sources.stored_table import INITIAL_BATCH, StoredTable

# Late transfers are never dropped, so state never expires and must live on disk, not on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_DAY_PARTITIONS = 512

# Each task of a stateful operator reports a metric for every state partition, so driver traffic
# grows quadratically with the partition count. The count is therefore capped per core.
_STATE_PARTITIONS_PER_CORE = 4


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int = 64,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a path in bounded micro-batches."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    # The file source requires a directory or a glob, so a single file is passed as a glob.
    pattern = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def deduplicate_stream(
    feed: DataFrame, *columns: str | Column, per: str = "true"
) -> DataFrame:
    """Emit ``columns`` once per transfer and ``per`` value, however late a duplicate arrives.

    Built-in streaming deduplication has no map-side combine, so heavily duplicated rows would all
    go to one task. An aggregation does have one, so it is used instead. A transfer is new if its
    first and last batch timestamps are equal.
    """
    keyed_df = feed.select(
        *columns, *build_fingerprint_columns(), F.expr(per).alias("per")
    )
    timestamped_df = keyed_df.withColumn("batch_time", F.current_timestamp())
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    seen_df = timestamped_df.groupBy(keyed_df.columns).agg(is_new)
    return seen_df.filter("is_new").drop("is_new", "per", *FINGERPRINT_COLUMNS)


def build_day_partition_expr(day_expr: str) -> str:
    """Build a SQL expression that partitions by day, using a modulo to cap the partition count."""
    return f"pmod(coalesce(floor({day_expr}), 0), {_DAY_PARTITIONS})"


class SeenTransfers:
    """Fingerprints of an optional initial ledger and all later transfers, partitioned by day."""

    def __init__(
        self, spark: SparkSession, directory: str, ledger: DataFrame | None = None
    ) -> None:
        self.table = StoredTable(
            spark, directory, partition=build_day_partition_expr("txn_date")
        )
        if ledger is not None:
            self.table.add(
                ledger.select("txn_date", *build_fingerprint_columns()), INITIAL_BATCH
            )

    def add(self, transfers_df: DataFrame, batch_name: str) -> DataFrame:
        """Record a batch's fingerprints and return its distinct, previously unseen rows."""
        new_df = materialize(
            transfers_df.distinct().select("*", *build_fingerprint_columns())
        )
        if self.table.names() not in ([], [batch_name]):
            seen_df = self.table.read(
                before=batch_name,
                needed=new_df.select(*FINGERPRINT_COLUMNS),
                near=new_df,
            )
            seen_df = seen_df.select(*FINGERPRINT_COLUMNS).distinct()
            new_df = materialize(
                new_df.join(seen_df, list(FINGERPRINT_COLUMNS), "left_anti")
            )
        self.table.add(new_df.select("txn_date", *FINGERPRINT_COLUMNS), batch_name)
        return new_df.drop(*FINGERPRINT_COLUMNS)


class Monitor(ABC):
    """Base class for streaming jobs that keep results, state and checkpoint in one directory.

    Every write is named after its micro-batch, which makes it idempotent: when Spark replays an
    unfinished batch after a restart, writes that already committed are skipped. A batch's scratch
    tables are released when it ends.
    """

    # Whether ``changes`` uses Spark's state store.
    stateful = False

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.spark = spark
        self.folder = directory

    def changes(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return feed.select(*TRANSFER_COLUMNS)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        """Update the stored results with one micro-batch from ``changes``."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the stored results as of the last committed batch."""

    def start(self, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query from its checkpoint; ``trigger`` is as in ``writeStream``."""
        require_columns(feed, TRANSFER_COLUMNS, "the feed")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.absorb(batch_df, f"batch-{batch_id}")

        writer = (
            self.changes(feed)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        conf = {
            k: v
            for k, v in _STATE_STORE_CONF.items()
            if self.spark.conf.get(k, None) is None
        }
        if self.stateful:
            max_partitions = (
                _STATE_PARTITIONS_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
            conf["spark.sql.shuffle.partitions"] = str(
                min(get_shuffle_partitions(self.spark), max_partitions)
            )
        with override_conf(self.spark, conf):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the results."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.results()


def write_stateful_batch(
    table: StoredTable, batch_df: DataFrame, batch_name: str
) -> DataFrame:
    """Append a batch, evaluating it even if already stored because stateful operators must run."""
    if batch_name in table.names():
        batch_df.write.format("noop").mode("append").save()
    return table.add(batch_df, batch_name)
