"""SparkSession creation and helpers for the session configuration the library uses."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from types import ModuleType

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS_SETTING = "spark.ledgerlens.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

CONCURRENT_JOBS_SETTING = "spark.ledgerlens.concurrentJobs"
_DEFAULT_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "ledgerlens",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; unspecified settings come from ``spark-submit`` or the cluster."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(conf or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before adaptive execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count that makes a join key hot, regardless of its share of the table."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Serialize these modules with each task, so executors do not need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def get_max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of independent Spark jobs to run concurrently."""
    return int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(_DEFAULT_CONCURRENT_JOBS)))


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int | None = None,
) -> list:
    """Apply a Spark action to each item in a thread pool, so the jobs can share idle cores."""
    pool = ThreadPoolExecutor(max_workers or get_max_concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def override_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
