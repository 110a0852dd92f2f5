"""Shared storage utilities: scratch space, lineage truncation and atomic publishing."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PREVIOUS_VERSIONS_DIR = "_earlier"

_scratch_roots: dict[tuple[str, str], str] = {}
# The scratch path that ``materialize`` generated for each table. No other path is ever deleted.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_tables: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def list_committed_writes(
    spark: SparkSession, directory: str, prefix: str = ""
) -> list[str]:
    """Return the subdirectory names that start with ``prefix`` and have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{prefix}*/_SUCCESS"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    ]


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, destination = _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def publish(
    spark: SparkSession, directory: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a hidden staging path, then rename that path to ``<directory>/<name>``.

    Readers never see a partial write. Any existing output is archived as the next numbered version
    in ``<directory>/_earlier``, where ``get_published_path`` finds it if the job stops before the
    final rename.
    """
    staging_path = f"{directory}/_writing-{name}-{uuid.uuid4().hex}"
    target_path = f"{directory}/{name}"
    write(staging_path)
    if exists(spark, target_path):
        version = 1 + max(_list_previous_versions(spark, directory, name), default=0)
        _rename(
            spark, target_path, f"{directory}/{PREVIOUS_VERSIONS_DIR}/{name}-{version}"
        )
    _rename(spark, staging_path, target_path)
    return target_path


def _list_previous_versions(
    spark: SparkSession, directory: str, name: str
) -> list[int]:
    entries = (
        child.rpartition("-")
        for child in list_child_names(spark, f"{directory}/{PREVIOUS_VERSIONS_DIR}")
    )
    return [
        int(version)
        for base_name, _, version in entries
        if base_name == name and version.isdigit()
    ]


def get_published_path(spark: SparkSession, directory: str, name: str) -> str:
    """Return the path of the latest complete version, even if replacing it was interrupted."""
    if exists(spark, f"{directory}/{name}") or not (
        versions := _list_previous_versions(spark, directory, name)
    ):
        return f"{directory}/{name}"
    return f"{directory}/{PREVIOUS_VERSIONS_DIR}/{name}-{max(versions)}"


def write_json(
    spark: SparkSession, directory: str, name: str, content: dict[str, Any]
) -> None:
    """Atomically publish a small JSON settings file."""

    def write(path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())

    publish(spark, directory, name, write)


def read_json(spark: SparkSession, directory: str, name: str) -> dict[str, Any] | None:
    """Read a file written by ``write_json``, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, get_published_path(spark, directory, name)
    )
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def claim(
    spark: SparkSession, directory: str, name: str, content: dict[str, Any]
) -> None:
    """Record job metadata in ``<name>.json``, or raise if it differs from the recorded metadata."""
    recorded = read_json(spark, directory, f"{name}.json")
    if recorded is None:
        write_json(spark, directory, f"{name}.json", content)
    elif recorded != json.loads(json.dumps(content)):
        raise InputError(f"{directory} was begun with different {name}: {recorded}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory that lasts until the application exits.

    All scratch paths share one root that this application creates; only that root is cleaned up.
    """
    root_key = (spark.sparkContext.applicationId, _get_checkpoint_dir(spark))
    if root_key not in _scratch_roots:
        root = f"{root_key[1]}/ledgerlens-{uuid.uuid4().hex}"
        fs, hadoop_path = _resolve_hadoop_path(spark, root)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _scratch_roots[root_key] = root
    return f"{_scratch_roots[root_key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return a scan of that table.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    _scope_tables.get([]).append(materialized_df)
    return materialized_df


def release_tables(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``; other DataFrames are ignored."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            fs, hadoop_path = _resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release tables materialized in the block on exit, unless passed to the yielded function."""
    scoped_tables: list[DataFrame] = []
    parent_tables = _scope_tables.get([])
    token = _scope_tables.set(scoped_tables)

    def retain(table: DataFrame) -> DataFrame:
        if table in scoped_tables:
            scoped_tables.remove(table)
            parent_tables.append(table)
        return table

    try:
        yield retain
    finally:
        _scope_tables.reset(token)
        release_tables(*scoped_tables)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_columns)), observation.get


def materialize_with_count(
    frame: DataFrame, where: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching a SQL predicate in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        frame, rows=F.expr(f"count_if({where})")
    )
    return materialized_df, metrics["rows"]
