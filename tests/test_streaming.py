"""Test that monitors match batch results across micro-batches, a failure and a restart."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ledgerlens.operators.features import compute_ledger_features
from ledgerlens.plans.bank import LEDGER_TABLE, BankTables
from ledgerlens.session import override_conf
from ledgerlens.sources.storage import new_scratch_path
from ledgerlens.sources.stored_table import StoredTable
from ledgerlens.streaming.activity import (
    AlertHits,
    QuickForwards,
)
from ledgerlens.streaming.monitor import read_parquet_stream
from tests.compare import assert_same_rows
from tests.samples import (
    make_accounts_df,
    make_arrow_table,
    make_ledger_df,
    make_transfer,
)


@pytest.fixture
def bank(spark, odd_dir):
    return BankTables(spark, odd_dir)


def run_stream_with_failure(bank, table, monitor_factory, base_dir):
    """Stream a table as three files, failing after the second batch's write, before its commit."""
    source_table = pq.read_table(bank.path(table))
    (base_dir / "feed").mkdir()

    def write_file_and_read_stream(file_index):
        chunk = source_table.take(list(range(file_index, len(source_table), 3)))
        pq.write_table(chunk, base_dir / "feed" / f"{file_index}.parquet")
        return read_parquet_stream(
            bank.spark, str(base_dir / "feed"), files_per_batch=1
        )

    failing_monitor = monitor_factory(bank.spark, str(base_dir / "state"))
    process_batch = failing_monitor.absorb

    def process_batch_then_fail(batch_df, batch_name):
        process_batch(batch_df, batch_name)
        if batch_name == "batch-1":
            raise OSError("interrupted")

    failing_monitor.absorb = process_batch_then_fail
    write_file_and_read_stream(0)
    with pytest.raises(StreamingQueryException, match="interrupted"):
        failing_monitor.catch_up(write_file_and_read_stream(1))
    restarted_monitor = monitor_factory(bank.spark, str(base_dir / "state"))
    restarted_monitor.catch_up(write_file_and_read_stream(2))
    return restarted_monitor


def test_late_arriving_receipt_marks_existing_payment_as_quick_forward(spark, tmp_path):
    batches = [
        [make_transfer("m", "x", 0.0, 2, time) for time in ("0:30:00", "0:30:01")],
        [
            make_transfer("p", "m", 5.0, 1, "23:30:00"),
            make_transfer("m", "x", -0.0, 2, "0:30:00"),
        ],
        [make_transfer("p", "m", 5.0, 2, "0:30:00")],
    ]
    expected = [[], [("m", 1, 3600, 174_600)], [("m", 2, 1, 174_600)]]
    (tmp_path / "feed").mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(LEDGER_TABLE, batch),
            tmp_path / "feed" / f"{batch_id}.parquet",
        )
        stream_df = read_parquet_stream(spark, str(tmp_path / "feed"))
        result_df = QuickForwards(spark, str(tmp_path / "state")).catch_up(stream_df)
        assert_same_rows(result_df, expected[batch_id])


def test_deduplicates_forwards_without_state_store(spark, tmp_path, either_size):
    payments = [make_transfer("m", "x", amount, 0, "0:00:09") for amount in (1.0, 2.0)]
    rows = [
        *payments,
        *(make_transfer("p", "m", 5.0, 0, time) for time in ("0:00:02", "0:00:09")),
    ] * 30
    pq.write_table(make_arrow_table(LEDGER_TABLE, rows), tmp_path / "feed.parquet")
    monitor = QuickForwards(spark, str(tmp_path / "monitor"))
    result_df = monitor.catch_up(
        read_parquet_stream(spark, str(tmp_path / "feed.parquet"))
    )
    assert_same_rows(result_df, [("m", 2, 7, 9)])
    assert not (tmp_path / "monitor" / "checkpoint" / "state").exists()


@pytest.mark.parametrize("kind", ["hits", "forwards"])
def test_long_stream_leaves_no_scratch_files_and_prunes_partitions(
    spark, tmp_path, monkeypatch, kind
):
    def make_daily_transfers(day):
        return [
            make_transfer("p", "m", day=day),
            make_transfer("m", "x", day=day, time="12:00:09"),
        ]

    # Each batch contains a new day, duplicates of day 1 and a late-arriving payment for day 1.
    batches = [
        [
            *make_daily_transfers(day),
            *make_daily_transfers(1),
            make_transfer("m", "x", float(day), 1, "12:30:00"),
        ]
        for day in range(2, 22)
    ]
    (tmp_path / "feed").mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(LEDGER_TABLE, batch),
            tmp_path / "feed" / f"{batch_id}.parquet",
        )
    if kind == "hits":
        ledger_df = make_ledger_df(spark, make_daily_transfers(1))
        alerts_df = make_accounts_df(spark, "m")
        monitor = AlertHits(spark, str(tmp_path / "state"), ledger_df, alerts_df)
        new_rows = {row for batch in batches for row in batch} - set(
            make_daily_transfers(1)
        )
        expected = [(*row, row[0] == "m", row[2] == "m") for row in new_rows]
    else:
        monitor = QuickForwards(spark, str(tmp_path / "state"))
        expected = [("m", 41, 9, 86_400 + 12 * 3_600 + 9)]
    partitions_read = []
    original_folders = StoredTable._folders

    def record_partition_reads(table, batches, partition_filter):
        paths = original_folders(table, batches, partition_filter)
        if partition_filter is not None:
            partitions_read.append(set(re.findall(r"part=(\d+)", " ".join(paths))))
        return paths

    monkeypatch.setattr(StoredTable, "_folders", record_partition_reads)
    scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
    initial_scratch_paths = set(scratch_dir.iterdir())
    with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = monitor.catch_up(
            read_parquet_stream(spark, str(tmp_path / "feed"), files_per_batch=1)
        )
    assert_same_rows(result_df, expected)
    assert set(scratch_dir.iterdir()) == initial_scratch_paths
    assert len(partitions_read) >= 19 and set().union(*partitions_read) == {"1"}
