"""End-to-end tests for the two batch jobs, from inputs to output files."""

import csv
from collections import Counter
from dataclasses import replace

import pytest

from ledgerlens.cli import main
from ledgerlens.jobs.export_views import export_views
from ledgerlens.learning import members
from ledgerlens.plans import ingestion, runs, scoring
from ledgerlens.plans.bank import BankTables
from ledgerlens.schema import TRANSFER_COLUMNS, VIEW_COLUMNS, InputError
from ledgerlens.session import override_conf
from ledgerlens.settings import ScoringSettings
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import SAMPLE_TRANSFERS, read_rows

SMALL_SETTINGS = ScoringSettings(members=5, trees=10, top_n=7)
RUN_TIMESTAMP = "20310105_060000"


def read_export(export_dir):
    """Return an export's header and records. Every file must have a UTF-8 BOM and the same header."""
    headers, records = set(), []
    for path in sorted(export_dir.glob("*.csv")):
        assert path.read_bytes().startswith(b"\xef\xbb\xbf")
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *file_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += file_records
    (header,) = headers
    return list(header), records


def write_csv(path, header, rows):
    with path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows([header, *rows])
    return path


def assert_top_n_labelled(rows, top_n):
    scores = {row.acct: row.probability for row in rows if row.scored}
    top_accounts = sorted(scores, key=lambda account: (-scores[account], account))[
        :top_n
    ]
    assert all(row.label == (row.acct in top_accounts) for row in rows)
    assert all(row.probability == scores.get(row.acct, 0) for row in rows)


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return BankTables(spark, odd_dir).job_inputs


def test_views_are_exported_from_csv_and_overwritten_on_rerun(spark, tmp_path):
    ledger_path = write_csv(tmp_path / "ledger.csv", TRANSFER_COLUMNS, SAMPLE_TRANSFERS)
    alerts_path = write_csv(tmp_path / "alerts.csv", ["acct"], "V")
    roster_path = write_csv(tmp_path / "roster.csv", ["acct"], "TZS")
    export_views(spark, ledger_path, roster_path, alerts_path, tmp_path / "out")
    export = export_views(
        spark, ledger_path, alerts_path, roster_path, tmp_path / "out"
    )
    assert export.rows_before == {"alert": 2, "predict": 20}
    assert export.rows_after == {"alert": 2, "predict": 19}
    header, records = read_export(tmp_path / "out" / "acct_alert_view_export")
    assert header == [name.upper() for name in VIEW_COLUMNS]
    assert sorted(map(",".join, records)) == [
        "FROM,V,01,01,N,700.0,1,12:00:00,TWD,01",
        "FROM_NEXT,V,01,01,N,500.0,1,0:05:00,MXN,01",
    ]
    assert len(read_export(tmp_path / "out" / "acct_predict_view_export")[1]) == 19


def test_rescoring_view_files_returns_one_row_per_roster_entry(spark, tiny_dir):
    rows = scoring.rescore_view_files(spark, tiny_dir, SMALL_SETTINGS).collect()
    views_df = ingestion.ingest_view_files(spark, tiny_dir).filter(
        "list_name = 'predict'"
    )
    counts = Counter(row.acct for row in views_df.dropna(subset=["acct"]).collect())
    roster = ingestion.ingest_roster_files(spark, tiny_dir).collect()
    expected = [(row.roster_position, row.acct, counts[row.acct]) for row in roster]
    assert_same_rows((row[:3] for row in rows), expected)
    assert all((row.probability > 0) == (row.acct in counts) for row in rows)


def test_blended_submission_files_match_returned_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(BankTables, "output_dir", lambda *_: str(tmp_path))
    rows = sorted(runs.export_blended_submission(spark, odd_dir).collect())
    for name, column in (("platform", "label"), ("probabilities", "probability")):
        header, records = read_export(*tmp_path.glob(f"submission_{name}_*"))
        assert header == ["acct", column]
        written_rows = [(account, float(value)) for account, value in records]
        assert written_rows == [(row.acct or "", row[column]) for row in rows]


@pytest.mark.parametrize("by_flag", [False, True])
def test_scoring_without_positives_raises_input_error(spark, empty_dir, by_flag):
    with pytest.raises(InputError, match="no positives"):
        scoring.score_accounts(
            spark, empty_dir, replace(SMALL_SETTINGS, by_flag=by_flag)
        )


def test_all_cli_scoring_commands_produce_same_scores(spark, tiny_dir, tmp_path):
    ledger_path, alerts_path, roster_path = BankTables(spark, tiny_dir).job_inputs
    list_args = f"--alerts {alerts_path} --roster {roster_path}"
    training_args = f"--members 3 --trees 5 --timestamp {RUN_TIMESTAMP}"
    transfers = (row.values() for row in read_rows(tiny_dir, "acct_transaction"))
    csv_path = write_csv(tmp_path / "delivered.csv", TRANSFER_COLUMNS, transfers)
    commands = {
        "views": f"export-views --ledger {ledger_path} {list_args}",
        "loaded": f"ingest --files {csv_path}",
        "direct": f"score --ledger {ledger_path} {list_args} {training_args}",
        "staged": f"score-views --views {tmp_path}/views --roster {roster_path} {training_args}",
        "saved": f"rescore --ensemble {tmp_path}/direct/run_{RUN_TIMESTAMP}"
        f" --ledger {tmp_path}/loaded/records --roster {roster_path}",
        "reused": f"rescore-views --ensemble {tmp_path}/direct/run_{RUN_TIMESTAMP}"
        f" --views {tmp_path}/views --roster {roster_path}",
    }
    for name, command in commands.items():
        assert main([*command.split(), "--output", str(tmp_path / name)]) == 0
    direct, staged, saved, reused = (
        read_export(*(tmp_path / name).glob("submission_probabilities_*"))
        for name in ("direct", "staged", "saved", "reused")
    )
    assert direct == staged == saved == reused
    assert (
        main(
            f"score --ledger {tmp_path}/absent {list_args} --output {tmp_path}/none".split()
        )
        == 1
    )


def test_exported_rows_are_returned_without_recomputing_joins(spark, odd_dir, tmp_path):
    export = export_views(spark, *BankTables(spark, odd_dir).job_inputs, str(tmp_path))
    assert "Join" not in get_executed_plan(export.rows)
    assert dict(export.rows.groupBy("list_name").count().collect()) == export.rows_after
