"""Queries that ingest and validate incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.ingest import FileIntake
from ledgerlens.plans.bank import BankTables
from ledgerlens.sources.file_tables import (
    LEDGER_FILE,
    ROSTER_FILE,
    VIEW_FILE,
    FileKind,
    audit_files,
    roster_lines,
)


def _ingest_files(bank: BankTables, kind: FileKind) -> DataFrame:
    loader = FileIntake(bank.spark, bank.output_dir(kind.name), kind)
    return loader.load(bank.table(f"{kind.name}_files"))


def ingest_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transfer files into a typed table, quarantining any file that fails validation."""
    return _ingest_files(BankTables(spark, data_dir), LEDGER_FILE)


def ingest_view_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load UTF-8 or Big5 view files into a typed table, parsing numeric fields leniently."""
    return _ingest_files(BankTables(spark, data_dir), VIEW_FILE)


def ingest_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load roster files regardless of encoding or key column header, preserving row order."""
    return roster_lines(_ingest_files(BankTables(spark, data_dir), ROSTER_FILE))


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's encoding, record count and first error, and identify duplicates."""
    bank = BankTables(spark, data_dir)
    kinds = (LEDGER_FILE, VIEW_FILE, ROSTER_FILE)
    return audit_files({kind: bank.table(f"{kind.name}_files") for kind in kinds})
