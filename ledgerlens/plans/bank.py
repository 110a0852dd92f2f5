"""Access to the Parquet input tables that the queries read."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.lists import union_account_lists, get_distinct_accounts
from ledgerlens.sources.storage import new_scratch_path

LEDGER_TABLE = "acct_transaction"
ALERTS_TABLE = "acct_alert"
ROSTER_TABLE = "acct_predict"
DELIVERIES_TABLE = "txn_delivery"


@dataclass(frozen=True)
class BankTables:
    """One bank's tables, each stored as ``<data_dir>/<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the Parquet path of the named table."""
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table as a DataFrame."""
        return self.spark.read.parquet(self.path(name))

    def output_dir(self, purpose: str) -> str:
        """Return a new scratch directory on shared storage for a job's intermediate output."""
        return new_scratch_path(self.spark, purpose)

    @property
    def job_inputs(self) -> tuple[str, str, str]:
        """The paths of the ledger, the alert list and the roster."""
        return self.path(LEDGER_TABLE), self.path(ALERTS_TABLE), self.path(ROSTER_TABLE)

    @cached_property
    def ledger(self) -> DataFrame:
        """All booked transfers."""
        return self.table(LEDGER_TABLE)

    @cached_property
    def alerts(self) -> DataFrame:
        """The alert list."""
        return self.table(ALERTS_TABLE)

    @cached_property
    def roster(self) -> DataFrame:
        """The list of accounts to score."""
        return self.table(ROSTER_TABLE)

    @property
    def lists(self) -> DataFrame:
        """The union of the alert list and the roster, tagged with ``list_name``."""
        return union_account_lists(self.alerts, self.roster)

    @property
    def alerted(self) -> DataFrame:
        """The distinct accounts on the alert list."""
        return get_distinct_accounts(self.alerts)
