"""Column names and constants shared across the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

TRANSFER_COLUMNS = (
    "from_acct",
    "from_acct_type",
    "to_acct",
    "to_acct_type",
    "is_self_txn",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
)
# Transfer columns included in a relation view: all except the two account IDs.
DETAIL_COLUMNS = tuple(
    name for name in TRANSFER_COLUMNS if name not in ("from_acct", "to_acct")
)
VIEW_COLUMNS = ("flag", "acct", *DETAIL_COLUMNS)

# The two account lists: accounts already alerted, and accounts to score.
ALERT = "alert"
PREDICT = "predict"
LIST_NAMES = (ALERT, PREDICT)

# The four relation types between a transfer and a listed account.
FLAGS = ("FROM", "TO", "FROM_NEXT", "TO_BEFORE")
# Externally supplied views may contain other flags. Each adds up to 121 values to a feature row,
# so by default exceeding this limit is treated as an input error.
MAX_FLAGS = 1_000

# The two TO_BEFORE modes: transfers received by listed payees, or by the account's payers.
LISTED_PAYEE = "listed_payee"
UPSTREAM = "upstream"
TO_BEFORE_MODES = (LISTED_PAYEE, UPSTREAM)


class InputError(ValueError):
    """Raised when an input is missing or invalid for the requested job."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``InputError`` listing any required columns missing from ``df`` (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise InputError(f"{description} lacks the column(s) {', '.join(missing)}")
