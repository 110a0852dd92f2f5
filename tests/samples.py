"""Test data and table builders. All accounts, transfers and scores are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.catalog import FEATURE_GROUPS
from ledgerlens.schema import DETAIL_COLUMNS, TRANSFER_COLUMNS
from ledgerlens.session import HOT_KEY_ROWS_SETTING

# Disable auto-broadcast and lower the hot-key threshold so small tables get large-table plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "5",
}

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
_LEDGER_SCHEMA = dict.fromkeys(TRANSFER_COLUMNS, TEXT) | {
    "txn_amt": DOUBLE,
    "txn_date": INT,
}
_FILE_SCHEMA = {"file_name": TEXT, "file_bytes": pa.binary()}
SCHEMAS = {
    "acct_transaction": _LEDGER_SCHEMA,
    "acct_alert": {"acct": TEXT, "alert_date": INT},
    "acct_predict": {"line_no": LONG, "acct": TEXT},
    "txn_delivery": {"record_id": LONG, "delivery_day": INT} | _LEDGER_SCHEMA,
    "list_changes": {
        "change_id": LONG,
        "list_name": TEXT,
        "acct": TEXT,
        "change_kind": TEXT,
        "change_day": INT,
    },
    "run_params": {
        "run_timestamp": TEXT,
        "flag_open": TEXT,
        "n_to_predict_positive": INT,
        "n_estimators_ensemble": INT,
        "output_dir": TEXT,
        **{f"feat_{group}": pa.bool_() for group in FEATURE_GROUPS},
    },
    "run_scores": {"run_timestamp": TEXT, "acct": TEXT, "probability": DOUBLE},
    "branch_view": {"line_no": LONG}
    | dict.fromkeys(("list_name", "flag", "acct", *DETAIL_COLUMNS), TEXT),
    "ledger_files": {"file_id": LONG} | _FILE_SCHEMA,
    "view_files": {"file_id": LONG, "list_name": TEXT} | _FILE_SCHEMA,
    "roster_files": {"file_id": LONG} | _FILE_SCHEMA,
}

# Ten transfers to verify by hand, covering a duplicate, a cycle, a self-transfer and invalid codes.
SAMPLE_TRANSFERS = [
    ("S", "01", "B", "02", "N", 100.0, 1, "09:15:00", "TWD", "03"),
    ("S", "01", "B", "02", "N", 100.0, 1, "09:15:00", "TWD", "03"),
    ("S", "01", "C", "02", "N", 100.0, 1, "09:15:00", "TWD", "03"),
    ("B", "02", "D", "01", "UNK", 40.0, 2, "23:59:59", "USD", "UNK"),
    ("B", "02", "S", "01", "UNK", 60.0, 3, "25:00:00", None, "99"),
    ("U", "01", "S", "01", "N", 500.0, 1, "0:05:00", "MXN", "01"),
    ("V", "01", "U", "01", "N", 700.0, 1, "12:00:00", "TWD", "01"),
    ("S", "01", "T", "01", "N", 30.0, 5, "10:00:00", "TWD", "08"),
    ("W", "02", "T", "01", "UNK", None, 5, None, "TWD", "UNK"),
    ("T", "01", "T", "01", "Y", 10.0, 5, "10:30:00", "TWD", "04"),
]


def make_transfer(
    payer, payee, amount=100.0, day=1, time="12:00:00", currency="TWD"
) -> tuple:
    return payer, "01", payee, "01", "N", amount, day, time, currency, "03"


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_ledger_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_table_df(spark, "acct_transaction", rows)


def make_accounts_df(spark: SparkSession, accounts) -> DataFrame:
    return spark.createDataFrame(pa.table({"acct": pa.array(list(accounts), TEXT)}))


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS as Parquet; those missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, malformed values, duplicates and one hot payee key."""
    rng = random.Random(seed)
    choice = rng.choice
    # The last two sort differently by code point and by UTF-16 code unit.
    edge_case_accounts = [
        "a1 ",
        "A1",
        "007",
        "7",
        "",
        "NA",
        'q"x,y',
        "南區-1",
        "～",
        "\U0001f600",
    ]
    accounts = [f"a{n}" for n in range(40)] + edge_case_accounts + [None, None]

    def random_time_and_codes() -> tuple:
        times = [
            "9:5:3",
            "23:30:00",
            "00:10:00",
            "00:30:00",
            "23:59:59",
            "24:00:00",
            "12:30",
            None,
        ]
        return (
            choice(
                [
                    *times,
                    "1:02:03\n",
                    f"{rng.randrange(24):02}:{rng.randrange(60):02}:00",
                ]
            ),
            choice(["TWD", "TWD", "USD", "twd", "MXN", "UNK", None]),
            choice(["01", "03", "3", "003", "08", "99", "UNK", "unk", None]),
        )

    def random_account_type() -> str | None:
        return choice(["01", "01", "02", "1", None])

    def random_transfer(extra_accounts: list[str]) -> tuple:
        payer = choice(accounts + extra_accounts)
        payee = choice(["hub", "hub", payer, *rng.sample(accounts + extra_accounts, 3)])
        amounts = [None, float("nan"), 0.0, -50.0, 278_528_000.25, 100.0]
        amount = choice([*amounts, *(rng.randrange(1, 40_000) / 4 for _ in range(8))])
        day = choice([None, 0, -3, 95, *range(1, 17)])
        self_transfer_flag = choice(["Y", "N", "UNK", "y", None])
        return (
            payer,
            random_account_type(),
            payee,
            random_account_type(),
            self_transfer_flag,
            amount,
            day,
            *random_time_and_codes(),
        )

    ledger = [random_transfer(["hub"]) for _ in range(400)]
    ledger += [*rng.sample(ledger, 30), *[ledger[0]] * 60, *[(None,) * 10] * 2]
    new_transfers = [
        random_transfer(["hub", "new1", "new2", "idle"]) for _ in range(90)
    ]
    feed = [
        *new_transfers,
        *rng.sample(new_transfers, 25),
        *rng.sample(ledger, 15),
        (None,) * 10,
    ]
    rng.shuffle(ledger)
    rng.shuffle(feed)

    alert_accounts = [
        *accounts[:8],
        "a1 ",
        "\U0001f600",
        "a2",
        "a2",
        "a3",
        None,
        "idle",
    ]
    predict_accounts = [*accounts[5:], "a9", "a9", "a20", "hub", "idle", "new1"]
    rng.shuffle(predict_accounts)
    changes = [
        (
            n * 3,
            choice(["alert", "predict", "predict", "Alert"]),
            choice(accounts[::3] + ["new2"]),
            choice(["add", "add", "remove", "note", None]),
            choice([121, 122, 123, None]),
        )
        for n in rng.sample(range(1 << 34, (1 << 34) + 500), 90)
    ]
    runs = {"20300101_000000": 7, "20300102_000000": 0, "20310105_060000": 999}
    scores = [
        (
            run,
            account,
            choice([0.0, 0.25, 0.25, 1.0, 1.5, -0.5, rng.randrange(64) / 64]),
        )
        for run in (*runs, "unlogged")
        for account in rng.sample(accounts[:-1], 35)
    ]
    scores += [("constant", f"a{n}", 0.5) for n in range(9)] + [("apart", "gone", 0.5)]
    numeric_strings = [
        "1200",
        " 12.0",
        "1.2E+03",
        "-.5",
        "7.",
        "1,250.50",
        "250d",
        "NaN",
        "0x10",
        "",
        None,
    ]
    flags = ["FROM", "from", "TO", "FROM_NEXT", "TO ", "a.b`c", None]
    branch_view_rows = [
        (
            n * 2,
            list_name,
            choice([*flags, "cash_out" if list_name == "alert" else "FX_LEG"]),
            choice(accounts[30:]),
            random_account_type(),
            random_account_type(),
            choice(["Y", "N", "是", None]),
            choice(numeric_strings),
            choice(numeric_strings),
            *random_time_and_codes(),
        )
        for n, list_name in enumerate(["alert", "predict", "predict"] * 70)
    ]
    return {
        "acct_transaction": ledger,
        "acct_alert": [
            (account, choice([None, 4, 9, 12, 100])) for account in alert_accounts
        ],
        "acct_predict": [
            ((1 << 33) - 5 * n, account) for n, account in enumerate(predict_accounts)
        ],
        "txn_delivery": [
            (7 * n, rng.randrange(3, 19), *row) for n, row in enumerate(feed)
        ],
        "list_changes": changes + changes[:9],
        "run_params": [
            (run, "no", n, 3, "out", *[True] * 9) for run, n in runs.items()
        ],
        "run_scores": scores + scores[:20],
        "branch_view": [
            *branch_view_rows,
            (9999, "predict", "FX_LEG", "only_fx", *[None] * 8),
        ],
    }
