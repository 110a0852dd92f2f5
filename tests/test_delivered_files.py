"""Tests for decoding, validating and loading input CSV files. All files, including malformed ones, are synthetic."""

import csv
import io
import re

import pyarrow as pa
import pytest

from ledgerlens.functions.cleaning import NULL_TOKENS
from ledgerlens.plans import ingestion
from ledgerlens.schema import TRANSFER_COLUMNS, VIEW_COLUMNS
from tests.compare import assert_same_rows
from tests.samples import make_table_df, read_rows, write_tables

HEADER = ",".join(TRANSFER_COLUMNS)
CSV_LINE = "007,01,b,02,N,12.5,3,09:00:00,TWD,03"
PARSED_ROW = ("007", "01", "b", "02", "N", 12.5, 3, "09:00:00", "TWD", "03")

# Each case is (ledger file content, expected status, expected rows).
LEDGER_FILE_CASES = [
    (f"{HEADER}\n{CSV_LINE}\n{CSV_LINE}".encode(), "ok", [PARSED_ROW, PARSED_ROW]),
    (f"\r\n{HEADER}\r\n\r\n{CSV_LINE}\r\n".encode("utf-8-sig"), "ok", [PARSED_ROW]),
    (
        f'memo,{HEADER}\n"a,""b""\r\n\nc\\",{CSV_LINE}\n{"x" * 200_000},{CSV_LINE}'.encode(),
        "ok",
        [PARSED_ROW] * 2,
    ),
    (
        f'{HEADER}\n"NA",N/A,"",None,n a '.encode(),
        "ok",
        [(*[None] * 4, "n a ", *[None] * 5)],
    ),
    (
        f"{HEADER}\n{CSV_LINE.replace(',3,', ',1.2E1,')}".encode(),
        "ok",
        [(*PARSED_ROW[:6], 12, *PARSED_ROW[7:])],
    ),
    (
        f"{HEADER}\n{CSV_LINE.replace(',3,', ',3.5,')}".encode(),
        "ok",
        [(*PARSED_ROW[:6], None, *PARSED_ROW[7:])],
    ),
    (HEADER.encode(), "ok", []),
    (b"", "empty", []),
    ("\n\n".encode("utf-8-sig"), "empty", []),
    (f"{HEADER}\n{CSV_LINE.replace('b', '乙')}".encode("big5"), "bad_encoding", []),
    (f"{HEADER}\n{CSV_LINE}".encode("utf-16"), "bad_encoding", []),
    (f"{HEADER.upper()}\n{CSV_LINE},x".encode(), "missing_column", []),
    (
        f"{HEADER}\n{CSV_LINE.replace('12.5', 'x')}\n{CSV_LINE},".encode(),
        "surplus_fields",
        [],
    ),
    (
        f"{HEADER}\n{CSV_LINE}\n{CSV_LINE.replace('12.5', '12d')}".encode(),
        "bad_amount",
        [],
    ),
]
EXPECTED_LOADED_ROWS = [
    (file_id, record_no, *row)
    for file_id, (_, _, rows) in enumerate(LEDGER_FILE_CASES)
    for record_no, row in enumerate(rows, start=1)
]


def make_file_rows(contents):
    return [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]


@pytest.fixture
def ledger_files(spark):
    return make_table_df(
        spark,
        "ledger_files",
        make_file_rows(content for content, _, _ in LEDGER_FILE_CASES),
    )


def test_view_files_parse_identically_in_utf8_and_big5(spark, tmp_path, caplog):
    # The second byte of 功 in Big5 is a backslash.
    text = (
        ",".join(VIEW_COLUMNS).title()
        + '\nfrom,"成功",01,02,N,"1,250", 12.5,9:5:3,NULL,03\n'
    )
    contents = [text.encode(encoding) for encoding in ("utf-8-sig", "big5", "utf-16")]
    files = [
        (file_id, "alert", name, content)
        for file_id, name, content in make_file_rows(contents)
    ]
    loaded_df = ingestion.ingest_view_files(
        spark, write_tables(tmp_path, {"view_files": files})
    )
    row = (1, "alert", "from", "成功", "01", "02", "N", None, 12.5, "9:5:3", None, "03")
    assert_same_rows(loaded_df, [(0, *row), (1, *row)])
    assert "2 (bad_encoding)" in caplog.text


def test_roster_ingestion_preserves_order_and_resolves_key_column(
    spark, tmp_path, caplog
):
    big5_content = "帳號,級\n甲,1\n".encode("big5")
    contents = [
        b'ACCT,acct\nx,b\ny,\n\n""\n',
        b"acct\na,b\n",
        big5_content,
        b"n,ACCT\n1,a",
    ]
    data_dir = write_tables(tmp_path, {"roster_files": make_file_rows(contents)[::-1]})
    expected = [
        (0, 1, 1, "b"),
        (0, 2, 2, None),
        (0, 3, 3, None),
        (2, 1, 4, "甲"),
        (3, 1, 5, "a"),
    ]
    assert_same_rows(ingestion.ingest_roster_files(spark, data_dir), expected)
    assert "1 (surplus_fields)" in caplog.text
    assert "in 1 roster file(s) the first column stands in" in caplog.text


def reference_parse_lines(text):
    """Split each non-empty line into fields without using the ``csv`` module."""
    lines, line = [], []
    for field, delimiter in re.findall(
        r'("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)', text + "\n"
    ):
        if field or line or delimiter == ",":
            line.append(
                field[1:-1].replace('""', '"') if field.startswith('"') else field
            )
        if line and delimiter != ",":
            lines, line = [*lines, line], []
    return lines


def reference_parse_number(text):
    try:
        return float(text) if set(text or "x") <= set("0123456789+-.eE ") else None
    except ValueError:
        return None


def reference_parse_records(kind, content):
    """Parse a file into typed records, or return an empty list if it should be rejected."""
    decoded = {
        encoding: content.decode(encoding, "replace")
        for encoding in ("utf-8-sig", "big5")
    }
    valid_encodings = [
        encoding
        for encoding, text in decoded.items()
        if "\N{REPLACEMENT CHARACTER}" not in text
    ]
    if not valid_encodings or (kind, valid_encodings[0]) == ("ledger", "big5"):
        return []
    header, *lines = reference_parse_lines(decoded[valid_encodings[0]]) or [[""]]
    header = [name.lower() for name in header] if kind == "view" else header
    key_column = next((name for name in ("acct", "ACCT") if name in header), header[0])
    columns = {
        "ledger": TRANSFER_COLUMNS,
        "view": VIEW_COLUMNS,
        "roster": [key_column],
    }[kind]
    if set(columns) - set(header) or any(len(line) > len(header) for line in lines):
        return []
    records = []
    for line in lines:
        fields = {
            name: text for name, text in zip(header, line) if text not in NULL_TOKENS
        }
        amount, day = (
            reference_parse_number(fields.get(name)) for name in ("txn_amt", "txn_date")
        )
        if kind == "ledger" and amount is None and "txn_amt" in fields:
            return []
        if kind == "ledger" and day is not None:
            day = int(day) if day.is_integer() and -(2**31) <= day < 2**31 else None
        records.append(
            tuple(map((fields | {"txn_amt": amount, "txn_date": day}).get, columns))
        )
    return records


@pytest.mark.parametrize("kind", ["ledger", "view", "roster"])
@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_ingestion_matches_reference_parser_and_audit_counts(
    spark, request, tables, kind
):
    data_dir = request.getfixturevalue(tables)
    files = read_rows(data_dir, f"{kind}_files")
    expected = [
        (file["file_id"], record_no, *record)
        for file in files
        for record_no, record in enumerate(
            reference_parse_records(kind, file["file_bytes"]), start=1
        )
    ]
    loaded_df = getattr(ingestion, f"ingest_{kind}_files")(spark, data_dir)
    assert_same_rows(loaded_df.drop("list_name", "roster_position"), expected)
    audit_df = ingestion.audit_input_files(spark, data_dir).filter(
        f"file_kind = '{kind}'"
    )
    assert audit_df.count() == len(files)
    audit_counts_df = audit_df.filter("record_count > 0").select(
        "file_id", "record_count"
    )
    assert_same_rows(loaded_df.groupBy("file_id").count(), audit_counts_df)
