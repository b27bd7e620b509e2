"""Tests for exporting the database to CSV and reloading it."""

from datetime import date
from pathlib import Path

import pytest

from lendlake import Database
from lendlake.errors import SchemaError
from lendlake.plans.loading.exchange import export_and_reload_database, reload_database
from lendlake.sources.schemas import TABLES
from tests.support.compare import assert_same_rows
from tests.support.exports import read_rows

TEXTS = [
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a,b",
    "\\",
    '\\"',
    "a\\",
    "a\nb",
    "a\r\nb",
    "a\r",
    "\n",
]
TEXTS += ["#x", "null", "\\N", "\x00", "a\x00b", "﻿é", "𝔄\t", '",\n"', None]


def write_csv(csv_dir: Path, **templates: str) -> str:
    for name, table in TABLES.items():
        (csv_dir / name).mkdir()
        header = ",".join(table.schema.names) + "\n"
        (csv_dir / name / "rows.csv").write_text(
            templates.get(name, "{}").format(header)
        )
    return str(csv_dir)


def test_csv_round_trip_preserves_all_values(spark, awkward, export, output):
    tables = {name: read_rows(awkward, name) for name in TABLES}
    tables["users"] = [
        {"user_id": key, "user_name": text} for key, text in enumerate(TEXTS)
    ]
    tables["genders"] = []
    report_df = export_and_reload_database(spark, export(**tables), output)
    assert_same_rows(Database(spark, f"{output}/database")["users"], enumerate(TEXTS))
    expected = [
        (
            name,
            column,
            len(values),
            values.count(None),
            values.count(""),
            sum(map(len, strings)),
            0,
        )
        for name, rows in tables.items()
        for column in TABLES[name].schema.names
        for values in [[row[column] for row in rows]]
        for strings in [[value for value in values if isinstance(value, str)]]
    ]
    assert_same_rows(report_df, expected)
    csv_text = next(Path(output, "csv", "users").glob("*.csv")).read_text()
    assert csv_text.startswith('user_id,user_name\n0,""\n') and csv_text.endswith(",\n")


def test_malformed_records_are_quarantined_with_a_reason(spark, tmp_path, output):
    # Synthetic records, intentionally malformed.
    books = '{}1,"A, B",2020-01-02,\n2,Short\n3,Long,2020-01-02,1,1\nx,T,2020-01-02,\n5,T,2020,\n'
    reload_database(spark, write_csv(tmp_path, books=books), output)
    assert_same_rows(
        Database(spark, output)["books"], [(1, "A, B", date(2020, 1, 2), None)]
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine/books").select(
        "book_id", "reason"
    )
    expected = [
        ("2", "wrong_field_count"),
        ("3", "wrong_field_count"),
        ("x", "bad_book_id"),
    ]
    assert_same_rows(quarantine_df, [*expected, ("5", "bad_publication_date")])


def test_header_mismatch_raises_schema_error(spark, tmp_path, output):
    with pytest.raises(SchemaError, match="user_id,user_name"):
        reload_database(
            spark, write_csv(tmp_path, users="user_name,user_id\nAna,1\n"), output
        )
