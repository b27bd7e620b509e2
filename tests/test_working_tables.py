"""Tests that jobs sharing an output directory use each other's rows and constraints."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from lendlake import Database, OutputTable, cli
from lendlake.errors import RefusedRowsError, SchemaError
from lendlake.plans.audits.rules import check_domain, check_not_null
from lendlake.plans.loading import migrations
from lendlake.plans.loading.corrections import upsert_books
from lendlake.plans.loading.duplicates import (
    merge_duplicate_authors,
    merge_duplicate_books,
)
from lendlake.plans.loading.inserts import append_rows
from lendlake.plans.loading.typed_inserts import Insert, insert_rows, run_script
from lendlake.plans.loading.upkeep import maintain_catalogue
from lendlake.plans.loading.value_lists import ValueList, add_constraint
from tests.support.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.support.exports import read_rows
from tests.support.models import reference_insert_rows
from tests.support.stops import run_with_crashes

DAY = date(2020, 1, 1)


def staged(row_id: int, table_name: str, **values) -> dict:
    return dict(
        row_id=row_id, entered_at=datetime(2024, 1, 1), table_name=table_name, **values
    )


def test_migrations_and_merges_preserve_appended_rows_and_are_idempotent(
    spark, export, output
):
    new_rows = [
        staged(
            1, "countries", country_name="Alba", population=1, average_salary=Decimal(9)
        ),
        staged(2, "users", user_name="Ana Babić"),
        staged(
            3, "authors", author_name="Ivo", surname="Car", date_of_birth="1970-01-01"
        ),
        staged(4, "books", title="Atoms", publication_date="2020-01-01"),
        staged(5, "authorship", author_id=1, book_id=1),
        staged(6, "book_instances", book_id=1, instance_code="a"),
        staged(7, "genders", gender_name="Male"),
    ]
    source = export(staged_rows=new_rows)
    append_rows(spark, source, output, strict=True)
    migration_names = (
        "retype_column",
        "drop_column",
        "add_columns",
        "resize_text_column",
    )
    for job in (getattr(migrations, name) for name in migration_names):
        assert_same_rows(job(spark, source, output), job(spark, source, output))
        if job is migrations.retype_column:
            merge_duplicate_authors(spark, source, output)
            merge_duplicate_books(spark, source, output)
    db = Database(spark, output)
    assert [db[row["table_name"]].count() for row in new_rows] == [1] * len(new_rows)
    assert_same_rows(db["users"], [(1, "Ana Babić", "Ana", "Babić")])


def test_added_required_columns_are_enforced_by_appends_and_audits(
    spark, export, output
):
    source = export(
        users=[(1, "Ana")], staged_rows=[staged(1, "users", user_name="Ivo Car")]
    )
    migrations.add_columns(spark, source, output)
    assert_same_rows(
        append_rows(spark, source, output), [(1, "users", "missing_value", None)]
    )
    expected_violations = [("users", 1, "first_name"), ("users", 1, "surname")]
    assert_same_rows(
        check_not_null(spark, Database(spark, output, source)), expected_violations
    )


def test_typed_insert_validates_keys_and_preserves_existing_rows(spark, export, output):
    source = export(books=[(5, "Old", DAY, None)], book_types=[(1, "Art Book")])
    cases = [
        ((None, "x" * 255 + "  ", DAY, 1), 8, "accepted"),
        ((7, "Given", DAY, None), 7, "accepted"),
        ((7, None, DAY, None), None, "missing_value"),
        ((5, "Stored key", DAY, None), None, "duplicate_key"),
        ((90, "Twice", DAY, None), None, "duplicate_key"),
        ((90, "Twice", DAY, None), None, "duplicate_key"),
        ((None, "x" * 256, None, 2), None, "too_long"),
        ((None, "", DAY, 2), None, "unknown_reference"),
    ]
    input_df = Database(spark, export(books=[row for row, _, _ in cases]))["books"]
    result_df = insert_rows(spark, source, output, table="books", rows=input_df)
    expected = [(row[0], key, status) for row, key, status in cases]
    assert_same_rows(result_df.select("given_id", "book_id", "status"), expected)
    assert OutputTable(spark, f"{output}/quarantine/typed_rows").read().count() == 6

    next_batch_df = spark.sql(
        "SELECT DATE '2020-01-01' AS publication_date, 'Later' AS title"
    )
    insert_rows(spark, source, output, table="books", rows=next_batch_df, strict=True)
    expected_titles = [(5, "Old"), (7, "Given"), (8, "x" * 255), (9, "Later")]
    assert_same_rows(
        Database(spark, output)["books"].select("book_id", "title"), expected_titles
    )


def test_invalid_typed_inserts_write_nothing(spark, empty, output):
    for expected_error, table_name, select_expr in [
        (SchemaError, "book_loans", "1L AS loan_id"),
        (SchemaError, "users", "'Ana' AS nickname"),
        (SchemaError, "users", "7 AS user_name"),
        (RefusedRowsError, "users", "NULL AS user_name"),
    ]:
        input_df = spark.sql(f"SELECT {select_expr}")
        with pytest.raises(expected_error):
            insert_rows(
                spark, empty, output, table=table_name, rows=input_df, strict=True
            )
    assert not Path(output).exists()


def test_resumed_script_skips_completed_steps_and_persists_schema_changes(
    spark, export, output
):
    source = export(users=[(1, "Ana Babić")])
    new_users_sql = (
        "VALUES (1L, 'Eva', NULL), (2L, 'Jan', 'Longer'), (3L, 'Jan', 'Vuk')"
    )
    steps = [
        Insert("users", spark.sql("SELECT 'Ivo Car' AS user_name")),
        migrations.Add("users", migrations.split_user_name(max_length=5)),
        migrations.Drop("users", "user_name"),
        Insert(
            "users",
            spark.sql(new_users_sql).toDF("line", "first_name", "surname"),
            "line",
        ),
    ]
    result_df = run_with_crashes(
        lambda: run_script(spark, source, output, name="split", steps=steps)
    )
    expected = [(1, 2, "accepted"), (4, None, "missing_value"), (4, None, "too_long")]
    assert_same_rows(
        result_df.select("step", "row_key", "status"), [*expected, (4, 3, "accepted")]
    )
    expected_users = [(1, "Ana", "Babić"), (2, "Ivo", "Car"), (3, "Jan", "Vuk")]
    assert_same_rows(Database(spark, output)["users"], expected_users)
    with pytest.raises(SchemaError, match="no column user_name"):
        insert_rows(spark, source, output, table="users", rows=steps[0].rows)


def test_applied_constraint_persists_and_rejected_one_reports_violations(
    spark, export, output
):
    source = export(
        book_types=[(1, "Art Book")],
        authorship=[(1, None, None, "Editor"), (2, None, None, None)],
        staged_rows=[
            staged(1, "book_types", type_name="Comic"),
            staged(2, "book_types", type_name="Biography"),
        ],
    )
    changes = [
        ValueList("book_types", "type_name", ["Art Book", "Comic"]),
        ValueList("authorship", "authorship_type", ["Main author"]),
    ]
    report_df = add_constraint(spark, source, output, changes=changes)
    assert_same_rows(
        report_df.select("applied", "staged_refused"), [(True, 1), (False, 0)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/blocking_rows/a*"), [(1, None, None, "Editor")]
    )
    violations_df = check_domain(spark, Database(spark, output, source)).select(
        "bad_value"
    )
    assert_same_rows(violations_df, [("Biography",), ("Editor",)])
    genres_df = spark.sql("VALUES ('comic'), ('Biography')").toDF("type_name")
    result_df = insert_rows(spark, source, output, table="book_types", rows=genres_df)
    expected = [("comic", "accepted"), ("Biography", "bad_value")]
    assert_same_rows(result_df.select("type_name", "status"), expected)


def test_cli_accepts_schema_changes_as_json(spark, export, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = export(users=[(1, "Ana")])
    column_ref = {"table_name": "users", "column_name": "initial"}
    fill_spec = {
        "name": "initial",
        "type": "string",
        "fill": "left(user_name, 1)",
        "max_length": 1,
    }
    drop_step = {"kind": "drop", "table_name": "users", "column_name": "user_name"}
    for job, option, value in [
        ("add_columns", "--fills", [fill_spec]),
        (
            "resize_text_column",
            "--changes",
            {**column_ref, "old_limit": 1, "new_limit": 2},
        ),
        ("add_constraint", "--changes", {**column_ref, "allowed": ["a"]}),
        ("run_script", "--name=one --steps", drop_step),
    ]:
        cli.main([job, source, "--output", output, *option.split(), json.dumps(value)])
    [added_column] = Database(spark, output).spec("users").values
    assert added_column.name == "initial"
    assert added_column.rules == {"required": True, "max_length": 2, "allowed": ["A"]}


def test_resumed_catalogue_maintenance_matches_sequential_stages(
    spark, awkward, export, output
):
    tables = {
        name: [tuple(row.values()) for row in read_rows(awkward, name)] + inserted_rows
        for name, inserted_rows in reference_insert_rows(awkward)[1].items()
    }
    appended_source = export(**tables, staged_rows=read_rows(awkward, "staged_rows"))
    tables["books"] = [
        row[:4]
        for row in collect_rows(run_reference_sql(upsert_books, appended_source))
    ]
    canonical_id_map = dict(
        row[:2]
        for row in collect_rows(
            run_reference_sql(merge_duplicate_books, export(**tables))
        )
    )
    merge_counts = Counter(canonical_id_map.values())
    existing_ids = {row["book_id"] for row in read_rows(awkward, "books")}
    copy_counts = Counter(
        canonical_id_map.get(row[1], row[1]) for row in tables["book_instances"]
    )
    credit_counts = Counter(
        canonical_id_map.get(row[2], row[2]) for row in tables["authorship"]
    )
    expected = [
        (
            key,
            *values,
            key not in existing_ids,
            merge_counts[key],
            copy_counts[key],
            credit_counts[key],
        )
        for key, *values in tables["books"]
        if key not in canonical_id_map
    ]
    assert canonical_id_map
    result_df = run_with_crashes(
        lambda: maintain_catalogue(spark, awkward, output), commits_per_run=13
    )
    assert_same_rows(result_df, expected)

    version = OutputTable(spark, f"{output}/books").version
    assert_same_rows(maintain_catalogue(spark, awkward, output), expected)
    assert OutputTable(spark, f"{output}/books").version == version
    stages_df = (
        spark.read.parquet(f"{output}/quarantine/by_stage").select("stage").distinct()
    )
    assert_same_rows(stages_df, [("append_rows",), ("upsert_books",)])
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{output}/books")
