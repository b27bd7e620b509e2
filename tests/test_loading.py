"""Tests for table loads, inserts, upserts and schema migrations, including crash recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendlake import Database, OutputTable
from lendlake.errors import RefusedRowsError, SchemaError
from lendlake.plans.audits.rules import check_foreign_key, check_max_length
from lendlake.plans.loading import migrations
from lendlake.plans.loading.corrections import upsert_books
from lendlake.plans.loading.duplicates import (
    merge_duplicate_authors,
    merge_duplicate_books,
)
from lendlake.plans.loading.initial import create_and_load_database, load_then_report
from lendlake.plans.loading.inserts import append_rows, assign_keys
from lendlake.plans.network.authors import duplicate_author_clusters
from lendlake.plans.reports.batch import numbered_reports
from lendlake.policy import REPORT_DATE
from lendlake.sources.schemas import TABLES, ColumnSpec
from tests.support.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.support.exports import read_rows
from tests.support.models import reference_insert_rows
from tests.support.stops import run_with_crashes


def staged(row_id: int, table_name: str, **values) -> dict:
    return dict(
        row_id=row_id, entered_at=datetime(2024, 1, 1), table_name=table_name, **values
    )


def test_load_resumes_after_crash_and_reports_only_loaded_rows(
    spark, awkward, export, output
):
    summary_df = run_with_crashes(
        lambda: create_and_load_database(spark, awkward, f"{output}/database"),
        commits_per_run=7,
    )
    assert_same_rows(summary_df, run_reference_sql(create_and_load_database, awkward))
    loaded_db = Database(spark, f"{output}/database")
    assert check_foreign_key(spark, loaded_db).isEmpty()
    assert loaded_db["books"].agg(F.max(F.length("title"))).first()[0] == 255

    tables = {name: collect_rows(loaded_db[name]) for name in TABLES}
    clean_source = export(**tables)
    reports = [report.func for report in numbered_reports(REPORT_DATE).values()]
    expected = [("table", name, len(rows)) for name, rows in tables.items()]
    expected += [
        ("report", job.__name__, run_reference_sql(job, clean_source).num_rows)
        for job in reports
    ]
    assert_same_rows(load_then_report(spark, awkward, output), expected)


def test_load_rejects_null_and_duplicate_keys_and_orphaned_rows(spark, export, output):
    day = date(2023, 1, 1)
    source = export(
        users=[(1, "Ana"), (2, "Ivo"), (2, "Eva"), (None, "Jan"), (3, None)],
        book_loans=[
            (1, None, 1, day, day),
            (2, None, 2, day, day),
            (3, None, 1, day, None),
        ],
    )
    expected = [
        ("users", "loaded", 1),
        ("users", "duplicate_key", 2),
        ("users", "missing_value", 2),
        ("book_loans", "loaded", 1),
        ("book_loans", "unknown_reference", 1),
        ("book_loans", "missing_value", 1),
    ]
    summary_df = create_and_load_database(spark, source, output)
    assert_same_rows(summary_df.select("table_name", "status", "row_count"), expected)
    assert Database(spark, output)["authors"].columns == TABLES["authors"].schema.names


def test_inserts_match_row_by_row_insertion(spark, sample):
    assert_same_rows(append_rows(spark, sample), reference_insert_rows(sample)[0])


def test_inserts_append_exactly_once_after_crashes(spark, awkward, output):
    decisions, inserted_rows = reference_insert_rows(awkward)
    result_df = run_with_crashes(
        lambda: append_rows(spark, awkward, output), commits_per_run=6
    )
    assert_same_rows(result_df, decisions)
    for name, rows in inserted_rows.items():
        existing_rows = [tuple(row.values()) for row in read_rows(awkward, name)]
        assert_same_rows(Database(spark, output)[name], existing_rows + rows)
    quarantine_df = OutputTable(spark, f"{output}/quarantine/staged_rows").read()
    rejected = [decision for decision in decisions if decision[2] != "accepted"]
    assert_same_rows(quarantine_df.select(*result_df.columns), rejected)


def test_incremental_batch_sees_previously_inserted_rows(spark, export, output):
    book = staged(1, "books", title="Atoms", publication_date="2020-01-01")
    next_batch = [
        book,
        book | {"row_id": 2},
        staged(3, "book_instances", book_id=1, instance_code="a"),
    ]
    append_rows(spark, export(staged_rows=[book]), output, strict=True)
    result_df = append_rows(spark, export(staged_rows=next_batch), output, strict=True)
    assert_same_rows(result_df.select("row_id", "row_key"), [(1, 1), (2, 2), (3, 1)])


def test_strict_insert_writes_nothing_if_any_row_is_rejected(spark, export, output):
    source = export(
        staged_rows=[staged(1, "users", user_name="Ana"), staged(2, "users")]
    )
    with pytest.raises(RefusedRowsError, match="1 missing_value"):
        append_rows(spark, source, output, strict=True)
    assert not Path(output).exists()


def test_generated_keys_start_above_max_and_zero_is_a_valid_key(spark, export):
    rows = [
        staged(7, "genders"),
        staged(5, "genders"),
        staged(6, "genders", gender_id=0),
    ]
    keys_df = assign_keys(
        spark, export(genders=[(0, "Not Known"), (9, "Male")], staged_rows=rows)
    )
    assert_same_rows(
        keys_df.drop("table_name"), [(5, 10, True), (6, 0, False), (7, 11, True)]
    )


def test_upsert_is_idempotent(spark, awkward, output):
    merged = collect_rows(upsert_books(spark, awkward, output).drop("outcome"))
    quarantined = collect_rows(
        OutputTable(spark, f"{output}/quarantine/staged_books").read()
    )
    assert_same_rows(
        upsert_books(spark, awkward, output), [(*row, "unchanged") for row in merged]
    )
    assert_same_rows(Database(spark, output)["books"], merged)
    assert_same_rows(
        OutputTable(spark, f"{output}/quarantine/staged_books").read(), quarantined
    )
    reasons = {"bad_literal", "too_long", "missing_value", "unknown_reference"}
    assert {row[-1] for row in quarantined} == reasons


def test_book_deduplication_remaps_copies_and_authorship(spark, awkward, output):
    id_map = {
        row[0]: row[1]
        for row in merge_duplicate_books(spark, awkward, output).collect()
    }
    assert id_map
    merged_db = Database(spark, output)
    for name in ("book_instances", "authorship"):
        rows = read_rows(awkward, name)
        for row in rows:
            row["book_id"] = id_map.get(row["book_id"], row["book_id"])
        assert_same_rows(merged_db[name], [row.values() for row in rows])
    books = [
        row.values()
        for row in read_rows(awkward, "books")
        if row["book_id"] not in id_map
    ]
    assert_same_rows(merged_db["books"], books)
    assert merge_duplicate_books(spark, merged_db).isEmpty()


def test_author_deduplication_remaps_authorship(spark, awkward, output):
    clusters = collect_rows(run_reference_sql(duplicate_author_clusters, awkward))
    id_map = {author: cluster for author, cluster, _ in clusters if author != cluster}
    credited_ids = [credit["author_id"] for credit in read_rows(awkward, "authorship")]
    expected = [
        (author, cluster, credited_ids.count(author))
        for author, cluster in id_map.items()
    ]
    assert_same_rows(merge_duplicate_authors(spark, awkward, output), expected)
    merged_db = Database(spark, output)
    remapped_ids = [(id_map.get(author, author),) for author in credited_ids]
    assert_same_rows(merged_db["authorship"].select("author_id"), remapped_ids)
    assert merged_db["authors"].count() == len(read_rows(awkward, "authors")) - len(
        id_map
    )


def test_drop_column_removes_it_from_output_files_and_preserves_input(
    spark, awkward, output
):
    migrations.drop_column(spark, awkward, output)
    written_df = spark.read.parquet(*OutputTable(spark, f"{output}/authors").locations)
    assert "author_name" not in written_df.columns
    assert "author_name" in read_rows(awkward, "authors")[0]


def test_invalid_migrations_raise_and_write_nothing(spark, awkward, output):
    nickname = ColumnSpec("nickname", StringType())
    conflicting_fills = {
        nickname: F.lit("x"),
        ColumnSpec("USER_NAME", StringType()): F.lit("x"),
    }
    error_cases = [
        (SchemaError, migrations.drop_column, {"column": "name"}),
        (SchemaError, migrations.retype_column, {"column": "salary"}),
        (RefusedRowsError, migrations.retype_column, {"column": "country_name"}),
        (SchemaError, migrations.add_columns, {"fills": conflicting_fills}),
        (RefusedRowsError, migrations.add_columns, {"fills": {nickname: F.lit(None)}}),
    ]
    for error, migration, kwargs in error_cases:
        with pytest.raises(error):
            migration(spark, awkward, output, **kwargs)
    assert not Path(output).exists()


def test_applied_resize_is_enforced_and_rejected_resize_is_not_written(
    spark, export, output
):
    source = export(
        books=[(1, "Atoms    ", date(2020, 1, 1), None)],
        users=[(1, "Ana Marija")],
        staged_rows=[staged(1, "books", title="Molecules")],
    )
    changes = [
        migrations.Resize("books", "title", 255, 6),
        migrations.Resize("users", "user_name", 255, 6),
    ]
    result_df = migrations.resize_text_column(spark, source, output, changes=changes)
    assert_same_rows(
        result_df.select("table_name", "applied"), [("books", True), ("users", False)]
    )
    assert not OutputTable(spark, f"{output}/users").exists
    resized_db = Database(spark, output, source)
    assert resized_db["books"].first().title == "Atoms "
    assert_same_rows(
        check_max_length(spark, resized_db), [("staged", "books", "title", 1, 9, 6)]
    )
