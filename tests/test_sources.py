"""Tests for reading input tables and writing output tables."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendlake import Database, KeyedTable, OutputTable
from lendlake.errors import ConcurrentWriteError, SchemaError
from lendlake.plans.audits.profile import scan_table
from lendlake.sources.published import publish
from lendlake.sources.schemas import TABLES, group_by_dependency_level
from lendlake.sources.scratch import Scratch, get_shared_folder
from tests.support.compare import assert_same_rows
from tests.support.exports import write_rows

INVALID_USER_TABLES = {
    "missing column": pa.table({"user_id": [9]}),
    "other type": pa.table({"user_id": ["9"], "user_name": ["Ana"]}),
}


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("fault", INVALID_USER_TABLES)
def test_read_rejects_schema_mismatch(spark, tmp_path, fault):
    pq.write_table(INVALID_USER_TABLES[fault], tmp_path / "users.parquet")
    with pytest.raises(SchemaError):
        Database(spark, tmp_path)["users"]


@pytest.mark.parametrize("fault", INVALID_USER_TABLES)
def test_verify_detects_invalid_file_among_valid_files(spark, tmp_path, fault):
    table_dir = tmp_path / "an export" / "users.parquet"
    write_rows(table_dir / "a.parquet", "users", [(1, "Ivo")])
    write_rows(table_dir / "c.parquet", "users", [(2, None)])
    assert Database(spark, table_dir.parent).verify("users").count() == 2
    pq.write_table(INVALID_USER_TABLES[fault], table_dir / "b.parquet")
    with pytest.raises(SchemaError):
        Database(spark, table_dir.parent).verify("users")


def test_verify_avoids_per_file_jobs_and_distinguishes_null_from_missing_columns(
    spark, tmp_path
):
    table_dir = tmp_path / "book_loans.parquet"
    for index in range(30):
        write_rows(
            table_dir / f"{index}.parquet",
            "book_loans",
            [(index, None, None, None, None)],
        )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "verify")
    Database(spark, tmp_path).verify("book_loans")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("verify")) < 15

    without_due_date = pq.read_table(table_dir / "0.parquet").drop_columns("due_date")
    pq.write_table(without_due_date, table_dir / "undated.parquet")
    with pytest.raises(SchemaError, match="undated.parquet: due_date"):
        Database(spark, tmp_path).verify("book_loans")


def test_scanned_tables_can_be_queried_by_name(spark, export):
    scan_table(spark, export(users=[(1, "Ana"), (2, "Ivo")]))
    assert spark.sql("SELECT max(user_name) FROM users").first()[0] == "Ivo"


def test_table_resolves_to_first_directory_containing_it(spark, export, output):
    source = export(users=[(1, "Ana")], genders=[(1, "Male")])
    working_copy = Database(spark, source).working_copy("users", output)
    working_copy.append(spark.sql("SELECT 'Ivo' AS user_name, 2 AS user_id"))
    layered_db = Database(spark, output, source)
    assert_same_rows(layered_db["users"], [(1, "Ana"), (2, "Ivo")])
    assert_same_rows(layered_db["genders"], [(1, "Male")])
    assert Database(spark, source)["users"].count() == 1
    with pytest.raises(FileNotFoundError):
        Database(spark, output)["genders"]


def test_parent_tables_have_lower_dependency_level():
    levels = {
        name: index
        for index, names in enumerate(group_by_dependency_level())
        for name in names
    }
    assert set(levels) == set(TABLES)
    for table in TABLES.values():
        assert all(
            levels[column.parent] < levels[table.name] for column in table.references
        )


def test_append_is_idempotent_per_batch_id(spark, output):
    OutputTable(spark, output).append(spark.range(2), "first")
    OutputTable(spark, output).append(spark.range(5, 9), "first")
    OutputTable(spark, output).append(spark.range(2, 3), "second")
    assert ids(OutputTable(spark, output)) == [0, 1, 2]


def test_append_rejects_extra_columns(spark, output):
    OutputTable(spark, output).append(spark.range(1))
    with pytest.raises(SchemaError, match="fee"):
        OutputTable(spark, output).append(spark.range(1).withColumn("fee", F.lit(40)))


def test_failed_write_leaves_table_unchanged(spark, output):
    OutputTable(spark, output).replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        OutputTable(spark, output).replace(failing_df)
    assert ids(OutputTable(spark, output)) == [0, 1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, output):
    table = OutputTable(spark, output)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    assert ids(table) == [10, 11]
    assert_same_rows(snapshot_df, [(0,), (1,)])


def test_concurrent_write_is_rejected(spark, output):
    first_writer = OutputTable(spark, output)
    second_writer = OutputTable(spark, output)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5, 6))
    assert ids(OutputTable(spark, output)) == [0]


def test_partition_overwrite_can_clear_a_partition_and_preserves_others(spark, output):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    publish(
        spark.createDataFrame(zip([1, 2, 3], days), "id long, day date"), output, "day"
    )
    publish(
        spark.createDataFrame([(7, days[0])], "id long, day date"),
        output,
        "day",
        days[:2],
    )
    assert_same_rows(spark.read.parquet(output), [(7, days[0]), (3, days[2])])


def test_compaction_bounds_table_metadata_and_preserves_idempotency(
    spark, output, monkeypatch
):
    monkeypatch.setattr("lendlake.sources.output.FOLDERS_PER_TIER", 3)
    for index in [*range(28), 0, 26]:
        OutputTable(spark, output).append(
            spark.range(index, index + 1, 1, 1), f"batch-{index}"
        )
    table = OutputTable(spark, output)
    assert ids(table) == list(range(28))
    assert (len(table.locations), len(table.arrivals()), table.batches) == (
        2,
        28,
        ["batch-27"],
    )
    assert (
        max(path.stat().st_size for path in Path(output).glob("_manifests/*.json"))
        < 700
    )


def test_keyed_totals_are_correct_after_replays_deletes_and_compaction(spark, output):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, output, ["key"], compact_after=2)

    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, total long")

    open_table().accumulate(make_df(("a", 1), (None, 1), ("b", 1)), "one")
    open_table().accumulate(make_df((None, 2), ("c", 2)), "two")
    open_table().upsert(make_df(("a", 10)), "three", removed=make_df(("b", 1)))
    open_table().accumulate(make_df((None, 2), ("c", 2)), "two")
    open_table().accumulate(make_df(("a", 5), ("b", 5)), "four")
    assert_same_rows(
        KeyedTable(spark, output).read(), [("a", 15), ("b", 5), ("c", 2), (None, 3)]
    )


def test_scratch_space_is_created_in_shared_folder_and_cleaned_up(spark):
    shared_dir = Path(get_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
