"""Test that the initial load writes each row once, to its target table or to quarantine."""

from datetime import date

from lendlake.operators.constraints import has_duplicate_ids
from lendlake.plans.loading.initial import create_and_load_database
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.costs import stages_run


def test_loans_are_written_once(spark, export):
    day = date(2023, 1, 1)
    source = export(
        users=[(member, "Reader") for member in range(20)],
        book_instances=[(instance_id, None, None, "c") for instance_id in range(10)],
        book_loans=[
            (loan_id, loan_id % 11, loan_id % 21, day, day) for loan_id in range(3000)
        ],
    )
    with stages_run(spark) as stages:
        summary = create_and_load_database(spark, source)
    assert_same_rows(summary, run_reference_sql(create_and_load_database, source))
    assert 3000 < sum(stage.rows_written for stage in stages) < 3100


def test_only_equal_non_null_ids_are_duplicates(spark):
    ids = [None, None, -(2**63), -64, -1, 0, 63, 64, 2**63 - 1]
    assert not has_duplicate_ids(spark.createDataFrame(zip(ids), "id long"), "id")
    assert has_duplicate_ids(spark.createDataFrame(zip([*ids, -1]), "id long"), "id")
