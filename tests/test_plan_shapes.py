"""Tests for the physical plan properties that jobs rely on to scale."""

import inspect
import re

import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from lendlake.jobs import all_jobs
from lendlake.operators import graph
from lendlake.operators.joins import skew_join

JOBS = all_jobs()
READ_ONLY_PACKAGES = ("reports", "variants", "audits", "lending", "circulation")
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[2] in READ_ONLY_PACKAGES
    and "output" not in inspect.signature(job).parameters
]
CHECKPOINTING_JOBS = [
    "retype_column",
    "drop_column",
    "add_columns",
    "merge_duplicate_books",
    "coauthor_groups",
]
GLOBAL_WINDOW_PATTERN = r"Window .*\n(.*(Sort|WindowGroupLimit) .*\n)*.*SinglePartition"


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large data: no auto-broadcast and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_join_forced_broadcast_python_udf_or_global_window(
    large, sample, capsys, name
):
    plan = get_query_plan(JOBS[name](large, sample), capsys)
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas", plan)
    assert not re.search(GLOBAL_WINDOW_PATTERN, plan)


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every Parquet write, including checkpoints."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df, capsys))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.mark.parametrize("name", CHECKPOINTING_JOBS)
def test_checkpoint_plans_have_no_cross_join_broadcast_or_global_window(
    large, awkward, written_plans, name
):
    JOBS[name](large, awkward)
    assert written_plans
    for plan in written_plans:
        assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
        assert not re.search(GLOBAL_WINDOW_PATTERN, plan)


def test_page_rank_salts_hubs_and_shuffles_links_only_once(
    spark, written_plans, monkeypatch
):
    monkeypatch.setattr(graph, "_LINKS_PER_LANE", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = [(item, 0) for item in range(15)] + [
        (item, n) for n in range(10, 30) for item in (0, n)
    ]
    ranks_df = graph.page_rank(
        session.createDataFrame(links, "item long, group long"), 0.5, 1e-4
    )

    incidence = np.zeros((30, 30))
    incidence[tuple(zip(*links))] = 1
    adjacency = incidence @ incidence.T * (1 - np.eye(30))
    expected = np.linalg.solve(
        np.eye(30) - 0.5 * adjacency / adjacency.sum(axis=0), np.ones(30)
    )
    assert [rank for _, rank in sorted(ranks_df.collect())] == pytest.approx(
        expected, rel=1e-3
    )
    plans = [plan for plan in written_plans if "InMemoryTableScan" in plan]
    assert plans
    assert not re.search(
        r"Exchange .*\n(.*(Filter|Project) .*\n)*.*InMemoryTable", "".join(plans)
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "monthly_book_loans",
            "GreaterThanOrEqual(loan_date,2023-12-01)",
            "instance_id loan_date",
        ),
        (
            "current_borrowers",
            "GreaterThanOrEqual(due_date,2023-12-15)",
            "user_id due_date",
        ),
        (
            "member_debts",
            "LessThan(due_date,2023-12-15)",
            "instance_id user_id due_date",
        ),
        (
            "high_demand_titles",
            "GreaterThanOrEqual(due_date,2023-12-15)",
            "instance_id due_date",
        ),
    ],
)
def test_loan_scan_uses_filter_pushdown_and_column_pruning(
    large, sample, capsys, name, pushed, columns
):
    [scan] = re.findall(
        "FileScan.*book_loans.*", get_query_plan(JOBS[name](large, sample), capsys)
    )
    assert pushed in scan
    assert re.findall(r"(\w+):", scan.split("ReadSchema:")[1]) == columns.split()


@pytest.mark.parametrize(
    "name",
    [
        "nth_book",
        "country_second_book",
        "enforce_loan_limit",
        "admit_loans_three_at_a_time",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(large, sample, capsys, name):
    assert re.search(
        "WindowGroupLimit .*Partial", get_query_plan(JOBS[name](large, sample), capsys)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_two_aggregations(large, capsys, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = large.range(0, 300_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("load")
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key", how)
    digests_df = joined_df.groupBy("key").agg(
        F.max(F.hash(*joined_df.columns)).alias("digest")
    )
    result_df = digests_df.agg(F.count("digest"))
    assert result_df.collect()[0][0] == 200_001
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_rollup_scans_loans_once(large, sample, capsys):
    plan = get_query_plan(JOBS["circulation_rollup"](large, sample), capsys)
    assert len(re.findall("FileScan.*book_loans", plan)) == 1
