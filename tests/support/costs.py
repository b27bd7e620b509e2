"""Capture Spark stage metrics and physical plans for performance tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@dataclass(frozen=True)
class StageMetrics:
    tasks: int
    rows_received: int
    rows_shuffled: int
    bytes_shuffled: int
    rows_written: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list filled on exit with metrics for stages run by any thread during the block."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    start_stage_id = _probe_next_stage_id(spark)
    yield stages
    for stage_id in range(start_stage_id + 1, _probe_next_stage_id(spark)):
        # Spark quickly evicts skipped stages from its status store.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = sc.statusStore().lastStageAttempt(stage_id)
        stages.append(
            StageMetrics(
                stage.numCompleteTasks(),
                stage.shuffleReadRecords(),
                stage.shuffleWriteRecords(),
                stage.shuffleWriteBytes(),
                stage.outputRecords(),
            )
        )


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def _probe_next_stage_id(spark: SparkSession) -> int:
    """Run a single-stage job and return its stage ID."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    spark.range(0, 1, 1, 1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = sc.statusTracker().getJobIdsForGroup(group_id)
    return sc.statusTracker().getJobInfo(job_id).stageIds[0]
