"""Scratch storage in the cluster's shared checkpoint folder.

Materializing intermediate results as Parquet protects them from executor loss, truncates the
lineage of iterative jobs and gives the optimizer accurate size statistics for downstream joins.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


class Scratch:
    """A private folder for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = files.locate(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def save(self, df: DataFrame) -> DataFrame:
        """Eagerly write the DataFrame to Parquet and read it back."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet. The files are kept so lazy results can still read them."""
    return Scratch(df.sparkSession).save(df)
