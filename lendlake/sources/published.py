"""Publish results as plain folders that any downstream tool can read.

Each result is written to a staging folder and then renamed into place, so readers see a complete
version or, briefly, no data. The previous version is archived in a sibling ``_superseded`` folder.
"""

from collections.abc import Callable, Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendlake.errors import ConcurrentWriteError
from lendlake.sources import files


def publish(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    only: Iterable | None = None,
) -> DataFrame:
    """Overwrite ``path`` with the DataFrame and read it back.

    If ``only`` is given, overwrite just the partitions with those date or numeric values,
    clearing any that have no new rows.
    """
    spark = df.sparkSession
    partitions = None if only is None else {f"{partition_by}={value}" for value in only}
    replace_folder(
        spark, path, partial(df.write.parquet, partitionBy=partition_by), partitions
    )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_folder(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    partitions: set[str] | None = None,
) -> None:
    """Call ``write`` on a staging folder, then move it, or only ``partitions``, to ``path``."""
    run_id = uuid4().hex
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    staging_path = f"{parent}/_drafts/{name}-{run_id}"
    archive_path = f"{parent}/_superseded/{name}-{run_id}"
    write(staging_path)
    full_overwrite = partitions is None or not files.exists(spark, path)
    for suffix in (
        [""] if full_overwrite else [f"/{partition}" for partition in partitions]
    ):
        _move(spark, f"{parent}/{name}{suffix}", archive_path + suffix)
        _move(spark, staging_path + suffix, f"{parent}/{name}{suffix}")


def _move(spark: SparkSession, path: str, new_path: str) -> None:
    if files.exists(spark, path):
        file_system, hadoop_path = files.locate(spark, new_path)
        file_system.mkdirs(hadoop_path.getParent())
        if not files.rename_if_absent(spark, path, new_path):
            raise ConcurrentWriteError(f"{new_path} was written by another writer")
