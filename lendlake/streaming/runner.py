"""Read a table's files as a stream and process each micro-batch with ``foreachBatch``."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.errors import SourceChangedError
from lendlake.operators.joins import union_all
from lendlake.sources import files
from lendlake.sources.conformance import validate_first_file_schema
from lendlake.sources.database import Database
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import get_declared_schema
from lendlake.sources.scratch import Scratch

# Deduplication state never expires, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pacing:
    """Micro-batch size limits and trigger settings.

    Without an ``interval`` such as "30 seconds", a job processes the available data and returns.
    With one, it runs until its query is stopped. ``max_files`` overrides ``max_bytes``.
    """

    max_bytes: int = 64 * 2**30
    max_files: int | None = None
    interval: str | None = None


def read_stream(db: Database, table_name: str, pacing: Pacing) -> DataFrame:
    """Stream a table or feed from an export (possibly a growing directory) or a job's output.

    For a job's output, a run only sees the data committed before the run starts.
    """
    location = db.locate(table_name)
    schema = get_declared_schema(table_name)
    if not isinstance(location, OutputTable):
        validate_first_file_schema(db.spark, location, schema)
        return _read_file_stream(
            db.spark, _to_streamable_path(db.spark, location), schema, pacing
        )
    if pacing.interval:
        raise ValueError(
            f"{location.path} is written by a job; run again instead of at an interval"
        )
    paths = [_to_streamable_path(db.spark, path) for path in location.inherited]
    paths.append(
        f"{location.data_path}/{{{','.join(location.arrivals() or ['none'])}}}"
    )
    return union_all(
        _read_file_stream(db.spark, path, location.schema, pacing) for path in paths
    )


def require_same_table(db: Database, table_name: str, checkpoint: str) -> None:
    """Record the checkpoint's source table and raise ``SourceChangedError`` if it has changed.

    Resuming on a different or rewritten table would double-count rows.
    """
    location = db.locate(table_name)
    marker_path = f"{checkpoint}.source"
    if isinstance(location, OutputTable):
        source_id = f"{location.path} since version {location.base_version}"
    else:
        source_id = files.qualify_path(db.spark, location)
    if not files.exists(db.spark, marker_path):
        files.create_text_file_atomically(db.spark, marker_path, source_id)
    elif (stored_id := files.read_text(db.spark, marker_path)) != source_id:
        raise SourceChangedError(
            f"The stream has counted {stored_id}, not {source_id}; use a new folder"
        )


def _to_streamable_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to an equivalent glob, as the file source rejects single-file paths."""
    return path if files.is_folder(spark, path) else re.sub(r".$", r"[\g<0>]", path)


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, pacing: Pacing
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pacing.max_files:
        reader = reader.option("maxFilesPerTrigger", pacing.max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", pacing.max_bytes)
    return reader.parquet(path).select(*schema.names)


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    pacing: Pacing,
) -> None:
    """Call ``handler(batch_df, batch_name)`` for each micro-batch; replays reuse the same name.

    Each batch is materialized first. This runs the stream's stateful operators exactly once per
    batch and lets the handler reread the data with adaptive query execution, which Spark
    disables in stateful streams.
    """
    spark = stream.sparkSession
    has_processed_batch = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_processed_batch
        with Scratch(spark) as scratch:
            handler(scratch.save(batch_df), f"micro-batch-{batch_id}")
        has_processed_batch = True

    trigger = (
        {"processingTime": pacing.interval}
        if pacing.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    with _default_settings(spark, _STATE_SETTINGS):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not has_processed_batch:
        # Process an empty batch so the job creates its output tables even without input.
        handler(spark.read.schema(stream.schema).parquet(), "no-input")


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
