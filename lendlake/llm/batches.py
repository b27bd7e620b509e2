"""Run NumPy code inside Spark tasks on size-bounded slices of Arrow batches."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SLICE_BYTES = 1 << 19
MAX_SLICE_ROWS = 1 << 12

# Each task holds several copies of a batch outside the JVM heap. Spark's default limit of
# 64 MB is intended for narrow rows, which never reach it.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""
    _prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length."""
    _prepare_session(SparkSession.active())

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(apply_to_arrays, return_type)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Map each text to one value. ``func`` receives one slice of non-null texts at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return make_arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(
    sizes: np.ndarray, size_limit: int, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of up to ``max_rows`` rows, each under ``size_limit`` excluding its last row."""
    row_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = find_run_starts(
        row_offsets // size_limit, np.arange(len(sizes)) // max_rows
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_slices(pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - offsets(sizes)[:-1], sizes)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset, and make this package importable by local workers."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (root := str(Path(__file__).resolve().parents[2])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
