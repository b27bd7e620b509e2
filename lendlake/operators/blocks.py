"""Partitioned integer tables for iterative algorithms that scan the same rows many times.

Spark caches and shuffles them as compressed NumPy columns. Each row takes only a few bytes, and
co-partitioned tables can be combined partition by partition without another shuffle.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFERED_BATCHES = 100
_SHAPE_BYTES = 16

# An int64 array of shape (columns, rows), so ``a, b = table`` unpacks the columns.
Table = np.ndarray
# Returns an integer per row. That value modulo the number of blocks is the row's block id.
Partitioner = Callable[[Table], np.ndarray]


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each id."""
    return (
        (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    ).view(np.int64)


def by_first_column(table: Table) -> np.ndarray:
    return hash_ids(table[0])


@dataclass(frozen=True)
class Blocks:
    """A table in ``count`` partitions. ``pieces`` is an RDD of ``(block_id, (name, data))``."""

    pieces: RDD
    name: bytes
    count: int

    @staticmethod
    def of(
        df: DataFrame, num_blocks: int, partitioner: Partitioner = by_first_column
    ) -> "Blocks":
        """Partition a non-empty DataFrame of non-null bigint columns into blocks."""
        name = uuid4().bytes

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
                table = np.stack(
                    [column.to_numpy() for column in pa.Table.from_batches(buffered)]
                )
                for block_id, part in enumerate(
                    _partition_table(table, partitioner, num_blocks)
                ):
                    yield pa.record_batch(
                        {"block": [block_id], "data": [_serialize_table(part)]}
                    )

        serialized = df.mapInArrow(partition_batches, "block long, data binary").rdd
        pieces = serialized.map(lambda row: (row.block, (name, bytes(row.data))))
        return Blocks(pieces.partitionBy(num_blocks), name, num_blocks)

    def deal(self, partitioner: Partitioner = by_first_column) -> "Blocks":
        """Repartition the rows using ``partitioner``."""
        name, num_blocks = uuid4().bytes, self.count

        def partition_pieces(pieces: Iterator) -> Iterator:
            for source_block_id, (_, data) in pieces:
                for block_id, part in enumerate(
                    _partition_table(_deserialize_table(data), partitioner, num_blocks)
                ):
                    # Always emit to the source block so that an empty block keeps its column count.
                    if part.size or block_id == source_block_id:
                        yield block_id, (name, _serialize_table(part))

        return Blocks(
            self.pieces.mapPartitions(partition_pieces).partitionBy(num_blocks),
            name,
            num_blocks,
        )

    def map(self, func: Callable[..., Table], *others: "Blocks") -> "Blocks":
        """Apply ``func`` to each block, with the matching blocks of ``others`` as extra arguments."""
        name = uuid4().bytes
        input_names = [table.name for table in (self, *others)]

        def map_partition(pieces: Iterator) -> Iterator:
            blocks = defaultdict(lambda: defaultdict(list))
            for block_id, (source, data) in pieces:
                blocks[block_id][source].append(data)
            for block_id, data_by_source in blocks.items():
                tables = (
                    np.hstack(
                        [_deserialize_table(data) for data in data_by_source[source]]
                    )
                    for source in input_names
                )
                yield block_id, (name, _serialize_table(func(*tables)))

        # A union of co-partitioned RDDs preserves their partitioning.
        unioned = reduce(RDD.union, (table.pieces for table in (self, *others)))
        return Blocks(
            unioned.mapPartitions(map_partition, preservesPartitioning=True),
            name,
            self.count,
        )

    def total(self, func: Callable[[Table], np.ndarray]) -> np.ndarray:
        """Sum the results of ``func`` over all blocks. Expects blocks produced by ``map``."""
        return (
            self.pieces.values()
            .map(lambda piece: func(_deserialize_table(piece[1])))
            .sum()
        )

    def persist(self) -> "Blocks":
        self.pieces.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        if self.pieces.is_cached:
            self.pieces.unpersist()

    def rows(self, spark: SparkSession, *columns: str) -> DataFrame:
        """Convert the leading columns to a DataFrame with the given column names."""

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch["data"]:
                    yield pa.record_batch(
                        dict(zip(columns, _deserialize_table(data.as_py())))
                    )

        serialized = spark.createDataFrame(
            self.pieces.values(), "name binary, data binary"
        )
        return serialized.mapInArrow(
            deserialize_batches, ", ".join(f"{column} long" for column in columns)
        )


def _partition_table(
    table: Table, partitioner: Partitioner, num_blocks: int
) -> list[Table]:
    block_ids = (partitioner(table) % num_blocks).astype(np.min_scalar_type(num_blocks))
    ends = np.cumsum(np.bincount(block_ids, minlength=num_blocks))
    return np.split(
        table.take(np.argsort(block_ids, kind="stable"), axis=1), ends[:-1], axis=1
    )


def _serialize_table(table: Table) -> bytes:
    """Byte-shuffle and compress a table. High bytes rarely vary, so they compress well together."""
    byte_planes = (
        np.ascontiguousarray(table, np.int64).reshape(-1, 1).view(np.uint8).T.tobytes()
    )
    return np.array(table.shape, np.int64).tobytes() + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _deserialize_table(data: bytes) -> Table:
    shape = np.frombuffer(data[:_SHAPE_BYTES], np.int64)
    byte_planes = np.frombuffer(
        pa.decompress(data[_SHAPE_BYTES:], 8 * shape.prod(), "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(shape)
