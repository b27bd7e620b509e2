"""Checkpoint directory for long-running jobs, so completed tables survive application restarts."""

import hashlib
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.errors import ConcurrentWriteError, SourceChangedError
from lendlake.sources import files


class RunFolder:
    """A directory of named Parquet tables, each committed atomically.

    Stores a fingerprint of the files in ``sources`` on first use, and raises
    ``SourceChangedError`` if reopened with different files.
    """

    def __init__(self, spark: SparkSession, path: str, sources: Sequence[str]):
        self._spark = spark
        self._path = path
        marker_path = f"{path}/_sources"
        fingerprint = _fingerprint_sources(spark, sources)
        if not files.exists(spark, marker_path):
            files.create_text_file_atomically(spark, marker_path, fingerprint)
        if files.read_text(spark, marker_path) != fingerprint:
            raise SourceChangedError(
                f"{path} was started on other tables; use a new folder"
            )

    def table(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the named table, calling ``build_df`` to create it only if it does not exist yet."""
        path = f"{self._path}/{name}"
        if not files.exists(self._spark, path):
            staging_path = f"{self._path}/_drafts/{uuid4().hex}"
            build_df().write.parquet(staging_path)
            if not files.rename_if_absent(self._spark, staging_path, path):
                raise ConcurrentWriteError(f"{path} was written by another run")
        return self._spark.read.parquet(path)


def _fingerprint_sources(spark: SparkSession, sources: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the source files without opening them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([*sources])
    )
    file_hash = F.xxhash64("path", "length", "modificationTime")
    file_count, combined_hash = listing.agg(F.count("*"), F.bit_xor(file_hash)).first()
    return hashlib.sha256(f"{file_count} {combined_hash}".encode()).hexdigest()
