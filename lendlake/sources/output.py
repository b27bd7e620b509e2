"""Output tables with atomic commits, so jobs can be safely interrupted and rerun.

Every write goes to a new folder and is then committed by a versioned manifest listing the table's
current folders. Readers use the latest manifest, so they never see a partial write, and no file is
ever overwritten or deleted. Data is stored in a folder that Parquet readers ignore, so reading the
table path directly fails instead of mixing versions. A single writer per table is assumed.

    <table>/_manifests/0000000002.json
    <table>/_data/write=<id>/part-*.parquet

Passing a batch name makes a write idempotent. Batch names of the form ``<series>: <label>`` or
``<series>-<increasing number>`` belong to a series, and the manifest keeps only the latest of each.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.errors import ConcurrentWriteError, SchemaError
from lendlake.sources import files

# Tiered compaction threshold: this many folders are merged into one folder in the next tier. After
# n batches, a table has O(log n) folders and each row has been rewritten O(log n) times.
FOLDERS_PER_TIER = 8


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    # The compaction tier of each folder written by this table, oldest first.
    folders: dict[str, int] = field(default_factory=dict)
    # Absolute paths of the source data that a working copy was shallow cloned from.
    inherited: list[str] = field(default_factory=list)
    # The folder written for the latest batch of each series.
    batches: dict[str, str] = field(default_factory=dict)
    # The version of the last full overwrite, and the folder of new rows added by this version.
    base: int = 1
    added: str | None = None


class OutputTable:
    """A job's output table. Each instance sees the snapshot it opened plus its own writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.data_path = f"{self.path}/_data"
        self._manifest = self._read_manifest(self._newest_version())

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        return self._manifest.version

    @property
    def base_version(self) -> int:
        """The version since which the table has been append-only."""
        return self._manifest.base

    @property
    def batches(self) -> list[str]:
        """The name of the latest batch of each series."""
        return list(self._manifest.batches)

    @property
    def inherited(self) -> list[str]:
        return self._manifest.inherited

    @property
    def locations(self) -> list[str]:
        """The Parquet folders of the current snapshot, for external readers."""
        return [*self.inherited, *map(self._absolute, self._manifest.folders)]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(
                f"No complete table has been written to {self.path}"
            )
        return StructType.fromJson(self._manifest.schema)

    def has(self, batch: str | None) -> bool:
        """Return whether the batch, or a later one in its numbered series, has been committed."""
        if batch is None or batch in self.batches:
            return batch is not None
        series, batch_number = _parse_batch_name(batch)
        latest_number = dict(map(_parse_batch_name, self.batches)).get(series)
        return (
            None not in (batch_number, latest_number) and batch_number <= latest_number
        )

    def read(self) -> DataFrame:
        rows = self._scan(self._manifest.folders)
        # Read each inherited location separately, since it may have its own partition layout.
        for location in self.inherited:
            inherited = self.spark.read.schema(rows.schema).parquet(location)
            rows = rows.union(inherited.select(*rows.columns))
        return rows

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows of a batch, which must be the latest in its series."""
        return self._scan([self._manifest.batches[batch]])

    def arrivals(self) -> list[str]:
        """List the pre-compaction folders added to ``data_path`` from the base version onward."""
        manifests = map(self._read_manifest, range(self.base_version, self.version + 1))
        return [manifest.added for manifest in manifests if manifest.added]

    def inherit(self, locations: Iterable[str], schema: StructType) -> None:
        """Initialize as a shallow clone of existing Parquet data, which must not change later."""
        inherited = [files.qualify_path(self.spark, location) for location in locations]
        self._commit(schema=schema.jsonValue(), inherited=inherited)

    def redeclare(self, schema: StructType) -> None:
        """Update the constraints on existing columns in a metadata-only commit."""
        self._commit(schema=schema.jsonValue())

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows, casting them to the table's existing schema."""
        if self.has(batch):
            return
        if not self.exists:
            self.replace(rows, batch)
            return
        if extra_columns := set(rows.columns) - set(self.schema.names):
            raise SchemaError(
                f"{self.path} has no column {', '.join(sorted(extra_columns))}"
            )
        folder = self._write(rows.to(self.schema))
        folders = self._merged({**self._manifest.folders, folder: 0})
        self._commit(
            folders=folders, added=folder, batches=self._with_batch(batch, folder)
        )

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table's contents with the given rows."""
        if self.has(batch):
            return
        folder = self._write(rows)
        self._commit(
            schema=rows.schema.toNullable().jsonValue(),
            # Tier -1 is never compacted, so small appends never rewrite the large base snapshot.
            folders={folder: -1},
            inherited=[],
            batches=self._with_batch(batch, folder),
            base=self.version + 1,
            added=folder,
        )

    def _write(self, rows: DataFrame) -> str:
        folder = f"write={self.version + 1:06d}-{uuid4().hex[:12]}"
        rows.write.parquet(self._absolute(folder))
        return folder

    def _merged(self, folders: dict[str, int], tier: int = 0) -> dict[str, int]:
        candidates = [
            folder for folder, folder_tier in folders.items() if folder_tier == tier
        ]
        if len(candidates) < FOLDERS_PER_TIER:
            return folders
        compacted_folder = self._write(self._scan(candidates).hint("rebalance"))
        remaining = {
            folder: folder_tier
            for folder, folder_tier in folders.items()
            if folder_tier != tier
        }
        return self._merged({**remaining, compacted_folder: tier + 1}, tier + 1)

    def _with_batch(self, batch: str | None, folder: str) -> dict[str, str]:
        batches = self._manifest.batches
        if batch is None:
            return batches
        other_series = {
            name: batches[name]
            for name in batches
            if _parse_batch_name(name)[0] != _parse_batch_name(batch)[0]
        }
        return {**other_series, batch: folder}

    def _commit(self, added: str | None = None, **changes) -> None:
        manifest = replace(
            self._manifest, version=self.version + 1, added=added, **changes
        )
        text = json.dumps(asdict(manifest), indent=1)
        if not files.create_text_file_atomically(
            self.spark, self._manifest_path(manifest.version), text
        ):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        self._manifest = manifest

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        version, step = 0, 1
        while files.exists(self.spark, self._manifest_path(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step * files.exists(
                self.spark, self._manifest_path(version + step)
            )
        return version

    def _read_manifest(self, version: int) -> _Manifest:
        if version == 0:
            return _Manifest()
        return _Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(version)))
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._absolute, folders)).select(*self.schema.names)

    def _absolute(self, folder: str) -> str:
        return f"{self.data_path}/{folder}"


def _parse_batch_name(batch: str) -> tuple[str, int | None]:
    """Parse a batch name into its series and batch number (``None`` if unnumbered)."""
    if match := re.fullmatch(r"([^:]*?)-(-?\d+)", batch):
        return match[1], int(match[2])
    return batch.partition(":")[0], None
