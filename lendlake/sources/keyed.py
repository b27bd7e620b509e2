"""An output table that supports upserts by key, for incremental jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources.output import OutputTable
from lendlake.sources.scratch import Scratch

_REVISION = "_revision"
_REMOVED = "_removed"


class KeyedTable:
    """A merge-on-read change log that exposes the latest row per key, with null-safe key matching.

    Each batch writes only the changed rows. Every ``compact_after`` batches, the log is compacted
    into a single snapshot to limit read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_after: int = 16,
    ):
        """``keys`` are stored in the table metadata, so they are required only for a new table."""
        self._log = OutputTable(spark, path)
        self._compact_after = compact_after
        self.keys = list(keys or self._log.read().schema[_REVISION].metadata["keys"])

    @property
    def exists(self) -> bool:
        return self._log.exists

    @property
    def batches(self) -> list[str]:
        return self._log.batches

    @property
    def locations(self) -> list[str]:
        """The Parquet folders of the change log."""
        return self._log.locations

    def has(self, batch: str) -> bool:
        return self._log.has(batch)

    def read(self) -> DataFrame:
        return self._current(self._log.read())

    def logged_rows(self, recency_filter: Column) -> int:
        """Count matching log rows: an upper bound on current matches, without shuffling rows."""
        return self._log.read().filter(recency_filter).count()

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows upserted by a batch."""
        return _drop_tombstones(self._log.read_batch(batch))

    def read_matching(
        self, other: DataFrame, on: Sequence[str], recency_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match ``other`` on the given subset of key columns.

        ``recency_filter`` prunes old data from the scan. Once it matches a row, it must also match
        every later revision of that row.
        """
        log = (
            self._log.read()
            if recency_filter is None
            else self._log.read().filter(recency_filter)
        )
        lookup_keys = other.select(
            *(F.col(key).alias(f"_{key}") for key in on)
        ).distinct()
        join_conditions = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in on]
        return self._current(log.join(lookup_keys, join_conditions, "left_semi"))

    def upsert(
        self, df: DataFrame, batch: str, removed: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete ``removed``. Idempotent per batch name."""
        changes = df.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            changes = changes.unionByName(removed.withColumn(_REMOVED, F.lit(True)))
        self._log.append(self._stamped(changes, self._log.version + 1), batch)
        if self._log.version - self._log.base_version >= self._compact_after:
            self.compact()

    def accumulate(
        self,
        deltas: DataFrame,
        batch: str,
        recency_filter: Column | None = None,
        **aggs: Column,
    ) -> None:
        """Add ``deltas`` (one row per key) to the totals; ``aggs`` overrides the sum per column."""
        if not self.exists:
            self.upsert(deltas, batch)
            return
        value_columns = deltas.drop(*self.keys).columns
        agg_exprs = [aggs.get(name, F.sum(name)).alias(name) for name in value_columns]
        with Scratch(deltas.sparkSession) as scratch:
            deltas = scratch.save(deltas)
            combined = deltas.unionByName(
                self.read_matching(deltas, self.keys, recency_filter)
            )
            self.upsert(combined.groupBy(*self.keys).agg(*agg_exprs), batch)

    def compact(self) -> None:
        """Rewrite the log as one snapshot of the current rows."""
        self._log.replace(
            self._stamped(self.read().withColumn(_REMOVED, F.lit(False)), 0)
        )

    def _stamped(self, changes: DataFrame, revision: int) -> DataFrame:
        return changes.select(
            "*", F.lit(revision).alias(_REVISION, metadata={"keys": self.keys})
        )

    def _current(self, log: DataFrame) -> DataFrame:
        if len(self.locations) > 1:
            revision_window = Window.partitionBy(*self.keys).orderBy(F.desc(_REVISION))
            ranked = log.withColumn(_REVISION, F.row_number().over(revision_window))
            log = ranked.filter(F.col(_REVISION) == 1)
        return _drop_tombstones(log)


def _drop_tombstones(log: DataFrame) -> DataFrame:
    return log.filter(~F.col(_REMOVED)).drop(_REMOVED, _REVISION)
