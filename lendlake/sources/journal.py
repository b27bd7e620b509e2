"""A write-ahead log that keeps multiple output tables consistent across restarts.

A job with multiple outputs first commits its decisions to a journal, then derives the other tables
from it batch by batch. If the job is interrupted, the next run replays the committed decisions
instead of recomputing them against partially updated tables.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.keyed import KeyedTable
from lendlake.sources.output import OutputTable


class Journal(OutputTable):
    """An append-only table of numbered batches. Apply each batch before recording the next."""

    def record(self, df: DataFrame) -> None:
        self.append(df, f"{self.path.rpartition('/')[2]}-{self.version + 1}")

    def unrecorded(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is not in the journal. Increasing keys prune most old batches."""
        if not self.exists:
            return df
        recent_entries = self.read().filter(
            F.col(key) >= df.select(F.min(key)).scalar()
        )
        return df.join(recent_entries, key, "left_anti")

    def pending(
        self, target: OutputTable | KeyedTable
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and rows of the latest batch if it has not been applied to the target."""
        return (
            (batch, self.read_batch(batch))
            for batch in self.batches
            if not target.has(batch)
        )

    def forward(
        self, target: OutputTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to any pending batch and append the result to the target."""
        for batch, df in self.pending(target):
            target.append(transform(df), batch)
