"""Incrementally maintained row counts and exact distinct member counts per library and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.journal import Journal
from lendlake.sources.keyed import KeyedTable


class ActivitySummary:
    """Incremental activity aggregates per library and period.

    Distinct counts are not additive, but counts of first occurrences are. A journal records each
    batch per library, period and member, and flags members new to that library and period. The
    summary accumulates the journal's batches, so it never rereads earlier input.
    """

    def __init__(self, spark: SparkSession, path: str, period_col: str):
        self._period = period_col
        self._members = Journal(spark, f"{path}_members")
        self._summary = KeyedTable(spark, path, ["library_id", period_col])

    @property
    def batches(self) -> list[str]:
        """The ids of the batches applied to the summary."""
        return self._summary.batches

    def read(self) -> DataFrame:
        """Return ``row_count``, ``member_count`` and ``last_row_id`` per library and period."""
        return self._summary.read()

    def add(self, df: DataFrame, id_col: str, batch_id: str) -> None:
        """Add a batch of new rows with ``library_id``, the period, ``user_id`` and ``id_col``."""
        self.catch_up()
        group_keys = [*self._summary.keys, "user_id"]
        events = df.select(*group_keys, id_col)
        if self._members.exists:
            period_filter = (
                F.col(self._period) >= df.select(F.min(self._period)).scalar()
            )
            existing_members = (
                self._members.read()
                .filter(F.col("is_first") & period_filter)
                .select(*group_keys)
            )
            events = events.unionByName(existing_members, allowMissingColumns=True)
        members = events.groupBy(*group_keys).agg(
            F.count(id_col).alias("row_count"),
            F.max(id_col).alias("last_row_id"),
            (F.col("user_id").isNotNull() & (F.count(id_col) == F.count("*"))).alias(
                "is_first"
            ),
        )
        self._members.append(members.filter(F.col("row_count") > 0), batch_id)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply pending journal batches to the summary, including any from an interrupted run."""
        for batch_id, members in self._members.pending(self._summary):
            deltas = members.groupBy(*self._summary.keys).agg(
                F.sum("row_count").alias("row_count"),
                F.count_if("is_first").alias("member_count"),
                F.max("last_row_id").alias("last_row_id"),
            )
            self._summary.accumulate(deltas, batch_id, last_row_id=F.max("last_row_id"))
