"""Best-fit bin packing of chunks into sequences of bounded length, in bulk-synchronous steps.

Each step range-sorts the pending chunks together with the gaps (remaining capacity) of the open
sequences, largest first. Assignment then reduces to bracket matching: a gap opens a bracket, and a
chunk closes the most recent open one, which is the smallest gap it fits in. Chunks competing for a
gap are ordered by rank, and the later one takes the next gap. Nesting depth can be computed from
counts alone, so a single shuffle on depth matches all chunks in parallel. The gaps are then updated
for the next step.

About ten steps give a result within a fraction of a percent of sequential best-fit decreasing.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.frames import Workspace, keep, temp_column_name
from lendlake.operators.joins import union_all
from lendlake.operators.ranking import preceding_rows_window

# A run is a group of equal-sized gaps or equal-sized chunks within one sorted partition.
_RUN_COLUMNS = ["partition", "size", "is_gap"]


def pack_best_fit(
    chunks: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Add each chunk's zero-based ``sequence_id`` and its ``offset`` within that sequence.

    Chunks are laid out contiguously from offset 0. Every row is a chunk, including duplicates, and
    chunks of equal length are assigned in input order. Chunks whose length is null or not between
    1 and ``capacity`` get null in both columns. Existing columns with the output names are
    overwritten. The packing steps shuffle only an ID and a size per chunk.
    """
    id_col = temp_column_name()
    indexed = chunks.drop("sequence_id", "offset")
    indexed = indexed.withColumn(id_col, F.monotonically_increasing_id())
    # Saving requires unique column names, but the input may contain duplicates.
    unique_names = (f"column_{i}" for i in range(len(indexed.columns)))
    indexed = keep(indexed.toDF(*unique_names)).toDF(*indexed.columns)
    sizes = indexed.select(
        F.col(id_col).alias("id"), F.col(length_col).cast("long").alias("size")
    )
    with Workspace(chunks.sparkSession) as scratch:
        assigned = _assign_sequences(
            sizes.filter(F.col("size").between(1, capacity)), capacity, scratch
        )
        offset = F.zeroifnull(
            F.sum("size").over(preceding_rows_window(["sequence_id"], ["id"]))
        )
        placements = keep(assigned.select("id", "sequence_id", offset.alias("offset")))
    return indexed.join(
        placements.withColumnRenamed("id", id_col), id_col, "left"
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` in order and collect their ``offsets`` for each ``sequence_id``."""
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
            F.sort_array(F.collect_list("offset")).alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _StepPlan:
    """Plan for one packing step, derived from the run counts."""

    # One row per run: its first position, its starting depth, the number of brackets opened per
    # gap, and the depth at or below which those brackets are never closed.
    runs: pa.Table
    shortest: int
    new_sequences: int
    per_new_sequence: int
    is_last: bool


def _assign_sequences(
    pending: DataFrame, capacity: int, scratch: Workspace
) -> DataFrame:
    """Assign a ``sequence_id`` to each (``id``, ``size``) row."""
    spark = pending.sparkSession
    gaps, num_sequences = pending.limit(0), 0
    assigned = [gaps.withColumn("sequence_id", F.col("id"))]
    while True:
        sorted_df = scratch.save(_range_sort(pending, gaps))
        runs = sorted_df.groupBy(*_RUN_COLUMNS).agg(
            F.min("position").alias("first"), F.count("*").alias("n")
        )
        plan = _plan_step(runs.toArrow().sort_by("first"), capacity)
        if plan is None:
            break
        matched = scratch.save(_apply_step(sorted_df, plan, num_sequences))
        assigned.append(matched.dropna(subset="sequence_id"))
        if plan.is_last:
            break
        pending = matched.filter(F.col("sequence_id").isNull()).drop("sequence_id")
        capacity_deltas = [
            sorted_df.filter("is_gap").select("id", "size"),
            spark.range(num_sequences, num_sequences + plan.new_sequences).withColumn(
                "size", F.lit(capacity)
            ),
            assigned[-1].select(
                F.col("sequence_id").alias("id"), (-F.col("size")).alias("size")
            ),
        ]
        gaps = union_all(capacity_deltas).groupBy("id").agg(F.sum("size").alias("size"))
        gaps = gaps.filter(F.col("size") >= plan.shortest)
        num_sequences += plan.new_sequences
    return union_all(assigned)


def _range_sort(pending: DataFrame, gaps: DataFrame) -> DataFrame:
    """Sort chunks and gaps and add an increasing ``position``, consecutive within each partition.

    The sort key includes the ID, so a heavily skewed size is spread across many partitions.
    """
    combined = pending.withColumn("is_gap", F.lit(False)).union(
        gaps.withColumn("is_gap", F.lit(True))
    )
    sort_keys = [F.desc("size"), F.desc("is_gap"), F.asc("id")]
    return (
        combined.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("partition", F.spark_partition_id())
        .withColumn("position", F.monotonically_increasing_id())
    )


def _plan_step(runs: pa.Table, capacity: int) -> _StepPlan | None:
    """Plan the next step from prefix sums over the runs, or return None if no chunks remain.

    ``runs`` has at most ``2 * capacity`` rows, plus one per partition.
    """
    sizes, counts, is_gap = (runs[name].to_numpy() for name in ("size", "n", "is_gap"))
    if is_gap.all():
        return None
    max_size = sizes[~is_gap].max()
    min_size = sizes[~is_gap].min()
    # A gap that fits several of the longest chunks accepts that many chunks in one step.
    slots = np.maximum(1, sizes // max_size)
    depths = np.concatenate([[0], np.cumsum(np.where(is_gap, counts * slots, -counts))])
    suffix_min_depths = np.minimum.accumulate(depths[::-1])[::-1]
    unmatched = -np.diff(np.minimum.accumulate(depths))

    # Open enough sequences for the largest size class. Open sequences for shorter chunks only
    # when the total volume shows that they will be needed anyway.
    chunks_per_sequence = capacity // max_size
    min_sequences = (
        unmatched[sizes > capacity // (chunks_per_sequence + 1)].sum()
        / chunks_per_sequence
    )
    max_sequences = unmatched[sizes > max_size // 2].sum() / chunks_per_sequence
    volume = sizes * counts
    volume_bound = (
        volume[~is_gap].sum() - volume[is_gap & (sizes >= min_size)].sum()
    ) / capacity
    new_sequences = math.ceil(min(max_sequences, max(min_sequences, volume_bound)))

    columns = {name: runs[name] for name in (*_RUN_COLUMNS, "first")}
    table = pa.table(
        {
            **columns,
            "depth": depths[:-1],
            "slots": slots,
            "floor": suffix_min_depths[1:],
        }
    )
    is_last = new_sequences * chunks_per_sequence >= unmatched.sum()
    return _StepPlan(
        table, int(min_size), new_sequences, int(chunks_per_sequence), is_last
    )


def _apply_step(sorted_df: DataFrame, plan: _StepPlan, num_sequences: int) -> DataFrame:
    """Return each pending chunk with the ``sequence_id`` assigned in this step, or null if none."""
    rank = F.col("position") - F.col("first")
    slots = F.col("slots")
    top_level = F.col("depth") + (rank + 1) * slots
    gap_levels = F.when(
        top_level > F.col("floor"),
        F.sequence(F.greatest(top_level - slots, "floor") + 1, top_level),
    )
    levels = F.when(F.col("is_gap"), gap_levels).otherwise(
        F.array(F.col("depth") - rank)
    )
    runs = F.broadcast(sorted_df.sparkSession.createDataFrame(plan.runs))
    events = sorted_df.join(runs, _RUN_COLUMNS).withColumn("level", F.explode(levels))

    # Gaps and chunks alternate within a level. Unmatched chunks end up at levels 0, -1, -2, ...
    gap_id = F.lag("id").over(Window.partitionBy("level").orderBy("position"))
    new_sequence_idx = F.expr(f"-level DIV {plan.per_new_sequence}")
    sequence_id = F.coalesce(
        gap_id,
        F.when(new_sequence_idx < plan.new_sequences, num_sequences + new_sequence_idx),
    )
    matched = events.withColumn("sequence_id", sequence_id).filter("NOT is_gap")
    return matched.select("id", "size", "sequence_id")
