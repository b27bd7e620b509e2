"""Ranking and row numbering without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendlake.operators.joins import repartition_for_fanout

# Numbering is hierarchical: 2^16 ids per block, 2^24 blocks per section and at most 2^24 sections.
# These sizes bound every window partition, however many rows a group has.
_BLOCK_BITS = 16
_SECTION_BITS = 40


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based position in ``rank_col``.

    Because the limit is a literal, Spark applies it inside every input partition before the
    shuffle (for ``k`` up to 1000), so a large group shuffles at most ``k`` rows per partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def id_block(unique_id: Column | str) -> Column:
    """Bucket ids into contiguous blocks small enough for one task."""
    return F.shiftright(unique_id, _BLOCK_BITS)


def number_rows(
    rows: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    output_col: str = "number",
) -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... like ``row_number``, for groups of any size.

    Rows are sorted ascending by ``order_cols``. The last must be a bigint that is unique within
    a group, the others should have low cardinality, and no group or order column may be null.
    The result is deterministic and independent of partitioning or sampling, so a retried task
    produces the same numbers. ``rows`` is read twice.
    """
    *leading_cols, unique_id = order_cols
    # Nullable join keys would add different null filters to each branch, preventing shuffle reuse.
    non_null_id = F.coalesce(unique_id, F.lit(0))
    bucketed = rows.withColumns(
        {
            "_section": F.shiftright(non_null_id, _SECTION_BITS),
            "_block": id_block(non_null_id),
        }
    )
    section_keys = [*group_cols, *leading_cols, "_section"]
    block_keys = [*section_keys, "_block"]

    blocks = bucketed.groupBy(*block_keys).agg(F.count("*").alias("_rows"))
    blocks = blocks.withColumn(
        "_in_section", _count_preceding_rows(section_keys, ["_block"])
    )
    # Derive section sizes from the running sum to reuse its shuffle.
    sections = blocks.groupBy(*section_keys).agg(
        F.max(F.expr("_in_section + _rows")).alias("_rows")
    )
    offsets = blocks.drop("_rows").join(
        sections.select(
            *section_keys,
            _count_preceding_rows(group_cols, [*leading_cols, "_section"]).alias(
                "_in_group"
            )
        ),
        section_keys,
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(unique_id)
    )
    position = F.col("_in_group") + F.col("_in_section") + block_row_number
    return bucketed.join(offsets, block_keys).select(
        *rows.columns, position.alias(output_col)
    )


def expand_range(
    rows: DataFrame, first: Column, last: Column, output_col: str = "number"
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` through ``last`` inclusive.

    Requires ``first <= last``. Ranges are split into blocks and repartitioned before they are
    exploded, so they can be of any length.
    """
    block_size = 2**_BLOCK_BITS
    block_starts = F.explode(F.sequence(first.cast("long"), last, F.lit(block_size)))
    blocks = repartition_for_fanout(
        rows.select("*", block_starts.alias("_start"), last.alias("_last"))
    )
    numbers = F.sequence("_start", F.least(F.col("_start") + block_size - 1, "_last"))
    return blocks.select(*rows.columns, F.explode(numbers).alias(output_col))


def _count_preceding_rows(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    return F.zeroifnull(
        F.sum("_rows").over(preceding_rows_window(partition_cols, order_cols))
    )
