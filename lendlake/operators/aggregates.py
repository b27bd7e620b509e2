"""Efficient alternatives to aggregations that are expensive with Spark's built-ins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import repartition_by_size


def concat_sorted(
    df: DataFrame,
    keys: Sequence[str],
    entry: Column,
    separator: str,
    output_column: str,
) -> DataFrame:
    """Concatenate each key's entries into ``output_column`` in code point order, with duplicates.

    Duplicates are pre-aggregated to counts, so only a group's distinct entries are collected and
    the collected array is never larger than the output value.
    """
    entry_counts = df.groupBy(*keys, entry.alias("entry")).agg(
        F.count("*").cast("int").alias("times")
    )
    entries = F.sort_array(F.collect_list(F.struct("entry", "times")))
    repeated = F.flatten(
        F.transform(entries, lambda item: F.array_repeat(item.entry, item.times))
    )
    return entry_counts.groupBy(*keys).agg(
        F.array_join(repeated, separator).alias(output_column)
    )


def cube_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    id_columns: Mapping[str, str],
    num_rows: int | None = None,
) -> DataFrame:
    """Compute ``row_count`` and exact distinct id counts for every cell of a cube in one pass.

    ``id_columns`` maps each output column name to the id column to count.
    ``rolled_up`` is the cell's grouping id. Ids are encoded as bitmaps of 64-bit words, merged
    with bitwise OR. The finest-grained cells are partitioned by word, so subtotals are computed
    locally and only counts are shuffled afterwards; ``DataFrame.cube`` would shuffle every subtotal.
    ``num_rows`` determines the number of partitions and defaults to ``df.count()``.
    """
    num_entries = len(id_columns) * (df.count() if num_rows is None else num_rows)
    num_grouping_sets = 2 ** len(dimensions)
    cell_keys = ["kind", "word", *dimensions]
    unpivoted = df.select(
        *dimensions, F.posexplode(F.array(*id_columns.values())).alias("kind", "id")
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("id", 64).cast("int")
    )
    partitioned = repartition_by_size(
        unpivoted.withColumn("word", F.shiftright("id", 6)), num_entries, *cell_keys
    )
    base_cells = partitioned.groupBy(*cell_keys).agg(
        F.count("*").alias("row_count"), F.bit_or(F.zeroifnull(bit_mask)).alias("bits")
    )
    masked_dimensions = {
        dimension: F.when(F.getbit("rolled_up", F.lit(position)) == 0, F.col(dimension))
        for position, dimension in enumerate(reversed(dimensions))
    }

    def sum_for_kind(column: str, kind: int, alias: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(column))).alias(alias)

    return (
        repartition_by_size(base_cells, num_grouping_sets * num_entries, "kind", "word")
        .withColumn("rolled_up", F.explode(F.lit(list(range(num_grouping_sets)))))
        .withColumns(masked_dimensions)
        .groupBy("kind", "word", "rolled_up", *dimensions)
        .agg(
            F.sum("row_count").alias("rows"), F.bit_count(F.bit_or("bits")).alias("ids")
        )
        .groupBy("rolled_up", *dimensions)
        .agg(
            sum_for_kind("rows", 0, "row_count"),
            *(
                sum_for_kind("ids", *kind_and_alias)
                for kind_and_alias in enumerate(id_columns)
            )
        )
    )
