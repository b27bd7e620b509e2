"""Join, union and repartitioning helpers that keep tasks balanced under data skew."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_TASK = 1 << 19


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation or second join on the
    same key silently disables this optimization and leaves the hot key in one task. Wrapping the
    join keys in an identity expression hides their partitioning and keeps it enabled. Spark still
    broadcasts ``other`` when it measures it to be small.

    Use a plain join when both sides have few rows per key, as it can reuse their partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: F.expr(f"greatest(`{key}`, NULL)") for key in keys}
    joined = rows.withColumns(identity_exprs).join(
        other.withColumns(identity_exprs), keys, how
    )
    return joined.withColumns(identity_exprs)


def semi_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key has a match in ``other``."""
    return skew_join(rows, other, on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or has no match in ``other``."""
    return skew_join(rows, other, on, "left_anti")


def with_match_flag(
    rows: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows matched in ``other``, whose keys must be unique."""
    lookup = other.select(key, F.lit(True).alias(flag_col))
    return skew_join(rows, lookup, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of an operation that multiplies the row count.

    The partition count is explicit so that AQE does not coalesce based on the small input size.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition to bound the rows per task for a step holding up to ``row_count`` in memory.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count.
    An aggregation with nearly as many groups as rows needs many times that size in memory.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / _ROWS_PER_TASK)), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
