"""Dense surrogate keys for new rows.

Keys are assigned in order of ``order_col``, a unique bigint column. They are consecutive and start
after the maximum existing key, or at 1 if there is none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.ranking import number_rows


def assign_surrogate_keys(
    rows: DataFrame, existing: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Assign ``key`` to one table's rows, continuing from its maximum in ``existing``."""
    return _assign_keys_after(
        existing.select(F.max(key)).scalar(), rows, key, order_col, []
    )


def assign_surrogate_keys_per_table(
    rows: DataFrame, existing: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Assign ``key`` to rows of several tables, with a separate sequence per ``table_name``."""
    max_keys = existing.groupBy("table_name").agg(F.max(key).alias(key))
    max_key_map = max_keys.select(
        F.map_from_entries(F.collect_list(F.struct("table_name", key)))
    )
    max_key = F.try_element_at(max_key_map.scalar(), F.col("table_name"))
    return _assign_keys_after(max_key, rows, key, order_col, ["table_name"])


def _assign_keys_after(
    max_key: Column, rows: DataFrame, key: str, order_col: str, group_cols: list[str]
) -> DataFrame:
    numbered = number_rows(rows, [order_col], group_cols, "_number")
    return numbered.withColumn(key, F.zeroifnull(max_key) + F.col("_number")).drop(
        "_number"
    )
