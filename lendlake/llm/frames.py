"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space that has Spark clean up a DataFrame's shuffle files as soon as it is saved.

    Otherwise the files remain until the next garbage collection, and several copies of the corpus
    accumulate on executor disks.
    """

    def save(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().save(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def keep(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on, retaining its files like a checkpoint."""
    return Workspace(df.sparkSession).save(df)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add fields of a struct as columns, evaluating the struct once."""
    temp_col = temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)
