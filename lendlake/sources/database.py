"""Load the tables of a database using their declared schemas."""

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources import files
from lendlake.sources.conformance import (
    validate_all_file_schemas,
    validate_first_file_schema,
)
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import TABLES, ColumnSpec, TableSpec, get_declared_schema


class Database:
    """A catalog of tables, accessed by name: ``db["books"]``.

    A table is stored either as an export, ``<name>.parquet``, or as the output of an earlier job,
    ``<name>/``. Folders are searched in order, so a job's output can take precedence over its
    input. Each table is opened only once, so all readers see the same files.
    """

    def __init__(self, spark: SparkSession, *folders: str | os.PathLike):
        self.spark = spark
        self.folders = tuple(os.fspath(folder) for folder in folders)
        self._tables: dict[str, DataFrame] = {}
        self._locations: dict[str, list[str]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._locations[name], self._tables[name] = self._open(name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except FileNotFoundError:
            return False
        return True

    def with_tables(self, **tables: DataFrame) -> "Database":
        """Return a new database with the named tables overridden by DataFrames from any source."""
        db = Database(self.spark, *self.folders)
        db._tables = {**self._tables, **tables}
        db._locations = {
            name: locations
            for name, locations in self._locations.items()
            if name not in tables
        }
        return db

    def spec(self, name: str) -> TableSpec:
        """Return a table's declared spec, updated with any later schema or constraint changes."""
        declared_spec = TABLES[name]
        if name not in self._tables and not isinstance(self._find(name), OutputTable):
            return declared_spec
        specs = {column.name: column for column in declared_spec.values}
        value_columns = tuple(
            specs.get(
                field.name, ColumnSpec(field.name, field.dataType, False)
            ).as_stored_in(field)
            for field in self[name].schema
            if field.name != declared_spec.key
        )
        return replace(declared_spec, values=value_columns)

    def verify(self, name: str) -> DataFrame:
        """Return the table after validating the schema of every export file, not just the first."""
        df = self[name]
        for location in self._locations.get(name, []):
            if location.endswith(".parquet"):
                validate_all_file_schemas(self.spark, location, df.schema)
        return df

    def create_views(self) -> None:
        """Register each stored table as a temporary view of the same name."""
        for name in TABLES:
            self[name].createOrReplaceTempView(name)

    def working_copy(self, name: str, folder: str) -> OutputTable:
        """Get or create a writable copy of a table in ``folder``.

        A file-backed table is shallow cloned, so appending to a large table writes only the new
        rows.
        """
        output_table = OutputTable(self.spark, f"{folder}/{name}")
        if not output_table.exists:
            df = self[name]
            if name in self._locations:
                output_table.inherit(self._locations[name], df.schema)
            else:
                output_table.replace(df)
        return output_table

    def with_working_copies(self, folder: str, *names: str) -> "Database":
        """Return a new database that uses the named working copies in ``folder``, if they exist."""
        copies = {name: OutputTable(self.spark, f"{folder}/{name}") for name in names}
        overrides = {
            name: table.read() for name, table in copies.items() if table.exists
        }
        return self.with_tables(**overrides)

    def locate(self, name: str) -> OutputTable | str:
        """Resolve a table name to an earlier job's output table or to an export path."""
        if (source := self._find(name)) is None:
            raise FileNotFoundError(f"No table {name} in {list(self.folders)}")
        return source

    def _find(self, name: str) -> OutputTable | str | None:
        for folder in self.folders:
            if (output_table := OutputTable(self.spark, f"{folder}/{name}")).exists:
                return output_table
            if files.exists(self.spark, path := f"{folder}/{name}.parquet"):
                return path
        return None

    def _open(self, name: str) -> tuple[list[str], DataFrame]:
        source = self.locate(name)
        schema = get_declared_schema(name)
        if isinstance(source, OutputTable):
            return source.locations, source.read()
        validate_first_file_schema(self.spark, source, schema)
        return [source], self.spark.read.schema(schema).parquet(source).select(
            *schema.names
        )


Source = str | os.PathLike | Database


def open_database(spark: SparkSession, source: Source) -> Database:
    """Open a folder of tables as a ``Database``, or return an existing one unchanged."""
    return source if isinstance(source, Database) else Database(spark, source)
