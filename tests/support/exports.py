"""Write and read Parquet exports without Spark."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendlake.sources.schemas import FEEDS, TABLES, get_declared_schema

Rows = Iterable[Sequence | Mapping]


def write_rows(path: Path, name: str, rows: Rows) -> None:
    """Write one Parquet file for a table or feed from tuples in column order or partial dicts."""
    schema = to_arrow_schema(get_declared_schema(name))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(export_dir: Path, **tables: Rows) -> str:
    for name in (*TABLES, *FEEDS):
        write_rows(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)


def read_rows(export_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
