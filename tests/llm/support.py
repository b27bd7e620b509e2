"""Test data and reference implementations for the corpus tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !!!",
    "Two halves of one word\x1c\x85 and\x00more",
    "İstanbul ΟΔΟΣ Straße été 書物を読む 😀😀 \U0001e6c0's",
    "it's  <|endoftext|>\n\n\nwe'll   see \n",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, some that clash with operator internals, and one needing escaping."""
    default_names = (
        "item",
        "bucket",
        "name",
        "content",
        "row",
        "id",
        "size",
        "odd. `name`",
    )
    return df.withColumns({name: F.lit("extra") for name in (*default_names, *names)})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: int, size: int, syllables: str = "ba ke li mo nu ra se ti vo wy"
) -> list[str]:
    """Generate synthetic words, with an English stop word in every fourth position."""
    rng = random.Random(seed)
    parts = syllables.split()
    return [
        (
            "".join(rng.choices(parts, k=rng.randint(2, 4)))
            if index % 4
            else rng.choice(["the", "of", "and", "to"])
        )
        for index in range(size)
    ]


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
