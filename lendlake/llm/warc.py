"""Write pages to a sharded WARC archive, and read WARC files.

The same pages always produce byte-identical files, regardless of input partitioning:

    <archive_dir>/<shard>-<number>-<SHA-256 prefix>.warc.gz
    <archive_dir>/_manifest/*.json

Each task writes to a temporary path and renames the finished file, so retries are idempotent. The
archive is committed when its manifest is renamed into place. Executors access the directory through
PyArrow's file systems: shared mounts, HDFS, S3 and GCS.
"""

import hashlib
import io
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlake.llm.batches import Batches, make_arrow_udf, map_batches, sanitize_text
from lendlake.llm.frames import Workspace
from lendlake.llm.warc_records import (
    CorruptArchiveError,
    digest,
    build_info_record,
    build_page_record,
    parse_records,
)
from lendlake.operators.joins import skew_join, repartition_for_fanout
from lendlake.sources import files

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
_ROWS_PER_BATCH = 256
_READ_BYTES_PER_BATCH = 2 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file size settings for an archive.

    A shard is a range of page ids with about ``shard_bytes`` of pages, written by one task. Shards
    grow rather than exceed ``max_shards``, which limits the size of the boundary table. A shard
    rolls over to a new file before exceeding ``file_bytes`` of compressed data; a record larger
    than that gets its own file.
    """

    shard_bytes: int = 32 << 20
    max_shards: int = 50_000
    file_bytes: int = 1_000_000_000


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row, ordered by ``id_col``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest
    id becomes the response and the others become revisit records. Smaller payloads are always
    responses. All records are dated ``captured_at``, in UTC. Raises ``FileExistsError`` if
    ``archive_dir`` already contains an archive.

    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and whitespace in a
    URL is percent-encoded. Null ids sort first and ties are broken by a content hash. Duplicate
    rows follow the same revisit rules. Other columns are ignored. Payloads are shuffled once.
    """
    spark = pages.sparkSession
    archive_dir = files.qualify_path(spark, archive_dir)
    if files.exists(spark, f"{archive_dir}/_manifest"):
        raise FileExistsError(f"{archive_dir} holds an archive already")
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    records = _with_sort_key(pages, id_col, url_col, html_col)

    def write_partition(batches: Batches) -> Batches:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            members = _members(rows, date, min_revisit_bytes)
            for entry in _write_shard(
                members, archive_dir, shard, layout.file_bytes, date
            ):
                yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    with Workspace(spark) as scratch:
        index_cols = {
            "digest": F.unhex(F.sha2("payload", 256)),
            "bytes": F.length("payload"),
        }
        index = scratch.save(records.withColumns(index_cols).drop("payload", "page_id"))
        bounds = _shard_bounds(index, layout)
        broadcast_bounds = spark.sparkContext.broadcast(bounds)
        shard = make_arrow_udf(
            lambda sort_keys: _assign_shards(sort_keys, broadcast_bounds.value), "int"
        )("order")
        # Each revisit marker sorts immediately before its page, which avoids joining the payloads.
        revisit_markers = _find_revisits(
            index.filter(F.col("bytes") >= min_revisit_bytes)
        )
        rows = records.unionByName(
            revisit_markers, allowMissingColumns=True
        ).withColumn("shard", shard)
        sorted_rows = rows.repartitionById(
            len(bounds) + 1, F.col("shard")
        ).sortWithinPartitions("order", F.col("original").isNull())
        temp_path = f"{archive_dir}/_manifest-{uuid4().hex}"
        map_batches(
            sorted_rows, write_partition, from_arrow_schema(_MANIFEST_SCHEMA).toDDL()
        ).write.json(temp_path)
    if not files.rename_if_absent(spark, temp_path, f"{archive_dir}/_manifest"):
        raise FileExistsError(f"Another writer has put an archive in {archive_dir}")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per archive file, with its page count, size, SHA-256 and page id range."""
    if not files.exists(spark, f"{archive_dir}/_manifest"):
        raise FileNotFoundError(
            f"No complete archive has been written to {archive_dir}"
        )
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{archive_dir}/_manifest"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the files listed in an archive's manifest, with the same schema as ``read_warc_files``.

    Orphaned files from an interrupted write are ignored. A truncated file raises an error.
    """
    path = F.concat(F.lit(f"{files.qualify_path(spark, archive_dir)}/"), "file").alias(
        "path"
    )
    return _read_files(read_manifest(spark, archive_dir).select(path, "bytes"))


def read_warc_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` records as rows, streaming one file at a time per task.

    ``payload`` is the body without HTTP headers, and ``payload_digest`` is its unprefixed base32
    SHA-1. A revisit has no payload: it carries the digest, and ``refers_to`` holds the original's
    ``record_id``. A truncated record or a block digest mismatch raises an error.
    """
    files_df = spark.read.format("binaryFile").load(pattern)
    return _read_files(files_df.select("path", F.col("length").alias("bytes")))


def _with_sort_key(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Normalize the pages and add ``order``, a string key that sorts by id, then content hash."""
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.coalesce(
            F.nullif(sanitize_text(url_col), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    sortable_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(1 << 63))), 16, "0")
    content_hash = F.md5(F.concat(F.md5("url").cast("binary"), "payload"))
    return rows.withColumn(
        "order", F.concat(F.coalesce(sortable_id, F.lit("-")), content_hash)
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return each duplicate page's ``order``, with the sort key and URL of its ``original``."""
    originals = index.groupBy("digest").agg(
        F.max(F.struct("order", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates = skew_join(
        index.drop("url"), originals.filter(F.col("pages") > 1), "digest"
    )
    return duplicates.filter(F.col("order") != F.col("original.order")).select(
        "order", "original"
    )


def _shard_bounds(index: DataFrame, layout: ArchiveLayout) -> np.ndarray:
    """Return the starting sort key (``order``) of every shard except the first.

    Spark's range partitioner samples by input position. This samples by hash, with probability
    proportional to size, so the bounds depend only on the pages themselves.
    """
    size = F.col("bytes").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.zeroifnull(F.sum(size))).first()[0]
    shard_bytes = max(layout.shard_bytes, math.ceil(total_bytes / layout.max_shards))
    bytes_per_sample = math.ceil(shard_bytes / _SAMPLES_PER_SHARD)
    grouped = index.filter(
        F.pmod(F.xxhash64("order"), F.lit(bytes_per_sample)) < size
    ).groupBy("order")
    sample = grouped.agg(
        F.sum(F.greatest(size, F.lit(bytes_per_sample))).alias("weight")
    ).toArrow()
    sample = sample.sort_by("order")
    weights = sample["weight"].to_numpy()
    shards = np.minimum(
        (np.cumsum(weights) - weights) // shard_bytes, layout.max_shards - 1
    )
    return np.array(
        sample["order"].take(np.flatnonzero(np.diff(shards)) + 1).to_pylist(), "S"
    )


def _assign_shards(sort_keys: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        np.searchsorted(bounds, np.array(sort_keys.to_pylist(), "S"), "right"),
        pa.int32(),
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _members(
    rows: Iterator[dict], date: str, min_revisit_bytes: int
) -> Iterator[tuple]:
    """Yield the page id and compressed record (gzip member) for each page in the sorted rows."""
    for sort_key, group in groupby(rows, itemgetter("order")):
        original, occurrences = None, count()
        for row in group:
            if marker := row["original"]:
                original = f"{date} {marker['order']} 0", marker["url"]
                continue
            name = f"{date} {sort_key} {next(occurrences)}"
            page_id, payload = row["page_id"], row["payload"]
            yield page_id, build_page_record(
                name, page_id, row["url"], payload, date, original
            )
            if original is None and len(payload) >= min_revisit_bytes:
                original = name, row["url"]


def _write_shard(
    members: Iterator[tuple],
    archive_dir: str,
    shard: int,
    max_file_bytes: int,
    date: str,
) -> Iterator[dict]:
    """Write one shard and yield a manifest entry for each file."""
    fs, path = _resolve_filesystem(archive_dir)
    fs.create_dir(path)
    file_numbers = count()
    pending = next(members, None)
    while pending:
        temp_path = f"{path}/_{uuid4().hex}.open"
        first_record = pending
        pending = None
        info = build_info_record(digest(first_record[1]), date)
        checksum = hashlib.sha256(info)
        entry = {"records": 0, "bytes": len(info), "first_page_id": first_record[0]}
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(info)
            for page_id, member in chain([first_record], members):
                if entry["records"] and entry["bytes"] + len(member) > max_file_bytes:
                    pending = page_id, member
                    break
                stream.write(member)
                checksum.update(member)
                entry["records"] += 1
                entry["bytes"] += len(member)
                entry["last_page_id"] = page_id
        name = (
            f"{shard:05d}-{next(file_numbers):05d}-{checksum.hexdigest()[:16]}.warc.gz"
        )
        if fs.get_file_info(f"{path}/{name}").type == FileType.NotFound:
            fs.move(temp_path, f"{path}/{name}")
        else:
            fs.delete_file(temp_path)
        yield {**entry, "file": name, "sha256": checksum.hexdigest()}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe=":/@")))


def _read_files(files_df: DataFrame) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_read_file, _iter_rows(batches))):
            buffer.append(record)
            buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if buffered_bytes >= _READ_BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return map_batches(
        repartition_for_fanout(files_df, "path"),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def _read_file(file: dict) -> Iterator[dict]:
    fs, path = _resolve_filesystem(file["path"])
    if fs.get_file_info(path).size != file["bytes"]:
        raise CorruptArchiveError(f"{file['path']} should have {file['bytes']} bytes")
    with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as stream:
        for headers, payload in parse_records(stream):
            is_revisit = headers.get("warc-type") == "revisit"
            header_digest = (
                headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            )
            yield {
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "payload_digest": header_digest if is_revisit else digest(payload),
                "payload": None if is_revisit else payload,
            }
