import base64
import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lendlake.llm.warc import (
    ArchiveLayout,
    read_archive,
    read_warc_files,
    write_archive,
)
from lendlake.llm.warc_records import (
    CorruptArchiveError,
    build_page_record,
    parse_records,
)
from lendlake.sources import files
from tests.llm.support import generate_words, records, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

SCHEMA = "page_id long, url string, html string"
LAYOUT = ArchiveLayout(shard_bytes=100_000, file_bytes=20_000)

# All pages are synthetic, including the one whose payload mimics a WARC record.
PAGES = [
    (n, f"https://example.org/{n}", " ".join(generate_words(n, 100)))
    for n in range(-50, 150)
]
PAGES += [
    (n, f"https://example.org/{n}", "<p>Not found: é</p>") for n in range(200, 300)
]
PAGES += [
    (300, None, None),
    (301, "https://example.org/a b\r\nWARC-Type: forged", ""),
    (302, "https://example.org/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (303, "https://example.org/long", " ".join(generate_words(303, 200_000))),
    (None, "https://example.org/twice", "twice"),
    (None, "https://example.org/twice", "twice"),
]


def contents(archive_dir: str | Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "an archive")
    pages = with_conflicting_columns(
        table(spark, PAGES, SCHEMA), "order", "payload", "shard"
    )
    return archive_dir, records(
        write_archive(pages, archive_dir, LAYOUT).orderBy("file")
    )


def test_payloads_round_trip_and_are_deduplicated(spark, archive):
    page_records = [
        row for row in records(read_archive(spark, archive[0])) if row["url"]
    ]
    records_by_id = {row["record_id"]: row for row in page_records}
    assert len(records_by_id) == len(PAGES)
    resolved = [
        (row, records_by_id[row["refers_to"] or row["record_id"]])
        for row in page_records
    ]
    max_id_by_payload = {html or "": key for key, _, html in PAGES}
    assert_same_rows(
        [
            (row["page_id"], response["page_id"], response["payload"])
            for row, response in resolved
        ],
        [
            (key, max_id_by_payload[html or ""], (html or "").encode())
            for key, _, html in PAGES
        ],
    )
    assert sum(row["record_type"] == "response" for row in page_records) == len(
        max_id_by_payload
    )
    for row, response in resolved:
        assert (
            base64.b32decode(row["payload_digest"])
            == hashlib.sha1(response["payload"]).digest()
        )
    urls = {row["page_id"]: row["url"] for row in page_records}
    assert urls[300] == "about:blank"
    assert urls[301] == "https://example.org/a%20b%0D%0AWARC-Type:%20forged"


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    file_contents = contents(archive_dir)
    manifest_entries = [(row["file"], row["bytes"], row["sha256"]) for row in manifest]
    assert manifest_entries == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in file_contents.items()
    ]
    assert 1 < len({name[:5] for name in file_contents}) < len(file_contents)
    assert all(
        row["bytes"] <= LAYOUT.file_bytes or row["records"] == 1 for row in manifest
    )

    remaining = b"".join(file_contents.values())
    page_ids = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        [(headers, _)] = parse_records(io.BytesIO(decompressor.decompress(remaining)))
        page_ids += [int(headers["page-id"])] if "page-id" in headers else []
        remaining = decompressor.unused_data
    assert page_ids == sorted(key for key, _, _ in PAGES if key is not None)


def test_failed_write_is_not_committed_and_retry_is_byte_identical(
    spark, archive, output, monkeypatch
):
    pages = table(spark, reversed(PAGES), SCHEMA).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(files, "rename_if_absent", lambda *_: False)
        write_archive(pages, output, LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, output)
    assert records(write_archive(pages, output, LAYOUT).orderBy("file")) == archive[1]
    assert contents(output) == contents(archive[0])
    assert not list(Path(output).glob("*.open"))
    with pytest.raises(FileExistsError):
        write_archive(pages, output)


def test_small_payloads_are_not_deduplicated_and_truncation_is_detected(spark, output):
    rows = [(key, "u", html) for key, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_archive(table(spark, rows, SCHEMA), output, min_revisit_bytes=3)
    revisits = read_archive(spark, output).filter("record_type = 'revisit'")
    assert [row["page_id"] for row in records(revisits)] == [2]
    [file] = Path(output).glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="should have"):
        read_archive(spark, output).collect()


def test_reads_third_party_warc_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\n"
    record += b"Content-Length: 2\r\n\r\nhi"
    (tmp_path / "plain file.warc").write_bytes(record + b"\r\n\r\n")
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress((record + b"\r\n\r\n") * 2))
    actual = read_warc_files(spark, str(tmp_path)).select(
        "record_type", "url", "payload"
    )
    assert_same_rows(actual, [("resource", "a b", b"hi")] * 3)


def test_rejects_corrupted_records():
    record = gzip.decompress(
        build_page_record("name", 1, "u", b"payload", "2024-01-01T00:00:00Z")
    )
    for corrupted in (record[:-8], record.replace(b"payload", b"pavload"), record[1:]):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(corrupted)))


def test_empty_input_writes_empty_archive(spark, output):
    assert write_archive(table(spark, [], SCHEMA), output).isEmpty()
    assert read_archive(spark, output).isEmpty()
