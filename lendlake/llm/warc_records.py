"""Build and parse individual records in the WARC 1.1 format (ISO 28500)."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADERS = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_COMPRESSION_LEVEL = 6


class CorruptArchiveError(ValueError):
    """A WARC file is truncated or malformed, or does not match its digests or its manifest."""


def digest(data: bytes) -> str:
    """Return the SHA-1 of the data in uppercase base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record id from the name, so reruns write identical bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_info_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(f"warcinfo {name}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _to_gzip_member(
        headers, b"software: lendlake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    name: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    date: str,
    original: tuple[str, str] | None = None,
) -> bytes:
    """Build a response record, or a revisit if given the ``original`` response's name and URL."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(name),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers)
    if original is None:
        return _to_gzip_member(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original[0]),
        "WARC-Refers-To-Target-URI": _escape_uri(original[1]),
        "WARC-Refers-To-Date": date,
    }
    return _to_gzip_member(headers | revisit_headers, block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase keys) and payload from an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {line[:40]!r}")
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} is cut off"
            )
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", headers.get("warc-block-digest", "")
        )
        if digest_match and digest_match[1] != digest(block):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} fails its digest"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_END_OF_HEADERS)[2] if is_http else block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _END_OF_HEADERS


def _to_gzip_member(headers: dict, block: bytes) -> bytes:
    """Compress the record as its own gzip member, so readers can seek to any record."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    record = _encode_headers("WARC/1.1", all_headers) + block + _END_OF_HEADERS
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
