"""Serialize and parse individual WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1

_GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of ``payload``, as used in WARC digest headers."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Values in ``headers`` must not contain line breaks."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _read_headers(stream: io.BufferedIOBase) -> dict[str, list[str]]:
    headers: dict[str, list[str]] = {}
    values = [""]
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t":
            values[-1] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.lower(), [])
            values.append(value.strip())
    return headers


def parse_records(
    archive: bytes, archive_name: str
) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive, with header names lowercased.

    Records are delimited by ``Content-Length``, so a payload may itself look like a record. A corrupt
    archive raises a ``ValueError`` that includes ``archive_name`` rather than being silently truncated.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not begin with a version")
            headers = _read_headers(stream)
            length = int(headers.pop("content-length", ["-1"])[0])
            block = stream.read(max(length, 0))
            if len(block) != length:
                raise ValueError("a record is not as long as it states")
            yield headers, block
    except (EOFError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"The archive {archive_name} is damaged: {error}") from error
