"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = "WARC/1.1"
_RECORD_END = b"\r\n\r\n"


def header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header and its closing blank line, omitting ``None`` fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def pack_record(fields: Mapping[str, object], block: bytes, gzip_level: int) -> bytes:
    """Serialize and compress one record, setting its ``Content-Length``."""
    header = header_block(_VERSION, {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _RECORD_END, gzip_level, mtime=0)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block. Raise on a corrupt archive."""
    with gzip.open(file) as stream:
        while first_line := stream.readline():
            if not first_line.startswith(b"WARC/"):
                raise ValueError(
                    f"Expected the start of a WARC record, not {first_line[:40]!r}."
                )
            fields = _read_fields(stream)
            block = stream.read(int(fields["content-length"]))
            if stream.read(len(_RECORD_END)) != _RECORD_END:
                raise ValueError(f"Record {fields.get('warc-record-id')} is cut short.")
            yield fields, block


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP response into its header fields and body."""
    stream = io.BytesIO(block)
    stream.readline()
    return _read_fields(stream), stream.read()
