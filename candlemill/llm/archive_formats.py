"""Web archive record formats: legacy ARC versions 1 and 2, and WARC 1.1 (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# ARC header fields by version, and the regex for each. URLs and content types may contain spaces.
ARC_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
_FIELD_PATTERNS = {
    "url": ".*?",
    "ip_address": "[0-9A-Fa-f.:-]*+",
    "date": "[0-9]{8,17}",
    "content_type": ".*?",
    "status": "[0-9-]++",
    "length": "[0-9]{1,15}",
}
ARC_HEADERS = {
    version: re.compile(
        " ".join(
            f"(?P<{name}>{_FIELD_PATTERNS.get(name, '[^ ]++')})" for name in fields
        )
        + r"\r?\n"
    )
    for version, fields in ARC_FIELDS.items()
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
# Read blocks in chunks of this size, so that an invalid declared length alone cannot exhaust memory.
READ_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """An ARC record. `offset` is its byte offset in the uncompressed file, and `head` its HTTP status and headers."""

    offset: int
    url: str
    ip_address: str
    date: str
    content_type: str
    head: bytes
    payload: bytes

    def http_header(self, name: str) -> str | None:
        match = re.search(
            rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", self.head
        )
        return match and match[1].decode("latin-1")


class CorruptRange(NamedTuple):
    """A byte range of an ARC file that cannot be parsed as a record."""

    offset: int
    problem: str


def decompress_stream(stream: BinaryIO) -> BinaryIO:
    """Decompress a buffered `stream` if it is gzipped; otherwise return it unchanged."""
    return (
        gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRange]:
    """Yield the records and corrupt ranges of an ARC file, splitting on declared lengths rather than content.

    Each `filedesc:` record sets the version for subsequent records, so files may be concatenated. After a malformed
    header, parsing resumes at the next valid one.
    """
    version, offset, is_resyncing = 1, 0, False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            is_filedesc = line.startswith(b"filedesc:")
            # The version 1 pattern matches both versions well enough to extract the length.
            header = ARC_HEADERS[1 if is_filedesc else version].fullmatch(
                line.decode(errors="replace")
            )
            if not header:
                if not is_resyncing:
                    yield CorruptRange(start, "bad_header")
                is_resyncing = True
                continue
            block = _read_up_to(stream, int(header["length"]))
            offset, is_resyncing = offset + len(block), False
            if len(block) < int(header["length"]):
                yield CorruptRange(start, "cut_off")
            elif is_filedesc:
                version = 2 if block.startswith(b"2 ") else 1
            elif date := _to_warc_date(header["date"]):
                fields = (
                    header["url"],
                    header["ip_address"],
                    date,
                    header["content_type"],
                )
                yield ArcRecord(start, *fields, *split_http(block))
            else:
                yield CorruptRange(start, "bad_date")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptRange(offset, "bad_compression")


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block. Raise on corrupt input."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read_up_to(stream, int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head and payload. A non-HTTP block is returned entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = match.end() if (match := HTTP_HEAD_END.search(block)) else len(block)
    return block[:head_end], block[head_end:]


def make_record_id(source: str, offset: int | str) -> str:
    """Build a deterministic UUID from a record's source and offset, so that reruns produce the same IDs."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{offset}')}>"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(source: str, filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(source, "info"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_warc_record(
        fields,
        f"format: WARC File Format 1.1\r\nconverted-from: {_escape_uri(source)}\r\n".encode(),
    )


def build_capture_record(
    source: str, capture: ArcRecord, original: Mapping[str, str] | None = None
) -> bytes:
    """Build a WARC record: a `revisit` if `original` is given, else a `response` (HTTP) or `resource` (non-HTTP)."""
    fields = {
        "WARC-Type": (
            "revisit" if original else "response" if capture.head else "resource"
        ),
        "WARC-Record-ID": make_record_id(source, capture.offset),
        "WARC-Warcinfo-ID": make_record_id(source, "info"),
        "WARC-Date": capture.date,
        "WARC-Target-URI": _escape_uri(capture.url),
        "WARC-Payload-Digest": digest(capture.payload),
        "Content-Type": (
            "application/http; msgtype=response"
            if capture.head
            else _normalise_media_type(capture.content_type)
        ),
    }
    if capture.ip_address not in ("", "-", "0.0.0.0"):
        fields["WARC-IP-Address"] = capture.ip_address
    if not original:
        return _build_warc_record(fields, capture.head + capture.payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return _build_warc_record(fields, capture.head)


def _build_warc_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _to_warc_date(arc_date: str) -> str | None:
    """Convert an ARC date (GMT) to WARC format, or None if invalid. Some crawlers omit seconds or add fractions."""
    arc_date = arc_date.ljust(14, "0")
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]}").isoformat() + "Z"
        )
    except ValueError:
        return None


def _normalise_media_type(content_type: str) -> str:
    return (
        " ".join(content_type.split())
        if "/" in content_type
        else "application/octet-stream"
    )


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", url)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
