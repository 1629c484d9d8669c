"""WARC 1.1 response and revisit records, stored as one gzip member each for random access."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_LEVEL = 3
_READ_BYTES = 2**14
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_PLACEHOLDER_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f<>]")


class Visit(NamedTuple):
    """A page fetch: page ID, capture time in microseconds since the Unix epoch, and URL."""

    page_id: int | None
    micros: int
    url: str | None

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*self, digest))).urn}>"

    def headers(self, prefix: str) -> dict:
        date = (
            (_EPOCH + timedelta(microseconds=self.micros))
            .isoformat()
            .replace("+00:00", "Z")
        )
        url = _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), self.url or _PLACEHOLDER_URL
        )
        return {
            f"{prefix}Date": date,
            f"{prefix}Target-URI": url,
            f"{prefix}Page-ID": self.page_id,
        }


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(visit: Visit, payload: bytes, original: Visit | None) -> bytes:
    """Serialize a gzipped response, or a revisit of ``original`` (HTTP headers, no payload)."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": visit.record_id(digest),
        **visit.headers("WARC-"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
        }
        headers |= original.headers("WARC-Refers-To-")
    return zlib.compress(
        _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE,
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def read_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's response and revisit records. Raise ``ValueError`` on a corrupt record."""
    for offset, length, record in _iter_gzip_members(stream):
        headers, body = _parse_message(record)
        block = body.removesuffix(_BLANK_LINE)
        if not record.startswith(b"WARC/") or _parse_int_header(
            headers, "content-length"
        ) != len(block):
            raise ValueError(f"the gzip member at byte {offset} is not one WARC record")
        record_type = headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = (
            _parse_message(block) if block.startswith(b"HTTP/") else ({}, block)
        )
        digest_match = re.fullmatch(
            r"sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
        )
        if record_type == "revisit":
            payload = None
            size = _parse_int_header(http_headers, "content-length")
            digest = digest_match and digest_match[1]
        else:
            size = len(payload)
            digest = payload_digest(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError(f"the payload at byte {offset} does not match its digest")
        yield {
            "offset": offset,
            "length": length,
            "record_type": record_type,
            "url": _parse_target_url(headers, offset),
            "captured_at": _parse_capture_time(headers, offset),
            "page_id": _parse_int_header(headers, "warc-page-id"),
            "refers_to": _parse_int_header(headers, "warc-refers-to-page-id"),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }


def _parse_target_url(headers: dict[str, str], offset: int) -> str | None:
    """Return the target URL, stripping the angle brackets that some WARC 1.0 writers add."""
    if (url := headers.get("warc-target-uri")) is None:
        raise ValueError(f"the record at byte {offset} names no URL")
    if url.startswith("<") and url.endswith(">"):
        url = url[1:-1]
    return None if url == _PLACEHOLDER_URL else url


def _parse_capture_time(headers: dict[str, str], offset: int) -> datetime:
    try:
        return datetime.fromisoformat(headers.get("warc-date", ""))
    except ValueError as error:
        raise ValueError(f"the record at byte {offset} has no valid date") from error


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(
                    f"the record at byte {offset} cannot be unpacked"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
