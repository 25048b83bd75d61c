"""Serialize and parse WARC 1.1 records, either uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 13
MAX_HEADER_BYTES = 1 << 22

# The WARC-Profile that the standard requires for a revisit of an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)++\r\n")
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
PAGE_URN_PATTERN = re.compile(r"<urn:page:(-?\d{1,19}):")
PLACEHOLDER_URL = "about:invalid"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if `refers_to` is set."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_header.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}:{digest}>"
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a record into a dict. Revisits have no payload and use the declared size and digest."""
    header, _, block = record.removesuffix(BLANK_LINE).partition(BLANK_LINE)
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        length_match = CONTENT_LENGTH_PATTERN.search(http_header + b"\r\n")
        payload = None
        size = length_match and int(length_match[1])
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    url = fields.get("warc-target-uri")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_page_id(fields.get("warc-record-id", "")),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "url": None if url == PLACEHOLDER_URL else url,
        "date": fields.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_page_id(record_id: str) -> int | None:
    return int(match[1]) if (match := PAGE_URN_PATTERN.match(record_id)) else None


def _parse_sha1_digest(header_value: str) -> str | None:
    if match := re.fullmatch(
        "SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", header_value.upper()
    ):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None


class ArchiveRange:
    """A buffered byte range of an archive. Records that start in it may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._size = file.size()
        self.end = min(end, self._size)
        self._compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._held = file.read_at(self.end - start + READ_BYTES, start)

    def magic_offsets(self) -> list[int]:
        """Return the offsets in the range where magic bytes indicate a possible record start."""
        magic = re.escape(GZIP_MAGIC if self._compressed else RECORD_MAGIC)
        offsets = (
            self._start + match.start() for match in re.finditer(magic, self._held)
        )
        return [offset for offset in offsets if offset < self.end]

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at `offset`."""
        if self._compressed:
            return self._member_end(offset)
        read_size = READ_BYTES
        while BLANK_LINE not in (prefix := self._read(offset, read_size)):
            if (
                len(prefix) < read_size
                or read_size >= MAX_HEADER_BYTES
                or prefix[8:10] != b"\r\n"
            ):
                return None
            read_size *= 8
        length = _record_length(prefix)
        is_terminated = length and self._read(offset + length - 4, 4) == BLANK_LINE
        return offset + length if is_terminated else None

    def record(self, offset: int, next_offset: int) -> bytes:
        """Read the record between two offsets, decompressing it if needed."""
        raw_bytes = self._read(offset, next_offset - offset)
        return zlib.decompress(raw_bytes, GZIP_WBITS) if self._compressed else raw_bytes

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        prefix = b""
        decompressed_size = 0
        for chunk in self._chunks(offset):
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if len(prefix) < MAX_HEADER_BYTES and BLANK_LINE not in prefix:
                prefix += decompressed
            offset = offset + len(chunk)
            decompressed_size = decompressed_size + len(decompressed)
            if decompressor.eof:
                is_complete = _record_length(prefix) == decompressed_size
                return offset - len(decompressor.unused_data) if is_complete else None
        return None

    def _chunks(self, offset: int) -> Iterator[bytes]:
        return (
            self._read(pos, READ_BYTES) for pos in range(offset, self._size, READ_BYTES)
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset >= self._size:
            return b""
        if min(offset + length, self._size) <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + length]
        return self._file.read_at(length, offset)


def _record_length(prefix: bytes) -> int | None:
    header_match = HEADER_PATTERN.match(prefix)
    length_match = header_match and CONTENT_LENGTH_PATTERN.search(header_match[0])
    return length_match and header_match.end() + int(length_match[1]) + len(BLANK_LINE)
