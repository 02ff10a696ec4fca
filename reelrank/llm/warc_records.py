"""Parsing and serialization of WARC records (ISO 28500), and decoding of the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard

RECORD_END = "\r\n\r\n"
# A body that exceeds this size when decompressed is reported as an error instead of being fully decompressed.
MAX_BODY_BYTES = 256 << 20

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.ASCII | re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]{1,15})(?:[; \t][^\n]*)?\r?\n")
_CONTENT_LENGTH_VALUE = re.compile(r"[0-9]{1,18}")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_PADDING = re.compile(rb"\x00*")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_READ_BYTES = 1 << 14


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed or decoded."""


class Message(NamedTuple):
    """A WARC record or an HTTP response: a start line, ordered header fields, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)


def parse_message(data: bytes, protocol: str) -> Message:
    header_end = _HEADER_END.search(data)
    if not header_end or not data.startswith(f"{protocol}/".encode()):
        raise MalformedRecordError(f"no {protocol} header")
    first_line, *lines = _HEADER_CONTINUATION.sub(
        " ", data[: header_end.start()].decode(errors="replace")
    ).split("\n")
    split_lines = (line.partition(":") for line in lines)
    fields = [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]
    return Message(first_line.strip(), fields, data[header_end.end() :])


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to the declared Content-Length."""
    record = parse_message(data, "WARC")
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("truncated")
    return record._replace(body=record.body[:length])


def format_record(fields: dict[str, str | None], body: bytes) -> bytes:
    """Serialize a complete WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(body)}"])
    return b"".join([header.encode(), RECORD_END.encode(), body, RECORD_END.encode()])


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an archive. Bytes outside any record are also yielded so that they can be reported."""
    header_lines = []
    for line in archive:
        if line.startswith(b"WARC/") and header_lines:
            yield b"".join(header_lines)
            header_lines = []
        if header_lines or line.strip():
            header_lines.append(line)
        if header_lines and not line.strip():
            header, header_lines = b"".join(header_lines), []
            try:
                length = _parse_content_length(parse_message(header, "WARC"))
            except MalformedRecordError:
                yield header
                continue
            body = _read(archive, length)
            yield header + body + RECORD_END.encode() * (len(body) == length)
    if header_lines:
        yield b"".join(header_lines)


def iter_archive_records(content: memoryview) -> Iterator[bytes | None]:
    """Apply `split_records` to a plain or gzipped file, yielding None for each section that fails to decompress.

    Crawlers compress each record as a separate gzip member, so reading resumes at the next valid member.
    """
    if not _GZIP_MAGIC.match(content):
        yield from split_records(io.BufferedReader(pa.BufferReader(content)))
        return
    position = 0
    while magic_match := _GZIP_MAGIC.search(content, position):
        reader = _GzipMemberReader(content, magic_match.start())
        yield from split_records(io.BufferedReader(reader))
        if not reader.is_damaged:
            return
        yield None
        position = reader.start + 1


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check data against a base32 or hex ``algorithm:value`` digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def extract_payload(response: Message) -> bytes:
    """Return the de-chunked response body. Many crawlers de-chunk it but keep the header, which is tolerated."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, position = [], 0
    while match := _CHUNK_HEADER.match(response.body, position):
        position = match.end() + int(match[1], 16)
        if position == match.end():
            break
        chunks.append(response.body[match.end() : position])
    return b"".join(chunks) if position else response.body


def decode_body(response: Message) -> str:
    """Decompress a response's payload and decode it with its declared charset, falling back to UTF-8."""
    data = extract_payload(response)
    for content_encoding in reversed(
        (response.get("Content-Encoding") or "").lower().replace(",", " ").split()
    ):
        data = _decompress(data, content_encoding)
    if data.startswith((b"\xff\xfe", b"\xfe\xff", b"\xef\xbb\xbf")):
        return data.decode("utf-8-sig" if data[0] == 0xEF else "utf-16", "replace")
    charset = _CHARSET.search(response.get("Content-Type") or "") or _CHARSET.search(
        data[:1024].decode("latin-1")
    )
    try:
        text = data.decode(charset[1] if charset else "utf-8", "replace")
        text.encode()  # Raises on lone surrogates, which some codecs produce.
        return text
    except (LookupError, UnicodeError):
        return data.decode(errors="replace")


class _GzipMemberReader(io.RawIOBase):
    """Decompresses consecutive gzip members until corruption is found. ``start`` is the current member's offset."""

    def __init__(self, content: memoryview, start: int):
        self._content, self.is_damaged = content, False
        self._begin(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while (
            not decompressed and not self.is_damaged and self.start < len(self._content)
        ):
            compressed = self._content[
                self._position : self._position + _GZIP_READ_BYTES
            ]
            try:
                decompressed = self._member.decompress(compressed, len(buffer))
            except zlib.error:
                self.is_damaged = True
                break
            if self._member.eof:
                self._begin(
                    self._position + len(compressed) - len(self._member.unused_data)
                )
            else:
                self._position += len(compressed) - len(self._member.unconsumed_tail)
                self.is_damaged = not compressed and not decompressed
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def _begin(self, position: int) -> None:
        self.start = self._position = _GZIP_PADDING.match(self._content, position).end()
        self._member = zlib.decompressobj(_GZIP_WBITS)


def _decompress(data: bytes, content_encoding: str) -> bytes:
    try:
        if content_encoding in ("gzip", "x-gzip", "deflate"):
            has_header = content_encoding != "deflate" or data[:1] == b"\x78"
            data = zlib.decompressobj(47 if has_header else -15).decompress(
                data, MAX_BODY_BYTES + 1
            )
        elif content_encoding == "zstd":
            data = _read(
                zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data)),
                MAX_BODY_BYTES + 1,
            )
        elif content_encoding != "identity":
            raise MalformedRecordError("unknown content coding")
    except (zlib.error, zstandard.ZstdError) as error:
        raise MalformedRecordError("damaged content coding") from error
    if len(data) > MAX_BODY_BYTES:
        raise MalformedRecordError("unpacked body too large")
    return data


def _parse_content_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not _CONTENT_LENGTH_VALUE.fullmatch(length):
        raise MalformedRecordError("no content length")
    return int(length)


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid allocating memory for more data than the stream contains."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
