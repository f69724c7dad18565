"""Serialize WARC records and recover the valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START = re.compile(re.escape(_GZIP_MAGIC))
_RECORD_START_CANDIDATE = re.compile(
    _MEMBER_START.pattern + b"|" + _VERSION_LINE.pattern
)
_MALFORMED_HEADER_LINE = re.compile(rb"\r\n[^:\s][^:\r]*+\r\n")
_DIGEST = re.compile(r"(md5|sha1|sha256|sha512):(\w+)=*", re.IGNORECASE)
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
# A record with one of these fields holds only part of the payload that its digest covers.
_PARTIAL_RECORD_FIELDS = {"warc-segment-number", "warc-truncated"}
_REQUIRED_FIELDS = ["content-length", "warc-date", "warc-record-id", "warc-type"]
_MAX_START_MARKER_BYTES = 10
_SMALL_READ, _LARGE_READ = 4096, 1024**2


class Record(NamedTuple):
    """A valid record with lowercase field names.

    ``offset`` is the file position of its gzip member or, if uncompressed, its version line.
    """

    offset: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A corrupt byte range from ``offset`` to ``end``; ``reason`` is the first validation error."""

    offset: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest in Base32, the conventional encoding in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, adding its block digest and content length.

    The record is compressed as its own gzip member unless ``gzip_level`` is None. Fields whose
    value is None are omitted.
    """
    digest = f"sha1:{sha1_base32(block)}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [f"WARC/1.1\r\n{''.join(lines)}\r\n".encode(), block, _BLANK_LINE]
    )
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def recover_records(
    archive: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield an archive's valid records and the corrupt gaps between them, in order.

    After a validation error, reading resumes at the next gzip member or version line that passes
    validation. A header or block larger than ``max_record_bytes`` is treated as corrupt, since it
    looks the same as a corrupt length. Gzip members have no size limit, as an archive may be
    compressed as a single member. Corruption in a member is reported as a gap covering the whole
    member, after any records recovered from it.
    """
    source = _BufferedFile(archive)
    position, gap = 0, None
    while position < source.size:
        entries, end, reason = _read_entry_at(source, position, max_record_bytes)
        resync_pattern = _RECORD_START_CANDIDATE
        for entry in entries:
            if gap:
                yield gap._replace(end=position)
            yield entry
            # Gzip may store records uncompressed, so resync only at a member start to avoid
            # reading the recovered records twice.
            gap, resync_pattern = None, _MEMBER_START
        if reason:
            gap = gap or Gap(position, source.size, reason)
            end = source.next_start(position + 1, resync_pattern)
        position = end
    if gap:
        yield gap


class _ByteSource(ABC):
    """A source of ``size`` bytes from which records are read."""

    size: int

    @abstractmethod
    def read(self, start: int, length: int) -> bytes:
        """Read up to ``length`` bytes at ``start``."""

    def pass_over(self, position: int) -> None:
        """Signal that the bytes before ``position`` will not be read again and can be discarded."""

    def next_start(self, position: int, pattern: re.Pattern) -> int:
        """Return the offset of the next match of ``pattern``, or ``size`` if there is none."""
        for start in range(position, self.size, _SMALL_READ):
            self.pass_over(start)
            if match := pattern.search(
                self.read(start, _SMALL_READ + _MAX_START_MARKER_BYTES)
            ):
                return start + match.start()
        return self.size


class _BufferedFile(_ByteSource):
    """A random-access file reader with a single buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start < self._start or end > self._start + len(self._buffer):
            length = min(max(length, _LARGE_READ), self.size - start)
            self._start, self._buffer = start, self._file.read_at(length, start)
        return self._buffer[start - self._start : end - self._start]


class _GzipMember(_ByteSource):
    """The decompressed content of the gzip member from ``offset`` to ``end``.

    If the member is corrupt, the content stops at the error and ``damage`` holds the reason. The
    member is validated up front; a large one is then decompressed again, lazily, as it is read.
    """

    def __init__(self, file: _BufferedFile, offset: int) -> None:
        self.offset = offset
        self.end = offset
        self.size = 0
        self.damage = None
        self._start, self._buffer = 0, bytearray()
        try:
            for chunk, end in _inflate(file, offset):
                self.size, self.end = self.size + len(chunk), end
                self._buffer += chunk
                if self.size > _LARGE_READ:
                    self._buffer.clear()
        except _CorruptRecordError as error:
            self.damage = str(error)
        self._parts = (chunk for chunk, _ in _inflate(file, offset))

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        while self._start + len(self._buffer) < end:
            self._buffer += next(self._parts)
        return bytes(memoryview(self._buffer)[start - self._start : end - self._start])

    def pass_over(self, position: int) -> None:
        del self._buffer[: position - self._start]
        self._start = position


def _inflate(file: _BufferedFile, position: int) -> Iterator[tuple[bytes, int]]:
    """Decompress a gzip member, yielding each chunk and the file position after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := file.read(position, _SMALL_READ)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        position += len(compressed) - len(decompressor.unused_data)
        yield chunk, position


def _read_entry_at(
    file: _BufferedFile, start: int, max_bytes: int
) -> tuple[Iterable[Record | Gap], int, str | None]:
    """Read the member or record at ``start``; return its entries, end offset and any error."""
    if file.read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        member = _GzipMember(file, start)
        return _read_member(member, max_bytes), member.end, member.damage
    try:
        record, end = _read_record(file, start, max_bytes)
    except _CorruptRecordError as error:
        return [], start, str(error)
    return [record], end, None


def _read_member(member: _GzipMember, max_bytes: int) -> Iterator[Record | Gap]:
    """Yield the records in a gzip member.

    A corrupt member yields only records that have a block digest and are followed by another.
    """
    position, reason = 0, None
    while position < member.size:
        member.pass_over(position)
        try:
            record, position = _read_record(member, position, max_bytes)
        except _CorruptRecordError as error:
            reason, position = reason or str(error), member.next_start(
                position + 1, _VERSION_LINE
            )
            continue
        if not member.damage or (
            _DIGEST.fullmatch(record.fields.get("warc-block-digest", ""))
            and _VERSION_LINE.match(member.read(position, _MAX_START_MARKER_BYTES))
        ):
            yield record._replace(offset=member.offset)
    if reason and not member.damage:
        yield Gap(member.offset, member.end, reason)


def _read_record(source: _ByteSource, start: int, max_bytes: int) -> tuple[Record, int]:
    header = _read_header(source, start, max_bytes)
    fields = _parse_header_fields(header)

    declared_length = fields["content-length"]
    if (
        not re.fullmatch("[0-9]{1,18}", declared_length)
        or int(declared_length) > max_bytes
    ):
        raise _CorruptRecordError("impossible length")
    block_start = start + len(header) + len(_BLANK_LINE)
    length = int(declared_length)
    end = block_start + length + len(_BLANK_LINE)
    # Check the record terminator first, so a corrupt length does not exhaust memory.
    tail_bytes = min(end - block_start, _LARGE_READ)
    if end > source.size or not source.read(end - tail_bytes, tail_bytes).endswith(
        _BLANK_LINE
    ):
        raise _CorruptRecordError("wrong length")
    block = source.read(block_start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, fields, _extract_verified_payload(fields, block)), end


def _read_header(source: _ByteSource, start: int, max_bytes: int) -> bytes:
    """Read the header up to its blank line, failing early if it is malformed or too long."""
    buffer = source.read(start, _SMALL_READ)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptRecordError("no version line")
    while (end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) >= min(
            max_bytes, source.size - start
        ) or _MALFORMED_HEADER_LINE.search(buffer):
            raise _CorruptRecordError("unfinished header")
        buffer = source.read(start, min(2 * len(buffer), max_bytes))
    return buffer[:end]


def _extract_verified_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return the block without its HTTP header and chunked transfer encoding.

    The digest of a complete payload is verified unless the record has a block digest.
    """
    raw_body = payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, raw_body = block.partition(_BLANK_LINE)
        payload = (
            _decode_chunked_body(raw_body) if _CHUNKED.search(http_header) else raw_body
        )
    is_complete = fields[
        "warc-type"
    ] != "revisit" and _PARTIAL_RECORD_FIELDS.isdisjoint(fields)
    if is_complete and "warc-block-digest" not in fields:
        # Crawlers differ on whether the digest covers the chunk framing.
        expected_digest = fields.get("warc-payload-digest", "")
        if not (
            _matches_digest(payload, expected_digest)
            or _matches_digest(raw_body, expected_digest)
        ):
            raise _CorruptRecordError("wrong payload digest")
    return payload


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not valid chunked encoding."""
    chunks, position = [], 0
    while match := _CHUNK_SIZE.match(body, position):
        end = match.end() + int(match[1], 16)
        if end == match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[match.end() : end])
        position = end + 2
    return body


def _parse_header_fields(header: bytes) -> dict[str, str]:
    try:
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")[1:]
        pairs = [line.split(":", 1) for line in lines]
        fields = {name.lower(): value.strip(" \t") for name, value in pairs}
    except ValueError:
        raise _CorruptRecordError("malformed header") from None
    # A truncated header runs into the next one, which produces duplicate fields.
    if (
        sorted(name.lower() for name, _ in pairs if name.lower() in _REQUIRED_FIELDS)
        != _REQUIRED_FIELDS
    ):
        raise _CorruptRecordError("mandatory field missing or repeated")
    return fields


def _matches_digest(content: bytes, expected_digest: str) -> bool:
    """Verify a Base32 or Base16 digest. Missing or unrecognized digests pass unchecked."""
    if not (match := _DIGEST.fullmatch(expected_digest)):
        return True
    digest = hashlib.new(match[1].lower(), content).digest()
    encodings = base64.b32encode(digest).rstrip(b"="), base64.b16encode(digest)
    return match[2].upper().encode() in encodings
