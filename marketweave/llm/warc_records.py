"""Encode WARC records (ISO 28500) as gzip members and read them by byte range."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_WINDOW_BYTES, _FEED_BYTES = 1 << 20, 1 << 13
# Deflate can store at most this many uncompressed bytes before it must insert a new block header.
_MAX_STORED_BLOCK_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when there is no complete WARC record at an expected offset."""


def encode_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting header fields whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into header fields (keyed by lowercase name) and a body."""
    header, _, body = data.partition(_BLANK_LINE)
    _, *lines = _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, body


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a WARC record as a standalone gzip member."""
    record = encode_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with the start and end byte offsets of its gzip member in the archive."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


class WarcArchive:
    """A random-access reader for a ``.warc.gz`` file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._window_at, self._window = 0, b""

    def records_between(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield records whose gzip member starts in ``[start, end)``; the last may extend past it.

        Each reader verifies that it stops where the next reader will start. Splits that cover a
        file therefore yield every record exactly once, or one raises ``CorruptArchiveError``.
        """
        end = min(end, self._size)
        offset = self._first_record(start, end) if start else 0
        if offset >= end:
            return
        while offset < end:
            record = self._record_at(offset)
            yield record
            offset = record.end
        self._confirm(offset)

    def _first_record(self, start: int, end: int) -> int:
        """Return the offset of the first record in a byte range, or ``end`` if none is found."""
        while start < end:
            magic_index = self._read(start, _FEED_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if magic_index < 0:
                start += _FEED_BYTES
                continue
            try:
                self._confirm(start + magic_index)
                return start + magic_index
            except CorruptArchiveError:
                start += magic_index + 1
        return end

    def _confirm(self, offset: int) -> None:
        """Raise ``CorruptArchiveError`` unless ``offset`` is a true record boundary.

        The magic bytes can occur by chance, and a payload may itself be an archive, which deflate
        stores uncompressed. A block header interrupts such data after ``_MAX_STORED_BLOCK_BYTES``
        bytes, so consecutive records must parse beyond that distance or to the end of the file.
        """
        scan_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < scan_end:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> WarcRecord:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof and (chunk := self._read(position, _FEED_BYTES)):
                position += len(chunk)
                content += decompressor.decompress(chunk)
                if not b"WARC/".startswith(content[:5]):
                    break
        except zlib.error as error:
            raise CorruptArchiveError(f"no gzip member at byte {offset}") from error
        if not (decompressor.eof and _VERSION_LINE.match(content)):
            raise CorruptArchiveError(f"no whole WARC record at byte {offset}")
        fields, body = parse_message(bytes(content))
        length = fields.get("content-length", "")
        if (
            not length.isdecimal()
            or int(length) > len(body)
            or body[int(length) :].strip(b"\r\n")
        ):
            raise CorruptArchiveError(
                f"the record at byte {offset} is not as long as it says"
            )
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            fields,
            body[: int(length)],
        )

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._window_at or end > self._window_at + len(self._window):
            self._window_at, self._window = offset, self._file.read_at(
                _WINDOW_BYTES, offset
            )
        return self._window[offset - self._window_at : end - self._window_at]
