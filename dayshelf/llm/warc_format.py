"""Read and write gzip-compressed WARC 1.1 records, with support for splits that start at any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
# Maximum size of a stored (uncompressed) deflate block. Longer data is split by block headers.
_MAX_STORED_BLOCK_BYTES = 65535


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record whose gzip member spans bytes ``offset:end`` of the file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def pack_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as a gzip member, omitting headers whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        header_bytes + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


class WarcReader:
    """Reads WARC records from any byte range of an open file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records whose gzip members start in ``start:stop``, even if they end past ``stop``.

        Also validates the following member, because the next split would silently skip a corrupt first member.
        """
        for record in self._chain(self._first_member(start, stop), stop):
            yield record
            if stop <= record.end < self._size:
                self._decode(record.end)

    def _first_member(self, start: int, stop: int) -> int:
        if start == 0:
            return 0
        for offset in self._candidates(start, stop):
            try:
                next_offset = self._decode(offset).end
            except InvalidRecordError:
                continue
            try:
                self._skip(next_offset, offset + _MAX_STORED_BLOCK_BYTES + 1)
            except InvalidRecordError:
                # Only a scan from the start of the file can distinguish a nested archive from corruption.
                return self._skip(0, start)
            return offset
        return stop

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _READ_BYTES):
            chunk = self._read(
                chunk_start, min(_READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _chain(self, offset: int, stop: int) -> Iterator[WarcRecord]:
        while offset < min(stop, self._size):
            yield (record := self._decode(offset))
            offset = record.end

    def _skip(self, offset: int, stop: int) -> int:
        return max((record.end for record in self._chain(offset, stop)), default=offset)

    def _decode(self, offset: int) -> WarcRecord:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            if not (chunk := self._read(position, _FEED_BYTES)):
                raise InvalidRecordError(f"the member at byte {offset} is cut off")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise InvalidRecordError(
                    f"no intact gzip member at byte {offset}"
                ) from error
            position += len(chunk)
            if (len(content) >= 16 or decompressor.eof) and not _VERSION_PATTERN.match(
                content
            ):
                raise InvalidRecordError(f"no WARC header at byte {offset}")
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
            raise InvalidRecordError(
                f"the member at byte {offset} is not one record of its stated length"
            )
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        skip = offset - self._window_start
        if skip < 0 or skip + size > len(self._window):
            self._window, self._window_start, skip = (
                self._file.read_at(max(size, _READ_BYTES), offset),
                offset,
                0,
            )
        return self._window[skip : skip + size]
