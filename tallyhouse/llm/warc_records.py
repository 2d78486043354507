"""Encode WARC 1.1 records as gzip members, and read the members that belong to a byte range."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 31
_DOUBLE_CRLF = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 24
# Maximum size of a deflate stored block. An archive nested in a payload cannot appear verbatim for longer than this.
_MAX_STORED_BLOCK_BYTES = 65_535


@dataclass(frozen=True)
class ArchiveMember:
    """An archive's bytes from ``offset`` to ``end``: one record, or a corrupt range if ``headers`` is None."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes | None = None

    @property
    def payload(self) -> bytes | None:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        is_http = self.headers and self.headers.get("content-type", "").startswith(
            "application/http"
        )
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode one record as a standalone gzip member."""
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return zlib.compress(
        f"WARC/1.1\r\n{fields}\r\n".encode() + block + _DOUBLE_CRLF, level, _GZIP_WBITS
    )


class WarcArchive:
    """A seekable ``.warc.gz`` file of ``size`` bytes with one record per gzip member."""

    def __init__(self, file: BinaryIO, size: int):
        self.file, self.size = file, size

    def members(self, start: int, end: int) -> Iterator[ArchiveMember]:
        """Yield the members that start in the byte range; adjacent ranges never duplicate or skip a member.

        Reading runs from this range's first verified record boundary to that of the next range. Corrupt bytes,
        and any preceding records too close to them to be verified, therefore belong to the earlier range.
        """
        offset = (
            0
            if start == 0
            else next(filter(self._is_trusted, self._candidates(start, end)), self.size)
        )
        while offset < self.size and not (offset >= end and self._is_trusted(offset)):
            member = self._decode(offset)
            if member is None:
                member = ArchiveMember(
                    offset,
                    next(
                        filter(self._decode, self._candidates(offset + 1, self.size)),
                        self.size,
                    ),
                )
            yield member
            offset = member.end

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _READ_BYTES):
            chunk = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _is_trusted(self, start: int) -> bool:
        """Check that valid records run from ``start`` to EOF, or further than a nested archive's records could."""
        offset = start
        while offset < self.size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            member = self._decode(offset)
            if member is None:
                return False
            offset = member.end
        return True

    def _decode(self, start: int) -> ArchiveMember | None:
        """Decode the member at ``start``, or return None if its WARC header, length or checksum is invalid."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        offset = start
        headers = None
        block_start = 0
        expected_size = _MAX_HEADER_BYTES
        try:
            while (
                not inflater.eof
                and len(record) <= expected_size
                and (compressed := self._read(offset, _READ_BYTES))
            ):
                record += inflater.decompress(compressed)
                offset += len(compressed)
                if headers is None and (header_end := record.find(_DOUBLE_CRLF)) >= 0:
                    headers, block_start = _parse_headers(
                        bytes(record[:header_end])
                    ), header_end + len(_DOUBLE_CRLF)
                    expected_size = (
                        block_start
                        + int(headers.get("content-length", ""))
                        + len(_DOUBLE_CRLF)
                    )
        except (zlib.error, ValueError):
            return None
        if headers is None or not inflater.eof or len(record) != expected_size:
            return None
        block = bytes(record[block_start : -len(_DOUBLE_CRLF)])
        return ArchiveMember(start, offset - len(inflater.unused_data), headers, block)

    def _read(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse WARC header fields into a dict keyed by lower-cased name, unfolding continuation lines."""
    version = _VERSION_PATTERN.match(header)
    if not version:
        raise ValueError("Not a WARC record.")
    lines = _HEADER_FOLD_PATTERN.sub(
        " ", header[version.end() :].decode(errors="replace")
    ).split("\r\n")
    return {
        name.lower(): value.strip(" \t")
        for name, value in (line.split(":", 1) for line in lines)
    }
