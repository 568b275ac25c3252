"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

Each record is a header line, whose last field is the content length, followed by that many bytes. The first record
is the version block. Its content starts with the ARC version, which determines the header fields of later records.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO, NamedTuple

# Crawlers wrote unescaped spaces in URLs and content types, so the pattern anchors on the date field.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>.*)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_FIELDS_PATTERN + rb" \d+"),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    b"2": re.compile(_COMMON_FIELDS_PATTERN + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ \d+"),
}
_LONGEST_HEADER, _READ_BYTES = 1 << 22, 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive is corrupt and can't be read any further."""


class ArcRecord(NamedTuple):
    """A capture or a version block. ``offset`` is in uncompressed bytes, and ``captured_at`` is in UTC."""

    offset: int
    url: str
    ip_address: str
    captured_at: datetime
    content_type: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this record is a version block rather than a capture."""
        return self.url.startswith("filedesc:")


def read_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an uncompressed stream, which may contain several concatenated ARC files."""
    offset, header_pattern = 0, None
    try:
        while line := stream.readline(_LONGEST_HEADER):
            content = b""
            if line.strip():
                content = _read_exactly(stream, int(line.split()[-1]))
                if line.startswith(b"filedesc:"):
                    header_pattern = _HEADER_PATTERNS.get(content.partition(b" ")[0])
                yield _parse_record(offset, header_pattern, line.rstrip(), content)
            offset += len(line) + len(content)
    except (ValueError, EOFError, zlib.error, BadGzipFile) as error:
        raise CorruptArchiveError(f"Record at byte {offset}: {error}") from error


def _parse_record(
    offset: int, header_pattern: re.Pattern | None, line: bytes, content: bytes
) -> ArcRecord:
    if header_pattern is None:
        raise ValueError("no block of a known ARC version comes before it")
    match = header_pattern.fullmatch(line)
    if match is None:
        raise ValueError("its header line lacks fields")
    url, ip_address, date, content_type = (
        field.decode(errors="replace") for field in match.groups()
    )
    captured_at = datetime.fromisoformat(f"{date[:8]}T{date[8:]:0<6}")
    return ArcRecord(offset, url, ip_address, captured_at, content_type, content)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length fails at EOF instead of running out of memory."""
    chunks, remaining = [], length
    while remaining > 0 and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(f"it declares {length} bytes, but {length - remaining} follow")
    return b"".join(chunks)
