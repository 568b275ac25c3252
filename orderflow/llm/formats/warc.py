"""Read and write WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with a ``sha1:`` prefix, as is conventional in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the trailing blank line) and payload. Other content is all payload."""
    separator = _END_OF_HEADERS.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def build_gzipped_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, adding its content length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {_CONTROL_CHARS.sub(' ', value)}\r\n"
        for name, value in fields.items()
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", gzip_level, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block. A corrupt record raises an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {line[:40]!r}.")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        expected_digest = fields.get("warc-block-digest", "")
        block = stream.read(length)
        if len(block) < length or (
            expected_digest.startswith("sha1:") and expected_digest != digest(block)
        ):
            raise ValueError(
                f"The block of record {fields.get('warc-record-id')} is damaged."
            )
        yield fields, block
