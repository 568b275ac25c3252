"""Tests for ARC to WARC conversion. All captures and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderflow.llm.archives import convert_arc_files, read_warc_files
from orderflow.llm.formats import arc, warc
from orderflow.llm.formats.files import create_file
from tests.results import to_multiset

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(
    version: int, url: str, content: bytes, date="19961104142103", kind="text/html"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 test.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_header(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://test.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        kind="text/plain",
    )


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture
def archives(corpus, tmp_path):
    def write_archives(**contents: bytes):
        for name, content in contents.items():
            (tmp_path / f"{name} file.arc").write_bytes(content)
        return corpus(
            [(None,), *2 * [(f"{tmp_path}/{name} file.arc",) for name in contents]],
            "path string",
        )

    return write_archives


@pytest.mark.parametrize("version", [1, 2])
def test_splits_records_by_declared_length_and_allows_spaces_in_headers(version):
    nested_record = make_arc_record(version, "http://example.org/inside", b"x")
    outer_record = make_arc_record(
        version,
        "http://example.org/a b",
        nested_record,
        "199611041421",
        "text/html; charset=utf-8",
    )
    content = (
        make_arc_header(version)
        + outer_record
        + make_arc_record(version, "dns:example.org", b"")
    )

    _, page, dns_record = arc.read_records(io.BytesIO(content))

    assert page[:4] == (
        len(make_arc_header(version)),
        "http://example.org/a b",
        "192.0.2.7",
        datetime(1996, 11, 4, 14, 21),
    )
    assert (page.content_type, page.content, dns_record.content) == (
        "text/html; charset=utf-8",
        nested_record,
        b"",
    )


@pytest.mark.parametrize(
    "content",
    [
        make_arc_record(1, "http://example.org/", b"no version block"),
        make_arc_header(3),
        make_arc_header(2)
        + make_arc_record(1, "http://example.org/", b"fields of the other version"),
        make_arc_header(1)
        + make_arc_record(1, "http://example.org/", b"cut short")[:-4],
        make_arc_header(1)
        + make_arc_record(
            1, "http://example.org/", b"no such day", date="19961345000000"
        ),
        make_arc_header(1) + b"http://example.org/ 0 19961104142103 text/html -5\n",
    ],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(arc.CorruptArchiveError):
        list(arc.read_records(io.BytesIO(content)))


def test_converts_both_arc_versions_and_writes_later_duplicates_as_revisits(
    archives, out
):
    large_payload = bytes(range(256)) * 20_000
    v1_records = [
        make_arc_header(1),
        make_arc_record(1, "http://example.org/a b", HTTP_OK_HEADER + b"same"),
        make_arc_record(1, "dns:example.org", b"same"),
    ]
    v2_records = [
        make_arc_header(2),
        make_arc_record(
            2, "http://example.org/c", HTTP_OK_HEADER + b"same", "19950101000000"
        ),
        make_arc_record(2, "x:", HTTP_OK_HEADER + large_payload),
    ]
    files_df = archives(
        old=b"".join(v1_records), new=b"".join(map(gzip.compress, v2_records))
    )

    converted_df = convert_arc_files(files_df, out)

    records = read_warc_files(converted_df).collect()
    captures = {row.url: row for row in records if row.record_type != "warcinfo"}
    assert {
        url: (row.record_type, row.date, row.payload_digest, row.payload)
        for url, row in captures.items()
    } == {
        "http://example.org/a%20b": (
            "revisit",
            "1996-11-04T14:21:03Z",
            sha1(b"same"),
            b"",
        ),
        "dns:example.org": ("resource", "1996-11-04T14:21:03Z", sha1(b"same"), b"same"),
        "http://example.org/c": (
            "response",
            "1995-01-01T00:00:00Z",
            sha1(b"same"),
            b"same",
        ),
        "x:": ("response", "1996-11-04T14:21:03Z", sha1(large_payload), large_payload),
    }
    assert (
        captures["http://example.org/a%20b"].refers_to
        == captures["http://example.org/c"].record_id
    )
    assert (
        len(
            {
                row.record_id
                for row in records
                if re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", row.record_id)
            }
        )
        == 6
    )
    assert to_multiset(
        converted_df, "n_captures", "n_revisits", "damage"
    ) == to_multiset([(2, 1, None), (2, 0, None)])

    first_run_output = {path: path.read_bytes() for path in Path(out).iterdir()}
    convert_arc_files(files_df, out)
    assert {path: path.read_bytes() for path in Path(out).iterdir()} == first_run_output


def test_revisits_respect_precedence_and_min_revisit_bytes(archives, out):
    payloads = {
        "u:1": b"long one",
        "u:2": b"long one",
        "u:3": b"long one",
        "u:4": b"",
        "u:5": b"",
    }
    files_df = archives(
        only=make_arc_header(1)
        + b"".join(
            make_arc_record(1, url, HTTP_OK_HEADER + payload)
            for url, payload in payloads.items()
        )
    )

    converted_df = convert_arc_files(
        files_df, out, precedence=F.when(F.col("url") != "u:1", 0), min_revisit_bytes=8
    )

    assert to_multiset(
        read_warc_files(converted_df).filter("record_type = 'revisit'"), "url"
    ) == to_multiset([("u:1",), ("u:3",)])


def test_truncated_file_is_converted_up_to_last_valid_record(archives, out):
    gzip_members = [
        make_arc_header(1),
        make_arc_record(1, "u:1", HTTP_OK_HEADER + b"whole"),
        make_arc_record(1, "u:2", HTTP_OK_HEADER + bytes(range(256))),
    ]

    converted_df = convert_arc_files(
        archives(cut=b"".join(map(gzip.compress, gzip_members))[:-60], empty=b""), out
    )

    assert to_multiset(
        converted_df.selectExpr("n_captures", "damage IS NULL")
    ) == to_multiset([(1, False), (0, True)])
    assert to_multiset(
        read_warc_files(converted_df).filter("url IS NOT NULL"), "payload"
    ) == to_multiset([(b"whole",)])


def test_block_digest_mismatch_raises():
    content = gzip.decompress(
        warc.build_gzipped_record({"WARC-Type": "resource"}, b"payload", 1)
    )

    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    ) and content.endswith(b"\r\n\r\npayload\r\n\r\n")
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(content.replace(b"payload", b"changed"))))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), create_file(f"{tmp_path}/half") as stream:
        stream.write(bytes(1 // 0))

    assert not list(tmp_path.iterdir())


def test_empty_input_returns_no_records(archives, out):
    assert read_warc_files(convert_arc_files(archives(), out)).isEmpty()
