"""Convert legacy ARC web archives to WARC, and read WARC files.

Each archive is streamed from its source location twice: once to index its captures and once to convert them. Only
the index is shuffled, to find duplicate payloads across the whole collection. A file is the unit of work, and records
are read into memory one at a time.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.llm.formats import arc, warc
from orderflow.llm.formats.files import create_file, open_unzipped
from orderflow.llm.support.arrays import BATCH_BYTES
from orderflow.llm.support.rows import materialize_and_free_shuffles
from orderflow.operators.skew import (
    repartition_by_key_hash,
    get_full_parallelism,
    salted_join,
)
from orderflow.storage import Location

_CAPTURE_SCHEMA = """path string, offset long, url string, captured_at timestamp_ntz, http_headers string,
    payload_bytes long, payload_digest string"""
_CONVERSION_RESULT_SCHEMA = (
    "arc_path string, path string, n_captures long, n_revisits long, damage string"
)
_WARC_RECORD_SCHEMA = """record_id string, record_type string, url string, date string, refers_to string, payload_digest string,
    http_headers string, payload binary"""

_ROW_OVERHEAD_BYTES = 1024
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


def convert_arc_files(
    files_df: DataFrame,
    output_dir: str,
    *,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC file to ``output_dir`` for each plain or gzipped ARC file in the ``path`` column of ``files_df``.

    A version block becomes a ``warcinfo`` record, an HTTP capture a ``response`` and any other capture a ``resource``.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: all but the first become
    ``revisit`` records. They are ordered by ascending ``precedence``, an expression over the columns of
    ``index_arc_files`` that defaults to the capture time. Nulls sort last, and path and offset break ties. Record ids
    are derived from path and offset, so reruns produce byte-identical output.

    Returns one row per file with ``arc_path``, the output ``path``, ``n_captures``, ``n_revisits`` and ``damage``
    (the error message, if any). A corrupt file is converted up to its first corrupt record. Empty and very long
    payloads are preserved as is. Null paths are ignored and duplicate paths are converted once. Empty input produces
    no files, and other columns are ignored.
    """
    output_uri = Location(files_df.sparkSession, output_dir).qualified()
    captures_df = materialize_and_free_shuffles(index_arc_files(files_df))
    eligible_df = captures_df.where(
        (F.col("http_headers") != "") & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    revisits_df = _find_revisits(
        eligible_df, F.col("captured_at") if precedence is None else precedence
    )

    def convert_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path, entries in groupby(rows, itemgetter("path")):
            yield _convert_file(
                path,
                (entry for entry in entries if entry["original"]),
                output_uri,
                gzip_level,
            )

    work_items_df = repartition_by_key_hash(
        _get_distinct_paths(files_df).unionByName(
            revisits_df, allowMissingColumns=True
        ),
        "path",
    )
    return materialize_and_free_shuffles(
        _map_partitions_in_batches(
            work_items_df.sortWithinPartitions("path", "offset"),
            convert_partition,
            _CONVERSION_RESULT_SCHEMA,
        )
    )


def index_arc_files(files_df: DataFrame) -> DataFrame:
    """Index each readable capture: path, offset, url, captured_at, http_headers, payload_bytes and payload_digest."""

    def index_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_unzipped(row["path"]) as stream, suppress(
                arc.CorruptArchiveError
            ):
                captures = (
                    record
                    for record in arc.read_records(stream)
                    if not record.describes_file
                )
                yield from (
                    _build_index_entry(row["path"], record) for record in captures
                )

    return _map_partitions_in_batches(
        _get_distinct_paths(files_df).repartition(get_full_parallelism(files_df)),
        index_partition,
        _CAPTURE_SCHEMA,
    )


def read_warc_files(files_df: DataFrame) -> DataFrame:
    """Read the WARC files in the ``path`` column, one row per record. A block digest mismatch raises an error.

    The columns are record_id, record_type, url, date, refers_to, payload_digest, http_headers and payload. A revisit
    has an empty payload, and its ``refers_to`` is the id of the record that holds the payload.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_unzipped(row["path"]) as stream:
                yield from (
                    _warc_record_to_row(fields, block)
                    for fields, block in warc.read_records(stream)
                )

    return _map_partitions_in_batches(
        _get_distinct_paths(files_df).repartition(get_full_parallelism(files_df)),
        read_partition,
        _WARC_RECORD_SCHEMA,
    )


def _get_distinct_paths(files_df: DataFrame) -> DataFrame:
    return files_df.select("path").dropna().distinct()


def _find_revisits(captures_df: DataFrame, precedence: Column) -> DataFrame:
    """Return the ``path`` and ``offset`` of each capture with a duplicate payload, and its ``original`` capture."""
    sort_keys = precedence.isNull().alias("is_unranked"), precedence.alias("rank")
    candidates_df = captures_df.select(
        "payload_digest",
        F.struct(*sort_keys, "path", "offset", "url", "captured_at").alias("own"),
    )
    originals_df = candidates_df.groupBy("payload_digest").agg(
        F.min("own").alias("original"), F.count("*").alias("captures")
    )
    duplicates_df = salted_join(
        candidates_df,
        originals_df.where("captures > 1"),
        "payload_digest",
        ["own"],
        "inner",
    )
    original = F.col("original").dropFields("is_unranked", "rank")
    return duplicates_df.where("own != original").select(
        "own.path", "own.offset", original.alias("original")
    )


def _build_index_entry(path: str, record: arc.ArcRecord) -> dict:
    headers, payload = warc.split_http_response(record.content)
    return {
        "path": path,
        "offset": record.offset,
        "url": record.url,
        "captured_at": record.captured_at,
        "http_headers": headers.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": warc.digest(payload),
    }


def _convert_file(
    path: str, revisits: Iterator[dict], output_dir: str, gzip_level: int
) -> dict:
    """Convert one ARC file to WARC and return a summary. ``revisits`` must be sorted by offset."""
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    output_path = (
        f"{output_dir}/{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    )
    summary = {
        "arc_path": path,
        "path": output_path,
        "n_captures": 0,
        "n_revisits": 0,
        "damage": None,
    }
    next_revisit = next(revisits, None)
    with open_unzipped(path) as source, create_file(output_path) as sink:
        try:
            for record in arc.read_records(source):
                original = None
                if next_revisit and next_revisit["offset"] == record.offset:
                    original, next_revisit = next_revisit["original"], next(
                        revisits, None
                    )
                sink.write(
                    warc.build_gzipped_record(
                        *_arc_to_warc_record(path, record, original), gzip_level
                    )
                )
                summary["n_captures"] += not record.describes_file
                summary["n_revisits"] += original is not None
        except arc.CorruptArchiveError as error:
            summary["damage"] = str(error)
    return summary


def _arc_to_warc_record(
    path: str, record: arc.ArcRecord, original: dict | None
) -> tuple[dict[str, str], bytes]:
    """Convert an ARC record to the header fields and content block of a WARC record."""
    fields = {
        "WARC-Record-ID": _make_record_id(path, record.offset),
        "WARC-Date": _format_warc_date(record.captured_at),
    }
    if record.describes_file:
        version_line = record.content.splitlines()[0].decode(errors="replace")
        warcinfo = f"format: WARC File Format 1.1\r\nconverted-from: {record.url}\r\narc-version: {version_line}\r\n"
        return {
            "WARC-Type": "warcinfo",
            **fields,
            "Content-Type": "application/warc-fields",
        }, warcinfo.encode()

    headers, payload = warc.split_http_response(record.content)
    fields |= {
        "WARC-Target-URI": _escape_url(record.url),
        "WARC-Payload-Digest": warc.digest(payload),
    }
    if record.ip_address not in ("-", "0", "0.0.0.0"):
        fields["WARC-IP-Address"] = record.ip_address
    if not headers:
        content_type = (
            record.content_type
            if "/" in record.content_type
            else "application/octet-stream"
        )
        return {
            "WARC-Type": "resource",
            **fields,
            "Content-Type": content_type,
        }, payload
    if original is None:
        return {
            "WARC-Type": "response",
            **fields,
            "Content-Type": warc.HTTP_RESPONSE_CONTENT_TYPE,
        }, record.content
    revisit_fields = {
        "WARC-Profile": warc.REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["path"], original["offset"]),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original["captured_at"]),
        "WARC-Truncated": "length",
    }
    return {
        "WARC-Type": "revisit",
        **fields,
        **revisit_fields,
        "Content-Type": warc.HTTP_RESPONSE_CONTENT_TYPE,
    }, headers


def _make_record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return f"{timestamp.isoformat(timespec='seconds')}Z"


def _escape_url(url: str) -> str:
    return _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)


def _warc_record_to_row(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = warc.split_http_response(block) if is_http else (b"", block)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "http_headers": headers.decode("latin-1"),
        "payload": payload,
    }


def _map_partitions_in_batches(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition and emit the results in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffered_bytes += _ROW_OVERHEAD_BYTES + len(result.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
