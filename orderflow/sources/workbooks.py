"""Parse downloaded workbooks into a single DataFrame of sheet rows. Each file is parsed by one task.

In addition to ``content``, a download may have the columns in ``SETTING_COLUMN_TYPES``. The reader extracts only the
selected ``sheets`` (all if none are given), maps headers to their standard names using ``headers``, and copies the
other settings to every row.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.rows import last_per_key
from orderflow.operators.sheets import KNOWN_HEADERS
from orderflow.operators.skew import (
    repartition_by_key_hash,
    is_broadcast,
    prefilter_by_keys,
    skew_join,
)
from orderflow.sources.xlsx import UnreadableWorkbook, read_rows
from orderflow.storage import materialize
from orderflow.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DOWNLOAD_COLUMNS = ("file_path", "file_name", "modified_at")
DOWNLOAD_ORDER = ("modified_at", "file_path")
SETTING_COLUMN_TYPES = {
    "profile": "string",
    "frozen_prefixes": "array<string>",
    "sheets": "array<string>",
    "headers": "map<string, string>",
}

_SHEET_ROWS_SCHEMA = """
    file_path string, file_name string, modified_at timestamp_ntz, profile string, frozen_prefixes array<string>,
    sheet_pos int, sheet string, is_chosen boolean, known_columns map<string, int>, row_no int,
    cells array<struct<col_no: int, header: string, value: string>>, error string"""
_ROWS_PER_BATCH, _BATCHES_HELD = 2_000, 16
_FIRST_PASS_DOWNLOAD_LIMIT = 3


def with_sheet_selection(downloads_df: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Set the same sheet selection on every download. An empty selection means all sheets."""
    return (
        downloads_df.withColumn("sheets", F.lit(list(sheets)))
        if sheets
        else downloads_df
    )


def read_sheet_rows(downloads_df: DataFrame, empty_cells: bool = False) -> DataFrame:
    """Return one row per non-empty row of each selected sheet, with its non-empty ``cells`` in column order.

    The header row (row 0) of every sheet is included, even if it is blank or the sheet is not selected. Each row
    carries its sheet's ``known_columns``, which maps each known form header to the leftmost column with that header.
    With ``empty_cells``, rows also include the empty cells of columns that have a header. An unreadable download
    produces a single row with an ``error``.
    """
    return _parse_downloads(
        repartition_by_key_hash(_select_reader_columns(downloads_df), "file_path"),
        empty_cells=empty_cells,
    )


def read_latest_sheet_rows(downloads_df: DataFrame) -> DataFrame:
    """Like ``read_sheet_rows``, but only for each workbook's latest readable download. The result is materialized.

    Downloads are full snapshots, so a task tries a workbook's latest few, newest first, and stops at the first readable
    one. Older downloads are parsed only if all of those are unreadable. Every failed attempt keeps its error row.

    If the input is too large to broadcast, it is prefiltered by file name and modification time to avoid shuffling the
    content of older downloads.
    """
    recent_df = (
        downloads_df
        if is_broadcast(downloads_df)
        else prefilter_by_keys(
            downloads_df, _get_latest_downloads(downloads_df), "file_path"
        )
    )
    sorted_df = repartition_by_key_hash(
        _get_latest_downloads(recent_df), "file_name"
    ).sortWithinPartitions("file_name", "age")
    rows_df = materialize(
        _parse_downloads(sorted_df.drop("age"), one_per_workbook=True)
    )

    failed_workbooks_df = (
        get_unreadable_downloads(rows_df)
        .groupBy("file_name")
        .count()
        .where(F.col("count") == _FIRST_PASS_DOWNLOAD_LIMIT)
    )
    if failed_workbooks_df.isEmpty():
        return rows_df
    older_df = skew_join(
        downloads_df, failed_workbooks_df, "file_name", "left_semi"
    ).join(get_unreadable_downloads(rows_df), "file_path", "left_anti")
    fallback_df = materialize(read_sheet_rows(older_df))
    latest_paths_df = last_per_key(
        get_readable_downloads(fallback_df), ["file_name"], DOWNLOAD_ORDER
    ).select("file_path")
    filtered_fallback_df = skew_join(
        fallback_df,
        latest_paths_df.union(
            get_unreadable_downloads(fallback_df).select("file_path")
        ),
        "file_path",
        "left_semi",
    )
    return rows_df.unionByName(materialize(filtered_fallback_df))


def get_unreadable_downloads(rows_df: DataFrame) -> DataFrame:
    """Return the downloads in the sheet rows that failed to parse, with their errors."""
    return rows_df.dropna(subset="error").select(*DOWNLOAD_COLUMNS, "error")


def get_readable_downloads(rows_df: DataFrame) -> DataFrame:
    """Return one row per successfully parsed download in the sheet rows."""
    return rows_df.where("sheet_pos = 0 AND row_no = 0").select(*DOWNLOAD_COLUMNS)


def get_superseded_downloads(downloads_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return the downloads that have neither sheet rows nor an error row because a newer download superseded them."""
    attempted_df = rows_df.where(
        "error IS NOT NULL OR (sheet_pos = 0 AND row_no = 0)"
    ).select("file_path")
    return downloads_df.select(*DOWNLOAD_COLUMNS).join(
        attempted_df, "file_path", "left_anti"
    )


def build_download_history(rows_df: DataFrame) -> DataFrame:
    """Return the readable downloads, with the path of the same workbook's previous one, if any, in ``before``."""
    history = OrderedGroups.of(
        get_readable_downloads(rows_df), ["file_name"], DOWNLOAD_ORDER
    )
    return history.with_previous("before", F.col("file_path")).rows


def is_blank_workbook(content: Column) -> Column:
    """Check whether a workbook is readable and has no data rows. Parsing stops at the first data row."""

    @F.arrow_udf("boolean")
    def is_blank_udf(contents: pa.Array) -> pa.Array:
        return pa.array([_is_blank(scalar.as_py()) for scalar in contents], pa.bool_())

    return is_blank_udf(content)


def _is_blank(content: bytes) -> bool:
    try:
        return all(row.row_no == 0 for row in read_rows(content))
    except UnreadableWorkbook:
        return False


def _select_reader_columns(downloads_df: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in SETTING_COLUMN_TYPES.items()
        if name not in downloads_df.columns
    }
    return downloads_df.withColumns(missing_columns).select(
        *DOWNLOAD_COLUMNS, *SETTING_COLUMN_TYPES, "content"
    )


def _get_latest_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return each workbook's latest downloads, ranked from 1 in ``age``. Spark pushes the limit below the shuffle."""
    recency_window = Window.partitionBy("file_name").orderBy(
        *map(F.desc, DOWNLOAD_ORDER)
    )
    ranked_df = _select_reader_columns(downloads_df).withColumn(
        "age", F.row_number().over(recency_window)
    )
    return ranked_df.where(F.col("age") <= _FIRST_PASS_DOWNLOAD_LIMIT)


def _parse_downloads(
    downloads_df: DataFrame, one_per_workbook: bool = False, empty_cells: bool = False
) -> DataFrame:
    """Parse each partition's downloads in order. ``one_per_workbook`` skips those after a workbook's first success."""
    schema = StructType.fromDDL(_SHEET_ROWS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_batches(download: dict) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows_with_headers(download, empty_cells)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def iter_validated_batches(download: dict) -> Iterator[pa.RecordBatch]:
        # A corrupt workbook must not emit partial output. If it is too large to buffer, validate it with a full read.
        batches = iter_batches(download)
        buffered_batches = list(islice(batches, _BATCHES_HELD))
        if len(buffered_batches) == _BATCHES_HELD:
            deque(read_rows(download["content"]), maxlen=0)
        yield from buffered_batches
        yield from batches

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_parsed_name = None
        for download in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        ):
            if one_per_workbook and download["file_name"] == last_parsed_name:
                continue
            try:
                yield from iter_validated_batches(download)
                last_parsed_name = download["file_name"]
            except UnreadableWorkbook as exc:
                yield pa.RecordBatch.from_pylist(
                    [{**download, "error": str(exc)}], arrow_schema
                )

    return downloads_df.mapInArrow(parse_partition, schema)


def _iter_rows_with_headers(download: dict, empty_cells: bool) -> Iterator[dict]:
    header_mapping, headers, sheet_metadata = dict(download["headers"] or ()), {}, {}
    for sheet_pos, sheet, row_no, values in read_rows(download["content"]):
        if row_no == 0:
            headers = values = {
                col_no: header_mapping.get(header, header)
                for col_no, header in sorted(values.items())
            }
            known_columns = {
                header: col_no
                for col_no, header in reversed(headers.items())
                if header in KNOWN_HEADERS
            }
            is_selected = not download["sheets"] or sheet in download["sheets"]
            sheet_metadata = {
                "sheet_pos": sheet_pos,
                "sheet": sheet,
                "is_chosen": is_selected,
                "known_columns": known_columns,
            }
        elif not sheet_metadata["is_chosen"]:
            continue
        columns = sorted(values.keys() | headers.keys() if empty_cells else values)
        cells = [
            (col_no, headers.get(col_no), values.get(col_no)) for col_no in columns
        ]
        yield {**download, **sheet_metadata, "row_no": row_no, "cells": cells}
