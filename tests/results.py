"""Helpers for inspecting job results and output files independently of the library under test."""

import io
import posixpath
import zipfile
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from xml.dom import minidom

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from orderflow.sources.tables import SCHEMAS


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset for order-independent comparison. Floats are rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in df.select(column).collect())


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the input tables."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(sql)


def read_parquet_column(directory: str | Path, column: str) -> list:
    """Read a column from all Parquet files under a directory, ordered by file path and then row position."""
    files = sorted(filter(Path.is_file, Path(directory).rglob("*.parquet")))
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read([column])[column].to_pylist()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by shuffles whose schema includes the given column."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        has_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if has_column else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def capture_plans(monkeypatch, target: object, name: str) -> list[str]:
    """Patch a function and return a list that collects the physical plan of each positional DataFrame argument."""
    plans, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        plans.extend(
            get_executed_plan(arg) for arg in args if isinstance(arg, DataFrame)
        )
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return plans


def parse_workbook(content: bytes) -> dict[str, dict[tuple[int, int], str]]:
    """Return each sheet's non-empty cells keyed by (row, column). Assumes a well-formed file where style 1 is a date."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def get_cell_value(cell) -> str:
        raw_value = get_text(cell, "v")
        if cell.getAttribute("t") == "s":
            return shared_strings[int(raw_value)]
        if raw_value and cell.getAttribute("s") == "1":
            return str(
                datetime(1899, 12, 30)
                + timedelta(seconds=int(float(raw_value) * 86400 + 0.5))
            )
        return raw_value or get_text(cell, "t")

    def parse_cell_reference(cell) -> tuple[int, int]:
        letters = cell.getAttribute("r").rstrip("0123456789")
        column = sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        return int(cell.getAttribute("r").removeprefix(letters)) - 1, column - 1

    shared_strings = [
        get_text(entry, "t") for entry in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    part_paths = {
        rel.getAttribute("Id"): posixpath.join("xl", rel.getAttribute("Target"))
        for rel in relationships
    }
    return {
        sheet.getAttribute("name"): {
            parse_cell_reference(c): get_cell_value(c)
            for c in find_elements(part_paths[sheet.getAttribute("r:id")], "c")
            if get_cell_value(c)
        }
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }


def get_sheet_records(cells: dict[tuple[int, int], str]) -> dict[int, dict[str, str]]:
    """Return a sheet's data rows keyed by row index, each as a mapping from header to value."""
    records = {}
    for (row, column), value in sorted(cells.items()):
        if row and (0, column) in cells:
            records.setdefault(row, {})[cells[0, column]] = value
    return records


def read_workbook_records(path: Path) -> list[dict[str, str]]:
    """Read the data rows of a single-sheet workbook."""
    (cells,) = parse_workbook(path.read_bytes()).values()
    return list(get_sheet_records(cells).values())


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
