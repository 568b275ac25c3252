"""Tests that directory sources match the landed files table, including hidden and empty files that Spark skips."""

from operator import itemgetter
from pathlib import Path

import pytest

from orderflow.plans.files.ledger import append_ledger, processed_ledger
from orderflow.plans.intake.workbooks import workbook_order_intake
from orderflow.sources.tables import read_table
from orderflow.streaming.intake import stream_workbook_intake
from orderflow.streaming.landing import land_station_files
from orderflow.streaming.ledger import stream_ledger
from tests.builders import (
    LIST_HEADERS,
    make_download,
    item,
    make_landed_file,
    log,
    write_files,
)
from tests.results import to_multiset, read_parquet_column, values


def make_named_log(file_name: str, po_no: str, station: str = "north") -> dict:
    return make_landed_file("done", file_name, log(po_no)["content"], station=station)


def make_single_order_sheets(submission_id: str) -> dict[str, list[list]]:
    return {"Cafe": [LIST_HEADERS, [submission_id, "1-2-Cafe", item()]]}


@pytest.fixture
def stations(tmp_path) -> Path:
    return tmp_path / "all stations"


def test_reads_logs_regardless_of_file_name_prefix(spark, stations):
    valid_logs = [
        make_named_log("a.txt", "A"),
        make_named_log("_b.txt", "B"),
        make_named_log(".c.txt", "C", station="south"),
    ]
    ignored_logs = [
        make_named_log(name, "X")
        for name in ("old/_moved.txt", "_renamed.log", ".upload.txt.part")
    ]
    write_files(
        stations, *valid_logs, *ignored_logs, make_landed_file("done", "empty.txt", "")
    )

    assert values(
        processed_ledger(spark, "unused", log_dirs=[f"{stations}/*/done"]), "po_no"
    ) == ["A", "B", "C"]
    assert values(
        processed_ledger(spark, "unused", log_dirs=[f"{stations}/north/done/"]), "po_no"
    ) == ["A", "B"]


def test_reloads_empty_log_once_it_has_content(spark, stations, out):
    for content, modified_at in ("", "2025-03-09 10:00"), (
        log("A")["content"],
        "2025-03-09 10:01",
    ):
        write_files(stations, make_landed_file("done", "a.txt", content, modified_at))
        ledger_df = append_ledger(
            spark, "unused", log_dirs=[f"{stations}/north/done"], output_dir=out
        )

    assert values(ledger_df, "po_no") == ["A"]


def test_reports_empty_download_and_falls_back_to_previous_download(
    spark, stations, out
):
    downloads = [
        make_download("a.xlsx", "2025-03-01", make_single_order_sheets("1")),
        make_download("a.xlsx", "2025-03-02", b""),
    ]
    write_files(
        stations,
        *downloads,
        make_download("_b.xlsx", "2025-03-01", make_single_order_sheets("2")),
        log("3-D"),
    )
    input_dirs = {
        "workbook_dirs": [f"{stations}/north/forms"],
        "log_dirs": [f"{stations}/north/done"],
    }

    lines_df = workbook_order_intake(spark, "unused", output_dir=out, **input_dirs)

    assert values(lines_df, "po_no") == ["1-D", "2-D"]
    assert read_parquet_column(f"{out}/unreadable_workbooks", "file_name") == ["a.xlsx"]


def test_lands_hidden_and_empty_files_exactly_once_with_content(spark, stations, out):
    files = [
        make_named_log("a.txt", "A"),
        make_named_log("_b.txt", "B"),
        make_landed_file("done", "_empty.txt", ""),
    ]
    write_files(
        stations,
        *files,
        make_landed_file("done", "_SUCCESS", ""),
        make_named_log("_temporary/c.txt", "X"),
    )

    for _ in range(2):
        land_station_files(spark, str(stations), output_dir=out)

    columns = ("file_path", "station", "folder", "file_name", "content")
    assert to_multiset(read_table(spark, out, "landed_files"), *columns) == to_multiset(
        map(itemgetter(*columns), files)
    )


def test_ledger_stream_ingests_hidden_log_on_restart(spark, stations, out):
    for name, po_no in ("a.txt", "A"), ("_b.txt", "B"):
        write_files(stations, make_named_log(name, po_no))
        ledger_df = stream_ledger(
            spark, "unused", log_dir=f"{stations}/north/done", output_dir=out
        )

    assert values(ledger_df, "po_no") == ["A", "B"]


def test_workbook_stream_ingests_hidden_download(spark, stations, empty_dir, out):
    write_files(
        stations,
        *(
            make_download(name, "2025-03-01", make_single_order_sheets(name[-6]))
            for name in ("1.xlsx", "_2.xlsx")
        ),
    )

    pending_df = stream_workbook_intake(
        spark, empty_dir, workbook_dir=f"{stations}/north/forms", output_dir=out
    )

    assert values(pending_df, "po_no") == ["1-D", "2-D"]
