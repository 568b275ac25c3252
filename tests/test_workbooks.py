"""Tests for workbook reading, writing and end-to-end ingestion."""

import json
import random
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import date
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderflow.operators.layouts import passthrough_columns
from orderflow.operators.sheets import LIST_FIELDS
from orderflow.plans.files.form_tables import land_form_rows
from orderflow.plans.files.workbooks import (
    list_sheets,
    scan_workbooks,
    workbook_changes,
    workbook_submissions,
)
from orderflow.plans.forms.matrix import matrix_empty_columns, unpivot_matrix
from orderflow.plans.intake.feeds import described_feed_orders, query_workbook_orders
from orderflow.plans.intake.workbooks import (
    workbook_matrix_intake,
    workbook_order_intake,
)
from orderflow.sinks.workbooks import write_workbooks
from orderflow.sources.tables import read_table
from orderflow.sources.xlsx import UnreadableWorkbook, read_rows
from orderflow.statements import build_statement
from orderflow.streaming.intake import stream_workbook_intake
from tests.builders import (
    CORN_LOOSE_HEADER,
    LIST_HEADERS,
    make_download,
    make_form,
    item,
    log,
    make_matrix_form,
    make_xlsx_package,
    workbook,
    write_files,
)
from tests.results import (
    to_multiset,
    parse_workbook,
    run_duckdb_query,
    get_sheet_records,
    read_parquet_column,
    values,
    read_workbook_records,
)

MATRIX_HEADERS = [
    "Submission ID",
    "ACESS CODE",
    "Submission Date",
    "Delivery Date 送货日期",
    "Remark 注明",
]


def read_sheets(content: bytes) -> list[tuple[str, dict[int, dict[int, str]]]]:
    """Parse a workbook with the library's reader and return each sheet's name and its values by row and column."""
    by_sheet = groupby(read_rows(content), key=lambda row: row.sheet)
    return [
        (sheet, {row.row_no: row.values for row in rows if row.values})
        for sheet, rows in by_sheet
    ]


def orders(*submission_ids: str) -> list[list]:
    return [
        LIST_HEADERS,
        *([submission_id, "1-2-Cafe", item()] for submission_id in submission_ids),
    ]


@pytest.fixture(scope="module")
def sample_files(sample_dir) -> list[dict]:
    result = run_duckdb_query(
        sample_dir, "FROM landed_files ORDER BY modified_at, file_path"
    )
    return [
        dict(zip((column[0] for column in result.description), row))
        for row in result.fetchall()
    ]


@pytest.fixture(scope="module")
def sample_downloads(sample_files) -> list[tuple[dict, dict]]:
    """Return the readable sample downloads, oldest first, parsed with the test suite's reference reader."""
    parsed_downloads = []
    for file in sample_files:
        with suppress(zipfile.BadZipFile):
            parsed_downloads.append((file, parse_workbook(file["content"])))
    return parsed_downloads


@pytest.fixture
def sample_sheets_as_tables(sample_files, sample_downloads, tables) -> str:
    """Build input tables containing the rows of the latest sample downloads as regular submissions."""
    list_rows, matrix_rows = [], []
    for file_name, sheets in {
        file["file_name"]: sheets for file, sheets in sample_downloads
    }.items():
        for sheet, cells in sheets.items():
            headers = {value for (row, _), value in cells.items() if row == 0}
            for record in get_sheet_records(cells).values():
                submission_id, access_code, submission_date, delivery_date, remark = (
                    record.pop(h, None) for h in MATRIX_HEADERS
                )
                common_fields = {
                    "workbook": file_name,
                    "sheet": sheet,
                    "delivery_date": delivery_date,
                    "remark": remark,
                }
                if submission_id and headers >= set(LIST_HEADERS):
                    outlet, products = map(record.get, LIST_HEADERS[1:])
                    list_rows.append(
                        make_form(
                            submission_id, products, outlet=outlet, **common_fields
                        )
                    )
                if submission_id and "ACESS CODE" in headers:
                    matrix_fields = {
                        "access_code": access_code,
                        "submission_date": submission_date,
                    }
                    matrix_rows.append(
                        make_matrix_form(
                            submission_id,
                            record.items(),
                            None,
                            **matrix_fields,
                            **common_fields,
                        )
                    )
    assert list_rows and matrix_rows
    return tables(
        list_submissions=list_rows,
        matrix_submissions=matrix_rows,
        landed_files=sample_files,
    )


def test_scan_returns_all_sample_cells(spark, sample_dir, sample_downloads):
    assert to_multiset(scan_workbooks(spark, sample_dir)) == to_multiset(
        (
            file["file_path"],
            sheet_index,
            row,
            column,
            sheet,
            cells.get((0, column)),
            value,
        )
        for file, sheets in sample_downloads
        for sheet_index, (sheet, cells) in enumerate(sheets.items())
        for (row, column), value in cells.items()
    )


@pytest.mark.parametrize(
    ("job", "expected", "left_out"),
    [
        (workbook_order_intake, "waiting_list_lines", "EXCLUDE (row_id, pos, profile)"),
        (
            stream_workbook_intake,
            "waiting_list_lines",
            "EXCLUDE (row_id, pos, profile)",
        ),
        (workbook_matrix_intake, "waiting_matrix_lines", ""),
        (query_workbook_orders, "multi_source_orders", "EXCLUDE (profile)"),
    ],
)
def test_workbook_intake_matches_table_intake(
    spark, sample_dir, sample_sheets_as_tables, job, expected, left_out
):
    expected_lines = run_duckdb_query(
        sample_sheets_as_tables,
        f"SELECT * {left_out} FROM ({build_statement(expected)})",
    ).fetchall()

    assert expected_lines and to_multiset(job(spark, sample_dir)) == to_multiset(
        expected_lines
    )


def test_workbook_changes_match_reference_diff(spark, sample_dir, sample_downloads):
    expected, last_seen = [], defaultdict(dict)
    for file, sheets in sample_downloads:
        previous = last_seen[file["file_name"]]
        current = {}
        for sheet, cells in sheets.items():
            for record in get_sheet_records(cells).values():
                if "Submission ID" in record:
                    current.setdefault((sheet, record["Submission ID"]), set()).update(
                        record.items()
                    )
        for key in previous.keys() | current.keys():
            if previous.get(key) != current.get(key):
                change = (
                    "added"
                    if key not in previous
                    else "removed" if key not in current else "edited"
                )
                expected.append((file["file_path"], *key, file["file_name"], change))
        last_seen[file["file_name"]] = current

    assert to_multiset(workbook_changes(spark, sample_dir)) == to_multiset(expected)


def test_workbook_changes_ignore_reordering_and_corrupt_downloads(spark, tables):
    first_download = make_download(
        "a.xlsx",
        "2025-03-01",
        {"S": [["Submission ID", "Note"], ["1", "x"], ["2", "y"], ["3", "z"]]},
    )
    reordered_rows = [
        ["Note", "Submission ID"],
        [None, "2"],
        ["x", "1", "no header"],
        ["x", "1"],
    ]
    last_download = make_download("a.xlsx", "2025-03-03", {"S": reordered_rows})
    changes_df = workbook_changes(
        spark,
        tables(
            landed_files=[
                last_download,
                make_download("a.xlsx", "2025-03-02", b""),
                first_download,
            ]
        ),
    )

    assert to_multiset(
        changes_df.filter(F.col("file_path") != first_download["file_path"]),
        "submission_id",
        "change",
    ) == to_multiset([("2", "edited"), ("3", "removed")])


def test_lands_only_new_or_edited_form_rows(spark, tables, out, tiny_hot_groups):
    def snapshot(day: int, outlet: str, *extra_ids: str, step: int = 1) -> dict:
        matrix_rows = [
            [*MATRIX_HEADERS[:2], "Outlet", CORN_LOOSE_HEADER],
            ["9", "T1", "1-2", "4"],
        ]
        sheets = {
            "List": [*orders(*extra_ids), ["1", outlet, item()]],
            "Grid": [row[::step] for row in matrix_rows],
        }
        return make_download("a.xlsx", f"2025-03-0{day}", sheets)

    files = [
        snapshot(1, "1-2"),
        snapshot(2, "1-2", "2", step=-1),
        make_download("a.xlsx", "2025-03-03", b""),
        snapshot(4, "1-3", "2"),
        snapshot(5, "1-2", "2"),
    ]

    summary_df = land_form_rows(spark, tables(landed_files=files), output_dir=out)

    assert to_multiset(
        summary_df, "sheet", "row_count", "submission_count"
    ) == to_multiset([("List", 4, 2), ("Grid", 1, 1)])
    submissions_df = read_table(spark, out, "list_submissions")
    assert to_multiset(
        submissions_df.selectExpr(
            "row_id", "day(fetched_at)", "submission_id", "outlet"
        )
    ) == to_multiset(
        [
            (1, 1, "1", "1-2"),
            (2, 2, "2", "1-2-Cafe"),
            (3, 4, "1", "1-3"),
            (4, 5, "1", "1-2"),
        ]
    )
    assert to_multiset(
        unpivot_matrix(spark, out), "submission_id", "outlet", "quantity"
    ) == to_multiset([("9", "1-2", 4)])


def test_landing_preserves_empty_matrix_columns_and_rebuild_backs_up_old_table(
    spark, tables, out
):
    matrix_rows = [
        [*MATRIX_HEADERS[:2], "Unused", CORN_LOOSE_HEADER],
        ["9", "T1", None, "4"],
    ]
    files = [make_download("a.xlsx", "2025-03-01", {"Grid": matrix_rows})]
    land_form_rows(spark, tables(landed_files=files), output_dir=out)
    files.append(
        make_download(
            "a.xlsx",
            "2025-03-02",
            {"Grid": [[*matrix_rows[0], "Added"], matrix_rows[1]]},
        )
    )

    land_form_rows(spark, tables(landed_files=files), output_dir=out)

    assert to_multiset(
        matrix_empty_columns(spark, out), "header", "cell_count", "is_empty"
    ) == to_multiset([("Unused", 1, True), (CORN_LOOSE_HEADER, 1, False)])
    assert read_parquet_column(f"{out}/_replaced", "submission_id") == ["9"]


def test_does_not_overwrite_externally_created_form_tables(spark, tables):
    files = [make_download("a.xlsx", "2025-03-01", {"S": orders("1")})]
    data_dir = tables(list_submissions=[make_form("kept")], landed_files=files)

    with pytest.raises(FileExistsError):
        land_form_rows(spark, data_dir, output_dir=data_dir)

    assert values(read_table(spark, data_dir, "list_submissions"), "submission_id") == [
        "kept"
    ]


def test_reports_all_unreadable_and_superseded_downloads(spark, tables, out):
    contents = [b"", {"S": orders("old")}, b"", b"", {"S": orders("used")}, b""]
    files = [
        make_download("a.xlsx", f"2025-03-0{day}", content)
        for day, content in enumerate(contents, 1)
    ]

    assert values(
        workbook_order_intake(spark, tables(landed_files=files), output_dir=out),
        "po_no",
    ) == ["used-D"]

    assert [
        ts.day
        for ts in read_parquet_column(f"{out}/unreadable_workbooks", "modified_at")
    ] == [6]
    assert sorted(
        ts.day
        for ts in read_parquet_column(f"{out}/superseded_workbooks", "modified_at")
    ) == [1, 2, 3, 4]


def test_landed_sample_rows_match_reference_diff(
    spark, sample_dir, sample_downloads, out
):
    expected, last_seen = [], defaultdict(list)
    for file, sheets in sample_downloads:
        rows = [
            (sheet, *map(record.get, LIST_FIELDS.values()))
            for sheet, cells in sheets.items()
            if set(LIST_HEADERS)
            <= {value for (row, _), value in cells.items() if row == 0}
            for record in get_sheet_records(cells).values()
            if "Submission ID" in record
        ]
        expected += [
            (file["modified_at"], *row)
            for row in rows
            if row not in last_seen[file["file_name"]]
        ]
        last_seen[file["file_name"]] = rows

    land_form_rows(spark, sample_dir, output_dir=out)

    landed_df = read_table(spark, out, "list_submissions").selectExpr(
        "*", "string(submitted_at) AS submission_date"
    )
    assert expected and to_multiset(
        landed_df, "fetched_at", "sheet", *LIST_FIELDS
    ) == to_multiset(expected)


def test_reads_all_cell_types_as_strings():
    shared_strings_xml = """
        <si><r><t xml:space="preserve"> rich </t></r><r><rPr/><t>地址</t></r><rPh><t>guide</t></rPh></si>
        <si><t/></si>"""
    styles_xml = """
        <numFmts><numFmt numFmtId="164" formatCode="d/m/yy"/>
        <numFmt numFmtId="165" formatCode='[Red]0" days"'/></numFmts>
        <cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AB2"><v>6100000000000000001</v></c></row>
        <row><c s="1"><v>45725.354166</v></c><c s="2"><v>45725</v></c><c s="3"><v>7</v></c><c s="1"/></row>
        <row r="9"><c t="str"><f>A1</f><v>a_x000D_b</v></c><c t="b"><v>1</v></c><c s="1"><v>1e99</v></c></row>"""

    assert read_sheets(
        make_xlsx_package(
            {"Thirty-one characters, padded  ": rows_xml, "Blank": ""},
            shared_strings_xml,
            styles_xml,
        )
    ) == [
        (
            "Thirty-one characters, padded  ",
            {
                1: {1: " rich 地址", 27: "6100000000000000001"},
                2: {0: "2025-03-09 08:30:00", 1: "2025-03-09 00:00:00", 2: "7"},
                8: {0: "a\rb", 1: "1", 2: "1e99"},
            },
        ),
        ("Blank", {}),
    ]
    date1904_xlsx = make_xlsx_package(
        {"S": '<row><c s="1"><v>1.5</v></c></row>'},
        "",
        styles_xml,
        '<workbookPr date1904="1"/>',
    )
    assert read_sheets(date1904_xlsx) == [("S", {0: {0: "1904-01-02 12:00:00"}})]


def test_header_row_is_returned_first_regardless_of_file_order():
    rows_xml = '<row r="3"><c><v>30</v></c></row><row r="1"><c><v>10</v></c></row><row><c><v>20</v></c></row>'

    assert [
        (row.row_no, row.values[0])
        for row in read_rows(make_xlsx_package({"S": rows_xml}))
    ] == [(0, "10"), (2, "30"), (1, "20")]


def test_fuzzed_workbook_is_read_correctly_or_rejected():
    # Synthetic corruption: each iteration overwrites three random bytes of a valid file.
    valid_content = workbook({"A": orders("1", "2"), "B": []})
    rng = random.Random(6)
    expected = list(read_rows(valid_content))

    for _ in range(3_000):
        corrupt_content = bytearray(valid_content)
        for offset in rng.sample(range(len(valid_content)), 3):
            corrupt_content[offset] = rng.randrange(256)
        with suppress(UnreadableWorkbook):
            assert list(read_rows(bytes(corrupt_content))) == expected


def test_corrupt_downloads_yield_no_cells_and_are_quarantined(spark, tables, out):
    # Synthetic corruption: a truncated file, a missing sheet, malformed XML early and late in a sheet,
    # an out-of-range shared string index and an HTML error page.
    valid_row = "<row><c><v>1</v></c></row>"
    corrupt_contents = [
        workbook({"S": orders("1")})[:-40],
        make_xlsx_package({"A": valid_row, "B": None}),
        make_xlsx_package({"A": valid_row, "B": "<row>"}),
        make_xlsx_package({"A": valid_row * 5_000 + "<row>"}),
        make_xlsx_package({"A": valid_row * 50_000 + "<row>"}),
        make_xlsx_package({"A": '<row><c t="s"><v>5</v></c></row>'}),
        b"<html>Try again later</html>",
    ]
    files = [
        make_download(f"{n}.xlsx", "2025-03-01", content)
        for n, content in enumerate(
            [make_xlsx_package({"A": valid_row}), *corrupt_contents]
        )
    ]

    cells_df = scan_workbooks(
        spark,
        tables(landed_files=[*files, make_download("~$0.xlsx", "2025-03-01", b"")]),
        output_dir=out,
    )

    assert values(cells_df, "file_path") == [files[0]["file_path"]]
    assert sorted(read_parquet_column(f"{out}/workbook_quarantine", "file_name")) == [
        f"{n}.xlsx" for n in range(1, 8)
    ]


def test_lists_sheets_with_detected_layout(spark, tables):
    sheets = {
        "List": [LIST_HEADERS[::-1], ["x"], [], [None, "y"]],
        "Matrix": [MATRIX_HEADERS],
        "Half": [["Submission ID", "Outlet 地址 "]],
        "Headless": [[], ["Submission ID"]],
        "Blank": [],
    }

    sheets_df = list_sheets(
        spark, tables(landed_files=[make_download("a.xlsx", "2025-03-01", sheets)])
    )

    assert to_multiset(sheets_df.drop("file_path")) == to_multiset(
        [
            (0, "List", 3, 2, "product_list"),
            (1, "Matrix", 5, 0, "matrix"),
            (2, "Half", 2, 0, "incomplete"),
            (3, "Headless", 0, 1, "other"),
            (4, "Blank", 0, 0, "other"),
        ]
    )


@pytest.mark.parametrize(
    "broadcast_bytes", ["-1", "10m"], ids=["long history", "short history"]
)
def test_uses_latest_readable_download_regardless_of_corrupt_count(
    spark, tables, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    files = [
        make_download(
            f"{corrupt_count}.xlsx",
            f"2025-03-0{day}",
            {"S": orders(f"{corrupt_count}/{day}")} if day < 3 else b"",
        )
        for corrupt_count in (0, 2, 3, 5)
        for day in range(1, 3 + corrupt_count)
    ]

    assert values(
        workbook_submissions(spark, tables(landed_files=files)), "submission_id"
    ) == ["0/2", "2/2", "3/2", "5/2"]


def test_filters_sheets_and_uses_leftmost_duplicate_header(spark, tables):
    duplicate_header_rows = [
        [*LIST_HEADERS, "Outlet 地址", "Submission ID"],
        ["2", None, "x", "right", "9"],
        [None, "1-2", "x", "", "8"],
    ]
    data_dir = tables(
        landed_files=[
            make_download(
                "a.xlsx", "2025-03-01", {"A": orders("1"), "B ": duplicate_header_rows}
            )
        ]
    )

    assert values(
        workbook_submissions(spark, data_dir, first_sheet_only=True), "submission_id"
    ) == ["1"]
    assert to_multiset(
        workbook_submissions(spark, data_dir, sheets=["B "]), "submission_id", "outlet"
    ) == to_multiset([("2", None)])


def test_intake_reads_directories_and_writes_one_workbook_per_source(
    spark, tmp_path, out
):
    write_files(
        tmp_path,
        make_download(
            "a.xlsx",
            "2025-03-01",
            {"Z": orders("9", "10", "3"), "Notes": [["x"]], "A": orders("1")},
        ),
        make_download(
            "b.xlsx", "2025-03-01", {"S": [*orders("3"), ["4", "nowhere", item()]]}
        ),
        make_download("c.xlsx", "2025-03-01", b"made-up damage"),
        log("3-D"),
    )
    dir_options = {
        "workbook_dirs": [f"{tmp_path}/north/forms"],
        "log_dirs": [f"{tmp_path}/north/done"],
        "output_dir": out,
    }

    workbook_order_intake(spark, "unused", **dir_options)
    workbook_order_intake(spark, "unused", **dir_options)

    (handoff_path,) = Path(out, "handoff_workbooks").rglob("*.xlsx")
    assert [record["po_no"] for record in read_workbook_records(handoff_path)] == [
        "10-D",
        "9-D",
        "1-D",
    ]
    assert read_parquet_column(f"{out}/unreadable_workbooks", "file_name") == ["c.xlsx"]
    assert read_parquet_column(f"{out}/skipped_sheets", "sheet") == ["Notes"]
    assert read_parquet_column(f"{out}/quarantine", "reject_reason") == ["bad_outlet"]


def test_ingests_selected_sheets_with_profile_from_file(spark, tables, tmp_path, out):
    profiles_path = tmp_path / "profiles.json"
    profiles_path.write_text(json.dumps({"bakery": {"frozen_prefixes": ["DR"]}}))
    matrix_rows = [[*MATRIX_HEADERS[:2], CORN_LOOSE_HEADER], ["3", "T1", "2"]]
    sheets = {"A": orders("1"), "B": orders("2"), "C": matrix_rows, "D": matrix_rows}
    data_dir = tables(landed_files=[make_download("a.xlsx", "2025-03-01", sheets)])

    options = {
        "sheets": ["B"],
        "profile": "bakery",
        "profiles_file": str(profiles_path),
        "output_dir": out,
    }

    assert values(workbook_order_intake(spark, data_dir, **options), "po_no") == ["2-F"]
    assert sorted(read_parquet_column(f"{out}/skipped_sheets", "sheet")) == [
        "A",
        "C",
        "D",
    ]
    assert values(
        workbook_matrix_intake(spark, data_dir, sheets=["A", "D"]), "sheet"
    ) == ["D"]


def test_unknown_profile_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="fixed-price"):
        workbook_order_intake(spark, empty_dir, profile="fixed-price")


def test_feed_uses_configured_headers_sheets_and_profile(spark, tables, tmp_path, out):
    feeds_path = tmp_path / "feeds.json"
    feed_config = {
        "profile": "fixed_price",
        "sheets": ["Orders"],
        "headers": {"Ref": "Submission ID"},
    }
    feeds_path.write_text(json.dumps({"chain.xlsx": feed_config}))
    chain_sheets = {
        "Orders": [["Ref", *LIST_HEADERS[1:]], ["1", "1-2", item("UN1")]],
        "Drafts": orders("2"),
    }
    mixed_sheets = {
        "List": orders("3"),
        "Grid": [[*MATRIX_HEADERS[:2], CORN_LOOSE_HEADER], ["4", "T1", "2"]],
    }
    files = [
        make_download("chain.xlsx", "2025-03-01", chain_sheets),
        make_download("mixed.xlsx", "2025-03-01", mixed_sheets),
    ]

    lines_df = query_workbook_orders(
        spark, tables(landed_files=files), feeds_file=str(feeds_path), output_dir=out
    )

    assert to_multiset(lines_df, "file_name", "po_no", "unit_price") == to_multiset(
        [
            ("chain.xlsx", "1-F", Decimal("154.8")),
            ("mixed.xlsx", "3-D", 2),
            ("mixed.xlsx", "4-F", Decimal("3.5")),
        ]
    )
    assert [
        len(read_workbook_records(path)) for path in sorted(Path(out).rglob("*.xlsx"))
    ] == [1, 2]


def test_feed_uses_latest_description_from_table(spark, tables):
    outlet_header, products_header = LIST_HEADERS[1:]
    swapped_headers = [
        (outlet_header, products_header),
        (products_header, outlet_header),
    ]
    three_items = item("D_1") + item("DR1") + item("FR1")
    chain_sheets = {
        "Orders": [
            ["Ref", products_header, outlet_header],
            ["1", "1-2", three_items],
            ["2", "1-2", item()],
        ],
        "Grid": [["Ref", "ACESS CODE", CORN_LOOSE_HEADER], ["3", "T1", "2"]],
        "orders": orders("4"),
    }
    latest_description = {
        "profile": "unheard of",
        "sheets": ["Orders", None, "Grid", "Grid"],
        "frozen_prefixes": [None, "", "D_"],
        "headers": [
            None,
            ("Ref", None),
            ("Ref", "Submission ID"),
            ("Ref", "x"),
            *swapped_headers,
        ],
    }
    descriptions = [
        {"feed_id": 1, "file_name": "chain.xlsx", "sheets": ["orders"]},
        {"feed_id": 2, "file_name": "chain.xlsx", **latest_description},
        {
            "feed_id": 3,
            "file_name": "fixed.xlsx",
            "profile": "fixed_price",
            "sheets": [None],
            "frozen_prefixes": [],
        },
    ]
    sheets_by_file = {
        "chain.xlsx": chain_sheets,
        "fixed.xlsx": {"S": orders("5")},
        "plain.xlsx": {"S": orders("6")},
    }
    files = [
        log("2-D"),
        *(
            make_download(name, "2025-03-01", sheets)
            for name, sheets in sheets_by_file.items()
        ),
    ]

    lines_df = described_feed_orders(
        spark, tables(feed_files=files, feed_descriptions=descriptions)
    )

    assert to_multiset(
        lines_df, "po_no", "supplier_item_code", "unit_price"
    ) == to_multiset(
        [
            ("1-F", "D_1", 2),
            ("1-D", "DR1", 2),
            ("1-D", "FR1", 2),
            ("3-D", "FR010", 3.5),
            ("5-D", "DR002", Decimal("154.8")),
            ("6-D", "DR002", 2),
        ]
    )


def test_written_values_round_trip(spark, out):
    text = ' <a> & "b"\r\n\x00\x1f_x0041_x0042_ 冷冻 \N{DUMPLING}' + "long " * 4_000
    schema = "text string, amount decimal(38,8), id bigint, day date, nothing string"
    df = spark.createDataFrame(
        [(text, Decimal("-0.00000001"), 2**63 - 1, date(2025, 3, 9), None)], schema
    )

    write_workbooks(
        df,
        folder=out,
        run="r",
        stem=F.lit("a"),
        sheet="P & L",
        layout=passthrough_columns(*df.columns),
        order=["id"],
    )

    expected_cells = {
        0: text,
        1: "-0.00000001",
        2: str(2**63 - 1),
        3: "2025-03-09 00:00:00",
    }
    assert read_sheets(Path(out, "a.xlsx").read_bytes()) == [
        ("P & L", {0: dict(enumerate(df.columns)), 1: expected_cells})
    ]


def test_workbooks_sharing_a_task_or_spanning_arrow_batches_get_correct_rows(
    spark, out, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    notes = ["plain", None, "", "a&b", "<", "\r", "\x0b", "_x0041_", "\uffff"]
    rows = [(f"s{n % 20}", n, notes[n % len(notes)]) for n in range(150)]
    df = spark.createDataFrame(rows, "source string, id int, note string")

    write_workbooks(
        df,
        folder=out,
        run="r",
        stem=df.source,
        sheet="S",
        layout=passthrough_columns("id", "note"),
        order=["id"],
    )

    for source in {row[0] for row in rows}:
        ((_, sheet_rows),) = read_sheets(Path(out, f"{source}.xlsx").read_bytes())
        expected = [(str(n), note or None) for name, n, note in rows if name == source]
        assert [
            (sheet_rows[row_no][0], sheet_rows[row_no].get(1))
            for row_no in range(1, len(sheet_rows))
        ] == expected


def test_splits_rows_into_ordered_parts_and_smaller_rerun_retires_stale_parts(
    spark, out, tiny_hot_groups
):
    def write_and_read_ids(row_count: int) -> dict[str, list[int]]:
        df = spark.range(row_count).repartition(5)
        write_workbooks(
            df,
            folder=out,
            run="r",
            stem=F.lit("a"),
            sheet="S",
            layout=passthrough_columns("id"),
            order=["id"],
            row_limit=40,
        )
        return {
            path.name: [int(record["id"]) for record in read_workbook_records(path)]
            for path in Path(out).glob("*.xlsx")
        }

    assert write_and_read_ids(81) == {
        "a.xlsx": [*range(40)],
        "a_part2.xlsx": [*range(40, 80)],
        "a_part3.xlsx": [80],
    }
    assert write_and_read_ids(2) == {"a.xlsx": [0, 1]}
    assert write_and_read_ids(0) == {} and not list(Path(out).rglob("*.xlsx"))
    assert sorted(path.stem for path in Path(out, "_retired").iterdir()) == [
        "a.xlsx",
        "a_part2.xlsx",
        "a_part3.xlsx",
    ]
    assert not list(Path(out).glob(".*"))
