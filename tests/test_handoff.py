"""Tests for exporting form rows to the importer's directory and deriving order outcomes from the importer's output."""

import json
from datetime import time
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from orderflow.plans.intake import handoff
from orderflow.plans.intake.handoff import export_handoff_workbooks
from orderflow.plans.intake.matrix import matrix_orders
from orderflow.plans.tracing.batches import import_outcomes
from orderflow.plans.tracing.settlement import settle_handoffs
from orderflow.plans.upkeep import stored_table
from orderflow.sinks import batches
from orderflow.sinks.versioned import VersionedTable
from orderflow.statements import build_statement
from orderflow.streaming.landing import land_station_files
from tests.builders import (
    at,
    batch,
    make_form,
    item,
    write_landing_file,
    make_landed_file,
    log,
    make_matrix_form,
    workbook,
    write_files,
)
from tests.results import (
    to_multiset,
    capture_plans,
    run_duckdb_query,
    read_parquet_column,
    values,
    read_workbook_records,
)


def read_handoff_workbooks(output_dir: str) -> dict[str, list[dict]]:
    return {
        path.name: read_workbook_records(path)
        for path in Path(output_dir).glob("stations/*/handoff/*.xlsx")
    }


def read_handoff_batches(spark, output_dir: str):
    return spark.read.option("recursiveFileLookup", "true").parquet(
        f"{output_dir}/handoff_batches"
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_workbooks_contain_each_pending_line_exactly_once(request, spark, out, inputs):
    data_dir = request.getfixturevalue(inputs)

    orders_df = export_handoff_workbooks(spark, data_dir, output_dir=out)

    expected = run_duckdb_query(
        data_dir, build_statement("handed_off_orders")
    ).fetchall()
    assert to_multiset(orders_df.drop("handoff_file", "batch_id")) == to_multiset(
        expected
    )
    batch_ids = dict(orders_df.select("handoff_file", "batch_id").collect())
    assert to_multiset(
        read_handoff_batches(spark, out), "batch_id", "row_count", "po_nos"
    ) == to_multiset(
        (batch_ids[name], len(lines), [line["po_no"] for line in lines])
        for name, lines in read_handoff_workbooks(out).items()
    )


def test_lines_are_sorted_by_sheet_and_workbooks_roll_over_only_when_full(
    spark, tables, out, tiny_hot_groups
):
    list_forms = [
        make_form("9", item() * 2, sheet="Z", sheet_pos=5),
        make_form("10", sheet="Z"),
        make_form("1", sheet="B", sheet_pos=1),
    ]
    data_dir = tables(
        list_submissions=list_forms,
        matrix_submissions=[make_matrix_form("0", workbook="forms.xlsx", sheet="A")],
    )

    orders_df = export_handoff_workbooks(
        spark, data_dir, output_dir=out, station="north", rows_per_workbook=2
    )

    assert to_multiset(
        orders_df, "sheet", "po_no", "first_line", "line_count", "quantity", "amount"
    ) == to_multiset(
        [
            ("Z", "10-D", 1, 1, 1, 2),
            ("Z", "9-D", 2, 2, 2, 4),
            ("B", "1-D", 4, 1, 1, 2),
            ("A", "0-F", 5, 1, 4, 14),
        ]
    )
    assert to_multiset(
        read_handoff_batches(spark, out).drop("batch_id")
    ) == to_multiset(
        ("north", at("2025-03-31"), True, len(lines), lines)
        for lines in (["10-D", "9-D"], ["9-D", "1-D"], ["0-F"])
    )


def test_lines_are_shuffled_once_for_archive_and_workbooks_and_never_broadcast(
    spark, tables, out, monkeypatch
):
    table_write_plans = capture_plans(monkeypatch, batches, "write_table")
    workbook_write_plans = capture_plans(monkeypatch, VersionedTable, "replace")
    materialized_plans = capture_plans(monkeypatch, handoff, "materialize")
    forms = [
        make_form(str(number), workbook=f"forms{number % 3}.xlsx")
        for number in range(9)
    ]

    export_handoff_workbooks(spark, tables(list_submissions=forms), output_dir=out)

    assert (
        "line_no" in table_write_plans[-1] and "Exchange" not in table_write_plans[-1]
    )
    assert (
        "MapInArrow" in workbook_write_plans[-1]
        and "Exchange" not in workbook_write_plans[-1]
    )
    assert (
        "MapInArrow" in materialized_plans[-1]
        and "Broadcast" not in materialized_plans[-1]
    )


def test_line_numbers_are_contiguous_across_large_unnamed_and_duplicate_sheets(
    spark, tables, out, tiny_hot_groups
):
    duplicate_form = make_form("1", item() * 200, sheet="A", sheet_pos=2)
    forms = [
        duplicate_form,
        duplicate_form,
        make_form("1", item() * 150, sheet=None, sheet_pos=1),
        make_form(None, sheet="B", sheet_pos=None),
        make_form("2", None, sheet="Empty"),
        make_form("3", workbook=None),
    ]

    orders_df = export_handoff_workbooks(
        spark, tables(list_submissions=forms), output_dir=out, rows_per_workbook=300
    )

    assert to_multiset(
        orders_df, "workbook", "sheet", "po_no", "first_line", "line_count"
    ) == to_multiset(
        [
            ("forms.xlsx", None, "1-D", 1, 150),
            ("forms.xlsx", "A", "1-D", 151, 400),
            ("forms.xlsx", "B", None, 551, 1),
            (None, "Cafe", "3-D", 1, 1),
        ]
    )
    archived_lines = zip(
        *(
            read_parquet_column(f"{out}/handoff_lines", column)
            for column in ("file_name", "line_no")
        )
    )
    line_nos_by_file = [
        [line_no for _, line_no in lines]
        for _, lines in groupby(archived_lines, itemgetter(0))
    ]
    assert sorted(line_nos_by_file) == [[1], list(range(1, 301)), list(range(301, 552))]


def test_rerun_overwrites_own_workbooks_and_batch_records_even_after_interruption(
    spark, tables, out, monkeypatch
):
    def export(*sources: str, **options) -> None:
        forms = [make_form(source, workbook=source) for source in sources]
        export_handoff_workbooks(
            spark, tables(list_submissions=forms), output_dir=out, **options
        )

    def write_then_fail(manifest, written_df):
        written_df.collect()
        raise InterruptedError

    export("noon", run_time=time(12))
    export("a", "b")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "orderflow.sinks.versioned.VersionedTable.replace", write_then_fail
        )
        export("a", "c")
    assert values(read_handoff_batches(spark, out), "po_nos") == [["noon-D"]]
    export("a")

    assert sorted(
        lines[0]["po_no"] for lines in read_handoff_workbooks(out).values()
    ) == ["a-D", "noon-D"]
    assert values(read_handoff_batches(spark, out), "po_nos") == [["a-D"], ["noon-D"]]


def test_prefixes_currency_and_order_types_can_be_overridden(spark, tables, out):
    euro_form = make_form("1", item("DR1").replace("SGD", "EUR"))
    data_dir = tables(
        list_submissions=[euro_form], matrix_submissions=[make_matrix_form("2")]
    )
    overrides = {
        "list_prefixes": ["DR"],
        "matrix_prefixes": ["ZZ"],
        "currency": "EUR",
        "order_types": [7, 8],
    }

    export_handoff_workbooks(spark, data_dir, output_dir=out, **overrides)

    assert sorted(
        (line["po_no"], line["type"])
        for (line,) in read_handoff_workbooks(out).values()
    ) == [("1-F", "7"), ("2-D", "8")]


def test_profiles_file_overrides_matrix_prefixes(spark, tables, tmp_path):
    profiles_path = tmp_path / "profiles.json"
    profiles_path.write_text(
        json.dumps({"matrix": {"frozen_prefixes": ["ZZ"], "order_types": [1, 2]}})
    )

    orders_df = matrix_orders(
        spark,
        tables(matrix_submissions=[make_matrix_form("1")]),
        profiles_file=str(profiles_path),
    )

    assert to_multiset(orders_df, "po_no", "order_type") == to_multiset([("1-D", 2)])


def test_empty_error_log_marks_recorded_batch_as_failed_across_reruns(
    spark, tables, out
):
    export_handoff_workbooks(
        spark,
        tables(list_submissions=[make_form("1")]),
        output_dir=out,
        station="north",
    )
    stations_dir = Path(out, "stations")

    def run_settlement() -> list[tuple]:
        orders_df = settle_handoffs(
            spark,
            str(stations_dir),
            batch_dirs=[f"{out}/handoff_batches"],
            output_dir=out,
        )
        return [tuple(row) for row in orders_df.drop("batch_id").collect()]

    assert run_settlement() == [("1-D", "north", "pending", "waiting")]
    write_files(
        stations_dir,
        make_landed_file("errors", "ErrorLogCS31032025.txt", "", when="2020-01-01"),
    )
    assert (
        run_settlement() == run_settlement() == [("1-D", "north", "failed", "waiting")]
    )
    assert (
        not read_handoff_workbooks(out)
        and len(list(stations_dir.glob("north/archive/failed/*.xlsx"))) == 1
    )
    assert read_parquet_column(f"{out}/import_alerts", "error_text") == [""]
    assert values(stored_table(spark, f"{out}/order_outcomes"), "status") == ["failed"]


def test_directory_contents_take_precedence_over_batch_records(spark, tmp_path, out):
    populated_workbook = workbook({"S": [["po_no"], ["x"]]})
    header_only_workbook = workbook({"S": [["po_no"]]})
    write_files(
        tmp_path / "stations",
        *(
            make_landed_file("handoff", name, populated_workbook)
            for name in ("~$PO_1.xlsx", "PO_a_2.xlsx", "4.xlsx")
        ),
        make_landed_file("handoff", "PO_a_3.xlsx", header_only_workbook),
        make_landed_file(
            "errors",
            "ErrorLogCS10032025.txt",
            "Locked OrderNo : C\nOrderNo : E\nD is mentioned",
        ),
        log("A"),
    )
    batch_records = [
        batch(1, "2025-03-10", "A", "B", "B", file_present=True),
        batch(2, "2025-03-10", "A", "C", "D", None),
        batch(3, "2025-03-10", ""),
        batch(4, "2025-03-11", "E"),
    ]
    options = {
        "batch_dirs": [
            write_landing_file(tmp_path / "batches", "import_batches", *batch_records)
        ],
        "output_dir": out,
    }

    assert to_multiset(
        settle_handoffs(spark, f"{tmp_path}/stations", **options).drop("station")
    ) == to_multiset(
        [
            (1, "A", "imported", "acknowledged"),
            (1, "B", "imported", "unconfirmed"),
            (2, "A", "failed", "acknowledged"),
            (2, "C", "failed", "refused"),
            (2, "D", "failed", "waiting"),
            (3, None, "no_data", None),
            (4, "E", "pending", "waiting"),
        ]
    )
    assert sorted(
        path.parent.name for path in tmp_path.glob("stations/north/archive/*/*")
    ) == ["failed", "no_data"]
    with pytest.raises(FileNotFoundError):
        settle_handoffs(spark, f"{tmp_path}/mistyped", **options)


def test_empty_error_log_is_ingested_once_and_fails_its_batch(spark, tmp_path):
    stations_dir = tmp_path / "all stations"
    data_dir = tmp_path / "data"
    write_files(
        stations_dir,
        make_landed_file("errors", "ErrorLogCS10032025.txt", ""),
        make_landed_file("handoff", "1.xlsx", "outgoing"),
    )

    land_station_files(spark, str(stations_dir), output_dir=str(data_dir))
    counts_df = land_station_files(spark, str(stations_dir), output_dir=str(data_dir))

    write_landing_file(
        data_dir / "import_batches.parquet",
        "import_batches",
        batch(1, "2025-03-10", "A", file_present=True),
    )
    assert to_multiset(counts_df) == to_multiset([("north", "errors", 1)])
    assert to_multiset(
        import_outcomes(spark, str(data_dir)), "status", "error_text"
    ) == to_multiset([("failed", "")])
