"""Incremental runs into the same output directory process every new row, regardless of its timestamp."""

from datetime import date
from pathlib import Path

import pytest

from orderflow.catalog import jobs
from orderflow.plans.files.ledger import append_ledger
from orderflow.plans.forms.versions import upsert_submissions
from orderflow.plans.intake.repeated import repeated_intake_runs
from orderflow.plans.intake.workbooks import workbook_order_intake
from orderflow.plans.sales.facts import merge_late_invoice_lines
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.tables import SCHEMAS
from orderflow.statements import build_statement
from orderflow.streaming.intake import stream_workbook_intake
from orderflow.streaming.totals import stream_hourly_submissions
from tests.builders import (
    LIST_HEADERS,
    ErpBuilder,
    at,
    batch,
    make_download,
    make_form,
    item,
    write_landing_file,
    log,
    make_matrix_form,
    make_message,
)
from tests.results import to_multiset, run_duckdb_query, values


def make_snapshot(name: str, timestamp: str, submission_id: str) -> dict:
    return make_download(
        f"{name}.xlsx", timestamp, {"S": [LIST_HEADERS, [submission_id, "1-2", item()]]}
    )


def test_append_ledger_reads_new_logs_and_skips_processed_logs(spark, tables, out):
    first_log = log("A", when="2025-03-01 00:05")
    append_ledger(spark, tables(landed_files=[first_log]), output_dir=out)
    second_run_logs = [
        {**first_log, "content": b"OrderNo : reread"},
        log("B", "A", when="2025-02-28 23:55", station="south"),
        log("C", "B", when="2025-03-01 00:05"),
    ]

    ledger_df = append_ledger(
        spark, tables(landed_files=second_run_logs), output_dir=out
    )

    assert to_multiset(
        ledger_df.selectExpr("po_no", "month(load_month)")
    ) == to_multiset([("A", 3), ("B", 2), ("C", 3)])


def test_upsert_merges_submissions_from_loaded_or_earlier_months(spark, tables, out):
    forms = [make_form("1", remark="first")]
    upsert_submissions(spark, tables(list_submissions=forms), output_dir=out)
    february = at("2025-02-27")
    forms += [
        make_form("1", remark=None),
        make_form("1", fetched_at=february, remark="older"),
        make_form("2", fetched_at=february),
    ]

    current_df = upsert_submissions(
        spark, tables(list_submissions=forms), output_dir=out
    )

    assert to_multiset(
        current_df, "submission_id", "row_id", "first_fetched_at", "remark"
    ) == to_multiset(
        [
            ("1", forms[1]["row_id"], february, None),
            ("2", forms[3]["row_id"], february, "Back door"),
        ]
    )


def test_invoice_lines_are_counted_once_despite_late_arrivals_and_retries(
    spark, tables, out, monkeypatch
):
    erp = ErpBuilder()
    erp.invoice("on time", (1, "EA", 10))
    erp.invoice("invoice lands later", (1, "EA", 100))
    merge_late_invoice_lines(
        spark,
        tables(**{**erp.tables, "invoices": erp.tables["invoices"][:1]}),
        output_dir=out,
    )
    erp.invoice("posted at the same time", (1, "EA", 5))
    erp.invoice("posted earlier", (1, "EA", 1), posted="2025-02-01")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", raise_interrupted)
        merge_late_invoice_lines(spark, tables(**erp.tables), output_dir=out)
    totals_df = merge_late_invoice_lines(spark, tables(**erp.tables), output_dir=out)

    assert to_multiset(
        totals_df, "invoice_month", "fact_count", "amount"
    ) == to_multiset([(date(2025, 3, 1), 4, 116)])


def test_late_log_or_form_reprocesses_its_month_but_not_earlier_months(
    spark, tables, out
):
    forms = [
        make_form(str(month), fetched_at=at(f"2025-0{month}-05")) for month in (1, 2, 3)
    ]
    repeated_intake_runs(spark, tables(list_submissions=forms), output_dir=out)
    january_files = set(
        Path(out).glob("month_end_orders/run_date=2025-01-31/*/*.parquet")
    )
    forms.append(make_form("4", fetched_at=at("2025-03-01")))
    updated_data_dir = tables(
        list_submissions=forms,
        landed_files=[log("1-D", when="2025-02-20"), log("2-D", when="2025-03-02")],
    )

    archive_df = repeated_intake_runs(spark, updated_data_dir, output_dir=out)

    assert to_multiset(
        archive_df.selectExpr("month(run_date)", "po_no")
    ) == to_multiset([(1, "1-D"), (2, "2-D"), (3, "3-D"), (3, "4-D")])
    assert january_files and all(file.exists() for file in january_files)


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name.startswith("stream_")]
)
def test_stream_matches_batch_result_as_new_files_arrive(
    spark, tables, tmp_path, out, name
):
    erp, increments = ErpBuilder(), []
    for step, timestamp in enumerate(
        ["2025-03-09 10:00", "2025-03-09 09:52", "2025-03-09 10:00", "2025-01-01 00:00"]
    ):
        erp.invoice("1", (step + 1, "EA", 2), posted=timestamp)
        increments.append(
            {
                "list_submissions": [
                    make_form(f"list{step}", fetched_at=at(timestamp))
                ],
                "matrix_submissions": [make_matrix_form(f"matrix{step % 3}")],
                "landed_files": [
                    log(f"sent{step + 1}", when=timestamp),
                    make_snapshot(str(step % 3), timestamp, f"book{step}"),
                ],
                "import_batches": [batch(step, timestamp, f"sent{step}", "always")],
                "staging_messages": [make_message(f"S{step}", timestamp, "Locked")],
                "invoice_lines": erp.tables["invoice_lines"][-1:],
            }
        )
    for table in SCHEMAS.keys() - increments[0].keys():
        write_landing_file(
            tmp_path / f"{table}.parquet", table, *erp.tables.get(table, ())
        )

    for start, end in (0, 1), (1, 2), (2, 4):
        for table, rows in (
            entry for increment in increments[start:end] for entry in increment.items()
        ):
            write_landing_file(tmp_path / f"{table}.parquet", table, *rows)
        cumulative_rows = {
            table: [row for increment in increments[:end] for row in increment[table]]
            for table in increments[0]
        }
        batch_data_dir = tables(**erp.tables | cumulative_rows)
        if name == "stream_workbook_intake":
            expected = workbook_order_intake(spark, batch_data_dir)
        else:
            expected = run_duckdb_query(
                batch_data_dir, build_statement(name)
            ).fetchall()

        assert to_multiset(
            jobs()[name](spark, str(tmp_path), output_dir=out)
        ) == to_multiset(expected)


def test_stream_does_not_double_count_when_source_table_is_rewritten(
    spark, tables, out
):
    forms = [make_form(), make_form()]
    stream_hourly_submissions(spark, tables(list_submissions=forms), output_dir=out)

    counts_df = stream_hourly_submissions(
        spark, tables(list_submissions=[*forms, make_form()]), output_dir=out
    )

    assert values(counts_df, "row_count") == [3]


def test_new_workbook_snapshot_does_not_rewrite_other_partitions(spark, tables, out):
    snapshots = [make_snapshot(name, "2025-03-01", name) for name in "abc"]
    files_before = set(
        stream_workbook_intake(
            spark, tables(landed_files=snapshots), output_dir=out
        ).inputFiles()
    )
    download_partitions = set(Path(out).glob("downloads_in_force/data/*/part=*"))

    pending_df = stream_workbook_intake(
        spark,
        tables(landed_files=[make_snapshot("a", "2025-03-02", "new")]),
        output_dir=out,
    )

    assert values(pending_df, "po_no") == ["b-D", "c-D", "new-D"]
    assert (len(files_before), len(files_before & set(pending_df.inputFiles()))) == (
        3,
        2,
    )
    assert (
        len(
            set(Path(out).glob("downloads_in_force/data/*/part=*"))
            - download_partitions
        )
        == 1
    )
