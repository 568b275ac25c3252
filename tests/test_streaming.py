"""Tests for streaming jobs, covering restarts before a micro-batch is committed and out-of-order data."""

import time
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from orderflow.plans.files.ledger import append_ledger
from orderflow.sinks.ledger import Ledger
from orderflow.sources.tables import read_table
from orderflow.streaming.bursts import stream_message_bursts
from orderflow.streaming.intake import (
    stream_matrix_intake,
    stream_order_intake,
    stream_workbook_intake,
)
from orderflow.streaming.landing import land_station_files
from orderflow.streaming.ledger import stream_ledger, stream_open_orders
from orderflow.streaming.totals import stream_hourly_submissions, stream_sales_totals
from tests.builders import (
    CORN_LOOSE_HEADER,
    LIST_HEADERS,
    ErpBuilder,
    at,
    batch,
    make_download,
    make_form,
    item,
    write_landing_file,
    make_landed_file,
    log,
    make_matrix_form,
    make_message,
    write_files,
)
from tests.results import to_multiset, read_parquet_column, values


@pytest.fixture
def stop_after_first_increment(monkeypatch):
    """Return a runner that fails a job after its first micro-batch is written but before it is committed.

    The next run reprocesses that micro-batch.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_batch_and_fail)

    def run_job(job, *args, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(*args, **kwargs)

    return run_job


@pytest.fixture(autouse=True)
def large_history(monkeypatch):
    """Force the large-table lookup path for all stored tables."""
    monkeypatch.setattr("orderflow.sinks.versioned.LARGE_TABLE_BYTES", 0)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_order_intake_is_idempotent_on_restart_and_uses_current_ledger(
    spark, tables, landing, out, stop_after_first_increment
):
    options = {
        "landing_dir": str(landing),
        "ledger_dir": f"{out}/ledger",
        "output_dir": out,
    }
    append_ledger(spark, tables(landed_files=[log("2-D")]), output_dir=out)
    write_landing_file(
        landing,
        "list_submissions",
        make_form("1"),
        make_form("2"),
        make_form("3"),
        make_form("4", outlet=None),
    )
    stop_after_first_increment(
        stream_order_intake, spark, "unused", run_date=date(2025, 3, 1), **options
    )
    stream_order_intake(spark, "unused", run_date=date(2025, 3, 2), **options)

    append_ledger(spark, tables(landed_files=[log("1-D")]), output_dir=out)
    write_landing_file(landing, "list_submissions", make_form("1"), make_form("3"))
    handoff_df = stream_order_intake(
        spark, "unused", run_date=date(2025, 3, 3), **options
    )

    assert to_multiset(handoff_df, "po_no", "order_date") == to_multiset(
        [("1-D", "01/03/2025"), ("3-D", "01/03/2025"), ("3-D", "03/03/2025")]
    )
    assert read_parquet_column(f"{out}/quarantine", "submission_id") == ["4"]


def test_matrix_intake_deduplicates_cells_across_restarts(
    spark, empty_dir, landing, out, stop_after_first_increment
):
    write_landing_file(
        landing, "matrix_submissions", make_matrix_form("1"), make_matrix_form("2")
    )
    stop_after_first_increment(
        stream_matrix_intake, spark, empty_dir, landing_dir=str(landing), output_dir=out
    )
    edited_form = make_matrix_form(
        "2", [(CORN_LOOSE_HEADER, "5"), ("New >> ($1/KG) DR1 - Salt >> EA", "6")]
    )
    write_landing_file(
        landing,
        "matrix_submissions",
        make_matrix_form("1", fetched_at=at("2026-01-01")),
        edited_form,
    )

    handoff_df = stream_matrix_intake(
        spark, empty_dir, landing_dir=str(landing), output_dir=out
    )

    assert to_multiset(handoff_df, "po_no", "quantity_required") == to_multiset(
        [("1-F", 4), ("2-F", 4), ("2-F", 5), ("2-D", 6)]
    )


def test_only_newer_readable_download_replaces_pending_lines(
    spark, tables, landing, out, stop_after_first_increment
):
    def make_snapshot(name: str, day: int, *submission_ids: str) -> dict:
        return make_download(
            f"{name}.xlsx",
            f"2025-03-0{day}",
            {"S": [LIST_HEADERS, *([n, "1-2", item()] for n in submission_ids)]},
        )

    write_landing_file(
        landing,
        "landed_files",
        *(
            make_snapshot(name, 5, name)
            for name in ("late", "cleared", "broken", "edited", "logged")
        ),
    )
    stop_after_first_increment(
        stream_workbook_intake,
        spark,
        tables(),
        landing_dir=str(landing),
        output_dir=out,
    )
    newer_downloads = [
        make_snapshot("cleared", 6),
        make_download("broken.xlsx", "2025-03-06", b""),
        make_snapshot("edited", 6, "new", "new"),
    ]
    write_landing_file(
        landing, "landed_files", make_snapshot("late", 4, "outdated"), *newer_downloads
    )

    pending_df = stream_workbook_intake(
        spark,
        tables(landed_files=[log("logged-D")]),
        landing_dir=str(landing),
        output_dir=out,
    )

    assert values(pending_df, "po_no") == ["broken-D", "late-D", "new-D", "new-D"]


def test_ledger_ingests_new_files_from_log_directory(
    spark, tmp_path, out, stop_after_first_increment
):
    options = {"log_dir": f"{tmp_path}/north/done", "output_dir": out}
    write_files(tmp_path, log("A", "B"))
    stop_after_first_increment(stream_ledger, spark, "unused", **options)
    write_files(tmp_path, log("B", "C", when="2020-01-01"))

    assert values(stream_ledger(spark, "unused", **options), "po_no") == ["A", "B", "C"]


def test_ledger_is_readable_while_polling_job_runs(spark, landing, out, tmp_path):
    ledger = Ledger(spark, f"{out}/ledger")
    landing.mkdir()

    def land_log_and_wait(po_no: str, job_future: Future) -> None:
        (staged_file,) = Path(
            write_landing_file(tmp_path / po_no, "landed_files", log(po_no))
        ).iterdir()
        staged_file.rename(landing / staged_file.name)
        deadline = time.monotonic() + 120
        while po_no not in values(ledger.read(), "po_no"):
            assert not job_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_ledger,
            spark,
            "unused",
            landing_dir=str(landing),
            output_dir=out,
            poll_seconds=1,
        )
        try:
            land_log_and_wait("A", stream_future)
            land_log_and_wait("B", stream_future)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert values(ledger.orders(), "po_no") == ["A", "B"]


def test_polling_intake_requires_ledger_dir(spark, empty_dir):
    with pytest.raises(ValueError, match="ledger_dir"):
        stream_order_intake(spark, empty_dir, poll_seconds=1)


def test_station_files_are_ingested_once_and_populate_ledger(spark, tmp_path, out):
    stations_dir = tmp_path / "all stations"
    files = [
        log("A"),
        make_landed_file("done/old", "a b.txt", b"OrderNo : B \xe9"),
        make_download("a.xlsx", "2025-03-01", {"S": []}),
    ]
    write_files(stations_dir, *files)
    (stations_dir / "stray.txt").write_text("belongs to no station")
    land_station_files(spark, str(stations_dir), output_dir=out)
    files.append(log("C", when="2020-01-01", station="south"))
    write_files(stations_dir, files[-1])

    counts_df = land_station_files(spark, str(stations_dir), output_dir=out)

    columns = ("file_path", "station", "folder", "file_name", "content")
    assert to_multiset(read_table(spark, out, "landed_files"), *columns) == to_multiset(
        map(itemgetter(*columns), files)
    )
    assert to_multiset(counts_df) == to_multiset(
        (file["station"], file["folder"], 1) for file in files
    )
    assert values(
        stream_ledger(spark, out, landing_dir=f"{out}/landed_files.parquet"), "po_no"
    ) == ["A", "C"]


def test_multi_file_table_is_replayed_in_micro_batches_or_read_in_place(
    spark, tmp_path, out
):
    for po_no in "ABCABC":
        table_dir = write_landing_file(
            tmp_path / "landed_files.parquet", "landed_files", log(po_no)
        )
    direct_output_dir = tmp_path / "direct"

    assert values(stream_ledger(spark, str(tmp_path), output_dir=out), "po_no") == [
        "A",
        "B",
        "C",
    ]
    assert values(
        stream_ledger(
            spark, "unused", landing_dir=table_dir, output_dir=str(direct_output_dir)
        ),
        "po_no",
    ) == ["A", "B", "C"]
    assert [path.name for path in direct_output_dir.iterdir()] == ["ledger"]
    assert len(list(Path(out, "ledger", "commits").glob("*.json"))) == 3


def test_jobs_sharing_output_dir_replay_their_own_table_subset(spark, tables, out):
    sheets = {"S": [LIST_HEADERS, ["1", "1-2", item()]]}
    data_dir = tables(
        landed_files=[
            log("A"),
            make_download("a.xlsx", "2025-03-01", sheets),
            log("B"),
            log("C"),
        ]
    )

    assert values(stream_ledger(spark, data_dir, output_dir=out), "po_no") == [
        "A",
        "B",
        "C",
    ]
    assert len(list(Path(out, "ledger", "commits").glob("*.json"))) == 3
    assert values(stream_workbook_intake(spark, data_dir, output_dir=out), "po_no") == [
        "1-D"
    ]


def test_open_orders_handle_acknowledgement_arriving_before_import_batch(
    spark, tmp_path, out, stop_after_first_increment
):
    options = {
        "batch_landing_dir": write_landing_file(
            tmp_path / "batches", "import_batches", batch(2, "2025-03-01", "A", "A")
        ),
        "log_landing_dir": write_landing_file(
            tmp_path / "logs", "landed_files", log("B", "C")
        ),
        "output_dir": out,
    }
    stop_after_first_increment(stream_open_orders, spark, "unused", **options)
    write_landing_file(
        tmp_path / "batches", "import_batches", batch(1, "2025-01-01", "A", "B")
    )

    assert to_multiset(
        stream_open_orders(spark, "unused", **options),
        "po_no",
        "first_sent_at",
        "attempts",
        "state",
    ) == to_multiset(
        [
            ("A", at("2025-01-01"), 2, "open"),
            ("B", at("2025-01-01"), 1, "acknowledged"),
            ("C", None, 0, "unexpected"),
        ]
    )


def test_late_row_updates_its_hourly_window(
    spark, landing, out, stop_after_first_increment
):
    write_landing_file(
        landing, "list_submissions", make_form(fetched_at=at("2025-03-09 09:30"))
    )
    stop_after_first_increment(
        stream_hourly_submissions,
        spark,
        "unused",
        landing_dir=str(landing),
        output_dir=out,
    )
    write_landing_file(
        landing, "list_submissions", make_form(fetched_at=at("2025-09-01"))
    )

    counts_df = stream_hourly_submissions(
        spark, "unused", landing_dir=str(landing), output_dir=out
    )

    assert to_multiset(counts_df) == to_multiset(
        [("forms.xlsx", at("2025-03-09 08:00"), 2, 1, at("2025-09-01"))]
    )


def test_late_invoice_line_updates_its_daily_total(
    spark, tables, landing, out, stop_after_first_increment, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    erp = ErpBuilder()
    erp.invoice("1", (1, "CT", 20))
    erp.invoice("2", (-2, "EA", 2), posted="2025-05-01")
    data_dir, (on_time_line, late_line) = (
        tables(**erp.tables),
        erp.tables["invoice_lines"],
    )
    write_landing_file(landing, "invoice_lines", on_time_line)
    stop_after_first_increment(
        stream_sales_totals, spark, data_dir, landing_dir=str(landing), output_dir=out
    )
    write_landing_file(landing, "invoice_lines", late_line)

    totals_df = stream_sales_totals(
        spark, data_dir, landing_dir=str(landing), output_dir=out
    )

    assert to_multiset(totals_df) == to_multiset(
        [(date(2025, 3, 10), "Acme", 2, 16, 10)]
    )


def test_late_message_merges_two_bursts(
    spark, landing, out, stop_after_first_increment
):
    times = [
        "2025-02-28 23:00",
        "2025-02-28 23:45",
        "2025-02-28 23:52",
        "2025-03-01 00:08",
    ]
    write_landing_file(
        landing,
        "staging_messages",
        *(make_message("SO1", time, "Locked") for time in times),
    )
    stop_after_first_increment(
        stream_message_bursts, spark, "unused", landing_dir=str(landing), output_dir=out
    )
    write_landing_file(
        landing, "staging_messages", make_message("SO2", "2025-03-01 00:00", "Locked")
    )

    assert to_multiset(
        stream_message_bursts(spark, "unused", landing_dir=str(landing), output_dir=out)
    ) == to_multiset(
        [
            ("Locked", at(times[0]), at(times[0]), 1, 1),
            ("Locked", at(times[1]), at(times[3]), 4, 2),
        ]
    )
