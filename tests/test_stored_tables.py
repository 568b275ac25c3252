"""Persisted tables stay consistent across failed loads, reruns and late-arriving rows."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderflow.functions.dates import is_in_month
from orderflow.plans.files.ledger import (
    append_ledger,
    log_acknowledgements,
    processed_ledger,
)
from orderflow.plans.files.logs import combine_utf8_logs
from orderflow.plans.forms.versions import CurrentSubmissions
from orderflow.plans.sales.facts import merge_late_invoice_lines
from orderflow.plans.tracing.batches import archived_batch_orders, import_outcomes
from orderflow.plans.upkeep import stored_table, unused_table_folders
from orderflow.sinks.ledger import Ledger
from orderflow.sinks.versioned import VersionedTable
from orderflow.storage import resolve_job_dir, get_shared_dir
from tests.builders import ErpBuilder, at, batch, make_form, make_landed_file, log
from tests.results import to_multiset, get_executed_plan, read_parquet_column, values


def test_failed_load_leaves_table_unchanged(spark, out):
    table = VersionedTable(spark, out, "id bigint")
    table.replace(spark.range(3), position=1)

    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id = 7, raise_error('stopped'), id) AS id"
            ),
            position=2,
        )

    reopened_table = VersionedTable(spark, out, "id bigint")
    assert values(reopened_table.read(), "id") == [0, 1, 2]
    assert reopened_table.has_reached(1) and not reopened_table.has_reached(2)


def test_replace_overwrites_only_given_partitions_with_snapshot_isolation(spark, out):
    table, reader = (
        VersionedTable(spark, out, "id bigint", F.expr("string(id div 10)"))
        for _ in range(2)
    )
    table.replace(spark.range(0, 30, 10))
    snapshot_df = reader.read()

    table.replace(spark.range(11, 12), parts=["1", "2"])
    for start in range(1, 5):
        table.append(spark.range(start, start + 1))

    assert values(snapshot_df, "id") == [0, 10, 20]
    assert values(reader.read(), "id") == [0, 1, 2, 3, 4, 11]


def test_upsert_rewrites_only_old_and_new_partitions_of_a_key(spark, out):
    table = VersionedTable(spark, out, "id int, shelf string", F.col("shelf"))
    table.upsert(spark.sql("VALUES (1, 'a'), (2, 'b'), (3, 'c') AS t(id, shelf)"), "id")

    table.upsert(spark.sql("VALUES (1, 'b') AS t(id, shelf)"), "id")

    assert to_multiset(stored_table(spark, out), "id", "shelf") == to_multiset(
        [(1, "b"), (2, "b"), (3, "c")]
    )
    unused_folders = values(unused_table_folders(spark, out), "folder")
    assert sorted(Path(folder).name for folder in unused_folders) == [
        "part=a",
        "part=b",
    ]
    assert not any(
        Path(folder).parent.name in file
        for folder in unused_folders
        for file in table.read(["b"]).inputFiles()
    )


def test_small_appends_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr("orderflow.sinks.versioned.MAX_SMALL_FOLDERS", 2)
    table = VersionedTable(spark, out, "id bigint")

    for start in range(5):
        table.append(spark.range(start, start + 1))

    assert values(table.read(), "id") == [0, 1, 2, 3, 4]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_large_table_read_falls_back_to_range_filter_above_broadcast_limit(
    spark, out, monkeypatch
):
    monkeypatch.setattr("orderflow.sinks.versioned.LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr("orderflow.operators.skew.MAX_BROADCAST_KEYS", 3)
    table = VersionedTable(spark, out, "id bigint")
    table.replace(spark.range(10))

    assert values(table.read_for(spark.range(8, 11), "id"), "id") == [8, 9]
    assert values(table.read_for(spark.range(1, 8, 3), "id"), "id") == [1, 4, 7]
    assert table.read_for(spark.range(0), "id").isEmpty()
    range_filtered_df = table.read_for(spark.range(1, 8, 2), "id")
    assert values(range_filtered_df, "id") == [*range(1, 8)]
    assert "Broadcast" not in get_executed_plan(
        range_filtered_df
    ) and "LessThanOrEqual(id,7)" in get_executed_plan(range_filtered_df)


def test_missing_ledger_raises_file_not_found(spark, out):
    with pytest.raises(FileNotFoundError):
        Ledger(spark, out).orders()


def test_ledger_extracts_first_token_after_first_marker(spark, tables, out):
    processed_ledger(spark, tables(landed_files=[log("replaced")]), output_dir=out)
    files = [
        make_landed_file(
            "done",
            "a.txt",
            "Imported OrderNo : 1001-F ok\nOrderNo :91001-D\nOrderNo :\nOrderNo: 7-D",
        ),
        make_landed_file(
            "done",
            "b.txt",
            "café OrderNo : 1001-F\r\nOrderNo : 3003-D, OrderNo : 3004-D".encode(
                "latin-1"
            ),
        ),
        make_landed_file("done", "c.log", "OrderNo : 1001-D"),
    ]

    ledger_df = processed_ledger(spark, tables(landed_files=files), output_dir=out)

    assert values(ledger_df, "po_no") == ["1001-F", "3003-D,", "91001-D"]


def test_append_ledger_ingests_new_logs_from_any_month_and_deduplicates_orders(
    spark, tables, out
):
    february_log = log("A", "B", when="2025-02-10")
    append_ledger(
        spark,
        tables(landed_files=[log("A", when="2025-01-10"), february_log]),
        output_dir=out,
    )
    second_run_logs = [
        log("E", when="2025-01-10"),
        february_log,
        log("C", when="2025-02-20"),
        log("B", "D", when="2025-03-01"),
    ]

    ledger_df = append_ledger(
        spark, tables(landed_files=second_run_logs), output_dir=out
    )

    assert to_multiset(
        ledger_df.selectExpr("po_no", "month(load_month)")
    ) == to_multiset([("A", 1), ("B", 2), ("C", 2), ("D", 3), ("E", 1)])


def test_acknowledgement_month_filter_is_pushed_down_to_log_scan(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    march_df = log_acknowledgements(spark, sample_dir).filter(
        is_in_month("logged_at", date(2025, 3, 9))
    )

    assert "GreaterThanOrEqual(modified_at,2025-03-01" in get_executed_plan(
        march_df
    ) and "EqualTo(folder,done)" in get_executed_plan(march_df)


def test_submission_loads_are_idempotent_and_order_independent(spark, frame, out):
    original = make_form("1", fetched_at=at("2025-01-05"))
    edited = make_form("1", fetched_at=at("2025-03-05"), remark=None)
    table = CurrentSubmissions(spark, out)

    for submission in (edited, original, original):
        table.load(frame("list_submissions", submission))

    assert to_multiset(
        table.read(), "row_id", "first_fetched_at", "remark"
    ) == to_multiset([(edited["row_id"], at("2025-01-05"), None)])


@pytest.mark.parametrize(
    "broadcast_bytes", ["-1", "10m"], ids=["long history", "short history"]
)
def test_late_lines_are_counted_once_and_rewrite_only_their_month_partition(
    spark, tables, out, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    erp = ErpBuilder()
    erp.invoice("1", (1, "EA", 10), when="2025-01-10")
    erp.invoice("2", (1, "EA", 20), when="2025-02-10")
    files_before = set(
        merge_late_invoice_lines(
            spark, tables(**erp.tables), output_dir=out
        ).inputFiles()
    )
    erp.invoice("3", (1, "EA", 5), when="2025-01-20", posted="2025-02-10 00:00:00.5")

    merge_late_invoice_lines(spark, tables(**erp.tables), output_dir=out)
    totals_df = merge_late_invoice_lines(spark, tables(**erp.tables), output_dir=out)

    assert to_multiset(
        totals_df, "invoice_month", "fact_count", "amount", "late_amount"
    ) == to_multiset([(date(2025, 1, 1), 2, 15, 5), (date(2025, 2, 1), 1, 20, 0)])
    assert {
        Path(file).parent.name for file in files_before & set(totals_df.inputFiles())
    } == {"part=2025-02-01"}


def test_reclassifying_a_batch_replaces_its_outcome_and_alert(spark, tables, out):
    error_logs = [
        make_landed_file(
            "errors", f"ErrorLogCS{day}032025.txt", f"refused on the {day}th"
        )
        for day in (10, 12)
    ]
    batches = [
        batch(1, "2025-03-10 07:05", "A"),
        batch(2, "2025-03-10", file_present=True),
        *(batch(day, f"2025-03-{day}", "A", file_present=True) for day in (10, 11, 12)),
    ]
    outcomes_df = import_outcomes(
        spark, tables(import_batches=batches, landed_files=error_logs), output_dir=out
    )
    assert to_multiset(outcomes_df, "batch_id", "status", "log_stamp") == to_multiset(
        [
            (1, "imported", "100302025_07_05"),
            (2, "no_data", None),
            (10, "failed", None),
            (11, "pending", None),
            (12, "failed", None),
        ]
    )

    batches[-1]["file_present"] = False
    import_outcomes(
        spark,
        tables(import_batches=batches),
        output_dir=out,
        run_date=date(2025, 3, 12),
    )

    stored_df = VersionedTable(
        spark, f"{out}/import_outcomes", outcomes_df.schema
    ).read()
    assert values(stored_df, "status") == [
        "failed",
        "imported",
        "imported",
        "no_data",
        "pending",
    ]
    assert read_parquet_column(f"{out}/import_alerts", "error_text") == [
        "refused on the 10th"
    ]


def test_daily_outcomes_run_preserves_alert_partitions_of_other_months(
    spark, tables, out
):
    error_logs = [
        make_landed_file("errors", f"ErrorLogCS100{month}2025.txt", f"month {month}")
        for month in (2, 3)
    ]
    batches = [
        batch(month, f"2025-0{month}-10", "A", file_present=True) for month in (2, 3)
    ]
    import_outcomes(
        spark, tables(import_batches=batches, landed_files=error_logs), output_dir=out
    )
    (february_file,) = Path(out).glob("import_alerts/run_month=2025-02-01/*.parquet")

    import_outcomes(
        spark,
        tables(import_batches=batches),
        output_dir=out,
        run_date=date(2025, 3, 10),
    )

    assert february_file.exists() and read_parquet_column(
        f"{out}/import_alerts", "error_text"
    ) == ["month 2"]


def test_rearchiving_a_day_overwrites_only_its_partition(spark, tables, out):
    archived_batch_orders(
        spark,
        tables(import_batches=[batch(d, f"2025-03-{d}", "old") for d in (29, 30, 31)]),
        output_dir=out,
    )
    rerun_data_dir = tables(
        import_batches=[batch(30, "2025-03-30"), batch(31, "2025-03-31", "new", "new")]
    )

    orders_df = archived_batch_orders(spark, rerun_data_dir, output_dir=out)

    assert to_multiset(orders_df) == to_multiset([(31, "new", "north", "31032025", 2)])
    assert {Path(file).parent.name for file in orders_df.inputFiles()} == {
        "run_date=2025-03-31"
    }
    assert read_parquet_column(f"{out}/batch_archive", "batch_id") == [29, 31, 31]
    assert archived_batch_orders(
        spark, rerun_data_dir, output_dir=out, run_date=date(2020, 1, 1)
    ).isEmpty()


def test_combined_logs_contain_exactly_the_lines_of_valid_utf8_files(
    spark, tables, out
):
    combine_utf8_logs(spark, tables(landed_files=[log("replaced")]), output_dir=out)
    files = [
        make_landed_file("done", "a.txt", " é \r\n\rb"),
        make_landed_file("done", "b.txt", "c\n"),
        make_landed_file("done", "c.txt", b"\xe9"),
    ]

    combine_utf8_logs(spark, tables(landed_files=files), output_dir=out)

    combined_text = b"".join(
        path.read_bytes() for path in Path(out, "combined_logs").glob("*.txt")
    ).decode()
    assert combined_text in (" é \n\nb\nc\n", "c\n é \n\nb\n")


def test_job_dir_defaults_to_checkpoint_dir_which_is_required_on_a_cluster(spark):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    assert resolve_job_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
