"""Tests for the tracing jobs on small datasets with hand-calculated expected results."""

import pytest

from orderflow.plans.tracing.batches import (
    import_failure_streaks,
    pending_order_aging,
    retry_incidents,
)
from orderflow.plans.tracing.lifecycle import order_lifecycle
from orderflow.plans.tracing.search import missed_acknowledgements
from orderflow.plans.tracing.staging import (
    duplicate_imports,
    staged_line_differences,
    staging_worklist,
)
from tests.builders import (
    ErpBuilder,
    at,
    batch,
    make_form,
    item,
    make_landed_file,
    log,
    make_message,
    staged,
)
from tests.results import to_multiset, count_shuffled_rows


def test_order_stage_is_last_stage_with_timestamp(spark, tables):
    erp = ErpBuilder()
    erp.invoice(
        "names another order",
        (1, "EA", 1),
        when="2025-03-13",
        doc_ref="S5",
        order_number_ref="1",
    )
    erp.invoice(
        "billed",
        (1, "EA", 1),
        when="2025-03-15",
        doc_ref="S6b",
        ordered_at=at("2025-03-14"),
    )
    data_dir = tables(
        list_submissions=[make_form(str(order_no)) for order_no in range(1, 7)],
        import_batches=[
            batch(1, "2025-03-11", "2-D"),
            batch(2, "2025-03-10", "2-D", "3-D"),
        ],
        landed_files=[log("3-D", when="2025-03-20"), log("3-D", when="2025-03-11")],
        staged_orders=[
            staged("S4", "PO 4-D/x", when="2025-03-12"),
            staged("S5", "5-D", when="2025-03-12"),
            staged("S6a", "6-D", when="2025-03-12"),
            staged("S6b", "6-D again", when="2025-03-13"),
            staged("S1", "1-d"),
        ],
        **erp.tables,
    )
    day_exprs = [
        f"day({stage}_at)"
        for stage in ("submitted", "sent", "logged", "staged", "booked", "invoiced")
    ]

    assert to_multiset(
        order_lifecycle(spark, data_dir).selectExpr("po_no", *day_exprs, "stage")
    ) == to_multiset(
        [
            ("1-D", 9, None, None, None, None, None, "submitted"),
            ("2-D", 9, 10, None, None, None, None, "sent"),
            ("3-D", 9, 10, 11, None, None, None, "logged"),
            ("4-D", 9, None, None, 12, None, None, "staged"),
            ("5-D", 9, None, None, 12, 13, None, "booked"),
            ("6-D", 9, None, None, 12, 14, 15, "invoiced"),
        ]
    )


def test_failure_streak_spans_empty_batches_until_successful_import(spark, tables):
    batches = [
        batch(1, "2025-03-01 08:00", "A"),
        batch(3, "2025-03-01 09:00", "A", file_present=True),
        batch(2, "2025-03-01 09:00", "A", file_present=True),
        batch(4, "2025-03-02 08:00", file_present=True),
        batch(5, "2025-03-02 08:30", "A", file_present=True),
        batch(6, "2025-03-02 09:00:00.9", "A"),
        batch(7, "2025-03-03", "A", file_present=True),
        batch(8, "2025-03-01 12:00", "A", station="south"),
    ]
    data_dir = tables(
        import_batches=batches,
        landed_files=[make_landed_file("errors", "ErrorLogCS01032025.txt", "")],
    )

    assert to_multiset(import_failure_streaks(spark, data_dir)) == to_multiset(
        [
            (
                2,
                "north",
                at("2025-03-01 09:00"),
                3,
                2,
                at("2025-03-02 09:00:00.9"),
                86_400,
            ),
            (7, "north", at("2025-03-03"), 1, 0, None, None),
        ]
    )


def test_pending_order_age_is_measured_from_first_batch(spark, tables):
    batches = [
        batch(9, "2025-03-01 23:59", "A", "A", "done", None, ""),
        batch(2, "2025-03-20", "A", "B"),
        batch(3, "2025-03-20", "A", file_present=True),
    ]

    assert to_multiset(
        pending_order_aging(
            spark, tables(import_batches=batches, landed_files=[log("done", "a")])
        )
    ) == to_multiset(
        [
            ("A", 3, at("2025-03-01 23:59"), at("2025-03-20"), 3, "pending", 30),
            ("B", 1, at("2025-03-20"), at("2025-03-20"), 2, "imported", 11),
        ]
    )


def test_batches_sharing_orders_are_grouped_into_incidents_across_stations(
    spark, tables
):
    batches = [
        batch(3, "2025-03-01", "A"),
        batch(2, "2025-03-02", "A", "B", station="south"),
        batch(4, "2025-03-05", "B", None, ""),
        batch(1, "2025-03-09", "C", "C", "a", None, ""),
    ]

    assert to_multiset(
        retry_incidents(spark, tables(import_batches=batches))
    ) == to_multiset(
        (batch_id, 2, 3, at("2025-03-01"), at("2025-03-05")) for batch_id in (2, 3, 4)
    )


def test_worklist_counts_distinct_lines_and_all_error_messages(spark, tables):
    erp = ErpBuilder()
    repeated_line = (1, "DR1", "CT", 2, "1.25")
    erp.invoice("1", doc_ref="booked")
    documents = [
        staged(
            "stuck", "1-D", repeated_line, (2, "DR2", "CT", 1, None), when="2025-03-02"
        ),
        staged("stuck", "1-D", repeated_line, when="2025-03-01"),
        staged("bare", None, when="2025-03-03"),
        staged("booked", "2-D", repeated_line),
    ]
    message_specs = [
        ("stuck", "b", ("zh", "锁")),
        ("stuck", "b", "Z"),
        ("stuck",),
        ("booked", "x"),
        ("unknown", "x"),
    ]
    messages = [
        make_message(doc_ref, "2025-03-04", *entries)
        for doc_ref, *entries in message_specs
    ]

    assert to_multiset(
        staging_worklist(
            spark,
            tables(staged_orders=documents, staging_messages=messages, **erp.tables),
        )
    ) == to_multiset(
        [
            ("stuck", at("2025-03-01"), 2, 2.5, 3, ["Z", "b"]),
            ("bare", at("2025-03-03"), 0, 0, 0, []),
        ]
    )


def test_order_staged_as_two_documents_is_reported_as_duplicate(spark, tables):
    erp = ErpBuilder()
    erp.invoice("1", (2, "EA", 3), (1, "EA", None), doc_ref="S2")
    erp.invoice("2", (1, "EA", 4), doc_ref="S2")
    doc_po_pairs = [
        ("S2", "1-D"),
        ("S10", "re 1-D"),
        ("S3", "2-D"),
        ("S3", "2-D"),
        ("S4", "3-D"),
        ("S5", "13-D"),
    ]
    batches = [batch(1, "2025-03-01", "1-D", "1-D", "2-D", "3-D", "")]
    documents = [staged(*pair) for pair in doc_po_pairs]

    duplicates_df = duplicate_imports(
        spark, tables(import_batches=batches, staged_orders=documents, **erp.tables)
    )

    assert to_multiset(duplicates_df) == to_multiset(
        [("1-D", ["S10", "S2"], 2, 10), ("3-D", ["S4", "S5"], 0, 0)]
    )


def test_staged_items_are_compared_with_latest_form(spark, tables):
    forms = [
        make_form("1", item("OLD")),
        make_form("1", item("A", "2") * 2 + item("B") + item("D", "3")),
        make_form("2"),
    ]
    lines = (
        (1, "A", "EA", 4, 1),
        (2, "D", "CT", None, 1),
        (3, "E", "CT", 7, 1),
        (4, None, "CT", 1, 1),
    )
    document = staged("S1", "1-D", *lines)

    assert to_multiset(
        staged_line_differences(
            spark, tables(list_submissions=forms, staged_orders=[document, document])
        )
    ) == to_multiset(
        [
            ("1-D", "S1", "B", 1, None, "not_staged"),
            ("1-D", "S1", "D", 3, 0, "quantity"),
            ("1-D", "S1", "E", None, 7, "not_ordered"),
        ]
    )


def test_shuffles_full_forms_only_if_resubmitted_and_lines_at_most_twice(
    spark, tables, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return df.checkpoint()

    monkeypatch.setattr("orderflow.plans.tracing.staging.materialize", materialize_spy)
    forms = [
        make_form("10", item("OLD")),
        *(make_form(str(order_no), item("A", "2")) for order_no in range(10, 30)),
    ]
    documents = [
        staged(f"S{order_no}", f"{order_no}-D", (1, "A", "CT", 3, 1))
        for order_no in range(10, 30)
    ]

    differences_df = staged_line_differences(
        spark, tables(list_submissions=forms, staged_orders=documents)
    )

    assert to_multiset(differences_df) == to_multiset(
        (f"{n}-D", f"S{n}", "A", 2, 3, "quantity") for n in range(10, 30)
    )
    assert count_shuffled_rows(materialized_dfs[0], "submission_id") == 1
    assert count_shuffled_rows(differences_df, "item_code") == 20 + 2 * len(documents)


@pytest.mark.parametrize("min_hot_rows", [0, 5_000])
def test_compares_duplicate_empty_and_null_key_rows_with_and_without_skew_handling(
    spark, tables, configure, monkeypatch, min_hot_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("orderflow.operators.skew.MIN_HOT_ROWS", min_hot_rows)
    duplicate_form = make_form("1", item("A", "2") * 2 + item("Z", "0"))
    line = (1, "A", "EA", 4, 1)
    forms = [
        duplicate_form,
        duplicate_form,
        make_form(None),
        make_form(None),
        make_form("2"),
        make_form("2", None),
        make_form("3", item("A", "4")),
    ]
    documents = [
        staged("S1", "1-D 2-D 3-D", line, line, None),
        staged("S1", None, line),
        staged("S2", "3-D"),
        staged(None, "3-D", line),
    ]

    assert to_multiset(
        staged_line_differences(
            spark, tables(list_submissions=forms, staged_orders=documents)
        )
    ) == to_multiset(
        [
            ("1-D", "S1", "Z", 0, None, "not_staged"),
            ("3-D", "S2", "A", 4, None, "not_staged"),
            ("3-D", None, "A", 4, None, "not_staged"),
        ]
    )


def test_missed_acknowledgements_are_classified_as_garbled_or_misfiled(spark, tables):
    files = [
        make_landed_file("done", "z.txt", "OrderNo : 1-D\nOrderNo: 2-D"),
        make_landed_file("done/old", "a.txt", "OrderNo : 2-D"),
        make_landed_file("done", "b.log", "OrderNo : 3-D, 3-D"),
        make_landed_file("errors", "ErrorLogCS.txt", "OrderNo : 4-D"),
    ]
    batches = [batch(1, "2025-03-01", "1-D", "2-D", "3-D", "4-D")]

    assert to_multiset(
        missed_acknowledgements(
            spark, tables(import_batches=batches, landed_files=files)
        )
    ) == to_multiset(
        [
            ("2-D", 2, "north/done/old/a.txt", "garbled_line"),
            ("3-D", 1, "north/done/b.log", "misfiled_log"),
        ]
    )
