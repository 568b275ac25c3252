"""Tests for the order form audits, using hand-computed expected rows."""

from datetime import date
from decimal import Decimal

from orderflow.plans.forms.audits import (
    overdue_waiting_orders,
    prefix_change_impact,
    silent_forms,
    stated_total_mismatches,
)
from orderflow.plans.forms.lines import form_price_history
from orderflow.plans.forms.matrix import underpriced_cartons
from orderflow.plans.forms.versions import double_submissions
from tests.builders import at, make_form, item, log, make_matrix_form, make_stock_item
from tests.results import to_multiset


def test_reclassified_line_is_resent_or_suppressed_by_ledger(spark, tables):
    forms = [
        make_form(name, item("RMV01"), profile="narrow")
        for name in ("old", "new", "both", "neither")
    ]
    data_dir = tables(
        list_submissions=forms, landed_files=[log("old-D", "new-F", "both-D", "both-F")]
    )

    assert to_multiset(
        prefix_change_impact(spark, data_dir), "new_po_no", "effect"
    ) == to_multiset(
        [
            ("old-F", "sent_again"),
            ("new-F", "hidden"),
            ("both-F", "none"),
            ("neither-F", "moved"),
        ]
    )


def test_flags_total_mismatch_only_above_one_cent(spark, tables):
    cells = {
        "close": item(price="2.00") + "Total: 2.01 SGD",
        "lost": item(price="2.00") + item(price="1,250.00") + "Total: 1,252.00 SGD",
        "unstated": item(price="2.00"),
    }
    data_dir = tables(
        list_submissions=[make_form(name, cell) for name, cell in cells.items()]
    )

    assert to_multiset(
        stated_total_mismatches(spark, data_dir).drop("row_id")
    ) == to_multiset([("lost", 1252, 2, 1250, 1)])


def test_duplicate_within_time_window_references_previous_submission(spark, tables):
    times = {"1": "10:00:00", "2": "10:10:00", "3": "10:10:30.9", "4": "10:20:31"}
    forms = [
        make_form(name, submitted_at=at(f"2025-03-09 {time}"))
        for name, time in times.items()
    ]

    duplicates_df = double_submissions(
        spark,
        tables(list_submissions=[*forms, make_form("1", fetched_at=at("2025-03-20"))]),
    )

    assert to_multiset(duplicates_df.drop("outlet")) == to_multiset(
        [("2", "1", 600), ("3", "2", 30)]
    )


def test_reverted_price_starts_new_version(spark, tables):
    prices = {1: "2", 2: "2.00", 3: "3", 4: "2"}
    forms = [
        make_form(str(day), item(price=price), submitted_at=at(f"2025-03-0{day}"))
        for day, price in prices.items()
    ]

    history_df = form_price_history(spark, tables(list_submissions=forms[::-1]))

    assert to_multiset(
        history_df.selectExpr(
            "version", "unit_price", "day(valid_from)", "day(valid_to)", "line_count"
        )
    ) == to_multiset([(1, 2, 1, 3, 2), (2, 3, 3, 4, 1), (3, 2, 4, None, 1)])


def test_order_is_overdue_after_latest_delivery_date(spark, tables):
    delivery_dates = [
        ("late", "1-3-2025"),
        ("late", "28-3-2025"),
        ("put off", "1-3-2025"),
        ("put off", "31-3-2025"),
        ("undated", "soon"),
        ("imported", "1-3-2025"),
    ]
    forms = [make_form(name, delivery_date=day) for name, day in delivery_dates]

    overdue_df = overdue_waiting_orders(
        spark, tables(list_submissions=forms, landed_files=[log("imported-D")])
    )

    assert to_multiset(overdue_df) == to_multiset(
        [("late-D", date(2025, 3, 28), 2, 4, 3)]
    )


def test_flags_inactive_form_when_current_gap_exceeds_historical_max(spark, tables):
    fetch_days = {"Stopped": (1, 3, 3, 28), "Weekly": (1, 8, 15), "New": (1, 2)}
    forms = [
        make_form(sheet=sheet, fetched_at=at(f"2025-03-{day:02}"))
        for sheet in fetch_days
        for day in fetch_days[sheet]
    ]
    matrix_form = make_matrix_form(
        workbook="forms.xlsx", sheet="Stopped", fetched_at=at("2025-03-06")
    )
    data_dir = tables(list_submissions=forms, matrix_submissions=[matrix_form])

    assert to_multiset(
        silent_forms(spark, data_dir, run_date=date(2025, 3, 22))
    ) == to_multiset([("forms.xlsx", "Stopped", 3, date(2025, 3, 6), 3, 16)])


def test_flags_cartons_without_carton_price_as_undercharged(spark, tables):
    cells = [
        ("Dry >> ($4.50/BTL) DR1 - Soy >> CT", "2"),
        ("Dry >> ($4.50/BTL) DR1 - Soy >> EA", "5"),
        ("Dry >> ($1.00/$9.00/KG) DR2 - Salt >> CT", "1"),
        ("Dry >> ($9.00/CT) DR3 - Rice >> CT", "1"),
        ("Dry >> ($1.00/KG) DR4 - Unlisted >> CT", "1"),
    ]
    forms = [
        make_matrix_form("1", cells),
        make_matrix_form("1", cells),
        make_matrix_form("2", cells[:1]),
    ]

    underpriced_df = underpriced_cartons(
        spark,
        tables(matrix_submissions=forms, item_master=[make_stock_item(1, "DR1", 12)]),
    )

    assert to_multiset(
        underpriced_df, "item_code", "line_count", "cartons", "undercharged_amount"
    ) == to_multiset([("DR1", 2, 4, 4 * 11 * Decimal("4.50")), ("DR4", 1, 1, None)])
