"""Tests for the sales and demand jobs on small datasets with hand-calculated expected results."""

import re
import zipfile
from datetime import date

import pytest

from orderflow.plans.demand.baskets import frequent_item_sets
from orderflow.plans.demand.quantities import fill_and_return_rates, unusual_quantities
from orderflow.plans.sales.audits import (
    corrected_brand_sales,
    sales_exclusion_audit,
    sales_fanout_audit,
)
from orderflow.plans.sales.customers import customer_sites, duplicate_customer_groups
from orderflow.plans.sales.facts import invoiced_order_lines
from orderflow.plans.sales.reports import monthly_sales_report, report_column_widths
from orderflow.plans.sales.summaries import (
    month_to_date_sales,
    sales_rollup,
    top_customers_per_brand,
)
from tests.builders import ErpBuilder, at, make_customer, number, make_stock_item
from tests.results import to_multiset

FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


def test_rollup_counts_distinct_invoices_and_accounts_at_each_level(spark, tables):
    erp = ErpBuilder()
    erp.tables["master_records"] += [
        *make_customer(8001),
        {"record_id": 8, "kind": "sales_rep", "name": "Kim"},
    ]
    erp.tables["item_master"].append(make_stock_item(2, "DR1", 6, brand=None))
    erp.invoice("1", (2, "CT", 10), (1, "EA", None))
    erp.invoice("2", (-3, "EA", 1), salesrep_id=8, ship_to_site_use_id=8001)
    erp.invoice("3", (1, "CT", 7), item_id=2, when="2025-02-28")

    assert to_multiset(sales_rollup(spark, tables(**erp.tables))) == to_multiset(
        [
            (3, MARCH, "Acme", "Sam", 20, 25, 1, 1),
            (3, MARCH, "Acme", "Kim", -3, -3, 1, 1),
            (3, FEBRUARY, None, "Sam", 7, 6, 1, 1),
            (2, MARCH, "Acme", None, 17, 22, 2, 2),
            (2, FEBRUARY, None, None, 7, 6, 1, 1),
            (1, MARCH, None, None, 17, 22, 2, 2),
            (1, FEBRUARY, None, None, 7, 6, 1, 1),
            (0, None, None, None, 24, 28, 3, 2),
        ]
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_exclusion_audit_counts_each_line_under_first_matching_reason(
    spark, tables, configure, tiny_hot_groups, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    overrides_by_outcome = {
        "reported": {},
        "excluded_description": {"description": None},
        "no_quantity": {"invoiced_quantity": number(0)},
        "no_conversion": {"item_id": 2},
        "no_item": {"item_id": 3},
        "no_sales_rep": {"salesrep_id": None},
        "no_customer_site": {"ship_to_site_use_id": 1},
        "order_mismatch": {"order_number_ref": "78"},
        "no_order_line": {"order_line_ref": None},
    }
    erp, cumulative_overrides = ErpBuilder(), {}
    erp.tables["item_master"] += [
        make_stock_item(2, "A"),
        make_stock_item(3, "B", 6, organization_id=83),
    ]
    for outcome, overrides in overrides_by_outcome.items():
        cumulative_overrides |= overrides
        erp.invoice(outcome, (1, "EA", 1), (2, "EA", 1), **cumulative_overrides)
    erp.invoice("lost", (1, "EA", 1))
    erp.tables["invoices"].pop()

    audit_df = sales_exclusion_audit(spark, tables(**erp.tables))

    assert to_multiset(audit_df) == to_multiset(
        [
            (None, "no_invoice", 1),
            *((MARCH, outcome, 2) for outcome in overrides_by_outcome),
        ]
    )


@pytest.fixture
def counted_twice(tables) -> str:
    """Write February order lines -1 to -4 and return the data directory.

    Lines -2 and -3 have two conversion rates, and lines -1 and -3 are invoiced again in March.
    """
    erp = ErpBuilder()
    erp.tables["item_master"].append(make_stock_item(2, "XL2", 6, 12, brand="Bolt"))
    for line_id, item_id, quantity in (-1, 1, 1), (-2, 2, -2), (-3, 2, 3), (-4, 1, 4):
        ids = {"line_id": line_id, "order_line_ref": line_id, "item_id": item_id}
        erp.invoice("first", (quantity, "EA", 10), when="2025-02-03", **ids)
    for line_id, item_id in (-1, 1), (-3, 2):
        erp.invoice("again", (1, "EA", 1), order_line_ref=line_id, item_id=item_id)
    return tables(**erp.tables)


def test_fanout_audit_lists_overcounted_lines_with_cause(spark, counted_twice):
    assert to_multiset(sales_fanout_audit(spark, counted_twice)) == to_multiset(
        [
            (-1, 2, 2, "invoice_lines", 10, 10),
            (-2, 2, 1, "conversions", -20, -20),
            (-3, 4, 2, "both", 30, 90),
        ]
    )


def test_corrected_sales_count_each_line_once_in_its_first_month(spark, counted_twice):
    assert to_multiset(corrected_brand_sales(spark, counted_twice)) == to_multiset(
        [
            (FEBRUARY, "Acme", 50, 50, 0),
            (FEBRUARY, "Bolt", 20, 10, 10),
            (MARCH, "Acme", 10, 0, 10),
            (MARCH, "Bolt", 60, 0, 60),
        ]
    )


def test_month_to_date_sales_fill_missing_days_and_reset_monthly(spark, tables):
    erp = ErpBuilder()
    for day, quantity in ("02-27", 4), ("03-02", 10), ("03-02 23:59", 1), ("03-30", -3):
        erp.invoice("1", (quantity, "EA", 1), when=f"2025-{day}")

    daily_rows = sorted(month_to_date_sales(spark, tables(**erp.tables)).collect())

    assert (daily_rows[0][:2], daily_rows[-1][:2]) == (
        ("Acme", FEBRUARY),
        ("Acme", date(2025, 3, 31)),
    )
    assert [row.amount for row in daily_rows] == [0] * 26 + [4, 0] + [0, 11] + [
        0
    ] * 27 + [-3, 0]
    assert [row.month_to_date for row in daily_rows] == [0] * 26 + [4, 4] + [0] + [
        11
    ] * 28 + [8, 8]


def test_ranks_top_ten_customers_and_breaks_ties_by_lowest_account(spark, tables):
    erp = ErpBuilder()
    for site_id, amount in zip(range(100, 1200, 100), [5] * 10 + [50]):
        erp.tables["master_records"] += make_customer(site_id)
        erp.invoice("1", (amount, "EA", 1), ship_to_site_use_id=site_id)
    erp.invoice("2", (7, "EA", 1), ship_to_site_use_id=1100, when="2025-02-10")

    assert to_multiset(
        top_customers_per_brand(spark, tables(**erp.tables))
    ) == to_multiset(
        [
            (FEBRUARY, "Acme", 1, 1102, 7, 1.0, 0),
            (MARCH, "Acme", 1, 1102, 50, 0.5, 7),
            *(
                (MARCH, "Acme", rank, 100 * rank - 98, 5, 0.05, 0)
                for rank in range(2, 11)
            ),
        ]
    )


def test_column_widths_are_based_on_longest_formatted_value(spark, tables):
    erp = ErpBuilder()
    erp.invoice("冷" * 60, (-1000001, "EA", "1000.5"))

    widths = sorted(
        report_column_widths(spark, tables(**erp.tables)).collect(),
        key=lambda row: row.column_pos,
    )

    # The last three columns are formatted as -1000501000.5, -1000001 and -83333.4167.
    assert [row.max_length for row in widths] == [
        12,
        60,
        9,
        13,
        6,
        8,
        10,
        4,
        8,
        13,
        8,
        11,
    ]
    assert [row.width for row in widths] == [
        14,
        50,
        11,
        15,
        8,
        10,
        12,
        6,
        10,
        15,
        10,
        13,
    ]


def test_written_report_uses_computed_column_widths(spark, tables, out):
    erp = ErpBuilder()
    erp.invoice("冷" * 60, (-1000001, "EA", "1000.5"))

    monthly_sales_report(spark, tables(**erp.tables), output_dir=out)

    sheet_xml = zipfile.Path(
        f"{out}/XLSALES_20250331.xlsx", "xl/worksheets/sheet1.xml"
    ).read_text(encoding="utf-8")
    assert list(map(int, re.findall(r' width="(\d+)"', sheet_xml))) == [
        14,
        50,
        11,
        15,
        8,
        10,
        12,
        6,
        10,
        15,
        10,
        13,
    ]


def test_invoice_joins_to_order_only_on_digit_only_reference(spark, tables):
    erp = ErpBuilder()
    for order_ref in ("77", " 0077 ", "78", "SO77", "77.0", "+77", "9" * 30, None):
        erp.invoice(str(order_ref), (2, "CT", 5), order_number_ref=order_ref)

    invoiced_df = invoiced_order_lines(spark, tables(**erp.tables))

    assert to_multiset(
        invoiced_df,
        "invoice_number",
        "salesrep_id",
        "ordered_item",
        "invoiced_quantity",
        "creation_date",
    ) == to_multiset(
        (invoice_number, 7, " XL001", 2, at("2025-03-10"))
        for invoice_number in ("77", " 0077 ")
    )


def test_customer_site_requires_all_linked_records_and_matching_party(spark, tables):
    mismatched_party = make_customer(300)
    wrong_kind = make_customer(400)
    mismatched_party[3]["party_id"] = 104
    wrong_kind[3]["location_id"] = 404
    master_records = [
        *make_customer(100, " Padded "),
        *make_customer(200)[:-1],
        *mismatched_party,
        *wrong_kind,
    ]

    assert to_multiset(
        customer_sites(spark, tables(master_records=master_records))
    ) == to_multiset(
        [(100, 102, 104, " Padded ", None, "CAFE", None, None, "100", None)]
    )


def test_duplicate_customers_are_grouped_transitively_by_name_or_address(spark, tables):
    names_and_addresses = [
        ("Café  One", "1 Quay"),
        (" CAFÉ ONE", "2 Hill"),
        ("Other", "2  HILL "),
        (" ", None),
        ("", None),
    ]
    master_records = [
        record
        for site_id, details in zip(range(100, 600, 100), names_and_addresses)
        for record in make_customer(site_id, *details)
    ]

    assert to_multiset(
        duplicate_customer_groups(spark, tables(master_records=master_records))
    ) == to_multiset(
        [(104, 104, 3), (204, 104, 3), (304, 104, 3), (404, 404, 1), (504, 504, 1)]
    )


def test_fill_and_return_rates_exclude_open_lines(spark, tables):
    erp = ErpBuilder()
    for ordered_qty, invoiced_qty, uom in (
        (10, 10, "EA"),
        (10, 6, "EA"),
        (-4, -4, "EA"),
        (50, None, "EA"),
        (-1, -1, None),
    ):
        erp.invoice("1", (ordered_qty, uom, 1), invoiced_quantity=number(invoiced_qty))
    erp.invoice("2", (1, "EA", 1), ordered_item=" ")

    assert to_multiset(
        fill_and_return_rates(spark, tables(**erp.tables))
    ) == to_multiset(
        [
            ("XL001", "EA", 20, 16, 4, 1, 0.8, 0.25),
            ("XL001", None, 0, 0, 1, 0, None, None),
        ]
    )


def test_quantity_outliers_require_ten_times_lower_median_and_twenty_lines(
    spark, tables
):
    erp = ErpBuilder()
    erp.invoice(
        "twenty",
        *((quantity, "EA", 1) for quantity in [2] * 10 + [3] * 8 + ["19.9999", 20]),
    )
    erp.invoice(
        "nineteen", *((quantity, "CT", 1) for quantity in [1] * 18 + [500, 0, -1])
    )

    assert to_multiset(
        unusual_quantities(spark, tables(**erp.tables)).drop("line_id")
    ) == to_multiset([("XL001", "EA", 20, 2)])


def test_frequent_item_sets_require_min_support_of_five_baskets(spark, tables):
    baskets = ["ABC"] * 5 + ["AAB"] + ["AD"] * 4
    lines = [
        (header_id, f" {item_code}", 1)
        for header_id, item_codes in enumerate(baskets)
        for item_code in item_codes
    ]
    lines += [(0, "D", -1), (99, "A", 0)]
    rows = [
        {
            "line_id": line_id,
            "header_id": header_id,
            "ordered_item": item_code,
            "ordered_quantity": number(quantity),
        }
        for line_id, (header_id, item_code, quantity) in enumerate(lines)
    ]

    assert to_multiset(
        frequent_item_sets(spark, tables(order_lines=rows))
    ) == to_multiset(
        [
            ("A, B", 2, 6, 0.6),
            ("A, C", 2, 5, 0.5),
            ("B, C", 2, 5, 0.5),
            ("A, B, C", 3, 5, 0.5),
        ]
    )
