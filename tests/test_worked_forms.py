"""Tests for form and file jobs, using small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from orderflow.plans.files.inventory import list_landed_files
from orderflow.plans.files.logs import decode_log_lines, import_error_patterns
from orderflow.plans.forms.audits import (
    form_error_rates,
    outlet_master_check,
    overdue_waiting_orders,
)
from orderflow.plans.forms.lines import (
    delivery_pick_list,
    parse_product_lines,
    purchase_order_totals,
)
from orderflow.plans.forms.matrix import (
    matrix_cell_rejects,
    matrix_doubled_lines,
    matrix_empty_columns,
    matrix_price_list,
)
from orderflow.plans.forms.versions import edits_after_import
from tests.builders import (
    CORN_LOOSE_HEADER,
    at,
    make_customer,
    make_form,
    item,
    make_landed_file,
    log,
    make_matrix_form,
    make_stock_item,
)
from tests.results import to_multiset, get_executed_plan

DELIVERY_DAY = date(2025, 3, 12)
CORN_CARTON = CORN_LOOSE_HEADER.replace(">> EA", ">> CT")
SALT_CARTON = "Dry >> ($1.20/KG) DR1 - Sea-salt >> CT"


def test_product_lines_are_parsed_by_position(spark, tables):
    products = (
        "Peas - FR 1 (Amount: 12.50 SGD, Quantity: 2.00005, : CT)\n"
        "Sun-dried Fig - FR3 (Amount: 1,200 SGD, Quantity: two, Unit: KG, extra) note)"
        "Rice (Quantity: 1)\nTotal: 25.00 SGD"
    )
    forms = [make_form(products=products, row_id=1), make_form(products=None)]

    assert to_multiset(
        parse_product_lines(spark, tables(list_submissions=forms))
    ) == to_multiset(
        [
            (
                1,
                0,
                "Peas ",
                " FR 1 ",
                3,
                "12.50",
                " 2.00005",
                "CT",
                12.5,
                Decimal("2.0001"),
            ),
            (1, 1, "Sun", "dried Fig - FR3 ", 4, "1,200", " two", "UnitKG", None, None),
            (1, 3, "Rice (Quantity: 1", None, 0, None, None, None, None, None),
        ]
    )


def test_order_totals_use_latest_submission_version(spark, tables):
    latest_form = make_form(
        "1",
        item("FR1", "2") * 2 + item("FR2", "0.5") + item("DR1") + item("DR2", "none"),
    )
    forms = [
        make_form("1", item("FR9"), fetched_at=at("2025-03-01")),
        latest_form,
        make_form("2"),
        make_form("2", ""),
    ]
    order_header = (
        latest_form["row_id"],
        latest_form["submitted_at"],
        "standard",
        501,
        9001,
        DELIVERY_DAY,
    )

    assert to_multiset(
        purchase_order_totals(spark, tables(list_submissions=forms))
    ) == to_multiset(
        [("1-F", *order_header, 1019, 3, 2, 9), ("1-D", *order_header, 1016, 1, 1, 2)]
    )


def test_pick_list_converts_cartons_and_counts_unconvertible_lines(spark, tables):
    forms = [
        make_form("1", item("FR1", "99")),
        make_form("1", item("FR1", "2") + item("FR1", "5", uom="EA")),
        make_form("2", item("FR1", "1", uom="KG") + item("DR1", "3"), outlet="1-2"),
        make_form("3", item("FR1"), delivery_date="soon"),
    ]
    items = [
        make_stock_item(1, "FR1", 12, 6),
        make_stock_item(2, "FR1", 100),
        make_stock_item(3, "DR1", 0),
    ]

    assert to_multiset(
        delivery_pick_list(spark, tables(list_submissions=forms, item_master=items))
    ) == to_multiset(
        [
            (DELIVERY_DAY, "F", "FR1", 29, 3, 1, 2),
            (DELIVERY_DAY, "D", "DR1", 0, 1, 1, 1),
            (None, "F", "FR1", 12, 1, 0, 1),
        ]
    )


def test_error_rates_count_each_rejected_line_under_one_reason(spark, tables):
    forms = [
        make_form(
            products=item() * 3
            + item(price="free", quantity="x")
            + item(quantity="x")
            + item(uom="CT, more")
        ),
        make_form(products=item(price="free") * 2, outlet="nowhere"),
        make_form(products="Total: 0.00 SGD"),
        make_form(products=None, sheet="Cafe "),
    ]

    assert to_multiset(
        form_error_rates(spark, tables(list_submissions=forms))
    ) == to_multiset(
        [
            ("forms.xlsx", "Cafe", 3, 1, 8, 2, 1, 1, 1, 0.625),
            ("forms.xlsx", "Cafe ", 1, 1, 0, 0, 0, 0, 0, None),
        ]
    )


def test_outlets_are_validated_against_master_records(spark, tables):
    frozen_and_dry_items = item("FR1") + item("DR1")
    forms = [
        make_form("1", frozen_and_dry_items, outlet=outlet)
        for outlet in ("102-100", "102-100", "7-100", "202-200", "102-102")
    ]
    data_dir = tables(
        list_submissions=forms,
        master_records=[*make_customer(100), *make_customer(200)[:-1]],
    )

    assert to_multiset(outlet_master_check(spark, data_dir)) == to_multiset(
        [
            (102, 100, "ok", 102, 2),
            (7, 100, "wrong_bill_to", 102, 2),
            (202, 200, "broken_site", None, 2),
            (102, 102, "unknown_ship_to", None, 2),
        ]
    )


def test_only_edits_fetched_after_first_import_are_listed(spark, tables):
    late_edit = make_form("1", item("DR9"), fetched_at=at("2025-03-11"), remark=None)
    forms = [
        make_form("1"),
        make_form("1", fetched_at=at("2025-03-10"), remark="just in time"),
        late_edit,
        make_form("1", item("DR9"), fetched_at=at("2025-03-12"), remark=None),
        make_form("2"),
        make_form("2", fetched_at=at("2025-03-12"), remark="never imported"),
    ]
    logs = [log("1-F", when="2025-03-10"), log("1-D", when="2025-03-20")]

    assert to_multiset(
        edits_after_import(spark, tables(list_submissions=forms, landed_files=logs))
    ) == to_multiset(
        [
            (
                late_edit["row_id"],
                "1",
                at("2025-03-11"),
                at("2025-03-10"),
                ["products", "remark"],
            )
        ]
    )


def test_overdue_orders_include_rescheduled_and_matrix_orders(spark, tables):
    forms = [
        make_form("1", delivery_date="5-4-2025"),
        make_form("1", delivery_date="20-3-2025"),
    ]
    data_dir = tables(
        list_submissions=forms, matrix_submissions=[make_matrix_form("2")]
    )

    assert to_multiset(overdue_waiting_orders(spark, data_dir)) == to_multiset(
        [("1-D", date(2025, 3, 20), 2, 4, 11), ("2-F", DELIVERY_DAY, 1, 14, 19)]
    )


def test_matrix_headers_are_parsed_into_price_list(spark, tables):
    cells = [
        (header, None)
        for header in (CORN_LOOSE_HEADER, CORN_CARTON, SALT_CARTON, "Notes", None)
    ]
    corn_fields = ("Cold ", " Corn ", "FR010")

    assert to_multiset(
        matrix_price_list(
            spark, tables(matrix_submissions=[make_matrix_form(cells=cells)] * 2)
        )
    ) == to_multiset(
        [
            (CORN_LOOSE_HEADER, *corn_fields, " EA", "PKT", 3.5, 40, "PKT", 3.5),
            (CORN_CARTON, *corn_fields, " CT", "PKT", 3.5, 40, "CT", 40),
            (
                SALT_CARTON,
                "Dry ",
                " Sea-salt ",
                "DR1",
                " CT",
                "KG",
                Decimal("1.2"),
                None,
                "CT",
                Decimal("1.2"),
            ),
            ("Notes", "Notes", None, "", None, "", None, None, "CT", None),
        ]
    )


def test_empty_columns_are_detected_per_sheet(spark, tables):
    forms = [
        make_matrix_form(cells=[("A", "0"), ("B", "")]),
        make_matrix_form(cells=[("A", " "), ("B", None)], outlet=None),
        make_matrix_form(cells=[("B", "1")], sheet="Other"),
    ]

    columns_df = matrix_empty_columns(spark, tables(matrix_submissions=forms)).filter(
        "header <> 'Outlet A'"
    )

    assert to_multiset(columns_df.drop("workbook")) == to_multiset(
        [
            ("Deli", "A", 2, 2, False),
            ("Deli", "B", 2, 0, True),
            ("Deli", "Outlet B", 2, 1, False),
            ("Other", "B", 1, 1, False),
            ("Other", "Outlet B", 1, 1, False),
        ]
    )


def test_non_numeric_cell_is_rejected_once_with_its_item_code(spark, tables):
    form = make_matrix_form(
        "1",
        [(CORN_LOOSE_HEADER, "two"), (CORN_CARTON, " -1.5 "), (SALT_CARTON, "")],
        outlet="1-2",
    )

    assert to_multiset(
        matrix_cell_rejects(spark, tables(matrix_submissions=[form, form]))
    ) == to_multiset(
        [("matrix.xlsx", "Deli", "1", "1-2", "FR010", "PKT", "two", "bad_quantity")]
    )


def test_edited_and_cleared_cells_are_reported_as_doubled_lines(spark, tables):
    original_form = make_matrix_form(
        "1", [(CORN_LOOSE_HEADER, "4"), (CORN_CARTON, "1"), (SALT_CARTON, "2")]
    )
    edited_form = make_matrix_form(
        "1",
        [(CORN_LOOSE_HEADER, "5"), (CORN_CARTON, None), (SALT_CARTON, "2")],
        fetched_at=at("2025-03-10"),
    )

    doubled_df = matrix_doubled_lines(
        spark, tables(matrix_submissions=[original_form, original_form, edited_form])
    )

    assert to_multiset(doubled_df.drop("workbook", "sheet")) == to_multiset(
        [("1", CORN_LOOSE_HEADER, 2, 9, 5), ("1", CORN_CARTON, 1, 1, 0)]
    )


def test_doubled_lines_are_found_without_broadcasting_cells_or_submissions(
    spark, tables
):
    original_form = make_matrix_form("1", [(CORN_LOOSE_HEADER, "4")])
    edited_form = make_matrix_form(
        "1", [(CORN_LOOSE_HEADER, "5")], fetched_at=at("2025-03-10")
    )

    doubled_df = matrix_doubled_lines(
        spark, tables(matrix_submissions=[original_form, edited_form])
    )

    assert to_multiset(doubled_df) == to_multiset(
        [("matrix.xlsx", "Deli", "1", CORN_LOOSE_HEADER, 2, 9, 5)]
    )
    assert "Broadcast" not in get_executed_plan(doubled_df)


def test_file_role_depends_only_on_folder_and_name(spark, tables):
    expected_roles = {
        ("forms", "a.xlsx"): "workbook",
        ("forms", "~$a.xlsx"): "ignored",
        ("done", "a.txt"): "success_log",
        ("done", "b.TXT"): "ignored",
        ("done/old", "c.txt"): "ignored",
        ("errors", "old ErrorLogCS.bak"): "error_log",
        ("errors", "errorlogcs.txt"): "ignored",
        ("lookups", "any"): "lookup",
    }
    files = [
        make_landed_file(*path_parts, "é" * size)
        for size, path_parts in enumerate(expected_roles)
    ]

    assert to_multiset(
        list_landed_files(spark, tables(landed_files=files)),
        "file_name",
        "size_bytes",
        "role",
    ) == to_multiset(
        (name, 2 * size, role)
        for size, ((_, name), role) in enumerate(expected_roles.items())
    )


def test_logs_are_decoded_per_file_and_split_on_cr_lf_and_crlf(spark, tables):
    contents = {
        "a.txt": "\ufeffé\r\n\r x\n",
        "b.txt": b"\xc3\xa9\n\xe9\x85z",
        "c.txt": b"",
        "d.log": "other",
    }
    files = [
        make_landed_file("done", name, content) for name, content in contents.items()
    ]

    assert to_multiset(
        decode_log_lines(spark, tables(landed_files=files))
    ) == to_multiset(
        [
            *(
                ("north/done/a.txt", line_no, "utf-8", line)
                for line_no, line in enumerate(["\ufeffé", "", " x"], 1)
            ),
            *(
                ("north/done/b.txt", line_no, "latin-1", line)
                for line_no, line in enumerate(["Ã©", "é\x85z"], 1)
            ),
        ]
    )


def test_error_lines_are_grouped_by_pattern_after_masking_tokens_with_digits(
    spark, tables
):
    files = [
        make_landed_file(
            "errors",
            "ErrorLogCS1.txt",
            "Item FR1  unknown\n Item\t22, unknown\n \nitem 3",
            "2025-03-01",
        ),
        make_landed_file(
            "errors", "ErrorLogCS1.txt", "Item X9 unknown", "2025-03-05", "south"
        ),
        make_landed_file("errors", "notes.txt", "Item 1 unknown"),
    ]

    assert to_multiset(
        import_error_patterns(spark, tables(landed_files=files))
    ) == to_multiset(
        [
            ("Item # unknown", 3, 2, 2, at("2025-03-01"), at("2025-03-05")),
            ("item #", 1, 1, 1, *[at("2025-03-01")] * 2),
        ]
    )
