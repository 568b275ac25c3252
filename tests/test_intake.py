"""Tests for the order intake jobs, using hand-computed expected lines."""

import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from orderflow.operators import matrix, product_lines
from orderflow.operators.logs import get_acknowledged_orders
from orderflow.operators.screening import get_outstanding_list_lines
from orderflow.plans.files.ledger import append_ledger
from orderflow.plans.forms.lines import accepted_order_lines, product_line_rejects
from orderflow.plans.forms.matrix import compact_matrix_forms, unpivot_matrix
from orderflow.plans.intake.matrix import matrix_orders
from orderflow.plans.intake.multi_source import (
    build_combined_lines,
    multi_source_orders,
)
from orderflow.plans.intake.product_list import (
    fixed_price_orders,
    legacy_orders,
    product_list_orders,
    prototype_orders,
    sorted_handoff_lines,
)
from orderflow.plans.intake.repeated import repeated_intake_runs
from orderflow.profiles import PROFILES
from orderflow.sinks.batches import Batch
from orderflow.sources.files import read_success_logs
from orderflow.sources.tables import read_table
from tests.builders import (
    CORN_LOOSE_HEADER,
    at,
    make_form,
    item,
    make_landed_file,
    log,
    make_matrix_form,
    write_files,
)
from tests.results import (
    to_multiset,
    get_executed_plan,
    count_shuffled_rows,
    read_parquet_column,
    values,
)

PEAS_AND_FLOUR = (
    "Green Peas - FR 001 (Amount: 12.50 SGD, Quantity: 2, : CT)\n"
    "Plain Flour - DR002 (Amount: 3.20 SGD, Quantity: 5, : PKT)\n"
    "Total: 41.00 SGD"
)
TODAY_PARTITION = "run_date=2025-03-31"
WORDS = st.text(st.characters(categories=["L", "N", "S"]), min_size=1, max_size=8)
AMOUNTS = st.decimals(-(10**13), 10**13, places=4)


def test_hands_off_only_unacknowledged_order_of_submission(spark, tables):
    data_dir = tables(
        list_submissions=[make_form("1001", PEAS_AND_FLOUR)],
        landed_files=[log("1001-F", "91001-D")],
    )

    (line,) = product_list_orders(
        spark, data_dir, supplier="Sample Supplies", run_date=date(2025, 3, 10)
    ).collect()

    assert list(line.asDict().items()) == [
        ("po_no", "1001-D"),
        ("buyer_code", ""),
        ("business_outlet", 9001),
        ("Supplier", "Sample Supplies"),
        ("order_date", "10/03/2025"),
        ("supplier_item_code", "DR002"),
        ("item_name", "Plain Flour "),
        ("uom", "PKT"),
        ("quantity_required", 5),
        ("quantity_supplier", 5),
        ("weight", ""),
        ("unit_price", Decimal("3.2")),
        ("amount_required", 16),
        ("amount_supplier", 16),
        ("delivery_date_required", "12/03/2025"),
        ("delivery_date_supplier", "12/03/2025"),
        ("specific_request", "Back door"),
        ("purchase_order_date", "10/03/2025"),
        ("remark", "Back door"),
        ("bill_to", 501),
        ("type", 1016),
    ]


def test_ledger_screening_handles_skewed_submission_id(
    spark, tables, out, tiny_hot_groups
):
    duplicate_forms = [make_form("1", PEAS_AND_FLOUR) for _ in range(60)]
    imported_form = make_form("2", item("FR1") + item("DR1") + item(quantity="two"))
    data_dir = tables(
        list_submissions=[*duplicate_forms, imported_form, make_form("1-F")],
        landed_files=[log("1-F", "2-F", "2-D", "1")],
    )

    lines_df = product_list_orders(spark, data_dir, output_dir=out)

    assert values(lines_df, "po_no") == [*["1-D"] * 60, "1-F-D"]
    assert read_parquet_column(f"{out}/quarantine", "submission_id") == ["2"]


def test_joins_forms_to_ledger_before_exploding_items(spark, sample_dir):
    forms_df = read_table(spark, sample_dir, "list_submissions")
    ledger_df = get_acknowledged_orders(read_success_logs(spark, sample_dir))

    plan_after_explode, _, _ = get_executed_plan(
        get_outstanding_list_lines(forms_df, ledger_df)
    ).partition("posexplode(split(products")

    assert "Exchange" not in plan_after_explode


def test_forms_with_both_orders_imported_are_not_shuffled(
    spark, tables, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("orderflow.operators.screening.materialize", lambda df: df)
    data_dir = tables(
        list_submissions=[
            make_form(str(number), PEAS_AND_FLOUR) for number in range(0, 40, 2)
        ],
        matrix_submissions=[
            make_matrix_form(str(number)) for number in range(1, 40, 2)
        ],
        landed_files=[
            log(
                "0-F",
                *(f"{number}-{suffix}" for number in range(2, 40) for suffix in "FD"),
            )
        ],
    )
    form_dfs = (
        read_table(spark, data_dir, name)
        for name in ("list_submissions", "matrix_submissions")
    )

    lines_df = build_combined_lines(
        *form_dfs,
        get_acknowledged_orders(read_success_logs(spark, data_dir)),
        date(2025, 3, 10),
        PROFILES,
    )

    assert values(lines_df, "po_no") == ["0-D", "1-F"]
    assert count_shuffled_rows(lines_df, "products") == 1
    assert count_shuffled_rows(lines_df, "header") <= 2


@pytest.mark.parametrize("bitmap_bits", [64, 1 << 24])
def test_preserves_rejects_of_imported_forms_and_lines_of_edge_case_forms(
    spark, tables, out, configure, monkeypatch, tiny_hot_groups, bitmap_bits
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("orderflow.operators.skew.KEY_BITMAP_BITS", bitmap_bits)
    bad_list = make_form("1", item("FR1") + item(quantity="two"))
    bad_matrix = make_matrix_form(
        "2", [(CORN_LOOSE_HEADER, "4"), (CORN_LOOSE_HEADER, "few")]
    )
    partially_imported_ids = [str(number) for number in range(100, 400)]
    list_forms = [
        bad_list,
        bad_list,
        make_form(None),
        make_form("3", None),
        make_form(""),
        *(make_form(n, PEAS_AND_FLOUR) for n in partially_imported_ids),
    ]
    matrix_forms = [
        bad_matrix,
        bad_matrix,
        make_matrix_form(None),
        make_matrix_form("4"),
        make_matrix_form("4"),
        make_matrix_form("5"),
    ]
    logs = [
        log(
            "1-F",
            "1-D",
            "2-F",
            "2-D",
            "4",
            "4-D",
            "5-F",
            *(f"{number}-F" for number in partially_imported_ids),
        )
    ]
    data_dir = tables(
        list_submissions=list_forms, matrix_submissions=matrix_forms, landed_files=logs
    )

    lines_df = multi_source_orders(spark, data_dir, output_dir=out)

    assert to_multiset(lines_df, "po_no") == to_multiset(
        (po_no,)
        for po_no in [
            None,
            None,
            "-D",
            "4-F",
            *(f"{n}-D" for n in partially_imported_ids),
        ]
    )
    assert sorted(read_parquet_column(f"{out}/quarantine", "submission_id")) == [
        "1",
        "1",
        "2",
    ]


def test_malformed_product_lines_are_parsed_by_position_or_rejected_with_reason(
    spark, tables
):
    cells = [
        "Sun-dried Fig - FR003 (Amount: 1.00 SGD, Quantity: 1, : CT)",
        "Milk (1L) - CH004 (Amount: 2.00 SGD, Quantity: 3, : BTL)",
        "Salt - DR005 (Amount: 1.00 SGD, Quantity: 0, Unit: CT)",
        "Rice - fr006 (Amount: 2.00 SGD, Quantity: 1.5)",
        "Oil - DR007 (Amount: 1,250.00 SGD, Quantity: 1, : CT)",
        "Tea - DR008 (Amount: 1.00 SGD, Quantity: two, : CT)",
        "Jam - DR009 (Amount: 1.00 SGD, Quantity: 1, : CT, Size: L)",
        "Sugar (Amount: 1.00 SGD, Quantity: 1, : CT)",
    ]
    data_dir = tables(
        list_submissions=[
            *(make_form(str(n), cell) for n, cell in enumerate(cells)),
            make_form("8", outlet="a-1-X"),
        ]
    )

    assert to_multiset(
        accepted_order_lines(spark, data_dir),
        "po_no",
        "item_name",
        "item_code",
        "uom",
        "amount",
    ) == to_multiset(
        [
            ("0-D", "Sun", "driedFig-FR003", "CT", 1),
            ("1-F", "", "CH004", "BTL", 6),
            ("2-D", "Salt ", "DR005", "UnitCT", 0),
            ("3-D", "Rice ", "fr006", None, 3),
        ]
    )
    assert to_multiset(
        product_line_rejects(spark, data_dir), "submission_id", "reject_reason"
    ) == to_multiset(
        [
            ("4", "bad_price"),
            ("5", "bad_quantity"),
            ("6", "bad_attributes"),
            ("7", "bad_quantity"),
            ("8", "bad_outlet"),
        ]
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(WORDS, WORDS, AMOUNTS, AMOUNTS, WORDS), min_size=25, max_size=40)
)
def test_parse_lines_round_trips_formatted_items(spark, items):
    cell = "".join(
        item(code, f"{quantity:f}", f"{price:f}", name, uom)
        for name, code, price, quantity, uom in items
    )

    lines_df = product_lines.parse_lines(
        spark.createDataFrame([(cell + "Total: 1.00 SGD",)], "products string")
    )

    assert to_multiset(
        lines_df, "pos", "item_name", "raw_code", "unit_price", "quantity", "uom"
    ) == to_multiset(
        (pos, f"{name} ", f" {code} ", *rest)
        for pos, (name, code, *rest) in enumerate(items)
    )


def test_classifies_frozen_items_per_profile(spark, tables):
    products = (
        item("RMV01")
        + item("UN01")
        + item("DR001", name="FRIES")
        + item("DR002", name="CHIPS")
    )
    profiles = [
        "standard",
        "narrow",
        "fixed_price",
        "by_name",
        "legacy",
        "prototype",
        "unheard_of",
    ]
    lines_df = accepted_order_lines(
        spark,
        tables(
            list_submissions=[
                make_form("1", products, profile=name) for name in profiles
            ]
        ),
    )

    assert to_multiset(
        lines_df.filter("po_no = '1-F'"), "profile", "item_code"
    ) == to_multiset(
        [
            ("standard", "RMV01"),
            ("unheard_of", "RMV01"),
            ("fixed_price", "RMV01"),
            ("fixed_price", "UN01"),
            ("by_name", "DR001"),
            ("by_name", "DR002"),
            ("legacy", "DR001"),
            ("prototype", "DR001"),
        ]
    )


def test_agreed_price_overrides_form_prices_on_selected_sheets(spark, tables, out):
    products = PEAS_AND_FLOUR + item(price="ask")
    data_dir = tables(
        list_submissions=[
            make_form(sheet, products, profile="fixed_price", sheet=sheet)
            for sheet in "AB"
        ]
    )

    lines_df = fixed_price_orders(
        spark, data_dir, output_dir=out, sheets=["A"], agreed_price=Decimal("10.5")
    )

    assert to_multiset(lines_df, "po_no", "amount_required") == to_multiset(
        [("A-F", 21), ("A-D", Decimal("52.5"))]
    )
    assert read_parquet_column(f"{out}/quarantine", "reject_reason") == ["bad_price"]


def test_batch_output_is_sorted_by_sheet_and_po_no(spark, tables, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    forms = [
        make_form(str(n), PEAS_AND_FLOUR, sheet_pos=n % 3)
        for n in random.Random(1).sample(range(200), 200)
    ]
    data_dir = tables(list_submissions=forms)
    expected = [
        po_no
        for _, po_no in sorted(
            (n % 3, f"{n}-{suffix}") for n in range(200) for suffix in "FD"
        )
    ]

    table_by_job = {
        product_list_orders: "list_orders",
        multi_source_orders: "source_orders",
        sorted_handoff_lines: "sorted_lines",
    }
    for job, table in table_by_job.items():
        job(spark, data_dir, output_dir=out)
        assert read_parquet_column(f"{out}/{table}", "po_no") == expected


def test_rerun_overwrites_only_its_own_batch(spark, tables, out):
    forms = [make_form("1"), make_form("2"), make_form("3", profile="legacy")]
    product_list_orders(
        spark,
        tables(list_submissions=forms),
        output_dir=out,
        run_date=date(2025, 3, 30),
    )
    product_list_orders(spark, tables(list_submissions=forms), output_dir=out)
    legacy_orders(spark, tables(list_submissions=forms), output_dir=out)

    rerun_df = product_list_orders(
        spark,
        tables(list_submissions=forms, landed_files=[log("1-D", "2-D")]),
        output_dir=out,
    )

    assert rerun_df.isEmpty()
    assert to_multiset(
        spark.read.parquet(f"{out}/list_orders"), "run_date", "po_no"
    ) == to_multiset(
        [
            (date(2025, 3, 30), "1-D"),
            (date(2025, 3, 30), "2-D"),
            (date(2025, 3, 31), "3-D"),
        ]
    )


def test_empty_batch_is_not_written(spark, tables, out):
    lines_df = product_list_orders(
        spark,
        tables(list_submissions=[make_form("1")], landed_files=[log("1-D")]),
        output_dir=out,
    )

    assert lines_df.isEmpty() and len(lines_df.columns) == 21
    assert not Path(out, "list_orders").exists()


def test_reads_log_directory_non_recursively(spark, tables, tmp_path):
    write_files(
        tmp_path,
        log("1-D"),
        make_landed_file("done/day=1", "a.txt", "OrderNo : 2-D"),
        make_landed_file("done", "a.log", "OrderNo : 3-D"),
    )
    data_dir = tables(list_submissions=[make_form("1"), make_form("2"), make_form("3")])

    lines_df = product_list_orders(spark, data_dir, log_dirs=[f"{tmp_path}/north/done"])

    assert values(lines_df, "po_no") == ["2-D", "3-D"]


def test_fails_without_writing_when_log_directory_is_missing(
    spark, tables, tmp_path, out
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        product_list_orders(
            spark,
            tables(list_submissions=[make_form()]),
            log_dirs=[f"{tmp_path}/gone"],
            output_dir=out,
        )

    assert not Path(out).exists()


def test_persisted_ledger_replaces_logs_and_must_exist(spark, tables, out):
    data_dir = tables(
        list_submissions=[make_form("1"), make_form("2")],
        matrix_submissions=[make_matrix_form("3"), make_matrix_form("4")],
    )
    with pytest.raises(FileNotFoundError):
        multi_source_orders(spark, data_dir, ledger_dir=f"{out}/ledger")

    append_ledger(spark, tables(landed_files=[log("1-D", "4-F")]), output_dir=out)

    assert values(
        multi_source_orders(spark, data_dir, ledger_dir=f"{out}/ledger"), "po_no"
    ) == ["2-D", "3-F"]


def test_rejects_path_traversal_in_batch_id(out):
    with pytest.raises(ValueError, match="batch id"):
        Batch(out, date(2025, 3, 31), "x/../..")


def test_prototype_export_keeps_totals_and_overwrites_previous_export(
    spark, tables, out
):
    prototype_orders(
        spark,
        tables(list_submissions=[make_form("0", profile="prototype")]),
        output_dir=out,
    )
    data_dir = tables(
        list_submissions=[
            make_form(
                "1", item() + item(quantity="x") + "Total: 2", profile="prototype"
            )
        ]
    )

    export_df = prototype_orders(spark, data_dir, output_dir=out)

    assert to_multiset(
        export_df,
        "po_no",
        "business_outlet",
        "bill_to",
        "item_name",
        "supplier_item_code",
    ) == to_multiset(
        [
            ("1-D", "501", "9001", "Flour ", " DR002 "),
            ("1-D", "501", "9001", "Total: 2", None),
        ]
    )
    assert read_parquet_column(f"{out}/quarantine", "reject_reason") == ["bad_quantity"]


def test_parses_matrix_line_prices_from_headers(spark, tables, out):
    cells = [
        ("Cold >> ($3.50/$40.00/PKT) FR 010 - Corn >> EA", "4"),
        ("Cold >> ($3.50/$40.00/PKT) FR 010 - Corn >> CT", "2"),
        ("Dry >> ($4.00/BTL) DR011 - Soy-Sauce >> EA", "2.5"),
        ("Dry >> ($4.00/BTL) DR011 - Soy-Sauce >> CT", "1"),
        ("Cold >> (ask/KG) CH012 - Cheese >> EA", "3"),
        ("Cold >> ($1.00/PKT $9.00/CTN) ZF013 - Bun >> EA", "1"),
        ("Dry >> ($1.00/KG) DR014 - Salt >> EA", "some"),
        ("Dry >> ($1.00/KG) DR014 - Salt >> CT", None),
    ]

    lines_df = matrix_orders(
        spark,
        tables(matrix_submissions=[make_matrix_form("2001", cells)] * 2),
        output_dir=out,
    )

    pricing_columns = (
        "po_no",
        "supplier_item_code",
        "uom",
        "quantity_required",
        "unit_price",
        "amount_required",
    )
    assert to_multiset(lines_df, *pricing_columns) == to_multiset(
        [
            ("2001-F", "FR010", "PKT", 4, Decimal("3.5"), 14),
            ("2001-F", "FR010", "CT", 2, 40, 80),
            ("2001-D", "DR011", "BTL", 2, 4, 10),
            ("2001-D", "DR011", "CT", 1, 4, 4),
            ("2001-D", "CH012", "KG", 3, 0, None),
            ("2001-F", "ZF013", "PKTCTN", 1, 9, 9),
        ]
    )
    assert set(
        to_multiset(lines_df, "bill_to", "business_outlet", "order_date", "remark")
    ) == {(502, 9002, date(2025, 3, 9), None)}
    assert to_multiset(
        spark.read.parquet(f"{out}/quarantine"), "bad_value", "reject_reason"
    ) == to_multiset([("some", "bad_quantity")])


def test_ingests_wide_format_matrix_export(spark):
    headers = [
        "Outlet A",
        "Submission ID",
        CORN_LOOSE_HEADER,
        "Odd `header`",
        "Outlet B",
    ]
    export_df = spark.createDataFrame(
        [("1-2", 2001, 4.0, None, "Deli"), ("3-4", None, 1.0, "x", None)]
    ).toDF(*headers)

    lines_df = matrix.order_lines(
        matrix.get_distinct_cells(
            matrix.wide_to_form_rows(export_df, "export.csv", "Deli")
        )
    )

    assert to_multiset(lines_df, "po_no", "outlet", "amount") == to_multiset(
        [("2001-F", "1-2 Deli", 14)]
    )


def test_dropping_empty_matrix_columns_preserves_unpivoted_cells(
    spark, awkward_dir, out
):
    compact_matrix_forms(spark, awkward_dir, output_dir=out)

    assert to_multiset(unpivot_matrix(spark, f"{out}/compact_forms")) == to_multiset(
        unpivot_matrix(spark, awkward_dir)
    )


def test_partitions_batches_by_source_with_shared_quarantine(
    spark, tables, out, tmp_path
):
    profiles_path = tmp_path / "profiles.json"
    profiles_path.write_text(
        json.dumps({"bakery": {"frozen_prefixes": ["DR"], "agreed_price": 1.25}})
    )
    data_dir = tables(
        list_submissions=[
            make_form("1", workbook="good.xlsx", profile="bakery"),
            make_form("2", workbook="bad.xlsx", outlet=None),
            make_form("3", workbook="other.xlsx"),
        ],
        matrix_submissions=[
            make_matrix_form("4"),
            make_matrix_form("5", [(CORN_LOOSE_HEADER, "x")]),
        ],
    )
    options = {
        "sources": ["good.xlsx", "bad.xlsx", "matrix.xlsx"],
        "profiles_file": str(profiles_path),
        "output_dir": out,
    }

    multi_source_orders(spark, data_dir, **options)
    lines_df = multi_source_orders(spark, data_dir, **options)

    assert to_multiset(
        lines_df, "profile", "po_no", "order_date", "unit_price"
    ) == to_multiset(
        [
            ("bakery", "1-F", "31/03/2025", Decimal("1.25")),
            ("matrix", "4-F", "09/03/2025", Decimal("3.5")),
        ]
    )
    assert (
        len(list(Path(out, "source_orders", TODAY_PARTITION).glob("*/source=*"))) == 2
    )
    assert to_multiset(
        spark.read.parquet(f"{out}/quarantine"), "workbook", "reject_reason"
    ) == to_multiset([("bad.xlsx", "bad_outlet"), ("matrix.xlsx", "bad_quantity")])


def test_month_end_runs_resend_until_acknowledged_and_resume_after_interruption(
    spark, tables, out, monkeypatch
):
    data_dir = tables(
        list_submissions=[
            make_form(str(month), fetched_at=at(f"2025-0{month}-05"))
            for month in (1, 2, 3)
        ],
        landed_files=[
            log("1-D", when="2025-03-01 00:00"),
            log("3-D", when="2025-03-31 23:59:59"),
        ],
    )
    original_hand_off = Batch.hand_off
    attempted_months = []

    def fail_once_in_february(batch, *args):
        attempted_months.append(batch.run_date.month)
        original_hand_off(batch, *args)
        if attempted_months == [1, 2]:
            raise InterruptedError

    monkeypatch.setattr(Batch, "hand_off", fail_once_in_february)
    with pytest.raises(InterruptedError):
        repeated_intake_runs(spark, data_dir, output_dir=out)
    archive_df = repeated_intake_runs(spark, data_dir, output_dir=out)

    assert attempted_months == [1, 2, 2, 3]
    assert to_multiset(
        archive_df.selectExpr("month(run_date)", "po_no", "line_count")
    ) == to_multiset([(1, "1-D", 1), (2, "1-D", 1), (2, "2-D", 1), (3, "2-D", 1)])
