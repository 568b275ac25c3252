"""Tests for sales reports and their workbook exports."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from orderflow.operators import sales
from orderflow.plans.sales.facts import sales_facts
from orderflow.plans.sales.reports import (
    daily_brand_owner_report,
    export_brand_workbooks,
    monthly_sales_report,
    report_column_widths,
    sales_report_backfill,
)
from orderflow.plans.sales.summaries import top_customers_per_brand
from orderflow.statements import build_statement
from tests.builders import ErpBuilder, make_stock_item
from tests.results import (
    to_multiset,
    parse_workbook,
    get_executed_plan,
    run_duckdb_query,
    read_workbook_records,
)


def test_report_converts_quantities_and_groups_by_keys_not_in_output(spark, tables):
    erp = ErpBuilder()
    erp.tables["item_master"] += [
        make_stock_item(2, "XL002", 12, 12),
        make_stock_item(3, "DR001", 12),
    ]
    erp.invoice("loose", (24, "EA", 2))
    erp.invoice("cartons", (3, "CT", 20), when="2025-03-31 23:59:59")
    erp.invoice("return", (-6, "EA", 2))
    erp.invoice("alike", (6, "EA", 2), (6, "EA", 2))
    erp.invoice("unlike", (6, "EA", 2), (12, "EA", 2))
    erp.invoice("two rates", (24, "EA", 2), item_id=2)
    erp.invoice("other owner", (1, "EA", 2), item_id=3)
    erp.invoice("next month", (1, "EA", 2), when="2025-04-01")
    erp.invoice("free goods", (1, "EA", 2), description="100% off")

    report_df = monthly_sales_report(spark, tables(**erp.tables))

    assert to_multiset(
        report_df, "Invoice_Number", "Sales_Amount", "LOOSEQTY", "CTNQTY"
    ) == to_multiset(
        [
            ("loose", 48, 24, 2),
            ("cartons", 60, 36, 3),
            ("return", -12, -6, -0.5),
            ("alike", 24, 12, 1),
            ("unlike", 12, 6, 0.5),
            ("unlike", 24, 12, 1),
            ("two rates", 96, 48, 4),
        ]
    )


def test_report_workbook_is_sorted_lexicographically_by_posting_date(
    spark, tables, out
):
    erp = ErpBuilder()
    for invoice_number, posting_date in (
        ("C", "2025-03-10"),
        ("B", "2025-03-10"),
        ("D", "2025-04-02"),
    ):
        erp.invoice(invoice_number, (1, "EA", 2), posted=posting_date)

    monthly_sales_report(
        spark, tables(**erp.tables), output_dir=out, rows_per_workbook=2
    )

    first_path, second_path = sorted(Path(out).glob("*.xlsx"))
    assert (first_path.name, second_path.name) == (
        "XLSALES_20250331.xlsx",
        "XLSALES_20250331_part2.xlsx",
    )
    assert list(parse_workbook(first_path.read_bytes())) == ["Sales Report"]
    assert tuple(read_workbook_records(first_path)[0]) == sales.REPORT_COLUMNS
    assert [
        record["Invoice_Number"]
        for path in (first_path, second_path)
        for record in read_workbook_records(path)
    ] == ["D", "B", "C"]


def test_empty_month_writes_no_output(spark, sample_dir, out):
    assert monthly_sales_report(
        spark, sample_dir, output_dir=out, run_date=date(2020, 1, 31)
    ).isEmpty()
    assert not Path(out).exists()


def test_each_distinct_brand_is_exported_to_separate_workbooks(spark, tables, out):
    erp = ErpBuilder()
    erp.invoice("1", (1, "EA", "0.0001"), (2, "EA", 1), (3, "EA", 1))
    for item_id, brand in enumerate(["ACME", None, "../冷冻"], 2):
        erp.tables["item_master"].append(
            make_stock_item(item_id, "XL9", 6, brand=brand)
        )
        erp.invoice("2", (1, "EA", None), item_id=item_id)

    manifest = export_brand_workbooks(
        spark, tables(**erp.tables), output_dir=out, rows_per_workbook=2
    ).collect()

    assert to_multiset(row[:4] for row in manifest) == to_multiset(
        [
            ("Acme", 3, 2, Decimal("5.0001")),
            ("ACME", 1, 1, None),
            (None, 1, 1, None),
            ("../冷冻", 1, 1, None),
        ]
    )
    file_names = {path.name for path in Path(out).rglob("*.xlsx")}
    assert len({name.lower() for name in file_names}) == 5
    assert all(
        row.first_file in file_names and row.first_file.endswith("20250331.xlsx")
        for row in manifest
    )


def test_daily_files_cover_month_to_date(spark, tables, out):
    erp = ErpBuilder()
    for day in ("2025-02-28", "2025-03-03", "2025-03-04 23:00", "2025-03-05"):
        erp.invoice(day, (1, "EA", 2), when=day)

    daily_brand_owner_report(
        spark,
        tables(**erp.tables),
        output_dir=out,
        run_date=date(2025, 3, 4),
        item_prefix="XL",
    )

    assert {
        path.name: len(read_workbook_records(path))
        for path in Path(out).rglob("*.xlsx")
    } == {
        "XLSALES_DS_20250303.xlsx": 1,
        "XLSALES_DS_20250304.xlsx": 1,
    }


def test_backfill_overwrites_selected_months_and_can_resume(spark, tables, out):
    def write_invoice_tables(price: int) -> str:
        erp = ErpBuilder()
        for month in (1, 2, 3):
            erp.invoice("1", (1, "EA", price), when=f"2025-0{month}-10")
        return tables(**erp.tables)

    february = date(2025, 2, 15)
    sales_report_backfill(
        spark,
        write_invoice_tables(10),
        output_dir=out,
        last_month=february,
        months_per_pass=1,
    )
    sales_report_backfill(
        spark,
        write_invoice_tables(20),
        output_dir=out,
        first_month=february,
        last_month=february,
    )
    reports_df = sales_report_backfill(
        spark, write_invoice_tables(30), output_dir=out, resume=True
    )

    assert to_multiset(
        reports_df.selectExpr("month(report_month)", "Sales_Amount")
    ) == to_multiset([(1, 10), (2, 20), (3, 30)])


def test_facts_are_partitioned_by_invoice_month(spark, awkward_dir, out):
    sales_facts(spark, awkward_dir, output_dir=out)

    partitions = sorted(path.name for path in Path(out, "sales_facts").glob("*=*"))
    assert partitions == [f"invoice_month=2025-0{month}-01" for month in (1, 2, 3, 4)]


def test_report_filters_are_pushed_down_and_top_n_is_applied_before_shuffle(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    plan = get_executed_plan(report_column_widths(spark, sample_dir))

    assert (
        "GreaterThanOrEqual(invoice_date,2025-03-01" in plan
        and "StringStartsWith(item_code,XL)" in plan
    )
    assert "ordered_quantity" not in plan
    assert "row_number(), 10, Partial" in get_executed_plan(
        top_customers_per_brand(spark, sample_dir)
    )


def test_facts_are_unchanged_when_large_customer_table_is_joined_first(
    spark, awkward_dir, configure, tiny_hot_groups
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert to_multiset(sales_facts(spark, awkward_dir)) == to_multiset(
        run_duckdb_query(awkward_dir, build_statement("sales_facts")).fetchall()
    )
