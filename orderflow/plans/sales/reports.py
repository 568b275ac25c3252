"""Sales reports for brand owners. Each brand owner's items are identified by an item code prefix."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.defaults import ORGANIZATION_ID, RUN_DATE
from orderflow.functions.dates import (
    format_date,
    is_in_month,
    is_in_month_range,
    truncate_to_month,
)
from orderflow.functions.numbers import AMOUNT_TYPE
from orderflow.functions.text import to_safe_filename
from orderflow.operators import sales
from orderflow.operators.layouts import passthrough_columns
from orderflow.operators.rows import collect_distinct_months, select_with_computed
from orderflow.operators.sheets import get_value_by_header
from orderflow.sinks.tables import (
    empty_table,
    read_partitions,
    replace_partitions,
    list_partition_dates,
)
from orderflow.sinks.workbooks import SHEET_ROW_LIMIT, write_workbooks
from orderflow.sources.files import FORMS_FOLDER, read_folders
from orderflow.sources.tables import ErpTables
from orderflow.sources.workbooks import read_sheet_rows
from orderflow.storage import resolve_job_dir, materialize

MONTHLY_OWNER_PREFIX = "XL"
DAILY_OWNER_PREFIX = "FR"
REPORT_SHEET = "Sales Report"

_BRAND_FILES_SCHEMA = f"brand string, row_count bigint, file_count bigint, sales_amount {AMOUNT_TYPE}, first_file string"


def monthly_sales_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    item_prefix: str = MONTHLY_OWNER_PREFIX,
    organization_id: int = ORGANIZATION_ID,
    rows_per_workbook: int = SHEET_ROW_LIMIT,
) -> DataFrame:
    """Report a brand owner's sales invoiced in the month of ``run_date``, as amounts, loose units and cartons.

    Writes ``<prefix>SALES_<yyyyMMdd>.xlsx``, split across multiple workbooks if the rows exceed the sheet limit.
    Nothing is written for an empty month. ``Invoice_Date`` holds the line's posting date.
    """
    report = materialize(
        _build_month_report(spark, data_dir, run_date, item_prefix, organization_id)
    )
    run_id = f"{item_prefix}SALES_{run_date:%Y%m%d}"
    _write_report(
        report,
        resolve_job_dir(spark, output_dir),
        run_id,
        F.lit(run_id),
        rows_per_workbook,
    )
    return report


def report_column_widths(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    item_prefix: str = MONTHLY_OWNER_PREFIX,
    organization_id: int = ORGANIZATION_ID,
) -> DataFrame:
    """Compute the column widths used in the monthly report workbooks, based on each column's longest value.

    One row per column. ``max_length`` includes the header and measures numbers as displayed, with up to four decimals.
    """
    return sales.compute_column_widths(
        _build_month_report(spark, data_dir, run_date, item_prefix, organization_id)
    )


def export_brand_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    item_prefix: str = MONTHLY_OWNER_PREFIX,
    organization_id: int = ORGANIZATION_ID,
    rows_per_workbook: int = SHEET_ROW_LIMIT,
) -> DataFrame:
    """Split the monthly report into one date-stamped workbook per brand, under ``brand_reports``.

    Returns each brand's row count, file count and sales amount, read back from the workbooks to verify the output.
    """
    report = materialize(
        _build_month_report(spark, data_dir, run_date, item_prefix, organization_id)
    )
    run_id = f"{item_prefix}SALES_{run_date:%Y%m%d}"
    folder = f"{resolve_job_dir(spark, output_dir)}/brand_reports/{run_id}"
    stem = F.concat(to_safe_filename("Brands"), F.lit(f"_{run_date:%Y%m%d}"))
    manifest = _write_report(report, folder, run_id, stem, rows_per_workbook)
    if manifest.isEmpty():
        return empty_table(spark, _BRAND_FILES_SCHEMA)

    written_files = read_folders(spark, [folder], FORMS_FOLDER).join(
        manifest, "file_name", "left_semi"
    )
    file_totals = (
        read_sheet_rows(written_files)
        .filter("row_no > 0")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows"),
            F.sum(get_value_by_header("Sales_Amount").cast(AMOUNT_TYPE)).alias(
                "amount"
            ),
        )
    )
    brands = select_with_computed(
        report.select("Brands").distinct(), brand=F.col("Brands"), stem=stem
    )
    return (
        file_totals.join(manifest, "file_name")
        .join(brands, "stem")
        .groupBy("brand")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("amount").alias("sales_amount"),
            F.min_by("file_name", "file_no").alias("first_file"),
        )
    )


def daily_brand_owner_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    item_prefix: str = DAILY_OWNER_PREFIX,
    organization_id: int = ORGANIZATION_ID,
    rows_per_workbook: int = SHEET_ROW_LIMIT,
) -> DataFrame:
    """Write a brand owner's daily sales files, ``<prefix>SALES_DS_<yyyyMMdd>.xlsx``, under ``daily_reports``.

    Lines are posted days after their invoice date, so each run regenerates every invoice day of the month up to
    ``run_date``. The files have the same columns as the monthly report. Returns their rows with ``sales_day`` added.
    """
    facts = _load_facts_for_month(
        spark, data_dir, run_date, item_prefix, organization_id
    )
    dated_facts = facts.withColumn("sales_day", F.to_date("invoice_date"))
    report = materialize(
        sales.build_report_rows(
            dated_facts.filter(F.col("sales_day") <= run_date), within=["sales_day"]
        )
    )
    stem = F.concat(
        F.lit(f"{item_prefix}SALES_DS_"), format_date("sales_day", "yyyyMMdd")
    )
    run_id = f"{item_prefix}SALES_DS_{run_date:%Y%m%d}"
    _write_report(
        report,
        f"{resolve_job_dir(spark, output_dir)}/daily_reports/{run_id}",
        run_id,
        stem,
        rows_per_workbook,
    )
    return report


def sales_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
    resume: bool = False,
    months_per_pass: int = 12,
    item_prefix: str = MONTHLY_OWNER_PREFIX,
    organization_id: int = ORGANIZATION_ID,
) -> DataFrame:
    """Backfill the monthly report for a range of months (all available by default) so that any can be reissued.

    Each month overwrites its own partition of the ``sales_reports`` table. Each pass over the ERP tables processes
    ``months_per_pass`` months. With ``resume``, months that already have a partition are skipped.
    """
    erp = ErpTables.read(spark, data_dir)
    path = f"{resolve_job_dir(spark, output_dir)}/sales_reports"
    range_start = (first_month or date.min).replace(day=1)
    range_end = last_month or date.max
    completed_months = list_partition_dates(spark, path, "report_month")
    available_months = completed_months.union(
        collect_distinct_months(erp.invoices, "invoice_date")
    )
    months = sorted(
        month for month in available_months if range_start <= month <= range_end
    )
    pending_months = [
        month for month in months if not (resume and month in completed_months)
    ]

    for offset in range(0, len(pending_months), months_per_pass):
        chunk = pending_months[offset : offset + months_per_pass]
        period_filter = is_in_month_range(
            "invoice_date", chunk[0], chunk[-1]
        ) & truncate_to_month("invoice_date").isin(chunk)
        facts = sales.build_period_sales_facts(
            erp, period_filter, organization_id, item_prefix
        )
        reports = sales.build_report_rows(
            facts.withColumn("report_month", truncate_to_month("invoice_date")),
            within=["report_month"],
        )
        replace_partitions(reports, path, "report_month", covered=chunk)
    schema = StructType.fromDDL(f"report_month date, {sales.REPORT_SCHEMA}")
    return read_partitions(spark, path, schema, "report_month", months)


def _load_facts_for_month(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    item_prefix: str,
    organization_id: int,
) -> DataFrame:
    month_filter = is_in_month("invoice_date", run_date)
    return sales.build_period_sales_facts(
        ErpTables.read(spark, data_dir), month_filter, organization_id, item_prefix
    )


def _build_month_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    item_prefix: str,
    organization_id: int,
) -> DataFrame:
    return sales.build_report_rows(
        _load_facts_for_month(spark, data_dir, run_date, item_prefix, organization_id)
    )


def _write_report(
    report: DataFrame, folder: str, run_id: str, stem: Column, rows_per_workbook: int
) -> DataFrame:
    """Write a materialized report to workbooks with auto-fitted column widths and return the manifest."""
    dtypes = dict(report.dtypes)
    return write_workbooks(
        report,
        folder=folder,
        run=run_id,
        stem=stem,
        sheet=REPORT_SHEET,
        layout=passthrough_columns(*sales.REPORT_COLUMNS),
        order=sales.REPORT_ORDER,
        widths={
            name: sales.column_width_for_length(sales.longest(name, dtypes[name]))
            for name in sales.REPORT_COLUMNS
        },
        row_limit=rows_per_workbook,
    )
