"""File-based intake: read downloaded workbooks and logs, and write one hand-off workbook per source.

Only the latest readable download of each workbook is processed. Corrupt downloads and sheets with other layouts never
fail a run; they are reported in ``unreadable_workbooks`` and ``skipped_sheets``. Older downloads, which need not be
opened, are reported in ``superseded_workbooks``.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE, SUPPLIER
from orderflow.functions.text import to_safe_filename
from orderflow.operators import matrix
from orderflow.operators.layouts import Layout, build_list_layout, build_matrix_layout
from orderflow.operators.rows import select_with_computed
from orderflow.operators.screening import (
    get_outstanding_list_lines,
    get_outstanding_matrix_lines,
    materialize_for_handoff,
)
from orderflow.operators.sheets import (
    matches_layout,
    list_submissions,
    matrix_submissions,
    filter_sheets,
)
from orderflow.plans.intake.matrix import MATRIX_IMPORT_ORDER
from orderflow.plans.intake.product_list import IMPORT_ORDER
from orderflow.profiles import DEFAULT_PROFILE, load_profiles
from orderflow.sinks.batches import Batch, default_batch_id
from orderflow.sinks.workbooks import write_workbooks
from orderflow.sources.files import read_workbook_downloads
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.workbooks import (
    read_latest_sheet_rows,
    get_superseded_downloads,
    get_unreadable_downloads,
    with_sheet_selection,
)
from orderflow.storage import resolve_job_dir, run_writes_concurrently


def extract_list_forms(sheet_rows: DataFrame, profile: Column) -> DataFrame:
    """Extract product-list submissions from sheet rows, using the ``list_submissions`` column names."""
    submissions = list_submissions(sheet_rows).withColumn("profile", profile)
    return submissions.withColumnsRenamed({"file_name": "workbook", "row_no": "row_id"})


def extract_matrix_forms(sheet_rows: DataFrame, is_form: Column) -> DataFrame:
    """Extract matrix submissions from sheet rows, using the ``matrix_submissions`` column names."""
    return matrix_submissions(sheet_rows, is_form).withColumnRenamed(
        "file_name", "workbook"
    )


def report_skipped_inputs(
    batch: Batch, downloads: DataFrame, sheet_rows: DataFrame, is_form: Column
) -> None:
    """Report every download and sheet that contributed no form rows to this run."""
    reports = {
        "unreadable_workbooks": get_unreadable_downloads(sheet_rows),
        "superseded_workbooks": get_superseded_downloads(downloads, sheet_rows),
        "skipped_sheets": filter_sheets(sheet_rows, ~(is_form & F.col("is_chosen"))),
    }
    run_writes_concurrently(
        sheet_rows.sparkSession,
        *(partial(batch.report, *report) for report in reports.items()),
    )


def with_source_columns(lines: DataFrame, layout: Layout) -> DataFrame:
    """Select each line's source ``file_name`` and ``sheet``, followed by the ``layout`` columns."""
    return select_with_computed(
        lines, file_name=F.col("workbook"), sheet=F.col("sheet"), **layout
    )


def write_handoff_workbooks(
    batch: Batch, pending_lines: DataFrame, layout: Layout, order_by: Sequence[str]
) -> DataFrame:
    """Write one workbook per source to ``handoff_workbooks`` and return the written lines."""
    folder = batch.folder("handoff_workbooks")
    stem = F.concat(F.lit("PO_"), to_safe_filename("workbook"))
    write_workbooks(
        pending_lines,
        folder=folder,
        run=batch.batch_id,
        stem=stem,
        sheet="Sheet1",
        layout=layout,
        order=order_by,
    )
    return with_source_columns(pending_lines, layout)


def workbook_order_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    workbook_dirs: Sequence[str] = (),
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    sheets: Sequence[str] = (),
    profile: str = DEFAULT_PROFILE,
    profiles_file: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Ingest product-list sheets from downloaded workbooks and write hand-off workbooks for the importer.

    Parses all sheets, or only ``sheets`` if given, using ``profile``, which may be defined in ``profiles_file``.
    Writes one workbook per non-empty source to ``handoff_workbooks`` and invalid lines to ``quarantine``. Returns
    the written lines, with the source ``file_name`` and ``sheet`` as leading columns.
    """
    profiles = load_profiles(spark, profiles_file, required=[profile])
    batch = Batch(
        resolve_job_dir(spark, output_dir),
        run_date,
        batch_id or default_batch_id("list_workbooks", sheets),
    )
    ledger = read_imported_orders(spark, data_dir, log_dirs, ledger_dir)
    downloads = with_sheet_selection(
        read_workbook_downloads(spark, data_dir, workbook_dirs), sheets
    )
    sheet_rows = read_latest_sheet_rows(downloads)
    report_skipped_inputs(batch, downloads, sheet_rows, matches_layout("product_list"))
    lines = get_outstanding_list_lines(
        extract_list_forms(sheet_rows, F.lit(profile)), ledger, profiles
    )
    pending_lines = batch.quarantine_rejects(materialize_for_handoff(lines))
    return write_handoff_workbooks(
        batch, pending_lines, build_list_layout(supplier, F.lit(run_date)), IMPORT_ORDER
    )


def workbook_matrix_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    workbook_dirs: Sequence[str] = (),
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    sheets: Sequence[str] = (),
    profiles_file: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Ingest matrix sheets with arbitrary item columns from downloaded workbooks and write hand-off workbooks.

    Parses all sheets, or only ``sheets`` if given. Writes one workbook per non-empty source to ``handoff_workbooks``
    and non-numeric cells to ``quarantine``. Returns the written lines, with the source ``file_name`` and ``sheet``
    as leading columns. ``profiles_file`` may override the ``matrix`` profile.
    """
    profiles = load_profiles(spark, profiles_file)
    batch = Batch(
        resolve_job_dir(spark, output_dir),
        run_date,
        batch_id or default_batch_id("matrix_workbooks", sheets),
    )
    ledger = read_imported_orders(spark, data_dir, log_dirs, ledger_dir)
    downloads = with_sheet_selection(
        read_workbook_downloads(spark, data_dir, workbook_dirs), sheets
    )
    sheet_rows = read_latest_sheet_rows(downloads)
    is_form = matches_layout("matrix")
    report_skipped_inputs(batch, downloads, sheet_rows, is_form)
    lines = get_outstanding_matrix_lines(
        matrix.get_distinct_cells(extract_matrix_forms(sheet_rows, is_form)),
        ledger,
        profiles,
    )
    pending_lines = batch.quarantine_rejects(materialize_for_handoff(lines))
    return write_handoff_workbooks(
        batch, pending_lines, build_matrix_layout(supplier), MATRIX_IMPORT_ORDER
    )
