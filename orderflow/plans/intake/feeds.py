"""Intake of workbooks with customer-specific layouts, configured through ``orderflow.feeds``."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE, SUPPLIER
from orderflow.feeds import (
    load_feed_configs,
    with_latest_feed_configs,
    with_feed_configs,
)
from orderflow.operators import sheets
from orderflow.operators.layouts import build_list_layout
from orderflow.operators.logs import get_acknowledged_orders
from orderflow.plans.intake.multi_source import MIXED_IMPORT_ORDER, build_combined_lines
from orderflow.plans.intake.workbooks import (
    write_handoff_workbooks,
    extract_list_forms,
    extract_matrix_forms,
    report_skipped_inputs,
)
from orderflow.profiles import Profile, load_profiles
from orderflow.sinks.batches import Batch
from orderflow.sources.files import is_success_log, is_workbook, read_workbook_downloads
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_table
from orderflow.sources.workbooks import read_latest_sheet_rows
from orderflow.storage import resolve_job_dir


def query_workbook_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds_file: str | None = None,
    profiles_file: str | None = None,
    workbook_dirs: Sequence[str] = (),
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str = "customer_feeds",
) -> DataFrame:
    """Ingest each customer workbook using its configured headers, sheets and rules, and write its hand-off workbook.

    Each sheet is detected as a product list or a matrix from its headers, and all lines are written in the
    product-list layout. Returns the lines with their ``file_name`` and ``sheet``.
    """
    feed_configs = load_feed_configs(spark, feeds_file)
    profiles = load_profiles(
        spark, profiles_file, required=[feed.profile for feed in feed_configs.values()]
    )
    downloads = with_feed_configs(
        read_workbook_downloads(spark, data_dir, workbook_dirs), feed_configs
    )
    ledger = read_imported_orders(spark, data_dir, log_dirs, ledger_dir)
    return _run_feed_intake(
        downloads,
        ledger,
        Batch(resolve_job_dir(spark, output_dir), run_date, batch_id),
        profiles,
        supplier,
    )


def described_feed_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    profiles_file: str | None = None,
    output_dir: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str = "described_feeds",
) -> DataFrame:
    """Ingest the customer workbooks in ``feed_files``, each configured by its latest ``feed_descriptions`` row.

    A table-driven variant of ``query_workbook_orders``, for more customers than a config file can hold. The ledger is
    built from the feed stations' own logs, and unknown profiles fall back to the default rules.
    """
    files = read_table(spark, data_dir, "feed_files")
    profiles = load_profiles(spark, profiles_file)
    downloads = with_latest_feed_configs(
        files.filter(is_workbook()), read_table(spark, data_dir, "feed_descriptions")
    )
    ledger = get_acknowledged_orders(files.filter(is_success_log()))
    return _run_feed_intake(
        downloads,
        ledger,
        Batch(resolve_job_dir(spark, output_dir), run_date, batch_id),
        profiles,
        supplier,
    )


def _run_feed_intake(
    downloads: DataFrame,
    ledger: DataFrame,
    batch: Batch,
    profiles: Mapping[str, Profile],
    supplier: str,
) -> DataFrame:
    rows = read_latest_sheet_rows(downloads)
    report_skipped_inputs(
        batch, downloads, rows, sheets.detect_layout().isin("product_list", "matrix")
    )
    list_forms = extract_list_forms(rows, F.col("profile"))
    matrix_forms = extract_matrix_forms(rows, sheets.detect_layout() == "matrix")
    lines = build_combined_lines(
        list_forms, matrix_forms, ledger, batch.run_date, profiles
    )
    layout = build_list_layout(supplier, F.col("order_day"))
    return write_handoff_workbooks(
        batch, batch.quarantine_rejects(lines), layout, MIXED_IMPORT_ORDER
    )
