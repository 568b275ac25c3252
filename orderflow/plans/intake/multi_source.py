"""Intake of all sources in one run. Each source is a workbook whose rows specify the profile to apply."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE, SUPPLIER
from orderflow.functions.text import to_safe_filename
from orderflow.operators.layouts import (
    passthrough_columns,
    build_list_layout,
    build_matrix_to_list_layout,
)
from orderflow.operators.rows import union_all, filter_by_values
from orderflow.operators.screening import (
    get_outstanding_form_lines,
    materialize_for_handoff,
)
from orderflow.plans.intake.product_list import IMPORT_ORDER
from orderflow.profiles import Profile, load_profiles
from orderflow.sinks.batches import Batch, default_batch_id
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_spread, read_table
from orderflow.storage import resolve_job_dir, materialize

# Matrix lines have no sheet_pos, row_id or pos, so their cell columns act as tie-breakers.
MIXED_IMPORT_ORDER = (*IMPORT_ORDER, "header", "submitted_at", "quantity")


def build_combined_lines(
    list_forms: DataFrame,
    matrix_forms: DataFrame,
    ledger: DataFrame,
    run_date: date,
    profiles: Mapping[str, Profile],
) -> DataFrame:
    """Union and materialize the outstanding lines of both form types, ready for the product-list layout.

    ``order_day`` is the run date for product-list lines and the submission date for matrix lines.
    """
    list_lines, matrix_lines = get_outstanding_form_lines(
        list_forms, matrix_forms, materialize(ledger), profiles
    )
    dated_list_lines = list_lines.withColumn("order_day", F.lit(run_date))
    converted_matrix_lines = matrix_lines.withColumns(
        {"profile": F.lit("matrix"), **build_matrix_to_list_layout()}
    )
    return materialize_for_handoff(
        union_all([dated_list_lines, converted_matrix_lines]).drop("delivery_date")
    )


def multi_source_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    sources: Sequence[str] = (),
    profiles_file: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Ingest all or selected workbooks in one run, each with its own profile, and write the lines in a common layout.

    Writes ``source_orders`` with one partition per source that has lines, and a single shared ``quarantine``.
    ``profiles_file`` is the path to a JSON file that adds or overrides profiles.
    """
    profiles = load_profiles(spark, profiles_file)
    ledger = read_imported_orders(spark, data_dir, log_dirs, ledger_dir)
    list_forms = filter_by_values(
        read_spread(spark, data_dir, "list_submissions"), "workbook", sources
    )
    matrix_forms = filter_by_values(
        read_table(spark, data_dir, "matrix_submissions"), "workbook", sources
    )
    lines = build_combined_lines(list_forms, matrix_forms, ledger, run_date, profiles)

    batch = Batch(
        resolve_job_dir(spark, output_dir),
        run_date,
        batch_id or default_batch_id("all_sources", sources),
    )
    pending_lines = batch.quarantine_rejects(lines)
    layout = {
        **passthrough_columns("source", "workbook", "sheet", "profile"),
        **build_list_layout(supplier, F.col("order_day")),
    }
    lines_with_source = pending_lines.withColumn("source", to_safe_filename("workbook"))
    return batch.hand_off(
        "source_orders",
        lines_with_source,
        layout,
        ["source", *MIXED_IMPORT_ORDER],
        ["source"],
    ).drop("source")
