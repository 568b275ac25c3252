"""Incremental month-end intake runs over accumulating forms and logs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import SUPPLIER
from orderflow.functions.dates import (
    start_of_day_literal,
    truncate_to_month,
    next_month_start,
)
from orderflow.functions.numbers import AMOUNT_TYPE
from orderflow.operators import product_lines
from orderflow.operators.layouts import build_list_layout
from orderflow.operators.logs import extract_acknowledgements
from orderflow.operators.rows import collect_distinct_months
from orderflow.operators.screening import exclude_imported
from orderflow.plans.intake.product_list import IMPORT_ORDER
from orderflow.sinks.backlog import Backlog
from orderflow.sinks.batches import Batch, read_archive
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.files import read_success_logs
from orderflow.sources.tables import read_spread, read_table
from orderflow.storage import resolve_job_dir, materialize

_ARCHIVE_TABLE = "month_end_orders"

# Columns carried over between runs for pending lines.
_CARRYOVER_COLUMNS = (
    "fetched_at",
    "workbook",
    *IMPORT_ORDER,
    "bill_to",
    "ship_to",
    "delivery_day",
    "remark",
    "item_code",
    "item_name",
    "uom",
    "quantity",
    "unit_price",
    "amount",
    "order_type",
)


def repeated_intake_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    output_dir: str | None = None,
    supplier: str = SUPPLIER,
    last_run_date: date | None = None,
) -> DataFrame:
    """Run the intake at the end of every month that has forms, resending each order until it is acknowledged.

    Each run appends to ``month_end_ledger``, archives its batch in ``month_end_orders`` and then checkpoints its
    progress, so a restart resumes from the first incomplete run. A late-arriving form or log for a completed month
    causes that run and all later ones to be reprocessed. Returns the archived orders aggregated by run date and order.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    all_forms = read_table(spark, data_dir, "list_submissions")
    ledger = VersionedTable(
        spark, f"{output_dir}/month_end_ledger", "po_no string, logged_month date"
    )
    form_backlog = Backlog(
        all_forms, "row_id", "fetched_at", f"{ledger.path}/loaded_forms"
    )
    log_backlog = Backlog(
        read_success_logs(spark, data_dir, log_dirs),
        "file_path",
        "modified_at",
        f"{ledger.path}/loaded_logs",
    )
    resume_month = date.fromisoformat(form_backlog.position() or date.min.isoformat())
    first_month = min([resume_month, *form_backlog.months(), *log_backlog.months()])
    month_ends = (
        next_month_start(month) - timedelta(days=1)
        for month in collect_distinct_months(all_forms, "fetched_at")
    )
    run_dates = [
        day for day in month_ends if first_month <= day <= (last_run_date or date.max)
    ]

    layout = build_list_layout(supplier, F.col("order_day"))
    lines = product_lines.get_valid_lines(
        read_spread(spark, data_dir, "list_submissions")
    ).select(*_CARRYOVER_COLUMNS)
    # The ledger is append-only, so each run needs only the previous run's pending lines and newly arrived forms.
    pending_lines = lines.limit(0)
    for previous_run_date, run_date in zip([None, *run_dates], run_dates):
        is_new_log, is_new_form = (
            _is_in_date_range(column, previous_run_date, run_date)
            for column in ("modified_at", "fetched_at")
        )
        acknowledgements = extract_acknowledgements(log_backlog.rows(is_new_log))
        ledger.append(
            acknowledgements.select(
                "po_no", truncate_to_month("logged_at").alias("logged_month")
            ).distinct()
        )
        imported = ledger.read().filter(F.col("logged_month") <= run_date)
        pending_lines = materialize(
            exclude_imported(
                pending_lines.unionByName(lines.filter(is_new_form)), imported
            )
        )
        dated_lines = pending_lines.withColumn("order_day", F.lit(run_date))
        Batch(output_dir, run_date, "month_end").hand_off(
            _ARCHIVE_TABLE, dated_lines, layout, ["workbook", *IMPORT_ORDER]
        )
        form_backlog.mark_loaded(
            is_new_form, position=next_month_start(run_date).isoformat()
        )
        log_backlog.mark_loaded(is_new_log)

    return (
        read_archive(
            spark,
            output_dir,
            _ARCHIVE_TABLE,
            f"po_no string, amount_required {AMOUNT_TYPE}",
        )
        .groupBy("run_date", "po_no")
        .agg(F.count("*").alias("line_count"), F.sum("amount_required").alias("amount"))
    )


def _is_in_date_range(
    column: str, start_exclusive: date | None, end_inclusive: date
) -> Column:
    """Check whether a timestamp's date is after ``start_exclusive`` (if given) and on or before ``end_inclusive``."""
    within_upper_bound = F.col(column) < start_of_day_literal(
        end_inclusive + timedelta(days=1)
    )
    return (
        within_upper_bound & ~_is_in_date_range(column, None, start_exclusive)
        if start_exclusive
        else within_upper_bound
    )
