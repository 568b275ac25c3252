"""Ingest product-list forms.

Each run parses every form row, quarantines invalid lines, excludes orders that the logs show as imported, and
writes the rest as one batch. An order is therefore resent in every run until it is acknowledged. The run fails if the
logs can't be read, because an empty ledger would resend every order. Set ``ledger_dir`` to use a stored ledger
instead of the logs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE, SUPPLIER
from orderflow.functions.text import to_safe_filename, starts_with_any
from orderflow.operators import product_lines
from orderflow.operators.layouts import build_list_layout, build_prototype_layout
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.orders import build_po_number
from orderflow.operators.rows import (
    evaluate_once,
    select_with_computed,
    filter_by_values,
)
from orderflow.operators.screening import (
    get_outstanding_list_lines,
    materialize_for_handoff,
    waiting_list_lines,
)
from orderflow.profiles import AGREED_PRICE, PROFILES, Profile
from orderflow.sinks.batches import Batch, default_batch_id
from orderflow.sinks.tables import replace_table, write_table
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_spread
from orderflow.storage import resolve_job_dir

# The importer requires a workbook's lines to be sorted by sheet, with each order's lines contiguous.
IMPORT_ORDER = ("sheet_pos", "po_no", "row_id", "pos")

LIST_ORDERS_TABLE = "list_orders"


def run_list_intake(
    forms: DataFrame,
    ledger: DataFrame,
    batch: Batch,
    supplier: str,
    profiles: Mapping[str, Profile] = PROFILES,
) -> DataFrame:
    """Run the intake on the given product-list rows and return the written batch."""
    lines = get_outstanding_list_lines(forms, ledger, profiles).drop(
        "profile", "submitted_at", "delivery_date"
    )
    pending_lines = batch.quarantine_rejects(materialize_for_handoff(lines))
    layout = build_list_layout(supplier, F.lit(batch.run_date))
    return batch.hand_off(
        LIST_ORDERS_TABLE, pending_lines, layout, ["workbook", *IMPORT_ORDER]
    )


def product_list_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    sheets: Sequence[str] = (),
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Convert regular product-list forms into frozen and dry order lines that are pending import.

    Processes the ``standard``, ``narrow`` and ``by_name`` profiles, optionally filtered to ``sheets``. Writes a batch
    to ``list_orders`` and ``quarantine``, and returns it in the importer's 21-column layout, dated ``run_date``.
    """
    forms = _read_list_forms(spark, data_dir, ["standard", "narrow", "by_name"], sheets)
    batch = Batch(
        resolve_job_dir(spark, output_dir),
        run_date,
        batch_id or default_batch_id("product_list", sheets),
    )
    return run_list_intake(
        forms,
        read_imported_orders(spark, data_dir, log_dirs, ledger_dir),
        batch,
        supplier,
    )


def fixed_price_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    sheets: Sequence[str] = (),
    agreed_price: Decimal = AGREED_PRICE,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Ingest orders from fixed-price customers, overriding the form price with ``agreed_price``.

    Lines with an unparseable form price are still rejected. Writes a batch to ``list_orders`` and ``quarantine``.
    """
    profiles = {
        **PROFILES,
        "fixed_price": replace(PROFILES["fixed_price"], agreed_price=agreed_price),
    }
    forms = _read_list_forms(spark, data_dir, ["fixed_price"], sheets)
    batch = Batch(
        resolve_job_dir(spark, output_dir),
        run_date,
        batch_id or default_batch_id("fixed_price", sheets),
    )
    return run_list_intake(
        forms,
        read_imported_orders(spark, data_dir, log_dirs, ledger_dir),
        batch,
        supplier,
        profiles,
    )


def legacy_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    sheets: Sequence[str] = (),
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Ingest legacy forms, which classify items by name and truncate item codes to 20 characters.

    Writes a batch to ``list_orders`` and ``quarantine``, and returns it in the importer's 21-column layout.
    """
    forms = _read_list_forms(spark, data_dir, ["legacy"], sheets)
    batch = Batch(
        resolve_job_dir(spark, output_dir),
        run_date,
        batch_id or default_batch_id("legacy", sheets),
    )
    return run_list_intake(
        forms,
        read_imported_orders(spark, data_dir, log_dirs, ledger_dir),
        batch,
        supplier,
    )


def prototype_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export every fragment of the prototype forms, including totals, without checking the ledger.

    Overwrites the ``prototype_export`` table and writes unparseable items to ``quarantine``.
    """
    batch = Batch(resolve_job_dir(spark, output_dir), run_date, "prototype")
    profile = PROFILES["prototype"]
    fragments = evaluate_once(
        product_lines.parse_product_fragments(
            _read_list_forms(spark, data_dir, ["prototype"])
        ),
        reject_reason=F.when(F.col("is_item"), product_lines.get_item_reject_reason()),
        po_no=build_po_number(
            starts_with_any(profile.classify_on, profile.frozen_prefixes)
        ),
    )
    export = select_with_computed(
        batch.quarantine_rejects(fragments),
        **build_prototype_layout(supplier, run_date),
    )
    return replace_table(export, f"{batch.output_dir}/prototype_export")


def sorted_handoff_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Number each workbook's pending order lines in the sort order required by the importer.

    ``line_no`` starts at 1 per workbook, ordered by sheet, then order number (as a string), then entry order.
    Overwrites the ``sorted_lines`` table, which is partitioned by workbook.
    """
    forms = read_spread(spark, data_dir, "list_submissions")
    ledger = read_imported_orders(spark, data_dir, log_dirs, ledger_dir)
    pending_lines = waiting_list_lines(forms, ledger).select(
        "workbook", *IMPORT_ORDER, "item_code"
    )
    numbered = (
        OrderedGroups.of(pending_lines, ["workbook"], IMPORT_ORDER)
        .with_row_number("line_no")
        .rows
    )
    output = select_with_computed(
        numbered,
        "workbook",
        "line_no",
        *IMPORT_ORDER,
        "item_code",
        source=to_safe_filename("workbook"),
    )
    path = f"{resolve_job_dir(spark, output_dir)}/sorted_lines"
    # After numbering, each workbook is in one partition (consecutive ones if large), so no extra shuffle is needed.
    write_table(output.sortWithinPartitions("source", "line_no"), path, ["source"])
    return output.drop("source")


def _read_list_forms(
    spark: SparkSession,
    data_dir: str,
    profiles: Sequence[str],
    sheets: Sequence[str] = (),
) -> DataFrame:
    return filter_by_values(
        filter_by_values(
            read_spread(spark, data_dir, "list_submissions"), "profile", profiles
        ),
        "sheet",
        sheets,
    )
