"""Intake of quantity-matrix forms."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import RUN_DATE, SUPPLIER
from orderflow.operators import matrix
from orderflow.operators.layouts import build_matrix_layout
from orderflow.operators.rows import filter_by_values
from orderflow.operators.screening import (
    get_outstanding_matrix_lines,
    materialize_for_handoff,
)
from orderflow.profiles import PROFILES, Profile, load_profiles
from orderflow.sinks.batches import Batch, default_batch_id
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir

MATRIX_IMPORT_ORDER = ("submission_id", "po_no", "header", "submitted_at", "quantity")

MATRIX_ORDERS_TABLE = "matrix_orders"


def run_matrix_intake(
    cells: DataFrame,
    ledger: DataFrame,
    batch: Batch,
    supplier: str,
    profiles: Mapping[str, Profile] = PROFILES,
) -> DataFrame:
    """Run the intake on the given filled matrix cells and return the written batch."""
    pending_lines = batch.quarantine_rejects(
        materialize_for_handoff(get_outstanding_matrix_lines(cells, ledger, profiles))
    )
    return batch.hand_off(
        MATRIX_ORDERS_TABLE,
        pending_lines,
        build_matrix_layout(supplier),
        MATRIX_IMPORT_ORDER,
    )


def matrix_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    sheets: Sequence[str] = (),
    profiles_file: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Convert matrix forms, whose headers contain item codes and prices, into order lines pending import.

    Writes a batch to ``matrix_orders`` and non-numeric cells to ``quarantine``. Fails if the logs can't be read.
    ``profiles_file`` can override the ``matrix`` profile.
    """
    forms = filter_by_values(
        read_table(spark, data_dir, "matrix_submissions"), "sheet", sheets
    )
    batch = Batch(
        resolve_job_dir(spark, output_dir),
        run_date,
        batch_id or default_batch_id("matrix", sheets),
    )
    ledger = read_imported_orders(spark, data_dir, log_dirs, ledger_dir)
    return run_matrix_intake(
        matrix.get_distinct_cells(forms),
        ledger,
        batch,
        supplier,
        load_profiles(spark, profiles_file),
    )
