"""Order lifecycle tracking from form submission to invoice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import whole_seconds_between
from orderflow.operators.handoffs import sent_orders
from orderflow.operators.logs import extract_acknowledgements, first_imports
from orderflow.operators.product_lines import (
    INGESTION_ORDER,
    get_latest_valid_lines,
    get_earliest_versions,
)
from orderflow.operators.rows import select_with_computed, union_all
from orderflow.operators.sales import get_billed_lines
from orderflow.operators.skew import skew_join
from orderflow.operators.staging import match_staged_documents
from orderflow.sources.files import read_success_logs
from orderflow.sources.tables import ErpTables, read_table
from orderflow.storage import materialize

_STAGES = ("sent", "logged", "staged", "booked", "invoiced")
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each product-list order was first sent, logged, staged, booked and invoiced, and its current stage.

    One row per order in the latest version of its submission. Stages the order hasn't reached have a null timestamp,
    and ``stage`` is the furthest stage with a non-null timestamp.
    """
    lines = get_latest_valid_lines(
        read_table(spark, data_dir, "list_submissions"), "submitted_at"
    )
    orders = materialize(
        lines.select("submission_id", "po_no", "submitted_at").distinct()
    )

    erp = ErpTables.read(spark, data_dir)
    invoiced = get_billed_lines(erp).select("doc_ref", "invoice_date")
    booked = (
        union_all([erp.order_headers.select("doc_ref", "ordered_at"), invoiced])
        .groupBy("doc_ref")
        .agg(
            F.min("ordered_at").alias("booked_at"),
            F.min("invoice_date").alias("invoiced_at"),
        )
    )
    staged = read_table(spark, data_dir, "staged_orders").withColumnRenamed(
        "created_at", "staged_at"
    )
    # Union the events and aggregate once: this needs a single shuffle, whereas joins would need one per stage.
    events = [
        select_with_computed(orders, "po_no", "submitted_at", is_order=F.lit(True)),
        select_with_computed(
            sent_orders(read_table(spark, data_dir, "import_batches")),
            "po_no",
            sent_at=F.col("run_at"),
        ),
        extract_acknowledgements(read_success_logs(spark, data_dir)).select(
            "po_no", "logged_at"
        ),
        skew_join(
            match_staged_documents(orders, staged, "staged_at"),
            booked,
            "doc_ref",
            "left",
        ).drop("doc_ref"),
    ]
    timestamp_cols = [f"{stage}_at" for stage in ("submitted", *_STAGES)]
    min_exprs = (F.min(name).alias(name) for name in (*timestamp_cols, "is_order"))
    stage_exprs = (
        F.when(F.isnotnull(f"{stage}_at"), stage) for stage in reversed(_STAGES)
    )
    lifecycles = union_all(events).groupBy("po_no").agg(*min_exprs).filter("is_order")
    return select_with_computed(
        lifecycles,
        "po_no",
        *timestamp_cols,
        stage=F.coalesce(*stage_exprs, F.lit("submitted")),
    )


def approx_import_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 latency from submission to acknowledged import, per form profile.

    The quantiles are computed from mergeable sketches, with a rank error of at most 0.01%.
    """
    submissions = read_table(spark, data_dir, "list_submissions")
    earliest_versions = get_earliest_versions(
        submissions.select("submission_id", *INGESTION_ORDER, "profile", "submitted_at")
    )
    imported = earliest_versions.join(
        first_imports(read_success_logs(spark, data_dir)), "submission_id"
    )
    delay = whole_seconds_between(F.col("submitted_at"), F.col("imported_at"))
    quantiles = F.percentile_approx(delay, list(_QUANTILES.values()), 10_000)
    return (
        imported.dropna(subset="submitted_at")
        .groupBy("profile")
        .agg(
            F.count("*").alias("submission_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
