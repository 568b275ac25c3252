"""Import status, archival and retry reports for batches handed off to the importers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE
from orderflow.functions.dates import format_date, is_on_day, whole_seconds_between
from orderflow.operators.components import find_connected_components
from orderflow.operators.handoffs import (
    sent_orders,
    with_error_text,
    with_import_status,
)
from orderflow.operators.logs import extract_acknowledgements
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.rows import select_with_computed, union_all
from orderflow.operators.screening import exclude_imported, flag_imported
from orderflow.operators.skew import get_full_parallelism, skew_join
from orderflow.sinks.outcomes import record_outcomes
from orderflow.sinks.tables import read_partitions, replace_partitions
from orderflow.sources.files import read_success_logs
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize

_BATCH_ORDER = ("run_at", "batch_id")


def import_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Classify batches as ``imported``, ``no_data``, ``failed`` or ``pending``, optionally filtered by ``run_date``.

    Outcomes are upserted by batch into the versioned table ``import_outcomes``. Failed batches are written to
    ``import_alerts`` with the importer's error text, for downstream staff notifications.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    batches = read_table(spark, data_dir, "import_batches")
    landed_files = read_table(spark, data_dir, "landed_files")
    if run_date:
        batches = batches.filter(is_on_day("run_at", run_date))
    return record_outcomes(
        with_error_text(with_import_status(batches, landed_files), landed_files),
        output_dir,
    )


def archived_batch_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write all batches to ``batch_archive``, partitioned by day, and read back the orders for ``run_date``.

    Re-archiving a day overwrites only its partition, and the read scans only the requested partition. Returns one row
    per batch and order for that day, with the order's line count.
    """
    path = f"{resolve_job_dir(spark, output_dir)}/batch_archive"
    batches = read_table(spark, data_dir, "import_batches").withColumn(
        "run_date", F.to_date("run_at")
    )
    # Range partitioning writes one file for a low-volume day and spreads a high-volume day across many tasks.
    partitioned_batches = batches.repartitionByRange(
        get_full_parallelism(batches), "run_date", "batch_id"
    )
    entries = partitioned_batches.select(
        "run_date", "batch_id", "station", F.explode("po_nos").alias("po_no")
    )
    run_dates = [day for (day,) in batches.select("run_date").distinct().collect()]
    replace_partitions(entries, path, "run_date", covered=run_dates)
    return (
        read_partitions(spark, path, entries.schema, "run_date", [run_date])
        .filter("po_no <> ''")
        .groupBy(
            "batch_id",
            "po_no",
            "station",
            format_date("run_date", "ddMMyyyy").alias("archive_day"),
        )
        .agg(F.count("*").alias("line_count"))
    )


def pending_order_aging(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return orders that were handed off but never acknowledged, with their attempt count and age in days.

    One row per order. ``attempts`` counts the batches that contained it, and ``last_status`` is the status of the
    latest one. Age is measured from the date the order was first sent to ``run_date``.
    """
    batches = read_table(spark, data_dir, "import_batches")
    sent = sent_orders(batches.select(*_BATCH_ORDER, "po_nos"))
    attempts = (
        exclude_imported(sent, read_imported_orders(spark, data_dir))
        .groupBy("po_no")
        .agg(
            F.count("*").alias("attempts"),
            F.min("run_at").alias("first_sent_at"),
            F.max("run_at").alias("last_sent_at"),
            F.max_by("batch_id", F.struct(*_BATCH_ORDER)).alias("last_batch_id"),
        )
    )
    statuses = with_import_status(batches, read_table(spark, data_dir, "landed_files"))
    pending_orders = attempts.join(
        statuses.selectExpr("batch_id AS last_batch_id", "status AS last_status"),
        "last_batch_id",
    )
    age = F.datediff(F.lit(run_date), F.to_date("first_sent_at"))
    return select_with_computed(
        pending_orders, *attempts.columns, "last_status", age_days=age
    )


def batch_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's orders: total, resent, acknowledged before the station's next run, and still open.

    An order is resent if an earlier batch from any station contained it, and open if no log acknowledges it. All
    counts are zero for an empty batch.
    """
    batches = read_table(spark, data_dir, "import_batches")
    logs = read_success_logs(spark, data_dir)
    acks = materialize(extract_acknowledgements(logs).select("file_path", "po_no"))
    sent = sent_orders(batches.select(*_BATCH_ORDER, "po_nos"))
    first_batches = sent.groupBy("po_no").agg(
        F.min_by("batch_id", F.struct(*_BATCH_ORDER)).alias("first_batch_id")
    )
    on_time_acks = (
        acks.join(_match_logs_to_batches(batches, logs), "file_path")
        .select("batch_id", "po_no")
        .distinct()
    )

    ledger = acks.select("po_no").distinct()
    orders = flag_imported(
        skew_join(sent, first_batches, "po_no"), ledger, "po_no", "imported"
    )
    flagged_orders = orders.join(
        on_time_acks.withColumn("in_time", F.lit(True)), ["batch_id", "po_no"], "left"
    )
    counts = flagged_orders.groupBy("batch_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("batch_id") != F.col("first_batch_id")).alias("resent_count"),
        F.count("in_time").alias("acknowledged_count"),
        F.count_if(~F.col("imported")).alias("open_count"),
    )
    return (
        batches.select("batch_id", "station").join(counts, "batch_id", "left").fillna(0)
    )


def _match_logs_to_batches(batches: DataFrame, logs: DataFrame) -> DataFrame:
    """Map each log's ``file_path`` to its station's latest ``batch_id`` as of the log's modification time.

    The as-of join is implemented as a running maximum over a combined timeline, because a range join would compare
    every log with every batch of the same station.
    """
    run_events = select_with_computed(
        batches, "station", "batch_id", at=F.col("run_at")
    )
    log_events = select_with_computed(
        logs, "station", "file_path", at=F.col("modified_at")
    )
    # Run events have a null file_path and nulls sort first, so a run precedes a log with the same timestamp.
    timeline = OrderedGroups.of(
        union_all([run_events, log_events]),
        ["station"],
        ["at", "file_path", "batch_id"],
    )
    with_latest_run = timeline.with_running(
        "run", F.max, F.when(F.isnotnull("batch_id"), F.struct("at", "batch_id"))
    ).rows
    return with_latest_run.select("file_path", "run.batch_id").dropna()


def import_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's outages (consecutive batches that were not imported) and their time to recovery.

    One row per outage, with its first batch, batch count and failure count. ``recovered_at`` is null for an ongoing
    outage. Empty batches are ignored because they don't indicate whether the importer is working.
    """
    statuses = with_import_status(
        read_table(spark, data_dir, "import_batches"),
        read_table(spark, data_dir, "landed_files"),
    )
    attempts = statuses.filter("status <> 'no_data'").select(
        "station", *_BATCH_ORDER, "status"
    )
    is_imported = F.col("status") == "imported"
    running_counts = OrderedGroups.of(attempts, ["station"], _BATCH_ORDER).with_running(
        "imports", F.sum, is_imported.cast("int")
    )
    # Gaps and islands: an outage's batches and the import that ends it share the same count of prior imports.
    outages = running_counts.rows.groupBy(
        "station", F.col("imports") - is_imported.cast("int")
    ).agg(
        F.min_by("batch_id", F.struct(*_BATCH_ORDER)).alias("first_batch_id"),
        F.min("run_at").alias("started_at"),
        F.count_if(~is_imported).alias("batch_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.max(F.when(is_imported, F.col("run_at"))).alias("recovered_at"),
    )
    return select_with_computed(
        outages.filter("batch_count > 0"),
        "first_batch_id",
        "station",
        "started_at",
        "batch_count",
        "failed_count",
        "recovered_at",
        outage_seconds=whole_seconds_between(
            F.col("started_at"), F.col("recovered_at")
        ),
    )


def retry_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches into incidents, the connected components of batches linked by resent orders.

    One row per batch that shares an order with another batch at any station. Each row has the incident's id (its
    minimum batch id), its batch count, and the run times of its first and last batches.
    """
    batches = read_table(spark, data_dir, "import_batches")
    components = find_connected_components(
        sent_orders(batches), member="batch_id", key="po_no", group="incident_id"
    )
    incidents = (
        components.join(batches, "batch_id")
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("batch_count"),
            F.min("run_at").alias("started_at"),
            F.max("run_at").alias("ended_at"),
        )
    )
    return skew_join(components, incidents, "incident_id").select(
        "batch_id", *incidents.columns
    )
