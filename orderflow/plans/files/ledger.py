"""Jobs for the ledger of imported orders, which prevents the intake from sending duplicate orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.dates import is_in_month
from orderflow.operators.bloom import build_bloom_filter, probe_bloom_filter
from orderflow.operators.handoffs import sent_orders
from orderflow.operators.logs import extract_acknowledgements, extract_order_mentions
from orderflow.sinks.backlog import Backlog
from orderflow.sinks.ledger import Ledger
from orderflow.sinks.tables import replace_table
from orderflow.sources.files import read_success_logs
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize


def log_acknowledgements(
    spark: SparkSession, data_dir: str, *, log_dirs: Sequence[str] = ()
) -> DataFrame:
    """Return the ledger's audit trail: every acknowledgement with its file, line, station and timestamp.

    One row per success log line with an order number after ``OrderNo :``. The timestamp comes from the file.
    """
    mentions = extract_order_mentions(read_success_logs(spark, data_dir, log_dirs))
    return mentions.select("file_path", "line_no", "po_no", "station", "logged_at")


def processed_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the ledger of imported orders from all success logs.

    Replaces the versioned ``ledger`` table once the new version is complete. Fails if a log directory is unreadable.
    """
    ledger = Ledger(spark, f"{resolve_job_dir(spark, output_dir)}/ledger")
    ledger.rebuild(
        extract_acknowledgements(read_success_logs(spark, data_dir, log_dirs))
    )
    return ledger.orders()


def append_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load new logs into the versioned ``ledger`` table, one month at a time, skipping duplicate orders.

    Loaded files are tracked, so later runs read only unprocessed files, including late arrivals with old timestamps.
    An order keeps the ``load_month`` under which it was first added.
    """
    ledger = Ledger(spark, f"{resolve_job_dir(spark, output_dir)}/ledger")
    backlog = Backlog(
        read_success_logs(spark, data_dir, log_dirs),
        "file_path",
        "modified_at",
        f"{ledger.path}/loaded_logs",
    )
    for month_filter in (
        is_in_month("modified_at", month_start) for month_start in backlog.months()
    ):
        ledger.extend(extract_acknowledgements(backlog.rows(month_filter)))
        backlog.mark_loaded(month_filter)
    return ledger.read()


def approx_ledger_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Check sent orders against a Bloom filter of the ledger, which is written to ``ledger_filter``.

    ``maybe_imported`` has no false negatives, so only flagged orders need an exact check.
    """
    ledger = materialize(read_imported_orders(spark, data_dir, log_dirs))
    bloom_filter = replace_table(
        build_bloom_filter(ledger, "po_no"),
        f"{resolve_job_dir(spark, output_dir)}/ledger_filter",
    )
    orders = (
        sent_orders(read_table(spark, data_dir, "import_batches"))
        .select("po_no")
        .distinct()
    )
    return probe_bloom_filter(orders, "po_no", bloom_filter, "maybe_imported")
