"""Streaming jobs that maintain the ledger and per-order state from incoming acknowledgements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import format_year_month
from orderflow.functions.numbers import total
from orderflow.operators.handoffs import sent_orders
from orderflow.operators.logs import extract_acknowledgements
from orderflow.operators.rows import union_all
from orderflow.sinks.ledger import Ledger
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.files import (
    SUCCESS_FOLDER,
    FileWatcher,
    is_success_log,
    watch_folder,
)
from orderflow.storage import resolve_job_dir
from orderflow.streaming.arrivals import read_table_stream, read_landed_files_stream
from orderflow.streaming.increments import merge_stream, run_stream


def stream_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dir: str | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append orders from incoming success logs to the versioned table ``ledger``, skipping those already present.

    Logs arrive as files in ``log_dir``, or as ``landed_files`` rows in ``landing_dir``.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    ledger = Ledger(spark, f"{output_dir}/ledger")
    watcher = _watch_success_logs(
        spark, data_dir, log_dir, landing_dir, f"{output_dir}/replays/ledger"
    )
    acks = extract_acknowledgements(watcher.files)
    checkpoint_dir = f"{ledger.path}/checkpoint"
    run_stream(
        acks,
        lambda micro_batch, _: ledger.extend(micro_batch),
        checkpoint_dir,
        poll_seconds,
        watcher.look_again,
    )
    return ledger.read().select("po_no")


def stream_open_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_landing_dir: str | None = None,
    log_dir: str | None = None,
    log_landing_dir: str | None = None,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Match hand-offs with acknowledgements, in either arrival order, in the versioned table ``order_states``.

    An order is ``open`` until it is ``acknowledged``. One that was logged but never sent is ``unexpected``.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    replay_dir = f"{output_dir}/replays/order_states"
    sent = sent_orders(
        read_table_stream(
            spark, data_dir, "import_batches", batch_landing_dir, replay_dir
        )
    )
    watcher = _watch_success_logs(spark, data_dir, log_dir, log_landing_dir, replay_dir)
    events = [
        sent.selectExpr("po_no", "run_at AS first_sent_at", "1 AS attempts"),
        extract_acknowledgements(watcher.files).selectExpr(
            "po_no", "logged_at AS first_logged_at"
        ),
    ]
    schema = "po_no string, first_sent_at timestamp_ntz, first_logged_at timestamp_ntz, attempts bigint, state string"
    first_month = format_year_month(F.least("first_sent_at", "first_logged_at"))
    table = VersionedTable(spark, f"{output_dir}/order_states", schema, first_month)
    return merge_stream(
        union_all(events),
        table,
        _aggregate_order_states,
        poll_seconds,
        key="po_no",
        meanwhile=watcher.look_again,
    )


def _aggregate_order_states(events: DataFrame) -> DataFrame:
    """Aggregate hand-offs, acknowledgements and previous states into one state row per order."""
    sent_at = F.min("first_sent_at")
    logged_at = F.min("first_logged_at")
    state = (
        F.when(sent_at.isNull(), "unexpected")
        .when(logged_at.isNull(), "open")
        .otherwise("acknowledged")
    )
    return events.groupBy("po_no").agg(
        sent_at.alias("first_sent_at"),
        logged_at.alias("first_logged_at"),
        total("attempts", "bigint").alias("attempts"),
        state.alias("state"),
    )


def _watch_success_logs(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None,
    landing_dir: str | None,
    replay_dir: str,
) -> FileWatcher:
    if not log_dir:
        return FileWatcher(
            read_landed_files_stream(
                spark, data_dir, is_success_log(), landing_dir, replay_dir
            )
        )
    watcher = watch_folder(spark, log_dir, SUCCESS_FOLDER, f"{replay_dir}/overlooked")
    return watcher._replace(files=watcher.files.filter(is_success_log()))
