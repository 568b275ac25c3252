"""Streaming order intake.

Each micro-batch is filtered against the current state of the ledger at ``ledger_dir``, so ``stream_ledger`` can
append to it concurrently. Without ``ledger_dir``, a ledger is built from the landed logs when the job starts. A
polling job uses the current date for each micro-batch instead of ``run_date``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE, SUPPLIER
from orderflow.functions.text import fingerprint
from orderflow.operators import matrix, product_lines
from orderflow.operators.layouts import (
    LIST_LAYOUT_SCHEMA,
    MATRIX_LAYOUT_SCHEMA,
    Layout,
    passthrough_columns,
    build_list_layout,
    build_matrix_layout,
)
from orderflow.operators.logs import extract_acknowledgements
from orderflow.operators.rows import select_with_computed
from orderflow.operators.screening import (
    exclude_imported,
    filter_outstanding_lines,
    get_outstanding_list_lines,
    get_outstanding_matrix_lines,
    materialize_for_handoff,
)
from orderflow.operators.sheets import matches_layout
from orderflow.operators.skew import skew_join
from orderflow.plans.intake.matrix import MATRIX_IMPORT_ORDER
from orderflow.plans.intake.product_list import IMPORT_ORDER
from orderflow.plans.intake.workbooks import (
    extract_list_forms,
    report_skipped_inputs,
    with_source_columns,
)
from orderflow.profiles import DEFAULT_PROFILE, load_profiles
from orderflow.sinks.batches import read_archive
from orderflow.sinks.ledger import Ledger
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.files import (
    FORMS_FOLDER,
    FileWatcher,
    is_workbook,
    read_success_logs,
    watch_folder,
)
from orderflow.sources.workbooks import (
    DOWNLOAD_COLUMNS,
    DOWNLOAD_ORDER,
    read_latest_sheet_rows,
    get_readable_downloads,
)
from orderflow.storage import resolve_job_dir, materialize
from orderflow.streaming.arrivals import read_table_stream, read_landed_files_stream
from orderflow.streaming.increments import get_increment_batch, run_stream

_PENDING_LINES_SCHEMA = f"file_name string, sheet string, {LIST_LAYOUT_SCHEMA}"

# Stored lines and downloads are hash-partitioned by workbook. The count must not change once a table exists.
_WORKBOOK_PARTITIONS = 64


def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest product-list rows as they land and hand off the lines that aren't acknowledged yet.

    Each micro-batch with lines is written as a batch of ``streamed_list_orders``, with rejects in ``quarantine``.
    Returns all lines handed off so far.
    """
    output_dir, table = resolve_job_dir(spark, output_dir), "streamed_list_orders"
    ledger = _load_or_build_ledger(spark, data_dir, ledger_dir, poll_seconds)
    forms = read_table_stream(
        spark,
        data_dir,
        "list_submissions",
        landing_dir,
        f"{output_dir}/replays/{table}",
    )

    def build_layout(batch_date: date) -> Layout:
        return {
            **passthrough_columns("row_id", "pos"),
            **build_list_layout(supplier, F.lit(batch_date)),
        }

    def process_batch(micro_batch: DataFrame, batch_id: int) -> None:
        batch = get_increment_batch(
            spark,
            output_dir,
            table,
            batch_id,
            _resolve_run_date(run_date, poll_seconds),
        )
        pending = batch.quarantine_rejects(
            materialize(
                filter_outstanding_lines(micro_batch, ledger.orders(micro_batch))
            )
        )
        batch.hand_off(
            table, pending, build_layout(batch.run_date), ["workbook", *IMPORT_ORDER]
        )

    run_stream(
        product_lines.order_lines(forms),
        process_batch,
        f"{output_dir}/checkpoints/{table}",
        poll_seconds,
    )
    return _read_handoff_archive(
        spark, output_dir, table, f"row_id bigint, pos int, {LIST_LAYOUT_SCHEMA}"
    )


def stream_matrix_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    profiles_file: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest matrix rows as they land, deduplicating across micro-batches so each distinct line is handed off once.

    The versioned table ``seen_matrix_cells`` stores a digest of every cell that was handed off or rejected. Each
    micro-batch with new lines is written as a batch of ``streamed_matrix_orders``, with rejects in ``quarantine``.
    Returns all lines handed off so far.
    """
    output_dir, table = resolve_job_dir(spark, output_dir), "streamed_matrix_orders"
    ledger = _load_or_build_ledger(spark, data_dir, ledger_dir, poll_seconds)
    layout = build_matrix_layout(supplier)
    profiles = load_profiles(spark, profiles_file)
    replay_dir = f"{output_dir}/replays/{table}"
    forms = read_table_stream(
        spark,
        data_dir,
        "matrix_submissions",
        landing_dir,
        replay_dir,
        needed=matrix.without_null_cells,
    )
    cells = matrix.explode_filled_cells(forms)
    seen_cells = VersionedTable(
        spark, f"{output_dir}/seen_matrix_cells", "digest binary"
    )

    def process_batch(micro_batch: DataFrame, batch_id: int) -> None:
        if seen_cells.has_reached(batch_id):
            return
        # A batch distinct drops duplicates before the shuffle; a streaming one would send them all to one task.
        distinct_cells = micro_batch.distinct().withColumn(
            "digest", fingerprint(*cells.columns)
        )
        lines = get_outstanding_matrix_lines(
            distinct_cells, ledger.orders(micro_batch), profiles
        )
        new_lines = materialize(
            lines.join(
                seen_cells.read_for(distinct_cells, "digest"), "digest", "left_anti"
            )
        )
        batch = get_increment_batch(
            spark,
            output_dir,
            table,
            batch_id,
            _resolve_run_date(run_date, poll_seconds),
        )
        batch.hand_off(
            table, batch.quarantine_rejects(new_lines), layout, MATRIX_IMPORT_ORDER
        )
        seen_cells.append(new_lines, batch_id)

    run_stream(cells, process_batch, f"{output_dir}/checkpoints/{table}", poll_seconds)
    return _read_handoff_archive(spark, output_dir, table, MATRIX_LAYOUT_SCHEMA)


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    workbook_dir: str | None = None,
    landing_dir: str | None = None,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    profile: str = DEFAULT_PROFILE,
    profiles_file: str | None = None,
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the versioned table ``waiting_lines`` from a stream of full workbook downloads.

    Downloads arrive as files under ``workbook_dir``, or as ``landed_files`` rows in ``landing_dir``. A readable
    download replaces all lines of its workbook, unless a newer one was already processed. Each micro-batch also drops
    lines that have since been acknowledged. Only the affected partitions are rewritten.
    """
    profiles = load_profiles(spark, profiles_file, required=[profile])
    output_dir, ledger = resolve_job_dir(spark, output_dir), _load_or_build_ledger(
        spark, data_dir, ledger_dir, poll_seconds
    )
    replay_dir = f"{output_dir}/replays/waiting_lines"
    if workbook_dir:
        watcher = watch_folder(
            spark, workbook_dir, FORMS_FOLDER, f"{replay_dir}/overlooked"
        )
    else:
        watcher = FileWatcher(
            read_landed_files_stream(
                spark, data_dir, is_workbook(), landing_dir, replay_dir
            )
        )
    files = watcher.files.filter(is_workbook())
    partition = F.pmod(F.xxhash64("file_name"), F.lit(_WORKBOOK_PARTITIONS)).cast(
        "string"
    )
    pending_lines = VersionedTable(
        spark, f"{output_dir}/waiting_lines", _PENDING_LINES_SCHEMA, partition
    )
    current_downloads = VersionedTable(
        spark,
        f"{output_dir}/downloads_in_force",
        files.select(*DOWNLOAD_COLUMNS).schema,
        partition,
    )

    def process_batch(downloads: DataFrame, batch_id: int) -> None:
        if current_downloads.has_reached(batch_id):
            return
        batch = get_increment_batch(
            spark,
            output_dir,
            "waiting_lines",
            batch_id,
            _resolve_run_date(run_date, poll_seconds),
        )
        rows = read_latest_sheet_rows(
            _filter_newer_downloads(downloads, current_downloads.read())
        )
        report_skipped_inputs(batch, downloads, rows, matches_layout("product_list"))
        forms = extract_list_forms(rows, F.lit(profile))
        lines = materialize_for_handoff(
            get_outstanding_list_lines(forms, ledger.orders(forms), profiles)
        )
        new_lines = with_source_columns(
            batch.quarantine_rejects(lines),
            build_list_layout(supplier, F.lit(batch.run_date)),
        )

        orders = pending_lines.read().select("file_name", "po_no").distinct()
        acknowledged = materialize(
            orders.join(ledger.read_for(orders, "po_no"), "po_no", "left_semi")
        )
        affected_partitions = pending_lines.parts_of(
            acknowledged.select("file_name").union(
                get_readable_downloads(rows).select("file_name")
            )
        )
        retained_lines = skew_join(
            pending_lines.read(affected_partitions),
            get_readable_downloads(rows),
            "file_name",
            "left_anti",
        )
        pending_lines.replace(
            exclude_imported(retained_lines, acknowledged).unionByName(new_lines),
            parts=affected_partitions,
        )
        # Record the downloads last, so a retry before this point overwrites the same workbooks' lines again.
        current_downloads.upsert(get_readable_downloads(rows), "file_name", batch_id)

    run_stream(
        files,
        process_batch,
        f"{pending_lines.path}/checkpoint",
        poll_seconds,
        watcher.look_again,
    )
    return pending_lines.read()


def _resolve_run_date(run_date: date, poll_seconds: int | None) -> date:
    return date.today() if poll_seconds else run_date


def _load_or_build_ledger(
    spark: SparkSession, data_dir: str, ledger_dir: str | None, poll_seconds: int | None
) -> Ledger:
    """Load the ledger at ``ledger_dir``, or build one from the landed logs if no directory is given."""
    if poll_seconds and not ledger_dir:
        raise ValueError(
            "A job that keeps polling needs a ledger_dir, as a ledger built at its start would go stale."
        )
    ledger = Ledger(spark, ledger_dir or resolve_job_dir(spark))
    if not ledger_dir:
        ledger.rebuild(extract_acknowledgements(read_success_logs(spark, data_dir)))
    return ledger


def _read_handoff_archive(
    spark: SparkSession, output_dir: str, table: str, schema: str
) -> DataFrame:
    return read_archive(spark, output_dir, table, schema).drop("run_date", "batch_id")


def _filter_newer_downloads(
    downloads: DataFrame, current_downloads: DataFrame
) -> DataFrame:
    """Return the downloads that are newer than their workbook's current download, or whose workbook has none."""
    versions = select_with_computed(
        current_downloads,
        known_name=F.col("file_name"),
        known_version=F.struct(*DOWNLOAD_ORDER),
    )
    is_superseded = (F.col("file_name") == F.col("known_name")) & (
        F.struct(*DOWNLOAD_ORDER) <= F.col("known_version")
    )
    return downloads.join(versions, is_superseded, "left_anti")
