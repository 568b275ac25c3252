"""Determine the outcomes of recorded batches from the files in the importers' folders."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import format_year_month
from orderflow.operators.handoffs import with_error_text, with_import_status
from orderflow.operators.logs import extract_acknowledgements, get_acknowledged_orders
from orderflow.operators.rows import select_with_computed, union_all
from orderflow.operators.screening import flag_imported
from orderflow.operators.skew import repartition_by_key_hash, skew_join
from orderflow.sinks.ledger import Ledger
from orderflow.sinks.outcomes import record_outcomes
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.files import (
    ERROR_FOLDER,
    SUCCESS_FOLDER,
    is_error_log,
    is_success_log,
    read_folders,
)
from orderflow.sources.folders import read_file_content, list_files, move_files
from orderflow.sources.tables import SCHEMAS, STRICT_READ_OPTIONS
from orderflow.sources.workbooks import is_blank_workbook
from orderflow.stations import (
    ARCHIVE_FOLDER,
    HANDOFF_FOLDER,
    extract_workbook_batch_id,
    station_folder,
)
from orderflow.storage import Location, resolve_job_dir, materialize

_ARCHIVE_FOLDERS = {
    status: f"{ARCHIVE_FOLDER}/{status}" for status in ("failed", "no_data")
}


def settle_handoffs(
    spark: SparkSession,
    stations_dir: str,
    *,
    batch_dirs: Sequence[str],
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Determine the outcomes of the recorded batches and their orders, and archive failed or empty workbooks.

    ``batch_dirs`` contain ``import_batches`` rows, such as the ``handoff_batches`` from ``export_handoff_workbooks``.
    The ledger is read from ``ledger_dir`` if given, otherwise parsed from ``log_dirs``, falling back to the stations'
    ``done`` folders. Writes ``import_outcomes``, ``import_alerts`` and ``order_outcomes``, and returns the order outcomes.
    """
    reader = spark.read.schema(SCHEMAS["import_batches"]).options(
        **STRICT_READ_OPTIONS, recursiveFileLookup="true"
    )
    batches = reader.parquet(*batch_dirs)
    if ledger_dir:
        ledger = Ledger(spark, ledger_dir).orders()
    elif log_dirs:
        ledger = get_acknowledged_orders(
            read_folders(spark, log_dirs, SUCCESS_FOLDER).filter(is_success_log())
        )
    else:
        ledger = get_acknowledged_orders(
            _with_file_content(
                _list_station_files(batches, stations_dir, [SUCCESS_FOLDER]).filter(
                    is_success_log()
                )
            )
        )
    return settle_batches(
        batches, ledger, stations_dir, resolve_job_dir(spark, output_dir)
    )


def settle_batches(
    batches: DataFrame, ledger: DataFrame, stations_dir: str, output_dir: str
) -> DataFrame:
    """Record and return one row per batch and order, with the batch's ``status`` and the order's ``outcome``.

    A batch is ``imported`` if its workbook is gone, ``no_data`` if the workbook has no lines, ``failed`` if the station
    has an error log (even an empty one) for the batch's date, and ``pending`` otherwise. Failed and empty workbooks are
    archived and keep their status on later runs.

    An order is ``acknowledged`` if it is in the ledger, ``unconfirmed`` if it isn't but its batch is imported,
    ``refused`` if it appears in its failed batch's error log, and ``waiting`` otherwise. A batch with no orders produces
    one row with a null ``po_no`` and ``outcome``.
    """
    if (
        not Location(batches.sparkSession, stations_dir).exists()
        and not batches.isEmpty()
    ):
        raise FileNotFoundError(
            f"There is no {stations_dir}. Without it, every batch would count as imported."
        )
    files = _list_station_files(
        batches,
        stations_dir,
        [HANDOFF_FOLDER, ERROR_FOLDER, *_ARCHIVE_FOLDERS.values()],
    )
    classified_batches = materialize(_classify_batches(batches, files))
    error_logs = files.filter(is_error_log()).join(
        _get_referenced_error_logs(classified_batches), "file_path", "left_semi"
    )
    error_logs = materialize(_with_file_content(error_logs))
    record_outcomes(
        with_error_text(classified_batches.drop("po_nos"), error_logs), output_dir
    )

    orders = materialize(
        _compute_order_outcomes(classified_batches, ledger, error_logs)
    )
    path = f"{output_dir}/order_outcomes"
    VersionedTable(
        batches.sparkSession, path, orders.schema, format_year_month("run_at")
    ).upsert(orders, "batch_id")
    _archive_workbooks(files, classified_batches, stations_dir)
    return orders.drop("run_at")


def _list_station_files(
    batches: DataFrame, stations_dir: str, folders: Sequence[str]
) -> DataFrame:
    """List the files in ``folders`` for every station that has a batch, without reading their content."""
    folder_paths = {
        name: station_folder(batches.sparkSession, stations_dir, name)
        for name in folders
    }
    folder_structs = (
        F.struct(F.lit(name).alias("folder"), path.alias("directory"))
        for name, path in folder_paths.items()
    )
    directories = materialize(
        batches.select("station")
        .distinct()
        .select("station", F.inline(F.array(*folder_structs)))
    )
    return materialize(
        skew_join(list_files(directories), directories, "directory").drop("directory")
    )


def _with_file_content(files: DataFrame) -> DataFrame:
    """Add the ``content`` column. Repartitions by path first, since one station may hold many of the files."""
    return repartition_by_key_hash(files, "file_path").withColumn(
        "content", read_file_content(F.col("file_path"))
    )


def _filter_batch_workbooks(files: DataFrame, folder: str) -> DataFrame:
    return (
        files.filter(F.col("folder") == folder)
        .withColumn("batch_id", extract_workbook_batch_id())
        .dropna(subset="batch_id")
    )


def _classify_batches(batches: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``status`` and ``error_log``, using the current folder contents instead of the recorded file state."""
    remaining_workbooks = _with_file_content(
        _filter_batch_workbooks(files, HANDOFF_FOLDER)
    )
    workbook_states = [
        select_with_computed(
            remaining_workbooks,
            "batch_id",
            has_lines=~is_blank_workbook(F.col("content")),
        )
    ]
    for status, folder in _ARCHIVE_FOLDERS.items():
        workbook_states.append(
            select_with_computed(
                _filter_batch_workbooks(files, folder),
                "batch_id",
                archived_as=F.lit(status),
            )
        )
    agg_exprs = F.bool_or("has_lines").alias("has_lines"), F.min("archived_as").alias(
        "archived_as"
    )
    batch_states = batches.join(
        union_all(workbook_states).groupBy("batch_id").agg(*agg_exprs),
        "batch_id",
        "left",
    ).withColumns(
        {
            "file_present": F.isnotnull("has_lines"),
            "row_count": F.col("has_lines").cast("bigint"),
        }
    )
    status = F.coalesce(F.when(~F.col("file_present"), F.col("archived_as")), "status")
    return select_with_computed(
        with_import_status(batch_states, files),
        "batch_id",
        "station",
        "run_at",
        "po_nos",
        "error_log",
        status=status,
    )


def _get_referenced_error_logs(classified_batches: DataFrame) -> DataFrame:
    return (
        classified_batches.filter("status = 'failed'")
        .selectExpr("error_log AS file_path")
        .distinct()
    )


def _compute_order_outcomes(
    classified_batches: DataFrame, ledger: DataFrame, error_logs: DataFrame
) -> DataFrame:
    cleaned_batches = classified_batches.withColumn(
        "po_nos", F.array_distinct(F.filter("po_nos", lambda po_no: po_no != ""))
    )
    sent = cleaned_batches.withColumn("po_no", F.explode("po_nos")).drop("po_nos")
    orders = flag_imported(sent, ledger, "po_no", "is_imported")
    rejections = (
        extract_acknowledgements(error_logs)
        .selectExpr("file_path AS error_log", "po_no", "true AS is_named")
        .distinct()
    )
    outcome = (
        F.when(F.col("is_imported"), "acknowledged")
        .when(F.col("status") == "imported", "unconfirmed")
        .when((F.col("status") == "failed") & F.col("is_named"), "refused")
        .otherwise("waiting")
    )
    classified_orders = skew_join(
        orders, rejections, ["error_log", "po_no"], "left"
    ).withColumn("outcome", outcome)
    result = union_all([classified_orders, cleaned_batches.filter("size(po_nos) = 0")])
    return result.select("batch_id", "po_no", "station", "status", "outcome", "run_at")


def _archive_workbooks(
    files: DataFrame, classified_batches: DataFrame, stations_dir: str
) -> None:
    """Move the workbooks of failed and empty batches to the archive, with a unique prefix to avoid overwrites."""
    batches_to_archive = classified_batches.filter(
        F.col("status").isin(*_ARCHIVE_FOLDERS)
    ).select("batch_id", "status")
    archive_dir = station_folder(files.sparkSession, stations_dir, ARCHIVE_FOLDER)
    target_path = F.concat_ws(
        "/",
        archive_dir,
        "status",
        F.concat(F.lit(f"{uuid.uuid4().hex[:12]}_"), "file_name"),
    )
    move_files(
        repartition_by_key_hash(
            _filter_batch_workbooks(files, HANDOFF_FOLDER).join(
                batches_to_archive, "batch_id"
            ),
            "file_path",
        ),
        target_path,
    )
