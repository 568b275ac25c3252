"""Export order lines from the form tables to workbooks in a station's hand-off folder, recording each as a batch."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE, STATION, SUPPLIER
from orderflow.functions.numbers import AMOUNT_TYPE, QUANTITY_TYPE, QUANTITY_SUM_TYPE
from orderflow.operators.layouts import passthrough_columns, build_list_layout
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.rows import select_with_computed, union_all, filter_by_values
from orderflow.operators.sheets import get_value_by_header
from orderflow.operators.skew import (
    repartition_by_key_hash,
    get_full_parallelism,
    salted_join,
)
from orderflow.plans.intake.multi_source import MIXED_IMPORT_ORDER, build_combined_lines
from orderflow.profiles import load_profiles, override_profiles
from orderflow.sinks.batches import Batch, default_batch_id
from orderflow.sinks.tables import empty_table, write_table
from orderflow.sinks.workbooks import SHEET_ROW_LIMIT, write_workbooks
from orderflow.sources.folders import read_file_content
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import SCHEMAS, read_spread, read_table
from orderflow.sources.workbooks import read_sheet_rows
from orderflow.stations import HANDOFF_FOLDER, handoff_stem, station_folder
from orderflow.storage import Location, resolve_job_dir, materialize

# Bin size for the range join of read-back rows to their source sheets. Limits the sheets each row is compared with.
_ROWS_PER_BLOCK = 256


def export_handoff_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    stations_dir: str | None = None,
    station: str = STATION,
    sources: Sequence[str] = (),
    profiles_file: str | None = None,
    list_prefixes: Sequence[str] = (),
    matrix_prefixes: Sequence[str] = (),
    currency: str | None = None,
    order_types: Sequence[int] = (),
    supplier: str = SUPPLIER,
    run_date: date = RUN_DATE,
    run_time: time = time.min,
    rows_per_workbook: int = SHEET_ROW_LIMIT,
) -> DataFrame:
    """Export new order lines from all or selected sources as workbooks for a station's importer.

    Each source's lines are written to ``<stations_dir>/<station>/handoff``, by default under ``<output_dir>/stations``,
    and archived in ``handoff_lines``, with rejects in ``quarantine``. Once all workbooks are fully written, each is
    recorded as a batch in ``handoff_batches``. Start the importer after that, then run ``settle_handoffs``. A run is
    identified by its station, sources, date and time, and a rerun overwrites its own workbooks and records.

    The prefixes, the ``currency`` label and the frozen and dry ``order_types`` override the profile settings.
    Returns each sheet's orders as read back from the workbooks, with their first line, totals, file and batch.
    """
    if not 0 < rows_per_workbook <= SHEET_ROW_LIMIT:
        raise ValueError(
            f"A sheet holds from 1 to {SHEET_ROW_LIMIT} lines, not {rows_per_workbook}."
        )
    profiles = override_profiles(
        load_profiles(spark, profiles_file),
        list_prefixes,
        matrix_prefixes,
        currency,
        order_types,
    )
    run_id = default_batch_id(
        f"{run_date:%Y%m%d}-{run_time:%H%M%S}", [f"station {station}", *sources]
    )
    batch = Batch(resolve_job_dir(spark, output_dir), run_date, run_id)
    list_forms = filter_by_values(
        read_spread(spark, data_dir, "list_submissions"), "workbook", sources
    )
    matrix_forms = filter_by_values(
        read_table(spark, data_dir, "matrix_submissions"), "workbook", sources
    )
    ledger = read_imported_orders(spark, data_dir, log_dirs, ledger_dir)
    pending_lines = batch.quarantine_rejects(
        build_combined_lines(list_forms, matrix_forms, ledger, run_date, profiles)
    )
    lines = materialize(
        _assign_workbooks(
            _with_line_numbers(pending_lines, list_forms), run_id, rows_per_workbook
        )
    )

    layout = build_list_layout(supplier, F.col("order_day"))
    archive_layout = {
        **passthrough_columns("workbook", "sheet", "line_no", "file_name"),
        **layout,
    }
    batch.hand_off("handoff_lines", lines, archive_layout, order=())

    # Clear any previous attempt's records first: a recorded batch with no workbook would be treated as imported.
    records_path = f"{batch.output_dir}/handoff_batches/{run_id}"
    if Location(spark, records_path).exists():
        write_table(empty_table(spark, SCHEMAS["import_batches"]), records_path)
    folder = _resolve_handoff_folder(
        spark, stations_dir or f"{batch.output_dir}/stations", station
    )
    stem = handoff_stem(F.col("workbook"))
    files = write_workbooks(
        lines,
        folder=folder,
        run=run_id,
        stem=stem,
        sheet="Sheet1",
        layout=layout,
        order=["line_no"],
        is_gathered=True,
    )
    write_table(
        _build_batch_records(lines, station, datetime.combine(run_date, run_time)),
        records_path,
    )
    return materialize(_summarize_written_orders(lines, files, folder))


def _resolve_handoff_folder(
    spark: SparkSession, stations_dir: str, station: str
) -> str:
    station_df = spark.range(1, numPartitions=1).select(F.lit(station).alias("station"))
    return station_df.select(
        station_folder(spark, stations_dir, HANDOFF_FOLDER)
    ).first()[0]


def _with_line_numbers(lines: DataFrame, list_forms: DataFrame) -> DataFrame:
    """Add a sequential ``line_no`` within each source, and keep only the output columns.

    Line numbers are a running sum per sheet, seeded by an extra row holding the line count of all preceding sheets.
    This avoids joining the lines to their sheet offsets.
    """
    line_rows = select_with_computed(
        lines, "*", tie_break=F.xxhash64("*"), is_line=F.lit(True), step=F.lit(1)
    ).drop(
        "sheet_pos",
        "profile",
        "submission_id",
        "outlet",
        "piece",
        "bad_value",
        "reject_reason",
    )
    sheet_offsets = _compute_sheet_offsets(lines, list_forms)
    offset_rows = select_with_computed(
        sheet_offsets,
        "workbook",
        "sheet",
        is_line=F.lit(False),
        step=F.col("lines_before"),
    )
    sort_keys = [
        "is_line",
        *(name for name in MIXED_IMPORT_ORDER if name != "sheet_pos"),
        "tie_break",
    ]
    by_sheet = OrderedGroups.of(
        union_all([line_rows, offset_rows]), ["workbook", "sheet"], sort_keys
    )
    numbered = by_sheet.with_running("line_no", F.sum, F.col("step")).rows
    return numbered.filter("is_line").drop(
        "is_line", "step", "row_id", "pos", "header", "submitted_at", "tie_break"
    )


def _compute_sheet_offsets(lines: DataFrame, list_forms: DataFrame) -> DataFrame:
    """Compute each sheet's ``lines_before`` offset in its source, ordering sheets by minimum position, nulls last."""
    sheet_key = F.struct("workbook", "sheet").alias("source_sheet")
    positions = list_forms.groupBy(sheet_key).agg(F.min("sheet_pos").alias("sheet_pos"))
    line_counts = materialize(
        lines.groupBy(sheet_key).agg(F.count("*").alias("line_count"))
    )
    joined = salted_join(
        line_counts, positions, "source_sheet", spread_by=["line_count"], how="left"
    )
    sheets = select_with_computed(
        joined,
        "source_sheet.*",
        "sheet_pos",
        "line_count",
        comes_last=F.isnull("sheet_pos"),
    )
    by_source = OrderedGroups.of(
        sheets, ["workbook"], ["comes_last", "sheet_pos", "sheet"]
    )
    running_totals = by_source.with_running(
        "last_line", F.sum, F.col("line_count")
    ).rows
    return select_with_computed(
        running_totals,
        "workbook",
        "sheet",
        lines_before=F.col("last_line") - F.col("line_count"),
    )


def _assign_workbooks(lines: DataFrame, run: str, rows_per_workbook: int) -> DataFrame:
    """Add the ``batch_id`` and ``file_name`` of each line's output workbook, and its ``row_no`` within that workbook.

    Each workbook's lines are co-located in one partition and sorted, which both the archive and the writer rely on.
    """
    file_no = F.expr(f"(line_no - 1) div {rows_per_workbook}")
    batched = lines.withColumn(
        "batch_id", F.shiftrightunsigned(F.xxhash64(F.lit(run), "workbook", file_no), 1)
    )
    return select_with_computed(
        repartition_by_key_hash(batched, "batch_id").sortWithinPartitions(
            "workbook", "line_no"
        ),
        "*",
        row_no=((F.col("line_no") - 1) % rows_per_workbook + 1).cast("int"),
        file_name=F.concat(handoff_stem(F.col("workbook")), F.lit(".xlsx")),
    )


def _build_batch_records(lines: DataFrame, station: str, run_at: datetime) -> DataFrame:
    """Build one ``import_batches`` row per workbook. The sheet row limit bounds the size of the collected list."""
    entries = F.sort_array(F.collect_list(F.struct("row_no", "po_no"))).alias("entries")
    return select_with_computed(
        lines.groupBy("batch_id").agg(entries),
        "batch_id",
        station=F.lit(station),
        run_at=F.lit(run_at.isoformat()).cast("timestamp_ntz"),
        file_present=F.lit(True),
        row_count=F.size("entries").cast("bigint"),
        po_nos=F.col("entries.po_no"),
    )


def _summarize_written_orders(
    lines: DataFrame, files: DataFrame, folder: str
) -> DataFrame:
    """Read the workbooks back and aggregate by order. The import layout has no sheet name, so ``lines`` supplies it.

    A sheet's lines are contiguous, so only their row ranges are joined. The merge hint prevents a broadcast: both sides
    grow with the line count, but Spark estimates the size of the read-back rows from the small file list.
    """
    files = files.repartition(get_full_parallelism(files))
    path = F.concat(F.lit(f"{folder}/"), "file_name")
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    sheet_rows = read_sheet_rows(
        select_with_computed(
            files,
            "file_name",
            file_path=path,
            modified_at=null_timestamp,
            content=read_file_content(path),
        )
    )
    written_lines = select_with_computed(
        sheet_rows.filter("row_no > 0"),
        "file_name",
        "row_no",
        po_no=get_value_by_header("po_no"),
        quantity=get_value_by_header("quantity_required").cast(QUANTITY_TYPE),
        amount=get_value_by_header("amount_required").cast(AMOUNT_TYPE),
    )
    block = F.expr(f"row_no div {_ROWS_PER_BLOCK}").alias("block")
    lines_before = (F.col("line_no") - F.col("row_no")).alias("lines_before")
    row_ranges = lines.groupBy(
        "file_name", block, "workbook", "sheet", "batch_id", lines_before
    ).agg(F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))
    return (
        written_lines.select("*", block)
        .join(row_ranges.hint("merge"), ["file_name", "block"])
        .filter("row_no BETWEEN first_row AND last_row")
        .withColumn("line_no", F.col("lines_before") + F.col("row_no"))
        .groupBy("workbook", "sheet", "po_no")
        .agg(
            F.min("line_no").alias("first_line"),
            F.count("*").alias("line_count"),
            F.sum("quantity").cast(QUANTITY_SUM_TYPE).alias("quantity"),
            F.sum("amount").alias("amount"),
            F.min_by("file_name", "line_no").alias("handoff_file"),
            F.min_by("batch_id", "line_no").alias("batch_id"),
        )
    )
