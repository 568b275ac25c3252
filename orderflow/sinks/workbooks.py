"""Write a DataFrame as multiple XLSX workbooks, in parallel on the executors."""

import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType

from orderflow.operators.layouts import Layout
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import get_full_parallelism
from orderflow.sinks.versioned import VersionedTable
from orderflow.sinks.xlsx import DATE, NUMBER, TEXT, SheetColumn, write_sheet
from orderflow.sources.folders import list_files, move_files
from orderflow.storage import Location
from orderflow.tasks import resolve_arrow_path, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of data rows per sheet, excluding the header.
SHEET_ROW_LIMIT = 1_048_575

_MANIFEST_SCHEMA = "stem string, file_no bigint, file_name string, row_count bigint"
_FILE_KEY = ("stem", "file_no")
_DEFAULT_WIDTH = 24
_UNIX_EPOCH_EXCEL_SERIAL = 25_569


def write_workbooks(
    df: DataFrame,
    *,
    folder: str,
    run: str,
    stem: Column,
    sheet: str,
    layout: Layout,
    order: Sequence[str],
    widths: Mapping[str, Column | int] | None = None,
    row_limit: int = SHEET_ROW_LIMIT,
    is_gathered: bool = False,
) -> DataFrame:
    """Write the rows of each ``stem`` to ``<stem>.xlsx``, and return a manifest with one row per file.

    Rows beyond ``row_limit`` roll over to ``<stem>_part2.xlsx`` and so on, written by other tasks. Each file is renamed
    into place only once complete, so failures leave no partial workbooks and retries create no duplicates. Each value
    in ``widths`` is either a constant or a per-stem aggregate whose maximum is applied to all files.

    Rerunning the same ``run`` overwrites its workbooks. Stale ones are moved to ``_retired`` with a suffix that
    importers ignore. A first run with no rows writes nothing. ``df`` is scanned twice, so it should be materialized.
    Set ``is_gathered`` if each stem is already in a single partition, to skip the shuffle when every stem fits one file.
    """
    spark = df.sparkSession
    with_stem_df = df.withColumn("stem", stem)
    cell_types = {
        field.name: _get_cell_type(field.dataType)
        for field in select_with_computed(df, **layout).schema
    }
    cell_exprs = {
        name: _to_cell_text(layout[name], cell_type)
        for name, cell_type in cell_types.items()
    }
    width_exprs = (
        F.lit((widths or {}).get(name, _DEFAULT_WIDTH)).alias(f"width_{index}")
        for index, name in enumerate(cell_types)
    )
    agg_exprs = (
        F.count("*").alias("rows"),
        F.sum(_max_row_xml_bytes(cell_exprs)).alias("bytes"),
        *width_exprs,
    )
    stem_stats_df = with_stem_df.groupBy("stem").agg(*agg_exprs).drop("stem")
    summary_df = stem_stats_df.agg(
        F.sum(F.ceil(F.col("rows") / row_limit)), *map(F.max, stem_stats_df.columns)
    )
    file_count, max_rows, max_bytes, *column_widths = (
        stat or 0 for stat in summary_df.first()
    )
    columns = [
        SheetColumn(name, cell_type, width)
        for (name, cell_type), width in zip(cell_types.items(), column_widths)
    ]
    manifest = VersionedTable(spark, f"{folder}/_manifests/{run}", _MANIFEST_SCHEMA)
    marker_dir = Location(spark, f"{manifest.path}/begun")
    is_rerun = marker_dir.exists()
    if not max_rows and not is_rerun:
        return manifest.read()

    numbered_df = (
        with_stem_df.withColumn("file_no", F.lit(1))
        if max_rows <= row_limit
        else _assign_file_numbers(with_stem_df, order, row_limit)
    )
    # Every task starts a Python worker, so for a few files use only enough partitions to limit hash collisions.
    num_partitions = min(max(file_count**2, 1), get_full_parallelism(df))
    partitioned_df = (
        numbered_df
        if is_gathered and max_rows <= row_limit
        else numbered_df.repartition(num_partitions, *_FILE_KEY)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_FILE_KEY, *order)
    folder_uri = Location(spark, folder).qualified()
    writer = _Writer(
        folder_uri,
        marker_dir.qualified(),
        sheet,
        columns,
        huge=max_bytes > zipfile.ZIP64_LIMIT,
    )
    manifest.replace(
        select_with_computed(sorted_df, *_FILE_KEY, **cell_exprs).mapInArrow(
            writer.write_all, _MANIFEST_SCHEMA
        )
    )
    if is_rerun:
        _move_stale_workbooks(manifest.read(), writer)
    return manifest.read()


def _move_stale_workbooks(manifest_df: DataFrame, writer: "_Writer") -> None:
    """Move workbooks started by any attempt of this run, even a failed one, to ``_retired`` if not in the manifest."""
    markers_df = list_files(
        manifest_df.sparkSession.createDataFrame([(writer.begun,)], "directory string")
    )
    started_df = select_with_computed(
        markers_df, file_name=F.regexp_replace("file_name", r"\.begun$", "")
    )
    source_path, retired_path = (
        F.concat(F.lit(f"{writer.folder}/{subdir}"), "file_name")
        for subdir in ("", "_retired/")
    )
    stale_df = started_df.join(manifest_df, "file_name", "left_anti").withColumn(
        "file_path", source_path
    )
    move_files(stale_df, F.concat(retired_path, F.lit(f".{uuid.uuid4().hex[:12]}")))


def _max_row_xml_bytes(cell_exprs: Layout) -> Column:
    """Return an upper bound on a row's XML size: an escape takes up to 7 bytes, and a cell's markup under 100."""
    return 7 * F.octet_length(F.concat_ws("", *cell_exprs.values())).cast(
        "bigint"
    ) + 100 * (len(cell_exprs) + 1)


def _assign_file_numbers(
    df: DataFrame, order: Sequence[str], row_limit: int
) -> DataFrame:
    """Assign each row a ``file_no`` within its stem. A row hash breaks ties so duplicate sort keys don't cause skew."""
    hashed_df = df.withColumn("_tie_break", F.xxhash64(*df.columns))
    numbered_df = (
        OrderedGroups.of(hashed_df, ["stem"], [*order, "_tie_break"])
        .with_row_number("_number")
        .rows
    )
    return numbered_df.withColumn(
        "file_no", F.expr(f"(_number - 1) div {row_limit} + 1")
    )


def _get_cell_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return NUMBER
    return DATE if isinstance(data_type, DateType) else TEXT


def _to_cell_text(value: Column, cell_type: str) -> Column:
    """Convert a value to the string stored in its cell, or to null if the cell should be omitted."""
    if cell_type == TEXT:
        return F.nullif(value.cast("string"), F.lit(""))
    return (
        F.unix_date(value) + _UNIX_EPOCH_EXCEL_SERIAL if cell_type == DATE else value
    ).cast("string")


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split sorted batches at file boundaries, yielding ``((stem, file_no), values)`` for each chunk."""
    for batch in batches:
        boundaries = {
            end
            for key in _FILE_KEY
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        for start, end in pairwise(sorted({0, *boundaries})):
            chunk = batch.slice(start, end - start)
            yield tuple(chunk[key][0].as_py() for key in _FILE_KEY), chunk.drop_columns(
                list(_FILE_KEY)
            )


@dataclass(frozen=True)
class _Writer:
    """Executor-side workbook writer. Creates a marker file in the ``begun`` folder before starting each workbook."""

    folder: str
    begun: str
    sheet: str
    columns: Sequence[SheetColumn]
    huge: bool

    def write_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the workbooks of one partition, yielding a manifest row for each."""
        for (stem, file_no), chunks in groupby(
            _split_batches_by_file(batches), itemgetter(0)
        ):
            file_name = f"{stem}.xlsx" if file_no == 1 else f"{stem}_part{file_no}.xlsx"
            row_count = self._publish(file_name, (values for _, values in chunks))
            yield pa.record_batch(
                {
                    "stem": [stem],
                    "file_no": [file_no],
                    "file_name": [file_name],
                    "row_count": [row_count],
                }
            )

    def _publish(self, file_name: str, batches: Iterable[pa.RecordBatch]) -> int:
        """Write to a hidden temporary file, rename it to ``file_name`` once complete, and return the row count."""
        (file_system, output_dir), (_, marker_dir) = resolve_arrow_path(
            self.folder
        ), resolve_arrow_path(self.begun)
        file_system.create_dir(marker_dir)
        file_system.open_output_stream(f"{marker_dir}/{file_name}.begun").close()
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
        stream = file_system.open_output_stream(temp_path)
        try:
            with stream:
                row_count = write_sheet(
                    stream, self.sheet, self.columns, batches, self.huge
                )
        except Exception:
            file_system.delete_file(temp_path)
            raise
        file_system.move(temp_path, f"{output_dir}/{file_name}")
        return row_count
