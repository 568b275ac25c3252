"""Read landed files from the ``landed_files`` table or directly from folders, and classify them by consuming job."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.rows import select_with_computed, union_all
from orderflow.operators.skew import repartition_by_key_hash
from orderflow.sources.folders import read_file_content, list_files
from orderflow.sources.tables import (
    STRICT_READ_OPTIONS,
    STRICT_STREAM_OPTIONS,
    read_spread,
    read_table,
)
from orderflow.stations import ARCHIVE_FOLDER, HANDOFF_FOLDER
from orderflow.storage import Location, materialize

SUCCESS_FOLDER = "done"
ERROR_FOLDER = "errors"
FORMS_FOLDER = "forms"
LOOKUP_FOLDER = "lookups"

# The importer names each daily error log with this prefix followed by the date as ddMMyyyy.
ERROR_LOG_PREFIX = "ErrorLogCS"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PATH_SEGMENT_PATTERN = "[^/]+"

# Disables partition discovery. Otherwise Spark would read only a subfolder named like "day=1" and skip sibling files.
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


class FileWatcher(NamedTuple):
    """A streaming DataFrame of ``files``. Call ``look_again`` while it polls to pick up the files that Spark skips."""

    files: DataFrame
    look_again: Callable[[], None] = lambda: None


def is_success_log() -> Column:
    """Match the success logs that feed the ledger. Renamed logs and logs in subfolders are excluded."""
    return (F.col("folder") == SUCCESS_FOLDER) & F.col("file_name").endswith(".txt")


def is_error_log() -> Column:
    """Match the importer's error logs, which list what it rejected."""
    return (F.col("folder") == ERROR_FOLDER) & F.col("file_name").contains(
        ERROR_LOG_PREFIX
    )


def is_workbook() -> Column:
    """Match downloaded form workbooks, excluding the lock files (``~...``) that spreadsheet applications create."""
    file_name = F.col("file_name")
    return (
        (F.col("folder") == FORMS_FOLDER)
        & file_name.endswith(".xlsx")
        & ~file_name.startswith("~")
    )


def is_lookup() -> Column:
    """Match lookup files, which contain user-pasted search terms, one per line."""
    return F.col("folder") == LOOKUP_FOLDER


def read_folders(spark: SparkSession, paths: Sequence[str], folder: str) -> DataFrame:
    """Read the files in ``paths``, which may be globs, into the ``landed_files`` schema with the given ``folder``.

    Subfolders are included only for workbooks, whose downloads are organized by time. A missing folder or unreadable
    file raises an error. Folder reads include empty files, and text files and workbooks starting with ``.`` or ``_``.
    """
    paths = [paths] if isinstance(paths, str) else paths
    paths_by_depth = defaultdict(list)
    for path in paths:
        paths_by_depth[_get_path_depth(spark, path)].append(path)
    reader = spark.read.format("binaryFile").options(
        **STRICT_READ_OPTIONS, **_RECURSIVE_LOOKUP_OPTIONS
    )
    dfs = [
        reader.load(path_group).filter(_is_in_folder(folder, depth))
        for depth, path_group in paths_by_depth.items()
    ]
    skipped_df = materialize(
        _list_skipped_files(spark, paths, recursive=folder == FORMS_FOLDER)
    )
    return _to_landed_schema(
        union_all(dfs if skipped_df.isEmpty() else [*dfs, _with_content(skipped_df)]),
        folder,
    )


def watch_folder(
    spark: SparkSession, path: str, folder: str, staging_dir: str
) -> FileWatcher:
    """Stream the files arriving in ``path``, like ``read_folders``. Each stream needs its own ``staging_dir``."""
    skipped_watcher = _watch_skipped_files(
        spark, path, staging_dir, recursive=folder == FORMS_FOLDER
    )
    stream_df = _read_file_stream(spark, path).filter(
        _is_in_folder(folder, _get_path_depth(spark, path))
    )
    return skipped_watcher._replace(
        files=_to_landed_schema(stream_df.unionByName(skipped_watcher.files), folder)
    )


def watch_stations(spark: SparkSession, path: str, staging_dir: str) -> FileWatcher:
    """Stream the files arriving at ``<path>/<station>/<folder>/...``, like ``watch_folder``.

    A subfolder such as ``done/old`` is treated as a separate folder, except under forms, which are organized by time.
    """
    depth = _get_path_depth(spark, path)

    def get_relative_segments(path_col: str) -> Column:
        segments = F.regexp_extract_all(path_col, F.lit(_PATH_SEGMENT_PATTERN), 0)
        return F.slice(segments, depth + 1, F.size(segments))

    def filter_inbound_files(df: DataFrame, path_col: str) -> DataFrame:
        # Hand-off workbooks are transient, and reading one that has been removed would fail the stream.
        return df.filter(
            ~F.get(get_relative_segments(path_col), 1).isin(
                HANDOFF_FOLDER, ARCHIVE_FOLDER
            )
        )

    skipped_watcher = _watch_skipped_files(
        spark, f"{path}/[^._]*", staging_dir, recursive=True
    )
    inbound_df = filter_inbound_files(
        _read_file_stream(spark, path), "_metadata.file_path"
    ).unionByName(filter_inbound_files(skipped_watcher.files, "path"))
    files_df = inbound_df.withColumn("steps", get_relative_segments("path")).filter(
        "size(steps) >= 3"
    )
    folder = F.array_join(F.slice("steps", 2, F.size("steps") - 2), "/")
    landed_df = select_with_computed(
        files_df,
        file_path=F.array_join("steps", "/"),
        station=F.get("steps", 0),
        folder=F.when(F.get("steps", 1) == FORMS_FOLDER, FORMS_FOLDER).otherwise(
            folder
        ),
        file_name=F.element_at("steps", -1),
        modified_at=F.col("modificationTime").cast("timestamp_ntz"),
        content=F.col("content"),
    )
    return skipped_watcher._replace(files=landed_df)


def read_success_logs(
    spark: SparkSession, data_dir: str, log_dirs: Sequence[str] = ()
) -> DataFrame:
    """Read the importer's success logs from ``log_dirs`` if given, otherwise from ``landed_files``."""
    return _read_landed_files(spark, data_dir, log_dirs, SUCCESS_FOLDER).filter(
        is_success_log()
    )


def read_workbook_downloads(
    spark: SparkSession, data_dir: str, workbook_dirs: Sequence[str] = ()
) -> DataFrame:
    """Read downloaded form workbooks from ``workbook_dirs`` if given, otherwise from ``landed_files``."""
    return _read_landed_files(spark, data_dir, workbook_dirs, FORMS_FOLDER).filter(
        is_workbook()
    )


def read_lookup_files(
    spark: SparkSession, data_dir: str, term_files: Sequence[str] = ()
) -> DataFrame:
    """Read search term files from ``term_files`` if given, otherwise from ``landed_files``."""
    return _read_landed_files(spark, data_dir, term_files, LOOKUP_FOLDER).filter(
        is_lookup()
    )


def _read_landed_files(
    spark: SparkSession, data_dir: str, paths: Sequence[str], folder: str
) -> DataFrame:
    if paths:
        return read_folders(spark, paths, folder)
    read_fn = read_spread if folder == SUCCESS_FOLDER else read_table
    return read_fn(spark, data_dir, "landed_files")


def _read_file_stream(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.options(**STRICT_STREAM_OPTIONS, **_RECURSIVE_LOOKUP_OPTIONS).load(
        path
    )


def _list_skipped_files(
    spark: SparkSession, paths: Sequence[str], recursive: bool
) -> DataFrame:
    """List the files that Spark's reader skips in the folders ``paths``, with the ``binaryFile`` metadata columns."""
    folders = [
        (uri,) for path in paths for uri in Location(spark, path).matching_folders()
    ]
    listing_df = list_files(
        spark.createDataFrame(folders, "directory string"), recursive
    )
    skipped_df = listing_df.filter(
        (F.col("size") == 0) | F.col("file_name").rlike("^[._]")
    )
    return skipped_df.selectExpr(
        "file_path AS path", "modified_at AS modificationTime", "size AS length"
    )


def _with_content(files_df: DataFrame) -> DataFrame:
    return repartition_by_key_hash(files_df, "path").withColumn(
        "content", read_file_content(F.when(F.col("length") > 0, F.col("path")))
    )


def _watch_skipped_files(
    spark: SparkSession, path: str, staging_dir: str, recursive: bool
) -> FileWatcher:
    """Copy each file that Spark skips once to a Parquet table in ``staging_dir``, and stream from that table."""

    def stage_new_files() -> None:
        skipped_df = _list_skipped_files(spark, [path], recursive)
        has_staging_table = bool(Location(spark, staging_dir).names())
        new_files_df = materialize(
            skipped_df.join(spark.read.parquet(staging_dir), "path", "left_anti")
            if has_staging_table
            else skipped_df
        )
        if not has_staging_table or not new_files_df.isEmpty():
            _with_content(new_files_df).hint("rebalance").write.mode("append").parquet(
                staging_dir
            )

    stage_new_files()
    return FileWatcher(
        spark.readStream.schema(_BINARY_FILE_SCHEMA)
        .options(**STRICT_STREAM_OPTIONS)
        .parquet(staging_dir),
        stage_new_files,
    )


def _get_path_depth(spark: SparkSession, path: str) -> int:
    return len(re.findall(_PATH_SEGMENT_PATTERN, Location(spark, path).qualified()))


def _is_in_folder(folder: str, depth: int) -> Column:
    """Match files at most one level below a base path of ``depth`` segments, or at any level for the forms folder."""
    return F.lit(folder == FORMS_FOLDER) | (
        F.regexp_count("_metadata.file_path", F.lit(_PATH_SEGMENT_PATTERN)) <= depth + 1
    )


def _to_landed_schema(files_df: DataFrame, folder: str) -> DataFrame:
    """Map ``binaryFile`` rows to the ``landed_files`` schema. Log paths end in ``<station>/<folder>/<file name>``."""
    segments = F.split("path", "/")
    return files_df.select(
        F.col("path").alias("file_path"),
        F.try_element_at(segments, F.lit(-3)).alias("station"),
        F.lit(folder).alias("folder"),
        F.try_element_at(segments, F.lit(-1)).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )
