"""List, read and move files on the executors, for folders where no file may be silently skipped.

Spark's built-in readers skip empty files and files whose names start with a dot or an underscore. Paths are fully
qualified Hadoop-style URIs, including the scheme.
"""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.skew import repartition_by_key_hash
from orderflow.tasks import resolve_arrow_path, register_pickle_by_value

register_pickle_by_value(__name__)

_LISTING_SCHEMA = "directory string, file_path string, file_name string, modified_micros bigint, size bigint"
_FILES_PER_BATCH = 10_000
_DOCUMENT_EXTENSIONS = (".txt", ".xlsx")


def list_files(folders_df: DataFrame, recursive: bool = False) -> DataFrame:
    """List the ``file_path``, ``file_name``, ``modified_at`` and ``size`` of the files in each distinct ``directory``.

    Missing folders are treated as empty. Subfolders and files starting with a dot or an underscore are skipped,
    except for ``.txt`` and ``.xlsx`` files.
    """

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for directory in (
            uri for batch in batches for uri in batch["directory"].to_pylist()
        ):
            yield from pa.Table.from_pylist(
                list(_iter_file_entries(directory, recursive))
            ).to_batches(_FILES_PER_BATCH)

    listing_df = repartition_by_key_hash(
        folders_df.select("directory"), "directory"
    ).mapInArrow(list_partition_files, _LISTING_SCHEMA)
    return listing_df.withColumn(
        "modified_at", F.timestamp_micros("modified_micros")
    ).drop("modified_micros")


def read_file_content(file_path: Column) -> Column:
    """Return the binary content of the file at each URI. A null or empty URI yields empty bytes."""

    @F.arrow_udf("binary")
    def read_files(uris: pa.Array) -> pa.Array:
        return pa.array(
            (_read(uri) if uri else b"" for uri in uris.to_pylist()), pa.binary()
        )

    return read_files(file_path)


def move_files(files_df: DataFrame, target: Column) -> None:
    """Move each ``file_path`` to its ``target``. A retried task skips the files that it has already moved."""

    def move_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, destination in zip(*batch.to_pydict().values()):
                move_if_present(source, destination)
            yield batch

    moves_df = files_df.select("file_path", target.alias("target"))
    moves_df.mapInArrow(move_partition_files, moves_df.schema).write.format(
        "noop"
    ).mode("append").save()


def move_if_present(source: str, target: str) -> None:
    """Move a file within its file system if it exists. Intended to run on an executor."""
    (file_system, source_path), (_, target_path) = resolve_arrow_path(
        source
    ), resolve_arrow_path(target)
    if file_system.get_file_info(source_path).is_file:
        file_system.create_dir(posixpath.dirname(target_path))
        file_system.move(source_path, target_path)


def _iter_file_entries(directory: str, recursive: bool) -> Iterator[dict]:
    file_system, path = resolve_arrow_path(directory)
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        return
    for file_info in file_system.get_file_info(
        fs.FileSelector(path, recursive=recursive)
    ):
        relative_path = file_info.path.removeprefix(path)
        if file_info.is_file and not _is_hidden(relative_path):
            yield {
                "directory": directory,
                "file_path": directory + relative_path,
                "file_name": file_info.base_name,
                "modified_micros": file_info.mtime_ns // 1000,
                "size": file_info.size,
            }


def _is_hidden(path: str) -> bool:
    path_to_check = (
        posixpath.dirname(path) if path.endswith(_DOCUMENT_EXTENSIONS) else path
    )
    return "/." in path_to_check or "/_" in path_to_check


def _read(uri: str) -> bytes:
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_input_file(path) as file:
        return file.read()
