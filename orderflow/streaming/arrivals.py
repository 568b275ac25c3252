"""Read input tables as Parquet file streams."""

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from orderflow.functions.text import fingerprint
from orderflow.operators.skew import filter_by_keys
from orderflow.sources.tables import (
    SCHEMAS,
    STRICT_READ_OPTIONS,
    STRICT_STREAM_OPTIONS,
    read_table,
)
from orderflow.storage import Location, materialize

REPLAY_INCREMENTS = 3

# Unique key of each table. Matrix rows have no key, so all columns are used: an exact duplicate adds no information.
_IDENTITY_COLUMNS_BY_TABLE = {
    "list_submissions": ("row_id",),
    "matrix_submissions": ("*",),
    "landed_files": ("file_path", "modified_at"),
    "import_batches": ("batch_id",),
    "staging_messages": ("transaction_id",),
    "invoice_lines": ("invoice_line_id",),
}
_REPLAY_ID_COLUMN = "replayed_as"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    landing_dir: str | None,
    replay_dir: str,
    *,
    needed: Callable[[DataFrame], DataFrame] = lambda df: df,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream a table's rows from ``landing_dir`` if given, or else replay the stored table in a few micro-batches.

    A file stream tracks its input by file name, but a stored table may grow, be compacted or be rebuilt. So on every
    start, the rows missing from ``replay_dir`` are appended to it in ``order``, and the stream reads only that
    directory, which must not be shared with another job. An append-only table whose files are never rewritten needs no
    copy: pass its directory as ``landing_dir``.

    ``needed`` prunes the rows, columns or cells that the job does not use. It must preserve the table's key columns.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **STRICT_STREAM_OPTIONS
    )
    if landing_dir:
        return needed(reader.parquet(landing_dir))
    replay_location = Location(spark, f"{replay_dir}/{table_name}")
    stored_df = needed(read_table(spark, data_dir, table_name)).withColumn(
        _REPLAY_ID_COLUMN, fingerprint(*_IDENTITY_COLUMNS_BY_TABLE[table_name])
    )
    file_count = _append_replay_files(
        _find_missing_rows(replay_location, stored_df), order, replay_location
    ) or len(replay_location.names())
    files_per_trigger = max(math.ceil(file_count / REPLAY_INCREMENTS), 1)
    return needed(
        reader.option("maxFilesPerTrigger", files_per_trigger).parquet(
            replay_location.path
        )
    )


def read_landed_files_stream(
    spark: SparkSession,
    data_dir: str,
    condition: Column,
    landing_dir: str | None,
    replay_dir: str,
) -> DataFrame:
    """Stream the ``landed_files`` rows that match ``condition``. See ``read_table_stream``."""
    return read_table_stream(
        spark,
        data_dir,
        "landed_files",
        landing_dir,
        replay_dir,
        needed=lambda df: df.filter(condition),
    )


def _find_missing_rows(replay_location: Location, df: DataFrame) -> DataFrame:
    """Return the rows not yet in the replay directory, including any that an interrupted copy did not write."""
    if not replay_location.names():
        return df
    copied_ids_df = (
        df.sparkSession.read.schema(f"{_REPLAY_ID_COLUMN} binary")
        .options(**STRICT_READ_OPTIONS)
        .parquet(replay_location.path)
    )
    missing_ids_df = materialize(
        df.select(_REPLAY_ID_COLUMN)
        .distinct()
        .join(copied_ids_df.distinct(), _REPLAY_ID_COLUMN, "left_anti")
    )
    return materialize(filter_by_keys(df, missing_ids_df, _REPLAY_ID_COLUMN))


def _append_replay_files(
    df: DataFrame, order: Sequence[str], replay_location: Location
) -> int:
    """Append the rows and return the number of new files. Modification times are set so they are streamed in order."""
    existing_files = set(replay_location.names())
    row_count = df.count()
    if existing_files and not row_count:
        return 0
    file_count = REPLAY_INCREMENTS * max(df.rdd.getNumPartitions(), 1)
    if order:
        writer = df.repartitionByRange(file_count, *order).write
    else:
        writer = df.write.option("maxRecordsPerFile", math.ceil(row_count / file_count))
    writer.mode("append").parquet(replay_location.path)
    new_files = [name for name in replay_location.names() if name not in existing_files]
    for epoch_millis, name in enumerate(
        new_files, int(time.time() * 1000) - len(new_files)
    ):
        (replay_location / name).set_modified(epoch_millis)
    return len(new_files)
