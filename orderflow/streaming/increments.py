"""Helpers for running streaming queries in micro-batches.

After a restart, Spark retries the unfinished micro-batch with the same ID and the same rows. Every handler must
therefore be idempotent, either by overwriting its earlier output or by skipping IDs it has already processed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderflow.sinks.batches import Batch
from orderflow.sinks.versioned import VersionedTable
from orderflow.storage import Location, materialize


def run_writer(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    poll_seconds: int | None = None,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Run a streaming query until all available data is processed, or indefinitely if ``poll_seconds`` is set.

    ``poll_seconds`` is the trigger interval. The ``meanwhile`` callback is invoked at the same interval.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            meanwhile()
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    poll_seconds: int | None = None,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Run a streaming query that calls ``process_batch`` with each micro-batch and its ID."""
    run_writer(
        stream_df.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        poll_seconds,
        meanwhile,
    )


def merge_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    poll_seconds: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    key: str | None = None,
    meanwhile: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Merge each micro-batch into an aggregate table exactly once, and return the table's contents.

    ``aggregate`` runs after ``prepare`` and reduces a micro-batch to the table's schema. It must also be able to
    re-aggregate its own output. ``key`` is required if a row can move to another partition as more data arrives.
    """

    def merge_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if not table.has_reached(micro_batch_id):
            updates_df = materialize(aggregate(prepare(batch_df)))
            table.merge(
                updates_df, aggregate, table.parts_of(updates_df, key), micro_batch_id
            )

    run_stream(
        stream_df, merge_batch, f"{table.path}/checkpoint", poll_seconds, meanwhile
    )
    return table.read()


def get_increment_batch(
    spark: SparkSession,
    output_dir: str,
    job_name: str,
    micro_batch_id: int,
    run_date: date,
) -> Batch:
    """Return a micro-batch's ``Batch``. It keeps its first run date, so a retry on a later day overwrites it."""
    batch_id = f"{job_name}-{micro_batch_id:08d}"
    run_date_file = Location(spark, f"{output_dir}/run_dates/{batch_id}")
    if run_date_file.exists():
        run_date = date.fromisoformat(run_date_file.read_text())
    else:
        run_date_file.create(run_date.isoformat())
    return Batch(output_dir, run_date, batch_id)
