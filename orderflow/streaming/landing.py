"""Ingest the stations' many small files into one table, which is far cheaper to scan than the individual files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.files import watch_stations
from orderflow.sources.tables import read_table, table_path
from orderflow.storage import resolve_job_dir
from orderflow.streaming.increments import run_writer


def land_station_files(
    spark: SparkSession,
    stations_dir: str,
    *,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each new file under ``<stations_dir>/<station>/<folder>/`` to the table ``landed_files``, exactly once.

    ``output_dir`` is the other jobs' ``data_dir``, and the table can be a stream's ``landing_dir``. A file is read
    only when first seen, so stations should move files in once they are complete. Empty files are ingested too,
    because an empty error log still indicates a failure. Returns the file count per station and folder.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    watcher = watch_stations(
        spark, stations_dir, f"{output_dir}/checkpoints/empty_files"
    )
    writer = watcher.files.writeStream.format("parquet")
    output_path = table_path(output_dir, "landed_files")
    checkpoint_dir = f"{output_dir}/checkpoints/landed_files"
    run_writer(
        writer.option("path", output_path),
        checkpoint_dir,
        poll_seconds,
        watcher.look_again,
    )
    landed_files = read_table(spark, output_dir, "landed_files")
    return landed_files.groupBy("station", "folder").agg(
        F.count("*").alias("file_count")
    )
