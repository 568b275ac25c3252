"""Batches sent to an importer and their import status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import format_date
from orderflow.functions.text import decode_text
from orderflow.operators.skew import skew_join
from orderflow.sources.files import ERROR_LOG_PREFIX, is_error_log


def sent_orders(batches: DataFrame) -> DataFrame:
    """Explode each batch into one row per distinct ``po_no``, dropping null and empty entries."""
    exploded = batches.withColumn("po_no", F.explode(F.array_distinct("po_nos")))
    return exploded.filter("po_no <> ''").drop("po_nos")


def with_import_status(batches: DataFrame, files: DataFrame) -> DataFrame:
    """Add each batch's ``status`` and ``error_log``, the path of its station's error log for the run date.

    The importer deletes a file after importing it. A file that is still present is empty, was rejected with an error
    log, or is still pending.
    """
    log_name = F.concat(
        F.lit(ERROR_LOG_PREFIX), format_date("run_at", "ddMMyyyy"), F.lit(".txt")
    )
    error_logs = (
        files.filter(is_error_log())
        .groupBy("station", "file_name")
        .agg(F.min("file_path").alias("error_log"))
    )
    status = (
        F.when(~F.col("file_present"), "imported")
        .when(F.col("row_count") == 0, "no_data")
        .when(F.isnotnull("error_log"), "failed")
        .otherwise("pending")
    )
    joined = skew_join(
        batches.withColumn("file_name", log_name),
        error_logs,
        ["station", "file_name"],
        "left",
    )
    return joined.withColumn("status", status).drop("file_name")


def with_error_text(batches_with_status: DataFrame, files: DataFrame) -> DataFrame:
    """Add the full error log text of each failed batch as ``error_text``."""
    error_texts = files.filter(is_error_log()).select(
        "file_path", decode_text(F.col("content")).alias("error_text")
    )
    # Most batches have no error log. Use their batch ID as the join key to avoid skew from null keys.
    is_failed = F.col("status") == "failed"
    join_key = F.when(is_failed, F.col("error_log")).otherwise(
        F.col("batch_id").cast("string")
    )
    return batches_with_status.join(
        error_texts, is_failed & (join_key == F.col("file_path")), "left"
    ).drop("file_path")


def log_stamp(run_at_col: str) -> Column:
    """Format the timestamp that identifies a success log: ddMM, a literal 0, then yyyy_HH_mm."""
    return F.concat(
        format_date(run_at_col, "ddMM'0'yyyy"),
        F.format_string("_%02d_%02d", F.hour(run_at_col), F.minute(run_at_col)),
    )
