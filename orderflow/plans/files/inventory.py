"""Inventory of the files on the import stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.rows import select_with_computed
from orderflow.sources import files
from orderflow.sources.tables import read_table


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size and ``role``, which is ``ignored`` if no job reads the file.

    The roles are ``workbook``, ``success_log``, ``error_log`` and ``lookup``. They depend only on directory and file
    name, so this reveals logs that the ledger misses because they were renamed or moved.
    """
    role = (
        F.when(files.is_workbook(), "workbook")
        .when(files.is_success_log(), "success_log")
        .when(files.is_error_log(), "error_log")
        .when(files.is_lookup(), "lookup")
        .otherwise("ignored")
    )
    landed_files = read_table(spark, data_dir, "landed_files")
    size = F.length("content").cast("bigint")
    return select_with_computed(
        landed_files,
        "file_path",
        "station",
        "file_name",
        "modified_at",
        size_bytes=size,
        role=role,
    )
