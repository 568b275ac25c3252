"""Maintenance for the versioned tables that persist between job runs, such as the ledger and the running totals."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.sinks.versioned import VersionedTable


def stored_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current snapshot of a versioned table, for inspection or export as plain Parquet."""
    return VersionedTable.open(spark, table_dir).read()


def unused_table_folders(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the folders that a versioned table's latest version doesn't reference, without deleting them."""
    folders = VersionedTable.open(spark, table_dir).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
