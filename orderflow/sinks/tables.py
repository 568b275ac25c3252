"""Helpers for plain Parquet tables that are overwritten on rerun, either in full or by partition."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.storage import Location, materialize


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path``, overwriting any existing table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table and read it back, so downstream actions don't recompute ``df``."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def check_table_owner(spark: SparkSession, path: str, owner: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and was not published by ``owner``."""
    table_dir = Location(spark, path)
    if table_dir.exists() and not (table_dir / f"_WRITTEN_BY_{owner}").exists():
        raise FileExistsError(
            f"{path} was not written by {owner}, which therefore won't replace it."
        )


def publish_table(df: DataFrame, path: str, owner: str) -> DataFrame:
    """Publish a table that downstream jobs consume, and read it back like ``replace_table``.

    The data is staged and moved into place only once complete. The previous version is archived in ``_replaced``.
    """
    spark, (parent_dir, _, table_name), version = (
        df.sparkSession,
        path.rpartition("/"),
        uuid.uuid4().hex,
    )
    table_dir = Location(spark, path)
    staging_dir = Location(spark, f"{parent_dir}/_drafts/{version}-{table_name}")
    df.write.parquet(staging_dir.path)
    (staging_dir / f"_WRITTEN_BY_{owner}").create()
    check_table_owner(spark, path, owner)
    if table_dir.exists():
        table_dir.move_to(
            Location(spark, f"{parent_dir}/_replaced/{version}-{table_name}")
        )
    staging_dir.move_to(table_dir)
    return spark.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, covered: Sequence[date] = ()
) -> None:
    """Overwrite the date partitions present in ``df``, leaving the others unchanged.

    An existing partition that is listed in ``covered`` but has no rows in ``df`` is overwritten with an empty one.
    """
    existing_dates = list_partition_dates(
        df.sparkSession, path, partition_col
    ).intersection(covered)
    if existing_dates:
        df = materialize(df)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)
    if existing_dates:
        written_dates = {
            day for (day,) in df.select(partition_col).distinct().collect()
        }
        for day in existing_dates - written_dates:
            write_table(
                df.drop(partition_col).limit(0), f"{path}/{partition_col}={day}"
            )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    dates: Sequence[date],
) -> DataFrame:
    """Read the given date partitions without accessing files in any others. Missing partitions yield no rows."""
    partition_paths = [
        f"{path}/{partition_col}={day}"
        for day in list_partition_dates(spark, path, partition_col).intersection(dates)
    ]
    if not partition_paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(*schema.names)
    )


def list_partition_dates(
    spark: SparkSession, path: str, partition_col: str
) -> set[date]:
    """Return the dates of the existing partitions. A partition directory appears only once it is fully written."""
    return {
        date.fromisoformat(name.removeprefix(f"{partition_col}="))
        for name in Location(spark, path).names()
    }
