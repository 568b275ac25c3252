"""Read and write intake run output, partitioned by run date and batch id."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.layouts import Layout
from orderflow.operators.rows import select_with_computed, union_all
from orderflow.sinks.tables import empty_table, write_table
from orderflow.storage import Location

# Product lines populate row_id, pos and piece. Matrix cells populate header and bad_value.
_QUARANTINE_SCHEMA = """
    workbook string, sheet string, submission_id string, outlet string, row_id bigint, pos int, piece string,
    header string, bad_value string, reject_reason string"""


def default_batch_id(job_name: str, selected_inputs: Sequence[str] = ()) -> str:
    """Return a deterministic batch id that is stable across reruns but differs for other sheets or sources."""
    if not selected_inputs:
        return job_name
    return f"{job_name}-{hashlib.sha256(repr(sorted(set(selected_inputs))).encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class Batch:
    """The output partitions of one run, at ``<output_dir>/<table>/run_date=<date>/batch_id=<id>``.

    A rerun overwrites only these partitions, so earlier batches remain as the archive.
    """

    output_dir: str
    run_date: date
    batch_id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.batch_id):
            raise ValueError(
                f"A batch id has only letters, digits, '_' and '-', unlike {self.batch_id!r}"
            )

    def folder(self, table: str) -> str:
        """Return the path of this run's partition of ``table``."""
        return f"{self.output_dir}/{table}/run_date={self.run_date.isoformat()}/batch_id={self.batch_id}"

    def quarantine_rejects(self, lines: DataFrame) -> DataFrame:
        """Write lines that have a ``reject_reason`` to the ``quarantine`` table and return the valid lines.

        ``lines`` is evaluated once for each output, so materialize it first if it is expensive to compute.
        """
        schema_template = empty_table(lines.sparkSession, _QUARANTINE_SCHEMA)
        rejects = union_all(
            [schema_template, lines.filter(F.isnotnull("reject_reason"))]
        )
        self.report("quarantine", rejects.select(*schema_template.columns))
        return lines.filter(F.isnull("reject_reason"))

    def report(self, table: str, df: DataFrame) -> None:
        """Write a report table for this run. It is written even when empty, to show that the check ran."""
        write_table(df.hint("rebalance"), self.folder(table))

    def hand_off(
        self,
        table: str,
        lines: DataFrame,
        layout: Layout,
        order: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write the materialized ``lines`` in the importer's layout and sort order, and return them in that layout.

        An empty batch creates no partition, but does overwrite the output of an earlier attempt of the same run.
        If ``order`` is empty, the lines are written without sorting.
        """
        if (
            Location(lines.sparkSession, self.folder(table)).exists()
            or not lines.isEmpty()
        ):
            sorted_lines = lines.orderBy(*order) if order else lines
            write_table(
                select_with_computed(sorted_lines, **layout),
                self.folder(table),
                partition_by,
            )
        return select_with_computed(lines, **layout)


def read_archive(
    spark: SparkSession, output_dir: str, table: str, columns: str
) -> DataFrame:
    """Read all batches of a table, returning ``columns`` (a DDL schema string) plus ``run_date`` and ``batch_id``."""
    schema = f"{columns}, run_date date, batch_id string"
    path = f"{output_dir}/{table}"
    return (
        spark.read.schema(schema).parquet(path)
        if Location(spark, path).exists()
        else empty_table(spark, schema)
    )
