"""Streaming aggregates that are updated when late data arrives."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.dates import (
    truncate_to_hour,
    format_year_month,
    seconds_between,
)
from orderflow.functions.numbers import total
from orderflow.operators import sales
from orderflow.operators.master_data import get_ship_to_sites
from orderflow.operators.rows import select_with_computed
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.tables import ErpTables
from orderflow.storage import resolve_job_dir, materialize
from orderflow.streaming.arrivals import read_table_stream
from orderflow.streaming.increments import merge_stream


def stream_hourly_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    late_after_seconds: int = 3600,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count total and late-arriving form rows per workbook and submission hour in ``hourly_submissions``.

    A row without a submission time falls back to the hour of its ``fetched_at``.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    submitted_at = F.col("submitted_at")
    fetched_at = F.col("fetched_at")

    def prune_columns(forms: DataFrame) -> DataFrame:
        return forms.select("row_id", "workbook", submitted_at, fetched_at)

    replay_dir = f"{output_dir}/replays/hourly_submissions"
    rows = select_with_computed(
        read_table_stream(
            spark,
            data_dir,
            "list_submissions",
            landing_dir,
            replay_dir,
            needed=prune_columns,
        ),
        "workbook",
        hour_start=truncate_to_hour(F.coalesce(submitted_at, fetched_at)),
        row_count=F.lit(1).cast("bigint"),
        late_count=(
            seconds_between(submitted_at, fetched_at) > late_after_seconds
        ).cast("bigint"),
        last_fetched_at=fetched_at,
    )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("workbook", "hour_start").agg(
            F.sum("row_count").alias("row_count"),
            total("late_count", "bigint").alias("late_count"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    table = VersionedTable(
        spark,
        f"{output_dir}/hourly_submissions",
        rows.schema,
        format_year_month("hour_start"),
    )
    return merge_stream(rows, table, aggregate_counts, poll_seconds)


def stream_sales_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    organization_id: int = ORGANIZATION_ID,
) -> DataFrame:
    """Update sales per invoice date and brand in ``daily_sales`` as invoice lines are posted, however late.

    The other ERP tables are read once at startup, so the job processes the available data and then stops.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    erp = ErpTables.read(spark, data_dir)
    sites = materialize(
        get_ship_to_sites(erp.master_records, may_broadcast=erp.are_small)
    )

    def build_facts(lines: DataFrame) -> DataFrame:
        facts = sales.build_sales_facts(
            sales.prefilter_by_invoice_lines(replace(erp, invoice_lines=lines)),
            organization_id,
            sites=sites,
        )
        return facts.withColumns(
            {"sales_day": F.to_date("invoice_date"), "fact_count": F.lit(1)}
        )

    def aggregate_sales(totals: DataFrame) -> DataFrame:
        return totals.groupBy("sales_day", "brand").agg(
            F.sum("fact_count").alias("fact_count"),
            total("amount").alias("amount"),
            total("loose_qty").alias("loose_qty"),
        )

    schema = "sales_day date, brand string, fact_count bigint, amount decimal(38,8), loose_qty decimal(38,8)"
    table = VersionedTable(
        spark, f"{output_dir}/daily_sales", schema, format_year_month("sales_day")
    )
    invoice_lines = read_table_stream(
        spark,
        data_dir,
        "invoice_lines",
        landing_dir,
        f"{output_dir}/replays/daily_sales",
    )
    return merge_stream(invoice_lines, table, aggregate_sales, prepare=build_facts)
