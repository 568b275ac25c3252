"""Sink for batch import outcomes and for alerts on failed batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import format_year_month, truncate_to_month
from orderflow.operators.handoffs import log_stamp
from orderflow.operators.rows import select_with_computed
from orderflow.sinks.tables import replace_partitions
from orderflow.sinks.versioned import VersionedTable
from orderflow.storage import materialize


def record_outcomes(classified_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each batch's ``status`` and ``error_text`` by ``batch_id``, and return the upserted rows.

    Only the affected month partitions of ``import_outcomes`` (a versioned table) and ``import_alerts`` are rewritten.
    """
    log_stamp_col = F.when(F.col("status") == "imported", log_stamp("run_at"))
    dated_df = classified_df.withColumns(
        {"run_date": F.to_date("run_at"), "log_stamp": log_stamp_col}
    )
    outcomes_df = materialize(
        dated_df.select(
            "batch_id", "station", "run_date", "status", "error_text", "log_stamp"
        )
    )
    path = f"{output_dir}/import_outcomes"
    table = VersionedTable(
        classified_df.sparkSession,
        path,
        outcomes_df.schema,
        format_year_month("run_date"),
    )
    affected_months = table.upsert(outcomes_df, "batch_id")

    failed_df = table.read(affected_months).filter("status = 'failed'")
    alerts_df = select_with_computed(
        failed_df,
        "batch_id",
        "station",
        "run_date",
        "error_text",
        run_month=truncate_to_month("run_date"),
    )
    partition_dates = [
        date.fromisoformat(f"{month}-01") for month in affected_months or ()
    ]
    replace_partitions(
        alerts_df, f"{output_dir}/import_alerts", "run_month", partition_dates
    )
    return outcomes_df
