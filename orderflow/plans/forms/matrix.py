"""Unpivoting, compaction and data quality checks for quantity-matrix forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.numbers import (
    QUANTITY_TYPE,
    QUANTITY_SUM_TYPE,
    multiply_exact,
    total,
)
from orderflow.operators import matrix
from orderflow.operators.master_data import get_carton_sizes
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import skew_join
from orderflow.sinks.tables import replace_table
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize


def unpivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide form rows into one row per filled item cell, merging outlet columns and dropping duplicates.

    A non-numeric cell has its text in ``bad_value`` instead of a ``quantity``. Re-ingested rows are deduplicated, but
    both versions of an edited cell are kept.
    """
    return matrix.get_distinct_cells(read_table(spark, data_dir, "matrix_submissions"))


def matrix_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the forms' column headers into a price list of items, codes, units and prices.

    Returns one row per distinct item header. The intake applies ``uom`` and ``unit_price`` to cells in that column.
    """
    headers = read_table(spark, data_dir, "matrix_submissions").select(
        F.explode("cells.header").alias("header")
    )
    return matrix.parse_item_headers(
        headers.filter(~matrix.is_outlet_column(F.col("header"))).distinct()
    ).select(
        "header",
        "item_group",
        "item_name",
        "item_code",
        "selector",
        "loose_uom",
        "price_ea",
        "price_ct",
        "uom",
        "unit_price",
    )


def matrix_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each form column is filled, and flag always-empty columns that can be dropped from the form.

    Returns one row per workbook, sheet and header. Any text counts as filled, including a zero or a space.
    """
    usage = matrix.compute_column_usage(
        read_table(spark, data_dir, "matrix_submissions")
    )
    return usage.withColumn("is_empty", F.col("filled_count") == 0)


def compact_matrix_forms(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of ``matrix_submissions.parquet`` without the always-empty columns.

    Every intake produces the same lines from the copy. Returns each sheet's row count and the maximum number of
    columns retained in any row.
    """
    compacted = matrix.drop_empty_columns(
        read_table(spark, data_dir, "matrix_submissions")
    )
    written = replace_table(
        compacted,
        f"{resolve_job_dir(spark, output_dir)}/compact_forms/matrix_submissions.parquet",
    )
    return written.groupBy("workbook", "sheet").agg(
        F.count("*").alias("form_rows"), F.max(F.size("cells")).alias("columns_kept")
    )


def matrix_cell_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine non-numeric item cells with their item code, so that staff can confirm the quantity.

    Writes the table ``matrix_cell_rejects``.
    """
    cells = matrix.get_distinct_cells(read_table(spark, data_dir, "matrix_submissions"))
    rejects = matrix.order_lines(cells).dropna(subset="reject_reason")
    columns = (
        "workbook",
        "sheet",
        "submission_id",
        "outlet",
        "item_code",
        "uom",
        "bad_value",
        "reject_reason",
    )
    return replace_table(
        rejects.select(*columns),
        f"{resolve_job_dir(spark, output_dir)}/matrix_cell_rejects",
    )


def matrix_doubled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that the intake over-orders because a customer edited the form.

    The intake keeps every distinct version of a cell, so an edit adds a line instead of replacing one, and a
    cleared cell is still ordered. ``wanted_quantity`` is the quantity in the submission's latest version.
    """
    forms = read_table(spark, data_dir, "matrix_submissions")
    submission_keys = ["workbook", "sheet", "submission_id"]
    cells = matrix.explode_filled_cells(forms, "fetched_at").dropna(subset="quantity")
    lines = cells.groupBy(*cells.drop("fetched_at").columns).agg(
        F.max("fetched_at").alias("last_seen_at")
    )
    latest_fetches = forms.groupBy(*submission_keys).agg(
        F.max("fetched_at").alias("last_landed_at")
    )
    latest_quantity = F.when(
        F.col("last_seen_at") == F.col("last_landed_at"), F.col("quantity")
    )
    return (
        skew_join(lines, latest_fetches, submission_keys, may_broadcast=False)
        .groupBy(*submission_keys, "header")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity", QUANTITY_SUM_TYPE).alias("ordered_quantity"),
            total(latest_quantity, QUANTITY_SUM_TYPE).alias("wanted_quantity"),
        )
        .filter("ordered_quantity > wanted_quantity")
    )


def underpriced_cartons(
    spark: SparkSession, data_dir: str, *, organization_id: int = ORGANIZATION_ID
) -> DataFrame:
    """Find form columns that charge the loose-unit price for a whole carton because the header has no carton price.

    Returns one row per sheet and affected column that has orders. ``undercharged_amount`` is the value of the unbilled
    units at the loose price, or null if the item master has no carton size for the item.
    """
    cells = matrix.get_distinct_cells(
        read_table(spark, data_dir, "matrix_submissions")
    ).filter("quantity > 0")
    column_totals = cells.groupBy("workbook", "sheet", "header").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").try_cast(QUANTITY_TYPE).alias("cartons"),
    )
    has_only_loose_price = F.isnull("price_ct") & F.isnotnull("price_ea")
    is_sold_by_carton = (F.col("uom") == matrix.CARTON) & (
        F.col("loose_uom") != matrix.CARTON
    )
    underpriced = matrix.parse_item_headers(materialize(column_totals)).filter(
        is_sold_by_carton & has_only_loose_price
    )

    carton_sizes = get_carton_sizes(
        read_table(spark, data_dir, "item_master"), organization_id
    )
    unbilled_units = (F.col("cartons") * (F.col("per_carton") - 1)).try_cast(
        QUANTITY_TYPE
    )
    return select_with_computed(
        skew_join(underpriced, carton_sizes, "item_code", "left"),
        "workbook",
        "sheet",
        "header",
        "item_code",
        "line_count",
        "cartons",
        "unit_price",
        "per_carton",
        undercharged_amount=multiply_exact(unbilled_units, "unit_price"),
    )
