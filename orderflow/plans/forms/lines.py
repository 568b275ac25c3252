"""Parsing, validation and aggregation of order lines from product-list forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.numbers import multiply_exact, total
from orderflow.operators import product_lines
from orderflow.operators.master_data import get_carton_sizes
from orderflow.operators.matrix import CARTON
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.orders import order_type
from orderflow.operators.skew import skew_join
from orderflow.sinks.tables import replace_table
from orderflow.sources.tables import read_spread, read_table
from orderflow.storage import resolve_job_dir


def parse_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each form row's product cell into one row per item, without validation.

    Lines are keyed by the form's ``row_id`` and their ``pos`` in the cell. Price and quantity are returned both as raw
    text and as numbers, which are null if the text isn't numeric. Totals and other non-item fragments are dropped.
    """
    return product_lines.parse_lines(
        read_spread(spark, data_dir, "list_submissions")
    ).select(
        "row_id",
        "pos",
        "item_name",
        "raw_code",
        "attribute_count",
        "price_text",
        "quantity_text",
        "uom",
        "unit_price",
        "quantity",
    )


def product_line_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid product lines with their reject reason, so that they don't fail a run.

    Each line gets the first matching reason: ``bad_outlet`` (the outlet doesn't start with two ids), ``bad_attributes``
    (more than price, quantity and unit), ``bad_price`` or ``bad_quantity``. Writes the table ``product_line_rejects``.
    """
    validated = product_lines.validate_lines(
        read_spread(spark, data_dir, "list_submissions")
    )
    rejects = validated.dropna(subset="reject_reason").select(
        "row_id", "pos", "workbook", "sheet", "submission_id", "piece", "reject_reason"
    )
    return replace_table(
        rejects.hint("rebalance"),
        f"{resolve_job_dir(spark, output_dir)}/product_line_rejects",
    )


def accepted_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of valid order lines, each assigned to a frozen or dry order by its form's profile.

    Each row is one valid product line, with its PO number, outlet ids, cleaned item code, amount and delivery date.
    Every ingested version of a submission is included, whether or not it was imported.
    """
    return product_lines.get_valid_lines(
        read_spread(spark, data_dir, "list_submissions")
    ).select(
        "row_id",
        "pos",
        "workbook",
        "sheet",
        "profile",
        "submission_id",
        "po_no",
        "bill_to",
        "ship_to",
        "item_code",
        "item_name",
        "uom",
        "quantity",
        "unit_price",
        "amount",
        "delivery_day",
    )


def purchase_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per purchase order, with counts and amount from its submission's latest version.

    Imported orders are included. ``item_count`` counts distinct item codes, and ``line_count`` all valid lines.
    """
    header_columns = (
        "po_no",
        "row_id",
        "submitted_at",
        "profile",
        "bill_to",
        "ship_to",
        "delivery_day",
    )
    # The lines are already partitioned by submission_id, so including it in the grouping key avoids a second shuffle.
    return (
        product_lines.get_latest_valid_lines(
            read_table(spark, data_dir, "list_submissions"), "submitted_at"
        )
        .groupBy("submission_id", *header_columns, order_type().alias("type"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("item_code").alias("item_count"),
            F.sum("amount").alias("amount"),
        )
        .drop("submission_id")
    )


def delivery_pick_list(
    spark: SparkSession, data_dir: str, *, organization_id: int = ORGANIZATION_ID
) -> DataFrame:
    """Build the daily pick list for the cold (F) and dry (D) stores, in loose units.

    Returns one row per delivery date, store and item, from the latest version of each submission. Cartons are converted
    using the item master's carton size. Lines with an unconvertible unit add no quantity and are counted in
    ``unconverted_lines``.
    """
    carton_sizes = get_carton_sizes(
        read_table(spark, data_dir, "item_master"), organization_id
    )
    lines = product_lines.get_latest_valid_lines(
        read_table(spark, data_dir, "list_submissions")
    )
    uom, quantity = F.col("uom"), F.col("quantity")
    loose_qty = F.when(uom == F.col("primary_uom"), quantity).when(
        uom == CARTON, multiply_exact(quantity, "per_carton")
    )
    return (
        skew_join(lines, carton_sizes, "item_code", "left")
        .groupBy("delivery_day", F.right("po_no", F.lit(1)).alias("store"), "item_code")
        .agg(
            total(loose_qty).alias("loose_qty"),
            F.count("*").alias("line_count"),
            F.count_if(loose_qty.isNull()).alias("unconverted_lines"),
            F.count_distinct("ship_to").alias("outlet_count"),
        )
    )


def form_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each form, item and unit from past orders.

    Returns one row per sheet, item, unit and consecutive run of orders at the same price, numbered by ``version``. Each
    period ends where the next begins, and the current one has a null ``valid_to``. Late-arriving rows are ordered by
    their submission time.
    """
    item_keys = ["workbook", "sheet", "item_code", "uom"]
    sort_keys = ["submitted_at", "row_id", "pos"]
    lines = product_lines.get_valid_lines(
        read_spread(spark, data_dir, "list_submissions")
    )
    prices = lines.dropna(subset=["uom", "submitted_at"]).select(
        *item_keys, *sort_keys, "unit_price"
    )
    price = F.col("unit_price")
    is_price_change = ~price.eqNullSafe(F.col("previous_price"))
    versioned = (
        OrderedGroups.of(prices, item_keys, sort_keys)
        .with_previous("previous_price", price)
        .with_running("own_version", F.sum, is_price_change.cast("int"))
        .rows
    )
    # A line that changes the price is also emitted for the previous version, to set that version's valid_to.
    line_version = F.col("own_version")
    submitted_at = F.col("submitted_at")
    versions = F.when(
        is_price_change & (line_version > 1), F.array(line_version - 1, line_version)
    ).otherwise(F.array(line_version))
    is_line_version = F.col("version") == line_version
    return (
        versioned.withColumn("version", F.explode(versions.cast("array<int>")))
        .groupBy(*item_keys, "version")
        .agg(
            F.min(F.when(is_line_version, price)).alias("unit_price"),
            F.min(submitted_at).alias("valid_from"),
            F.min(F.when(~is_line_version, submitted_at)).alias("valid_to"),
            F.count_if(is_line_version).alias("line_count"),
        )
    )
