"""Demand data derived from booked order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.skew import salted_join


def get_lines_with_item_code(order_lines: DataFrame) -> DataFrame:
    """Add the space-trimmed ``ordered_item`` as ``item_code`` and drop lines where it is null or empty."""
    return order_lines.withColumn("item_code", F.trim("ordered_item")).filter(
        "item_code <> ''"
    )


def purchases(order_lines: DataFrame) -> DataFrame:
    """Return lines with an item code and a positive quantity, which excludes returns and empty lines."""
    return get_lines_with_item_code(order_lines).filter("ordered_quantity > 0")


def get_dated_purchases(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Add ``ordered_at`` from the order header to each purchase, dropping purchases without a header."""
    order_times = order_headers.select("header_id", "ordered_at")
    return salted_join(
        purchases(order_lines),
        order_times,
        "header_id",
        spread_by=["line_id"],
        how="inner",
    )
