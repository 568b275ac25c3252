"""Order quantity analysis: fill rates, return rates and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.numbers import QUANTITY_SUM_TYPE, safe_divide, total
from orderflow.operators.demand import get_lines_with_item_code, purchases
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.skew import skew_join
from orderflow.sources.tables import read_table

_ITEM_KEY = ["item_code", "order_uom"]


def fill_and_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill and return rates per item and unit of measure, excluding open lines.

    ``fill_rate`` is invoiced / ordered, and ``return_rate`` is returned / invoiced. ``short_lines`` counts the
    lines that were partially delivered or cancelled.
    """
    lines = get_lines_with_item_code(read_table(spark, data_dir, "order_lines"))
    ordered = F.col("ordered_quantity")
    invoiced = F.col("invoiced_quantity")
    return (
        lines.dropna(subset=["ordered_quantity", "invoiced_quantity"])
        .groupBy(*_ITEM_KEY)
        .agg(
            total(F.when(ordered > 0, ordered), QUANTITY_SUM_TYPE).alias("ordered_qty"),
            total(F.when(ordered > 0, invoiced), QUANTITY_SUM_TYPE).alias(
                "invoiced_qty"
            ),
            total(F.when(ordered < 0, -invoiced), QUANTITY_SUM_TYPE).alias(
                "returned_qty"
            ),
            F.count_if((ordered > 0) & (invoiced < ordered)).alias("short_lines"),
        )
        .withColumn(
            "fill_rate", safe_divide(F.col("invoiced_qty"), F.col("ordered_qty"))
        )
        .withColumn(
            "return_rate", safe_divide(F.col("returned_qty"), F.col("invoiced_qty"))
        )
    )


def unusual_quantities(
    spark: SparkSession, data_dir: str, *, factor: int = 10, min_lines: int = 20
) -> DataFrame:
    """Find likely data entry errors: lines that order at least ``factor`` times the median for their item and unit.

    Items with fewer than ``min_lines`` lines have no reliable baseline and are skipped. The exact lower median is
    computed from a histogram of quantities, so a hot item's lines are never collected into a single task.
    """
    lines = purchases(read_table(spark, data_dir, "order_lines")).dropna(
        subset="order_uom"
    )
    histogram = OrderedGroups.of(
        lines.groupBy(*_ITEM_KEY, "ordered_quantity").count(),
        _ITEM_KEY,
        ["ordered_quantity"],
    )
    line_counts = (
        histogram.rows.groupBy(*_ITEM_KEY)
        .agg(F.sum("count").alias("lines"))
        .filter(F.col("lines") >= min_lines)
    )
    medians = (
        skew_join(
            histogram.with_running("lines_so_far", F.sum, F.col("count")).rows,
            line_counts,
            _ITEM_KEY,
        )
        .filter("2 * lines_so_far >= lines")
        .groupBy(*_ITEM_KEY)
        .agg(F.min("ordered_quantity").alias("median_quantity"))
    )
    return (
        skew_join(lines, medians, _ITEM_KEY)
        .filter(F.col("ordered_quantity") >= F.col("median_quantity") * factor)
        .select("line_id", *_ITEM_KEY, "ordered_quantity", "median_quantity")
    )
