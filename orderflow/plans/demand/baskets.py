"""Market basket analysis: which items are ordered together, and by which outlets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import format_year_month
from orderflow.operators.demand import (
    get_lines_with_item_code,
    get_dated_purchases,
    purchases,
)
from orderflow.operators.heavy_hitters import find_heavy_hitters
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import get_full_parallelism, skew_join
from orderflow.sinks.tables import empty_table, replace_table
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine frequent itemsets of two or more items, for designing order forms and picking routes.

    Returns one row per itemset found in at least ``min_baskets`` orders and ``min_share`` of all orders, excluding
    returns. Parallel FP-growth finds itemsets of any size without enumerating the pairs within each order.
    """
    lines = purchases(read_table(spark, data_dir, "order_lines"))
    basket_items = materialize(lines.select("header_id", "item_code").distinct())
    basket_count = basket_items.select("header_id").distinct().count()
    min_count = max(min_baskets, math.ceil(min_share * basket_count))
    if min_count > basket_count:
        return empty_table(
            spark, "item_set string, set_size int, basket_count bigint, support double"
        )

    # Only frequent items can be in a frequent itemset, and keeping only those bounds the basket size.
    frequent_items = (
        basket_items.groupBy("item_code").count().filter(F.col("count") >= min_count)
    )
    items_with_counts = skew_join(basket_items, frequent_items, "item_code", "left")
    items = F.collect_list(F.when(F.isnotnull("count"), F.col("item_code")))
    baskets = materialize(
        items_with_counts.groupBy("header_id").agg(items.alias("items"))
    )
    # FPGrowth converts minSupport back to a count by rounding up, so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=get_full_parallelism(baskets),
    )
    return select_with_computed(
        fp_growth.fit(baskets).freqItemsets.filter("size(items) > 1"),
        item_set=F.array_join(F.sort_array("items"), ", "),
        set_size=F.size("items"),
        basket_count=F.col("freq"),
        support=F.col("freq") / basket_count,
    )


def approx_heavy_items(
    spark: SparkSession,
    data_dir: str,
    *,
    share: Fraction = Fraction(1, 5000),
    error: Fraction = Fraction(1, 20000),
) -> DataFrame:
    """Find (outlet, item) pairs with at least ``share`` of all order lines, as candidates for standing orders.

    ``line_estimate`` underestimates the true count by at most ``error`` times ``total_lines``.
    """
    pairs = (
        get_lines_with_item_code(read_table(spark, data_dir, "order_lines"))
        .select("ship_to_org_id", "item_code")
        .dropna()
    )
    return find_heavy_hitters(pairs, share, error).toDF(
        "ship_to_org_id", "item_code", "line_estimate", "total_lines"
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct outlets that order each item, per month and over ``all`` months.

    Writes one HyperLogLog sketch per item and month to ``item_reach`` and computes the result from those sketches.
    """
    lines = get_dated_purchases(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "order_headers"),
    )
    sketches = (
        lines.dropna(subset="ship_to_org_id")
        .groupBy("item_code", format_year_month("ordered_at").alias("period"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("ship_to_org_id", _HLL_PRECISION).alias("outlets"),
        )
    )
    stored_sketches = replace_table(
        sketches, f"{resolve_job_dir(spark, output_dir)}/item_reach"
    )
    monthly_reach = stored_sketches.withColumn(
        "outlet_estimate", F.hll_sketch_estimate("outlets")
    ).drop("outlets")
    return monthly_reach.unionByName(_merge_reach_sketches(stored_sketches, "all"))


def item_reach_between(
    spark: SparkSession, sketch_dir: str, *, first_month: str, last_month: str
) -> DataFrame:
    """Estimate each item's reach over a range of months (yyyy-MM), using only the stored ``item_reach`` sketches."""
    sketches = spark.read.parquet(sketch_dir).filter(
        F.col("period").between(first_month, last_month)
    )
    return _merge_reach_sketches(sketches, f"{first_month}/{last_month}")


def _merge_reach_sketches(sketches: DataFrame, period: str) -> DataFrame:
    return sketches.groupBy("item_code", F.lit(period).alias("period")).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("outlets")).alias("outlet_estimate"),
    )
