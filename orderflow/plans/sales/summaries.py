"""Sales aggregations by month, brand, sales rep and customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.dates import truncate_to_month
from orderflow.functions.numbers import safe_divide, total
from orderflow.operators import sales
from orderflow.operators.rows import select_with_computed
from orderflow.sources.tables import ErpTables
from orderflow.storage import materialize


def sales_rollup(
    spark: SparkSession, data_dir: str, *, organization_id: int = ORGANIZATION_ID
) -> DataFrame:
    """Roll up sales by month, brand and sales rep, with subtotals. ``depth`` is a row's number of grouping columns.

    Depth 0 is the grand total. Each row has the amount, the loose quantity and exact distinct counts of invoices and
    accounts. Sales with a null brand or sales rep name form their own group.
    """
    facts = _load_monthly_facts(spark, data_dir, organization_id)
    levels = ["invoice_month", "brand", "sales_rep"]
    sum_exprs = [total("amount").alias("amount"), total("loose_qty").alias("loose_qty")]
    # An invoice has one month and one account, so flagging its first row (overall and per brand) makes invoice
    # counts additive. The rollup can then use rows pre-aggregated by account instead of expanding every line.
    invoice_window = Window.partitionBy("invoice_id").orderBy("brand")
    row_number = F.row_number().over(invoice_window)
    first_row_flags = {
        "once_per_rep": F.lit(True),
        "once_per_brand": row_number == F.rank().over(invoice_window),
        "once": row_number == 1,
    }
    account_totals = (
        facts.groupBy(*levels, "account_id", "invoice_id")
        .agg(*sum_exprs)
        .withColumns(first_row_flags)
        .groupBy(*levels, "account_id")
        .agg(*sum_exprs, *(F.count_if(name).alias(name) for name in first_row_flags))
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    invoice_count = F.when(depth == 3, F.sum("once_per_rep")).when(
        depth == 2, F.sum("once_per_brand")
    )
    rolled_up = account_totals.rollup(*levels).agg(
        depth.alias("depth"),
        *sum_exprs,
        invoice_count.otherwise(F.sum("once")).alias("invoice_count"),
        F.count_distinct("account_id").alias("account_count"),
    )
    return rolled_up.select(
        "depth", *levels, "amount", "loose_qty", "invoice_count", "account_count"
    )


def top_customers_per_brand(
    spark: SparkSession,
    data_dir: str,
    *,
    organization_id: int = ORGANIZATION_ID,
    places: int = 10
) -> DataFrame:
    """Return each brand's top accounts per month, with their share of brand sales and previous month's amount.

    One row per month, brand and rank (``place``), up to ``places``. Ties in sales amount are broken by the lower
    account ID.
    """
    group_keys = ["invoice_month", "brand"]
    facts = _load_monthly_facts(spark, data_dir, organization_id).dropna(subset="brand")
    account_totals = materialize(
        facts.groupBy(*group_keys, "account_id").agg(total("amount").alias("amount"))
    )
    # Spark applies the row number limit within each task before the shuffle, so no task sorts an entire brand.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("amount"), "account_id")
    )
    top_accounts = account_totals.withColumn("place", rank).filter(
        F.col("place") <= places
    )
    brand_totals = account_totals.groupBy(*group_keys).agg(
        F.sum("amount").alias("brand_amount")
    )
    previous_totals = select_with_computed(
        account_totals,
        "brand",
        "account_id",
        invoice_month=F.add_months("invoice_month", 1),
        before=F.col("amount"),
    )
    return select_with_computed(
        top_accounts.join(brand_totals, group_keys).join(
            previous_totals, [*group_keys, "account_id"], "left"
        ),
        *group_keys,
        "place",
        "account_id",
        "amount",
        share=safe_divide(F.col("amount"), F.col("brand_amount")),
        previous_amount=F.coalesce("before", F.lit(0)),
    )


def month_to_date_sales(
    spark: SparkSession, data_dir: str, *, organization_id: int = ORGANIZATION_ID
) -> DataFrame:
    """Return each brand's daily sales with a running total, filling days without sales with zero.

    One row per brand and calendar day of each month in which the brand had sales. ``month_to_date`` resets every
    month.
    """
    daily_totals = (
        _load_monthly_facts(spark, data_dir, organization_id)
        .groupBy("brand", "invoice_month", F.to_date("invoice_date").alias("day"))
        .agg(total("amount").alias("amount"))
    )
    amounts_by_day = F.map_from_entries(F.collect_list(F.struct("day", "amount")))
    gap_filled = (
        daily_totals.groupBy("brand", "invoice_month")
        .agg(amounts_by_day.alias("amounts"))
        .withColumn(
            "sales_day",
            F.explode(F.sequence("invoice_month", F.last_day("invoice_month"))),
        )
        .withColumn(
            "amount", F.coalesce(F.try_element_at("amounts", "sales_day"), F.lit(0))
        )
    )
    mtd_window = Window.partitionBy("brand", "invoice_month").orderBy("sales_day")
    return select_with_computed(
        gap_filled,
        "brand",
        "sales_day",
        "amount",
        month_to_date=F.sum("amount").over(mtd_window),
    )


def _load_monthly_facts(
    spark: SparkSession, data_dir: str, organization_id: int
) -> DataFrame:
    facts = sales.build_sales_facts(ErpTables.read(spark, data_dir), organization_id)
    return facts.withColumn("invoice_month", truncate_to_month("invoice_date"))
