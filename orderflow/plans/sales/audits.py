"""Audits that explain undercounting and overcounting in the sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.dates import truncate_to_month
from orderflow.functions.numbers import difference, total
from orderflow.operators import sales
from orderflow.operators.master_data import (
    get_organization_items,
    select_master_records,
    get_ship_to_sites,
)
from orderflow.operators.rows import first_per_key, union_all
from orderflow.operators.skew import Lookup
from orderflow.sources.tables import ErpTables
from orderflow.storage import materialize


def sales_exclusion_audit(
    spark: SparkSession, data_dir: str, *, organization_id: int = ORGANIZATION_ID
) -> DataFrame:
    """Count each month's invoice lines by outcome: ``reported``, or the first reason for exclusion from the facts.

    One row per invoice month and ``outcome``. Each line is counted once; lines without an invoice have a null month.
    """
    erp = ErpTables.read(spark, data_dir)
    sites = materialize(
        get_ship_to_sites(erp.master_records, may_broadcast=erp.are_small).select(
            "site_use_id"
        )
    )
    items = get_organization_items(erp.item_master, organization_id).select(
        "item_id", F.size("conversion_rates").alias("rates")
    )
    dimensions = [
        Lookup(
            sites, "site_use_id", via="ship_to_site_use_id", may_broadcast=erp.are_small
        ),
        Lookup(
            select_master_records(erp.master_records, "sales_rep"),
            "sales_rep_id",
            via="salesrep_id",
        ),
        Lookup(items, "item_id"),
    ]
    lines = sales.join_invoice_lookups(
        erp, [*sales.build_order_lookups(erp), *dimensions], "left"
    )
    checks = {
        "no_invoice": F.isnotnull("invoice_date"),
        "no_order_line": F.isnotnull("line_id"),
        "order_mismatch": sales.matches_order_number(),
        "no_customer_site": F.isnotnull("site_use_id"),
        "no_sales_rep": F.isnotnull("sales_rep_id"),
        "no_item": F.isnotnull("rates"),
        "no_conversion": F.col("rates") > 0,
        "no_quantity": sales.has_quantity(),
        "excluded_description": sales.is_charged(),
    }
    failures = (
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in checks.items()
    )
    outcome = F.coalesce(*failures, F.lit("reported")).alias("outcome")
    return lines.groupBy(
        truncate_to_month("invoice_date").alias("invoice_month"), outcome
    ).agg(F.count("*").alias("line_count"))


def sales_fanout_audit(
    spark: SparkSession, data_dir: str, *, organization_id: int = ORGANIZATION_ID
) -> DataFrame:
    """Find order lines duplicated by join fan-out in the reports, and the amount by which each is overstated.

    One row per duplicated order line. ``cause`` is ``invoice_lines`` (multiple invoice lines reference it),
    ``conversions`` (its item has multiple conversion rates) or ``both``.
    """
    # Each invoice line has exactly one fact row for its item's first rate, which avoids a distinct count.
    fact_count = F.count("*")
    invoice_line_count = F.count_if(F.col("rate_pos") == 0)
    cause = (
        F.when(fact_count == invoice_line_count, "invoice_lines")
        .when(invoice_line_count == 1, "conversions")
        .otherwise("both")
    )
    return (
        sales.build_sales_facts(ErpTables.read(spark, data_dir), organization_id)
        .groupBy("line_id")
        .agg(
            fact_count.alias("fact_count"),
            invoice_line_count.alias("invoice_line_count"),
            cause.alias("cause"),
            F.max("amount").alias("line_amount"),
            difference(F.sum("amount"), F.max("amount")).alias("overstated_amount"),
        )
        .filter("fact_count > 1")
    )


def corrected_brand_sales(
    spark: SparkSession, data_dir: str, *, organization_id: int = ORGANIZATION_ID
) -> DataFrame:
    """Compare each brand's reported monthly sales with its sales after deduplicating by order line.

    Each order line is attributed to the month and brand of its earliest invoice line.
    """
    facts = sales.build_sales_facts(ErpTables.read(spark, data_dir), organization_id)
    order_by = ("invoice_date", "invoice_line_id", "rate_pos")
    reported = materialize(facts.select("line_id", *order_by, "brand", "amount"))
    deduplicated = first_per_key(reported, ["line_id"], order_by).withColumnRenamed(
        "amount", "amount_once"
    )
    return (
        union_all([reported, deduplicated])
        .groupBy(truncate_to_month("invoice_date").alias("invoice_month"), "brand")
        .agg(
            total("amount").alias("reported_amount"),
            total("amount_once").alias("corrected_amount"),
            difference(total("amount"), total("amount_once")).alias(
                "overstated_amount"
            ),
        )
    )
