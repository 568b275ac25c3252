"""The sales fact table, and monthly totals updated incrementally with late-arriving invoice lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.dates import truncate_to_month
from orderflow.functions.numbers import total
from orderflow.operators import sales
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import filter_by_keys
from orderflow.sinks.tables import replace_table
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.tables import ErpTables
from orderflow.storage import resolve_job_dir, materialize

_TOTALS_KEY = ("invoice_month", "site_use_id", "item_id")


def invoiced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to the order line it bills, matching on the invoice's free-text order number.

    One row per invoice line whose invoice, order line and order header exist and whose invoice references that order.
    Spaces and leading zeros in the number are ignored. A number with any other non-digit character matches no order.
    """
    return sales.get_billed_lines(ErpTables.read(spark, data_dir)).select(
        "invoice_line_id",
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "ship_to_site_use_id",
        "creation_date",
        "item_id",
        "description",
        "header_id",
        "salesrep_id",
        "line_id",
        "ship_to_org_id",
        "ordered_item",
        "order_uom",
        "invoiced_quantity",
        "unit_selling_price",
    )


def sales_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    organization_id: int = ORGANIZATION_ID,
) -> DataFrame:
    """Build the fact table for all months and items, with quantities in loose units and in cartons.

    One row per billed line and item conversion rate. Excludes free goods, lines without an invoiced quantity and lines
    with an unknown customer, sales rep or item; ``sales_exclusion_audit`` counts these exclusions. Overwrites the
    ``sales_facts`` table, which is partitioned by invoice month.
    """
    facts = select_with_computed(
        sales.build_sales_facts(ErpTables.read(spark, data_dir), organization_id),
        "invoice_line_id",
        "rate_pos",
        "line_id",
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "creation_date",
        "site_use_id",
        "account_id",
        "ship_to_org_id",
        "customer_name",
        "sales_rep",
        "item_id",
        "item_code",
        "ordered_item",
        "item_description",
        "brand",
        "order_uom",
        "primary_uom",
        "conversion_rate",
        "invoiced_quantity",
        "unit_selling_price",
        "amount",
        "loose_qty",
        "carton_qty",
        invoice_month=truncate_to_month("invoice_date"),
    )
    return replace_table(
        facts, f"{resolve_job_dir(spark, output_dir)}/sales_facts", ["invoice_month"]
    ).drop("invoice_month")


def merge_late_invoice_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    organization_id: int = ORGANIZATION_ID,
) -> DataFrame:
    """Incrementally update monthly sales per ship-to and item, including lines posted to already reported months.

    Merges one posting month at a time into the versioned ``monthly_sales`` table, rewriting only the affected invoice
    month partitions. Counted invoice line IDs are tracked, and later runs process all other lines regardless of posting
    date. A line is therefore picked up even if its invoice or order arrives late, and is never double-counted.
    """
    erp = ErpTables.read(spark, data_dir)
    schema = """
        invoice_month date, site_use_id bigint, item_id bigint, fact_count bigint, amount decimal(38,8),
        loose_qty decimal(38,8), late_amount decimal(38,8), last_created_at timestamp_ntz"""
    partition_key = F.col("invoice_month").cast("string")
    table = VersionedTable(
        spark,
        f"{resolve_job_dir(spark, output_dir)}/monthly_sales",
        schema,
        partition_key,
    )
    counted_lines = _load_counted_lines(spark, table)
    last_load_id = table.position() or 0
    if last_load_id:
        new_ids = erp.invoice_lines.select("invoice_line_id").join(
            counted_lines.read(), "invoice_line_id", "left_anti"
        )
        erp = replace(
            erp,
            invoice_lines=filter_by_keys(
                erp.invoice_lines, materialize(new_ids), "invoice_line_id"
            ),
        )
        erp = sales.prefilter_by_invoice_lines(erp)

    invoice_month = truncate_to_month("invoice_date")
    posting_month = truncate_to_month("creation_date")
    facts = select_with_computed(
        sales.build_sales_facts(erp, organization_id),
        "invoice_line_id",
        "rate_pos",
        "site_use_id",
        "item_id",
        "amount",
        "loose_qty",
        invoice_month=invoice_month,
        posting_month=posting_month,
        fact_count=F.lit(1),
        late_amount=F.when(posting_month > invoice_month, F.col("amount")),
        last_created_at=F.col("creation_date"),
    )
    facts = materialize(facts)
    loads = sorted(
        facts.groupBy("posting_month").agg(F.collect_set(partition_key)).collect()
    )
    for load_id, (month, partitions) in enumerate(loads, last_load_id + 1):
        posted_facts = facts.filter(F.col("posting_month") == month)
        counted_lines.append(
            posted_facts.filter("rate_pos = 0").withColumn("load", F.lit(load_id)),
            load_id,
        )
        table.merge(posted_facts, _aggregate_totals, partitions, load_id)
    return table.read()


def _load_counted_lines(spark: SparkSession, totals: VersionedTable) -> VersionedTable:
    """Load the IDs of lines in ``totals``. IDs are written before the merge, so roll back those of a failed load."""
    counted_lines = VersionedTable(
        spark, f"{totals.path}/counted_lines", "invoice_line_id bigint, load int"
    )
    last_load_id = totals.position() or 0
    if counted_lines.has_reached(last_load_id + 1):
        counted_lines.replace(
            counted_lines.read().filter(F.col("load") <= last_load_id), last_load_id
        )
    return counted_lines


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_TOTALS_KEY).agg(
        F.sum("fact_count").alias("fact_count"),
        *(total(name).alias(name) for name in ("amount", "loose_qty", "late_amount")),
        F.max("last_created_at").alias("last_created_at"),
    )
