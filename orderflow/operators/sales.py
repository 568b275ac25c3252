"""Build sales facts and report rows from the ERP order, invoice, customer and item tables.

Broadcast joins are never forced. Unless Spark estimates that all tables are small enough to broadcast, they are
prefiltered to the keys a job references, and hot invoice, order, outlet, sales rep and item keys are salted across tasks.
Invoices, orders and customers then always use shuffle joins, which keeps them off the driver.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.numbers import (
    format_report_number,
    multiply_exact,
    safe_divide,
    parse_digits_as_long,
)
from orderflow.functions.text import trim_to_null
from orderflow.operators.master_data import (
    get_organization_items,
    get_sales_reps,
    get_ship_to_sites,
)
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import (
    Lookup,
    prefilter_by_keys,
    join_small_lookups,
    salted_join_chain,
)
from orderflow.sources.tables import ErpTables
from orderflow.storage import materialize

# Invoice lines for free goods have a description like "100% ..." and reference an order line that is already billed.
FREE_GOODS_PREFIX = "100"

# The report's grouping columns, mapped to their SQL expressions over the sales facts.
REPORT_KEYS = {
    "Invoice_Date": "date_format(CAST(creation_date AS date), 'dd-MM-yyyy')",
    "Invoice_Number": "invoice_number",
    "Ship_Code": "ship_to_org_id",
    "Customer_Name": "customer_name",
    "Brands": "brand",
    "ItemCode": "ordered_item",
    "ItemDesc": "item_description",
    "Unit": "conversion_rate",
    "SalesRep": "sales_rep",
}
REPORT_MEASURES = {
    "Sales_Amount": "amount",
    "LOOSEQTY": "loose_qty",
    "CTNQTY": "carton_qty",
}
REPORT_COLUMNS = (*REPORT_KEYS, *REPORT_MEASURES)
REPORT_SCHEMA = """
    Invoice_Date string, Invoice_Number string, Ship_Code bigint, Customer_Name string, Brands string, ItemCode string,
    ItemDesc string, Unit decimal(18,4), SalesRep string, Sales_Amount decimal(38,8), LOOSEQTY decimal(38,8),
    CTNQTY double"""
REPORT_ORDER = ("Invoice_Date", "Invoice_Number")

# Additional grouping keys that are dropped from the output, so some report rows may look like duplicates.
HIDDEN_REPORT_KEYS = (
    "invoiced_quantity",
    "unit_selling_price",
    "order_uom",
    "primary_uom",
    "customer_class",
    "category",
    "attribute1",
    "attribute2",
    "postal_code",
    "address1",
)

COLUMN_PADDING, MAX_COLUMN_WIDTH = 2, 50


def matches_order_number() -> Column:
    """Return whether an invoice's free-text ``order_number_ref`` matches the order's ``order_number``."""
    return parse_digits_as_long(F.trim("order_number_ref")) == F.col("order_number")


def has_quantity() -> Column:
    """Return whether any quantity was invoiced or returned. Null while the order line is open."""
    return F.col("invoiced_quantity") != 0


def is_charged() -> Column:
    """Return whether an invoice line is charged rather than free goods. Null if the description is null."""
    return ~F.col("description").startswith(FREE_GOODS_PREFIX)


def build_order_lookups(erp: ErpTables) -> list[Lookup]:
    """Build the lookups that join an invoice line to its invoice, order line and order header."""
    return [
        Lookup(erp.invoices, "invoice_id", may_broadcast=erp.are_small),
        Lookup(
            erp.order_lines,
            "line_id",
            via="order_line_ref",
            may_broadcast=erp.are_small,
        ),
        Lookup(erp.order_headers, "header_id", may_broadcast=erp.are_small),
    ]


def join_invoice_lookups(
    erp: ErpTables, lookups: Sequence[Lookup], how: str = "inner"
) -> DataFrame:
    """Join the invoice lines to each lookup in order."""
    if erp.are_small:
        return join_small_lookups(erp.invoice_lines, lookups, how)
    return salted_join_chain(erp.invoice_lines, lookups, "invoice_line_id", how)


def get_billed_lines(erp: ErpTables, *extra_lookups: Lookup) -> DataFrame:
    """Join each invoice line to its invoice, order line, order header and any ``extra_lookups``.

    The order number is a post-join check rather than a join key, so duplicate order numbers cause no fan-out.
    """
    return join_invoice_lookups(
        erp, [*build_order_lookups(erp), *extra_lookups]
    ).filter(matches_order_number())


def prefilter_by_invoice_lines(erp: ErpTables) -> ErpTables:
    """Prefilter the order and invoice tables to the keys referenced by ``erp.invoice_lines``.

    Historical rows are then filtered at scan time instead of being shuffled for every load or report.
    """
    if erp.are_small:
        return erp
    invoice_lines = materialize(erp.invoice_lines)
    order_lines = prefilter_by_keys(
        erp.order_lines,
        invoice_lines.selectExpr("order_line_ref AS line_id"),
        "line_id",
    )
    return replace(
        erp,
        invoice_lines=invoice_lines,
        invoices=prefilter_by_keys(erp.invoices, invoice_lines, "invoice_id"),
        order_lines=order_lines,
        order_headers=prefilter_by_keys(erp.order_headers, order_lines, "header_id"),
    )


def build_period_sales_facts(
    erp: ErpTables, period_filter: Column, organization_id: int, item_prefix: str
) -> DataFrame:
    """Build sales facts for the invoices matching ``period_filter``. Cost scales with the size of the period."""
    erp = replace(erp, invoices=erp.invoices.filter(period_filter))
    if not erp.are_small:
        invoice_lines = prefilter_by_keys(erp.invoice_lines, erp.invoices, "invoice_id")
        invoice_lines = prefilter_by_keys(
            invoice_lines,
            _get_items_by_prefix(erp, organization_id, item_prefix),
            "item_id",
        )
        erp = prefilter_by_invoice_lines(replace(erp, invoice_lines=invoice_lines))
    return build_sales_facts(erp, organization_id, item_prefix)


def build_sales_facts(
    erp: ErpTables,
    organization_id: int = ORGANIZATION_ID,
    item_prefix: str = "",
    sites: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per billed line and item conversion rate, with customer, sales rep and quantities.

    Measures come from the order line, so they repeat for each additional invoice line or rate. Only items whose
    code starts with ``item_prefix`` are included. Pass ``sites`` to reuse a precomputed ship-to dimension.
    """
    items = _get_items_by_prefix(erp, organization_id, item_prefix)
    if item_prefix:
        # Semi-join first to keep other items' lines out of the shuffles. The wide item columns are joined last.
        erp = replace(
            erp,
            invoice_lines=join_invoice_lookups(
                erp, [Lookup(items, "item_id")], "left_semi"
            ),
        )
    item_rates = items.select(
        "item_id",
        "item_code",
        "primary_uom",
        trim_to_null("description").alias("item_description"),
        trim_to_null("brand").alias("brand"),
        F.posexplode("conversion_rates").alias("rate_pos", "conversion_rate"),
    )
    sales_reps = get_sales_reps(erp.master_records).withColumn(
        "sales_rep", trim_to_null("sales_rep")
    )
    sites = (
        get_ship_to_sites(erp.master_records, may_broadcast=erp.are_small)
        if sites is None
        else sites
    )
    customers = sites.withColumn("customer_name", trim_to_null("party_name"))
    billed_lines = _join_bill_to_customers(
        erp, customers, Lookup(sales_reps, "salesrep_id"), Lookup(item_rates, "item_id")
    )

    quantity = F.col("invoiced_quantity")
    rate = F.col("conversion_rate")
    is_loose_unit = F.col("order_uom") == F.col("primary_uom")
    return billed_lines.filter(has_quantity() & is_charged()).withColumns(
        {
            "ordered_item": trim_to_null("ordered_item"),
            "amount": multiply_exact(quantity, "unit_selling_price"),
            "loose_qty": F.when(is_loose_unit, quantity).otherwise(
                multiply_exact(quantity, rate)
            ),
            "carton_qty": F.when(is_loose_unit, safe_divide(quantity, rate)).otherwise(
                quantity.cast("double")
            ),
        }
    )


def _get_items_by_prefix(
    erp: ErpTables, organization_id: int, prefix: str
) -> DataFrame:
    items = get_organization_items(erp.item_master, organization_id)
    return items.filter(F.col("item_code").startswith(prefix)) if prefix else items


def _join_bill_to_customers(
    erp: ErpTables, customers: DataFrame, *extra_lookups: Lookup
) -> DataFrame:
    """Return the billed lines enriched with their invoice's customer.

    Joining customers to the invoices avoids shuffling the lines by outlet. For small tables, customers are joined
    later, because Spark can't estimate that they are small and would broadcast the lines instead.
    """
    ship_to_lookup = Lookup(
        customers, "site_use_id", via="ship_to_site_use_id", may_broadcast=erp.are_small
    )
    if erp.are_small:
        return get_billed_lines(erp, ship_to_lookup, *extra_lookups)
    enriched_invoices = materialize(
        salted_join_chain(erp.invoices, [ship_to_lookup], "invoice_id")
    )
    return get_billed_lines(replace(erp, invoices=enriched_invoices), *extra_lookups)


def build_report_rows(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales into the brand owner's twelve report columns, preceded by the ``within`` keys of each report."""
    report_facts = sales.selectExpr(
        *within,
        *(f"{expr} AS {name}" for name, expr in REPORT_KEYS.items()),
        *HIDDEN_REPORT_KEYS,
        *REPORT_MEASURES.values(),
    )
    sums = (F.sum(measure).alias(name) for name, measure in REPORT_MEASURES.items())
    return (
        report_facts.groupBy(*within, *REPORT_KEYS, *HIDDEN_REPORT_KEYS)
        .agg(*sums)
        .drop(*HIDDEN_REPORT_KEYS)
    )


def longest(name: str, data_type: str) -> Column:
    """Return an aggregate expression for the maximum length of a column's formatted values and its name."""
    formatted_value = (
        F.col(name) if data_type == "string" else format_report_number(F.col(name))
    )
    return F.greatest(F.max(F.length(formatted_value)), F.lit(len(name)))


def column_width_for_length(length: Column) -> Column:
    """Return the padded sheet column width for ``length``, capped at ``MAX_COLUMN_WIDTH``."""
    return F.least(length + COLUMN_PADDING, F.lit(MAX_COLUMN_WIDTH))


def compute_column_widths(report: DataFrame) -> DataFrame:
    """Return one row per report column, with the length of its longest value or name and its display width."""
    lengths = report.agg(
        F.array(*(longest(*column) for column in report.dtypes)).alias("lengths")
    )
    max_length = F.col("max_length")
    return select_with_computed(
        lengths.select(F.posexplode("lengths").alias("index", "max_length")),
        column_name=F.get(F.lit(report.columns), "index"),
        column_pos=F.col("index") + 1,
        max_length=max_length,
        width=column_width_for_length(max_length),
    )
