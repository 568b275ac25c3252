"""Column mappings for the importer's 21-column order line format."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.dates import (
    parse_day_first_date,
    format_date,
    parse_iso_date,
    start_of_day_literal,
)
from orderflow.functions.numbers import QUANTITY_TYPE, multiply_exact
from orderflow.operators.orders import order_type, extract_outlet_token

# Ordered mapping of output column names to expressions.
Layout = Mapping[str, Column]

IMPORTER_DATE_FORMAT = "dd/MM/yyyy"

# Storage schemas of the two layouts, used to read batches back.
LIST_LAYOUT_SCHEMA = """
    po_no string, buyer_code string, business_outlet bigint, Supplier string, order_date string,
    supplier_item_code string, item_name string, uom string, quantity_required decimal(18,4),
    quantity_supplier decimal(18,4), weight string, unit_price decimal(18,4), amount_required decimal(38,8),
    amount_supplier decimal(38,8), delivery_date_required string, delivery_date_supplier string,
    specific_request string, purchase_order_date string, remark string, bill_to bigint, type int"""
MATRIX_LAYOUT_SCHEMA = """
    po_no string, buyer_code string, business_outlet bigint, Supplier string, order_date date,
    supplier_item_code string, item_name string, uom string, quantity_required bigint,
    quantity_supplier bigint, weight string, unit_price decimal(18,4), amount_supplier decimal(38,8),
    amount_required decimal(38,8), delivery_date_required string, delivery_date_supplier string,
    specific_request string, purchase_order_date date, remark string, bill_to bigint, order_type int"""


def passthrough_columns(*names: str) -> Layout:
    """Return a layout that passes the given columns through unchanged."""
    return {name: F.col(name) for name in names}


def build_list_layout(supplier: str, order_day: Column) -> Layout:
    """Build the layout for product-list orders, with dates formatted as strings."""
    order_date = format_date(order_day, IMPORTER_DATE_FORMAT)
    delivery_date = format_date("delivery_day", IMPORTER_DATE_FORMAT)
    blank = F.lit("")
    quantity = F.col("quantity")
    amount = F.col("amount")
    remark = F.col("remark")
    return {
        "po_no": F.col("po_no"),
        "buyer_code": blank,
        "business_outlet": F.col("ship_to"),
        "Supplier": F.lit(supplier),
        "order_date": order_date,
        "supplier_item_code": F.col("item_code"),
        "item_name": F.col("item_name"),
        "uom": F.col("uom"),
        "quantity_required": quantity,
        "quantity_supplier": quantity,
        "weight": blank,
        "unit_price": F.col("unit_price"),
        "amount_required": amount,
        "amount_supplier": amount,
        "delivery_date_required": delivery_date,
        "delivery_date_supplier": delivery_date,
        "specific_request": remark,
        "purchase_order_date": order_date,
        "remark": remark,
        "bill_to": F.col("bill_to"),
        "type": F.col("order_type"),
    }


def build_matrix_layout(supplier: str) -> Layout:
    """Build the layout for matrix orders.

    The order date is the submission date and the remark is null. Quantities are truncated to whole units and a null
    price defaults to 0, but the amount still reflects the quantity and price as entered.
    """
    order_date = F.to_date("submitted_at")
    delivery_date = F.col("delivery_date")
    null_string = F.lit(None).cast("string")
    quantity = F.col("quantity").cast("bigint")
    amount = F.col("amount")
    return {
        "po_no": F.col("po_no"),
        "buyer_code": null_string,
        "business_outlet": F.col("ship_to"),
        "Supplier": F.lit(supplier),
        "order_date": order_date,
        "supplier_item_code": F.col("item_code"),
        "item_name": F.col("item_name"),
        "uom": F.col("uom"),
        "quantity_required": quantity,
        "quantity_supplier": quantity,
        "weight": null_string,
        "unit_price": F.coalesce("unit_price", F.lit(0)),
        "amount_supplier": amount,
        "amount_required": amount,
        "delivery_date_required": delivery_date,
        "delivery_date_supplier": delivery_date,
        "specific_request": null_string,
        "purchase_order_date": order_date,
        "remark": null_string,
        "bill_to": F.col("bill_to"),
        "order_type": F.col("order_type"),
    }


def build_matrix_to_list_layout() -> Layout:
    """Build the columns needed to export a matrix line in the product-list layout, preserving its matrix values."""
    matrix_layout = build_matrix_layout(supplier="")
    return {
        "order_day": matrix_layout["order_date"],
        "delivery_day": parse_day_first_date(matrix_layout["delivery_date_required"]),
        "quantity": matrix_layout["quantity_required"].cast(QUANTITY_TYPE),
        "unit_price": matrix_layout["unit_price"],
        "remark": matrix_layout["remark"],
    }


def build_prototype_layout(supplier: str, run_date: date) -> Layout:
    """Build the layout for the first-generation export, which keeps outlet IDs and item codes as entered."""
    blank = F.lit("")
    order_date = start_of_day_literal(run_date)
    remark = F.col("remark")
    amount = multiply_exact("unit_price", "quantity")
    return {
        "po_no": F.col("po_no"),
        "delivery_date_required": F.coalesce(
            parse_day_first_date(F.col("delivery_date")),
            parse_iso_date(F.col("delivery_date")),
        ),
        "business_outlet": extract_outlet_token(0),
        "bill_to": extract_outlet_token(1),
        "item_name": F.col("item_name"),
        "supplier_item_code": F.col("raw_code"),
        "unit_price": F.col("unit_price"),
        "quantity_required": F.col("quantity"),
        "uom": F.col("uom"),
        "amount_required": amount,
        "buyer_code": blank,
        "Supplier": F.lit(supplier),
        "order_date": order_date,
        "quantity_supplier": blank,
        "weight": blank,
        "amount_supplier": amount,
        "delivery_date_supplier": blank,
        "specific_request": remark,
        "purchase_order_date": order_date,
        "remark": remark,
        "type": order_type(),
    }
