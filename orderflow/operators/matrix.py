"""Transformations for quantity-matrix forms, which have one column per item and unit.

The column header encodes the item code, prices and unit, e.g. ``Cold >> ($3.50/$40.00/PKT) FR 010 - Corn >> EA``. Each
row stores its columns in ``cells``, an array of (header, value) structs, so all sheets share one schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import parse_iso_timestamp
from orderflow.functions.numbers import parse_decimal, multiply_exact
from orderflow.functions.text import remove_substrings, split_literal, strip
from orderflow.operators.orders import (
    FROZEN_PREFIXES_COLUMN,
    is_frozen_item,
    order_type,
    parse_outlet_id,
    build_po_number,
)
from orderflow.operators.rows import select_with_computed
from orderflow.operators.sheets import MATRIX_FIELDS
from orderflow.operators.skew import skew_join
from orderflow.profiles import MATRIX_PROFILE, PROFILES, Profile

# Markers that identify an outlet column, a loose-unit column and the carton unit of measure.
OUTLET_MARK = "Outlet"
LOOSE_MARK = "EA"
CARTON = "CT"


def is_outlet_column(header: Column) -> Column:
    """Return whether a column holds the customer's outlet instead of a quantity."""
    return header.contains(OUTLET_MARK)


def wide_to_form_rows(wide_df: DataFrame, workbook: str, sheet: str) -> DataFrame:
    """Convert a wide table with the sheet's original columns, such as a CSV export of one form, to form rows."""

    def get_string_column(header: str) -> Column:
        escaped_header = header.replace("`", "``")
        return (
            F.col(f"`{escaped_header}`") if header in wide_df.columns else F.lit(None)
        ).cast("string")

    cell_headers = (
        header for header in wide_df.columns if header not in MATRIX_FIELDS.values()
    )
    cells = F.array(
        *(F.struct(F.lit(header), get_string_column(header)) for header in cell_headers)
    )
    forms = select_with_computed(
        wide_df,
        workbook=F.lit(workbook),
        sheet=F.lit(sheet),
        **{name: get_string_column(header) for name, header in MATRIX_FIELDS.items()},
        cells=cells.cast("array<struct<header: string, value: string>>"),
    )
    return forms.dropna(subset="submission_id")


def without_null_cells(forms: DataFrame) -> DataFrame:
    """Remove null-valued entries from ``cells``. The matrix is sparse, so few entries remain."""
    return forms.withColumn(
        "cells", F.filter("cells", lambda cell: cell["value"].isNotNull())
    )


def explode_filled_cells(forms: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode forms to one row per non-empty item cell, concatenating the outlet columns into ``outlet``.

    Duplicates are retained. A non-numeric cell gets a null ``quantity`` and keeps its raw text in ``bad_value``.
    """
    outlet_cells = F.filter("cells", lambda cell: is_outlet_column(cell["header"]))
    cells = (
        without_null_cells(forms)
        .withColumns(
            {
                "submitted_at": parse_iso_timestamp(F.col("submission_date")),
                "outlet": F.concat_ws(" ", outlet_cells["value"]),
            }
        )
        .select("*", F.inline_outer("cells"))
        .filter(~is_outlet_column(F.col("header")) & (F.col("value") != ""))
        .withColumn("quantity", parse_decimal(F.col("value")))
    )
    return select_with_computed(
        cells,
        "workbook",
        "sheet",
        "submission_id",
        "submitted_at",
        "access_code",
        "delivery_date",
        "remark",
        "outlet",
        "header",
        "quantity",
        *extra_columns,
        bad_value=F.when(F.isnull("quantity"), F.col("value")),
    )


def get_distinct_cells(forms: DataFrame) -> DataFrame:
    """Return non-empty item cells, deduplicated across ingestions. An edited quantity counts as a distinct cell."""
    return explode_filled_cells(
        forms, *{FROZEN_PREFIXES_COLUMN}.intersection(forms.columns)
    ).distinct()


def parse_item_headers(df: DataFrame) -> DataFrame:
    """Parse ``header`` into item group, name, code, unit and price columns.

    The slash-delimited segments are a loose price, an optional carton price and ``UNIT) CODE``. The unit and code
    can therefore be in the second or third segment, so both are parsed. A missing carton price falls back to the
    loose price.
    """

    def concat_segment_tokens(position: int) -> Column:
        return F.concat_ws(
            "", strip(F.get("_second", position)), strip(F.get("_third", position))
        )

    loose_price = F.get(split_literal(F.get("_spec", 0), "(", 2), 1)
    return (
        df.withColumn("_sections", split_literal("header", ">>", 3))
        .withColumn("_item", split_literal(F.get("_sections", 1), "-", 2))
        .withColumn("_spec", split_literal(F.get("_item", 0), "/", 3))
        .withColumn("_carton", split_literal(F.get("_spec", 1), "$", 2))
        .withColumns(
            {
                "_second": split_literal(F.get("_carton", 0), ")", 2),
                "_third": split_literal(F.get("_spec", 2), ")", 2),
            }
        )
        .withColumns(
            {
                "item_group": F.get("_sections", 0),
                "item_name": F.get("_item", 1),
                "item_code": remove_substrings(concat_segment_tokens(1), " "),
                "selector": F.get("_sections", 2),
                "loose_uom": concat_segment_tokens(0),
                "price_ea": parse_decimal(remove_substrings(loose_price, "$")),
                "price_ct": parse_decimal(F.get("_carton", 1)),
            }
        )
        .withColumn(
            "uom",
            F.when(
                F.col("selector").contains(LOOSE_MARK), F.col("loose_uom")
            ).otherwise(CARTON),
        )
        .withColumn(
            "unit_price",
            F.coalesce(
                F.when(F.col("uom").contains(CARTON), F.col("price_ct")), "price_ea"
            ),
        )
        .drop("_sections", "_item", "_spec", "_carton", "_second", "_third")
    )


def order_lines(
    cells: DataFrame, profile: Profile = PROFILES[MATRIX_PROFILE]
) -> DataFrame:
    """Price each non-empty cell and assign it to an order. ``reject_reason`` is null for valid lines.

    The header is parsed per row, which is cheaper than joining to a price list. Unparseable outlet IDs
    default to 0.
    """
    priced_lines = parse_item_headers(cells).drop(
        "item_group", "selector", "loose_uom", "price_ea", "price_ct"
    )
    po_lines = priced_lines.withColumn(
        "po_no",
        build_po_number(is_frozen_item(cells, "item_code", profile.frozen_prefixes)),
    )
    return po_lines.drop(FROZEN_PREFIXES_COLUMN).withColumns(
        {
            "order_type": order_type(profile.order_types),
            "bill_to": F.coalesce(parse_outlet_id(0), F.lit(0)),
            "ship_to": F.coalesce(parse_outlet_id(1), F.lit(0)),
            "amount": multiply_exact("unit_price", "quantity"),
            "reject_reason": F.when(F.isnull("quantity"), "bad_quantity"),
        }
    )


def compute_column_usage(forms: DataFrame) -> DataFrame:
    """Count the total and non-empty cells in each column of each sheet."""
    return (
        forms.select("workbook", "sheet", F.inline("cells"))
        .dropna(subset="header")
        .groupBy("workbook", "sheet", "header")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(F.col("value") != "").alias("filled_count"),
        )
    )


def drop_empty_columns(forms: DataFrame) -> DataFrame:
    """Remove each sheet's all-null columns from ``cells``. The collected lists are bounded by the sheet's width."""
    used_headers = (
        forms.select("workbook", "sheet", F.inline("cells"))
        .dropna()
        .drop("value")
        .distinct()
    )
    headers_by_sheet = used_headers.groupBy("workbook", "sheet").agg(
        F.collect_list("header").alias("_used")
    )
    used_cells = F.filter(
        "cells", lambda cell: F.array_contains("_used", cell["header"])
    )
    return (
        skew_join(forms, headers_by_sheet, ["workbook", "sheet"], "left")
        .withColumn("cells", used_cells)
        .select(*forms.columns)
    )
