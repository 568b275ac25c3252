"""Extract form submissions from downloaded sheet rows. Columns are resolved by header, never by position."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.rows import select_with_computed

# Headers exactly as the form service exports them, including misspellings.
SUBMISSION_ID = "Submission ID"
SUBMISSION_DATE = "Submission Date"
DELIVERY_DATE = "Delivery Date 送货日期"
REMARK = "Remark 注明"
OUTLET = "Outlet 地址"
PRODUCTS = "My Products: Products"
ACCESS_CODE = "ACESS CODE"

# Required headers for each layout. Order matters: a sheet is assigned the first layout that matches.
LAYOUT_HEADERS = {
    "product_list": (SUBMISSION_ID, OUTLET, PRODUCTS),
    "matrix": (SUBMISSION_ID, ACCESS_CODE),
    "incomplete": (SUBMISSION_ID,),
}

LIST_FIELDS = {
    "submission_id": SUBMISSION_ID,
    "submission_date": SUBMISSION_DATE,
    "delivery_date": DELIVERY_DATE,
    "outlet": OUTLET,
    "products": PRODUCTS,
    "remark": REMARK,
}
MATRIX_FIELDS = {
    "submission_id": SUBMISSION_ID,
    "submission_date": SUBMISSION_DATE,
    "access_code": ACCESS_CODE,
    "delivery_date": DELIVERY_DATE,
    "remark": REMARK,
}
KNOWN_HEADERS = frozenset({*LIST_FIELDS.values(), *MATRIX_FIELDS.values()})


def matches_layout(layout: str) -> Column:
    """Return whether the row's sheet has all the headers required by ``layout``."""
    return (
        F.size(
            F.array_except(
                F.lit(list(LAYOUT_HEADERS[layout])), F.map_keys("known_columns")
            )
        )
        == 0
    )


def detect_layout() -> Column:
    """Return the first layout that matches the row's sheet, or ``other`` if none does."""
    return F.coalesce(
        *(F.when(matches_layout(layout), layout) for layout in LAYOUT_HEADERS),
        F.lit("other")
    )


def get_header_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the header row of each sheet."""
    return sheet_rows.filter("row_no = 0")


def filter_sheets(sheet_rows: DataFrame, condition: Column) -> DataFrame:
    """Return the sheets whose header row matches ``condition``, with their detected layout."""
    sheets = get_header_rows(sheet_rows).filter(condition)
    return select_with_computed(
        sheets, "file_path", "file_name", "sheet_pos", "sheet", layout=detect_layout()
    )


def extract_submissions(
    sheet_rows: DataFrame, fields: Mapping[str, str], is_form: Column
) -> DataFrame:
    """Extract data rows with a submission ID from the sheets matching ``is_form``, without a shuffle.

    ``fields`` maps output column names to sheet headers. If a header is duplicated, the leftmost column is used.
    The value is null if the cell is empty or the column is missing.
    """
    column_numbers = {
        name: F.try_element_at("known_columns", F.lit(header))
        for name, header in fields.items()
    }
    field_values = {
        name: _find_cell("cells.col_no", col_no)["value"]
        for name, col_no in column_numbers.items()
    }
    data_rows = sheet_rows.filter((F.col("row_no") > 0) & is_form).withColumns(
        field_values
    )
    return data_rows.dropna(subset="submission_id").drop(
        "error", "is_chosen", "known_columns"
    )


def list_submissions(sheet_rows: DataFrame) -> DataFrame:
    """Extract submissions from product-list sheets."""
    return extract_submissions(
        sheet_rows, LIST_FIELDS, matches_layout("product_list")
    ).drop("cells")


def matrix_submissions(sheet_rows: DataFrame, is_form: Column) -> DataFrame:
    """Extract submissions from matrix sheets. Columns not mapped in ``MATRIX_FIELDS`` remain in ``cells``."""
    mapped_headers = list(MATRIX_FIELDS.values())
    unmapped_cells = F.filter(
        "cells", lambda cell: ~cell["header"].isin(mapped_headers)
    )
    return extract_submissions(sheet_rows, MATRIX_FIELDS, is_form).withColumn(
        "cells", unmapped_cells
    )


def get_value_by_header(header: str) -> Column:
    """Return the row's first value under ``header``, or null."""
    return _find_cell("cells.header", F.lit(header))["value"]


def _find_cell(field_path: str, value: Column) -> Column:
    """Return the row's first cell whose field at ``field_path`` equals ``value``, or null."""
    return F.get("cells", (F.array_position(field_path, value) - 1).cast("int"))
