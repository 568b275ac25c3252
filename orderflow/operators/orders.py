"""Expressions shared by all order forms: outlet parsing and splitting a submission into frozen and dry orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.numbers import parse_digits_as_long
from orderflow.functions.text import split_literal, starts_with_any, strip
from orderflow.profiles import ORDER_TYPES

# PO number suffixes for a submission's two purchase orders.
FROZEN_SUFFIX, DRY_SUFFIX = "-F", "-D"

# Optional column that overrides the frozen-item prefixes per form row.
FROZEN_PREFIXES_COLUMN = "frozen_prefixes"


def extract_outlet_token(position: int) -> Column:
    """Return the first (0) or second (1) token of an ``outlet`` such as ``501-9001-Corner Cafe``, as a string."""
    return F.get(split_literal("outlet", "-", 3), position)


def parse_outlet_id(position: int) -> Column:
    """Parse an outlet token as a long, returning null if it is missing or non-numeric."""
    return parse_digits_as_long(strip(extract_outlet_token(position)))


def is_frozen_item(
    df: DataFrame, column: str, default_prefixes: Sequence[str]
) -> Column:
    """Return whether ``column`` starts with one of the row's prefixes, or of ``default_prefixes`` if it has none."""
    matches_default = starts_with_any(column, default_prefixes)
    if FROZEN_PREFIXES_COLUMN not in df.columns:
        return matches_default
    matches_override = F.exists(
        FROZEN_PREFIXES_COLUMN, lambda prefix: F.startswith(column, prefix)
    )
    return F.when(F.size(FROZEN_PREFIXES_COLUMN) > 0, matches_override).otherwise(
        matches_default
    )


def build_po_number(is_frozen: Column) -> Column:
    """Build a line's PO number from ``submission_id`` and the frozen or dry suffix."""
    return F.concat(
        "submission_id", F.when(is_frozen, FROZEN_SUFFIX).otherwise(DRY_SUFFIX)
    )


def build_candidate_po_numbers() -> Column:
    """Build an array of both possible PO numbers for ``submission_id``."""
    return F.array(
        *(
            F.concat("submission_id", F.lit(suffix))
            for suffix in (FROZEN_SUFFIX, DRY_SUFFIX)
        )
    )


def is_frozen_order() -> Column:
    """Return whether ``po_no`` identifies an order of frozen and chilled goods."""
    return F.col("po_no").endswith(FROZEN_SUFFIX)


def order_type(types: tuple[int, int] = ORDER_TYPES) -> Column:
    """Return the ERP order type for ``po_no`` from the (frozen, dry) pair ``types``."""
    return F.when(is_frozen_order(), types[0]).otherwise(types[1])


def extract_submission_id() -> Column:
    """Extract the submission ID from ``po_no``, returning null if it has neither suffix."""
    po_no = F.col("po_no")
    has_suffix = po_no.endswith(FROZEN_SUFFIX) | po_no.endswith(DRY_SUFFIX)
    return F.when(has_suffix, F.left(po_no, F.length(po_no) - len(FROZEN_SUFFIX)))
