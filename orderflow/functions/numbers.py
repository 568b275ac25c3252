"""Numeric expressions. Quantities and monetary amounts are decimals, so sums don't depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import matches, strip

QUANTITY_TYPE = "decimal(18,4)"
QUANTITY_SUM_TYPE = "decimal(38,4)"
AMOUNT_TYPE = "decimal(38,8)"

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and decimal point, to four decimal places. Anything else returns null.

    Surrounding whitespace is allowed. The cast already ignores plain spaces, so most values skip ``strip``.
    """
    is_padded_decimal = matches(text, rf"\s*+{_DECIMAL_PATTERN}\s*+")
    return (
        F.when(matches(text, f" *+{_DECIMAL_PATTERN}"), text)
        .when(is_padded_decimal, strip(text))
        .try_cast(QUANTITY_TYPE)
    )


def parse_digits_as_long(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer. Anything else, including signs, spaces and overflow, returns null."""
    return F.when(matches(text, "[0-9]++"), text).try_cast("bigint")


def multiply_exact(left: Column | str, right: Column | str) -> Column:
    """Return the exact product of two quantities or prices."""
    return F.try_multiply(left, right).cast(AMOUNT_TYPE)


def difference(left: Column, right: Column) -> Column:
    """Return the exact difference of two amounts. At precision 38, Spark would drop the last decimal place."""
    return left.cast("decimal(37,8)") - right.cast("decimal(37,8)")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def total(value: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def format_report_number(number: Column) -> Column:
    """Format a number for reports: plain notation, up to four decimal places and no trailing zeros."""
    formatted = number.try_cast("decimal(38,4)").cast("string")
    return F.rtrim(F.rtrim(formatted, F.lit("0")), F.lit("."))
