"""Generic DataFrame helpers for projection, filtering, unions and deduplication."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import truncate_to_month


def select_with_computed(df: DataFrame, *columns: str, **computed: Column) -> DataFrame:
    """Select ``columns`` followed by the ``computed`` expressions, each aliased to its keyword."""
    return df.select(
        *columns, *(column.alias(name) for name, column in computed.items())
    )


def evaluate_once(df: DataFrame, **computed: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so downstream filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which repeats expensive
    parsing for every reference. It does not push a filter below a generator.
    """
    fields = (column.alias(name) for name, column in computed.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def filter_by_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return the rows whose ``column`` is in ``values``, or all rows if ``values`` is empty."""
    return df.filter(F.col(column).isin(*values)) if values else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation avoids sending all rows of a hot key to one task."""
    return _select_one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _select_one_per_key(df, keys, order_by, F.max_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(*keys, "_picked.*")


def collect_distinct_months(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct month start dates in ``column``, oldest first. One row per month keeps the result small."""
    return sorted(
        month
        for (month,) in df.select(truncate_to_month(column))
        .dropna()
        .distinct()
        .collect()
    )
