"""Skew-aware window functions for groups that may be too large for one task.

A standard window sends an entire group, such as a workbook or a station, to one task. Non-skewed groups still use
that approach. Rows with hot keys are range-partitioned into slices of similar size. The window then runs within each
slice, seeded with one extra carry-in row that summarises the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderflow.operators.skew import get_full_parallelism, compute_hot_key_splits
from orderflow.storage import materialize

_SLICE = "_slice"
_VALUE = "_value"
_IS_OWN = "_is_own"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within each group."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition hot keys. The range bounds are sampled, so the result is materialized to keep them stable."""
        df = materialize(df)
        num_splits = compute_hot_key_splits(df, keys)
        if num_splits is None:
            return cls(keys, order, df)
        hot_df = df.filter(num_splits > 1).repartitionByRange(
            get_full_parallelism(df), *keys, *order
        )
        return cls(
            keys,
            order,
            df.filter(num_splits == 1),
            materialize(hot_df.withColumn(_SLICE, F.spark_partition_id())),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_SLICE))
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's ``value``, or null for the first row of a group."""

        def lag(column: Column, window: WindowSpec) -> Column:
            return F.lag(column).over(window)

        return self._scan(
            name, value, lag, F.max_by(_VALUE, F.struct(*self.order)), lag
        )

    def with_running(
        self, name: str, agg_fn: Callable[[Column], Column], value: Column
    ) -> "OrderedGroups":
        """Add the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each group, including the current row."""

        def aggregate_inclusive(column: Column, window: WindowSpec) -> Column:
            return agg_fn(column).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        def aggregate_exclusive(column: Column, window: WindowSpec) -> Column:
            return agg_fn(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return self._scan(
            name, value, aggregate_inclusive, agg_fn(F.col(_VALUE)), aggregate_exclusive
        )

    def with_row_number(self, name: str) -> "OrderedGroups":
        """Add a 1-based bigint row number within each group."""
        return self.with_running(name, F.sum, F.lit(1))

    def _scan(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
    ) -> "OrderedGroups":
        """Apply ``window_fn`` per group, seeding each slice with ``carry_fn`` over the ``slice_agg`` of earlier slices."""
        ordinary_df = self.ordinary.withColumn(
            name, window_fn(value, Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)
        data_rows = self.hot.withColumns({_VALUE: value, _IS_OWN: F.lit(True)})
        carry_rows = (
            data_rows.groupBy(*self.keys, _SLICE)
            .agg(slice_agg.alias(_VALUE))
            .withColumn(
                _VALUE,
                carry_fn(F.col(_VALUE), Window.partitionBy(*self.keys).orderBy(_SLICE)),
            )
        )
        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(
            F.asc_nulls_first(_IS_OWN), *self.order
        )
        seeded_df = data_rows.unionByName(
            carry_rows, allowMissingColumns=True
        ).repartitionById(get_full_parallelism(data_rows), _SLICE)
        hot_df = seeded_df.withColumn(name, window_fn(F.col(_VALUE), slice_window))
        return replace(
            self, ordinary=ordinary_df, hot=hot_df.filter(_IS_OWN).drop(_VALUE, _IS_OWN)
        )
