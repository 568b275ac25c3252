"""Track which input rows have not yet been loaded into a stored table.

Rows are tracked by key rather than by a timestamp watermark alone, because a log or form can arrive long after its
event time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame

from orderflow.operators.rows import collect_distinct_months
from orderflow.operators.skew import filter_by_keys
from orderflow.sinks.versioned import Position, VersionedTable
from orderflow.storage import materialize


class Backlog:
    """The rows of ``df`` whose unique ``key`` and timestamp are not yet recorded in the versioned table at ``path``.

    Only those two columns are read to find pending rows. Rows are marked after they are loaded, so a failure between
    the two steps causes them to be reprocessed, and loads must be idempotent.
    """

    def __init__(self, df: DataFrame, key: str, timestamp_col: str, path: str) -> None:
        self._rows = df
        self._key = key
        self._dated_by = timestamp_col
        row_keys = df.select(key, timestamp_col)
        self._loaded = VersionedTable(df.sparkSession, path, row_keys.schema)
        self._is_everything = not self._loaded.exists()
        self._waiting = materialize(
            row_keys.join(self._loaded.read(), row_keys.columns, "left_anti")
        )

    def months(self) -> list[date]:
        """Return the months that had pending rows when this backlog was created, oldest first."""
        return collect_distinct_months(self._waiting, self._dated_by)

    def rows(self, period_filter: Column) -> DataFrame:
        """Return the pending rows whose timestamp matches ``period_filter``."""
        period_rows = self._rows.filter(period_filter)
        return (
            period_rows
            if self._is_everything
            else filter_by_keys(
                period_rows, self._waiting.filter(period_filter), self._key
            )
        )

    def mark_loaded(self, period_filter: Column, position: Position = None) -> None:
        """Mark the pending rows that match ``period_filter`` as loaded, excluding them from later backlogs."""
        self._loaded.append(self._waiting.filter(period_filter), position)

    def position(self) -> Position:
        """Return the position recorded when rows were last marked as loaded."""
        return self._loaded.position()
