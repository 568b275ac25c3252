"""Persistent ledger of purchase orders acknowledged by the importer, one row per order. Entries never expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import truncate_to_month
from orderflow.operators.orders import build_candidate_po_numbers
from orderflow.sinks.versioned import Position, VersionedTable


class Ledger(VersionedTable):
    """Versioned table of order numbers and the month in which each was first logged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "po_no string, load_month date")

    def orders(self, submissions_df: DataFrame | None = None) -> DataFrame:
        """Return all ``po_no`` values, or at least those matching a ``submission_id`` in ``submissions_df``.

        Raises ``FileNotFoundError`` if the ledger was never written, as treating it as empty would resend every order.
        """
        if not self.exists():
            raise FileNotFoundError(f"There is no ledger at {self.path}")
        if submissions_df is None:
            return self.read().select("po_no")
        return self.read_for(
            submissions_df.select(
                F.explode(build_candidate_po_numbers()).alias("po_no")
            ),
            "po_no",
        ).select("po_no")

    def rebuild(self, acknowledgements_df: DataFrame) -> None:
        """Overwrite the ledger with the acknowledged orders. Readers see the previous version until the commit."""
        self.replace(_build_ledger_entries(acknowledgements_df))

    def extend(self, acknowledgements_df: DataFrame, position: Position = None) -> None:
        """Append the acknowledged orders that are not yet in the ledger. This operation is idempotent."""
        existing_df = self.read_for(acknowledgements_df, "po_no")
        self.append(
            _build_ledger_entries(acknowledgements_df).join(
                existing_df, "po_no", "left_anti"
            ),
            position,
        )


def _build_ledger_entries(acknowledgements_df: DataFrame) -> DataFrame:
    return acknowledgements_df.groupBy("po_no").agg(
        truncate_to_month(F.min("logged_at")).alias("load_month")
    )
