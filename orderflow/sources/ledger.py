"""Source of previously imported orders for intake runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.logs import get_acknowledged_orders
from orderflow.sinks.ledger import Ledger
from orderflow.sources.files import read_success_logs


def read_imported_orders(
    spark: SparkSession,
    data_dir: str,
    log_dirs: Sequence[str] = (),
    ledger_dir: str | None = None,
) -> DataFrame:
    """Return the distinct imported ``po_no`` values, parsed from the logs in ``log_dirs`` or in ``landed_files``.

    If ``ledger_dir`` is given, read them from that ledger instead, which avoids rescanning the full log history.
    Unreadable logs and a missing ledger raise errors, because an empty ledger would cause every order to be resent.
    """
    if ledger_dir and log_dirs:
        raise ValueError("Give either log_dirs or ledger_dir, not both.")
    if ledger_dir:
        return Ledger(spark, ledger_dir).orders()
    return get_acknowledged_orders(read_success_logs(spark, data_dir, log_dirs))
