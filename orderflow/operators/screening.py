"""Filter orders against the ledger so that imported orders are never handed off again.

A line is *outstanding* if it still requires action: it is either pending import or was rejected.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators import matrix, product_lines
from orderflow.operators.orders import is_frozen_order, extract_submission_id
from orderflow.operators.rows import evaluate_once, select_with_computed, union_all
from orderflow.operators.skew import KeySieve, is_broadcast, salted_join, skew_join
from orderflow.profiles import MATRIX_PROFILE, PROFILES, Profile
from orderflow.storage import materialize


def exclude_imported(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``po_no`` is not in the ledger."""
    return skew_join(df, ledger.select("po_no"), "po_no", "left_anti")


def flag_imported(
    df: DataFrame, ledger: DataFrame, po_column: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the PO number in ``po_column`` is in the ledger."""
    imported_orders = ledger.select(
        F.col("po_no").alias(po_column), F.lit(True).alias(flag_column)
    )
    return skew_join(df, imported_orders, po_column, "left").fillna(
        False, subset=flag_column
    )


def filter_outstanding_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the lines whose order isn't imported, plus all rejected lines regardless of import status."""
    is_valid_and_imported = F.isnull("reject_reason") & (
        F.col("po_no") == F.col("imported_po_no")
    )
    return skew_join(
        lines,
        ledger.selectExpr("po_no AS imported_po_no"),
        is_valid_and_imported,
        "left_anti",
    )


def get_outstanding_matrix_lines(
    cells: DataFrame, ledger: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Return outstanding lines for non-empty matrix cells. The remark isn't exported, so it is dropped before the shuffle."""
    return filter_outstanding_lines(
        matrix.order_lines(
            cells.drop("remark", "access_code"), profiles[MATRIX_PROFILE]
        ),
        ledger,
    )


def get_outstanding_list_lines(
    forms: DataFrame, ledger: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Return the outstanding lines from a large history of product-list forms.

    The ledger is joined to the form rows before their items are exploded. Joining afterwards would shuffle several
    times as many rows, each with its own copy of the outlet and remark.
    """
    lines = product_lines.order_lines(_with_import_flags(forms, ledger), profiles)
    return _filter_and_drop_flags(lines, F.isnotnull("reject_reason") | ~_is_imported())


def get_outstanding_form_lines(
    list_forms: DataFrame,
    matrix_forms: DataFrame,
    ledger: DataFrame,
    profiles: Mapping[str, Profile] = PROFILES,
) -> tuple[DataFrame, DataFrame]:
    """Return the outstanding product-list lines and matrix lines. ``ledger`` must be materialized.

    Most historical submissions are settled, meaning both of their orders are imported. These can only yield rejects, so
    they are validated without a ledger join. Only pending submissions are shuffled to join their subset of the ledger.
    """

    def get_outstanding(
        list_df: DataFrame, matrix_df: DataFrame, ledger_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        cells = matrix.get_distinct_cells(matrix_df)
        return get_outstanding_list_lines(
            list_df, ledger_df, profiles
        ), get_outstanding_matrix_lines(cells, ledger_df, profiles)

    def append_rejects(lines: DataFrame, settled_lines: DataFrame) -> DataFrame:
        return lines.unionByName(
            settled_lines.filter(F.isnotnull("reject_reason")).select(*lines.columns)
        )

    if is_broadcast(ledger):
        return get_outstanding(list_forms, matrix_forms, ledger)
    submissions = union_all(
        forms.select("submission_id") for forms in (list_forms, matrix_forms)
    )
    pending_filter = KeySieve.of(
        _get_pending_submissions(submissions, ledger), "submission_id"
    )
    pending_list_forms, settled_list_forms = pending_filter.split(
        list_forms, "submission_id"
    )
    pending_matrix_forms, settled_matrix_forms = pending_filter.split(
        matrix_forms, "submission_id"
    )
    ledger_subset, _ = pending_filter.split(ledger, extract_submission_id())
    list_lines, matrix_lines = get_outstanding(
        pending_list_forms, pending_matrix_forms, ledger_subset
    )
    settled_cells = matrix.get_distinct_cells(settled_matrix_forms)
    return (
        append_rejects(
            list_lines, product_lines.order_lines(settled_list_forms, profiles)
        ),
        append_rejects(
            matrix_lines, matrix.order_lines(settled_cells, profiles[MATRIX_PROFILE])
        ),
    )


def waiting_list_lines(forms: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the valid lines pending import. Form rows with both orders imported are skipped before parsing."""
    pending_forms = _with_import_flags(forms, ledger).filter(
        "NOT (frozen_imported AND dry_imported)"
    )
    return _filter_and_drop_flags(
        product_lines.get_valid_lines(pending_forms), ~_is_imported()
    )


def materialize_for_handoff(lines: DataFrame) -> DataFrame:
    """Materialize outstanding lines for reuse within a run. Raw source text is retained only for rejected lines."""
    raw_text_columns = (name for name in ("piece", "outlet") if name in lines.columns)
    pruned_lines = lines.withColumns(
        {
            name: F.when(F.isnotnull("reject_reason"), F.col(name))
            for name in raw_text_columns
        }
    )
    return materialize(
        pruned_lines.drop("fetched_at", "file_path", "modified_at", "submission_date")
    )


def _get_pending_submissions(submissions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct submissions whose frozen or dry order is missing from the ledger."""
    imported_orders = select_with_computed(
        ledger, submission_id=extract_submission_id(), is_frozen=is_frozen_order()
    )
    has_both_orders = F.bool_or("is_frozen") & F.bool_or(~F.col("is_frozen"))
    return (
        union_all([submissions.withColumn("is_form", F.lit(True)), imported_orders])
        .groupBy("submission_id")
        .agg(
            F.bool_or("is_form").alias("has_form"), has_both_orders.alias("is_settled")
        )
        .filter("has_form AND is_settled IS NOT TRUE")
    )


def _with_import_flags(forms: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the ``frozen_imported`` and ``dry_imported`` flags for each row's submission."""
    import_flags = ledger.groupBy(extract_submission_id().alias("submission_id")).agg(
        F.bool_or(is_frozen_order()).alias("frozen_imported"),
        F.bool_or(~is_frozen_order()).alias("dry_imported"),
    )
    flagged_forms = salted_join(
        forms,
        import_flags,
        "submission_id",
        spread_by=["workbook", "row_id"],
        how="left",
    )
    return flagged_forms.fillna(False, subset=["frozen_imported", "dry_imported"])


def _is_imported() -> Column:
    """Return whether the line's order is imported, based on its form row's import flags."""
    return F.when(is_frozen_order(), F.col("frozen_imported")).otherwise(
        F.col("dry_imported")
    )


def _filter_and_drop_flags(lines: DataFrame, condition: Column) -> DataFrame:
    """Filter the lines without re-evaluating the parsing expressions, then drop the import flags."""
    return (
        evaluate_once(lines, is_kept=condition)
        .filter("is_kept")
        .drop("is_kept", "frozen_imported", "dry_imported")
    )
