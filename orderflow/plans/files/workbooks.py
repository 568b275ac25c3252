"""Jobs that extract workbook contents and detect changes between consecutive downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import fingerprint
from orderflow.operators.rows import select_with_computed
from orderflow.operators.sheets import (
    LIST_FIELDS,
    SUBMISSION_ID,
    detect_layout,
    list_submissions,
    extract_submissions,
)
from orderflow.operators.skew import salted_join
from orderflow.sinks.tables import replace_table, write_table
from orderflow.sources.files import read_workbook_downloads
from orderflow.sources.workbooks import (
    build_download_history,
    read_latest_sheet_rows,
    read_sheet_rows,
    get_unreadable_downloads,
    with_sheet_selection,
)
from orderflow.storage import resolve_job_dir, materialize


def scan_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    workbook_dirs: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Return every non-empty cell of every download as a string, along with its column header.

    Cells are keyed by ``file_path`` and the zero-based ``sheet_pos``, ``row_no`` and ``col_no``. Dates are formatted
    as ISO strings and long ids keep full precision. Unreadable downloads are recorded in the
    ``workbook_quarantine`` table and do not fail the scan.
    """
    rows = materialize(
        read_sheet_rows(read_workbook_downloads(spark, data_dir, workbook_dirs))
    )
    write_table(
        get_unreadable_downloads(rows),
        f"{resolve_job_dir(spark, output_dir)}/workbook_quarantine",
    )
    cells = rows.select("*", F.inline("cells"))
    return cells.select(
        "file_path", "sheet_pos", "row_no", "col_no", "sheet", "header", "value"
    )


def list_sheets(
    spark: SparkSession, data_dir: str, *, workbook_dirs: Sequence[str] = ()
) -> DataFrame:
    """List the sheets of every readable download, including empty ones, with the form layout inferred from headers.

    Returns one row per sheet, with its header and data row counts. ``layout`` is ``product_list``, ``matrix``,
    ``incomplete`` (has submission ids but is missing a header required by the intake) or ``other``.
    """
    is_header = F.col("row_no") == 0
    return (
        read_sheet_rows(read_workbook_downloads(spark, data_dir, workbook_dirs))
        .dropna(subset="sheet_pos")
        .groupBy("file_path", "sheet_pos", "sheet")
        .agg(
            F.sum(F.when(is_header, F.size("cells"))).alias("header_count"),
            F.count_if(~is_header).alias("data_rows"),
            F.max(F.when(is_header, detect_layout())).alias("layout"),
        )
    )


def workbook_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    workbook_dirs: Sequence[str] = (),
    output_dir: str | None = None,
    sheets: Sequence[str] = (),
    first_sheet_only: bool = False,
) -> DataFrame:
    """Write the product-list rows of each workbook's latest readable download to the ``workbook_submissions`` table.

    Returns one row per sheet row with a submission id, from all sheets, the given ``sheets`` or only the first sheet.
    Columns are resolved by header name, so their order doesn't matter and missing columns are filled with nulls.
    """
    rows = read_latest_sheet_rows(
        with_sheet_selection(
            read_workbook_downloads(spark, data_dir, workbook_dirs), sheets
        )
    )
    if first_sheet_only:
        rows = rows.filter("sheet_pos = 0")
    submissions = list_submissions(rows).select(
        "file_name", "sheet_pos", "row_no", "sheet", *LIST_FIELDS
    )
    return replace_table(
        submissions, f"{resolve_job_dir(spark, output_dir)}/workbook_submissions"
    )


def workbook_changes(
    spark: SparkSession, data_dir: str, *, workbook_dirs: Sequence[str] = ()
) -> DataFrame:
    """Detect submissions that were added, edited or removed between consecutive readable downloads of a workbook.

    Returns one row per download and changed submission. Everything in a workbook's first download is ``added``.
    Submissions are compared as sets of (header, value) pairs, so reordering rows or columns is not a change.
    """
    rows = materialize(
        read_sheet_rows(read_workbook_downloads(spark, data_dir, workbook_dirs))
    )
    cells = extract_submissions(
        rows, {"submission_id": SUBMISSION_ID}, F.lit(True)
    ).select("*", F.inline("cells"))
    cell_hashes = select_with_computed(
        cells.dropna(subset="header"),
        "file_path",
        "sheet",
        "submission_id",
        cell=fingerprint("header", "value"),
    )

    # Each download is compared twice: as the later side against its predecessor, and as the earlier against the next.
    comparison_sides = build_download_history(rows).selectExpr(
        "file_name",
        "file_path AS later_path",
        "stack(2, file_path, true, before, false) AS (file_path, is_later)",
    )
    submission_key = ["later_path", "sheet", "submission_id", "file_name"]
    is_later = F.col("is_later")
    change_type = (
        F.when(~F.bool_or("in_earlier"), "added")
        .when(~F.bool_or("in_later"), "removed")
        .when(F.bool_or(F.col("in_earlier") != F.col("in_later")), "edited")
    )
    return (
        salted_join(
            cell_hashes,
            comparison_sides,
            "file_path",
            spread_by=["submission_id", "cell"],
            how="inner",
        )
        .groupBy(*submission_key, "cell")
        .agg(
            F.bool_or(~is_later).alias("in_earlier"),
            F.bool_or(is_later).alias("in_later"),
        )
        .groupBy(*submission_key)
        .agg(change_type.alias("change"))
        .dropna(subset="change")
        .withColumnRenamed("later_path", "file_path")
    )
