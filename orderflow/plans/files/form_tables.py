"""Build the two form submission tables used by audits and reports from the workbook download history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.feeds import load_feed_configs, with_feed_configs
from orderflow.functions.dates import parse_iso_timestamp
from orderflow.functions.text import fingerprint
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.rows import select_with_computed, union_all
from orderflow.operators.sheets import (
    LIST_FIELDS,
    MATRIX_FIELDS,
    detect_layout,
    list_submissions,
    matrix_submissions,
)
from orderflow.operators.skew import salted_join, skew_join
from orderflow.profiles import DEFAULT_PROFILE
from orderflow.sinks.tables import publish_table, check_table_owner
from orderflow.sources.files import read_workbook_downloads
from orderflow.sources.tables import SCHEMAS, table_path
from orderflow.sources.workbooks import (
    DOWNLOAD_ORDER,
    build_download_history,
    read_sheet_rows,
)
from orderflow.storage import resolve_job_dir, materialize

_OWNER = "land_form_rows"


def land_form_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    workbook_dirs: Sequence[str] = (),
    feeds_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the ``list_submissions`` and ``matrix_submissions`` tables from all workbook downloads.

    Each download is a full snapshot, so a row is ingested only from downloads in which it is new or changed, with the
    download time as its ``fetched_at``. The tables are written to ``output_dir``, which downstream jobs use as their
    ``data_dir``. Returns the ingested row count, submission count and latest ``fetched_at`` per sheet.

    Tables not written by this job are never overwritten. Its own tables are replaced only after the new ones are
    complete, and the previous versions are kept in ``<output_dir>/_replaced``.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    builders = {
        "list_submissions": _build_list_rows,
        "matrix_submissions": _build_matrix_rows,
    }
    for name in builders:
        check_table_owner(spark, table_path(output_dir, name), _OWNER)
    downloads = with_feed_configs(
        read_workbook_downloads(spark, data_dir, workbook_dirs),
        load_feed_configs(spark, feeds_file),
    )
    rows = materialize(read_sheet_rows(downloads, empty_cells=True))
    history = build_download_history(rows).select("file_path", "before")
    published = []
    for name, builder in builders.items():
        form_rows = builder(rows, history).select(
            *StructType.fromDDL(SCHEMAS[name]).names
        )
        table = publish_table(form_rows, table_path(output_dir, name), _OWNER)
        published.append(
            select_with_computed(
                table,
                "workbook",
                "sheet",
                "submission_id",
                "fetched_at",
                table_name=F.lit(name),
            )
        )
    return (
        union_all(published)
        .groupBy("table_name", "workbook", "sheet")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("submission_id").alias("submission_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def _build_list_rows(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Build the product-list rows. ``row_id`` follows ingestion order, so it stays stable as later downloads arrive."""
    profile = F.coalesce("profile", F.lit(DEFAULT_PROFILE))
    changed_rows = _filter_new_or_changed_rows(
        list_submissions(rows), history, list(LIST_FIELDS)
    ).withColumns(
        {
            "profile": profile,
            "submitted_at": parse_iso_timestamp(F.col("submission_date")),
            "whole_table": F.lit(0),
        }
    )
    in_ingestion_order = OrderedGroups.of(
        changed_rows, ["whole_table"], [*DOWNLOAD_ORDER, "sheet_pos", "row_no"]
    )
    return in_ingestion_order.with_row_number("row_id").rows


def _build_matrix_rows(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Build the matrix rows, with one cell per column. Moving a column or adding an empty one is not a change."""
    form_rows = matrix_submissions(rows, detect_layout() == "matrix")
    form_rows = form_rows.withColumn(
        "cells", F.transform("cells", lambda cell: cell.dropFields("col_no"))
    )
    non_null_cells = F.filter("cells", lambda cell: cell["value"].isNotNull())
    return _filter_new_or_changed_rows(
        form_rows, history, [*MATRIX_FIELDS, F.sort_array(non_null_cells)]
    )


def _filter_new_or_changed_rows(
    form_rows: DataFrame, history: DataFrame, content_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the form rows whose ``content_cols`` values were not on the same sheet in the previous download."""
    hashed_rows = form_rows.withColumn("digest", fingerprint("sheet", *content_cols))
    previous_digests = hashed_rows.selectExpr(
        "file_path AS before", "digest"
    ).distinct()
    with_history = salted_join(
        hashed_rows,
        history,
        "file_path",
        spread_by=["sheet_pos", "row_no"],
        how="inner",
    )
    changed_rows = skew_join(
        with_history, previous_digests, ["before", "digest"], "left_anti"
    )
    return changed_rows.withColumns(
        {"workbook": F.col("file_name"), "fetched_at": F.col("modified_at")}
    )
