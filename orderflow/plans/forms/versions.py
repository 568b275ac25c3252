"""Handling of submissions ingested more than once: duplicates, edits and resubmissions under a new id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import is_in_month, format_year_month, seconds_between
from orderflow.functions.text import fingerprint
from orderflow.operators.logs import first_imports
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.product_lines import INGESTION_ORDER, get_earliest_versions
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import skew_join
from orderflow.sinks.backlog import Backlog
from orderflow.sinks.versioned import VersionedTable
from orderflow.sources.files import read_success_logs
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir

_EDITABLE_COLUMNS = ("delivery_date", "outlet", "products", "remark")


class CurrentSubmissions(VersionedTable):
    """The latest row of each submission, partitioned by the month in which the submission was first ingested."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = """
            submission_id string, row_id bigint, fetched_at timestamp_ntz, first_fetched_at timestamp_ntz,
            workbook string, sheet string, delivery_date string, outlet string, products string, remark string"""
        super().__init__(
            spark, path, schema, part=format_year_month("first_fetched_at")
        )

    def load(self, forms: DataFrame) -> None:
        """Upsert form rows. Older rows never overwrite newer ones, so loads are idempotent and order-independent."""
        rows = forms.withColumn("first_fetched_at", F.col("fetched_at"))
        self.merge(rows, self._latest, self.parts_of(rows, key="submission_id"))

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct(*INGESTION_ORDER, "workbook", "sheet", *_EDITABLE_COLUMNS)
        ).alias("latest")
        merged = rows.groupBy("submission_id").agg(
            latest, F.min("first_fetched_at").alias("first_fetched_at")
        )
        return merged.select("submission_id", "first_fetched_at", "latest.*")


def upsert_submissions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current row per submission, handling duplicate, edited and late-arriving rows.

    Upserts one month of ingested rows at a time into the versioned table ``current_submissions``. Later runs are
    incremental and merge all unprocessed rows, regardless of when they were fetched.
    """
    table = CurrentSubmissions(
        spark, f"{resolve_job_dir(spark, output_dir)}/current_submissions"
    )
    forms = read_table(spark, data_dir, "list_submissions")
    backlog = Backlog(forms, "row_id", "fetched_at", f"{table.path}/loaded_rows")
    for month_filter in (
        is_in_month("fetched_at", month_start) for month_start in backlog.months()
    ):
        table.load(backlog.rows(month_filter))
        backlog.mark_loaded(month_filter)
    return table.read()


def double_submissions(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 600
) -> DataFrame:
    """Find duplicate orders resubmitted within minutes. A duplicate has a new id, so the ledger can't detect it.

    Submissions are duplicates if their earliest versions have the same outlet, delivery date and products. Returns one
    row per duplicate submitted at most ``within_seconds`` after the previous one, with the previous submission's id.
    """
    forms = select_with_computed(
        read_table(spark, data_dir, "list_submissions"),
        "submission_id",
        *INGESTION_ORDER,
        "submitted_at",
        "outlet",
        content=F.when(
            F.col("products") != "", fingerprint("outlet", "delivery_date", "products")
        ),
    )
    earliest_versions = get_earliest_versions(forms).drop(*INGESTION_ORDER).dropna()
    sort_keys = ["submitted_at", "submission_id"]
    pairs = (
        OrderedGroups.of(earliest_versions, ["content"], sort_keys)
        .with_previous("previous", F.struct(*sort_keys))
        .rows
    )
    gap_seconds = seconds_between(F.col("previous.submitted_at"), F.col("submitted_at"))
    return pairs.filter(gap_seconds <= within_seconds).select(
        "submission_id",
        F.col("previous.submission_id").alias("previous_submission_id"),
        "outlet",
        gap_seconds.cast("bigint").alias("gap_seconds"),
    )


def edits_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits ingested after their order was imported. The intake ignores them, so they need manual follow-up.

    Returns one row per submission version that differs from the previous one and was fetched after either of the
    submission's orders was first acknowledged. ``changed_fields`` lists the columns that differ.
    """
    forms = read_table(spark, data_dir, "list_submissions")
    versions = select_with_computed(
        forms,
        "submission_id",
        *INGESTION_ORDER,
        **{name: fingerprint(name) for name in _EDITABLE_COLUMNS},
    )
    pairs = OrderedGroups.of(
        versions, ["submission_id"], INGESTION_ORDER
    ).with_previous("before", F.struct(*_EDITABLE_COLUMNS))
    changed_fields = F.array_compact(
        F.array(
            *(
                F.when(F.col(name) != F.col(f"before.{name}"), name)
                for name in _EDITABLE_COLUMNS
            )
        )
    )
    edits = select_with_computed(
        pairs.rows, "submission_id", *INGESTION_ORDER, changed_fields=changed_fields
    )
    imports = first_imports(read_success_logs(spark, data_dir))
    return (
        skew_join(edits.filter("size(changed_fields) > 0"), imports, "submission_id")
        .filter("fetched_at > imported_at")
        .select(
            "row_id", "submission_id", "fetched_at", "imported_at", "changed_fields"
        )
    )
