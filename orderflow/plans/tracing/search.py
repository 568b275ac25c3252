"""Search the importer's logs for order numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import split_lines, strip
from orderflow.operators.containment import join_on_substring
from orderflow.operators.handoffs import sent_orders
from orderflow.operators.logs import (
    get_acknowledged_orders,
    extract_order_mentions,
    with_decoded_text,
)
from orderflow.operators.rows import select_with_computed, union_all
from orderflow.operators.screening import exclude_imported, flag_imported
from orderflow.sources import files
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_spread, read_table
from orderflow.storage import materialize

NOT_FOUND = "Not found."


def search_logs(terms: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the sorted paths of the logs that contain each distinct ``term``, as an array and as a string."""
    matches = join_on_substring(
        terms, "term", with_decoded_text(logs).select("file_path", "text"), "text"
    )
    files_by_term = (
        union_all([matches, terms])
        .groupBy("term")
        .agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    )
    return files_by_term.withColumn(
        "result",
        F.when(F.size("files") > 0, F.array_join("files", ", ")).otherwise(NOT_FOUND),
    )


def find_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = (),
    term_files: Sequence[str] = (),
    log_dirs: Sequence[str] = (),
) -> DataFrame:
    """Find the success logs that contain each order number or other search term, by case-sensitive substring match.

    Terms come from ``terms``, falling back to the lines of ``term_files`` and then of the landed lookup files. Returns
    one row per distinct term, with the sorted log paths as the array ``files`` and the string ``result``.
    """
    if terms:
        raw_terms = spark.createDataFrame([(term,) for term in terms], "line string")
    else:
        lookup_files = with_decoded_text(
            files.read_lookup_files(spark, data_dir, term_files)
        )
        texts = select_with_computed(lookup_files, text=strip("text")).filter(
            "text <> ''"
        )
        raw_terms = texts.select(F.explode(split_lines("text")).alias("line"))
    return search_logs(
        select_with_computed(raw_terms, term=strip("line")),
        files.read_success_logs(spark, data_dir, log_dirs),
    )


def missed_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that appear in a success log but not in the ledger, and would therefore be imported again.

    One row per handed-off order, with the number of matching logs and the first log's path. ``cause`` is
    ``garbled_line`` if the ledger reads any of those logs, and ``misfiled_log`` otherwise.
    """
    landed_files = read_spread(spark, data_dir, "landed_files")
    folder = F.col("folder")
    sent = (
        sent_orders(read_table(spark, data_dir, "import_batches"))
        .select("po_no")
        .distinct()
    )
    unacknowledged = materialize(
        exclude_imported(
            sent, get_acknowledged_orders(landed_files.filter(files.is_success_log()))
        )
    )
    success_files = landed_files.filter(
        (folder == files.SUCCESS_FOLDER) | folder.startswith(f"{files.SUCCESS_FOLDER}/")
    )
    texts = select_with_computed(
        with_decoded_text(success_files),
        "file_path",
        "text",
        is_mined=files.is_success_log(),
    )
    return (
        join_on_substring(unacknowledged, "po_no", texts, "text")
        .groupBy("po_no")
        .agg(
            F.count("*").alias("file_count"),
            F.min("file_path").alias("first_file"),
            F.when(F.bool_or("is_mined"), "garbled_line")
            .otherwise("misfiled_log")
            .alias("cause"),
        )
    )


def refused_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders listed in the importer's error logs, so the logs don't have to be searched manually.

    One row per order, with its error line count, first and last rejection times, latest error line, and whether a
    success log also shows it as imported.
    """
    errors = extract_order_mentions(
        read_table(spark, data_dir, "landed_files").filter(files.is_error_log())
    )
    error_summary = errors.groupBy("po_no").agg(
        F.count("*").alias("error_count"),
        F.min("logged_at").alias("first_refused_at"),
        F.max("logged_at").alias("last_refused_at"),
        F.max_by("line", F.struct("logged_at", "file_path", "line_no")).alias(
            "last_error"
        ),
    )
    return flag_imported(
        error_summary, read_imported_orders(spark, data_dir), "po_no", "is_imported"
    )
