"""Parse importer logs to build the ledger of imported orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import decode_text, is_utf8, split_lines
from orderflow.operators.orders import extract_submission_id
from orderflow.operators.rows import evaluate_once, select_with_computed

# Prefix that the importer writes before each order number it logs.
ORDER_MARKER = "OrderNo :"

# Matches from a line's first marker to its end. Group 1 is the first token, delimited by whitespace or a second marker.
_ORDER_LINE_PATTERN = (
    rf"(?U){ORDER_MARKER}[^\S\r\n]*+(\S*?)(?={ORDER_MARKER}|\s|\z)[^\r\n]*+"
)


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its decoded ``text``."""
    return evaluate_once(files, text=decode_text(F.col("content"))).drop("content")


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per ``line``, with a 1-based ``line_no`` and the file's ``encoding``.

    A trailing newline does not add an empty line, and an empty file produces no rows.
    """
    content = F.col("content")
    return (
        files.withColumns(
            {
                "encoding": F.when(is_utf8(content), "utf-8").otherwise("latin-1"),
                "_parts": split_lines(decode_text(content)),
            }
        )
        .withColumn("_part_count", F.size("_parts"))
        .select("*", F.posexplode_outer("_parts").alias("_index", "line"))
        .withColumn("line_no", F.col("_index").cast("bigint") + 1)
        .filter("line_no < _part_count OR line <> ''")
        .drop("content", "_parts", "_part_count", "_index")
    )


def extract_order_mentions(logs: DataFrame) -> DataFrame:
    """Return log lines that contain an order number, extracted as ``po_no``. Adjacent punctuation is not stripped."""
    marker_lines = explode_lines(logs).filter(F.col("line").contains(ORDER_MARKER))
    mentions = evaluate_once(
        marker_lines, po_no=F.regexp_extract("line", _ORDER_LINE_PATTERN, 1)
    ).filter("po_no <> ''")
    return mentions.withColumnRenamed("modified_at", "logged_at")


def extract_acknowledgements(logs: DataFrame) -> DataFrame:
    """Like ``extract_order_mentions``, but omit the lines so each log can be scanned in one pass without splitting."""
    order_numbers = F.regexp_extract_all(
        decode_text(F.col("content")), F.lit(_ORDER_LINE_PATTERN), 1
    )
    acknowledgements = select_with_computed(
        logs,
        "file_path",
        "station",
        logged_at=F.col("modified_at"),
        po_no=F.explode(order_numbers),
    )
    return acknowledgements.filter("po_no <> ''")


def get_acknowledged_orders(logs: DataFrame) -> DataFrame:
    """Return the distinct ``po_no`` values acknowledged in the logs."""
    return extract_acknowledgements(logs).select("po_no").distinct()


def first_imports(logs: DataFrame) -> DataFrame:
    """Return each ``submission_id`` with ``imported_at``, the earliest acknowledgement of either of its orders."""
    orders = (
        extract_acknowledgements(logs)
        .withColumn("submission_id", extract_submission_id())
        .dropna(subset="submission_id")
    )
    return orders.groupBy("submission_id").agg(F.min("logged_at").alias("imported_at"))
