"""Jobs that decode, compact and analyze importer logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import is_utf8, split_lines, normalize_whitespace
from orderflow.operators.logs import explode_lines
from orderflow.operators.rows import evaluate_once, select_with_computed
from orderflow.sources.files import is_error_log, read_success_logs
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir

_TOKEN_WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def decode_log_lines(
    spark: SparkSession, data_dir: str, *, log_dirs: Sequence[str] = ()
) -> DataFrame:
    """Decode all success logs into one searchable table of lines, regardless of encoding and line endings.

    Returns one row per ``file_path`` and ``line_no``, including blank lines. Logs containing invalid UTF-8 fall back
    to Latin-1 so that no bytes are lost, and ``encoding`` records which was used.
    """
    return explode_lines(read_success_logs(spark, data_dir, log_dirs)).select(
        "file_path", "line_no", "encoding", "line"
    )


def combine_utf8_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Compact small UTF-8 logs into a few large text files and report which logs were skipped.

    Overwrites the ``combined_logs`` directory. Each log's lines stay contiguous and in order. Returns one row per log,
    with its ``status`` and the number of lines written.
    """
    logs = read_success_logs(spark, data_dir, log_dirs)
    content = F.col("content")
    utf8_logs = logs.filter(is_utf8(content)).select("content").hint("rebalance")
    explode_lines(utf8_logs).select("line").write.mode("overwrite").text(
        f"{resolve_job_dir(spark, output_dir)}/combined_logs"
    )

    split_logs = logs.withColumn(
        "parts", F.when(is_utf8(content), split_lines(content.cast("string")))
    )
    line_count = F.array_size("parts") - (
        F.try_element_at("parts", F.lit(-1)) == ""
    ).cast("int")
    return select_with_computed(
        split_logs,
        "file_path",
        status=F.when(F.isnull("parts"), "skipped").otherwise("combined"),
        line_count=F.coalesce(line_count, F.lit(0)).cast("bigint"),
    )


def import_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group importer errors by pattern, with line, file and station counts and first and last seen times.

    Lines share a pattern if they are equal after replacing every token that contains a digit with ``#``.
    """
    lines = explode_lines(
        read_table(spark, data_dir, "landed_files").filter(is_error_log())
    )
    patterns = evaluate_once(
        lines,
        pattern=F.regexp_replace(normalize_whitespace("line"), _TOKEN_WITH_DIGIT, "#"),
    )
    counts_per_file = (
        patterns.filter("pattern <> ''")
        .groupBy("pattern", "file_path", "station", "modified_at")
        .count()
    )
    return counts_per_file.groupBy("pattern").agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("file_count"),
        F.count_distinct("station").alias("station_count"),
        F.min("modified_at").alias("first_seen_at"),
        F.max("modified_at").alias("last_seen_at"),
    )
