"""Directory layout and file naming for station importers: ``<stations_dir>/<station>/<folder>``.

The importer loads the workbooks in ``handoff`` and deletes each one after importing it. Rejected workbooks stay in
place and are listed in the daily error log. They are later moved to ``archive/<status>``.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import to_safe_filename, matches
from orderflow.storage import Location

HANDOFF_FOLDER = "handoff"
ARCHIVE_FOLDER = "archive"

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9 ._-]{0,99}"


def station_folder(spark: SparkSession, stations_dir: str, folder: str) -> Column:
    """Return the fully qualified path of ``folder`` for the row's ``station``. Unsafe station names are sanitized."""
    safe_name = F.when(
        matches("station", _SAFE_NAME_PATTERN), F.col("station")
    ).otherwise(to_safe_filename("station"))
    return F.concat_ws(
        "/", F.lit(Location(spark, stations_dir).qualified()), safe_name, F.lit(folder)
    )


def handoff_stem(source: Column) -> Column:
    """Return a hand-off workbook's file name without the extension. It ends with the row's ``batch_id``."""
    return F.concat_ws("_", F.lit("PO"), to_safe_filename(source), "batch_id")


def extract_workbook_batch_id() -> Column:
    """Extract the batch ID from the row's ``file_name``, or null if it is not a hand-off workbook name."""
    return F.regexp_extract("file_name", r"^(?!~)(?:.*_)?(-?\d+)\.xlsx\z", 1).try_cast(
        "bigint"
    )
