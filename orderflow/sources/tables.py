"""Input table schemas and readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.skew import is_broadcast
from orderflow.storage import Location

_FILES_SCHEMA = "file_path string, station string, folder string, file_name string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    "list_submissions": """
        row_id bigint, workbook string, profile string, sheet string, sheet_pos int, fetched_at timestamp_ntz,
        submission_id string, submitted_at timestamp_ntz, delivery_date string, outlet string,
        products string, remark string""",
    "matrix_submissions": """
        submission_id string, workbook string, sheet string, fetched_at timestamp_ntz, submission_date string,
        access_code string, delivery_date string, remark string,
        cells array<struct<header: string, value: string>>""",
    "landed_files": _FILES_SCHEMA,
    "import_batches": """
        batch_id bigint, station string, run_at timestamp_ntz, file_present boolean, row_count bigint,
        po_nos array<string>""",
    "staged_orders": """
        doc_ref string, customer_po string, ship_to_org_id bigint, created_at timestamp_ntz,
        staged_lines array<struct<
            line_no: int, item_code: string, uom: string, quantity: decimal(18,4), unit_price: decimal(18,4)>>""",
    "staging_messages": """
        transaction_id bigint, doc_ref string, created_at timestamp_ntz,
        texts array<struct<lang: string, message_text: string>>""",
    "order_headers": """
        header_id bigint, order_number bigint, salesrep_id bigint, doc_ref string, ordered_at timestamp_ntz""",
    "order_lines": """
        line_id bigint, header_id bigint, ship_to_org_id bigint, ordered_item string, order_uom string,
        ordered_quantity decimal(18,4), invoiced_quantity decimal(18,4), unit_selling_price decimal(18,4)""",
    "invoices": """
        invoice_id bigint, invoice_number string, invoice_date timestamp_ntz, order_number_ref string,
        ship_to_site_use_id bigint""",
    "invoice_lines": """
        invoice_line_id bigint, invoice_id bigint, order_line_ref bigint, item_id bigint, description string,
        creation_date timestamp_ntz""",
    "master_records": """
        record_id bigint, kind string, account_site_id bigint, account_id bigint, party_site_id bigint,
        party_id bigint, location_id bigint, name string, category string, customer_class string,
        attribute1 string, attribute2 string, postal_code string, address1 string""",
    "item_master": """
        item_id bigint, organization_id bigint, item_code string, description string, brand string,
        primary_uom string, conversion_rates array<decimal(18,4)>""",
    "feed_files": _FILES_SCHEMA,
    "feed_descriptions": """
        feed_id bigint, file_name string, profile string, sheets array<string>, frozen_prefixes array<string>,
        headers array<struct<own: string, standard: string>>""",
}

# Silently skipping a corrupt or missing file would resend or lose orders, so fail regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# By default, a file stream also ignores files more than a week older than the latest one it has seen.
STRICT_STREAM_OPTIONS = {**STRICT_READ_OPTIONS, "maxFileAge": "36500d"}

# Tables of this size or larger are never broadcast, and are worth extra work to avoid shuffling.
LARGE_TABLE_BYTES = 256 << 20

_TRIVIAL_BYTES = 512 << 10
_ROW_GROUP_BYTES = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .options(**STRICT_READ_OPTIONS)
        .parquet(table_path(data_dir, name))
    )


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for expensive per-row work. Its first column must be unique.

    Parquet splits only at row group boundaries, so a table estimated to have fewer row groups than there are cores is
    repartitioned by its first column. Large and trivially small tables are read without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Location(spark, table_path(data_dir, name)).size()
    return (
        df.repartition(num_cores, df.columns[0])
        if _TRIVIAL_BYTES < size_bytes < num_cores * _ROW_GROUP_BYTES
        else df
    )


@dataclass(frozen=True)
class ErpTables:
    """Source tables for the sales reports. ``are_small`` is true if Spark broadcasts all of them."""

    NAMES = (
        "order_headers",
        "order_lines",
        "invoices",
        "invoice_lines",
        "master_records",
        "item_master",
    )

    order_headers: DataFrame
    order_lines: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame
    master_records: DataFrame
    item_master: DataFrame
    are_small: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ErpTables":
        """Read all six tables from ``data_dir``."""
        tables = {name: read_table(spark, data_dir, name) for name in cls.NAMES}
        return cls(**tables, are_small=all(map(is_broadcast, tables.values())))
