"""With broadcast joins and AQE disabled, the sales joins salt hot keys and shuffle only the requested month."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.catalog import jobs
from orderflow.operators import sales, skew
from orderflow.sources.tables import table_path
from orderflow.statements import build_statement
from orderflow.storage import Location
from tests.builders import ErpBuilder, make_customer, make_stock_item
from tests.results import to_multiset, get_executed_plan, run_duckdb_query, values


@pytest.fixture
def plain_session(spark):
    """Return a session with auto-broadcast and AQE disabled, so Spark does not mitigate skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture
def line_joins(monkeypatch) -> list[tuple[DataFrame, skew.Lookup, DataFrame]]:
    """Record both inputs and the result of every invoice line join."""
    original_join, joins = skew._join, []

    def join_spy(rows, lookup, how, splits=None, spread_by=()):
        joined_df = original_join(rows, lookup, how, splits, spread_by)
        if "invoice_line_id" in spread_by:
            joins.append((rows, lookup, joined_df))
        return joined_df

    monkeypatch.setattr(skew, "_join", join_spy)
    return joins


@pytest.fixture
def broadcast_rows(monkeypatch) -> list[int]:
    """Record the row count of every DataFrame given an explicit broadcast hint."""
    original_broadcast, row_counts = F.broadcast, []

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    return row_counts


@pytest.mark.parametrize("name", ["sales_exclusion_audit", "sales_rollup"])
def test_skewed_join_keys_are_spread_across_partitions(
    plain_session, tables, tiny_hot_groups, line_joins, name
):
    erp = ErpBuilder()
    erp.invoice("one invoice, order and outlet", *[(1, "EA", 2)] * 600)
    for site_id in range(10_000, 16_000, 10):
        erp.tables["master_records"] += make_customer(site_id)
        erp.invoice("ordinary", (1, "EA", 2), ship_to_site_use_id=site_id)
        erp.invoice(
            "null keys",
            (1, "EA", 2),
            ship_to_site_use_id=None,
            order_line_ref=None,
            item_id=None,
        )
    data_dir = tables(**erp.tables)

    assert to_multiset(jobs()[name](plain_session, data_dir)) == to_multiset(
        run_duckdb_query(data_dir, build_statement(name)).fetchall()
    )

    assert len(line_joins) >= 5
    for _, _, joined_df in line_joins:
        rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 6


@pytest.mark.parametrize(
    "name",
    [
        "monthly_sales_report",
        "export_brand_workbooks",
        "report_column_widths",
        "daily_brand_owner_report",
    ],
)
def test_monthly_reports_filter_by_month_and_item_before_shuffle(
    plain_session, tables, line_joins, name
):
    erp = ErpBuilder()
    erp.tables["item_master"].append(make_stock_item(2, "DR1", 6))
    for month, item_id in (3, 1), (1, 1), (3, 2), (4, 1), (3, 1):
        erp.invoice(
            "1", (1, "EA", 2), (2, "EA", 2), when=f"2025-0{month}-10", item_id=item_id
        )

    assert not jobs()[name](
        plain_session, tables(**erp.tables), item_prefix="XL"
    ).isEmpty()

    lookups_by_key = {lookup.key: lookup.table for _, lookup, _ in line_joins}
    assert [
        df.count()
        for df in (
            line_joins[0][0],
            lookups_by_key["line_id"],
            lookups_by_key["header_id"],
        )
    ] == [4, 4, 2]
    assert not any(
        re.search("Exchange hashpartitioning", get_executed_plan(lookups_by_key[key]))
        for key in ("line_id", "header_id")
    )


def test_prefilter_uses_key_blocks_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(skew, "KEY_BLOCK_BITS", 2)
    keys_df = spark.createDataFrame([(key,) for key in (3, 40, 41, 43, 44)], "id long")

    assert values(skew.prefilter_by_keys(spark.range(100), keys_df, "id"), "id") == [
        3,
        40,
        41,
        42,
        43,
        44,
    ]


@pytest.mark.parametrize(
    "key", ["id * 1000003", "CAST(-id AS int)", "string(id)", "binary(string(id))"]
)
def test_dense_bitmap_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch, broadcast_rows, key
):
    monkeypatch.setattr(skew, "KEY_BITMAP_BITS", 16 * 64)
    df = spark.range(-1_000, 1_000).selectExpr("id", f"IF(id = 0, NULL, {key}) AS key")
    keys_df = df.filter("id % 8 = 0")

    filtered_ids = values(
        skew.prefilter_by_keys(df, keys_df.union(keys_df), "key"), "id"
    )

    assert [row_id for row_id in filtered_ids if row_id % 8 == 0] == values(
        keys_df.dropna(), "id"
    )
    assert len(filtered_ids) < 1_000
    assert max(broadcast_rows) <= 16


def test_streaming_totals_do_not_broadcast_line_level_data(
    plain_session, tables, broadcast_rows
):
    erp = ErpBuilder()
    for invoice_number in range(600):
        erp.invoice(
            str(invoice_number),
            (1, "EA", 2),
            (2, "CT", 20),
            when=f"2025-0{invoice_number % 3 + 1}-10",
        )
    data_dir = tables(**erp.tables)

    totals_df = jobs()["stream_sales_totals"](
        plain_session, data_dir, landing_dir=f"{data_dir}/invoice_lines*"
    )

    assert to_multiset(totals_df) == to_multiset(
        run_duckdb_query(data_dir, build_statement("stream_sales_totals")).fetchall()
    )
    assert max(broadcast_rows) < 100


def set_broadcast_threshold_below(session, data_dir: str, table_name: str) -> None:
    """Set the broadcast threshold just below the table's size, so a column-pruned scan still appears to fit."""
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        Location(session, table_path(data_dir, table_name)).size() - 1,
    )


def test_streaming_totals_do_not_broadcast_invoices_or_orders(
    plain_session, tables, line_joins
):
    erp = ErpBuilder()
    for invoice_number in range(600):
        erp.invoice(
            str(invoice_number),
            (1, "EA", 2),
            (2, "CT", 20),
            when=f"2025-0{invoice_number % 3 + 1}-10",
        )
    data_dir = tables(**erp.tables)
    set_broadcast_threshold_below(plain_session, data_dir, "invoice_lines")

    totals_df = jobs()["stream_sales_totals"](
        plain_session, data_dir, landing_dir=f"{data_dir}/invoice_lines*"
    )

    assert to_multiset(totals_df) == to_multiset(
        run_duckdb_query(data_dir, build_statement("stream_sales_totals")).fetchall()
    )
    _, _, facts_df = line_joins[-1]
    assert set(
        re.findall(r"BroadcastHashJoin \[(\w+)#", get_executed_plan(facts_df))
    ) == {"salesrep_id", "item_id"}


def test_large_customer_master_is_not_broadcast_per_record_type(
    plain_session, awkward_dir
):
    set_broadcast_threshold_below(plain_session, awkward_dir, "master_records")

    sites_df = jobs()["customer_sites"](plain_session, awkward_dir)

    assert to_multiset(sites_df) == to_multiset(
        run_duckdb_query(awkward_dir, build_statement("customer_sites")).fetchall()
    )
    assert "Broadcast" not in get_executed_plan(sites_df)
