"""Tests that approximate results stay within their error bounds of the exact results."""

from collections import defaultdict
from pathlib import Path

from orderflow.plans.demand.baskets import (
    approx_heavy_items,
    approx_item_reach,
    item_reach_between,
)
from orderflow.plans.files.ledger import approx_ledger_filter
from orderflow.plans.tracing.lifecycle import approx_import_delays
from orderflow.statements import build_statement
from tests.results import run_duckdb_query


def test_item_reach_is_within_tolerance_for_any_month_range(
    spark, large_sample_dir, out
):
    exact_sql = f"""
        SELECT item_code, period, count(*), count(DISTINCT ship_to_org_id)
        FROM (
            SELECT *, strftime(ordered_at, '%Y-%m') AS month,
                unnest([month, 'all', if(month BETWEEN '2024-11' AND '2025-01', '2024-11/2025-01', NULL)]) AS period
            FROM ({build_statement("purchases")}) JOIN order_headers USING (header_id)
        )
        WHERE ship_to_org_id IS NOT NULL AND period IS NOT NULL
        GROUP BY ALL"""
    estimates = approx_item_reach(spark, large_sample_dir, output_dir=out).collect()
    estimates += item_reach_between(
        spark, f"{out}/item_reach", first_month="2024-11", last_month="2025-01"
    ).collect()

    for estimate, exact in zip(
        sorted(estimates),
        sorted(run_duckdb_query(large_sample_dir, exact_sql).fetchall()),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_delay_quantiles_are_observed_values_within_rank_error(spark, large_sample_dir):
    exact_sql = f"""
        SELECT profile, floor(epoch(imported_at - submitted_at)) AS delay
        FROM list_submissions JOIN ({build_statement("first_imports")}) USING (submission_id)
        QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY fetched_at, row_id) = 1 AND delay IS NOT NULL
        ORDER BY delay"""
    delays = defaultdict(list)
    for profile, delay in run_duckdb_query(large_sample_dir, exact_sql).fetchall():
        delays[profile].append(delay)

    result = approx_import_delays(spark, large_sample_dir).collect()

    assert {row.profile: row.submission_count for row in result} == {
        name: len(values) for name, values in delays.items()
    }
    for profile, count, *quantiles in result:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, delay in enumerate(delays[profile], 1)
                if delay == quantile
            ]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_heavy_hitters_include_all_frequent_pairs_and_exclude_rare_pairs(
    spark, large_sample_dir
):
    exact_sql = """
        SELECT ship_to_org_id, trim(ordered_item, ' ') AS code, count(*) FROM order_lines
        WHERE ship_to_org_id IS NOT NULL AND code <> '' GROUP BY ALL"""
    counts = {
        (outlet, code): count
        for outlet, code, count in run_duckdb_query(
            large_sample_dir, exact_sql
        ).fetchall()
    }
    line_count = sum(counts.values())

    result = approx_heavy_items(spark, large_sample_dir).collect()

    assert (
        {row[:2] for row in result}
        >= {pair for pair, count in counts.items() if count >= 0.0002 * line_count}
        != set()
    )
    for outlet, code, estimate, total_lines in result:
        assert (
            total_lines == line_count and counts[outlet, code] >= 0.00015 * line_count
        )
        assert abs(estimate - counts[outlet, code]) <= 0.00005 * line_count


def test_ledger_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, large_sample_dir, out
):
    ledger = {
        po_no
        for (po_no,) in run_duckdb_query(
            large_sample_dir, build_statement("processed_ledger")
        ).fetchall()
    }
    sent = {
        row[-1]
        for row in run_duckdb_query(
            large_sample_dir, build_statement("sent_orders")
        ).fetchall()
    }

    result = approx_ledger_filter(spark, large_sample_dir, output_dir=out).collect()

    flagged = {po_no for po_no, maybe_imported in result if maybe_imported}
    assert sorted(po_no for po_no, _ in result) == sorted(sent)
    assert flagged >= sent & ledger
    assert len(flagged - ledger) <= 0.01 * len(sent - ledger)
    assert sum(
        path.stat().st_size for path in Path(out, "ledger_filter").iterdir()
    ) <= 4 * len(ledger)
