"""Evaluate the models on holdout data, using metrics that the tests compute independently."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from orderflow.models.forecast import forecast_item_demand
from orderflow.models.item_class import classify_item_names, learn_item_class
from orderflow.models.segments import segment_outlets
from orderflow.models.staging_risk import predict_staging_errors
from orderflow.models.suggestions import recommend_form_items
from orderflow.statements import build_statement
from tests.builders import ErpBuilder, make_message, staged
from tests.results import to_multiset, run_duckdb_query

DATED_PURCHASES_SQL = (
    f"({build_statement('purchases')}) JOIN order_headers USING (header_id)"
)


def test_forecast_beats_naive_last_week_baseline(spark, large_sample_dir, out):
    weekly_demand_sql = f"""
        SELECT item_code, order_uom, date_trunc('week', ordered_at)::DATE, sum(ordered_quantity)::DOUBLE
        FROM {DATED_PURCHASES_SQL} WHERE order_uom IS NOT NULL GROUP BY ALL"""
    demand = Counter(
        {
            row[:3]: row[3]
            for row in run_duckdb_query(large_sample_dir, weekly_demand_sql).fetchall()
        }
    )

    forecast = forecast_item_demand(spark, large_sample_dir, output_dir=out).collect()

    training_keys = {
        (code, uom) for code, uom, week in demand if week < date(2025, 3, 3)
    }
    assert to_multiset(row[:3] for row in forecast) == to_multiset(
        (*key, date(2025, 3, day)) for key in training_keys for day in (3, 10, 17, 24)
    )
    forecast_error = sum(abs(row.forecast_qty - demand[row[:3]]) for row in forecast)
    baseline_error = sum(
        abs(demand[*row[:2], date(2025, 2, 24)] - demand[row[:3]]) for row in forecast
    )
    assert forecast_error <= 0.9 * baseline_error
    assert tuple(spark.read.parquet(f"{out}/forecast_scores").first()) == pytest.approx(
        (forecast_error, baseline_error)
    )


def test_forecast_ignores_outliers_and_future_data(spark, tables):
    erp = ErpBuilder()
    for day, quantity in (
        ("02-10", 4),
        ("02-17", 500),
        ("03-02", 5),
        ("03-03", 900),
        ("03-10", 900),
    ):
        erp.invoice("1", (quantity, "EA", 1), when=f"2025-{day}")

    assert to_multiset(
        forecast_item_demand(spark, tables(**erp.tables)), "forecast_qty"
    ) == to_multiset([(5.0,)] * 4)


def test_forecast_trains_on_full_history(spark, tables):
    erp = ErpBuilder()
    for weeks_ago in range(1, 61):
        day = date(2025, 3, 3) - timedelta(weeks=weeks_ago)
        erp.invoice("1", (9 if weeks_ago > 25 else 2, "EA", 1), when=day.isoformat())

    assert to_multiset(
        forecast_item_demand(spark, tables(**erp.tables)), "forecast_qty"
    ) == to_multiset([(9.0,)] * 4)


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, large_sample_dir, out
):
    outlet_items_sql = f"""
        SELECT DISTINCT ship_to_org_id, item_code, ordered_at < DATE '2025-03-01'
        FROM {DATED_PURCHASES_SQL} WHERE ship_to_org_id IS NOT NULL"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for outlet, code, is_train in run_duckdb_query(
        large_sample_dir, outlet_items_sql
    ).fetchall():
        (train_items if is_train else holdout_items)[outlet].add(code)
    buyer_counts = Counter(code for codes in train_items.values() for code in codes)
    popular_items = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline_hits = sum(
        len(
            holdout_items[outlet]
            & set([c for c in popular_items if c not in purchased][:5])
        )
        for outlet, purchased in train_items.items()
    )

    recommendations = recommend_form_items(
        spark, large_sample_dir, output_dir=out
    ).collect()

    assert to_multiset(row[:2] for row in recommendations) == to_multiset(
        (outlet, rank) for outlet in train_items for rank in range(1, 6)
    )
    unseen_pairs = {
        (outlet, code)
        for outlet, _, code in recommendations
        if code in buyer_counts and code not in train_items[outlet]
    }
    assert len(unseen_pairs) == len(recommendations)
    hits = sum(code in holdout_items[outlet] for outlet, _, code in recommendations)
    assert hits >= 1.2 * baseline_hits
    assert tuple(spark.read.parquet(f"{out}/suggestion_scores").first()) == (
        hits,
        baseline_hits,
    )


def test_recommends_all_candidates_when_fewer_than_five_remain(spark, tables):
    erp = ErpBuilder()
    for outlet, codes in (1, "ABC"), (2, "A"), (3, "D"):
        for code in codes:
            erp.invoice(
                "1",
                (1, "EA", 1),
                when="2025-02-01",
                ship_to_org_id=outlet,
                ordered_item=code,
            )
    erp.invoice(
        "2", (1, "EA", 1), when="2025-03-01", ship_to_org_id=4, ordered_item="E"
    )

    assert to_multiset(
        recommend_form_items(spark, tables(**erp.tables)), "ship_to_org_id", "item_code"
    ) == to_multiset(
        (outlet, code)
        for outlet, codes in ((1, "D"), (2, "BCD"), (3, "ABC"))
        for code in codes
    )


def test_segments_are_compact_and_centroids_are_reported(spark, large_sample_dir, out):
    line_counts_sql = f"""
        SELECT ship_to_org_id, brand, count(*) AS lines FROM ({build_statement("purchases")})
        JOIN (SELECT item_code, upper(trim(first(brand ORDER BY item_id), ' ')) AS brand
              FROM item_master WHERE organization_id = 82 GROUP BY ALL) USING (item_code)
        WHERE brand <> '' AND ship_to_org_id IS NOT NULL GROUP BY ALL"""
    counts = (
        run_duckdb_query(large_sample_dir, line_counts_sql)
        .df()
        .pivot(index="ship_to_org_id", columns="brand", values="lines")
    )
    counts = counts[counts.sum(axis=1) >= 20].fillna(0)
    brand_shares = counts.div(counts.sum(axis=1), axis=0)

    segments_df = segment_outlets(spark, large_sample_dir, output_dir=out)

    outlets = segments_df.toPandas().set_index("ship_to_org_id").sort_index()
    assert outlets.line_count.to_dict() == counts.sum(axis=1).to_dict()
    centroids = brand_shares.groupby(outlets.segment).mean()
    sq_distances = ((brand_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(brand_shares)), centroids.index.get_indexer(outlets.segment)
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.9 * ((brand_shares - brand_shares.mean()) ** 2).to_numpy().sum()
    )
    reported = spark.read.parquet(f"{out}/outlet_segments").toPandas()
    assert np.allclose(
        reported.pivot(index="segment", columns="brand", values="mean_share")[
            centroids.columns
        ],
        centroids,
    )
    assert dict(zip(reported.segment, reported.outlet_count)) == Counter(
        outlets.segment
    )


def test_classifier_predicts_frozen_or_dry_from_item_name(spark, sample_dir, out):
    holdout_sql = f"""
        SELECT row_id, pos, item_name, if(regexp_matches(item_code, '^(FR|ZF|FSI|ZKF|CH|RMFR|FF|RMV)'), 'F', 'D')
        FROM ({build_statement("accepted_order_lines")}) JOIN list_submissions USING (row_id)
        WHERE fetched_at >= DATE '2025-03-01'"""

    predictions_df = learn_item_class(spark, sample_dir, output_dir=out)

    assert to_multiset(predictions_df.drop("predicted_class")) == to_multiset(
        run_duckdb_query(sample_dir, holdout_sql).fetchall()
    )
    confusion_matrix = to_multiset(predictions_df, "code_class", "predicted_class")
    for label, other_label in ("FD", "DF"):
        assert confusion_matrix[label, label] >= 0.85 * (
            confusion_matrix[label, label] + confusion_matrix[label, other_label]
        )
    names_df = spark.createDataFrame(
        [("Chicken Wing",), ("\tCHICKEN wing ",), ("Soy Sauce",), ("",)],
        "item_name string",
    )
    predicted = [
        row.predicted_class
        for row in classify_item_names(names_df, f"{out}/item_class_model").collect()
    ]
    assert predicted[:3] == ["F", "F", "D"] and predicted[3] in ("F", "D")


def test_risk_score_ranks_documents_with_errors_higher(spark, large_sample_dir, out):
    holdout_sql = """
        SELECT doc_ref, count(transaction_id) > 0 FROM staged_orders s LEFT JOIN staging_messages USING (doc_ref)
        GROUP BY doc_ref HAVING min(s.created_at) >= DATE '2025-03-01'"""

    predictions = predict_staging_errors(
        spark, large_sample_dir, output_dir=out
    ).collect()

    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        run_duckdb_query(large_sample_dir, holdout_sql).fetchall()
    )
    assert all(0 <= row.risk <= 1 for row in predictions)
    positive_scores, negative_scores = (
        np.array([row.risk for row in predictions if row.complained is label])
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.8
    assert spark.read.parquet(f"{out}/staging_risk_scores").first()[0] == pytest.approx(
        roc_auc
    )


def test_holdout_errors_do_not_leak_into_risk_score(spark, tables):
    documents = [
        staged("old", "1", (1, "?", None, 1, 1), when="2025-02-01"),
        staged("new", None, ship_to=None),
    ]
    holdout_messages = [
        make_message(doc_ref, "2025-03-01", "Unknown item")
        for doc_ref in ("old", "new")
    ]

    without_errors, with_errors = (
        predict_staging_errors(
            spark, tables(staged_orders=documents, staging_messages=messages)
        ).first()
        for messages in ([], holdout_messages)
    )

    assert (without_errors.complained, with_errors.complained) == (False, True)
    assert without_errors.risk == pytest.approx(with_errors.risk)
