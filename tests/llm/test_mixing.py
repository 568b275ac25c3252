"""Tests that fitted sampling rates meet each domain's target token count in expectation."""

from collections import Counter

import numpy as np
import pytest

from orderflow.llm.mixing import (
    MixtureConfig,
    fit_domain_classifier,
    fit_sampling_rates,
    mix,
    build_sampling_plan,
)
from orderflow.llm.queries import DOMAIN_WEIGHTS, mixing_rates
from tests.llm.corpora import SYLLABLES, make_edge_case_rows, generate_text
from tests.results import to_multiset, values

DOMAIN_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def model(corpus):
    return fit_domain_classifier(
        corpus(
            [(generate_text(500, 500, domain), domain) for domain in SYLLABLES],
            DOMAIN_SCHEMA,
        )
    )


def expected_tokens(plan: list, weight_col: str = "rate") -> Counter:
    totals = Counter()
    for row in plan:
        totals.update(
            {
                domain: row[weight_col] * row.n_tokens * probability
                for domain, probability in row.posteriors
            }
        )
    return totals


def test_sample_mixture_matches_domain_weights(spark, sample_dir, sample):
    plan = mixing_rates(spark, sample_dir).collect()
    total_tokens = sum(len(row.text.split()) for row in sample)
    targets = {
        domain: weight * total_tokens for domain, weight in DOMAIN_WEIGHTS.items()
    }

    assert sorted(row.doc_id for row in plan) == sorted(row.doc_id for row in sample)
    assert expected_tokens(plan) == pytest.approx(targets, abs=0.001 * total_tokens)
    assert expected_tokens(plan, "n_copies") == pytest.approx(
        targets, abs=0.03 * total_tokens
    )
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in plan)


def test_soft_memberships_yield_least_squares_rates_closest_to_uniform(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(10, 1000, 300)
    posteriors = rng.dirichlet([1.2, 1, 0.8], 300)
    rows = list(zip(range(300), token_counts.tolist(), posteriors.tolist()))
    memberships_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posteriors array<double>"
    ).coalesce(2)
    weights = {"a": 0.35, "b": 0.35, "c": 0.3}

    fitted_rows = sorted(
        fit_sampling_rates(
            memberships_df, list(weights), MixtureConfig(weights, tolerance=1e-4)
        ).collect()
    )

    token_mass = posteriors.T * token_counts
    residuals = np.array(list(weights.values())) * token_counts.sum() - token_mass.sum(
        axis=1
    )
    expected_rates = 1 + posteriors @ np.linalg.solve(
        token_mass @ posteriors, residuals
    )
    assert [row.rate for row in fitted_rows] == pytest.approx(expected_rates, abs=0.005)


@pytest.mark.parametrize(
    ("mixture", "rates"),
    [
        (MixtureConfig({"aa": 1, "bb": 1, "cc": 2}), [0.4, 0.8, 4.0]),
        (MixtureConfig({"aa": 1, "bb": 1, "cc": 2}, max_rate=1), [0.1, 0.2, 1.0]),
        (MixtureConfig({"aa": 0, "bb": 1, "absent": 5}), [0.0, 3.0, 1.0]),
        (
            MixtureConfig({"aa": 1, "bb": 1, "cc": 8}, max_rate=2, total_tokens=1000),
            [0.25, 0.5, 2.0],
        ),
        (
            MixtureConfig({"aa": 1, "bb": 1, "cc": 2}, optional=["cc"], max_rate=1),
            [0.425, 0.85, 1.0],
        ),
    ],
    ids=[
        "scarce domain",
        "no repeats",
        "partial weights",
        "out of reach",
        "optional domain",
    ],
)
def test_rates_stay_within_bounds(corpus, model, mixture, rates):
    rows = [
        (1, generate_text(1, 30, "aa"), 400),
        (2, generate_text(1, 30, "bb"), 200),
        (3, generate_text(1, 30, "cc"), 80),
    ]

    plan_df = build_sampling_plan(
        corpus(rows, "doc_id long, text string, size int"),
        model,
        mixture,
        tokens="size",
    )

    assert [row.rate for row in sorted(plan_df.collect())] == pytest.approx(
        rates, abs=0.01
    )


def test_mix_resamples_edge_case_rows_as_planned_and_preserves_columns(corpus, model):
    docs_df = corpus([*make_edge_case_rows(), (20, generate_text(1, 20_000, "bb"))])
    mixture = MixtureConfig({"aa": 2, "bb": 1})

    plan = build_sampling_plan(docs_df, model, mixture).collect()
    mixed_df = mix(docs_df, model, mixture)

    assert len(plan) == docs_df.count() and mixed_df.columns == docs_df.columns
    assert {0, 1} < {row.n_copies for row in plan}
    assert to_multiset(mixed_df, "doc_id") == to_multiset(
        (row.doc_id,) for row in plan for _ in range(row.n_copies)
    )


def test_sampling_is_noop_without_rows_tokens_or_domains(corpus, model):
    mixture = MixtureConfig({"aa": 1})
    empty_model = fit_domain_classifier(corpus([], DOMAIN_SCHEMA))

    assert build_sampling_plan(corpus([]), model, mixture).isEmpty()
    assert values(
        build_sampling_plan(corpus([(1, None), (2, " ")]), model, mixture), "n_copies"
    ) == [1, 1]
    assert to_multiset(
        build_sampling_plan(corpus([(1, "a b")]), empty_model, mixture)
    ) == to_multiset([(1, 2, None, [], 1.0, 1)])
