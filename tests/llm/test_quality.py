"""Tests for document quality metrics and host filtering based on failure rates shrunk towards a Beta prior."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm.quality import (
    BetaPrior,
    extract_host,
    evaluate_quality,
    compute_text_metrics,
)
from orderflow.llm.queries import quality_verdicts
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.results import to_multiset, get_executed_plan

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SOURCE_SCHEMA = "doc_id long, text string, source string"


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_metrics_match_reference_and_passing_documents_are_kept(
    spark, sample_dir, sample
):
    quality_df = quality_verdicts(spark, sample_dir)

    assert to_multiset(quality_df, *METRIC_COLUMNS) == to_multiset(
        expected_metrics(row.doc_id, row.text) for row in sample
    )
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_metrics_match_reference_for_edge_cases_and_boundary_values(corpus):
    def make_repetitive_text(num_repeats: int) -> str:
        return " ".join(
            ["a"] * num_repeats + [f"w{i}" for i in range(50 - num_repeats)]
        )

    rows = [
        *make_edge_case_rows(),
        (20, make_repetitive_text(25)),
        (21, make_repetitive_text(26)),
        (22, "a #*\n\n \n \na #*\na #* \n<$%&|>"),
    ]

    quality_df = evaluate_quality(corpus([(*row, None) for row in rows], SOURCE_SCHEMA))

    assert to_multiset(quality_df, *METRIC_COLUMNS) == to_multiset(
        expected_metrics(*row) for row in rows
    )
    assert to_multiset(
        quality_df.filter("doc_id IN (20, 21)"), "doc_id", "kept"
    ) == to_multiset([(20, True), (21, False)])


def test_host_is_rejected_only_with_sufficient_evidence(corpus, tiny_hot_groups):
    counts_by_host = {
        "spam": (40, 10),
        "unlucky": (2, 1),
        "large": (30, 370),
        **{f"good{n}": (n % 3, 20) for n in range(30)},
    }
    rows = [
        (text, host)
        for host, (n_failed, n_passed) in counts_by_host.items()
        for text in ["junk"] * n_failed + [generate_text(1, 60)] * n_passed
    ]

    quality_df = evaluate_quality(
        corpus([(doc_id, *row) for doc_id, row in enumerate(rows)], SOURCE_SCHEMA)
    )

    assert quality_df.count() == len(rows)
    assert to_multiset(
        quality_df.filter("NOT base_failed AND NOT kept"), "host"
    ) == to_multiset([("spam",)] * 10)
    assert 0.1 < quality_df.filter("host = 'unlucky'").first().host_failure_rate < 0.5


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 3000)
    host_stats = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 3000)).tolist()
    )

    prior = BetaPrior.fit(
        spark.createDataFrame(list(host_stats), "documents long, failures long")
    )

    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url_and_metrics_use_no_python_udfs(spark):
    pages_df = spark.sql(
        "VALUES (1, 'a', 'https://WWW.Example.org/x'), (2, 'b', 'not a url') AS t(doc_id, text, url)"
    )

    assert to_multiset(
        evaluate_quality(pages_df, host=extract_host(F.col("url"))), "host"
    ) == to_multiset([("example.org",), (None,)])
    assert not re.search(
        "Python|Arrow",
        get_executed_plan(
            spark.range(1).select(compute_text_metrics(F.col("id").cast("string")))
        ),
    )


def test_empty_input_returns_no_rows(corpus):
    assert evaluate_quality(corpus([], SOURCE_SCHEMA)).isEmpty()
