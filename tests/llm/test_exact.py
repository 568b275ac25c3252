"""Tests that exact deduplication groups identical texts regardless of the merge tree's shape."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm.exact import drop_exact_duplicates, find_exact_duplicates
from orderflow.llm.queries import exact_copy_groups
from tests.llm.corpora import make_edge_case_rows
from tests.results import to_multiset


def reference_deduplicate(rows: list[tuple], choose) -> list[tuple]:
    results, seen_texts = [], set()
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        group_ids = [
            other_id for other_id, other_text in rows if (other_text or "") == text
        ]
        canonical_id = choose(set(group_ids) - {None}, default=None)
        is_kept = doc_id == canonical_id and text not in seen_texts
        seen_texts |= {text} if is_kept else set()
        results.append(
            (
                doc_id,
                canonical_id,
                len(group_ids),
                is_kept,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    return results


def test_sample_duplicate_groups_match_sql(spark, sample_dir, stated):
    assert to_multiset(exact_copy_groups(spark, sample_dir)) == to_multiset(
        stated("exact_copy_groups")
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_edge_case_rows_by_text(corpus, keep, choose):
    assert to_multiset(
        find_exact_duplicates(corpus(make_edge_case_rows()), keep=keep)
    ) == to_multiset(reference_deduplicate(make_edge_case_rows(), choose))


@pytest.mark.parametrize("fan_in", [2, 3, 64])
def test_merge_tree_handles_skewed_text_at_any_fan_in(corpus, monkeypatch, fan_in):
    monkeypatch.setattr("orderflow.llm.exact.ENTRIES_PER_RUN", 20)
    rows = [(i - 300, "hot" if i % 3 == 0 else f"text {i % 250}") for i in range(600)]

    assert to_multiset(
        find_exact_duplicates(corpus(rows).repartition(11), fan_in=fan_in)
    ) == to_multiset(reference_deduplicate(rows, min))


def test_digest_collision_raises(corpus, monkeypatch):
    monkeypatch.setattr(
        "orderflow.llm.exact._identity", lambda: F.lit(bytes(48)).alias("identity")
    )

    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(corpus([(1, "one"), (2, "two")]))


def test_keeps_one_row_per_text_and_preserves_columns(corpus):
    docs_df = corpus(make_edge_case_rows())

    deduplicated_df = drop_exact_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == Counter(
        (doc_id, text or "")
        for (doc_id, text), result in zip(
            make_edge_case_rows(), reference_deduplicate(make_edge_case_rows(), min)
        )
        if result[3]
    )


def test_empty_input_returns_no_groups(corpus):
    assert find_exact_duplicates(corpus([])).isEmpty()
