"""Tests that line deduplication uses exact counts and is unaffected by Bloom filter false positives."""

from collections import defaultdict

import pytest

from orderflow.llm.lines import (
    _find_candidate_duplicates,
    _build_duplicate_filters,
    remove_repeated_lines,
)
from orderflow.llm.queries import line_removals
from orderflow.llm.support.rows import select_keyed_text_bytes
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.results import to_multiset


def expected_line_dedup(rows: list[tuple], choose=min) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in docs:
        for line in lines:
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_id_by_line = {
        line: choose(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(doc_ids) >= 3
    }
    deduplicated_docs = [
        [
            line
            for line in lines
            if canonical_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in docs
    ]
    return [
        (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        for (doc_id, lines), kept_lines in zip(docs, deduplicated_docs)
    ]


def test_sample_line_removals_match_sql(spark, sample_dir, stated):
    assert to_multiset(line_removals(spark, sample_dir)) == to_multiset(
        stated("line_removals")
    )


@pytest.mark.parametrize(
    ("keep", "choose", "filter_bytes"), [("first", min, 1 << 20), ("last", max, 8)]
)
def test_edge_case_rows_match_reference_even_with_saturated_bloom_filter(
    corpus, keep, choose, filter_bytes
):
    cleaned_df = remove_repeated_lines(
        corpus(make_edge_case_rows()), keep=keep, max_filter_bytes=filter_bytes
    )

    assert to_multiset(cleaned_df) == to_multiset(
        expected_line_dedup(make_edge_case_rows(), choose)
    )


def test_thresholds_use_code_point_length_and_document_frequency(corpus):
    long_line = "é" * 19 + "a"
    short_line = "é" * 19
    two_doc_line = "in just two documents, often"
    rows = [
        (1, f"{long_line}\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{long_line}"),
        (2, f" {long_line[:-1]}A\r\n{short_line}\n{two_doc_line}\n"),
        (3, f"{long_line}\n{short_line}\n{long_line}"),
        (0, long_line),
    ]

    assert to_multiset(remove_repeated_lines(corpus(rows), keep="last")) == to_multiset(
        [
            (1, 5, 2, f"{short_line}\n{two_doc_line}\n{two_doc_line}"),
            (2, 4, 1, f"{short_line}\n{two_doc_line}\n"),
            (3, 3, 0, rows[2][1]),
            (0, 1, 1, ""),
        ]
    )


def test_few_unique_lines_are_shuffled_and_broadcast_size_is_bounded(corpus):
    rows = [
        (seed, f"{generate_text(seed, 8)}\n{generate_text(seed // 2 + 9000, 8)}")
        for seed in range(4000)
    ]
    texts_df = select_keyed_text_bytes(corpus(rows))

    candidate_counts = dict(
        _find_candidate_duplicates(texts_df, 20, 1 << 20)
        .groupBy("line")
        .count()
        .collect()
    )

    assert candidate_counts[1] == 4000 and candidate_counts.get(0, 0) < 40
    assert _build_duplicate_filters(texts_df, 20, 512).values.nbytes <= 512


def test_empty_input_returns_no_rows(corpus):
    assert remove_repeated_lines(corpus([])).isEmpty()
