"""Tests that passage deduplication matches a brute-force reference that indexes every word window."""

import random

import pytest

from orderflow.llm.passages import remove_repeated_passages
from orderflow.llm.queries import passage_removals
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.results import to_multiset

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def expected_passage_dedup(rows: list[tuple], window_words: int = 13) -> list[tuple]:
    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window_words + 1):
            min_doc_id_by_window.setdefault(
                tuple(words[start : start + window_words]), doc_id
            )
    results = []
    for doc_id, words in docs:
        starts = range(len(words) - window_words + 1) if doc_id is not None else ()
        removed_positions = {
            s + offset
            for s in starts
            if min_doc_id_by_window[tuple(words[s : s + window_words])] < doc_id
            for offset in range(window_words)
        }
        cleaned_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), cleaned_text.decode())
        )
    return results


def test_sample_passage_removals_match_sql(spark, sample_dir, stated):
    assert to_multiset(passage_removals(spark, sample_dir)) == to_multiset(
        stated("passage_removals")
    )


def test_edge_case_rows_match_reference(corpus):
    assert to_multiset(
        remove_repeated_passages(corpus(make_edge_case_rows())), *COLUMNS
    ) == to_multiset(expected_passage_dedup(make_edge_case_rows()))


def test_removes_only_full_windows_seen_in_earlier_documents(corpus):
    rows = [
        (1, "a b c d a b c"),
        (2, "x a  b\nc y c d a z"),
        (3, "A b c xa b c d"),
        (4, "x y z"),
        (0, "a b"),
    ]

    assert to_multiset(
        remove_repeated_passages(corpus(rows), window_words=3),
        "doc_id",
        "removed",
        "text",
    ) == to_multiset(
        [
            (1, [], "a b c d a b c"),
            (2, [(1, 4), (5, 8)], "x y z"),
            (3, [(4, 7)], "A b c xa"),
            (4, [], "x y z"),
        ]
        + [(0, [], "a b")]
    )


@pytest.mark.parametrize(("width", "keys"), [(13, 1 << 32), (13, 256), (1, 16)])
def test_overlapping_passages_match_reference_with_many_shards_and_fingerprint_collisions(
    corpus, monkeypatch, width, keys
):
    monkeypatch.setattr("orderflow.llm.passages.WORDS_PER_SHARD", 500)
    monkeypatch.setattr("orderflow.llm.support.census.KEYS_PER_RANGE", keys)
    rng = random.Random(3)
    source_words = generate_text(0, 600).split()

    def sample_passage() -> str:
        return " ".join(
            source_words[(start := rng.randrange(600)) : start + rng.randrange(5, 200)]
        )

    rows = [
        (
            rng.randrange(500),
            f"{sample_passage()} {generate_text(seed, seed % 20)} {sample_passage()}",
        )
        for seed in range(1, 80)
    ]

    assert to_multiset(
        remove_repeated_passages(corpus(rows), window_words=width), *COLUMNS
    ) == to_multiset(expected_passage_dedup(rows, width))


def test_empty_input_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).isEmpty()
