"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import jaccard
from orderflow.llm.jaccard import _Similarity, drop_near_duplicates, jaccard_join
from orderflow.llm.queries import near_duplicate_classes
from tests.llm.corpora import edited, make_edge_case_rows, generate_text
from tests.results import to_multiset


def brute_force_jaccard(
    rows: list[tuple], shingle_words: int = 5, min_percent: int = 80
) -> list[tuple]:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id, degree)
        for row, shingles, component_id, degree in zip(
            rows, shingle_sets, component_ids, degrees
        )
    ]


def make_near_duplicate_docs() -> list[tuple]:
    """Return rows where one third are variants of a single text and the rest share a common passage."""
    variants = [edited(generate_text(0, 120), seed, seed % 4) for seed in range(60)]
    shared_passage_texts = [
        edited(
            f"{generate_text(1, 40)} {generate_text(2 + seed // 4, 3 * (seed // 4))}",
            seed,
            seed % 2,
        )
        for seed in range(120)
    ]
    return list(enumerate(shared_passage_texts + variants))


def test_sample_near_duplicate_classes_match_sql(spark, sample_dir, stated):
    assert to_multiset(near_duplicate_classes(spark, sample_dir)) == to_multiset(
        stated("near_duplicate_classes")
    )


def test_edge_case_rows_match_brute_force(corpus):
    assert to_multiset(jaccard_join(corpus(make_edge_case_rows()))) == to_multiset(
        brute_force_jaccard(make_edge_case_rows())
    )


def test_threshold_is_inclusive_and_components_are_transitive(corpus):
    words = [f"w{i}" for i in range(200)]
    rows = [(size, " ".join(words[: size + 4])) for size in (63, 80, 100, 125, 157)]

    assert to_multiset(jaccard_join(corpus(rows))) == to_multiset(
        [
            (63, 63, 63, 0),
            (80, 80, 80, 1),
            (100, 100, 80, 2),
            (125, 125, 80, 1),
            (157, 157, 157, 0),
        ]
    )


@pytest.mark.parametrize(
    ("width", "percent", "orders", "keys"),
    [(5, 80, 3, 1 << 32), (2, 55, 1, 64), (3, 90, 5, 512)],
)
def test_matches_brute_force_with_tiling_bucketing_and_fingerprint_collisions(
    corpus, monkeypatch, width, percent, orders, keys
):
    monkeypatch.setattr("orderflow.llm.jaccard.BLOCK_SETS", 16)
    monkeypatch.setattr("orderflow.llm.jaccard._BUCKET_BITS", 6)
    monkeypatch.setattr("orderflow.llm.jaccard._COLUMNS_AT_ONCE", 50)
    monkeypatch.setattr("orderflow.llm.support.census.KEYS_PER_RANGE", keys)

    joined_df = jaccard_join(
        corpus(make_near_duplicate_docs()),
        shingle_words=width,
        min_percent=percent,
        orders=orders,
    )

    assert to_multiset(joined_df) == to_multiset(
        brute_force_jaccard(make_near_duplicate_docs(), width, percent)
    )


def test_docs_differing_only_by_serial_number_collapse_to_one_node(corpus, monkeypatch):
    def make_variants(text: str, num_unique_words: int, count: int) -> list[str]:
        return [
            " ".join(
                [
                    text,
                    *(
                        f"{num_unique_words}/{serial}/{n}"
                        for n in range(num_unique_words)
                    ),
                ]
            )
            for serial in range(count)
        ]

    # The first group is fully connected, the second is connected only through its base text, and the third has no edges.
    texts = [
        *make_variants(generate_text(1, 60), 1, 150),
        *make_variants(generate_text(2, 60), 10, 50),
        generate_text(2, 60),
    ]
    texts += make_variants(generate_text(3, 60), 9, 50)
    original_link, node_counts = jaccard._link, []
    monkeypatch.setattr(
        jaccard,
        "_link",
        lambda nodes_df, similarity: node_counts.append(nodes_df.count())
        or original_link(nodes_df, similarity),
    )

    assert to_multiset(jaccard_join(corpus(enumerate(texts)))) == to_multiset(
        brute_force_jaccard(list(enumerate(texts)))
    )
    assert node_counts == [4]


@pytest.mark.parametrize("size", [100, 3277, 4095, 30_000, 2_000_000])
def test_sets_25_percent_apart_in_size_share_a_bucket_with_bounded_fan_out(size):
    similarity = _Similarity(5, 80, orders=3)
    prefix = np.arange(size // 5) + 123_456_789

    small_set_buckets, large_set_buckets = (
        set(similarity._buckets(prefix, set_size)) for set_size in (size, size * 5 // 4)
    )

    assert (
        small_set_buckets & large_set_buckets
        and len(small_set_buckets | large_set_buckets) <= 4
    )


def test_candidate_pairs_must_share_a_prefix_shingle_in_every_ordering():
    prefixes = [
        np.array(prefix_by_order, np.int64).tobytes()
        for prefix_by_order in ([1, 5], [1, 5], [1, 6], [2, 5])
    ]
    tile = pa.table({"prefixes": prefixes, "buckets": [[0]] * 4, "bucket": [0] * 4})
    all_rows_mask = np.ones(4, bool)

    left, right = _Similarity(5, 80, orders=2)._candidates(
        tile, np.full(4, 10), all_rows_mask, all_rows_mask
    )

    assert list(zip(left, right)) == [(0, 1)]


def test_keeps_one_row_per_component_and_preserves_columns(corpus):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (4, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (4, other_text),
        (8, None),
        (9, None),
    ]
    docs_df = corpus([*rows, (None, "no id"), (None, "no id")])

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(3, text + " more"), (4, other_text), (8, None), (9, None), (None, "no id")]
    )


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(corpus):
    assert jaccard_join(corpus([])).isEmpty()
    with pytest.raises(ValueError):
        jaccard_join(corpus([]), min_percent=0)
