"""Tests that sequence packing places every token exactly once and uses a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.packing import assemble_sequences, pack_documents
from orderflow.llm.packing_plan import (
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_packing,
)
from orderflow.llm.queries import packed_pieces, get_tokenizer_path
from tests.llm.corpora import unpack_ids, make_edge_case_rows, generate_text
from tests.results import to_multiset


def split_into_pieces(
    token_ids: list[int], capacity: int
) -> list[tuple[int, int, list[int]]]:
    ends = range(len(token_ids), 0, -capacity)[::-1]
    return [
        (piece_index, start, token_ids[start:end])
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def group_pieces_by_sequence(pieces: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and end <= capacity
    return sequences


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_has_exactly_one_slot_per_piece(counts):
    plan = plan_packing(np.array([0, *counts]))
    slot_counts = Counter()

    for pattern, repeats in plan.items():
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        for length in pattern:
            slot_counts[length] += repeats
    assert slot_counts == Counter(dict(enumerate(counts, 1)))


def test_fit_finds_patterns_missed_by_greedy_longest_first():
    histogram = np.zeros(101, np.int64)
    histogram[[45, 30, 25]] = 6000
    patterns = enumerate_full_patterns(histogram)

    assert patterns.tolist() == [[45, 30, 25]]
    assert fit_pattern_counts(patterns, histogram) == pytest.approx([6000])
    assert plan_packing(histogram) == {(45, 30, 25): 6000}


def test_large_histogram_packs_close_to_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.1, 1_000_000).astype(int) % 1023 + 1
    )

    assert (
        plan_packing(np.bincount(lengths, minlength=1025)).total()
        <= 1.001 * lengths.sum() / 1024
    )


def test_packs_all_sample_tokens_with_minimal_padding(
    spark, sample_dir, sample, encode
):
    pieces = packed_pieces(spark, sample_dir).collect()

    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        (
            row.doc_id,
            piece_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for row in sample
        for piece_index, start, token_ids in split_into_pieces(
            [*encode(row.text), 2], 1024
        )
    )
    assert (
        len(group_pieces_by_sequence(pieces, 1024))
        <= 1.01 * sum(piece.length for piece in pieces) / 1024
    )


def test_packs_and_assembles_edge_case_rows_with_skewed_lengths(
    corpus, encode, tiny_hot_groups
):
    boundary_rows = [(30 + size, "a" + " a" * (size - 2)) for size in (63, 64, 65, 128)]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        *((doc_id, generate_text(1, 4)) for doc_id in range(200, 400)),
    ]

    packed_df = pack_documents(
        corpus(rows), get_tokenizer_path(), end_id=2, capacity=64
    )

    pieces = packed_df.collect()
    assert to_multiset(
        (piece.doc_id, piece.piece, piece.start, unpack_ids(piece.ids))
        for piece in pieces
    ) == to_multiset(
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in split_into_pieces([*encode(text), 2], 64)
    )
    assert to_multiset(
        assemble_sequences(packed_df), "sequence_id", "ids", "doc_ids"
    ) == to_multiset(
        (
            sequence_id,
            b"".join(piece.ids for piece in sequence_pieces),
            [piece.doc_id for piece in sequence_pieces],
        )
        for sequence_id, sequence_pieces in group_pieces_by_sequence(pieces, 64).items()
    )


def test_empty_input_returns_no_pieces(corpus):
    assert pack_documents(corpus([]), get_tokenizer_path(), end_id=2).isEmpty()
