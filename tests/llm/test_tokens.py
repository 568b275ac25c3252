"""Tests that per-word encoding matches full-text tokenization and that token IDs round-trip through the token store."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderflow.llm.formats.wavelet import BLOCK_BITS, Shard, write_shard
from orderflow.llm.queries import stored_tokens, get_tokenizer_path
from orderflow.llm.support.arrays import Ragged
from orderflow.llm.support.tokens import CachingEncoder
from orderflow.llm.token_store import write_token_store
from tests.llm.corpora import unpack_ids, make_edge_case_rows, generate_text
from tests.results import to_multiset

FRAGMENTS = [
    *"  \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\ufeff\x00aZ7é©…日😀'.",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder() -> CachingEncoder:
    return CachingEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


def serialize_shard(token_ids: np.ndarray) -> bytes:
    stream = pa.BufferOutputStream()
    write_shard(stream, pa.array([1]), Ragged.of([token_ids], np.uint32))
    return stream.getvalue().to_pybytes()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, encode, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=7)

    assert [token_ids.tolist() for token_ids in encoded] == [
        [*encode(text), 7] for text in texts
    ]


def test_full_cache_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr("orderflow.llm.support.tokens.MEMORY_BYTES", 2000)

    for text in (generate_text(seed, 700) for seed in range(4)):
        assert encoder.encode(pa.array([text]), end_id=0).values.tolist() == [
            *encode(text),
            0,
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words,\nand more"

    token_ids = CachingEncoder(path.read_text(encoding="utf-8")).encode(
        pa.array([text]), end_id=1
    )

    assert token_ids.values.tolist() == [
        *Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids,
        1,
    ]


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, 1), (9, 2), (5000, 256), (BLOCK_BITS, 257), (3 * BLOCK_BITS + 5, 90_000)],
)
def test_shard_access_count_and_locate_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    token_ids = 3 * rng.integers(0, alphabet, length, np.uint32)
    positions = np.array([0, length - 1, *rng.integers(0, length, 50)])

    shard = Shard(pa.BufferReader(serialize_shard(token_ids)))

    assert np.array_equal(shard.documents().values, token_ids)
    assert np.array_equal(shard.access(positions), token_ids[positions])
    for token in (*token_ids[positions[:5]], 1):
        assert np.array_equal(shard.locate(token), np.flatnonzero(token_ids == token))
        assert shard.count(token) == np.count_nonzero(token_ids == token)
        assert shard.count(token, length // 3, length // 2) == np.count_nonzero(
            token_ids[length // 3 : length // 2] == token
        )


def test_shard_is_smaller_than_raw_bit_planes_and_detects_corruption(encode):
    token_ids = np.array(encode(generate_text(1, 30_000)), np.uint32)
    content = bytearray(serialize_shard(token_ids))
    assert 8 * len(content) < len(token_ids) * np.log2(len(np.unique(token_ids)))

    # Flip one bit to simulate corruption.
    content[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard(pa.BufferReader(content)).documents()


def test_sample_tokens_round_trip_in_doc_id_order(spark, sample_dir, sample, encode):
    token_ids_by_doc = {
        row.doc_id: np.array([*encode(row.text), 0], "<u4") for row in sorted(sample)
    }
    starts = accumulate(map(len, token_ids_by_doc.values()), initial=0)

    assert to_multiset(stored_tokens(spark, sample_dir)) == to_multiset(
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, token_ids), start in zip(token_ids_by_doc.items(), starts)
    )


def test_store_round_trips_and_queries_edge_case_rows_and_rejects_overwrite(
    corpus, encode, out, tiny_hot_groups
):
    docs_df = corpus(make_edge_case_rows())
    store = write_token_store(
        docs_df, out, get_tokenizer_path(), end_id=0, shard_tokens=200
    )

    stored_rows = store.documents().orderBy("start").collect()
    all_tokens = [token for row in stored_rows for token in unpack_ids(row.ids)]
    query_token = all_tokens[3]
    range_start = stored_rows[5].start - 20

    assert to_multiset(
        (row.doc_id, unpack_ids(row.ids)) for row in stored_rows
    ) == to_multiset(
        (doc_id, [*encode(text), 0]) for doc_id, text in make_edge_case_rows()
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in make_edge_case_rows()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
    assert [row.start for row in stored_rows[1:]] == list(
        accumulate(row.n_tokens for row in stored_rows[:-1])
    )
    assert to_multiset(
        store.tokens_between(range_start, range_start + 900)
    ) == to_multiset(list(enumerate(all_tokens))[range_start : range_start + 900])
    assert to_multiset(store.count([query_token, 0, 49_999])) == to_multiset(
        (token, all_tokens.count(token)) for token in (query_token, 0, 49_999)
    )
    assert to_multiset(store.occurrences(query_token)) == to_multiset(
        (row.start + offset, row.doc_id, offset)
        for row in stored_rows
        for offset, token in enumerate(unpack_ids(row.ids))
        if token == query_token
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, out, get_tokenizer_path(), end_id=0)


def test_empty_input_creates_empty_store(corpus, out):
    assert (
        write_token_store(corpus([]), out, get_tokenizer_path(), end_id=0)
        .documents()
        .isEmpty()
    )
