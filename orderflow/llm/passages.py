"""Remove passages that already appear in an earlier document, using Aho-Corasick automata of the repeated phrases.

1. Count all word windows (n-grams) to find the segments of each document that may be duplicated.
2. Shard the segments by where their windows first occur, so identical windows always land in the same shard.
3. Verify each shard's repeated passages by exact comparison, and compile them into an automaton.
4. Locate every occurrence with the automaton, and remove those that also appear in an earlier document.

The number of phrases grows with the corpus, so matching every text against every shard would take quadratic time.
Instead, each segment is routed to the only shard that can match it, and identical segments are deduplicated first.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import (
    Ragged,
    split_batches_by_text_size,
    concat_aranges,
    is_run_start,
)
from orderflow.llm.support.census import NgramCounts, count_ngrams, hash_windows
from orderflow.llm.support.rows import (
    join_on_row_key,
    select_keyed_text_bytes,
    materialize_and_free_shuffles,
    split_by_candidate_ids,
)
from orderflow.operators.skew import get_full_parallelism, salted_join, skew_join

# A cell is a bucket of this many consecutive first-occurrence positions. A segment stays within one cell and has at
# most this many windows, which bounds the distinct segments per cell no matter how many documents copy from it.
_WINDOWS_PER_CELL = 128

# An automaton uses about 300 bytes per word in its phrases.
WORDS_PER_SHARD = 100_000

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH_TYPE = pa.struct([("first_id", pa.int64()), *_SPAN_TYPE])

_CANDIDATE_SCHEMA = "doc_id long, row_key string, runs binary, n_windows long"
_SEGMENT_SCHEMA = "doc_id long, row_key string, place long, cell long, words binary"
_MATCH_SCHEMA = (
    "digest binary, matches array<struct<first_id: long, start: long, end: long>>"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"


def remove_repeated_passages(docs: DataFrame, *, window_words: int = 13) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. All windows are evaluated against the original input.
    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans (zero-based
    ``start``, exclusive ``end``) and the remaining ``text``, joined with single spaces.

    A null text is treated as empty, and long texts are not truncated. Rows that share an id, such as duplicate rows,
    are not deduplicated against each other. Rows with a null id are excluded from matching. Empty input returns no
    rows, and other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    texts_df = select_keyed_text_bytes(docs)
    segments_df, word_count = _find_candidate_segments(
        texts_df.filter(F.col("doc_id").isNotNull()), window_words
    )
    segments_df = segments_df.withColumn("digest", F.unhex(F.sha2("words", 256)))

    shard = F.pmod(
        F.xxhash64("cell"), F.lit(max(1, math.ceil(word_count / WORDS_PER_SHARD)))
    ).alias("shard")
    id_range_aggs = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    shards_df = (
        segments_df.groupBy(shard, "digest", "words")
        .agg(*id_range_aggs)
        .repartition(get_full_parallelism(docs), "shard")
    )
    matches_df = shards_df.groupBy("shard").applyInArrow(
        lambda table: _search_shard(table, window_words), _MATCH_SCHEMA
    )

    joined_df = salted_join(
        segments_df.drop("words", "cell"),
        matches_df,
        "digest",
        ["row_key", "place"],
        "inner",
    )
    exploded_df = joined_df.select("*", F.inline("matches"))
    span = F.struct(
        (F.col("place") + F.col("start")).alias("start"),
        (F.col("place") + F.col("end")).alias("end"),
    )
    spans_df = (
        exploded_df.filter("first_id < doc_id")
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set(span).alias("spans"))
    )
    cleaned_df = join_on_row_key(
        texts_df, materialize_and_free_shuffles(spans_df)
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)
    return cleaned_df.withColumn("text", F.col("text").cast("string"))


def _find_candidate_segments(
    texts_df: DataFrame, window_words: int
) -> tuple[DataFrame, int]:
    """Return the segments whose windows may appear in another document, and their approximate total word count."""

    def compute_window_hashes(texts: list[bytes]) -> Ragged:
        return Ragged.of(
            [hash_windows(text.split(), window_words) for text in texts], np.uint64
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_segments(batch, window_words)
            for batch in split_batches_by_text_size(batches)
        )

    candidates_df = count_ngrams(
        texts_df, compute_window_hashes, _find_candidate_runs, _CANDIDATE_SCHEMA
    )
    run_count = F.octet_length("runs") / (3 * 8)
    word_count = (
        candidates_df.agg(
            F.sum(F.col("n_windows") + run_count * (window_words - 1))
        ).first()[0]
        or 0
    )
    runs_df = candidates_df.groupBy("row_key").agg(F.first("runs").alias("runs"))
    return (
        materialize_and_free_shuffles(
            skew_join(
                split_by_candidate_ids(texts_df, candidates_df)[0], runs_df, "row_key"
            ).mapInArrow(extract_segments, _SEGMENT_SCHEMA)
        ),
        word_count,
    )


def _find_candidate_runs(counts: NgramCounts) -> pa.Table:
    """Return each document's runs of shared windows as (start, window count, cell), omitting documents with none."""
    cells = counts.origins.values // _WINDOWS_PER_CELL
    row_indices = counts.origins.row_numbers
    cell_run_lengths = np.diff(
        np.flatnonzero(is_run_start(cells) | is_run_start(row_indices)),
        append=len(cells),
    )
    starts = np.flatnonzero(concat_aranges(cell_run_lengths) % _WINDOWS_PER_CELL == 0)
    is_shared = counts.holders.values[starts] > 1
    starts, lengths = starts[is_shared], np.diff(starts, append=len(cells))[is_shared]
    runs = np.column_stack(
        [starts - counts.origins.offsets[row_indices[starts]], lengths, cells[starts]]
    )
    offsets = np.searchsorted(starts, counts.origins.offsets)
    candidates = pa.table(counts.labels).append_column(
        "runs", Ragged(runs.ravel(), 3 * offsets).pack()
    )
    return candidates.append_column(
        "n_windows", pa.array(Ragged(lengths, offsets).sums())
    ).filter(np.diff(offsets) > 0)


def _extract_segments(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    runs = Ragged.unpack(batch["runs"], np.int64)
    segments = []
    for text, doc_runs in zip(batch["text"].to_pylist(), runs):
        words = text.split()
        for start, count, _ in doc_runs.reshape(-1, 3).tolist():
            segments.append(b" ".join(words[start : start + count + window_words - 1]))
    return (
        batch.select(["doc_id", "row_key"])
        .take(runs.row_numbers[::3])
        .append_column("place", pa.array(runs.values[::3]))
        .append_column("cell", pa.array(runs.values[2::3]))
        .append_column("words", pa.array(segments, pa.binary()))
    )


def _search_shard(shard: pa.Table, window_words: int) -> pa.Table:
    """Build an automaton from a shard's repeated phrases, and find their occurrences in each of its segments."""
    shard = shard.sort_by("first_id")
    # One character per byte keeps the alphabet small, and padding with spaces makes phrases match whole words only.
    segments = [f" {words.decode('latin-1')} " for words in shard["words"].to_pylist()]
    id_ranges = zip(shard["first_id"].to_pylist(), shard["last_id"].to_pylist())
    automaton = ahocorasick.Automaton()
    for phrase, first_id in _find_repeated_phrases(segments, id_ranges, window_words):
        automaton.add_word(phrase, first_id)
    automaton.make_automaton()
    matches = [
        _find_matches(automaton, segment, window_words) if len(automaton) else []
        for segment in segments
    ]
    return pa.table(
        {"digest": shard["digest"], "matches": pa.array(matches, pa.list_(_MATCH_TYPE))}
    )


def _find_repeated_phrases(
    segments: list[str], id_ranges: Iterator[tuple[int, int]], window_words: int
) -> Iterator[tuple[str, int]]:
    """Yield single-window phrases covering every repeated passage, each with the id of the first document it is in.

    A passage is a run of windows first seen in the same document, and is repeated if a later document contains it too.
    The segments must be sorted by ``first_id``.
    """
    first_id_by_window = {}
    for segment, (first_id, last_id) in zip(segments, id_ranges):
        space_offsets = _find_space_offsets(segment)
        windows = [
            segment[start : end + 1]
            for start, end in zip(space_offsets, space_offsets[window_words:])
        ]
        for earliest_id, run in groupby(
            windows, lambda window: first_id_by_window.setdefault(window, first_id)
        ):
            if earliest_id < last_id:
                passage = list(run)
                yield from (
                    (phrase, earliest_id)
                    for phrase in (*passage[::window_words], passage[-1])
                )


def _find_matches(
    automaton: ahocorasick.Automaton, segment: str, window_words: int
) -> list[tuple[int, int, int]]:
    """Return ``(first_id, start, end)`` word spans, merging adjacent or overlapping matches with the same id."""
    word_index_by_offset = {
        offset: index for index, offset in enumerate(_find_space_offsets(segment))
    }
    matches = []
    for end_offset, first_id in automaton.iter(segment):
        end = word_index_by_offset[end_offset]
        extends_previous = (
            matches
            and matches[-1][0] == first_id
            and matches[-1][2] >= end - window_words
        )
        matches.append(
            (
                first_id,
                matches.pop()[1] if extends_previous else end - window_words,
                end,
            )
        )
    return matches


def _find_space_offsets(segment: str) -> list[int]:
    """Return the character offsets of the spaces in a space-padded segment."""
    return list(
        accumulate((len(word) + 1 for word in segment[1:-1].split(" ")), initial=0)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        word_counts, removed_spans, texts = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words, spans = text.split(), _merge_spans(spans or [])
            retained_spans = zip(
                [0, *(end for _, end in spans)],
                [*(start for start, _ in spans), len(words)],
            )
            texts.append(
                b" ".join(
                    b" ".join(words[start:end])
                    for start, end in retained_spans
                    if start < end
                )
            )
            word_counts.append(len(words))
            removed_spans.append(spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(word_counts, pa.int64()),
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in spans)
                        for spans in removed_spans
                    ],
                    pa.int64(),
                ),
                "removed": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
                "text": pa.array(texts, pa.binary()),
            }
        )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
