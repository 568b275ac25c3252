"""An exact substring join that scales to any number of terms and texts.

Spark would plan a ``contains`` join as a comparison of every term with every text. Instead, each text is split into
sliding windows of the terms' lengths, which are equi-joined to the terms. Two properties prune the candidate windows:

1. A match lies within a run of characters from the terms' alphabet. For order numbers, such runs are a small part
   of a log.
2. A match has the same *shape* as a term, meaning its text with every digit replaced by 0. Billions of order numbers
   share just a few shapes.

Short terms get separate runs and windows, so that one short term doesn't slow down the search for all the others.
The cost therefore scales with the texts and the matches, never with terms times texts. Positions are UTF-8 byte
offsets, which allow constant-time access and give the same matches as character offsets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.rows import evaluate_once, select_with_computed
from orderflow.operators.skew import MAX_BROADCAST_KEYS, skew_join
from orderflow.storage import materialize

# Broadcast the terms if they fit in this much memory, so that only the matches are shuffled.
MAX_BROADCAST_TERM_BYTES = 32 << 20

_BYTES_PER_HASH_ENTRY = 64
_MAX_PREFIX_BYTES = 32
_SHORT_TERM_BYTES = 5
_NON_ASCII_CODE_POINT = 128


class _TermSummary(NamedTuple):
    """Statistics for one length class of terms. Lengths are in bytes, and all non-ASCII code points count as one."""

    shortest: int
    longest: int
    fewest_characters: int
    code_points: list[int]
    hash_table_bytes: int


def join_on_substring(
    terms: DataFrame, term_col: str, texts: DataFrame, text_col: str
) -> DataFrame:
    """Join terms to the texts that contain them, using literal, case-sensitive matching.

    Returns the distinct combinations of ``term_col`` and the columns of ``texts`` other than ``text_col``. Null or
    empty terms and null texts never match. ``terms`` is read twice.
    """
    valid_terms = terms.select(term_col).filter(F.col(term_col) != "")
    shapes = materialize(
        valid_terms.groupBy(_get_text_shape(term_col).alias("_shape")).count()
    )
    summaries = _summarize_terms(shapes)
    if not summaries:
        return (
            texts.drop(text_col)
            .withColumn(term_col, F.lit(None).cast("string"))
            .limit(0)
        )

    windows = _extract_candidate_windows(
        _extract_character_runs(texts, text_col, summaries), shapes, summaries
    )
    matches_term = F.col("_window") == F.col(term_col).cast("binary")
    if (
        sum(summary.hash_table_bytes for summary in summaries)
        <= MAX_BROADCAST_TERM_BYTES
    ):
        matches = windows.join(F.broadcast(valid_terms.distinct()), matches_term)
    else:
        matches = skew_join(
            _filter_by_term_shape(windows, shapes), valid_terms.distinct(), matches_term
        )
    return matches.select(*texts.drop(text_col).columns, term_col).distinct()


def _summarize_terms(shapes: DataFrame) -> list[_TermSummary]:
    """Collect one small summary per length class (short or long) from the term shapes and the ``count`` of each."""
    characters = shapes.select(
        "*", F.posexplode(F.split("_shape", "")).alias("position", "character")
    )
    byte_length = F.octet_length("_shape")
    summaries = characters.groupBy(byte_length <= _SHORT_TERM_BYTES).agg(
        F.min(byte_length),
        F.max(byte_length),
        F.min(F.when(F.col("position") == 0, F.length("_shape"))),
        F.collect_set(F.least(F.ascii("character"), F.lit(_NON_ASCII_CODE_POINT))),
        F.sum(
            F.when(
                F.col("position") == 0,
                F.col("count") * (byte_length + _BYTES_PER_HASH_ENTRY),
            )
        ),
    )
    return [_TermSummary(*values) for _, *values in summaries.collect()]


def _extract_character_runs(
    texts: DataFrame, text_col: str, summaries: list[_TermSummary]
) -> DataFrame:
    """Explode ``text_col`` into one ``_run`` per run of a length class's alphabet of at least ``_shortest`` bytes."""
    char_ranges = {ord("0"): "0-9", _NON_ASCII_CODE_POINT: r"\x80-\x{10FFFF}"}

    def extract_runs(summary: _TermSummary) -> Column:
        alphabet = "".join(
            char_ranges.get(code, rf"\x{code:02X}")
            for code in sorted(summary.code_points)
        )
        pattern = (
            f"[{alphabet}]{{{min(summary.fewest_characters, _MAX_PREFIX_BYTES)},}}+"
        )
        runs = F.regexp_extract_all(text_col, F.lit(pattern), 0)
        return F.struct(F.lit(summary.shortest).alias("_shortest"), runs.alias("_run"))

    runs_by_class = texts.select(
        "*", F.inline(F.array(*map(extract_runs, summaries)))
    ).drop(text_col)
    return runs_by_class.withColumn("_run", F.explode("_run")).filter(
        F.octet_length("_run") >= F.col("_shortest")
    )


def _extract_candidate_windows(
    runs: DataFrame, shapes: DataFrame, summaries: list[_TermSummary]
) -> DataFrame:
    """Extract a term-length ``_window`` and its ``_window_shape`` wherever a run matches a term's shape prefix.

    Term lengths are looked up by prefix hash, with a bucket count that bounds the broadcast size regardless of the
    number of terms. A hash collision only adds a false positive, which the exact join removes.
    """
    num_prefix_buckets = max(
        MAX_BROADCAST_KEYS // sum(s.longest - s.shortest + 1 for s in summaries), 1
    )
    shape = F.col("_shape").cast("binary")
    start = F.col("_start")
    length = F.col("_length")

    def build_prefix_key(position: Column, min_length: Column) -> Column:
        prefix = F.substring(
            shape, position, F.least(min_length, F.lit(_MAX_PREFIX_BYTES))
        )
        return min_length.cast("bigint") * num_prefix_buckets + _bucket(
            prefix, num_prefix_buckets
        )

    class_min_length = F.array_max(
        F.filter(
            F.lit([s.shortest for s in summaries]), lambda size: size <= F.length(shape)
        )
    )
    term_lengths = select_with_computed(
        shapes,
        _opening=build_prefix_key(F.lit(1), class_min_length),
        _length=F.length(shape),
    ).distinct()
    matches_prefix = build_prefix_key(start, F.col("_shortest")) == F.col("_opening")
    return (
        evaluate_once(
            runs,
            _bytes=F.col("_run").cast("binary"),
            _shape=_get_text_shape("_run").cast("binary"),
        )
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(1), F.length(shape) - F.col("_shortest") + 1)),
        )
        .join(
            F.broadcast(term_lengths),
            matches_prefix & (start + length - 1 <= F.length(shape)),
        )
        .withColumn("_window", F.substring("_bytes", start, length))
        .withColumn("_window_shape", F.substring(shape, start, length))
    )


def _filter_by_term_shape(windows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Prefilter windows by term shape before the shuffle. Hash bucketing bounds the broadcast size."""
    buckets = select_with_computed(
        shapes, _bucket=_bucket(F.col("_shape").cast("binary"), MAX_BROADCAST_KEYS)
    ).distinct()
    matches_bucket = _bucket(F.col("_window_shape"), MAX_BROADCAST_KEYS) == F.col(
        "_bucket"
    )
    return windows.join(F.broadcast(buckets), matches_bucket, "left_semi")


def _get_text_shape(text_col: str) -> Column:
    return F.translate(text_col, "123456789", "0" * 9)


def _bucket(shape: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(shape), F.lit(num_buckets))
