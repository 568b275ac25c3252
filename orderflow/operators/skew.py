"""Join helpers for skewed keys and for inputs of very different sizes."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderflow.storage import materialize

# Maximum size in bits (2 MB) of a broadcast key bitmap, stored as one 64-bit word per row.
KEY_BITMAP_BITS = 1 << 24

# This many keys fill a quarter of the bitmap, giving a false positive rate of about 25%.
MAX_BROADCAST_KEYS = 1 << 22

# A key is hot if its row count exceeds both the average rows per task and this minimum.
MIN_HOT_ROWS = 5_000

# Integer keys that are too numerous to broadcast are grouped into contiguous blocks by dropping this many low bits.
KEY_BLOCK_BITS = 16

_WORD_SHIFT, _WORD_MASK = 6, 63
_BUCKETS_PER_TASK = 16
_SPLITS_PER_TASK = 8
_PROBES_PER_TASK = 200
_STEPS_PER_TASK = 4
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


class Lookup(NamedTuple):
    """A lookup ``table`` with one or a few rows per ``key``. ``via`` names the left-side join key if it differs.

    Disable ``may_broadcast`` when the table grows with the data joined to it. Neither side is then collected on the
    driver, even if its compressed file size makes it look small.
    """

    table: DataFrame
    key: str
    via: str | None = None
    may_broadcast: bool = True


class KeySieve(NamedTuple):
    """An approximate key set, stored as a bounded-size bitmap, that splits a table during the scan without a shuffle."""

    bitmap: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "KeySieve":
        """Build the set from the ``key`` values in ``rows``. Null is treated as a regular value."""
        return cls(_build_bitmap(rows, F.xxhash64(key)))

    def split(self, table: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into rows whose ``key`` may be in the set and rows whose key definitely is not.

        Rows with equal keys stay together. The false positive rate grows with the number of keys in the set.
        """
        word, mask = _bitmap_position(F.xxhash64(key))
        bitmap = F.broadcast(self.bitmap)
        is_set = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
        return table.join(bitmap, is_set, "left_semi"), table.join(
            bitmap, is_set, "left_anti"
        )


def get_full_parallelism(rows: DataFrame) -> int:
    """Return a partition count for compute-heavy work that adaptive query execution (AQE) would over-coalesce."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_key_hash(rows: DataFrame, key: str) -> DataFrame:
    """Repartition into ``get_full_parallelism`` partitions, co-locating rows with the same key.

    The key is hashed first because Spark would optimize away a repartition on the previous shuffle key and then
    coalesce the rows into a few partitions.
    """
    return rows.repartition(get_full_parallelism(rows), F.xxhash64(key))


def is_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast threshold, so joins need no shuffle."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def compute_hot_key_splits(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> Column | None:
    """Return a column with the number of splits per key (1 unless the key is hot), or None if no key is hot.

    Rows are counted per hash bucket, so the collected result stays small regardless of key cardinality. Scans
    ``rows`` once, counting each row ``weight`` times.
    """
    num_tasks = get_full_parallelism(rows)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_tasks * _BUCKETS_PER_TASK)).cast("int")
    bucket_sizes = dict(rows.groupBy(bucket).agg(F.count("*") * weight).collect())
    hot_threshold = max(sum(bucket_sizes.values()) // num_tasks, MIN_HOT_ROWS, 1)
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > hot_threshold
    }
    if not hot_buckets:
        return None
    splits = [
        math.ceil(_SPLITS_PER_TASK * size / hot_threshold)
        for size in hot_buckets.values()
    ]
    return F.coalesce(
        F.try_element_at(
            F.map_from_arrays(F.lit(list(hot_buckets)), F.lit(splits)), bucket
        ),
        F.lit(1),
    )


def repartition_for_reuse(
    rows: DataFrame, key: str, splits: Column | None
) -> DataFrame:
    """Repartition by ``key`` so that downstream aggregations and joins on it reuse a single shuffle.

    Those operators then share a task's memory, so smaller partitions are used. If ``compute_hot_key_splits`` returned
    any ``splits``, the rows are returned unchanged so that each operator can handle the skew itself.
    """
    return (
        rows.repartition(_STEPS_PER_TASK * get_full_parallelism(rows), key)
        if splits is None
        else rows
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a lookup, salting hot keys (including null) with a hash of the ``spread_by`` columns.

    Skew is detected from row counts, so this works with any session config. AQE uses byte sizes and would not split
    a moderately sized hot key. ``how`` must not preserve unmatched lookup rows, because some of them are replicated.
    """
    splits = None if is_broadcast(lookup) else compute_hot_key_splits(rows, [key])
    return _join(rows, Lookup(lookup, key), how, splits, spread_by)


def salted_join_chain(
    rows: DataFrame, lookups: Sequence[Lookup], row_id: str, how: str = "inner"
) -> DataFrame:
    """Like ``salted_join``, but for a chain of lookups where one may supply the join key for the next.

    Counting keys at each step would recompute all earlier joins, so hot keys are detected on a sample of a few
    hundred rows per task. The sample only determines which keys to salt; all rows are joined.
    """
    if all(lookup.may_broadcast and is_broadcast(lookup.table) for lookup in lookups):
        return join_small_lookups(rows, lookups, how)
    weight = max(1, rows.count() // (_PROBES_PER_TASK * get_full_parallelism(rows)))
    sample = materialize(
        rows.filter(F.pmod(F.xxhash64(F.lit("probe"), row_id), F.lit(weight)) == 0)
    )
    for step, lookup in enumerate(lookups, 1):
        join_key = lookup.via or lookup.key
        rows = _join(
            rows,
            lookup,
            how,
            compute_hot_key_splits(sample, [join_key], weight),
            [row_id],
        )
        if step < len(lookups):
            pruned_table = prefilter_by_keys(
                lookup.table,
                sample.select(F.col(join_key).alias(lookup.key)),
                lookup.key,
            )
            sample = materialize(
                _join(sample, lookup._replace(table=pruned_table), how)
            )
    return rows


def join_small_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], how: str = "inner"
) -> DataFrame:
    """Join a chain of lookups that are known to be small."""
    return reduce(lambda joined, lookup: _join(joined, lookup, how), lookups, rows)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup with one or a few rows per key, allowing AQE to split skewed partitions.

    AQE only splits a partition if the join does not share its partitioning with an upstream or downstream
    aggregation on the same keys. A no-op coalesce isolates the join from them. Spark still broadcasts the lookup if
    it is small enough.

    Disable ``may_broadcast`` when both sides grow and one is exploded from arrays. Spark estimates that side's size
    from its compressed source files and would broadcast all of its rows.
    """
    if not may_broadcast:
        lookup = lookup.hint("merge")
    joined = rows.join(lookup.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how)
    return joined.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prune a large table to a superset of the rows whose ``key`` appears in ``rows``.

    The key range is pushed down to the scan, which skips most of a table whose keys increase over time. If the keys
    fit in a bounded-size bitmap, the remaining rows are filtered during the scan, ahead of any shuffle. Otherwise,
    integer keys are filtered by block, so that a single outlier does not pull in the whole range in between.
    """
    is_integer = isinstance(rows.schema[key].dataType, IntegralType)
    numeric_key = F.col(key) if is_integer else F.xxhash64(key)
    key_bitmap = _build_bitmap(
        rows, numeric_key, F.min(key).alias("_least"), F.max(key).alias("_greatest")
    )
    set_bit_count = F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0))
    key_count, min_key, max_key = key_bitmap.agg(
        set_bit_count, F.min("_least"), F.max("_greatest")
    ).first()
    in_range = table.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    if key_count <= MAX_BROADCAST_KEYS:
        return _filter_by_bitmap(in_range, numeric_key, key_bitmap)
    if is_integer:
        block_id = F.shiftright(key, KEY_BLOCK_BITS)
        block_bitmap = _build_bitmap(rows, block_id)
        if block_bitmap.agg(set_bit_count).first()[0] <= min(
            MAX_BROADCAST_KEYS, (max_key - min_key) >> KEY_BLOCK_BITS
        ):
            return _filter_by_bitmap(in_range, block_id, block_bitmap)
    return in_range


def filter_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of a large table whose ``key`` is in ``keys``, which must be distinct and materialized."""
    return skew_join(
        prefilter_by_keys(table, keys, key), keys.select(key), key, "left_semi"
    )


def _bitmap_position(number: Column) -> tuple[Column, Column]:
    """Return an integer's word index and bit mask. Adjacent values share a word, so sequential ids stay compact."""
    number = number.cast("bigint")
    hashed = F.xxhash64(F.shiftright(number, _WORD_SHIFT))
    word = F.pmod(
        F.shiftright(hashed, _WORD_SHIFT), F.lit(KEY_BITMAP_BITS >> _WORD_SHIFT)
    )
    bit = hashed.bitwiseXOR(number).bitwiseAND(_WORD_MASK).cast("int")
    return word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)


def _build_bitmap(rows: DataFrame, number: Column, *extra_aggs: Column) -> DataFrame:
    """Build a sparse bitmap of the ``number`` values, with one row per non-zero word."""
    word, mask = _bitmap_position(number)
    return materialize(
        rows.groupBy(word.alias("_word")).agg(
            F.bit_or(mask).alias("_bits"), *extra_aggs
        )
    )


def _filter_by_bitmap(table: DataFrame, number: Column, bitmap: DataFrame) -> DataFrame:
    word, mask = _bitmap_position(number)
    broadcast_bitmap = F.broadcast(
        bitmap.selectExpr("_word AS _wanted_word", "_bits AS _wanted_bits")
    )
    is_set = (word == F.col("_wanted_word")) & (
        mask.bitwiseAND(F.col("_wanted_bits")) != 0
    )
    return table.join(broadcast_bitmap, is_set, "left_semi")


def _join(
    rows: DataFrame,
    lookup: Lookup,
    how: str,
    splits: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    join_key = lookup.via or lookup.key
    table = (
        lookup.table.withColumn(join_key, F.col(lookup.key))
        if lookup.via
        else lookup.table
    )
    if not lookup.may_broadcast:
        table = table.hint("merge")
    if splits is None:
        return rows.join(table, join_key, how)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), splits).cast("int")
    )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), splits - 1)))
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")
