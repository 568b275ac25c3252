"""Row keys for a corpus, and helpers that join per-row results back to it while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.skew import skew_join
from orderflow.storage import materialize

# Maximum size of the broadcast bitmap of candidate ids in 64-bit words, regardless of the number of ids.
_BITMAP_WORDS = 1 << 20


def doc_id() -> Column:
    """Return the document id as a bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def sanitize_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return F.make_valid_utf8(text()).alias("text")


def row_key() -> Column:
    """A short key that is never null, and tells apart different texts under one id."""
    return F.concat_ws(":", doc_id(), F.xxhash64(text())).alias("row_key")


def select_keyed_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``row_key`` and ``text`` cast to binary."""
    return docs.select(doc_id(), row_key(), text().cast("binary").alias("text"))


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately delete its shuffle files."""
    materialized = materialize(df)
    rdd = df.rdd
    # Spark only cleans up dependencies it has already resolved, and toDebugString() resolves the whole lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)
    return materialized


def split_by_candidate_ids(
    docs: DataFrame, candidate_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches on ``doc_id``, without shuffling them.

    As with a Bloom filter, the false positive rate grows with ``candidate_ids``, so an exact join must follow.
    """
    bit_index = F.pmod(F.xxhash64("doc_id"), F.lit(_BITMAP_WORDS * 64))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = F.broadcast(
        candidate_ids.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join materialized ``results``, unique by ``row_key``, to ``docs``. Both sides must also have ``doc_id``."""
    candidates, non_candidates = split_by_candidate_ids(docs, results)
    joined = skew_join(candidates, results.drop("doc_id"), "row_key", "left")
    return joined.unionByName(non_candidates, allowMissingColumns=True)


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by deduplication ``decisions`` (``doc_id``, ``row_key``, ``kept``), preserving the schema.

    Among rows with the same id and text, one is retained if any is marked ``kept``. Documents without a decision
    are all retained.
    """
    decisions = materialize_and_free_shuffles(
        decisions.groupBy("doc_id", "row_key").agg(F.bool_or("kept").alias("kept"))
    )
    candidates, non_candidates = split_by_candidate_ids(
        _wrap_in_struct(docs), decisions
    )
    key_window = Window.partitionBy("row_key").orderBy(F.xxhash64(F.to_json("row")))
    retained_keys = decisions.filter("kept")
    deduplicated = (
        split_by_candidate_ids(_wrap_in_struct(docs), retained_keys)[0]
        .withColumn("place", F.row_number().over(key_window))
        .filter("place = 1")
    )
    unmatched = skew_join(candidates, decisions, "row_key", "left_anti")
    parts = [
        part.select("row.*")
        for part in (
            deduplicated.join(retained_keys, "row_key", "left_semi"),
            unmatched,
            non_candidates,
        )
    ]
    return parts[0].union(parts[1]).union(parts[2])


def replicate_rows(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Repeat each document according to ``counts`` (``doc_id``, ``row_key``, ``n_copies``), preserving the schema."""
    count_overrides = materialize_and_free_shuffles(
        counts.filter("n_copies != 1")
        .groupBy("doc_id", "row_key")
        .agg(F.max("n_copies").alias("copies"))
    )
    copies = F.explode(
        F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
    )
    return (
        join_on_row_key(_wrap_in_struct(docs), count_overrides)
        .select("row", copies)
        .select("row.*")
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return docs.select(doc_id(), row_key(), F.struct("*").alias("row"))
