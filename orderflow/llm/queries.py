"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query reports on every document. Texts and token ids are returned as hashes to keep the output small.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.exact import find_exact_duplicates
from orderflow.llm.jaccard import jaccard_join
from orderflow.llm.language import fit_language_model, identify_languages
from orderflow.llm.lines import remove_repeated_lines
from orderflow.llm.mixing import (
    MixtureConfig,
    fit_domain_classifier,
    build_sampling_plan,
)
from orderflow.llm.packing import pack_documents
from orderflow.llm.passages import remove_repeated_passages
from orderflow.llm.quality import evaluate_quality
from orderflow.llm.support.rows import doc_id
from orderflow.llm.token_store import write_token_store
from orderflow.sources.tables import STRICT_READ_OPTIONS, table_path
from orderflow.storage import Location, resolve_job_dir

# Weight high-quality text by language, with less English than a web crawl, and cap low-quality text at a small share.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.12, LOW_QUALITY: 0.04}
DEFAULT_MIXTURE = MixtureConfig(DOMAIN_WEIGHTS, optional=[LOW_QUALITY])

SEQUENCE_TOKENS, SEQUENCE_END_ID = 1024, 2

_REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full table. A single medium-sized file is repartitioned, as it would otherwise use only one core."""
    location = Location(spark, table_path(data_dir, name))
    df = spark.read.options(**STRICT_READ_OPTIONS).parquet(location.path)
    needs_repartition = (
        location.size() in _REPARTITION_SIZE_RANGE and len(location.names()) == 1
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else df
    )


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_domain_examples(
    docs: DataFrame, labels_df: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Return ``text`` and ``domain`` for quality-labelled documents: the language, or ``LOW_QUALITY`` if any label is 0.

    If more than ``max_examples`` ids are labelled, up to that many are sampled by hash. Only the sample is broadcast.
    """
    labelled_df = labels_df.filter(F.col("quality").isNotNull()).select(
        doc_id(), "quality"
    )
    sampled_df = labelled_df.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(labelled_df.count(), 1))) < max_examples
    )
    min_quality_df = (
        sampled_df.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy("doc_id")
        .limit(max_examples)
    )
    examples_df = docs.select(doc_id(), "text", "lang").join(
        F.broadcast(min_quality_df), "doc_id"
    )
    return examples_df.select(
        "text",
        F.when(F.col("quality") == 0, LOW_QUALITY)
        .otherwise(F.col("lang"))
        .alias("domain"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 80% Jaccard similarity on five-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir), shingle_words=5, min_percent=80
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into training sequences of 1,024 tokens."""
    docs = read_corpus_table(spark, data_dir)
    pieces_df = pack_documents(
        docs,
        get_tokenizer_path(tokenizer_dir),
        end_id=SEQUENCE_END_ID,
        capacity=SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its source pass the quality filters."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir),
        host="source",
        min_words=50,
        max_repeat_percent=50,
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenised corpus to ``<output_dir>/tokens``, then read it back and summarise each document."""
    store_dir = f"{resolve_job_dir(spark, output_dir)}/tokens"
    store = write_token_store(
        read_corpus_table(spark, data_dir),
        store_dir,
        get_tokenizer_path(tokenizer_dir),
        end_id=0,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a hash of each remaining text."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window_words=13
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and return line counts and a hash of each remaining text."""
    cleaned_df = remove_repeated_lines(
        read_corpus_table(spark, data_dir), min_chars=20, min_documents=3, keep="last"
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the document with the largest id is the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that achieve the target domain weights in a corpus of the same size."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_domain_classifier(
        build_domain_examples(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return build_sampling_plan(docs, model, DEFAULT_MIXTURE)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the third of the documents marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(fold != 1))
    )
    return predictions_df.select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "lang_pred",
        "score",
        "languages",
    )
