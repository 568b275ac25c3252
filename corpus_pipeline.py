"""Pipeline that turns raw documents into packed training sequences in five stages, each writing a Parquet table.

Each stage depends only on its own input. All stages but the last filter rows and leave the columns unchanged,
regardless of their names. Empty input produces empty output, and text is never truncated.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.exact import drop_exact_duplicates
from orderflow.llm.jaccard import drop_near_duplicates
from orderflow.llm.language import fit_language_model, filter_by_language
from orderflow.llm.mixing import fit_domain_classifier, mix
from orderflow.llm.packing import pack_documents
from orderflow.llm.queries import (
    DEFAULT_MIXTURE,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    build_domain_examples,
    read_corpus_table,
    get_tokenizer_path,
)
from orderflow.storage import resolve_job_dir


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose dominant language is one of the corpus languages, even if their ``lang`` is null.

    Null texts and texts with no letters are dropped. Duplicate rows and rows with a null id get no special handling.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text equals empty text; null ids rank last."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. Texts with no words are kept; null ids rank last."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to the domain weights, without upsampling, which would reintroduce duplicates.

    The domain classifier is trained on the documents in ``labels``. If none are labeled, all documents are kept.
    Duplicate rows are kept or dropped together, and rows with a null text or id are sampled like any other.
    """
    model = fit_domain_classifier(
        build_domain_examples(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return mix(docs, model, replace(DEFAULT_MIXTURE, max_rate=1.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, checksum and packed position of each document chunk. Null text yields only the end id."""
    chunks_df = pack_documents(
        docs, get_tokenizer_path(), end_id=SEQUENCE_END_ID, capacity=SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new ``<output_dir>/<stage>``, and return the final output."""
    job_dir = resolve_job_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
