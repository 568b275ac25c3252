"""Language identification for documents that may mix several languages.

A document is modeled as a sequence of short spans, each drawn from one language. Expectation-maximization (EM)
estimates the mixture weights from the spans' n-gram likelihoods. Languages are then selected greedily in descending
order of weight, as long as each improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", TACL 2014).
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import (
    Ragged,
    split_batches_by_text_size,
    concat_aranges,
)
from orderflow.llm.support.ngram_model import NgramModel, fit_ngram_model, split_words
from orderflow.llm.support.rows import doc_id, text, sanitize_text

UNDETERMINED_LANGUAGE = "und"

_SPAN_WORDS = 4
_MAX_STEPS, _TOLERANCE = 30, 1e-3

# In nats: the cap on one span's log-likelihood ratio against a language, and the penalty per additional language (on
# top of half the log of the span count). Together they stop a single span, such as a name or a quotation, from adding
# a language.
_SPAN_EVIDENCE = 12.0
_LANGUAGE_PENALTY = 12.0

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def fit_language_model(examples: DataFrame, label: str = "lang") -> NgramModel:
    """Train a language identification model on all rows that have both a ``text`` and a ``label``."""
    return fit_ngram_model(examples, label)


def identify_languages(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Predict each document's languages using only its full text.

    Returns one row per input row with ``doc_id``, ``languages`` (sorted by descending share), ``lang_pred`` (the top
    language) and a ``score`` from 0 to 1: the top share multiplied by the probability of the selected mixture
    relative to the excluded languages.

    Text that is null or contains no letters is labeled ``und`` with score 0, as is all text if the model has no
    languages. Ties are broken by language name. Duplicate rows and null ids get no special handling. Empty input
    returns no rows, and other columns are ignored.
    """
    return docs.select(
        doc_id(), _build_prediction_column(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: NgramModel,
    *,
    wanted: Collection[str] | None = None,
    min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) with a score of at least ``min_score``.

    All columns are preserved. Rows whose text is null or contains no letters are dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.labels:
        return docs.filter(text().rlike(r"\p{L}"))
    predictions = docs.select(
        F.struct("*").alias("row"),
        _build_prediction_column(docs.sparkSession, model).alias("found"),
    )
    is_wanted = F.col("found.lang_pred").isin(
        list(model.labels if wanted is None else wanted)
    )
    return predictions.filter(is_wanted & (F.col("found.score") >= min_score)).select(
        "row.*"
    )


def _build_prediction_column(spark: SparkSession, model: NgramModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = NgramModel(*broadcast_model.value)
        for texts in batches:
            chunks = split_batches_by_text_size(
                [pa.record_batch({"text": texts})], local_model.batch_bytes
            )
            yield pa.concat_arrays(
                [_predict_batch(chunk["text"], local_model) for chunk in chunks]
            )

    return predict(sanitize_text())


def _predict_batch(texts: pa.Array, model: NgramModel) -> pa.StructArray:
    log_likelihoods, span_counts = _compute_span_log_likelihoods(texts, model)
    is_scorable = (span_counts > 0) & bool(model.labels)
    # Row 0 is the undetermined language, which ranks first only when all shares are 0.
    shares = np.zeros((len(model.labels) + 1, len(texts)))
    scores = np.zeros(len(texts))
    if is_scorable.any():
        shares[1:, is_scorable], scores[is_scorable] = _infer_mixtures(
            log_likelihoods, span_counts[is_scorable]
        )

    labels = pa.array([UNDETERMINED_LANGUAGE, *model.labels])
    ranking = np.argsort(-shares.T, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares.T, ranking, axis=1)
    entries = pa.StructArray.from_arrays(
        [labels.take(ranking[sorted_shares > 0]), sorted_shares[sorted_shares > 0]],
        ["lang", "share"],
    )
    languages = pa.ListArray.from_arrays(
        np.append(0, np.count_nonzero(sorted_shares, axis=1).cumsum()), entries
    )
    fields = {
        "lang_pred": labels.take(ranking[:, 0]),
        "score": pa.array(scores),
        "languages": languages,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_span_log_likelihoods(
    texts: pa.Array, model: NgramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return span log-likelihoods (one row per language) and each text's span count, skipping words without letters."""
    vocabulary, word_ids = split_words(texts)
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    valid_positions = np.flatnonzero(has_letter[word_ids.values])
    word_counts = np.diff(np.searchsorted(valid_positions, word_ids.offsets))
    valid_word_ids = word_ids.values[valid_positions]
    span_starts = np.flatnonzero(concat_aranges(word_counts) % _SPAN_WORDS == 0)
    log_likelihoods = [
        np.add.reduceat(scores.take(valid_word_ids), span_starts)
        for scores in model.score_words(vocabulary)
    ]
    return np.array(log_likelihoods), -(-word_counts // _SPAN_WORDS)


def _infer_mixtures(
    log_likelihoods: np.ndarray, span_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages. Return their shares (one row per language) and the top language's score."""
    log_likelihoods = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_SPAN_EVIDENCE
    )
    likelihoods = np.exp(log_likelihoods)
    monolingual_loglik = np.add.reduceat(
        log_likelihoods, np.cumsum(span_counts) - span_counts, axis=1, dtype=float
    )
    unconstrained_shares, _ = _run_expectation_maximization(
        likelihoods, span_counts, np.ones(monolingual_loglik.shape, bool)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)

    shares = (ranks == 0).astype(float)
    best_loglik = (monolingual_loglik * (ranks == 0)).sum(axis=0)
    is_active = np.ones(len(span_counts), bool)
    for language_count in range(2, len(log_likelihoods) + 1):
        active_docs = np.flatnonzero(is_active)
        active_likelihoods = likelihoods[:, np.repeat(is_active, span_counts)]
        trial_shares, trial_loglik = _run_expectation_maximization(
            active_likelihoods,
            span_counts[active_docs],
            ranks[:, active_docs] < language_count,
        )
        improved = (
            trial_loglik - best_loglik[active_docs]
            > _LANGUAGE_PENALTY + np.log(span_counts[active_docs]) / 2
        )
        (
            shares[:, active_docs[improved]],
            best_loglik[active_docs[improved]],
            is_active[active_docs],
        ) = (trial_shares[:, improved], trial_loglik[improved], improved)
        if not improved.any():
            break

    odds_against = np.where(
        shares == 0, np.exp(np.minimum(monolingual_loglik - best_loglik, 0)), 0
    ).sum(axis=0)
    return shares, np.minimum(shares.max(axis=0), 1) / (1 + odds_against)


def _run_expectation_maximization(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages and return each document's shares and log-likelihood.

    Convergence is checked per document, so a document's result doesn't depend on the rest of the batch.
    """
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_docs = np.arange(len(span_counts))
    active_likelihoods = likelihoods
    for _ in range(_MAX_STEPS):
        counts = span_counts[active_docs]
        joint = np.repeat(shares[:, active_docs], counts, axis=1) * active_likelihoods
        updated_shares = (
            np.add.reduceat(
                joint / joint.sum(axis=0), np.cumsum(counts) - counts, axis=1
            )
            / counts
        )
        is_unconverged = (
            np.abs(updated_shares - shares[:, active_docs]).max(axis=0) > _TOLERANCE
        )
        shares[:, active_docs] = updated_shares
        if not is_unconverged.any():
            break
        active_docs = active_docs[is_unconverged]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(is_unconverged, counts), axis=1
        )
    mixture_likelihoods = (np.repeat(shares, span_counts, axis=1) * likelihoods).sum(
        axis=0
    )
    return (
        shares,
        Ragged.of_lengths(np.log(mixture_likelihoods, dtype=float), span_counts).sums(),
    )
