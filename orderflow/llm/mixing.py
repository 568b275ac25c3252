"""Resample a corpus to target domain weights when domain membership is probabilistic.

A classifier trained on a labelled table gives every document a posterior over the domains. A document sampled at
rate r adds r * tokens * posterior to each domain's expected tokens, so no domain's total can be set independently.
The rates are therefore fitted jointly, by projected gradient descent on the squared errors against the targets.

Each step is one aggregation of a few values per domain. Errors are weighted by the inverse of each domain's size
and rate changes by token count. The gradient then has a Lipschitz constant of 1, so a step size of 1 always converges.
"""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import Ragged, split_batches_by_text_size
from orderflow.llm.support.ngram_model import NgramModel, fit_ngram_model, split_words
from orderflow.llm.support.rows import doc_id, replicate_rows, row_key, sanitize_text
from orderflow.storage import materialize

logger = logging.getLogger(__name__)

# Words aren't independent, so cap a text's log-likelihood at this many average words to avoid overconfident posteriors.
_EFFECTIVE_WORD_COUNT = 8

# Materialize the rates at this interval. In between, they are recomputed from the last checkpoint and later gradients.
_STEPS_PER_CHECKPOINT = 10

_DOMAIN_POSTERIOR_SCHEMA = (
    "doc_id long, row_key string, n_tokens long, posteriors array<double>"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture and sampling settings for a corpus.

    The domains in ``weights`` split their combined share of the corpus in those proportions, and all others keep their
    shares. Weights of domains missing from the corpus are ignored. ``max_rate`` caps each document's sampling rate.
    ``total_tokens`` defaults to the corpus size, or less if the scarcest domain can't supply its share of that.
    The weight of an ``optional`` domain is only an upper bound: if it is scarce, nothing is resampled to compensate.
    Fitting stops when no domain's error exceeds ``tolerance`` as a fraction of the total, or the totals stop improving.
    """

    weights: Mapping[str, float]
    optional: Collection[str] = ()
    max_rate: float = 4.0
    total_tokens: int | None = None
    tolerance: float = 1e-3
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_rate <= 0 or min(self.weights.values(), default=0) < 0:
            raise ValueError(
                "max_rate must be positive, and weights must not be negative."
            )

    def targets(self, domains: Sequence[str], available: np.ndarray) -> np.ndarray:
        """Return the target token count per domain, given the expected token counts in ``available``."""
        is_weighted = np.array([domain in self.weights for domain in domains]) & (
            available >= 1
        )
        weights = (
            np.array([self.weights.get(domain, 0.0) for domain in domains])
            * is_weighted
        )
        shares = available / available.sum()
        if weights.any():
            shares = np.where(
                is_weighted, shares[is_weighted].sum() * weights / weights.sum(), shares
            )
        is_required = np.array([domain not in self.optional for domain in domains]) & (
            shares > 0
        )
        feasible_total = (
            self.max_rate * available[is_required] / shares[is_required]
        ).min(initial=available.sum())
        target_tokens = shares * (
            feasible_total if self.total_tokens is None else self.total_tokens
        )
        return np.where(
            is_required, target_tokens, np.minimum(target_tokens, available)
        )


def fit_domain_classifier(examples: DataFrame, label_col: str = "domain") -> NgramModel:
    """Train a naive Bayes classifier with uniform priors on all rows that have both ``text`` and ``label_col``."""
    return fit_ngram_model(examples, label_col)


def build_sampling_plan(
    docs: DataFrame,
    model: NgramModel,
    config: MixtureConfig,
    *,
    tokens: str | None = None
) -> DataFrame:
    """Compute how often to sample each document. Size is the word count, unless ``tokens`` names a token count column.

    Returns one row per input row with ``doc_id``, ``n_tokens``, the most likely ``domain``, all domain ``posteriors``,
    the fitted ``rate``, and ``n_copies``: the rate stochastically rounded using a hash of the id, text and seed.

    A null or blank text, or a null count, has zero weight, and long texts are not truncated. Ties go to the first
    domain by name. Duplicate rows all count and get the same result, and null ids are treated like any other id. With
    no domains or no tokens, every rate is 1. Empty input returns no rows, and other columns are ignored.
    """
    domain_names = F.lit(model.labels).cast("array<string>")
    top_domain = F.get(
        domain_names,
        (F.array_position("posteriors", F.array_max("posteriors")) - 1).cast("int"),
    )
    posteriors = F.arrays_zip(
        domain_names.alias("domain"), F.col("posteriors").alias("probability")
    )
    plan_df = _compute_sample_counts(docs, model, config, tokens)
    return plan_df.select(
        "doc_id",
        "n_tokens",
        top_domain.alias("domain"),
        posteriors.alias("posteriors"),
        "rate",
        "n_copies",
    )


def mix(
    docs: DataFrame,
    model: NgramModel,
    config: MixtureConfig,
    *,
    tokens: str | None = None
) -> DataFrame:
    """Replicate each row, with all its columns, ``n_copies`` times as computed by ``build_sampling_plan``."""
    return replicate_rows(docs, _compute_sample_counts(docs, model, config, tokens))


def fit_sampling_rates(
    posteriors_df: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> DataFrame:
    """Add a ``rate`` column fitted from ``n_tokens`` and ``posteriors``. Infeasible targets get the closest fit."""
    posteriors_df = materialize(posteriors_df).withColumn("rate", F.lit(1.0))
    available = _compute_expected_tokens(posteriors_df, len(domains))
    if not available.any():
        return posteriors_df
    targets = config.targets(domains, available)
    max_error = config.tolerance * targets.sum()
    initial_rate = min(config.max_rate, float(targets.sum() / available.sum()))
    rates_df = checkpoint_df = posteriors_df.withColumn("rate", F.lit(initial_rate))
    expected, gradients = available * initial_rate, []

    for _ in range(config.max_steps):
        if np.abs(expected - targets).max() <= max_error:
            return rates_df
        gradients.append(
            np.divide(
                expected - targets,
                available,
                out=np.zeros(len(domains)),
                where=available > 0,
            )
        )
        rates_df = checkpoint_df.withColumn(
            "rate", _apply_gradient_steps(gradients, config.max_rate)
        )
        if len(gradients) == _STEPS_PER_CHECKPOINT:
            rates_df = checkpoint_df = materialize(rates_df)
            gradients = []
        previous = expected
        expected = _compute_expected_tokens(rates_df, len(domains))
        if np.abs(expected - previous).max() <= max_error / 100:
            break
    logger.warning(
        "The domains %s miss their targets by %s tokens.",
        domains,
        (expected - targets).round(),
    )
    return rates_df


def _apply_gradient_steps(gradients: list[np.ndarray], max_rate: float) -> Column:
    """Apply the gradient steps to each row's rate in order, clipping to ``[0, max_rate]`` after every step."""

    def apply_step(rate: Column, gradient: Column) -> Column:
        row_gradient = sum(
            F.col("posteriors")[domain] * gradient[domain]
            for domain in range(len(gradients[0]))
        )
        return F.least(
            F.greatest(rate - row_gradient, F.lit(0.0)), F.lit(float(max_rate))
        )

    return F.aggregate(
        F.array(*(F.lit(gradient) for gradient in gradients)), F.col("rate"), apply_step
    )


def _compute_expected_tokens(rates_df: DataFrame, domain_count: int) -> np.ndarray:
    sampled_tokens_df = rates_df.select(
        (F.col("rate") * F.col("n_tokens")).alias("drawn"), "posteriors"
    )
    exploded_df = sampled_tokens_df.select(
        "drawn", F.posexplode("posteriors").alias("domain", "posterior")
    )
    totals = dict(
        exploded_df.groupBy("domain")
        .agg(F.sum(F.col("drawn") * F.col("posterior")))
        .collect()
    )
    return np.array([totals.get(domain, 0.0) for domain in range(domain_count)])


def _compute_sample_counts(
    docs: DataFrame, model: NgramModel, config: MixtureConfig, tokens: str | None
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = NgramModel(*broadcast_model.value)
        for batch in split_batches_by_text_size(batches, local_model.batch_bytes):
            word_counts, posteriors = _compute_posteriors(batch["text"], local_model)
            token_counts = batch["n_tokens"] if tokens else pa.array(word_counts)
            keys = batch.select(["doc_id", "row_key"])
            yield keys.append_column("n_tokens", token_counts).append_column(
                "posteriors", posteriors
            )

    count_cols = (
        [F.coalesce(F.col(tokens).cast("long"), F.lit(0)).alias("n_tokens")]
        if tokens
        else []
    )
    posteriors_df = docs.select(
        doc_id(), row_key(), sanitize_text(), *count_cols
    ).mapInArrow(classify, _DOMAIN_POSTERIOR_SCHEMA)
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64("row_key", F.lit(config.seed)), 32
    ) / float(1 << 32)
    return fit_sampling_rates(posteriors_df, model.labels, config).withColumn(
        "n_copies", F.floor(F.col("rate") + uniform_hash)
    )


def _compute_posteriors(
    texts: pa.Array, model: NgramModel
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's word count and posterior probability for each domain."""
    words, word_indices = split_words(texts)
    log_likelihoods = np.zeros((len(texts), len(model.labels)))
    for domain, scores in enumerate(model.score_words(words)):
        log_likelihoods[:, domain] = Ragged(
            scores.astype(float).take(word_indices.values), word_indices.offsets
        ).sums()
    log_likelihoods *= (
        _EFFECTIVE_WORD_COUNT
        / np.maximum(word_indices.lengths, _EFFECTIVE_WORD_COUNT)[:, None]
    )
    likelihoods = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
    )
    posteriors = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    return word_indices.lengths, pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(model.labels), posteriors.ravel()
    )
