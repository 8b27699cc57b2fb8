"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior over the domains. Sampled ``rate`` times, a document
is expected to add ``rate * n_tokens * posterior`` tokens to them. The rates are fitted so that
these totals meet the targets in the least-squares sense, by accelerated projected gradient descent
(Beck and Teboulle, "A Fast Iterative Shrinkage-Thresholding Algorithm", 2009).

Each step is one pass that sums a vector per task. A document's rate depends only on its posterior
and the previous steps, so tasks replay those steps instead of rewriting a table on each iteration.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.columns import deterministic_uniform, with_struct_fields
from marketweave.llm.sampling import excerpt, sample_per_label
from marketweave.llm.tasks import (
    map_batches,
    apply_text_udf,
    share,
    ship_library,
    make_struct_array,
)
from marketweave.llm.tokens import Vocabulary
from marketweave.llm.words import RaggedArray
from marketweave.sources.scratch import materialize

# Fallback domain for a classifier trained without any labelled text.
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over token ids, with uniform priors.

    Tokens are not independent, so a text's mean log-likelihood is scaled by at most ``evidence``
    tokens. This keeps the posterior of a mixed or ambiguous text soft, regardless of its length.
    """

    vocabulary: Vocabulary
    domains: tuple[str, ...]
    log_likelihoods: np.ndarray
    evidence: float = 4.0

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_tokens`` and ``posterior`` for each text, without truncating it."""
        ids = self.vocabulary.encode(texts)
        indices = ids.values.astype(np.intp)
        scores = np.stack(
            [ids.total(row.take(indices)) for row in self.log_likelihoods], axis=1
        )
        scores *= np.minimum(1, self.evidence / ids.lengths)[:, None]
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        posteriors = (odds / odds.sum(axis=1, keepdims=True)).ravel()
        posterior_lists = RaggedArray(
            posteriors, np.full(len(texts), len(self.domains))
        ).as_lists()
        return make_struct_array(n_tokens=ids.lengths, posterior=posterior_lists)


def fit_domain_classifier(
    labelled_df: DataFrame,
    label_col: str,
    vocabulary: Vocabulary,
    texts_per_domain: int = 200,
    excerpt_chars: int = 2_000,
) -> DomainClassifier:
    """Fit a classifier on excerpts from about ``texts_per_domain`` texts per non-null label."""
    sample = sample_per_label(
        labelled_df, F.col(label_col), excerpt(excerpt_chars), texts_per_domain
    )
    counts = np.full((max(len(sample), 1), vocabulary.size), 0.1)
    for row, texts in zip(counts, sample.values()):
        row += np.bincount(
            vocabulary.encode(pa.array(texts)).values, minlength=len(row)
        )
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    log_likelihoods[:, vocabulary.end_id] = 0
    return DomainClassifier(vocabulary, tuple(sample) or (UNLABELLED,), log_likelihoods)


def with_posteriors(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add ``n_tokens`` (including the end token) and the ``posterior`` over the domains.

    A null or empty text has one token and a uniform posterior.
    """
    spark = documents.sparkSession
    shared_model = share(spark, classifier)
    schema = "n_tokens long, posterior array<double>"
    return with_struct_fields(
        documents,
        apply_text_udf(spark, lambda t: shared_model.value.classify(t), schema),
    )


@dataclass(frozen=True)
class Mixture:
    """Target composition and size of a resampled corpus.

    ``weights`` gives each domain's share of the tokens; omitted domains get zero. If unset, weights
    are the domain sizes raised to ``exponent``, which upsamples small domains. ``tokens`` is the
    output token budget. It defaults to the corpus size, capped at the most that can be reached
    without sampling any document more than ``max_rate`` times.
    """

    weights: Mapping[str, float] | None = None
    exponent: float = 0.7
    tokens: float | None = None
    max_rate: float = inf

    def targets(self, domains: tuple[str, ...], available: np.ndarray) -> np.ndarray:
        """Return the target token count per domain, given the available token counts."""
        if self.weights is None:
            weights = available**self.exponent
        elif unknown := sorted(self.weights.keys() - set(domains)):
            raise ValueError(f"there is no labelled text of the domains {unknown}")
        else:
            weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        if weights.min() < 0 or weights.sum() == 0:
            raise ValueError("the weights must not be negative or all zero")
        shares = weights / weights.sum()
        max_tokens = self.max_rate * (available[shares > 0] / shares[shares > 0]).min()
        return shares * (
            min(available.sum(), max_tokens) if self.tokens is None else self.tokens
        )


@dataclass(frozen=True)
class SamplingRates:
    """Fitted sampling rates, stored as an ``initial`` rate and a sequence of gradient ``steps``.

    ``achieved`` differs from ``targets`` when the posteriors or ``max_rate`` make them infeasible.
    """

    domains: tuple[str, ...]
    targets: np.ndarray
    achieved: np.ndarray
    initial: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> np.ndarray:
        """Return document rates (row 0) and the lookahead point for the next gradient (row 1)."""
        rates = lookahead = np.full(len(posteriors), self.initial)
        for i, step in enumerate(self.steps):
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
            lookahead = rates + (rates - prev_rates) * i / (i + 3)
        return np.stack([rates, lookahead])


def fit_rates(
    classified_df: DataFrame,
    domains: tuple[str, ...],
    mixture: Mixture = Mixture(),
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> SamplingRates:
    """Fit per-row rates from ``n_tokens`` and ``posterior``. The input should be materialized.

    Stops early when each domain's error is within ``tolerance`` times the target corpus size, or
    when the totals plateau, as they do when the targets are infeasible.
    """
    zeros = np.zeros(len(domains))
    rates = SamplingRates(domains, zeros, zeros, 1.0, mixture.max_rate)
    available, _ = _expected_tokens(classified_df, rates)
    if not available.any():
        return rates
    targets = mixture.targets(domains, available)
    initial_rate = min(targets.sum() / available.sum(), mixture.max_rate)
    lookahead = initial_rate * available
    max_error = tolerance * targets.sum()
    rates = replace(rates, targets=targets, achieved=lookahead, initial=initial_rate)
    while (
        np.abs(rates.achieved - targets).max() > max_error
        and len(rates.steps) < max_steps
    ):
        # A step size of 1 is stable with errors weighted by 1 / available and rates by token count.
        rates = replace(
            rates,
            steps=(*rates.steps, (lookahead - targets) / np.maximum(available, 1)),
        )
        achieved, lookahead = _expected_tokens(classified_df, rates)
        delta = np.abs(achieved - rates.achieved).max()
        rates = replace(rates, achieved=achieved)
        if delta < max_error / 100:
            break
    return rates


def _expected_tokens(classified_df: DataFrame, rates: SamplingRates) -> np.ndarray:
    """Return the expected token count per domain for both rows of ``rates.replay``."""
    shape = (2, len(rates.domains))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            posteriors = _posterior_matrix(batch["posterior"], rates)
            totals += (
                rates.replay(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch([pa.array([totals.ravel()])], names=["totals"])

    partial_sums = map_batches(
        classified_df.select("n_tokens", "posterior"),
        sum_partition,
        "totals array<double>",
    )
    totals = np.zeros(shape)
    for pos, total in (
        partial_sums.select(F.posexplode("totals")).groupBy("pos").sum("col").collect()
    ):
        totals.flat[pos] = total
    return totals


def _posterior_matrix(posteriors: pa.Array, rates: SamplingRates) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(-1, len(rates.domains))


def with_rates(classified_df: DataFrame, rates: SamplingRates) -> DataFrame:
    """Add each row's most likely ``domain`` (ties go to the first), ``rate`` and ``copies``.

    ``copies`` is the rate after stochastic rounding seeded by ``doc_id``, so it equals the rate in
    expectation. Rows with the same id, including null, use the same random value.
    """
    ship_library(classified_df.sparkSession)

    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(rates.replay(_posterior_matrix(posteriors, rates))[0])

    domain_position = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    return (
        classified_df.withColumn(
            "domain", F.element_at(F.lit(list(rates.domains)), domain_position)
        )
        .withColumn(
            "rate",
            F.arrow_udf(compute_rates, "double").asNondeterministic()("posterior"),
        )
        .withColumn(
            "copies", F.floor(F.col("rate") + deterministic_uniform("copies", "doc_id"))
        )
    )


def plan_mixture(
    classified_df: DataFrame, domains: tuple[str, ...], mixture: Mixture = Mixture()
) -> DataFrame:
    """Materialize the output of ``with_posteriors``, fit its rates and apply ``with_rates``."""
    materialized_df = materialize(classified_df, "posteriors")
    return with_rates(materialized_df, fit_rates(materialized_df, domains, mixture))


def resample_corpus(
    documents: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Resample the corpus by emitting each row unchanged ``copies`` times (possibly zero)."""
    wrapped_df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    plan_df = plan_mixture(
        with_posteriors(wrapped_df, classifier).drop("text"),
        classifier.domains,
        mixture,
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return plan_df.select("row", exploded_copies).select("row.*")
