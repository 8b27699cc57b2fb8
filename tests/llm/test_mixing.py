"""Tests that fitted sampling rates meet each domain's token target in expectation."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketweave.llm import mixing
from marketweave.llm.mixing import Mixture
from marketweave.sources.scratch import materialize
from tests.llm.corpus import documents, generate_edge_case_documents, generate_text
from tests.support import frame, to_records, rows

DOMAINS = ("a", "b", "c")


def make_posterior_table(spark, concentration):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet(np.array([0.6, 0.3, 0.1]) * concentration, 4000)
    token_counts = rng.integers(1, 2000, len(posteriors))
    input_rows = zip(
        range(len(token_counts)), token_counts.tolist(), posteriors.tolist()
    )
    return frame(
        spark, input_rows, "doc_id long, n_tokens long, posterior array<double>"
    ).coalesce(2)


def totals(plan, weight_column):
    return sum(
        row[weight_column] * row["n_tokens"] * np.array(row["posterior"])
        for row in plan
    )


def test_rates_meet_targets_with_soft_assignments(spark):
    mixture = Mixture({"a": 2, "b": 1, "c": 1}, tokens=4e6)
    plan = to_records(
        mixing.plan_mixture(make_posterior_table(spark, 1.0), DOMAINS, mixture)
    )
    assert totals(plan, "rate") == pytest.approx([2e6, 1e6, 1e6], rel=1e-3)
    assert totals(plan, "copies") == pytest.approx([2e6, 1e6, 1e6], rel=0.03)
    assert all(
        0 <= row["rate"] and abs(row["copies"] - row["rate"]) < 1 for row in plan
    )


def test_infeasible_targets_yield_constrained_optimum(spark):
    df = materialize(make_posterior_table(spark, 0.05), "soft")
    mixture = Mixture({"b": 1, "c": 3}, tokens=2e6, max_rate=2)
    rates = mixing.fit_rates(df, DOMAINS, mixture, max_steps=12)
    plan = to_records(mixing.with_rates(df, rates))
    assert totals(plan, "rate") == pytest.approx(rates.achieved)
    single_domain = [row for row in plan if max(row["posterior"]) > 0.9999]
    assert {row["rate"] for row in single_domain if row["domain"] == "a"} == {0}
    assert {row["rate"] for row in single_domain if row["domain"] == "c"} == {2}
    assert rates.achieved[1] == pytest.approx(5e5, rel=0.01)


@pytest.mark.parametrize("weights", [{"unknown": 1}, {"a": -1, "b": 2}, {"a": 0}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights).targets(DOMAINS, np.ones(3))


def test_classifier_is_confident_only_on_single_domain_texts(spark, vocabulary):
    rng = random.Random(2)
    df = documents(spark, generate_edge_case_documents(long_words=10))
    classifier = mixing.fit_domain_classifier(df, "lang", vocabulary)
    assert classifier.domains == ("east", "north", "south")
    texts = [generate_text(rng, 60, language) for language in classifier.domains]
    texts += [generate_text(rng, 500, "north") + generate_text(rng, 500, "south"), ""]
    *single_domain, mixed, empty = (
        classifier.classify(pa.array(texts)).field("posterior").to_pylist()
    )
    assert np.diag(single_domain).min() > 0.99
    assert min(mixed[1:]) > 0.02
    assert empty == pytest.approx([1 / 3] * 3)


def test_resampling_follows_plan_and_preserves_edge_case_rows(
    spark, vocabulary, tokenize
):
    df = documents(
        spark,
        generate_edge_case_documents(),
        "rate",
        "row",
        "n_tokens",
        "posterior",
        "a.b",
    )
    classifier = mixing.fit_domain_classifier(df, "lang", vocabulary)
    mixture = Mixture(dict.fromkeys(classifier.domains, 1))
    classified_df = mixing.with_posteriors(df, classifier)
    plan = to_records(mixing.plan_mixture(classified_df, classifier.domains, mixture))
    assert all(row["n_tokens"] == len(tokenize(row["text"])) for row in plan)
    resampled_df = mixing.resample_corpus(df, classifier, mixture)
    assert resampled_df.columns == df.columns
    assert set(actual := rows(resampled_df)) <= set(rows(df))
    expected = [
        (row["doc_id"], row["text"]) for row in plan for _ in range(row["copies"])
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)


@pytest.mark.parametrize("table", [[], [(1, "no label", None, None), (None,) * 4]])
def test_resampling_leaves_unlabelled_corpus_unchanged(spark, vocabulary, table):
    unlabelled_df = documents(spark, table)
    classifier = mixing.fit_domain_classifier(unlabelled_df, "lang", vocabulary)
    assert rows(
        mixing.resample_corpus(unlabelled_df, classifier, Mixture(max_rate=1))
    ) == rows(unlabelled_df)


@pytest.mark.parametrize("label", [None, "north"])
def test_resampling_leaves_single_domain_corpus_unchanged(spark, vocabulary, label):
    rng = random.Random(3)
    df = documents(
        spark, [(n, generate_text(rng, 20), label, "web") for n in range(400)]
    )
    classifier = mixing.fit_domain_classifier(df, "lang", vocabulary)
    assert rows(mixing.resample_corpus(df, classifier, Mixture(max_rate=1))) == rows(df)


@pytest.mark.parametrize("sizes", [(200, 200, 200), (500, 300, 200)])
def test_smallest_domains_are_not_downsampled(spark, sizes):
    posteriors = np.repeat(np.eye(3), sizes, axis=0).tolist()
    docs = [(n, 70, posterior) for n, posterior in enumerate(posteriors)]
    docs = frame(
        spark, docs, "doc_id long, n_tokens long, posterior array<double>"
    ).coalesce(2)
    plan = to_records(mixing.plan_mixture(docs, DOMAINS, Mixture(max_rate=1)))
    smallest_domain_rows = [
        row for row in plan if sizes[DOMAINS.index(row["domain"])] == 200
    ]
    assert [row["copies"] for row in smallest_domain_rows] == [1] * 200 * sizes.count(
        200
    )
    assert totals(plan, "rate") == pytest.approx(
        70 * 200 * (np.array(sizes) / 200) ** 0.7
    )
