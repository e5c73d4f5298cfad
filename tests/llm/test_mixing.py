from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    empty,
    make_docs_df,
    edge_case_rows,
    prose,
    collect_sorted_rows,
)
from threadlens.llm.mixing import MixtureConfig, fit_mixture, train_domain_classifier

DOMAIN_ALPHABETS = {"a": "abcdefgh", "b": "mnopqrst"}
LABELS_SCHEMA = "doc_id long, domain string"


def memberships(spark, token_counts, posteriors):
    rows = list(
        zip(
            range(len(token_counts)),
            np.array(token_counts).tolist(),
            np.array(posteriors).tolist(),
        )
    )
    return spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posterior array<double>"
    )


def test_expected_tokens_meet_targets_and_sampling_follows_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 200, 4000)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 4000)
    config = MixtureConfig({"a": 2, "b": 1, "c": 1, "absent": 5}, tokens=300_000)
    mixture = fit_mixture(memberships(spark, token_counts, posteriors), "abc", config)
    _, rates, copies = np.array(
        collect_sorted_rows(mixture.rates, "doc_id", "rate", "copies")
    ).T
    targets = [150_000, 75_000, 75_000]
    assert list(mixture.targets.values()) == pytest.approx(targets)
    assert rates * token_counts @ posteriors == pytest.approx(
        list(mixture.expected.values())
    )
    assert rates * token_counts @ posteriors == pytest.approx(targets, rel=0.005)
    assert copies * token_counts @ posteriors == pytest.approx(targets, rel=0.04)
    assert rates.min() >= 0 and rates.max() <= 4 and (np.abs(copies - rates) < 1).all()


def test_infeasible_targets_yield_least_squares_rates(spark):
    memberships_df = memberships(
        spark, [100, 100, 100], [[1.0, 0, 0], [0, 1.0, 0], [0, 0.5, 0.5]]
    )
    mixture = fit_mixture(
        memberships_df, "abc", MixtureConfig({"a": 9, "b": 1}, max_rate=2, tokens=1000)
    )
    rates = [rate for _, rate in collect_sorted_rows(mixture.rates, "doc_id", "rate")]
    assert rates == pytest.approx([2, 1, 0], abs=0.02)


def test_scarcest_domain_determines_default_token_budget(spark):
    memberships_df = memberships(spark, [300, 100], [[1.0, 0], [0, 1.0]])
    mixture = fit_mixture(
        memberships_df, "ab", MixtureConfig({"a": 1, "b": 1}, max_rate=1)
    )
    assert mixture.expected == pytest.approx({"a": 100, "b": 100})


def test_posteriors_are_confident_for_single_domain_and_uncertain_for_mixed_text(spark):
    rows = [(n, prose(n, 60, DOMAIN_ALPHABETS["ab"[n % 2]])) for n in range(200)]
    labels = [
        *[(n, "ab"[n % 2]) for n in range(100)],
        (100, None),
        (None, "c"),
        (777, "d"),
    ]
    mixed_domain_row = (
        500,
        prose(1, 200, DOMAIN_ALPHABETS["a"])
        + " "
        + prose(2, 200, DOMAIN_ALPHABETS["b"]),
    )
    docs = make_docs_df(spark, [*rows, mixed_domain_row, *edge_case_rows()])
    classifier = train_domain_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=80
    )
    memberships_df = classifier.memberships(docs)
    membership_by_id = {
        doc_id: (num_tokens, posterior)
        for doc_id, num_tokens, posterior in collect_sorted_rows(memberships_df)
    }
    assert classifier.domains == ("a", "b")
    assert all(membership_by_id[n][1][n % 2] > 0.9 for n in range(100, 200))
    assert 0.2 < membership_by_id[500][1][0] < 0.8
    assert [membership_by_id[n][0] for n in (500, 9001, 9003, 9008)] == [
        400,
        0,
        0,
        30_000,
    ]

    mixture = fit_mixture(
        memberships_df,
        classifier.domains,
        MixtureConfig({"a": 3, "b": 1}, tolerance=0.01),
    )
    sampled_df = mixture.apply(docs, classifier)
    expected_counts = Counter()
    for doc_id, copies in collect_sorted_rows(mixture.rates, "doc_id", "copies"):
        expected_counts[doc_id] += copies
    assert sampled_df.dtypes == docs.dtypes and {0, 2} <= set(expected_counts.values())
    assert (
        Counter(row.doc_id for row in sampled_df.select("doc_id").collect())
        == expected_counts
    )


def test_unlabelled_and_empty_inputs_pass_through(spark):
    for docs, expected in (
        (make_docs_df(spark, [(1, "text")]), [(1,)]),
        (empty(spark), []),
    ):
        classifier = train_domain_classifier(
            docs, spark.createDataFrame([], LABELS_SCHEMA)
        )
        mixture = fit_mixture(
            classifier.memberships(docs), classifier.domains, MixtureConfig({"a": 1})
        )
        assert (
            collect_sorted_rows(mixture.apply(docs, classifier), "doc_id") == expected
        )
