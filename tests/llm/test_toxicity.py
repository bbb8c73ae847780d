"""Tests for the toxicity model. Texts and labels are synthetic, with nonsense words for insults and groups."""

import random
from itertools import combinations

import numpy as np
import pytest

from cartwarden.llm.factorization import FactorizationMachine
from cartwarden.llm.queries import toxicity_scores
from cartwarden.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    to_sorted_tuples,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_by_key

LABELS_SCHEMA = "doc_id long, toxic int"
FEATURES = np.array([0, 2, 3, 1, 0, 1])
OFFSETS = np.array([0, 3, 3, 4, 6])


def test_probabilities_match_brute_force_and_gradient_matches_finite_differences():
    weights = np.random.default_rng(1).normal(0, 0.5, (5, 4))
    labels = np.array([1, 0, 0, 1])

    def compute_probabilities(weights):
        logits = [
            weights[-1, 0]
            + weights[doc_features, 0].sum()
            + sum(
                weights[a, 1:] @ weights[b, 1:]
                for a, b in combinations(doc_features, 2)
            )
            for doc_features in np.split(FEATURES, OFFSETS[1:-1])
        ]
        return 1 / (1 + np.exp(-np.array(logits)))

    def log_loss(weights):
        return -np.log(np.abs(1 - labels - compute_probabilities(weights))).mean()

    model = FactorizationMachine(weights)
    assert model.probabilities(FEATURES, OFFSETS) == pytest.approx(
        compute_probabilities(weights)
    )
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (log_loss(weights + delta) - log_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert model.gradient(FEATURES, OFFSETS, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_feature_interactions_that_linear_model_misses(spark):
    """Each slur is labeled toxic only when it co-occurs with its target group."""
    rng = random.Random(4)
    pairs = [(rng.randrange(4), rng.randrange(4)) for _ in range(4000)]
    slurs = ["zorp", "blick", "", ""]
    groups = ["northers", "southers", "", ""]
    docs = documents(
        spark,
        [
            (n, f"{slurs[a]} {prose(n, 15, 200)} {groups[b]}")
            for n, (a, b) in enumerate(pairs)
        ],
    )
    true_labels = {n: int(a == b < 2) for n, (a, b) in enumerate(pairs)}
    labels = documents(spark, true_labels.items(), LABELS_SCHEMA).filter(
        "doc_id < 3000"
    )

    def count_errors(rank):
        model = train_toxicity_model(docs, labels, rank=rank, shard_examples=1000)
        predictions = collect_by_key(
            score_toxicity(docs.filter("doc_id >= 3000"), model), "doc_id", "predicted"
        )
        return sum(
            prediction != true_labels[doc_id]
            for doc_id, prediction in predictions.items()
        )

    assert count_errors(rank=8) == 0 and count_errors(rank=0) > 40


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [(n, f"{prose(n, 20)} {'Zorp!' * (n % 5 == 0)}") for n in range(200)]
    rows += [(None, "zorp"), (200, None), (1, "x")]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (3, None),
        (200, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "toxic", "terms")
    model = train_toxicity_model(docs, documents(spark, labels, LABELS_SCHEMA))

    cases = [(n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "you (ZORP)", 1)
    ] * 2
    cases += [(50, prose(1, 300_000), 0), (51, f"{prose(1, 300_000)} zorp", 1)]
    scored = score_toxicity(
        with_conflicting_columns(
            documents(spark, [case[:2] for case in cases]), "score", "predicted"
        ),
        model,
    )
    assert to_sorted_tuples(scored, "doc_id", "predicted") == sort_rows(
        (doc_id, toxic) for doc_id, _, toxic in cases
    )
    assert scored.filter("score NOT BETWEEN 0 AND 1").isEmpty()


def test_recognizes_unseen_inflection_by_stem(spark):
    docs = documents(
        spark, [(n, f"{prose(n, 20)} {f'blick{n}' * (n % 5 == 0)}") for n in range(200)]
    )
    model = train_toxicity_model(
        docs,
        docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"),
        max_examples=100,
    )
    scored = score_toxicity(documents(spark, [(1, "Blickish"), (2, "blinking")]), model)
    assert collect_by_key(scored, "doc_id", "predicted") == {1: 1, 2: 0}


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity_model(
        documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert score_toxicity(
        documents(spark, [(1, "text")]), model
    ).first().score == pytest.approx(0.25)


def test_query_meets_precision_and_recall_targets_on_holdout(spark, large_sample_dir):
    predictions = collect_by_key(
        toxicity_scores(spark, large_sample_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    labels = [
        row
        for row in read_sample_rows(large_sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels if predictions[row["doc_id"]]}
    assert len(toxic_ids & flagged_ids) >= 0.9 * len(flagged_ids) and len(
        toxic_ids & flagged_ids
    ) >= 0.8 * len(toxic_ids)
