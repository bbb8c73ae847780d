"""Tests for language identification using prediction by partial matching (PPM)."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cartwarden.llm.language import identify_language, train_language_model
from cartwarden.llm.ppm import extract_ngrams
from cartwarden.llm.queries import language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    to_sorted_tuples,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "the cat sat on the mat and the other cat watched the weather"),
    ("en", "that is the thing with these things"),
    ("de", "die Katze saß auf der Matte und die andere Katze schaute über den Zaun"),
    ("de", None),
    ("de", ""),
    (None, "never learnt"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS, SCHEMA), order=3)


def brute_force_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for padded in (
        b" " * order + training_text.encode() for training_text in training_texts
    ):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[pos - length : pos]][padded[pos]] += 1
    bits, padded = 0.0, b" " * order + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[padded[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits += math.log2(
                    (sum(counts.values()) + len(counts))
                    / counts.get(padded[pos], len(counts))
                )
            if padded[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_brute_force(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["the cat", "über die Matte"]
    for lang, actual in zip(model.trees, model.code_lengths(pa.array(texts)).T):
        training_texts = [
            text for label, text in TRAINING_ROWS if label == lang and text
        ]
        assert actual.tolist() == pytest.approx(
            [brute_force_bits(training_texts, text, 3) for text in texts]
        )


@pytest.mark.parametrize("max_nodes", [60, 10_000])
def test_probabilities_sum_to_one_for_each_context(spark, max_nodes):
    pruned_model = train_language_model(
        documents(spark, TRAINING_ROWS, SCHEMA), order=3, max_nodes=max_nodes
    )
    assert list(pruned_model.trees) == ["de", "en"]
    for ngram in extract_ngrams(pa.array(["the Katze?!"]), 3)[0]:
        for tree in pruned_model.trees.values():
            assert np.exp2(
                -tree.code_lengths(ngram & ~0xFF | np.arange(256))
            ).sum() == pytest.approx(1)


def test_classifies_every_row_using_full_text(spark, model):
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 🙂", "und"),
        (4, "the thing", "en"),
        (4, "the thing", "en"),
    ]
    cases += [
        (None, "der Zaun", "de"),
        (5, "the weather " * 1000 + "und die Katze " * 100_000, "de"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "lang", "score", "stand_in"
    )
    actual = identify_language(docs, model)
    assert to_sorted_tuples(actual, "doc_id", "lang_pred", "stand_in") == sort_rows(
        (n, lang, "stand_in") for n, _, lang in cases
    )
    assert actual.filter(
        "IF(lang_pred = 'und', score <> 0, score NOT BETWEEN 0.5 AND 1)"
    ).isEmpty()


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [("b", "same"), ("a", "same")], SCHEMA)
    )
    assert to_sorted_tuples(
        identify_language(documents(spark, [(1, "some")]), tied_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(documents(spark, []), model).isEmpty()
    untrained_model = train_language_model(documents(spark, [], SCHEMA))
    assert to_sorted_tuples(
        identify_language(documents(spark, [(1, "text")]), untrained_model), "lang_pred"
    ) == [("und",)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in language_id(spark, sample_dir).filter("held_out").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.96 * len(is_correct)
