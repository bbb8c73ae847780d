"""Tests for text quality metrics and risk-controlled cutoff calibration."""

import math
import random
import re
from collections import Counter

import pytest

from cartwarden.llm.quality import (
    RULES,
    RiskTolerance,
    apply_cutoffs,
    binomial_upper_bound,
    calibrate_cutoffs,
    evaluate_quality,
)
from cartwarden.llm.queries import quality_rules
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

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def brute_force_quality_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def make_metrics_df(spark, rows):
    """Build a metrics DataFrame from (id, stratum, share) rows, with a zero share for every rule but the first."""
    padded = [
        (doc_id, stratum, False, [share] + [0] * (len(RULES) - 1))
        for doc_id, stratum, share in rows
    ]
    return documents(
        spark,
        padded,
        "doc_id long, stratum string, base_failed boolean, shares array<long>",
    )


def test_only_base_rules_apply_without_labels(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        half_repeated.replace(prose(2, 30), prose(2, 29)),
    ]
    rows = [*enumerate(texts), (18, texts[18]), (None, prose(4, 60))]
    docs = with_conflicting_columns(
        documents(spark, rows), "lang", "stratum", "n_words", "shares", "kept"
    )
    result = evaluate_quality(
        docs, documents(spark, [(18, None), (None, 1)], LABELS_SCHEMA)
    )
    expected = [brute_force_quality_metrics(*row) for row in rows]
    assert [row[-1] for row in expected[len(EDGE_CASE_TEXTS) : len(texts)]] == [
        True,
        False,
        False,
        True,
    ]
    assert to_sorted_tuples(result, *BASE_COLUMNS, "kept") == sort_rows(
        (*row, not row[-1]) for row in expected
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 200), (40, 1000)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)


def test_zero_failure_holdout_needs_minimum_size_to_meet_risk_bound():
    min_size = RiskTolerance().smallest_holdout(tests=4)
    assert (
        binomial_upper_bound(0, min_size, 0.05 / 4)
        <= 0.05
        < binomial_upper_bound(0, min_size - 1, 0.05 / 4)
    )


def test_cutoff_is_looser_for_stratum_with_high_shares_in_good_documents(scattered):
    rng = random.Random(5)
    doc_specs = (
        [("prose", 1, 0, 40)] * 1500
        + [("prose", 0, 100, 900)] * 6000
        + [("code", 1, 0, 300)] * 200
    )
    doc_specs += [(f"rare {n % 30}", 1, 0, 40) for n in range(300)]
    rows = [
        (n, stratum, rng.randint(low, high))
        for n, (stratum, _, low, high) in enumerate(doc_specs)
    ]
    labels = documents(
        scattered, [(n, spec[1]) for n, spec in enumerate(doc_specs)], LABELS_SCHEMA
    )

    calibration = calibrate_cutoffs(make_metrics_df(scattered, rows), labels)
    actual = collect_by_key(calibration, "tested_as", "cutoffs", "risk_bound")
    assert actual.keys() == {"stratum prose", "stratum code", "pooled"}
    assert all(bound <= 0.05 for _, bound in actual.values())
    assert (
        40 <= actual["stratum prose"][0][0] < 100
        and 0.95 * 300 <= actual["stratum code"][0][0] < 900
    )

    unseen_metrics = make_metrics_df(
        scattered,
        [
            (1, "prose", 200),
            (2, "code", 200),
            (3, "code", 950),
            (4, "new", 200),
            (5, "new", 9),
        ],
    )
    failures = collect_by_key(
        apply_cutoffs(unseen_metrics, calibration), "doc_id", "failed_rules"
    )
    assert failures == {
        1: ["symbol_share"],
        2: [],
        3: ["symbol_share"],
        4: ["symbol_share"],
        5: [],
    }


def test_cutoffs_reject_nothing_with_too_few_labels(spark):
    rows = [(n, "prose", 900 * (n % 2)) for n in range(40)]
    calibration = calibrate_cutoffs(
        make_metrics_df(spark, rows),
        documents(spark, [(n, 1 - n % 2) for n in range(40)], LABELS_SCHEMA),
    )
    assert (
        apply_cutoffs(make_metrics_df(spark, rows), calibration)
        .filter("NOT kept")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(
        with_conflicting_columns(documents(spark, []), "lang"),
        documents(spark, [], LABELS_SCHEMA),
    ).isEmpty()


def test_query_matches_brute_force_metrics_and_meets_error_bounds(
    spark, large_sample_dir
):
    result = quality_rules(spark, large_sample_dir)
    expected = (
        brute_force_quality_metrics(row["doc_id"], row["text"])
        for row in read_sample_rows(large_sample_dir)
    )
    assert to_sorted_tuples(result, *BASE_COLUMNS) == sort_rows(expected)

    kept_by_id = collect_by_key(result.filter("NOT base_failed"), "doc_id", "kept")
    labels = [
        row
        for row in read_sample_rows(large_sample_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    good_kept_flags, bad_kept_flags = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert sum(good_kept_flags) >= 0.995 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.02 * len(bad_kept_flags)
