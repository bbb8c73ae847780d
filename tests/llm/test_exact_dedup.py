"""Tests for exact deduplication and its Misra-Gries summaries."""

import hashlib
import random
from collections import Counter

import pytest

from cartwarden.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_heavy_hitter_groups,
    find_heavy_hitter_candidates,
)
from cartwarden.llm.queries import exact_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    to_sorted_tuples,
    run_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_by_key, get_physical_plan

TEXTS = (
    EDGE_CASE_TEXTS
    + ["Hot text", "HOT TEXT", "hot text"] * 15
    + ["Éa", "ÉA", "éa", "Twice", "twice", "A" * 20_000]
)
ROWS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (4, "twice"),
    (None, "hot text"),
    (None, "alone"),
]


def brute_force_exact_dedup(rows):
    normalized_texts = [(text or "").encode().lower() for _, text in rows]
    for (doc_id, _), text in zip(rows, normalized_texts):
        ids = [
            other_id
            for (other_id, _), other_text in zip(rows, normalized_texts)
            if other_text == text
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(
            ids
        ), doc_id is not None and doc_id == keep_id, hashlib.sha256(text).digest()


@pytest.mark.parametrize("counters", [1, 3, 999])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(
    scattered, counters
):
    groups = find_exact_duplicate_groups(
        with_conflicting_columns(
            documents(scattered, ROWS), "digest", "keep_id", "kept"
        ),
        counters,
    )
    assert to_sorted_tuples(groups, *groups.columns) == sort_rows(
        brute_force_exact_dedup(ROWS)
    )


def test_dedup_keeps_highest_id_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "digest", "other_id")
    expected = {
        (*row, "digest", "other_id")
        for row, reference in zip(ROWS, brute_force_exact_dedup(ROWS))
        if reference[3]
    }
    assert to_sorted_tuples(drop_exact_duplicates(docs, counters=3), "*") == sort_rows(
        expected
    )


def test_dedup_keeps_one_row_when_duplicates_share_highest_id(scattered):
    rows = [(9, "Hot"), (9, "hot"), (1, "hot")] * 20 + [
        (9, "other"),
        (5, None),
        (5, ""),
        (3, "Rare"),
        (3, "rare"),
    ]
    deduped = drop_exact_duplicates(documents(scattered, rows), counters=2).selectExpr(
        "doc_id", "lower(coalesce(text, ''))"
    )
    assert to_sorted_tuples(deduped, "*") == [
        (3, "rare"),
        (5, ""),
        (9, "hot"),
        (9, "other"),
    ]


def test_merged_summaries_satisfy_misra_gries_error_bound(spark):
    values = [0] * 700 + [1] * 260 + [2] * 150 + list(range(3, 893))
    random.Random(1).shuffle(values)
    digests = documents(spark, enumerate(values), "doc_id long, digest long")
    weights = collect_by_key(
        find_heavy_hitter_candidates(
            digests, 2000, counters=7, block_rows=100, fan_in=4
        ),
        "digest",
        "weight",
    )
    assert len(weights) <= 7
    assert all(
        count - 2000 / 8 <= weights.get(value, 0) <= count
        for value, count in Counter(values).items()
    )
    assert collect_by_key(
        find_heavy_hitter_groups(digests, counters=7), "digest", "group_size"
    ) == {0: 700, 1: 260}


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result = exact_dedup(spark, sample_dir)
    assert_same_rows(result.collect(), run_sql("exact_dedup", sample_dir))
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
