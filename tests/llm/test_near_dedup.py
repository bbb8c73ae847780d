"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartwarden.llm import near_dedup
from cartwarden.llm.bottom_k import (
    SetComparer,
    SimilarityConfig,
    cluster_similar_sets,
    shingle_sets,
)
from cartwarden.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from cartwarden.llm.queries import minhash_near_dedup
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


def brute_force_near_dedup(rows, shingle_size, threshold_pct):
    shingles_by_id = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles_by_id[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (a, left), (b, right) in combinations(shingles_by_id.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                groups.update(
                    dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
                )
    return sort_rows(
        (doc_id, len(shingles_by_id[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus with variants on both sides of the threshold, a chain of edits, and texts sharing a passage."""
    texts = [*EDGE_CASE_TEXTS, "ONE TWO", "École", "école", "la la la"]
    variants = [apply_random_edits(prose(1, 200), seed % 9, seed) for seed in range(70)]
    texts += variants + [
        apply_random_edits(variant, 2, 100 + seed)
        for seed, variant in enumerate(variants)
    ]
    texts.append(prose(2, 120))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 2, seed))
    texts += [f"{prose(3, 100)} {prose(200 + seed, 1 + seed)}" for seed in range(40)]
    texts += [prose(4, 30_000), apply_random_edits(prose(4, 30_000), 300, 1)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_nodes", [7, 1000])
def test_groups_match_brute_force_regardless_of_block_size(scattered, block_nodes):
    docs = with_conflicting_columns(
        documents(scattered, make_edge_case_corpus()),
        "node",
        "hashes",
        "version",
        "component_id",
    )
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85), block_nodes=block_nodes
    )
    assert to_sorted_tuples(groups, "*") == brute_force_near_dedup(
        make_edge_case_corpus(), 3, 85
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    rows = [
        (1, make_text("a", 1000)),
        (2, make_text("a", 850)),
        (3, make_text("b", 1000)),
        (4, make_text("b", 849)),
    ]
    rows += [(5, make_text("c", 20)), (6, make_text("c", 17))]
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    assert collect_by_key(groups, "doc_id", "component_id") == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
    }


def make_templated_texts(unique_word_counts):
    """Build texts that share a template's 96 shingles and have one extra shingle per unique word."""
    template = " ".join(f"t{n}" for n in range(100))
    return [
        (n, f"{template} {prose(n, num_words, vocabulary=10**9)}")
        for n, num_words in enumerate(unique_word_counts)
    ]


def test_skips_cross_block_comparison_for_template_only_overlap(spark, monkeypatch):
    member_counts = []
    original_build_tiles = near_dedup._tiles_of_the_rest

    def build_tiles_spy(members):
        member_counts.append(members.count())
        return original_build_tiles(members)

    monkeypatch.setattr(near_dedup, "_tiles_of_the_rest", build_tiles_spy)
    groups = find_near_duplicate_groups(
        documents(spark, make_templated_texts([13, 20, 40] * 100)), block_nodes=10
    )
    assert groups.filter("kept").count() == 300 and member_counts == [0]


def test_finds_cross_block_match_at_candidate_filter_boundary(spark):
    """Only the texts with 12 unique words match, with a Jaccard similarity of exactly 96/120."""
    rows = make_templated_texts([12] * 4 + [13] * 300)
    groups = find_near_duplicate_groups(documents(spark, rows), block_nodes=5)
    assert (
        to_sorted_tuples(groups, "*") == brute_force_near_dedup(rows, 5, 80)
        and groups.filter("NOT kept").count() == 3
    )


def test_drop_near_duplicates_evaluates_each_row_by_its_text(spark):
    first, second = prose(1, 300), prose(2, 300)
    kept_rows = [(1, first), (3, second), (4, None), (5, None), (6, "")]
    dropped_rows = [
        (2, apply_random_edits(first, 2, 0)),
        (3, first.upper()),
        (None, prose(3, 300)),
        (7, second),
        (1, first),
        (4, None),
    ]
    conflicting_columns = "version", "copy_id", "content", "count"
    docs = with_conflicting_columns(
        documents(spark, kept_rows + dropped_rows), *conflicting_columns
    )
    assert to_sorted_tuples(drop_near_duplicates(docs), "*") == sort_rows(
        (*row, *conflicting_columns) for row in kept_rows
    )


def test_keeps_one_row_when_near_duplicates_share_min_id(scattered):
    rows = [(1, apply_random_edits(prose(1, 300), 1, seed)) for seed in range(5)] * 2
    (kept_row,) = to_sorted_tuples(
        drop_near_duplicates(documents(scattered, [*rows, (2, prose(1, 300))])), "*"
    )
    assert kept_row in rows


def test_union_sketch_estimates_jaccard_similarity():
    words = prose(1, 4000, vocabulary=10**9).split()
    texts = pa.array(
        [" ".join(words[:3000]), " ".join(words[1000:]), "a b c", "b c d e"]
    )
    comparer = SetComparer(*shingle_sets(texts, 1), SimilarityConfig(sketch_size=400))
    assert comparer.unshared_in_union_sketch(0, np.array([0, 1, 2])).tolist() == [
        0,
        pytest.approx(200, abs=30),
        400,
    ]
    assert comparer.unshared_in_union_sketch(2, np.array([3])).tolist() == [3]


def test_clustering_near_duplicates_takes_one_comparison_per_member():
    compared = []

    class SpyComparer(SetComparer):
        def similar(self, index, candidates):
            compared.extend(candidates)
            return super().similar(index, candidates)

    texts = pa.array(
        [apply_random_edits(prose(1, 300), 1, seed) for seed in range(500)]
    )
    roots = cluster_similar_sets(
        SpyComparer(*shingle_sets(texts, 5), SimilarityConfig()),
        [[7, 8]] * 500,
        list(range(500)),
    )
    assert len(set(roots.values())) == 1 and len(compared) == 499


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert to_sorted_tuples(
        minhash_near_dedup(spark, sample_dir), "*"
    ) == brute_force_near_dedup(rows, 3, 85)
