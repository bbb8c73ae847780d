"""Tests for suffix sorting and substring deduplication, checked against brute-force implementations."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwarden.llm.queries import suffix_array_dedup
from cartwarden.llm.substring_dedup import (
    remove_repeated_substrings,
    with_kept_bytes,
    with_repeated_spans,
)
from cartwarden.llm.suffix_sort import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    BlockwiseSuffixSorter,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    to_sorted_tuples,
    read_sample_rows,
    with_conflicting_columns,
)

REPEAT_UNITS = st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"abaab"])
REPEATED_RUNS = st.lists(st.tuples(REPEAT_UNITS, st.integers(1, 70)), max_size=8)


def brute_force_substring_dedup(rows, min_length=50):
    """Yield each document's id, its removed spans, and its remaining bytes."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        removed_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + min_length] = b"\x01" * min_length
        seen.update(windows)
        runs = (
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_removed in zip(data, removed_mask) if not is_removed
        )


def make_edge_case_corpus():
    rng, passage = random.Random(2), prose(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "ab" * 5000,
        "ba" * 40,
        f"{prose(2, 30)} | {prose(2, 30)}",
    ]
    texts += [
        f"<{size}>{passage[size * 20 : size * 21]}</{size}>"
        for size in (49, 50, 51, 99, 100)
    ]
    texts += [
        f"{prose(10 + n, 9)} {passage[: rng.randrange(20, 120)]} é{prose(90 + n % 7, 12)}"
        for n in range(60)
    ]
    texts += [
        "".join(rng.choice(["xy" * 9, "z" * 17, "xyz"]) for _ in range(40))
        for _ in range(15)
    ]
    rng.shuffle(texts)
    return [(-(2**40), passage), *((n * 2**33, text) for n, text in enumerate(texts))]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None)
@given(REPEATED_RUNS, st.sampled_from([5, 64, 10_000]))
def test_blocks_contain_suffixes_in_sorted_order(runs, block_size):
    text = b"".join(unit * count for unit, count in runs)
    blocks = list(
        BlockwiseSuffixSorter(np.frombuffer(text, np.uint8)).sorted_blocks(
            np.arange(len(text)), block_size
        )
    )
    assert max(map(len, blocks)) <= block_size
    assert np.concatenate(blocks).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(st.lists(st.integers(-1, 1), max_size=60), st.integers(1, 70))
def test_prefix_doubling_sorts_to_given_depth(tokens, depth):
    suffix_array = build_suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tokens[i : i + depth] for i in suffix_array.items]
    assert prefixes == sorted(prefixes)
    assert suffix_array.starts.tolist() == [
        i == 0 or prefix != prefixes[i - 1] for i, prefix in enumerate(prefixes)
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 20), (50, 300), (7, 2000)]
)
def test_spans_match_brute_force_regardless_of_shard_size(
    scattered, length, shard_bytes
):
    deduplicated = with_kept_bytes(
        with_repeated_spans(
            documents(scattered, make_edge_case_corpus()), length, shard_bytes
        )
    )
    actual = [
        (row.doc_id, list(map(tuple, row.repeated_spans)), row.kept_bytes)
        for row in deduplicated.collect()
    ]
    assert sorted(actual) == list(
        brute_force_substring_dedup(make_edge_case_corpus(), length)
    )


def test_preserves_valid_utf8_and_handles_null_and_duplicate_ids(spark):
    shared, other = prose(1, 30), prose(2, 30)
    cases = [
        (1, f"é{shared}é", f"é{shared}é"),
        (1, f"é{shared}é", f"é{shared}é"),
        (2, f"©{shared}è", "©è"),
        (2, f"[{shared}]", "[]"),
        (3, shared, ""),
        (4, None, None),
        (None, f"{shared} {other}", f"{shared} {other}"),
        (5, other, other),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "bytes",
        "bounds",
        "version",
        "repeated_spans",
    )
    actual = to_sorted_tuples(
        remove_repeated_substrings(docs), "doc_id", "text", "bytes", "bounds"
    )
    assert actual == sort_rows(
        (doc_id, text, "bytes", "bounds") for doc_id, _, text in cases
    )


def test_handles_long_text_with_many_repeated_spans(spark):
    passage = prose(1, 10)
    parts = [f"<{n}>" for n in range(50_000)]
    deduplicated = remove_repeated_substrings(
        documents(spark, [(1, passage), (2, passage.join(parts))])
    )
    assert to_sorted_tuples(
        deduplicated.filter("text LIKE '<%'"), "doc_id", "text"
    ) == [(2, "".join(parts))]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_substring_dedup(texts.items())
    ]
    assert to_sorted_tuples(suffix_array_dedup(spark, sample_dir), "*") == sort_rows(
        expected
    )
