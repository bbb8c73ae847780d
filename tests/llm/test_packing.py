"""Tests for document tokenization, chunking and sequence packing."""

import ctypes
import platform
import random
import re
import struct
import time
import zlib
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwarden.llm import queries
from cartwarden.llm.arrays import to_list_array
from cartwarden.llm.bins import best_fit_decreasing, improve_by_swaps
from cartwarden.llm.corpus import resolve_tokenizer_path
from cartwarden.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from cartwarden.llm.queries import WORD_TOKENIZER, best_fit_packing
from cartwarden.llm.word_encoder import WordEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    to_sorted_tuples,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (5, "one two"),
    (None, "no id"),
    (90, "a " * 63),
    (91, "a " * 64),
]
CHARACTERS = (
    st.sampled_from("the TS.,'  \u0301İ")
    | st.characters(max_codepoint=255)
    | st.characters(codec="utf-8")
)


def expected_pieces(rows, capacity, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens


def assert_contiguous_and_get_lengths(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_swaps_use_fewer_bins_than_best_fit_decreasing():
    sizes = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(sizes, 10)
    assert (len(initial_bins), len(improve_by_swaps(initial_bins, sizes, 10))) == (3, 2)


def test_uses_two_for_one_swap_when_no_other_move_improves():
    sizes = [60, 15, 15, 40, 59]
    assert sorted(map(sorted, improve_by_swaps([[0, 1, 2], [3, 4]], sizes, 100))) == [
        [0, 3],
        [1, 2, 4],
    ]


def test_local_search_is_fast_for_similar_sizes_that_fill_no_bin():
    rng = random.Random(1)
    sizes = [rng.randint(700, 720) for _ in range(50_000)]
    start_time = time.process_time()
    assert (
        len(improve_by_swaps(best_fit_decreasing(sizes, 2048), sizes, 2048)) == 25_000
    )
    assert time.process_time() - start_time < 20


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_preserves_items_and_reaches_local_optimum(sizes):
    bins = improve_by_swaps([[item] for item in range(len(sizes))], sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert all(sum(item_sizes) <= 30 for item_sizes in sizes_by_bin)
    for target_bin, source_bin in permutations(
        [item_sizes for item_sizes in sizes_by_bin if sum(item_sizes) < 30], 2
    ):
        outgoing_sizes = {
            sum(subset)
            for count in (0, 1, 2)
            for subset in combinations(target_bin, count)
        }
        incoming_sizes = {
            sum(subset)
            for count in (1, 2)
            for subset in combinations(source_bin, count)
        }
        new_loads = {
            sum(target_bin) + incoming - outgoing
            for incoming in incoming_sizes
            for outgoing in outgoing_sizes
        }
        assert not any(
            max(sum(target_bin), sum(source_bin)) < load <= 30 for load in new_loads
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "piece", "length", "token_ids"
    )
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(name), 64)
    assert to_sorted_tuples(pieces, "*") == sort_rows(expected_pieces(ROWS, 64, name))


@pytest.fixture(scope="module")
def encoders():
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    return WordEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.text(CHARACTERS), min_size=1, max_size=5))
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == expected


def test_assembled_sequences_preserve_every_piece(spark):
    pieces = tokenize_into_pieces(
        documents(spark, ROWS), resolve_tokenizer_path(WORD_TOKENIZER), 64
    )
    actual = []
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        assert sequence.n_tokens == len(sequence.token_ids) <= 64
        ids = iter(sequence.token_ids)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths
        ):
            actual.append((doc_id, start, [next(ids) for _ in range(length)]))
    assert sort_rows(actual) == sort_rows(
        (piece[0], piece[2], piece[4]) for piece in expected_pieces(ROWS, 64)
    )


def test_packing_with_many_small_pools_is_near_optimal(scattered):
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(3000)]
    pieces = with_conflicting_columns(
        documents(scattered, zip(lengths), "length int"),
        "item",
        "row",
        "pool",
        "offset",
    )
    packed = pack_pieces(pieces, capacity=100, pool_pieces=150)
    assert packed.columns == ["length", "item", "row", "pool", "sequence_id", "offset"]
    sequence_lengths = assert_contiguous_and_get_lengths(packed, 100)
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= sum(lengths) // 100 + 4
    )


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    packed = pack_pieces(
        documents(spark, [(None,), (0,), (11,)], "length int"), capacity=10
    )
    assert to_sorted_tuples(packed, "sequence_id", "offset") == [(None, None)] * 3


def test_empty_input_returns_no_sequences(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    assert assemble_sequences(pack_pieces(pieces)).isEmpty()


def test_query_packs_sample_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed = best_fit_packing(spark, sample_dir)
    expected = expected_pieces(
        ((row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)), 2048
    )
    expected_with_checksums = (
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in expected
    )
    assert to_sorted_tuples(packed, *packed.columns[:5]) == sort_rows(
        expected_with_checksums
    )
    sequence_lengths = assert_contiguous_and_get_lengths(packed, 2048)
    assert len(sequence_lengths) <= -(-sum(sequence_lengths) // 2048) + 1


def test_binary_token_ids_match_array_token_ids(spark):
    docs = documents(spark, ROWS)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    array_rows, binary_rows = (
        tokenize_into_pieces(docs, tokenizer_path, 64, as_bytes=flag).collect()
        for flag in (False, True)
    )
    expected = [
        (*row[:-1], struct.pack(f"<{row.length}I", *row.token_ids))
        for row in array_rows
    ]
    assert list(map(tuple, binary_rows)) == expected


def test_checksum_does_not_add_python_udf_to_plan(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(queries, "pack_pieces", lambda pieces: pieces)
    plan = get_physical_plan(best_fit_packing(spark, sample_dir))
    assert "MapInArrow" in plan
    assert "EvalPython" not in plan


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU C library's heap"
)
def test_worker_releases_memory_after_tokenizing(spark, monkeypatch):
    def get_anon_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    docs = documents(spark, [])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, func, schema: func)
    tokenize_batches = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER)
    )
    batch = pa.record_batch(
        {"doc_id": range(200), "text": [prose(n, 1000) for n in range(200)]}
    )
    ctypes.CDLL(None).malloc_trim(0)
    baseline_mb = get_anon_rss_mb()
    assert sum(pieces.num_rows for pieces in tokenize_batches(iter([batch]))) >= 200
    assert get_anon_rss_mb() - baseline_mb < 20
