"""Tests for offset-preserving SentencePiece encoding, checked against the library's token ids and offsets."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from cartwarden.llm.corpus import resolve_tokenizer_path
from cartwarden.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from cartwarden.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    to_sorted_tuples,
    read_sample_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \t\n\u00a0\u3000\u200b▁aeA\u0301\u0308\u0323´¨ﬁ㍿ｶﾞ가\u1100\u1161\x00\x01🙂",
        "  ",
        "the",
    ]
)


@pytest.fixture(scope="module", params=["as shipped", "nmt_nfkc", "nfkc_cf"])
def model_pair(request, tmp_path_factory):
    """Return a PieceModel and a reference processor, both using the shipped or another precompiled normalizer."""
    path = resolve_tokenizer_path(PIECE_MODEL)
    if request.param != "as shipped":
        model = ModelProto.FromString(Path(path).read_bytes())
        normalizer_proto = ModelProto.FromString(
            SentencePieceNormalizer(rule_name=request.param).serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            normalizer_proto.normalizer_spec.precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = request.param == "nmt_nfkc"
        path = str(tmp_path_factory.mktemp("model") / "changed.model")
        Path(path).write_bytes(model.SerializeToString())
    return PieceModel(path), SentencePieceProcessor(model_file=path)


def assert_matches_sentencepiece(model_pair, texts):
    model, reference = model_pair
    columns = (
        column.to_pylist() for column in model.encode(pa.array(texts, pa.string()))
    )
    for text, ids, begins, ends in zip(texts, *columns, strict=True):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert ids == [*expected["ids"], reference.eos_id()]
        assert (
            list(zip(begins, ends))[:-1] == expected["offsets"]
            and begins[-1] == ends[-1]
        )


def test_ids_and_spans_match_sentencepiece_for_edge_cases(model_pair):
    assert_matches_sentencepiece(model_pair, [text or "" for text in EDGE_CASE_TEXTS])


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_ids_and_spans_match_sentencepiece_for_arbitrary_texts(model_pair, texts):
    assert_matches_sentencepiece(model_pair, texts)


def test_spans_and_ids_reconstruct_source_text(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (5, "one two"), (None, "word " * 300_000)]
    path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(
        with_conflicting_columns(documents(spark, rows), "token_ids", "stand_in"), path
    )
    actual = encoded.withColumn("decoded", decode_pieces("token_ids", path)).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    for row in actual:
        source = (row.text or "").encode()
        assert (
            b"".join(
                source[begin:end] for begin, end in zip(row.span_begins, row.span_ends)
            )
            == source
        )
        assert row.decoded == source.decode().replace("▁", " ")


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert to_sorted_tuples(
        encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True),
        "decoded",
    ) == [("a\ufffdb",)]


def test_null_ids_decode_to_empty_string(spark):
    id_arrays = documents(spark, [(None,), ([],), ([None, 2],)], "ids array<long>")
    assert (
        to_sorted_tuples(
            id_arrays, decode_pieces("ids", resolve_tokenizer_path(PIECE_MODEL))
        )
        == [("",)] * 3
    )


def test_rejects_model_with_multi_word_pieces(tmp_path):
    model = ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    model.pieces.add(piece="▁of▁the")
    (tmp_path / "phrases.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="across words"):
        PieceModel(str(tmp_path / "phrases.model"))


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(
        documents(spark, []), resolve_tokenizer_path(PIECE_MODEL)
    ).isEmpty()


def test_query_matches_sentencepiece(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = []
    for row in read_sample_rows(sample_dir):
        ids = reference.encode(row["text"], add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert to_sorted_tuples(
        sentencepiece_round_trip(spark, sample_dir), "*"
    ) == sort_rows(expected)
