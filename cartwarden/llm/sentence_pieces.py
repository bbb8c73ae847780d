"""SentencePiece encoding with byte offsets into the original text for each piece, and decoding.

:mod:`cartwarden.llm.normalizer` normalises the text and records the source offset of every byte. The normalised text is
split into words, each distinct word is segmented once by the model with its built-in normalisation disabled, and the
piece boundaries are mapped back through the alignment. The token ids match those of the sentencepiece library.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cartwarden.functions.expressions import ColumnOrName
from cartwarden.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from cartwarden.llm.corpus import with_text_columns
from cartwarden.llm.normalizer import (
    SPACE,
    SPACE_MARK,
    Aligned,
    CharacterMap,
    Normalizer,
)
from cartwarden.llm.words import INT_LIST_TYPE, WordCache, Words


class PieceModel:
    """A SentencePiece model that is loaded on the driver and serialised into the task closures.

    The model must have byte fallback, no user-defined symbols and no pieces that cross word boundaries.
    """

    def __init__(self, model_file: str) -> None:
        self._serialized = Path(model_file).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(self._serialized)
        has_cross_word_pieces = any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in model.pieces
        )
        has_user_symbols = any(
            piece.type == piece.USER_DEFINED for piece in model.pieces
        )
        if (
            has_cross_word_pieces
            or has_user_symbols
            or not model.trainer_spec.byte_fallback
        ):
            raise ValueError(
                f"{model_file} needs byte fallback, no user-defined symbols and no pieces across words"
            )

        piece_bytes = (
            piece.piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces
        )
        is_byte = [piece.type == piece.BYTE for piece in model.pieces]
        self._widths = np.where(is_byte, 1, list(map(len, piece_bytes)))

        spec = model.normalizer_spec
        character_map = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        self._normalizer = Normalizer(
            character_map, spec.remove_extra_whitespaces, spec.add_dummy_prefix
        )
        (
            spec.precompiled_charsmap,
            spec.remove_extra_whitespaces,
            spec.add_dummy_prefix,
        ) = (b"", False, False)
        self._without_normalization = model.SerializeToString()
        self._segments = WordCache(capacity=200_000)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._without_normalization)

    def _segment(self, words: pa.Array) -> pa.Array:
        return pa.array(
            self._segmenter.encode(words.to_pylist(), num_threads=1), INT_LIST_TYPE
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's token ids, with EOS appended, and the begin and end byte offsets of each token."""
        data, offsets = flatten_bytes(texts)
        normalized = self._normalizer.normalize(data, offsets)
        ids, id_offsets = self._segments.expand(_words(normalized), self._segment)

        begins = normalized.origins[lengths_to_offsets(self._widths[ids])[:-1]]
        begins = np.insert(begins, id_offsets[1:], normalized.ends)
        ids = np.insert(ids, id_offsets[1:], self._processor.eos_id())
        id_offsets = id_offsets + np.arange(len(id_offsets))
        begins -= np.repeat(offsets[:-1].astype(np.int32), np.diff(id_offsets))
        ends = np.roll(begins, -1)
        ends[id_offsets[1:] - 1] = begins[id_offsets[1:] - 1]
        return [to_list_array(values, id_offsets) for values in (ids, begins, ends)]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        rows = np.split(ids, offsets[1:])[:-1]
        return pa.array(
            [self._processor.decode(row) if len(row) else "" for row in rows],
            pa.string(),
        )


def _words(text: Aligned) -> Words:
    """Split before each run of spaces, so that the spaces stay attached to the following word."""
    is_space = text.data == SPACE
    is_boundary = np.zeros(len(text.data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Words.of(
        to_binary_array(text.data, bounds).view(pa.string()),
        np.searchsorted(bounds, text.offsets),
    )


def encode_pieces(
    docs: DataFrame, model_file: str, keep_text: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and each token's UTF-8 byte offsets in ``text``, as ``span_begins`` and ``span_ends``.

    The ids end with EOS, whose span is empty. If several pieces come from the same source characters, the last gets
    the span and the others get an empty one. With ``round_trip``, also add ``decoded``, the text decoded from the ids.
    A null or empty text yields only EOS. Rows are encoded without truncation, and no shuffle is needed.
    """
    model = PieceModel(model_file)

    def encode(texts: pa.Array) -> list[pa.Array]:
        columns = model.encode(texts)
        return [*columns, model.decode(columns[0])] if round_trip else columns

    schema = "token_ids array<int>, span_begins array<int>, span_ends array<int>"
    return with_text_columns(
        docs, encode, f"{schema}, decoded string" if round_trip else schema, keep_text
    )


def decode_pieces(token_ids: ColumnOrName, model_file: str) -> Column:
    """Decode a column of token id arrays. Null ids are skipped, and a null or empty array yields an empty string."""
    model = PieceModel(model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches)

    return decode(F.coalesce(F.array_compact(token_ids), F.array()).cast("array<int>"))
