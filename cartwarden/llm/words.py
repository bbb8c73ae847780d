"""Word splitting and caching, so that expensive work runs once per distinct word rather than once per occurrence."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cartwarden.llm.arrays import flatten_lists, lengths_to_offsets

INT_LIST_TYPE = pa.list_(pa.int32())


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Words.of(word_lists.flatten(), word_lists.offsets.to_numpy())
    is_nonempty = (pc.binary_length(words.vocabulary).to_numpy() > 0)[words.codes]
    return Words(
        words.vocabulary,
        words.codes[is_nonempty],
        lengths_to_offsets(is_nonempty)[words.offsets],
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


class WordCache:
    """Maps each word to a list of integers, caching the results for about ``capacity`` words."""

    def __init__(self, capacity: int = 1_000_000) -> None:
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._words, self._answers = pa.array([], pa.string()), pa.array(
            [], INT_LIST_TYPE
        )

    def expand(
        self, words: Words, encode_words: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values of all words in text order, and the per-text offsets.

        ``encode_words`` receives the uncached words and returns an Arrow list of 32-bit integers for each.
        """
        if len(self._words) > self._capacity:
            self._forget()
        n_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words.vocabulary]).dictionary_encode()
        self._words = merged.dictionary
        if len(self._words) > n_cached:
            self._answers = pa.concat_arrays(
                [self._answers, encode_words(self._words[n_cached:])]
            )
        values, word_offsets = flatten_lists(
            self._answers.take(merged.indices.to_numpy()[n_cached:][words.codes])
        )
        return values, word_offsets[words.offsets]
