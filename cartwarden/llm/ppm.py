"""Code lengths under a static, byte-level prediction by partial matching (PPM) model.

A byte is predicted from the longest matching context in the tree. If it was never seen in that context, the model
encodes an escape and backs off to a context one byte shorter, ending at a uniform distribution. Escapes follow method C
(Moffat, 1990) with full exclusion: bytes predicted by a longer context are excluded from the shorter one, so the
probabilities in any context sum to exactly 1.

An n-gram is a byte and its context packed into one integer: a sentinel 1 bit, the context, then the byte in the low bits.
"""

import numpy as np
import pyarrow as pa

from cartwarden.llm.arrays import (
    read_uint64_windows,
    find_in_sorted,
    flatten_bytes,
    run_starts_to_offsets,
    mark_run_starts,
    segment_sums,
)

MAX_ORDER = 6
_BYTE_VALUES = 256


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate the context of each n-gram to ``order`` bytes."""
    sentinel_bit = 1 << 8 * (order + 1)
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the text offsets. Each text is left-padded with spaces for context."""
    data, offsets = flatten_bytes(texts)
    padding = np.full(7, ord(" "), np.uint8)
    ngrams = read_uint64_windows(np.concatenate([padding, data]))[: len(data)].astype(
        np.int64
    )
    packed_padding = int.from_bytes(padding.tobytes())
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        text_mask = (1 << 8 * (position + 1)) - 1
        ngrams[indices] = ngrams[indices] & text_mask | packed_padding & ~text_mask
    return truncate_context(ngrams, order), offsets


class ContextTree:
    """N-gram counts for one language, stored as sorted arrays. Every n-gram's lower-order suffixes must be included."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_indices = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        bounds = run_starts_to_offsets(mark_run_starts(self._grams >> 8))
        self._contexts = self._grams[bounds[:-1]] >> 8
        self._kinds = np.diff(bounds)
        self._totals = segment_sums(self._counts, bounds)

        parent_counts = np.zeros_like(self._counts)
        for length in range(1, order + 1):
            level_mask = self._grams >> 8 * (length + 1) == 1
            parent_counts[level_mask] = self._counts[
                np.searchsorted(
                    self._grams, truncate_context(self._grams[level_mask], length - 1)
                )
            ]
        self._excluded = segment_sums(parent_counts, bounds)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each full-order n-gram."""
        bits = np.zeros(len(ngrams))
        excluded_count, n_excluded_symbols = np.zeros((2, len(ngrams)), np.int64)
        pending = np.ones(len(ngrams), bool)
        for order in range(self._order, -1, -1):
            rows = np.flatnonzero(pending)
            context_found, nodes = find_in_sorted(
                self._contexts, truncate_context(ngrams[rows], order) >> 8
            )
            rows = rows[context_found]
            n_symbols = self._kinds[nodes] - n_excluded_symbols[rows]
            total_count = self._totals[nodes] - excluded_count[rows] + n_symbols

            ngram_found, ngram_indices = find_in_sorted(
                self._grams, truncate_context(ngrams[rows], order)
            )
            event_count = n_symbols.copy()
            event_count[ngram_found] = self._counts[ngram_indices]
            bits[rows] += np.log2(
                np.maximum(total_count, 1) / np.maximum(event_count, 1)
            )
            excluded_count[rows], n_excluded_symbols[rows] = (
                self._excluded[nodes],
                self._kinds[nodes],
            )
            pending[rows[ngram_found]] = False
        bits[pending] += np.log2(_BYTE_VALUES - n_excluded_symbols[pending])
        return bits
