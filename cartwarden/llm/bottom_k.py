"""Shingling, bottom-k sketches and similarity clustering for a bounded number of sets.

All shingles are hashed with a single hash function, and a set's sketch is its k smallest hashes. The k smallest
hashes across two sketches are a uniform sample of the union of their sets, so the fraction present in both estimates
the Jaccard similarity (Broder, 1997).
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwarden.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    sorted_unique_per_segment,
)
from cartwarden.llm.words import split_words, word_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    The sketch filter has a false negative probability of at most ``miss_chance``. Every match is verified exactly.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-9

    @cached_property
    def ratio(self) -> Fraction:
        """The decimal threshold as an exact fraction, for comparisons in integer arithmetic."""
        return Fraction(str(self.threshold))

    @cached_property
    def slack(self) -> int:
        """The maximum number of hashes in a matching pair's union sketch that may belong to only one set."""
        size, tail_prob = self.sketch_size, 0.0
        for unshared in range(size, 0, -1):
            tail_prob += (
                math.comb(size, unshared)
                * (1 - self.threshold) ** unshared
                * self.threshold ** (size - unshared)
            )
            if tail_prob > self.miss_chance:
                return unshared
        return 0


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets.

    ASCII letters are lowercased. A text shorter than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words.vocabulary)[words.codes]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        shingles = mix64(
            shingles
            + hashes.take(starts + shift, mode="clip") * (starts + shift < text_ends)
        )
    return sorted_unique_per_segment(
        shingles.view(np.int64), lengths_to_offsets(shingle_counts)
    )


class SetComparer:
    """Vectorized one-to-many Jaccard comparison over a collection of non-empty sets.

    Only elements that also occur in another set can overlap, which bounds the size of a matching set (``_reach``).
    """

    def __init__(
        self, hashes: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
    ) -> None:
        self._similarity = config
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        unique_hashes, ranks, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        numerator, denominator = config.ratio.as_integer_ratio()
        self._reach = (
            np.diff(lengths_to_offsets(doc_freqs[ranks] > 1)[offsets])
            * (denominator + numerator)
            // numerator
            - self._sizes
        )
        self._ranks = ranks.astype(np.int32)
        self._absent = len(unique_hashes)
        self._marks = np.zeros(len(unique_hashes), bool)
        indices = offsets[:-1, None] + np.arange(config.sketch_size)
        self._sketches = np.where(
            indices < offsets[1:, None],
            self._ranks.take(indices, mode="clip"),
            self._absent,
        )

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to ``query`` meets the threshold, applying cheap filters first."""
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        query_size = self._sizes[query]
        candidates = candidates[
            (self._sizes[candidates] <= self._reach[query])
            & (query_size <= self._reach[candidates])
        ]
        if not len(candidates):
            return candidates
        candidates = candidates[
            self.unshared_in_union_sketch(query, candidates) <= self._similarity.slack
        ]
        overlap = self._intersections(query, candidates)
        return candidates[
            denominator * overlap
            >= numerator * (query_size + self._sizes[candidates] - overlap)
        ]

    def unshared_in_union_sketch(
        self, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Count the hashes in each pair's bottom-k union sketch that belong to only one of the two sets."""
        candidate_sketches = self._sketches[candidates]
        merged = np.sort(
            np.hstack(
                [
                    candidate_sketches,
                    np.broadcast_to(self._sketches[query], candidate_sketches.shape),
                ]
            ),
            axis=1,
        )
        is_valid = merged != self._absent
        is_duplicate = np.zeros_like(is_valid)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_sketch = is_valid & (
            np.cumsum(~is_duplicate, axis=1, dtype=np.int32)
            <= self._similarity.sketch_size
        )
        return in_sketch.sum(axis=1) - 2 * (in_sketch & is_duplicate).sum(axis=1)

    def _intersections(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_ranks = self._ranks[self._offsets[query] : self._offsets[query + 1]]
        self._marks[query_ranks] = True
        is_shared = self._marks[
            self._ranks[
                concat_ranges(self._offsets[candidates], self._sizes[candidates])
            ]
        ]
        self._marks[query_ranks] = False
        return segment_sums(is_shared, lengths_to_offsets(self._sizes[candidates]))


def cluster_similar_sets(
    comparer: SetComparer, index_keys: list[list[int]], labels: list[int]
) -> dict[int, int]:
    """Cluster similar sets with union-find and map each label to the root label of its connected component.

    Candidates come from an inverted index on ``index_keys``. Sets already in the same component, including those with
    equal labels, are not compared, so a cluster of near-duplicates costs one comparison per member.
    """
    parents = {label: label for label in labels}

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    # The values of both dicts are integer bitsets of set indices.
    inverted_index: dict[int, int] = defaultdict(int)
    components: dict[int, int] = defaultdict(int)
    for query, (keys, label) in enumerate(zip(index_keys, labels, strict=True)):
        candidates = 0
        query_bit = 1 << query
        batch_size = 1
        for key in keys:
            candidates |= inverted_index[key]
            inverted_index[key] |= query_bit
        components[find_root(label)] |= query_bit
        while candidates := candidates & ~components[find_root(label)]:
            batch = _find_set_bits(candidates)[:batch_size]
            for neighbor in comparer.similar(query, batch).tolist():
                query_root = find_root(label)
                neighbor_root = find_root(labels[neighbor])
                if query_root != neighbor_root:
                    parents[query_root] = neighbor_root
                    components[neighbor_root] |= components.pop(query_root)
            candidates &= -2 << int(batch[-1])
            batch_size *= 32
    return {label: find_root(label) for label in parents}


def _find_set_bits(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
