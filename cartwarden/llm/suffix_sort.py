"""In-memory suffix sorting within a single task."""

from collections.abc import Callable, Iterator

import numpy as np

from cartwarden.llm.arrays import (
    read_uint64_windows,
    run_starts_to_offsets,
    mark_run_starts,
)

# A perfect difference cover: every remainder modulo the period is the difference of two of its elements.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

BLOCK_SUFFIXES = 1 << 16


class PartialOrder:
    """Items sorted by the keys applied so far. ``starts`` marks the first item of each group of ties."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items.copy()
        self.starts = np.arange(len(items)) == 0
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def refine(self, key_func: Callable[[np.ndarray], np.ndarray]) -> None:
        """Sort each group of ties by an additional key. Items that are no longer tied are skipped in later calls."""
        items = self.items[self.tied]
        group_ids = np.cumsum(self.starts[self.tied])
        keys = key_func(items)
        key_order = np.argsort(keys)
        order = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(items))) & 0xFFFFFFFF
        ]
        starts = mark_run_starts(group_ids, keys[order])
        self.items[self.tied], self.starts[self.tied] = items[order], starts
        self.tied = self.tied[~(starts & np.roll(starts, -1))]

    def ranks(self) -> np.ndarray:
        """Return the dense rank of each item. The items must be the integers 0 to n - 1."""
        ranks = np.empty(len(self.items), np.int32)
        ranks[self.items] = np.cumsum(self.starts, dtype=np.int32)
        return ranks

    def refine_by_rank(self, offset: int) -> None:
        """Run one prefix-doubling step: break ties by the rank of the item ``offset`` positions later."""
        ranks = self.ranks()
        self.refine(lambda items: _rank_at(ranks, items + offset))


def _rank_at(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Look up ranks. Positions past the end get decreasing negative ranks, so the shorter suffix sorts first."""
    return np.where(
        positions < len(ranks), ranks.take(positions, mode="clip"), -positions
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> PartialOrder:
    """Sort all suffixes by prefix doubling. Suffixes that share their first ``depth`` tokens remain tied."""
    order = PartialOrder(np.arange(len(tokens)))
    order.refine(tokens.take)
    prefix_length = 1
    while prefix_length < depth and len(order.tied):
        offset = min(prefix_length, depth - prefix_length)
        order.refine_by_rank(offset)
        prefix_length += offset
    return order


class BlockwiseSuffixSorter:
    """Sorts the suffixes of a byte string one bucket at a time (Kärkkäinen, Fast BWT in Small Space, 2007).

    Only the suffixes in the difference cover sample, about a fifth of the total, are ranked up front. For any two
    positions, some common shift below ``COVER_PERIOD`` moves both into the sample. Comparing two suffixes therefore
    takes one period of bytes and one pair of ranks, regardless of the length of their common prefix.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._words = read_uint64_windows(data, padding=COVER_PERIOD + 1)
        self._random = np.random.default_rng(0)
        remainders = np.arange(COVER_PERIOD)
        in_cover = np.isin(remainders, DIFFERENCE_COVER)
        self._slots = np.cumsum(in_cover) - 1
        shifted_in_cover = in_cover[(remainders[:, None] + remainders) % COVER_PERIOD]
        self._common_shift = (shifted_in_cover[:, None] & shifted_in_cover).argmax(
            axis=2
        )
        self._sample_ranks = self._rank_sample(len(data))

    def _by_first_period(
        self, items: np.ndarray, get_positions: Callable[[np.ndarray], np.ndarray]
    ) -> PartialOrder:
        order = PartialOrder(items)
        for shift in range(0, COVER_PERIOD, 8):
            order.refine(
                lambda tied, shift=shift: self._words[
                    get_positions(tied) + shift
                ].astype(np.uint64)
            )
        return order

    def _rank_sample(self, length: int) -> np.ndarray:
        sample = (
            np.arange(0, length, COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        sample = sample[sample < length]
        order = self._by_first_period(np.arange(len(sample)), sample.take)
        periods = 1
        while len(order.tied):
            order.refine_by_rank(periods * len(DIFFERENCE_COVER))
            periods *= 2
        return order.ranks()

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first periods are equal, returning -1, 0 or 1 for each pair."""
        shift = self._common_shift[left % COVER_PERIOD, right % COVER_PERIOD]

        def get_ranks(positions: np.ndarray) -> np.ndarray:
            periods, remainders = np.divmod(positions + shift, COVER_PERIOD)
            return _rank_at(
                self._sample_ranks,
                periods * len(DIFFERENCE_COVER) + self._slots[remainders],
            )

        return np.sign(get_ranks(left) - get_ranks(right))

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first period, then quicksort all groups of ties at once, with one pivot per group."""
        order = self._by_first_period(suffixes, np.asarray)
        while len(order.tied):
            bounds = run_starts_to_offsets(order.starts[order.tied])
            pivots = order.items[
                order.tied[self._random.integers(bounds[:-1], bounds[1:])]
            ].repeat(np.diff(bounds))
            order.refine(lambda tied, pivots=pivots: self._compare_tied(tied, pivots))
        return order.items

    def _precede(self, suffixes: np.ndarray, splitter: np.int64) -> np.ndarray:
        is_before = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for shift in range(0, COVER_PERIOD, 8):
            words = self._words[suffixes[tied] + shift]
            splitter_word = self._words[splitter + shift]
            is_before[tied] = words < splitter_word
            tied = tied[words == splitter_word]
        is_before[tied] = self._compare_tied(suffixes[tied], splitter) < 0
        return is_before

    def sorted_blocks(
        self, suffixes: np.ndarray, block_size: int = BLOCK_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield ``suffixes``, which must be distinct positions, in suffix order in blocks of at most ``block_size``."""
        buckets = [suffixes]
        while buckets:
            bucket = buckets.pop()
            if len(bucket) <= block_size:
                yield self._sorted(bucket)
            else:
                sample = self._sorted(bucket[:: max(1, len(bucket) // 32)])
                is_before = self._precede(bucket, sample[len(sample) // 2])
                buckets += [bucket[~is_before], bucket[is_before]]

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes match. Suffixes must be at least that long."""
        matching = np.arange(len(left))
        for shift in range(0, length, 8):
            diff_bits = (
                self._words[left[matching] + shift]
                ^ self._words[right[matching] + shift]
            )
            matching = matching[diff_bits >> 8 * max(0, shift + 8 - length) == 0]
        return np.bincount(matching, minlength=len(left)) > 0
