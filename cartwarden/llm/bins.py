"""Bin packing within a single task: best-fit decreasing, improved by a swap-based local search.

The search increases the sum of squared bin loads. Moving ``d`` from a bin with load ``b`` to one with load ``a``
increases it if and only if ``a + d > b``, so the least-loaded bins tend to empty and are then dropped. The sum is
bounded and strictly increases with every swap, so the search terminates.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

Bin = list[int]
ItemGroup = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits in. Each bin is a list of item indices."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        index = bisect_left(open_bins, (sizes[item], 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


class _SwapSearch:
    """Local search state: underfull bins indexed by the total size of each one- or two-item group, sorted by load."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int) -> None:
        self.bins = bins
        self.sizes = sizes
        self.capacity = capacity
        self.fills = [sum(sizes[item] for item in items) for items in bins]
        self.handfuls: dict[int, dict[int, ItemGroup]] = {}
        self.holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.amount_bits = 0
        for bin_id in range(len(bins)):
            self._enter(bin_id)

    def _handfuls_of(self, bin_id: int) -> dict[int, ItemGroup]:
        items_by_size = defaultdict(list)
        for item in self.bins[bin_id]:
            items_by_size[self.sizes[item]].append(item)
        items = [
            item
            for same_size_items in items_by_size.values()
            for item in same_size_items[:2]
        ]
        pairs_by_size = {
            self.sizes[a] + self.sizes[b]: (a, b) for a, b in combinations(items, 2)
        }
        return pairs_by_size | {self.sizes[item]: (item,) for item in items}

    def _enter(self, bin_id: int) -> None:
        if not 0 < self.fills[bin_id] < self.capacity:
            return
        self.handfuls[bin_id] = self._handfuls_of(bin_id)
        entry = self.fills[bin_id], bin_id
        for total_size in self.handfuls[bin_id]:
            insort(self.holders[total_size], entry)
            self.amount_bits |= 1 << total_size

    def _withdraw(self, bin_id: int) -> None:
        entry = self.fills[bin_id], bin_id
        for total_size in self.handfuls.pop(bin_id):
            entries = self.holders[total_size]
            del entries[bisect_left(entries, entry)]
            if not entries:
                self.amount_bits ^= 1 << total_size

    def _gains(self, outgoing_size: int, free_space: int) -> Iterator[int]:
        """Yield gains up to ``free_space``, largest first, where an indexed group totals ``outgoing_size + gain``."""
        bitset = (self.amount_bits >> outgoing_size + 1) & ((1 << free_space) - 1)
        while bitset:
            gain = bitset.bit_length()
            yield gain
            bitset ^= 1 << gain - 1

    def _best_exchange(
        self, target_bin: int
    ) -> tuple[int, ItemGroup, ItemGroup] | None:
        """Return ``(source_bin, outgoing, incoming)`` for the improving swap that adds the most load, if any."""
        target_load = self.fills[target_bin]
        best_gain = 0
        best_swap = None
        for outgoing_size, outgoing in [
            (0, ()),
            *self._handfuls_of(target_bin).items(),
        ]:
            for gain in self._gains(outgoing_size, self.capacity - target_load):
                if gain <= best_gain:
                    break
                source_load, source_bin = self.holders[outgoing_size + gain][0]
                if source_load < target_load + gain:
                    best_gain = gain
                    best_swap = (
                        source_bin,
                        outgoing,
                        self.handfuls[source_bin][outgoing_size + gain],
                    )
        return best_swap

    def fill_up(self, target_bin: int) -> bool:
        """Apply improving swaps to ``target_bin`` until none remain, and return whether its load increased."""
        initial_load = self.fills[target_bin]
        self._withdraw(target_bin)
        while swap := self._best_exchange(target_bin):
            source_bin, outgoing, incoming = swap
            self._withdraw(source_bin)
            self._replace(target_bin, outgoing, incoming)
            self._replace(source_bin, incoming, outgoing)
            self._enter(source_bin)
        self._enter(target_bin)
        return self.fills[target_bin] > initial_load

    def _replace(self, bin_id: int, outgoing: ItemGroup, incoming: ItemGroup) -> None:
        self.bins[bin_id] = [
            item for item in self.bins[bin_id] if item not in outgoing
        ] + list(incoming)
        self.fills[bin_id] = sum(self.sizes[item] for item in self.bins[bin_id])


def improve_by_swaps(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Move or swap groups of one or two items between underfull bins until the packing reaches a local optimum."""
    search = _SwapSearch(list(bins), sizes, capacity)
    improved = True
    while improved:
        improved = False
        for target_bin in sorted(
            search.handfuls, key=search.fills.__getitem__, reverse=True
        ):
            if target_bin in search.handfuls and search.fill_up(target_bin):
                improved = True
    return [items for items in search.bins if items]
