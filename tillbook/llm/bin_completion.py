"""Bin packing within a single task, using the bin completion algorithm (Korf, 2002).

Best-fit decreasing provides the initial incumbent. A depth-first search then fills one bin at a
time, starting from the largest remaining item and trying only undominated completions, fullest
first. A branch is pruned when its waste plus a lower bound on the remaining waste rules out
beating the incumbent. The search periodically finishes the partial packing with best-fit
decreasing, which may improve the incumbent.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]

# Number of attempts to finish a partial packing with best-fit decreasing in one descent.
BEST_FIT_TRIALS = 8


def assign_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[int]:
    """Return the bin index of each item. Lengths must be between 1 and `capacity`.

    The packing is optimal unless the search exhausts its `steps` budget. It is never worse than
    best-fit decreasing.
    """
    bin_ids_by_length = defaultdict(list)
    for bin_id, items in enumerate(
        _BinCompletionSearch(lengths, capacity, steps).best_packing()
    ):
        for length in items:
            bin_ids_by_length[length].append(bin_id)
    return [bin_ids_by_length[length].pop() for length in lengths]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items longest first, placing each in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
    return [tuple(items) for items in bins]


class _BinCompletionSearch:
    """Search state: a histogram of unpacked item lengths and the remaining step budget."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity, self.steps = capacity, steps
        self.counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
        self.sizes = np.flatnonzero(self.counts).tolist()

    def best_packing(self) -> list[Bin]:
        capacity = self.capacity
        total = sum(self._lengths_left())
        best = best_fit_decreasing(self._lengths_left(), capacity)
        min_bins = -(-(total + self._least_waste()) // capacity)
        trial_interval = next_trial = len(best) // BEST_FIT_TRIALS + 1

        bins, waste, stack = [], 0, [self._fillings()]
        while stack and len(best) > min_bins and self.steps > 0:
            waste_budget = (len(best) - 1) * capacity - total - waste
            completion = (
                next(stack[-1], None) if self._least_waste() <= waste_budget else None
            )
            if completion is None or capacity - sum(completion) > waste_budget:
                stack.pop()
                if bins:
                    waste -= capacity - sum(bins[-1])
                    self._put_back(bins.pop())
                continue
            self._take(completion)
            bins.append(completion)
            waste += capacity - sum(completion)
            stack.append(self._fillings())
            if not self.sizes or len(bins) == next_trial:
                best = min(
                    best,
                    bins + best_fit_decreasing(self._lengths_left(), capacity),
                    key=len,
                )
                next_trial += trial_interval
        return best

    def _lengths_left(self) -> list[int]:
        return np.repeat(np.arange(self.capacity + 1), self.counts).tolist()

    def _least_waste(self) -> int:
        """Return a lower bound on the remaining waste.

        Items longer than half the capacity need separate bins. The bound is the free space in
        those bins that the items short enough to fit cannot fill.
        """
        half = (self.capacity + 1) // 2
        unfilled = (self.counts[::-1][:half] - self.counts[:half]) * np.arange(half)
        return int(unfilled.cumsum().max())

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated completions for the largest item: fullest first, then fewest items."""
        if not self.sizes:
            return
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        for total in range(free_space, -1, -1):
            for num_items in range(-(-total // largest), total // self.sizes[0] + 1):
                if self.steps <= 0:
                    return
                for other_items in self._sums(total, num_items, largest):
                    if not self._is_dominated(largest, other_items, free_space - total):
                        yield (largest, *other_items)

    def _sums(self, total: int, num_items: int, max_length: int) -> Iterator[Bin]:
        """Yield combinations of `num_items` lengths, each up to `max_length`, that sum to `total`.

        One copy of the largest item is excluded because it is already in the bin. Balanced
        combinations come first to preserve the short items, which later bins need most.
        """
        self.steps -= 1
        if num_items == 0:
            yield from [()] * (total == 0)
            return
        sizes = self.sizes
        start = bisect.bisect_left(sizes, -(-total // num_items))
        stop = bisect.bisect_right(
            sizes, min(max_length, total - (num_items - 1) * sizes[0])
        )
        for size in sizes[start:stop]:
            available = int(self.counts[size]) - (size == sizes[-1])
            for copies in range(min(available, num_items, total // size), 0, -1):
                if self.steps <= 0:
                    return
                for rest in self._sums(
                    total - copies * size, num_items - copies, size - 1
                ):
                    yield (size,) * copies + rest

    def _is_dominated(self, largest: int, other_items: Bin, slack: int) -> bool:
        """Check if an unpacked item could be added or replace a subset of no greater length."""
        # Bitsets: bit n of `subset_sums` is set if a subset of `other_items` sums to n.
        # `multi_item_sums` only covers subsets of two or more items.
        subset_sums, multi_item_sums = 1, 0
        for length in other_items:
            multi_item_sums |= (subset_sums & ~1) << length
            subset_sums |= subset_sums << length
        dominating_lengths = multi_item_sums
        for gain in range(1, slack + 1):
            dominating_lengths |= subset_sums << gain
        while dominating_lengths:
            self.steps -= 1
            length = dominating_lengths.bit_length() - 1
            if self.counts[length] > other_items.count(length) + (length == largest):
                return True
            dominating_lengths ^= 1 << length
        return False

    def _take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.sizes[bisect.bisect_left(self.sizes, length)]

    def _put_back(self, items: Bin) -> None:
        for length in items:
            if not self.counts[length]:
                bisect.insort(self.sizes, length)
            self.counts[length] += 1
