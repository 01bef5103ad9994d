"""Bin packing over a histogram of item sizes, using bin completion (Korf, 2002 and 2003).

The histogram has one entry per size up to the capacity, so the search cost is independent of the number of items.
A pattern is a tuple of the item sizes in one bin, and a plan maps each pattern to the number of bins that use it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SEARCH_STEPS = 20_000

# Interval, in search levels, at which a partial plan is completed with best fit to try to improve the incumbent.
_LEVELS_PER_INCUMBENT = 16

BinPattern = tuple[int, ...]


@dataclass(frozen=True)
class PackingPlan:
    """The number of bins for each pattern, and a lower bound on the number of bins in any plan."""

    fillings: Counter[BinPattern]
    lower_bound: int

    @property
    def n_bins(self) -> int:
        return self.fillings.total()


def best_fit(counts: np.ndarray) -> Counter[BinPattern]:
    """Pack ``counts[size]`` items of each size using best-fit decreasing, updating identical bins in bulk."""
    capacity = len(counts) - 1
    bins: list[tuple[int, BinPattern, int]] = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            best_idx = bisect_left(bins, (size,))
            free_space, pattern, n_bins = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, (), remaining)
            )
            items_per_bin = min(free_space // size, remaining)
            n_filled = min(n_bins, remaining // items_per_bin)
            insort(
                bins,
                (
                    free_space - items_per_bin * size,
                    pattern + (size,) * items_per_bin,
                    n_filled,
                ),
            )
            if pattern and n_bins > n_filled:
                insort(bins, (free_space, pattern, n_bins - n_filled))
            remaining -= items_per_bin * n_filled
    plan: Counter[BinPattern] = Counter()
    for _, pattern, n_bins in bins:
        plan[pattern] += n_bins
    return plan


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste.

    Waste is the free space next to large items that the small items cannot fill.
    """
    capacity = len(counts) - 1
    volumes = counts * np.arange(capacity + 1)
    free_spaces = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        counts[capacity - free_spaces] * free_spaces - volumes[free_spaces]
    ).max()
    return int(-(-(volumes.sum() + waste) // capacity))


def _completions(
    counts: np.ndarray, free_space: int, max_waste: int
) -> Iterator[BinPattern]:
    """Yield every item combination that fits in ``free_space`` and leaves at most ``max_waste`` unused.

    Combinations are ordered by descending total size, then by largest items first.
    """
    sizes = np.flatnonzero(counts[: free_space + 1]).tolist()
    # Subset-sum bitsets prune infeasible branches: bit t of reachable[n] is set if the n smallest sizes can sum to t.
    reachable = [1]
    capacity_mask = (2 << free_space) - 1
    for size, count in zip(sizes, counts[sizes].tolist()):
        subset_sums = reachable[-1]
        for _ in range(min(count, free_space // size)):
            subset_sums |= subset_sums << size & capacity_mask
        reachable.append(subset_sums)

    def find_subsets(total: int, n_sizes: int) -> Iterator[BinPattern]:
        if total == 0:
            yield ()
        for idx in reversed(range(min(n_sizes, bisect_left(sizes, total + 1)))):
            if not reachable[idx + 1] >> total & 1:
                return
            size = sizes[idx]
            for copies in range(min(int(counts[size]), total // size), 0, -1):
                if reachable[idx] >> (total - copies * size) & 1:
                    yield from (
                        (size,) * copies + rest
                        for rest in find_subsets(total - copies * size, idx)
                    )

    for total in range(free_space, max(free_space - max_waste, 0) - 1, -1):
        yield from find_subsets(total, len(sizes))


def _is_dominated(completion: BinPattern, slack: int, unused: np.ndarray) -> bool:
    """Check whether adding one unused item, or swapping it for part of the completion, packs at least as well."""
    single_item_sums = multi_item_sums = 0
    for size in completion:
        multi_item_sums |= (single_item_sums | multi_item_sums) << size
        single_item_sums |= 1 << size
    replacements = multi_item_sums | 1
    for _ in range(slack):
        replacements |= (replacements | single_item_sums) << 1
    return bool(
        replacements
        & int.from_bytes(np.packbits(unused > 0, bitorder="little").tobytes(), "little")
    )


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each level completes the bins that contain the largest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: int):
        self.capacity = len(counts) - 1
        self.steps_left = max_steps
        self.incumbent = best_fit(counts)

    def branches(
        self, counts: np.ndarray, n_used: int
    ) -> Iterator[tuple[BinPattern, int, np.ndarray, int]]:
        """Yield each unpruned branch as (pattern, bin count, remaining item counts, total bins used)."""
        largest = int(np.flatnonzero(counts)[-1])
        available = counts.copy()
        free_space = self.capacity - largest
        available[largest] -= 1
        slack = (self.incumbent.total() - 1 - n_used) * self.capacity - int(
            counts @ np.arange(len(counts))
        )
        forced = free_space == 0 or available[free_space] > 0
        for completion in (
            [(free_space,) * (free_space > 0)]
            if forced
            else _completions(available, free_space, slack)
        ):
            self.steps_left -= 1
            if self.steps_left < 0:
                return
            pattern = (largest, *completion)
            required = np.bincount(pattern, minlength=len(counts))
            if _is_dominated(
                completion, free_space - sum(completion), counts - required
            ):
                continue
            max_bins = int((counts[required > 0] // required[required > 0]).min())
            # Try the maximum bin count to reach full plans quickly, then a single bin to keep the search complete.
            for n_bins in [max_bins] if forced or max_bins == 1 else [max_bins, 1]:
                remaining = counts - n_bins * required
                if (
                    n_used + n_bins + bin_count_lower_bound(remaining)
                    < self.incumbent.total()
                ):
                    yield pattern, n_bins, remaining, n_used + n_bins

    def run(self, counts: np.ndarray) -> PackingPlan:
        lower_bound = bin_count_lower_bound(counts)
        path = []
        stack = [self.branches(counts, 0)]
        while stack and self.steps_left >= 0 and self.incumbent.total() > lower_bound:
            if (branch := next(stack[-1], None)) is None:
                stack.pop()
                continue
            pattern, n_bins, remaining, n_used = branch
            path[len(stack) - 1 :] = [(pattern, n_bins)]
            if not remaining.any() or len(path) % _LEVELS_PER_INCUMBENT == 0:
                self.offer(path, remaining)
            if remaining.any():
                stack.append(self.branches(remaining, n_used))
        return PackingPlan(
            self.incumbent,
            self.incumbent.total() if self.steps_left >= 0 else lower_bound,
        )

    def offer(self, path: list[tuple[BinPattern, int]], remaining: np.ndarray) -> None:
        """Complete a partial plan with best fit, and make it the incumbent if it uses fewer bins."""
        plan = best_fit(remaining)
        self.steps_left -= len(plan) // _LEVELS_PER_INCUMBENT
        for pattern, n_bins in path:
            plan[pattern] += n_bins
        self.incumbent = min(self.incumbent, plan, key=Counter.total)


def plan_bins(counts: np.ndarray, search_steps: int = SEARCH_STEPS) -> PackingPlan:
    """Pack ``counts[size]`` items of each positive size into bins of capacity ``len(counts) - 1``.

    Every item is packed, using no more bins than best-fit decreasing. The search stops when the plan is proven
    optimal, or after about ``search_steps`` patterns; ``lower_bound`` then bounds the optimality gap.
    """
    return _BranchAndBoundSearch(counts, search_steps).run(counts)
