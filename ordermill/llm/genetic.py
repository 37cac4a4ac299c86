"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996; Quiroz-Castellanos et al., 2015).

Each bin in a packing is a gene. Crossover injects some well-filled bins from one parent into the other. The bins that
previously held those items are removed, and the displaced items are reinserted using best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MAX_INJECTED_BINS = 6
MAX_MUTATED_BINS = 4
UNPLACED = -1


@dataclass(frozen=True)
class Packing:
    """The bin assignment of every item and the load of every bin. No bin is empty."""

    bins: np.ndarray
    loads: np.ndarray
    cost: tuple[int, int]


@dataclass(frozen=True)
class Island:
    """A bin packing instance with its own random number generator."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def packing(self, bins: np.ndarray) -> Packing:
        """Build and score a packing from bin assignments.

        Fewer bins are better. Ties go to the higher sum of squared loads, which is closer to eliminating a bin.
        """
        loads = np.bincount(bins, self.sizes).astype(np.int64)
        is_used = loads > 0
        new_bin_ids = (np.cumsum(is_used) - 1).astype(np.int32)
        return Packing(
            new_bin_ids[bins], loads[is_used], (int(is_used.sum()), -int(loads @ loads))
        )

    def founders(self, count: int) -> Iterable[Packing]:
        """Yield the initial population: exact best-fit decreasing first, then increasingly noisy item orders."""
        for i in range(count):
            order = np.argsort(
                -self.sizes * self.random.normal(1, 0.02 * i, len(self.sizes)),
                kind="stable",
            )
            yield self._best_fit(
                np.full(len(self.sizes), UNPLACED), np.zeros(0, np.int64), order
            )

    def evolve(
        self, packings: Iterable[Packing], population: int, children: int
    ) -> list[Packing]:
        """Return the fittest packings, best first, after ``children`` crossovers. Stop early at the lower bound."""
        min_bins = self.lower_bound()
        survivors = _select_fittest(packings, population)
        for _ in range(children):
            if len(survivors[0].loads) <= min_bins:
                break
            receiver, donor = self.random.integers(len(survivors), size=(2, 2)).min(
                axis=1
            )
            survivors = _select_fittest(
                [self.cross(survivors[receiver], survivors[donor]), *survivors],
                population,
            )
        return survivors

    def lower_bound(self) -> int:
        """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        sizes = np.sort(self.sizes)
        prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
        num_small = np.searchsorted(sizes, self.capacity // 2, "right")
        cutoffs = np.append(sizes[:num_small], 0)
        start = np.searchsorted(sizes, cutoffs)
        end = np.searchsorted(sizes, self.capacity - cutoffs, "right")
        shared_bins = np.maximum(
            end - num_small, -((prefix_sums[start] - prefix_sums[end]) // self.capacity)
        )
        return int((len(sizes) - end + shared_bins).max())

    def cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Create a child by crossover of two packings, and mutate it by also removing a few underfilled bins."""
        injected_bins = self._draw(
            1 / (1 + self.capacity - donor.loads), MAX_INJECTED_BINS
        )
        is_injected = injected_bins[donor.bins]
        removed_bins = self._draw(self.capacity - receiver.loads, MAX_MUTATED_BINS)
        removed_bins[receiver.bins[is_injected]] = True

        bins = np.where(removed_bins[receiver.bins], UNPLACED, receiver.bins)
        bins[is_injected] = (
            len(receiver.loads)
            + (np.cumsum(injected_bins) - 1)[donor.bins[is_injected]]
        )
        slack = np.append(
            np.where(removed_bins, 0, self.capacity - receiver.loads),
            self.capacity - donor.loads[injected_bins],
        )

        displaced = self._swap_in(bins, slack, np.flatnonzero(bins == UNPLACED))
        return self._best_fit(
            bins, slack, displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        )

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask for a weighted random sample of 1 to ``max_bins`` bins."""
        count = min(self.random.integers(1, max_bins + 1), len(weights))
        keys = weights / self.random.exponential(size=len(weights))
        is_sampled = np.zeros(len(weights), bool)
        is_sampled[np.argpartition(keys, -count)[-count:]] = True
        return is_sampled

    def _swap_in(
        self, bins: np.ndarray, slack: np.ndarray, displaced: np.ndarray
    ) -> np.ndarray:
        """Swap displaced items with smaller placed ones, which fills bins and leaves items that are easier to place."""
        candidates = np.flatnonzero((bins != UNPLACED) & (slack[bins] > 0))
        if not len(candidates):
            return displaced
        candidate_sizes = self.sizes[candidates]
        candidate_bins = bins[candidates]
        for i, item in enumerate(displaced.tolist()):
            gains = self.sizes[item] - candidate_sizes
            gains[gains > slack[candidate_bins]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                displaced[i], candidates[best], candidate_sizes[best] = (
                    candidates[best],
                    item,
                    self.sizes[item],
                )
                bins[item] = candidate_bins[best]
                slack[candidate_bins[best]] -= gains[best]
        return displaced

    def _best_fit(
        self, bins: np.ndarray, slack: np.ndarray, items: np.ndarray
    ) -> Packing:
        """Assign each item in order to the fullest bin that fits it, opening a new bin if none does."""
        open_bins = np.flatnonzero(slack)
        bins_by_slack = np.sort(slack[open_bins] << 32 | open_bins).tolist()
        next_bin = len(slack)
        for item, size in zip(items.tolist(), self.sizes[items].tolist(), strict=True):
            position = bisect_left(bins_by_slack, size << 32)
            if position < len(bins_by_slack):
                bin_slack, bin_id = divmod(bins_by_slack.pop(position), 1 << 32)
            else:
                bin_slack = self.capacity
                bin_id = next_bin
                next_bin = next_bin + 1
            bins[item] = bin_id
            if bin_slack > size:
                insort(bins_by_slack, bin_slack - size << 32 | bin_id)
        return self.packing(bins)


def _select_fittest(packings: Iterable[Packing], count: int) -> list[Packing]:
    """Return the ``count`` lowest-cost packings, keeping only the first per cost to preserve population diversity."""
    by_cost = {}
    for packing in packings:
        by_cost.setdefault(packing.cost, packing)
    return [by_cost[cost] for cost in sorted(by_cost)[:count]]
