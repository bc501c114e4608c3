"""A grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing maps each item to a bin id, and bin ids are contiguous. Each gene is a whole bin, so
crossover and mutation copy or unpack entire bins.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
# Maximum number of bins injected per crossover or sampled for repacking per mutation.
_GENES = 12


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths``, which must be in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads (closer to freeing a bin)."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check if the bin count meets a lower bound from total length or items over half a bin."""
        volume_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing and randomly perturbed orders."""
        unplaced = np.full(len(self.lengths), _UNPLACED, np.int32)
        packings = [self._best_fit(unplaced)]
        while len(packings) < population_size and not self.is_optimal(packings[0]):
            jittered_lengths = self.lengths * self.random.uniform(
                0.9, 1.1, len(self.lengths)
            )
            packings.append(self._best_fit(unplaced, np.argsort(-jittered_lengths)))
        return packings

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Run up to ``n_offspring`` steady-state steps and return the top packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            ranked = [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
            if self.is_optimal(ranked[0]):
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(ranked), size=3)
            child = self.mutate(
                self.cross(ranked[min(rank_a, rank_b)], ranked[donor_rank])
            )
            by_cost.setdefault(self.cost(child), child)
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and repack overlapping recipient bins."""
        loads = self._loads(donor)
        candidate_bins = self.random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(donor, candidate_bins[: self.random.integers(_GENES) + 1])
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Tightly repack the emptiest bin and a random sample of bins, unless the cost worsens."""
        free_space = self.capacity - self._loads(packing)
        weights = free_space + free_space.mean() + 1e-9
        sampled_bins = self.random.choice(
            len(free_space),
            min(_GENES, len(free_space)),
            False,
            weights / weights.sum(),
        )
        unplaced = np.flatnonzero(
            np.isin(packing, [free_space.argmax(), *sampled_bins])
        ).tolist()
        child, next_bin = packing.copy(), len(free_space)
        while unplaced:
            selected = self._fullest_bin(unplaced)
            child[selected], next_bin = next_bin, next_bin + 1
            unplaced = [item for item in unplaced if item not in selected]
        return min(_renumber_bins(child), packing, key=self.cost)

    def _fullest_bin(self, items: list[int]) -> list[int]:
        """Return the first item plus the subset that best fills its bin, preferring long items."""
        first_length, *lengths = self.lengths[items].tolist()
        capacity_mask = (2 << self.capacity - first_length) - 1
        # Subset-sum bitsets: bit s of entry n is set if a subset of lengths[:n] sums to s.
        subset_sums = [1]
        for length in lengths:
            subset_sums.append(
                (subset_sums[-1] | subset_sums[-1] << length) & capacity_mask
            )
        selected = items[:1]
        remaining = subset_sums[-1].bit_length() - 1
        for idx in range(len(lengths), 0, -1):
            if not subset_sums[idx - 1] >> remaining & 1:
                selected.append(items[idx])
                remaining -= lengths[idx - 1]
        return selected

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _best_fit(
        self, packing: np.ndarray, order: np.ndarray | None = None
    ) -> np.ndarray:
        """Assign each unplaced item to the tightest bin that fits, opening a new bin if needed."""
        packing = _renumber_bins(packing)
        items = np.flatnonzero(packing == _UNPLACED) if order is None else order
        free_space = self.capacity - self._loads(packing)
        # Store free space in the high 32 bits and the bin id in the low 32 to sort by free space.
        open_bins = np.sort(
            (free_space << 32 | np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        n_bins, assignments = len(free_space), []
        for required_space in (self.lengths[items] << 32).tolist():
            idx = bisect_left(open_bins, required_space)
            if idx < len(open_bins):
                entry = open_bins.pop(idx) - required_space
            else:
                entry = (self.capacity << 32 | n_bins) - required_space
                n_bins = n_bins + 1
            assignments.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(open_bins, entry)
        packing[items] = assignments
        return packing


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    is_used = np.bincount(packing + 1)[1:] > 0
    return np.append(np.cumsum(is_used) - 1, _UNPLACED).astype(np.int32)[packing]
