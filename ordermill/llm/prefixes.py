"""Prefix filtering with k-wise signatures (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

Tokens are grouped into frequency classes. A rare token is its own signature; in class k, every combination of k tokens
is a signature. Two sets with no common signature share at most k - 1 tokens of that class, so each additional token
counts as a mismatch. A set's prefix is extended until the mismatches would rule out the similarity threshold.
Similar sets therefore always share a signature, while sets that only share a frequent shingle do not.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import enumerate_lists, mix64, find_run_offsets
from ordermill.llm.shingles import MAGNITUDE_SHIFT

# Classes are hash-partitioned, with one bucket per this many tokens in the set, so that the number of combinations
# stays linear in the set size.
TOKENS_PER_PART = 16


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard threshold of ``percent``. ``class_bounds`` are class frequency lower bounds."""

    percent: int
    class_bounds: Sequence[int]

    def arities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the combination size for each token's frequency class. Bounds are rounded down to powers of two."""
        magnitudes = [bound.bit_length() for bound in self.class_bounds]
        return 1 + np.searchsorted(magnitudes, tokens >> MAGNITUDE_SHIFT, "right")

    def signatures(
        self, tokens: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and, for each, the maximum size of a similar set that has it as its first match.

        ``tokens`` must be sorted; ``size`` also counts the omitted tokens that are unique to this set. The smaller
        set in a pair determines how classes are partitioned, so signatures are generated at every power-of-two
        scale that a smaller similar set could have.
        """
        min_overlap = self._least_overlap(size)
        scales = [
            1 << power
            for power in range(min_overlap.bit_length() - 1, size.bit_length())
        ]
        batches = [
            batch
            for scale in scales
            for batch in self._at_scale(tokens, min_overlap, scale)
        ]
        signatures, overlaps = map(np.concatenate, zip(*batches, strict=True))
        order = np.lexsort((-overlaps, signatures))
        best_idx = order[find_run_offsets(signatures[order])[:-1]]
        return (
            signatures[best_idx].view(np.int64),
            overlaps[best_idx] * (100 + self.percent) // self.percent - size,
        )

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _at_scale(
        self, tokens: np.ndarray, min_overlap: int, scale: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each class's signatures with their maximum possible overlap, assuming no earlier signature matches."""
        num_buckets = max(1, scale // TOKENS_PER_PART)
        num_classes = len(self.class_bounds) + 1
        can_combine = self._least_overlap(scale) > num_buckets * sum(range(num_classes))
        arities = (
            self.arities(tokens) if can_combine else np.ones(len(tokens), np.int64)
        )

        group_ids = arities * num_buckets + (
            mix64(tokens) % np.uint64(num_buckets)
        ).view(np.int64)
        order = np.argsort(group_ids, kind="stable")
        _, rank_in_group = enumerate_lists(np.diff(find_run_offsets(group_ids[order])))
        is_mismatch = np.empty(len(tokens), bool)
        is_mismatch[order] = rank_in_group >= arities[order] - 1
        overlaps = (len(tokens) - np.cumsum(is_mismatch) + is_mismatch)[order]

        grouped_tokens = tokens[order].view(np.uint64)
        for arity in range(1, num_classes + 1):
            last_idx = first_idx = np.flatnonzero(
                (arities[order] == arity) & (overlaps >= min_overlap)
            )
            signatures = grouped_tokens[last_idx]
            for _ in range(arity - 1):
                parent_idx, steps_back = enumerate_lists(rank_in_group[first_idx])
                last_idx = last_idx[parent_idx]
                first_idx = first_idx[parent_idx] - steps_back - 1
                signatures = mix64(signatures[parent_idx]) + grouped_tokens[first_idx]
            yield signatures, overlaps[last_idx]
