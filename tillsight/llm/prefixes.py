"""Prefix signatures built from token combinations, for Jaccard set similarity joins.

Implements the partitioned k-wise prefix filter of Wang et al., "Local Similarity Search for
Unstructured Text" (2016). A set's tokens are sorted by ascending frequency and partitioned into
groups by frequency class and hash. In a group of class k, every combination of k tokens forms a
signature, so a set that shares none of them is missing all but at most k - 1 of the group's tokens.
The prefix is extended until these guaranteed misses exceed what the similarity threshold allows.
Two similar sets therefore always share a signature.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillsight.llm.arrays import (
    mix64,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    run_lengths,
    run_starts,
)


class Signatures(NamedTuple):
    rows: np.ndarray
    values: np.ndarray
    # Lower bound on the set's tokens missing from a candidate that shares no earlier signature.
    missed: np.ndarray


def prefix_signatures(
    rows: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    threshold_percent: int,
    class_limits: Sequence[int],
) -> Signatures:
    """Compute set signatures, in row order, for a similarity of at least ``threshold_percent``.

    Each set element is given as its row, its token and the token's corpus count, sorted by row and
    token. Tokens with counts up to the first of ``class_limits`` form single-token signatures,
    those up to the second form pairs, and so on. Tokens unique to one set produce no signature.
    """
    sizes = np.bincount(rows)
    min_overlap = _ceil_percent(sizes, threshold_percent)
    can_match = np.bincount(rows[counts > 1], minlength=len(sizes)) >= min_overlap
    order = np.flatnonzero(can_match[rows])
    order = order[np.argsort(rows[order] << 32 | counts[order], kind="stable")]
    rows = rows[order]
    tokens = tokens[order]
    counts = counts[order]

    # Two sets match under the smaller set's group count, so try each of its few possible values.
    max_group_counts = _group_count(sizes, threshold_percent, len(class_limits))
    batches = []
    group_counts = _group_count(min_overlap, threshold_percent, len(class_limits))
    while not batches or (group_counts <= max_group_counts).any():
        mask = (group_counts <= max_group_counts)[rows]
        arity = np.where(
            group_counts[rows[mask]] > 0,
            np.searchsorted(class_limits, counts[mask]) + 1,
            1,
        )
        group_ids = (
            tokens[mask] % np.maximum(group_counts, 1).astype(np.uint64)[rows[mask]]
        )
        max_misses = (sizes - min_overlap)[rows[mask]]
        batches.append(
            _combination_signatures(
                rows[mask], tokens[mask], counts[mask] > 1, arity, group_ids, max_misses
            )
        )
        group_counts = np.maximum(2 * group_counts, 1)
    signatures = Signatures(*map(np.concatenate, zip(*batches)))
    order = np.argsort(signatures.rows, kind="stable")
    return Signatures(*[column[order] for column in signatures])


def _ceil_percent(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _group_count(
    sizes: np.ndarray, threshold_percent: int, frequent_classes: int
) -> np.ndarray:
    """Return the groups per class: the largest power of two for which the prefix fits in its set.

    Returns 0 for sets that are too small for combinations and use only single-token signatures.
    """
    overhead_per_group = max(1, frequent_classes * (frequent_classes + 1) // 2)
    max_groups = (
        np.maximum(_ceil_percent(sizes, threshold_percent) - 1, 0) // overhead_per_group
    )
    return 2 ** np.frexp(max_groups)[1].astype(np.int64) // 2


def _combination_signatures(
    rows: np.ndarray,
    tokens: np.ndarray,
    is_shared: np.ndarray,
    arity: np.ndarray,
    group_ids: np.ndarray,
    max_misses: np.ndarray,
) -> Signatures:
    """Hash every combination of ``arity`` tokens in a group that ends within its set's prefix."""
    order = np.lexsort([group_ids, arity, rows])
    group_sizes = run_lengths(run_starts(rows[order], arity[order], group_ids[order]))
    rank_in_group = concat_ranges(np.zeros_like(group_sizes), group_sizes)

    completes_signature = np.empty(len(rows), bool)
    completes_signature[order] = rank_in_group >= arity[order] - 1
    running_count = sizes_to_offsets(completes_signature)[:-1]
    misses = running_count - np.maximum.accumulate(
        np.where(run_starts(rows), running_count, 0)
    )

    positions = np.flatnonzero(
        (completes_signature & is_shared & (misses <= max_misses))[order]
    )
    ends = order[positions]
    values = tokens[order[positions]]
    for length in range(1, arity.max(initial=1)):
        is_partial = arity[ends] > length
        fan_out = np.where(is_partial, rank_in_group[positions], 1)
        parents = row_indices(fan_out)
        positions = concat_ranges(positions - fan_out * is_partial, fan_out)
        ends = ends[parents]
        extended = mix64(values[parents]) + tokens[order[positions]]
        values = np.where(is_partial[parents], extended, values[parents])
    return Signatures(rows[ends], values, misses[ends])
