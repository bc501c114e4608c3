"""Longest previous factor (LPF) arrays, following Crochemore and Ilie (2008).

Among all earlier suffixes, the longest common prefix (LCP) with a given suffix is found at its
nearest predecessor or successor in suffix array order.
"""

import numpy as np


def longest_previous_factors(
    suffixes: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix at a smaller position.

    ``suffixes`` holds one zero-padded row of bytes per suffix. Suffixes at the same position do
    not match each other. Factors shorter than ``min_length`` are reported as 0.
    """
    # Break ties by length to distinguish trailing zero bytes from padding.
    order = np.lexsort([lengths, suffixes.view(f"S{suffixes.shape[1]}").ravel()])
    suffixes = suffixes[order]
    lengths = lengths[order]
    positions = positions[order]

    mismatches = np.ones((len(order), suffixes.shape[1] + 1), bool)[1:]
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :-1])
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))

    previous_lcp = _match_previous_smaller(positions, lcp, min_length)
    next_lcp = _match_previous_smaller(positions[::-1], lcp[::-1], min_length)[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute the LCP length with the nearest preceding smaller position by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = np.concatenate([[0], lcp])[: len(positions)]
    active = np.arange(len(positions))
    while len(active):
        targets = pointers[active]
        unresolved = (match_lengths[active] >= min_length) & (
            positions[targets] >= positions[active]
        )
        active = active[unresolved]
        targets = targets[unresolved]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[targets]
        )
        pointers[active] = pointers[targets]
    return np.where(match_lengths >= min_length, match_lengths, 0)
