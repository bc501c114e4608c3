"""Whitespace tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillsight.llm.arrays import (
    from_binary,
    mix64,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    to_binary,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, or tab through carriage return)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class Words:
    """Texts split on ASCII whitespace, flattened and dictionary-encoded. Nulls have no words."""

    vocabulary: pa.Array
    # The vocabulary index of each word.
    codes: np.ndarray
    # The number of words in each text.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, offsets = from_binary(texts)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = to_binary(
            data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(words.dictionary.view(pa.string()), words.indices.to_numpy(), counts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return row_indices(self.counts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        prefix_sums = sizes_to_offsets(np.asarray(vocab_values)[self.codes])
        return np.diff(prefix_sums[sizes_to_offsets(self.counts)])

    def ngrams(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and the hash of every ``size``-word n-gram in each text.

        With ``keep_short``, a text with at least one word but fewer than ``size`` yields a single
        n-gram of all its words.
        """
        offsets = sizes_to_offsets(self.counts)
        min_ngrams = np.minimum(self.counts, int(keep_short))
        ngram_counts = np.maximum(self.counts - size + 1, min_ngrams)
        # Zero-pad each text so that n-grams never cross into the next one.
        padded = np.zeros(len(self.codes) + (len(self.counts) + 1) * size, np.uint64)
        positions = np.arange(len(self.codes)) + self.rows * size
        padded[positions] = fingerprints(self.vocabulary)[self.codes]
        hashes = padded[:-size].copy()
        for shift in range(1, size):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[shift : shift - size]
        starts = concat_ranges(offsets[:-1], ngram_counts)
        return starts, mix64(hashes[positions[starts]])
