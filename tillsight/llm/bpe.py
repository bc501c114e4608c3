"""Byte-level BPE as a tree reduction over a monoid.

The elements are token sequences that are the BPE encoding of their own bytes, and the product of
two sequences is the encoding of their concatenated bytes. The product is associative, so text can
be encoded by divide and conquer.

Computing a product does not require a full re-encode. Two tokens are compatible if running BPE on
their concatenated bytes yields the same two tokens. A sequence is a valid encoding if and only if
all adjacent tokens are compatible, since the first merge across any boundary would also occur for
that pair in isolation. Once a re-encoded window around the boundary is compatible with the tokens
on both sides, no token outside the window can change.
"""

import base64
from collections.abc import Mapping
from functools import cached_property, lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillsight.llm import arrays
from tillsight.llm.tokenizing import WordwiseEncoder, pack_ids, textwise
from tillsight.llm.workers import with_computed_column

# Standard byte-level pre-tokenizer pattern: contractions, words, numbers, punctuation, whitespace.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Halves and windows up to these sizes recur frequently, so their encodings are cached.
_SHORT_BYTES = 8
_SHORT_TOKENS = 4
_REMEMBERED = 2**17
# Fan-in of the tree reduction used for decoding.
_CHILDREN = 16

TokenIds = tuple[int, ...]


class BytePairCodec:
    """Rank-based BPE encoder and decoder. Each match of ``pattern`` is encoded independently."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each single byte"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._encode_short = lru_cache(_REMEMBERED)(self.encode_piece)
        self._remerge_short = lru_cache(_REMEMBERED)(self._remerge)
        # Custom patterns may match across whitespace, so they cannot be encoded word by word.
        self.encode = (WordwiseEncoder if pattern == PATTERN else textwise)(
            self._encode_parts
        )

    @classmethod
    def read(cls, path: str | Path, pattern: str = PATTERN) -> "BytePairCodec":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks, self._pattern.pattern)

    def encode_piece(self, piece: bytes) -> TokenIds:
        """Recursively encode each half of ``piece`` and join the results."""
        half = len(piece) // 2
        if not half:
            return (self._ranks[piece],) if piece else ()
        encode = self._encode_short if half <= _SHORT_BYTES else self.encode_piece
        return self.join(encode(piece[:half]), encode(piece[half:]))

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine two encodings (the monoid product) by re-encoding a window at their boundary.

        The window doubles on each side where it is incompatible with the adjacent token.
        """
        if not left or not right:
            return left + right
        cached_merge = self._remerge_short
        n_left = 1
        n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            merged = (
                cached_merge(window)
                if len(window) <= _SHORT_TOKENS
                else self._remerge(window)
            )
            if merged == window:
                return left + right
            grow_left = (
                n_left < len(left)
                and cached_merge(pair := (left[-n_left - 1], merged[0])) != pair
            )
            grow_right = (
                n_right < len(right)
                and cached_merge(pair := (merged[-1], right[n_right])) != pair
            )
            if not grow_left and not grow_right:
                return left[:-n_left] + merged + right[n_right:]
            n_left = n_left << grow_left
            n_right = n_right << grow_right

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes with a tree reduction vectorized across rows."""
        ids, offsets = arrays.from_binary(packed_ids, "<u4")
        nodes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if nodes.null_count:
            raise ValueError(f"{ids[np.asarray(nodes.is_null())][0]} is not a token id")
        while (np.diff(offsets) != 1).any():
            n_parents = np.maximum(-(-np.diff(offsets) // _CHILDREN), 1)
            parent_idx = arrays.concat_ranges(np.zeros_like(n_parents), n_parents)
            child_offsets = np.append(
                np.repeat(offsets[:-1], n_parents) + parent_idx * _CHILDREN, len(nodes)
            )
            nodes = pc.binary_join(
                pa.LargeListArray.from_arrays(child_offsets, nodes), b""
            )
            offsets = arrays.sizes_to_offsets(n_parents)
        return nodes

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self._tokens.get, range(max(self._tokens) + 2)), pa.binary()
        )

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        get_rank, encoded = self._ranks.get, []
        for part in parts:
            ids: list[int] = []
            for piece in map(str.encode, self._pattern.findall(part)):
                # Emit an in-vocabulary piece as one token, even if BPE merges would not produce it.
                rank = get_rank(piece)
                ids += self.encode_piece(piece) if rank is None else (rank,)
            encoded.append(pack_ids(ids))
        return encoded

    def _remerge(self, window: TokenIds) -> TokenIds:
        """Re-encode the window's bytes, merging the lowest-ranked pair first (leftmost on ties)."""
        data = b"".join(map(self._tokens.__getitem__, window))
        get_rank, size = self._ranks.get, len(data)
        # Map each segment's start offset to its end (0 once merged away), and vice versa.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(data[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends[:size]) if end]
        )


def with_encoding(
    documents: DataFrame, codec: BytePairCodec, output_col: str = "ids"
) -> DataFrame:
    """Add or replace a column with each full text's token ids, as little-endian 32-bit integers.

    Null text is treated as empty. Special-token strings are encoded as ordinary text.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)
    return with_computed_column(
        documents,
        output_col,
        "binary",
        lambda texts: broadcast_codec.value.encode(texts),
        "text",
    )


def with_decoding(
    df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace a column with the bytes decoded from ``ids_col``.

    Null input decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return with_computed_column(
        df, output_col, "binary", lambda ids: broadcast_codec.value.decode(ids), ids_col
    )


def round_trip_digests(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and SHA-256 digests of the token ids and decoded bytes.

    All steps run in the same Python worker to avoid sending the ids or decoded bytes to the JVM.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def compute_digests(values: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(value).hexdigest() for value in values.tolist()], pa.string()
        )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return arrays.to_structs(
            n_tokens=np.diff(arrays.from_binary(ids, "<u4")[1]),
            ids_sha256=compute_digests(ids),
            decoded_sha256=compute_digests(broadcast_codec.value.decode(ids)),
        )

    schema = "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>"
    return with_computed_column(documents, "trip", schema, round_trip, "text").select(
        "doc_id", "trip.*"
    )
