"""Exact substring deduplication across documents using a partitioned suffix array.

Suffixes are partitioned by anchor: the minimum hash of the short substrings in their first
``min_length`` bytes (a minimizer). Suffixes with a common prefix of that length share an anchor, so
each partition of the suffix array can be sorted and searched independently. Adjacent suffixes
usually share an anchor and are shuffled as one text segment. Segments whose anchor is unique in
the corpus are filtered out before the shuffle. Hashes only determine partitioning; matches are
found by comparing bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillsight.llm import arrays
from tillsight.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    lookup_frequencies,
    block_for_keys,
    restore_columns,
)
from tillsight.llm.parcels import Post, Records, get_block_id
from tillsight.llm.suffixes import longest_previous_factors

HOT_ANCHOR_THRESHOLD = 20_000
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start long, length long>>, kept binary"
# Hashing is several times faster on batches that fit in the CPU cache.
_HASH_BATCH_SIZE = 2**15
# Memory budget for one matrix of segments or suffixes.
_MATRIX_BYTES = 16 * 2**20


def remove_repeats(
    documents: DataFrame,
    min_length: int = 50,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Matching uses the original UTF-8 bytes. The first occurrence of a substring is kept, as are
    repeats within one document. Returns each row's ``doc_id``, its original size ``n_bytes``,
    the maximal removed byte ranges as ``spans``, and the exact remaining bytes as ``kept``.

    Null text is treated as empty. Rows with a null id are dropped; rows with the same id are all
    returned and are not deduplicated against each other. Anchors that occur more than
    ``hot_anchor`` times are spread over all partitions to reduce skew. Neither ``hot_anchor`` nor
    ``block_bytes`` affects the result.
    """
    blocks = Blocks.of(documents.select("doc_id", "text"), block_bytes)
    return blocks.with_records(
        *_find_repeats(blocks, min_length, hot_anchor),
        _remove_matched_bytes,
        _RESULT_SCHEMA,
    )


def without_repeats(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Deduplicate like ``remove_repeats``, keeping all columns and only complete characters."""
    blocks = Blocks.of(documents)
    schema = blocks.rows.select("rest", "text").schema
    deduplicated_df = blocks.with_records(
        *_find_repeats(blocks, min_length, HOT_ANCHOR_THRESHOLD),
        _remove_matched_characters,
        schema,
    )
    return restore_columns(deduplicated_df, documents.columns)


def _find_repeats(
    blocks: Blocks, min_length: int, hot_anchor: int
) -> tuple[Post, DataFrame]:
    """Return a ``Post`` and the packed ``start`` and ``length`` of each block's duplicate spans."""
    if not 8 <= min_length <= 1000:
        raise ValueError("min_length must be from 8 to 1000 bytes")
    layout = _SegmentLayout(min_length, hot_anchor, blocks.count)
    segment_shuffle = Post.among(
        blocks.count,
        text_field="content",
        anchor=np.uint32,
        doc_id=np.int64,
        start=np.uint32,
        size=np.int16,
        content=f"V{layout.width}",
    )
    match_shuffle = Post.among(blocks.count, start=np.uint32, length=np.uint16)

    segments = blocks.with_counts(
        lambda texts: _segments(*arrays.from_binary(texts), layout)[0],
        partial(_partition_segments, layout, segment_shuffle),
        segment_shuffle.schema,
    )

    def search_partition(partition: pa.Table) -> pa.Table:
        source_blocks, starts, lengths = _find_matches(
            layout, segment_shuffle.unpack(partition)
        )
        return match_shuffle.pack(
            get_block_id(partition), source_blocks, start=starts, length=lengths
        )

    return match_shuffle, segment_shuffle.deliver(segments).groupBy(
        "block"
    ).applyInArrow(search_partition, match_shuffle.schema)


@dataclass(frozen=True)
class _SegmentLayout:
    min_length: int
    hot_anchor: int
    block_count: int

    @property
    def anchor_bytes(self) -> int:
        """About ``min_length / 2``: shorter anchors recur by chance, longer ones change too often."""
        return 8 * max(1, self.min_length // 16)

    @property
    def suffixes(self) -> int:
        """Maximum number of suffixes per segment."""
        return self.min_length - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        """Segment buffer size in bytes, rounded up to whole 64-bit words."""
        return -(-(self.suffixes + self.min_length - 1) // 8) * 8


def _anchors(data: np.ndarray, layout: _SegmentLayout) -> np.ndarray:
    """Compute the anchor of each sliding window of ``min_length`` bytes."""
    words = arrays.mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy())
    hashes = words[: len(data) - layout.anchor_bytes + 1].copy()
    for shift in range(8, layout.anchor_bytes, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words[shift : shift + len(hashes)]
    window_size = 1
    while window_size < layout.suffixes:
        step = min(window_size, layout.suffixes - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _segments(
    data: np.ndarray, offsets: np.ndarray, layout: _SegmentLayout
) -> list[np.ndarray]:
    """Return the anchor, start and suffix count of each run of suffixes sharing an anchor."""
    start_limits = np.maximum(offsets[1:] - layout.min_length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    batches = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for batch_start in range(0, len(data) - layout.min_length + 1, _HASH_BATCH_SIZE):
        anchors = _anchors(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + layout.min_length - 1],
            layout,
        )
        is_run_start = (
            arrays.run_starts(anchors)
            | is_boundary[batch_start : batch_start + len(anchors)]
        )
        positions = np.flatnonzero(is_run_start)
        batches.append(
            (
                anchors[positions],
                batch_start + positions,
                np.diff(positions, append=len(anchors)),
            )
        )
    anchors, starts, sizes = map(np.concatenate, zip(*batches))
    within_document = (
        starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
    )
    return [
        arrays.mix64(anchors[within_document]),
        starts[within_document],
        sizes[within_document],
    ]


def _padded_byte_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix with one zero-padded slice of ``data`` per row."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return rows


def _first_occurrence_indices(contents: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the index of each segment's first occurrence."""
    rows = np.column_stack([contents.view(np.int64), sizes])
    row_keys = arrays.to_binary(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    codes = row_keys.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(arrays.run_starts(np.maximum.accumulate(codes)))[codes]


def _partition_segments(
    layout: _SegmentLayout, post: Post, block: pa.Table, counts: Records
) -> pa.Table:
    """Assign segments with non-unique anchors to their suffix array partitions."""
    data, offsets = arrays.from_binary(block["text"])
    anchors, starts, sizes = _segments(data, offsets, layout)
    frequencies = lookup_frequencies(anchors, counts, layout.block_count)

    # Split oversized runs into segments, and runs with a hot anchor into single suffixes.
    max_sizes = np.where(frequencies > layout.hot_anchor, 1, layout.suffixes)
    segment_counts = np.where(frequencies > 1, -(-sizes // max_sizes), 0)
    run_ids = arrays.row_indices(segment_counts)
    offsets_in_run = (
        arrays.concat_ranges(np.zeros_like(segment_counts), segment_counts)
        * max_sizes[run_ids]
    )
    anchors, starts = anchors[run_ids], starts[run_ids] + offsets_in_run
    sizes = np.minimum(max_sizes[run_ids], sizes[run_ids] - offsets_in_run)
    doc_ids = block["doc_id"].to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
    is_hot = (frequencies > layout.hot_anchor)[run_ids]

    def pack_batch(batch: slice) -> pa.Table:
        batch_doc_ids = doc_ids[batch]
        batch_sizes = sizes[batch]
        keys = anchors[batch].copy()
        lengths = batch_sizes + layout.min_length - 1
        contents = _padded_byte_matrix(data, starts[batch], lengths, layout.width)
        hot_indices = np.flatnonzero(is_hot[batch])
        for words in contents[hot_indices].view(np.uint64).T:
            keys[hot_indices] = arrays.mix64(keys[hot_indices] ^ words)
        # Duplicates found within the block need no search. Keep them local, flagged by negative size.
        is_duplicate = (
            batch_doc_ids
            > batch_doc_ids[_first_occurrence_indices(contents, batch_sizes)]
        )
        contents[is_duplicate] = 0
        block_id = get_block_id(block)
        return post.pack(
            block_id,
            np.where(is_duplicate, block_id, block_for_keys(keys, layout.block_count)),
            anchor=np.where(is_duplicate, 0, keys),
            doc_id=batch_doc_ids,
            start=starts[batch],
            size=np.where(is_duplicate, -batch_sizes, batch_sizes),
            content=contents.view(f"V{layout.width}").ravel(),
        )

    step = _MATRIX_BYTES // layout.width
    return pa.concat_tables(
        [pack_batch(slice(i, i + step)) for i in range(0, len(run_ids) + 1, step)]
    )


def _find_matches(layout: _SegmentLayout, segments: Records) -> tuple[np.ndarray, ...]:
    """Return the source block, start and length of each match in one suffix array partition."""
    source_blocks, anchors, doc_ids, starts, sizes, contents = segments.values()
    contents = contents.view(np.uint8).reshape(-1, layout.width)
    duplicates = np.flatnonzero(sizes < 0)
    candidates = np.flatnonzero(sizes > 0)
    matches = [(duplicates, np.zeros_like(duplicates), -sizes[duplicates])]

    candidates = candidates[np.lexsort([doc_ids[candidates], anchors[candidates]])]
    bounds = arrays.sizes_to_offsets(
        arrays.run_lengths(arrays.run_starts(anchors[candidates]))
    )
    for batch_start, batch_end in arrays.batch_row_ranges(
        bounds, _MATRIX_BYTES // layout.width // layout.suffixes
    ):
        batch = candidates[bounds[batch_start] : bounds[batch_end]]
        is_repeated = _repeated_suffixes(
            contents[batch], sizes[batch], doc_ids[batch], anchors[batch], layout
        )
        rows, edges = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        matches.append((batch[rows[::2]], edges[::2], edges[1::2] - edges[::2]))

    segment_ids, match_offsets, suffix_counts = map(np.concatenate, zip(*matches))
    return (
        source_blocks[segment_ids],
        starts[segment_ids] + match_offsets,
        suffix_counts + layout.min_length - 1,
    )


def _repeated_suffixes(
    contents: np.ndarray,
    sizes: np.ndarray,
    doc_ids: np.ndarray,
    anchors: np.ndarray,
    layout: _SegmentLayout,
) -> np.ndarray:
    """Flag suffixes whose longest previous factor is at least ``min_length`` bytes.

    Segments must be ordered by anchor and document id. Suffixes are sorted only for the first
    occurrence of each segment, and only if its anchor has more than one distinct segment.
    """
    first_indices = _first_occurrence_indices(contents, sizes)
    distinct = np.flatnonzero(first_indices == np.arange(len(sizes)))
    anchor_counts = arrays.run_lengths(arrays.run_starts(anchors[distinct]))
    distinct = distinct[np.repeat(anchor_counts > 1, anchor_counts)]

    is_valid = np.arange(layout.suffixes) < sizes[:, None]
    distinct_positions, shifts = np.nonzero(is_valid[distinct])
    rows = distinct[distinct_positions]
    lengths = sizes[rows] - shifts + layout.min_length - 1
    suffixes = _padded_byte_matrix(
        contents.ravel(), rows * layout.width + shifts, lengths, layout.width
    )
    factors = longest_previous_factors(
        suffixes, lengths, doc_ids[rows], layout.min_length
    )

    is_repeated = np.zeros_like(is_valid)
    is_repeated[rows, shifts] = factors > 0
    return np.where(
        (doc_ids > doc_ids[first_indices])[:, None],
        is_valid,
        is_repeated[first_indices],
    )


def _remove_matched_bytes(block: pa.Table, matches: Records) -> pa.Table:
    data, offsets = arrays.from_binary(block["text"])
    starts, ends, rows = _merge_spans(matches, offsets)
    spans = arrays.to_structs(start=starts - offsets[rows], length=ends - starts)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_lists(spans, rows, len(block)),
            "kept": _remove_spans(data, offsets, starts, ends, rows),
        }
    )


def _remove_matched_characters(block: pa.Table, matches: Records) -> pa.Table:
    data, offsets = arrays.from_binary(block["text"])
    starts, ends, rows = _merge_spans(matches, offsets)
    is_continuation = np.append((data & 0xC0) == 0x80, False)
    is_continuation[offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    texts = _remove_spans(data, offsets, starts, ends, rows).view(pa.string())
    return pa.table({"rest": block["rest"], "text": texts})


def _merge_spans(matches: Records, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent matches per text and return their starts, ends and rows."""
    order = np.argsort(matches["start"])
    starts = matches["start"][order].astype(np.int64)
    ends = np.maximum.accumulate(starts + matches["length"][order])
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = arrays.run_starts(rows) | (starts > np.roll(ends, 1))
    return starts[is_span_start], ends[np.roll(is_span_start, -1)], rows[is_span_start]


def _remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rows: np.ndarray,
) -> pa.Array:
    """Remove sorted, disjoint spans from the texts. Each span must lie within its given row."""
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_sizes = np.bincount(rows, ends - starts, len(offsets) - 1).astype(np.int64)
    return arrays.to_binary(
        data[keep_mask], offsets - arrays.sizes_to_offsets(removed_sizes)
    )
