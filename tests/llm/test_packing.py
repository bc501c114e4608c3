import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_as_documents,
    read_sample_texts,
    table,
    with_conflicting_columns,
)
from tillsight.errors import DataQualityError
from tillsight.llm import queries
from tillsight.llm.genetic import Island
from tillsight.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from tillsight.llm.tokenizing import TokenizerFile, pack_ids, tokenizer_path

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, piece int, length long"


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(VOCABULARY_FILE)))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append((doc_id, piece, start, end - start, pack_ids(ids[start:end])))
    return pieces


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Count sequences, asserting each starts at 0, has no gaps or overlaps, and fits the capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(n_bins: int) -> list[int]:
    """Generate lengths in triplets that sum to 1000, a hard case for greedy bin packing."""
    rng, lengths = random.Random(1), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return sorted(lengths, reverse=True)


def test_offspring_are_valid_packings_and_inherit_whole_bins():
    island = Island(np.array(make_triplet_lengths(40)), 1000, np.random.default_rng(0))
    recipient, donor = island.founders(2)

    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    inherited = set()
    for _ in range(20):
        child = island.cross(recipient, donor)
        inherited |= get_bins(child) & (get_bins(donor) - get_bins(recipient))
        for packing in (child, island.mutate(child)):
            loads = np.bincount(packing, island.lengths)
            assert 0 < loads.min() and loads.max() <= 1000
    assert len(inherited) >= 10


def test_evolution_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(60)
    n_greedy_bins = (
        Island(np.array(lengths), 1000, np.random.default_rng(0)).founders(1)[0].max()
        + 1
    )
    pieces_df = table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    packed_rows = pack(pieces_df, 1000).collect()
    assert 60 <= count_sequences(packed_rows, 1000) <= n_greedy_bins - 3
    assert sorted(pack(pieces_df.repartition(5), 1000).collect()) == sorted(packed_rows)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, spread_out):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, " a" * 15),
        (20, " a" * 16),
    ] * 2
    tokenizer = TokenizerFile.read(tokenizer_path(VOCABULARY_FILE))
    pieces_df = split_into_pieces(
        with_conflicting_columns(rows_as_documents(spark, rows)), tokenizer, 16
    )
    packed_df = pack(pieces_df, 16, EvolutionConfig(pool_pieces=50))
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces(rows, 16))

    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_sequences(packed_rows, 16)
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_heavily_duplicated_piece_does_not_skew_pools(spark):
    rows = [(doc_id, 0, 1 + doc_id % 9) for doc_id in range(400)] + [(None, 0, 4)] * 400
    packed_rows = pack(
        table(spark, rows, PIECE_SCHEMA), 10, EvolutionConfig(pool_pieces=50, epochs=1)
    ).collect()
    assert_same_rows([row[:3] for row in packed_rows], rows)
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 100
    assert count_sequences(packed_rows, 10) < 440


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(DataQualityError, match="3 pieces"):
        pack(
            table(
                spark, [(1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 10)], PIECE_SCHEMA
            ),
            10,
        )


def test_packs_sample_with_minimal_padding(spark, sample_dir):
    packed_rows = queries.sequence_packing(spark, sample_dir).collect()
    pieces = expected_pieces(read_sample_texts(sample_dir).items(), 2048)
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*fields, zlib.crc32(ids)) for *fields, ids in pieces],
    )
    assert (
        count_sequences(packed_rows, 2048)
        <= 1.005 * sum(row.length for row in packed_rows) / 2048 + 1
    )
