"""Pack documents into training sequences with little padding and no unnecessary splits.

Pieces are hash-partitioned into pools of a few thousand, each with the corpus's length
distribution. An island-model genetic algorithm packs each pool (see ``genetic``). An island is a
group of rows, and between epochs a shuffle migrates its best packing to the pool's next island.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillsight.errors import DataQualityError
from tillsight.llm import arrays
from tillsight.llm.genetic import Island
from tillsight.llm.tables import row_position_hash
from tillsight.llm.tokenizing import TokenizerFile, pack_ids, with_tokens
from tillsight.llm.workers import prepare_session
from tillsight.operators.joins import join_lookups
from tillsight.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
_POPULATION_SCHEMA = "pool long, island int, lengths array<long>, packings binary"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Packing pools separately wastes about half a sequence each."""

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 3
    # Number of offspring per island per epoch.
    children: int = 12
    seed: int = 0


def split_into_pieces(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. All pieces of a document but
    the first are full. A null or empty text yields only the EOS token. Rows with null or duplicate
    ids are treated like any other, and extra columns are ignored.
    """
    return _tokenize_and_split(
        documents, tokenizer, capacity, eos_id, as_checksums=False
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in it, replacing any existing values.

    Rows need a ``doc_id``, a ``piece`` and a ``length`` from 1 to ``capacity``, and keep all their
    columns. Sequences are filled contiguously from offset 0. No pool uses more sequences than
    best-fit decreasing would. The result is independent of row order and partitioning, unless so
    many rows are duplicates on those three columns that they must be spread over several pools.
    """
    prepare_session(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    has_valid_length = col("length").between(1, capacity)
    total, valid_count = pieces.agg(count("*"), count_if(has_valid_length)).first()
    if valid_count < total:
        raise DataQualityError(
            f"{total - valid_count} pieces are not 1 to {capacity} tokens long"
        )
    pool_count = total // config.pool_pieces + 1
    pooled = _assign_pools(pieces, pool_count, 2 * config.pool_pieces)

    lengths = sort_array(collect_list("length"), asc=False)
    pools = pooled.groupBy("pool").agg(lengths.alias("lengths"))
    island_ids = explode(sequence(lit(0), lit(config.islands - 1)))
    populations = pools.select(
        "pool", island_ids.alias("island"), "lengths", lit(b"").alias("packings")
    )
    # Repartition explicitly: the data is so small that Spark would run all islands in one task.
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    task_count = min(pool_count * config.islands, shuffle_partitions)
    for epoch in range(config.epochs):
        populations = _run_epoch(
            populations.repartition(task_count, "pool", "island"),
            epoch,
            capacity,
            config,
        )

    packed = (
        pooled.groupBy("pool")
        .cogroup(populations.groupBy("pool"))
        .applyInArrow(
            lambda rows, population: _apply_best_packing(rows, population, capacity),
            StructType(
                [
                    pooled.schema["row"],
                    *StructType.fromDDL("sequence_id long, offset long"),
                ]
            ),
        )
    )
    return packed.select("row.*", "sequence_id", "offset")


def packing_plan(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Return packed pieces with ``ids_crc32`` instead of ``ids``, to avoid shuffling token ids."""
    return pack(
        _tokenize_and_split(documents, tokenizer, capacity, eos_id, as_checksums=True),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its ``ids``, ``doc_ids`` and piece ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _tokenize_and_split(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    eos_id: int,
    as_checksums: bool,
) -> DataFrame:
    field_name, field_type = (
        ("ids_crc32", "long") if as_checksums else ("ids", "binary")
    )

    def split_tokens(encoded: pa.Array) -> pa.Array:
        with_eos = pc.binary_join_element_wise(encoded, pack_ids([eos_id]), b"")
        ids, offsets = arrays.from_binary(with_eos, "<u4")
        piece_counts = -(-np.diff(offsets) // capacity)
        rows = arrays.row_indices(piece_counts)
        index_from_end = arrays.concat_ranges(1 - piece_counts, piece_counts)
        bounds = np.append(0, offsets[rows + 1] + index_from_end * capacity)
        payloads = arrays.to_binary(ids, bounds)
        if as_checksums:
            payloads = pa.array(map(zlib.crc32, payloads.tolist()), pa.int64())
        fields = {
            "start": bounds[:-1] - offsets[rows],
            "length": np.diff(bounds),
            field_name: payloads,
        }
        return arrays.to_lists(arrays.to_structs(**fields), rows, len(encoded))

    pieces_type = f"array<struct<start long, length long, {field_name} {field_type}>>"
    tokenized = with_tokens(
        documents.select("doc_id", "text"),
        tokenizer,
        "pieces",
        pieces_type,
        split_tokens,
    )
    exploded = tokenized.select("doc_id", posexplode("pieces").alias("piece", "fields"))
    return exploded.select("doc_id", "piece", "fields.*")


def _assign_pools(pieces: DataFrame, pool_count: int, skew_threshold: int) -> DataFrame:
    """Assign each materialized piece a ``pool``, redistributing pools skewed by duplicate rows."""
    pooled = pieces.select(
        pmod(xxhash64("doc_id", "piece", "length"), lit(pool_count)).alias("pool"),
        col("length").cast("long"),
        "doc_id",
        "piece",
        struct("*").alias("row"),
    )
    pool_sizes = pooled.groupBy("pool").count()
    skewed_pools = materialize(
        pool_sizes.filter(col("count") >= skew_threshold), "crowded-pools"
    )
    if skewed_pools.isEmpty():
        return pooled
    salted = pooled.select(*pooled.columns, row_position_hash(pooled).alias("place"))
    flagged = join_lookups(salted, {"pool": skewed_pools}, "left", "place")
    reassigned_pool = when(col("count").isNotNull(), pmod("place", lit(pool_count)))
    return flagged.withColumn("pool", coalesce(reassigned_pool, "pool")).select(
        *pooled.columns
    )


def _run_epoch(
    populations: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island, keep its survivors, and migrate its best packing to the next island."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        parents = _decode_packings(rows, len(lengths)) or island.founders(
            config.population
        )
        survivors = island.evolve(parents, config.population, config.children)
        return pa.table(
            {
                "pool": [pool_id, pool_id],
                "island": pa.array(
                    [island_id, (island_id + 1) % config.islands], pa.int32()
                ),
                "lengths": [lengths, lengths],
                "packings": [
                    np.concatenate(survivors).tobytes(),
                    survivors[0].tobytes(),
                ],
            }
        )

    return populations.groupBy("pool", "island").applyInArrow(
        evolve_island, _POPULATION_SCHEMA
    )


def _decode_packings(rows: pa.Table, piece_count: int) -> list[np.ndarray]:
    packings = arrays.from_binary(rows["packings"], np.int32)[0].reshape(
        -1, piece_count
    )
    return sorted(packings, key=np.ndarray.tobytes)


def _apply_best_packing(
    rows: pa.Table, population: pa.Table, capacity: int
) -> pa.Table:
    """Assign a pool's pieces to sequences using the lowest-cost packing across its islands."""
    rows = rows.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = rows["length"].to_numpy()
    evaluator = Island(lengths, capacity, np.random.default_rng(0))
    bins = min(_decode_packings(population, len(rows)), key=evaluator.cost)
    order = np.argsort(bins, kind="stable")
    offsets = arrays.sizes_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "row": rows["row"].take(order),
            "sequence_id": rows["pool"].to_numpy() << 32 | bins[order],
            "offset": offsets - offsets[arrays.run_starts(bins[order])][bins[order]],
        }
    )
