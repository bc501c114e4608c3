"""Corpus-wide key counting for cases where one Spark row per key is too expensive.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys
and sends the partial counts to the blocks that own those keys, which return totals for keys that
occur more than once. Each key costs about four shuffle bytes (see ``parcels``), and even a hot key
is sent only once per block.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillsight.llm.arrays import run_lengths, run_starts
from tillsight.llm.parcels import Post, Records, get_block_id
from tillsight.llm.tables import row_position_hash
from tillsight.llm.workers import prepare_session

BLOCK_BYTES = 3 * 2**20


def block_for_keys(keys: np.ndarray, block_count: int) -> np.ndarray:
    """Return the id of the block that owns each 64-bit key."""
    return (keys >> 32) % np.uint64(block_count)


def _counter_ids(keys: np.ndarray, block_count: int) -> np.ndarray:
    return block_for_keys(keys, block_count) << 32 | keys & 0xFFFFFFFF


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort rows so that their order is deterministic across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def pack_non_text_columns(documents: DataFrame) -> Column:
    """Pack all columns except ``text`` into a ``rest`` struct to avoid name collisions."""
    return struct(documents.colRegex("`(?!text$).*`")).alias("rest")


def restore_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the original document ``columns`` from ``rest`` and ``text``."""
    return df.select(
        *[name if name == "text" else col("rest")[name].alias(name) for name in columns]
    )


@dataclass(frozen=True)
class Blocks:
    """Partitioned documents: ``block``, ``doc_id``, ``text`` and a ``rest`` struct of non-text columns.

    Spark shuffles the text only once, however many passes a query makes over the blocks.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition documents into blocks, dropping rows with a null ``doc_id``.

        Duplicate texts are spread across blocks, as are duplicate rows read from Parquet.
        """
        prepare_session(documents.sparkSession)
        documents = documents.filter(col("doc_id").isNotNull())
        row_bytes = zeroifnull(octet_length("text")).cast("long") + 64
        block_count = (
            documents.agg(F.sum(row_bytes)).first()[0] or 0
        ) // block_bytes + 1
        df = documents.select(
            col("doc_id").cast("long"), "text", pack_non_text_columns(documents)
        )
        block_id = pmod(
            xxhash64("doc_id", "text", row_position_hash(df)), lit(block_count)
        )
        df = df.select(block_id.cast("int").alias("block"), "doc_id", "text", "rest")
        return cls(df.repartition("block"), block_count)

    def with_records(
        self,
        exchange: Post,
        packed_df: DataFrame,
        func: Callable[[pa.Table, Records], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block's deterministically sorted documents and received records."""

        def process_block(block: pa.Table, received: pa.Table) -> pa.Table:
            return func(_sort_block(block), exchange.unpack(received))

        grouped_records = exchange.deliver(packed_df).groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(grouped_records)
            .applyInArrow(process_block, schema)
        )

    def with_counts(
        self,
        extract_keys: Callable[[pa.ChunkedArray], np.ndarray],
        func: Callable[[pa.Table, Records], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Count 64-bit keys globally; pass ``func`` each block and its totals for ``lookup_frequencies``."""
        block_count = self.count
        exchange = Post.among(self.count, key=np.uint32, count=np.uint32)

        def count_local_keys(block: pa.Table) -> pa.Table:
            counter_ids = np.sort(
                _counter_ids(extract_keys(_sort_block(block)["text"]), block_count)
            )
            is_run_start = run_starts(counter_ids)
            distinct_ids = counter_ids[is_run_start]
            counts = run_lengths(is_run_start)
            return exchange.pack(
                get_block_id(block), distinct_ids >> 32, key=distinct_ids, count=counts
            )

        def merge_counts(received: pa.Table) -> pa.Table:
            senders, keys, counts = exchange.unpack(received).values()
            codes = pa.array(keys).dictionary_encode().indices.to_numpy()
            totals = np.bincount(codes, counts).clip(max=2**32 - 1)[codes]
            repeated = totals > 1
            block_id = get_block_id(received)
            return exchange.pack(
                block_id, senders[repeated], key=keys[repeated], count=totals[repeated]
            )

        partial_df = exchange.deliver(
            self.rows.groupBy("block").applyInArrow(count_local_keys, exchange.schema)
        )
        totals_df = partial_df.groupBy("block").applyInArrow(
            merge_counts, exchange.schema
        )
        return self.with_records(exchange, totals_df, func, schema)


def lookup_frequencies(
    keys: np.ndarray, totals: Records, block_count: int
) -> np.ndarray:
    """Return the corpus-wide frequency of each of a block's keys.

    About one key in ten thousand collides with another on the same counter. Its count is then
    overestimated but consistent across blocks, and a count of one is always exact.
    """
    owner_blocks, truncated_keys, counts = totals.values()
    repeated_ids = pa.array(owner_blocks.astype(np.uint64) << 32 | truncated_keys)
    indices = pc.index_in(
        pa.array(_counter_ids(keys, block_count)), value_set=repeated_ids
    )
    return np.append(counts, np.uint32(1))[indices.fill_null(-1).to_numpy()]
