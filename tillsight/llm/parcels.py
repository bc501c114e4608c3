"""Batched shuffle for records that are too small and numerous to shuffle as individual rows.

All records sent from one corpus block to another are batched into one row (a parcel), with a
packed array per field. With very many blocks, a batch would hold barely more than one record, so
records are instead routed through relays, each linking a group of senders to a group of receivers.
This costs a second shuffle, but cuts each block's fan-out to the square root of the block count.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor, ZstdDecompressor

from tillsight.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    run_lengths,
    run_starts,
    to_binary,
)

MAX_DIRECT_BLOCKS = 2**14

Records = dict[str, np.ndarray]


def get_block_id(rows: pa.Table) -> int:
    """Return the block id shared by a group of documents or batches."""
    return rows["block"][0].as_py()


@dataclass(frozen=True)
class Post:
    """Shuffles records with the given ``fields``. Uses relays only if ``group_size`` is set."""

    fields: Mapping[str, DTypeLike]
    group_size: int | None
    # The default shuffle codec barely compresses text fragments, while Zstandard halves them.
    text_field: str | None

    @classmethod
    def among(
        cls, block_count: int, text_field: str | None = None, **fields: DTypeLike
    ) -> "Post":
        group_size = isqrt(block_count) + 1 if block_count > MAX_DIRECT_BLOCKS else None
        return cls({"sender": np.int32, **fields}, group_size, text_field)

    @property
    def schema(self) -> str:
        """The schema of the rows returned by ``pack``."""
        return self._schema("receiver") if self.group_size else self._schema()

    def pack(
        self, sender: int, receivers: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Batch one block's records by destination, casting values to their field's dtype."""
        fields["sender"], receivers = np.full(len(receivers), sender), receivers.astype(
            np.int32
        )
        records = {
            name: np.asarray(fields[name], dtype) for name, dtype in self.fields.items()
        }
        if not self.group_size:
            return self._parcels(receivers, records)
        relays = (
            sender // self.group_size * self.group_size + receivers // self.group_size
        )
        return self._parcels(relays, records | {"receiver": receivers})

    def deliver(self, packed: DataFrame) -> DataFrame:
        """Return batches with their final receiver in ``block``, ready to group by and unpack."""
        if not self.group_size:
            return packed

        def rebatch_by_receiver(batches: pa.Table) -> pa.Table:
            receivers, _ = from_binary(batches["receiver"], np.int32)
            return self._parcels(receivers, self.unpack(batches))

        return packed.groupBy("block").applyInArrow(rebatch_by_receiver, self._schema())

    def unpack(self, batches: pa.Table) -> Records:
        """Decode the batches received by a block into one array per field, including ``sender``."""
        decompressed = self._recoded(batches, ZstdDecompressor().decompress)
        return {
            name: from_binary(decompressed[name], dtype)[0]
            for name, dtype in self.fields.items()
        }

    def _schema(self, *extra_fields: str) -> str:
        return ", ".join(
            ["block int", *[f"{name} binary" for name in (*self.fields, *extra_fields)]]
        )

    def _parcels(self, destinations: np.ndarray, records: Records) -> pa.Table:
        order = np.argsort(destinations, kind="stable")
        starts = run_starts(destinations[order])
        offsets = sizes_to_offsets(run_lengths(starts))
        columns = {
            name: to_binary(values[order], offsets) for name, values in records.items()
        }
        batches = pa.table({"block": destinations[order[starts]], **columns})
        return self._recoded(batches, ZstdCompressor(level=1).compress)

    def _recoded(self, batches: pa.Table, codec: Callable[[bytes], bytes]) -> pa.Table:
        if not (name := self.text_field):
            return batches
        column = pa.array(map(codec, batches[name].to_numpy()), pa.binary())
        return batches.set_column(batches.schema.get_field_index(name), name, column)
