"""Base class and deduplication helpers for exactly-once streaming jobs.

Events can arrive days late and be redelivered at any time, and none may be lost or counted twice.
A watermark would drop late events, and a state store without one would grow without bound.
These jobs therefore keep their state in tables partitioned by day. A micro-batch reads only
the affected partitions and writes only new or changed rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsight.errors import StorageError
from tillsight.sources import files
from tillsight.sources.scratch import materialize, scratch_scope
from tillsight.sources.views import save_views
from tillsight.streaming.changelog import ChangeLog, to_partition_value


class NewRecords(NamedTuple):
    """The previously unseen rows of a micro-batch and the partitions they belong to."""

    rows: DataFrame
    periods: set[str]


def deduplicate_batch(batch: DataFrame, tables: Sequence[ChangeLog]) -> NewRecords:
    """Return the batch's distinct rows that are not already in any of ``tables``.

    The tables must share their key and partition column. A redelivery is an exact copy and lands
    in the same partition as the original, so only the batch's partitions and key range are read.
    """
    (key,), partition_column = tables[0].key, tables[0].period
    periods, *key_range = batch.agg(
        collect_set(to_partition_value(partition_column)), F.min(key), F.max(key)
    ).first()
    new_rows = batch.distinct()
    for table in tables:
        existing_keys = (
            table.versions(periods).select(key).filter(col(key).between(*key_range))
        )
        # When the batch is small, the semi join avoids shuffling the existing keys.
        new_rows = new_rows.join(
            existing_keys.join(batch.select(key), key, "left_semi"), key, "left_anti"
        )
    return NewRecords(new_rows, set(periods))


@dataclass(frozen=True)
class Journal:
    """A deduplicated log of a stream's rows, partitioned by period and tagged with batch IDs."""

    table: ChangeLog

    def admit(self, batch: DataFrame, batch_id: int) -> NewRecords:
        """Append and return a micro-batch's new rows. A replay returns the same result."""
        new_rows, periods = deduplicate_batch(batch, [self.table])
        self.table.append(batch_id, periods, new_rows)
        batch_versions = self.table.versions(periods).filter(
            col("batch_id") == batch_id
        )
        appended_rows = batch_versions.select(*batch.columns).distinct()
        # Materialize so that Spark does not estimate a few new rows at their partitions' full size.
        return NewRecords(
            materialize(appended_rows, "arrivals") if batch_id else appended_rows,
            periods,
        )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``target``.

    The checkpoint is also under ``target``, so a job created with the same target resumes from it.
    Spark replays the last micro-batch after an interruption, so ``process`` must be idempotent.
    """

    def __init__(self, stream: DataFrame, target: str):
        self.spark: SparkSession = stream.sparkSession
        self.stream = stream
        self.target = target
        self.tables: dict[str, ChangeLog] = {}
        self.checkpoint = f"{target}/checkpoint-{type(self).__name__}"

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``stream`` to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        self._claim_target()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the job, wait until it ends, and return its result."""
        self.start(interval).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType | str, partition_column: str, *key: str
    ) -> ChangeLog:
        """Register a table for this job, partitioned by a day or month column."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.tables[name] = ChangeLog(
            self.spark, f"{self.target}/{name}", schema, key, partition_column
        )
        return self.tables[name]

    def journal(
        self, name: str, df: DataFrame, key: str, partition_column: str
    ) -> Journal:
        """Register a journal with the schema of ``df``."""
        return Journal(self.table(name, df.schema, partition_column, key))

    @scratch_scope()
    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)
        if batch_id == 0:
            views = [
                sql
                for name, table in self.tables.items()
                for sql in table.view_sql(name)
            ]
            save_views(self.spark, self.target, views)

    def _claim_target(self) -> None:
        """Reject a non-empty target without this job's checkpoint, as batch IDs depend on it."""
        existing_entries = files.list_names(self.spark, self.target)
        if existing_entries and not files.exists(self.spark, self.checkpoint):
            raise StorageError(
                f"{self.target} is not empty, and this job has no checkpoint in it"
            )
