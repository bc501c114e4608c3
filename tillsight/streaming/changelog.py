"""Changelog tables for streaming jobs, to which each micro-batch appends only its changes.

Every row has the ``batch_id`` that wrote it and an ``is_removed`` tombstone flag. Reads return the
latest version of each key. Writes are idempotent, so an interrupted batch can be replayed.

Small files accumulate in each partition's ``recent`` tier. Once there are too many, they are
compacted into its ``settled`` tier, and the next batch overwrites them. A row is therefore
written at most twice, and no batch rewrites a whole partition.
"""

import random
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from tillsight.operators.reshape import create_empty_df
from tillsight.sources import files
from tillsight.sources.scratch import materialize

MAX_RECENT_FILES = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_partition_values(df: DataFrame, partition_column: Column | str) -> set[str]:
    """Collect the distinct partition values. These are days or months, so the result is small."""
    return {
        value
        for (value,) in df.select(to_partition_value(partition_column))
        .distinct()
        .collect()
    }


def to_partition_value(partition_column: Column | str) -> Column:
    value = (
        col(partition_column) if isinstance(partition_column, str) else partition_column
    )
    return coalesce(value.cast("string"), lit(_NULL_PARTITION))


def matching(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``scope``.

    When ``scope`` is small, Spark drops unmatched rows during the scan, before any shuffle.
    """
    scope_keys = scope.select(struct(*scope.columns).alias("_wanted"))
    return df.join(scope_keys, struct(*scope.columns) == col("_wanted"), "left_semi")


@dataclass(frozen=True)
class ChangeLog:
    """A table partitioned by the day or month column ``period``, unique by ``key`` within each."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    period: str

    def periods(self, among: Collection[str] | None = None) -> set[str]:
        """Return the existing partition values, optionally restricted to those in ``among``."""
        names = files.list_names(self.spark, self.path, self._pattern(among))
        return {name.partition("=")[2] for name in names}

    def versions(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read all row versions in the given partitions (default: all) without listing others."""
        metadata_schema = StructType.fromDDL(
            "batch_id bigint, is_removed boolean, tier string"
        )
        schema = StructType([*self.schema, *metadata_schema])
        stored_periods = self.periods(periods)
        if not stored_periods:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        partition_paths = [
            f"{self.path}/{self.period}={name}" for name in stored_periods
        ]
        return reader.parquet(*partition_paths).select(*schema.names)

    def current(
        self,
        periods: Collection[str] | None = None,
        scope: DataFrame | None = None,
        before_batch: int | None = None,
    ) -> DataFrame:
        """Return the live rows, now or before ``before_batch``, optionally limited to ``scope``."""
        versions = self.versions(periods)
        if before_batch is not None:
            versions = versions.filter(col("batch_id") < before_batch)
        if scope is not None:
            versions = matching(versions, scope)
        return (
            self._latest(versions).filter("NOT is_removed").select(*self.schema.names)
        )

    def view_sql(self, name: str) -> list[str]:
        """Build SQL that exposes the ``current`` rows as the view ``name`` in any Spark session."""
        columns = ", ".join(self.schema.names)
        return [
            f"CREATE OR REPLACE TEMP VIEW {name}_versions"
            f" ({self.versions(()).schema.toDDL()})"
            f" USING parquet OPTIONS (path {files.to_sql_path_literal(self.spark, self.path)})",
            f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {columns} FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {', '.join(self._identity)}"
            f" ORDER BY batch_id DESC, is_removed DESC) AS age FROM {name}_versions"
            ") WHERE age = 1 AND NOT is_removed",
        ]

    def revise(
        self,
        batch_id: int,
        periods: Collection[str],
        scope: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows in ``scope`` with the output of ``transform``, appending only the diff.

        ``transform`` receives the rows as they were before this batch, so replays are idempotent.
        Both its input and its output must fall within ``periods``.
        """
        existing = self.current(periods, scope, before_batch=batch_id)
        if self.periods(periods):
            existing = materialize(existing, "revised-rows")

        def to_keyed_structs(df: DataFrame, name: str) -> DataFrame:
            row_struct = struct(*self.schema.names).alias(name)
            return df.select(struct(*self._identity).alias("identity"), row_struct)

        joined = to_keyed_structs(transform(existing), "new").join(
            to_keyed_structs(existing, "old"), "identity", "full"
        )
        changes = joined.filter("NOT new <=> old").selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS is_removed"
        )
        self._add(changes.select("row.*", "is_removed"), batch_id, periods)

    def append(self, batch_id: int, periods: Collection[str], df: DataFrame) -> None:
        """Append rows, which must fall within ``periods``."""
        self._add(df.withColumn("is_removed", lit(False)), batch_id, periods)

    def write(self, versions: DataFrame, tier: str, mode: str = "append") -> None:
        """Write files sorted by key, so that key range filters can skip most of them."""
        df = versions.select(*self.schema.names, "batch_id", "is_removed")
        df = df.hint("rebalance", self.period).withColumn("tier", lit(tier))
        writer = df.sortWithinPartitions(self.period, "tier", *self.key).write.mode(
            mode
        )
        # Use a fresh attempt ID to avoid committing files left behind by a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", random.getrandbits(31)
        )
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, partitionBy=[self.period, "tier"])

    def _add(self, df: DataFrame, batch_id: int, periods: Collection[str]) -> None:
        df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if periods_to_compact := self._crowded(periods):
            df = materialize(df, "changed-rows")
            periods_to_compact &= collect_partition_values(df, self.period)
        if periods_to_compact:
            self._settle(periods_to_compact, batch_id)
            in_compacted_period = to_partition_value(self.period).isin(
                periods_to_compact
            )
            self.write(df.filter(in_compacted_period), "recent", "overwrite")
            df = df.filter(~in_compacted_period)
        self.write(df, "recent")

    def _crowded(self, periods: Collection[str]) -> set[str]:
        pattern = f"{self.path}/{self._pattern(periods)}/tier=recent/part-*"
        file_counts = Counter(
            path.split("/")[-3] for path in files.list_paths(self.spark, pattern)
        )
        return {
            name.partition("=")[2]
            for name, n in file_counts.items()
            if n >= MAX_RECENT_FILES
        }

    def _settle(self, periods: Collection[str], batch_id: int) -> None:
        """Compact ``recent`` into ``settled``, skipping rows an interrupted run already copied."""
        versions = self.versions(periods)
        recent = versions.filter("tier = 'recent'").drop("tier")
        min_batch_id = recent.agg(F.min("batch_id")).first()[0]
        already_copied = (
            versions.filter("tier = 'settled'")
            .filter(col("batch_id") >= min_batch_id)
            .drop("tier")
        )
        # Rows from an interrupted run of this batch must not supersede the versions a replay reads.
        is_earlier_batch = col("batch_id") < batch_id
        compacted = self._latest(recent.filter(is_earlier_batch)).union(
            recent.filter(~is_earlier_batch)
        )
        self.write(compacted.subtract(already_copied), "settled")

    def _latest(self, versions: DataFrame) -> DataFrame:
        row_struct = struct(*self.schema.names, "batch_id", "is_removed")
        latest = max_by(row_struct, struct("batch_id", "is_removed")).alias("_latest")
        return versions.groupBy(*self._identity).agg(latest).select("_latest.*")

    @property
    def _identity(self) -> list[str]:
        return [self.period, *self.key]

    def _pattern(self, periods: Collection[str] | None) -> str:
        return f"{self.period}=" + (
            "*" if periods is None else "{" + ",".join(periods) + "}"
        )
