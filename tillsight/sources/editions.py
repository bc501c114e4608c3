"""Atomic multi-table commits using versioned snapshots, called editions.

Every write goes to a new directory, ``<table>/load=<id>/part=<value>``. An edition is a small JSON
manifest that maps each table partition to its load ID; the latest complete manifest is current.
Readers therefore see all of a commit or none of it, an interrupted job has no visible effect, and
unchanged partitions are not copied. Data is never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillsight.errors import StorageError
from tillsight.operators.reshape import create_empty_df
from tillsight.sources import files

EDITIONS = "editions"


@dataclass(frozen=True)
class Layout:
    """Storage layout of a table, partitioned by the SQL expression ``part``.

    If ``order`` is set, files are range-clustered by those columns to enable data skipping.
    A table that is a ``copy_of`` another is dropped from the edition when its source changes.
    """

    name: str
    part: str = "'all'"
    order: tuple[str, ...] = ()
    copy_of: str | None = None

    @classmethod
    def by_month(cls, name: str, time_column: str, *sort_columns: str) -> "Layout":
        return cls(
            name,
            f"date_format(trunc(to_date({time_column}), 'month'), 'yyyy-MM')",
            sort_columns,
        )

    def part_column(self) -> Column:
        return expr(f"coalesce(string({self.part}), 'none') AS part")

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``; there is only one per directory."""
        return {
            partition
            for (partition,) in df.select(self.part_column()).distinct().collect()
        }


@dataclass(frozen=True)
class Edition:
    """Snapshot of the tables in ``folder``. Changes return a draft that ``publish`` commits."""

    spark: SparkSession
    folder: str
    number: int
    # Per-table metadata: ``schema``, source table (``copy_of``), load IDs by partition (``loads``).
    tables: Mapping[str, dict]

    @classmethod
    def current(cls, spark: SparkSession, root_dir: str) -> "Edition":
        """Return the latest published edition, or an empty edition if none exists."""
        for name in reversed(
            files.list_names(spark, f"{root_dir}/{EDITIONS}", "*.json")
        ):
            if manifest_json := files.read_marker(
                spark, f"{root_dir}/{EDITIONS}/{name}"
            ):
                return cls(spark, root_dir, **json.loads(manifest_json))
        return cls(spark, root_dir, 0, {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def parts(self, name: str) -> set[str]:
        if name not in self:
            raise StorageError(f"{self.folder} holds no current table {name}")
        return set(self.tables[name]["loads"])

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        selected_partitions = (
            self.parts(name)
            if partitions is None
            else self.parts(name) & set(partitions)
        )
        schema = StructType.fromDDL(self.tables[name]["schema"])
        paths = [
            self._folder_of(name, partition)
            for partition in sorted(selected_partitions)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def with_rows(
        self, layout: Layout, df: DataFrame, partitions: Collection[str] | None = None
    ) -> "Edition":
        """Return a draft in which ``df`` replaces the whole table or the given ``partitions``."""
        if files.exists(self.spark, f"{self.folder}/{layout.name}.parquet"):
            raise StorageError(
                f"{self.folder} holds a {layout.name} that was not stored this way"
            )
        loads = self._write(layout, df) if partitions is None or partitions else {}
        if partitions is not None and (
            unexpected_partitions := loads.keys() - partitions
        ):
            raise StorageError(
                f"rows for {layout.name} fall into other parts: {sorted(unexpected_partitions)}"
            )
        if partitions is not None and layout.name in self:
            previous_loads = self.tables[layout.name]["loads"]
            loads |= {
                partition: load_id
                for partition, load_id in previous_loads.items()
                if partition not in partitions
            }
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        entry = {"schema": schema, "copy_of": layout.copy_of, "loads": loads}
        stale_copies = [
            name
            for name, table in self.tables.items()
            if table["copy_of"] == layout.name
        ]
        return replace(
            self, tables={**self.without(*stale_copies).tables, layout.name: entry}
        )

    def without(self, *names: str) -> "Edition":
        remaining_tables = {
            name: table for name, table in self.tables.items() if name not in names
        }
        return replace(self, tables=remaining_tables)

    def with_drafts(self, drafts: Collection["Edition"]) -> "Edition":
        """Merge drafts derived independently from this edition into a single draft."""
        tables = dict(self.tables)
        base_entries = self.tables.items()
        for draft in drafts:
            tables.update(
                entry for entry in draft.tables.items() if entry not in base_entries
            )
        dropped_tables = [
            name for name in self.tables for draft in drafts if name not in draft
        ]
        return replace(self, tables=tables).without(*dropped_tables)

    def publish(self) -> "Edition":
        """Commit this draft as the current edition, or raise if another job published first."""
        current = Edition.current(self.spark, self.folder)
        if current.number != self.number:
            raise StorageError(
                f"another job has changed {self.folder}; run this one again"
            )
        if current == self:
            return self
        next_number = self.number + 1
        manifest_json = json.dumps({"number": next_number, "tables": self.tables})
        files.write_marker(
            self.spark,
            f"{self.folder}/{EDITIONS}/{next_number:09d}.json",
            manifest_json,
        )
        return replace(self, number=next_number)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier editions or interrupted jobs, for manual cleanup."""
        stored_paths = {
            f"{self.folder}/{name}/{load_dir}/{partition_dir}"
            for name in self.tables
            for load_dir in files.list_names(
                self.spark, f"{self.folder}/{name}", "load=*"
            )
            for partition_dir in files.list_names(
                self.spark, f"{self.folder}/{name}/{load_dir}", "part=*"
            )
        }
        referenced_paths = {
            self._folder_of(name, partition)
            for name in self.tables
            for partition in self.parts(name)
        }
        return sorted(stored_paths - referenced_paths)

    def _folder_of(self, name: str, partition: str) -> str:
        return f"{self.folder}/{name}/load={self.tables[name]['loads'][partition]}/part={partition}"

    def _write(self, layout: Layout, df: DataFrame) -> dict[str, str]:
        load_id = f"{self.number + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/{layout.name}/load={load_id}"
        df = df.select("*", layout.part_column())
        if layout.order:
            sort_columns = ["part", *layout.order]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        df.write.mode("errorifexists").parquet(path, partitionBy="part")
        partition_dirs = files.list_names(self.spark, path, "part=*")
        return {name.removeprefix("part="): load_id for name in partition_dirs}
