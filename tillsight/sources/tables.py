"""Readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory of
files. Tables written by the load jobs are read from the current edition (snapshot) instead.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.model import CUSTOMERS, DISPUTES, MERCHANTS, PAYMENTS, Table
from tillsight.session import run_concurrently
from tillsight.sources import files
from tillsight.sources.editions import EDITIONS, Edition, Layout

WAREHOUSE_TABLES = (PAYMENTS, MERCHANTS, CUSTOMERS, DISPUTES)
# Warehouse storage layouts, shared by the load and merge jobs.
LAYOUTS = {
    PAYMENTS: Layout.by_month(
        PAYMENTS.name, "transaction_timestamp", "merchant_id", "payment_id"
    ),
    MERCHANTS: Layout(MERCHANTS.name),
    CUSTOMERS: Layout(CUSTOMERS.name),
    DISPUTES: Layout.by_month(DISPUTES.name, "dispute_date", "payment_id"),
}
# Monthly metrics of a stored warehouse before updates are applied. A new load discards them.
BASELINE_LAYOUT = Layout("monthly_baseline")


@dataclass(frozen=True)
class Warehouse:
    """The star schema tables. Primary keys are unique, but some foreign keys may be orphaned."""

    payments: DataFrame
    merchants: DataFrame
    customers: DataFrame
    disputes: DataFrame

    @classmethod
    def stored_in(cls, edition: Edition) -> "Warehouse":
        return cls(*[_read_edition_table(edition, table) for table in WAREHOUSE_TABLES])

    def of_merchants(self, merchant_ids: Collection[str]) -> "Warehouse":
        """Return a copy with merchants and payments filtered to the given merchant IDs."""
        merchant_filter = col("merchant_id").isin(list(merchant_ids))
        payments = self.payments.filter(merchant_filter)
        merchants = self.merchants.filter(merchant_filter)
        return replace(self, payments=payments, merchants=merchants)


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    is_plain_parquet = files.exists(spark, table_path(data_dir, table))
    return is_plain_parquet or table.name in Edition.current(spark, data_dir)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's declared columns."""
    return _read_edition_table(Edition.current(spark, data_dir), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, all from the same edition."""
    edition = Edition.current(spark, data_dir)
    return [_read_edition_table(edition, table) for table in tables]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read a plain Parquet table with its inferred schema, for validation and profiling jobs."""
    return spark.read.parquet(table_path(data_dir, table))


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the four warehouse tables. Files are listed eagerly, which pins the snapshot."""
    return Warehouse.stored_in(Edition.current(spark, data_dir))


def with_tables(edition: Edition, tables: Mapping[Layout, DataFrame]) -> Edition:
    """Write several full tables concurrently and return a draft edition that includes them."""

    def write_table(layout: Layout) -> Edition:
        return edition.with_rows(layout, tables[layout])

    return edition.with_drafts(
        run_concurrently(edition.spark, write_table, tables).values()
    )


def build_warehouse_view_sql(spark: SparkSession, data_dir: str) -> list[str]:
    """Build SQL statements that create views of the warehouse tables as of execution time."""

    def build_file_view_sql(
        name: str, columns: str, file_format: str, path: str
    ) -> str:
        source = f"USING {file_format} OPTIONS (path {files.to_sql_path_literal(spark, path)})"
        return f"CREATE OR REPLACE TEMP VIEW {name} ({columns})\n{source}"

    edition = Edition.current(spark, data_dir)
    statements = []
    if edition.tables:
        columns = "number INT, tables MAP<STRING, STRUCT<loads: MAP<STRING, STRING>>>"
        statements.append(
            build_file_view_sql(EDITIONS, columns, "json", f"{data_dir}/{EDITIONS}")
        )
    for table in WAREHOUSE_TABLES:
        name, columns = table.name, table.schema.toDDL()
        if name not in edition:
            statements.append(
                build_file_view_sql(
                    name, columns, "parquet", table_path(data_dir, table)
                )
            )
            continue
        # net_dispute_loss has a higher decimal precision after a merge than after a load.
        columns = columns.replace(
            "net_dispute_loss DECIMAL(15", "net_dispute_loss DECIMAL(17"
        )
        columns += ", load STRING, part STRING"
        statements += [
            build_file_view_sql(
                f"{name}_loads", columns, "parquet", f"{data_dir}/{name}"
            ),
            f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * EXCEPT (load, part) FROM {name}_loads"
            f"\nWHERE load = (SELECT max_by(tables['{name}'].loads, number) FROM {EDITIONS})[part]",
        ]
    return statements


def _read_edition_table(edition: Edition, table: Table) -> DataFrame:
    if table.name in edition:
        return edition.read(table.name).select(*table.columns)
    return edition.spark.read.schema(table.schema).parquet(
        table_path(edition.folder, table)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # A file stream requires a directory or a glob; a glob also matches a single-file table.
    pattern = f"{data_dir}/{{{table.name}}}.parquet"
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files that are over a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
