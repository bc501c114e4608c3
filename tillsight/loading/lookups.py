"""Look up payments by time range, merchant or customer without a full table scan.

Files can have only one sort order, so each access path has its own copy: the payment table itself
is partitioned by month, and two copies are hash-bucketed and sorted by merchant or customer id. A
lookup lists only the relevant partitions, and Parquet statistics enable data skipping within them.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsight.functions.periods import month_label
from tillsight.model import PAYMENTS
from tillsight.operators.reshape import create_literal_df, union_with_label
from tillsight.sources.editions import Edition, Layout
from tillsight.sources.tables import LAYOUTS, with_tables

# Lookups derive an id's partition from the bucket count, so changing it requires a rebuild.
ID_BUCKETS = 32
_LOOKUP_LAYOUTS = {
    key: Layout(
        f"payments_by_{key.removesuffix('_id')}",
        f"pmod(xxhash64({key}), {ID_BUCKETS})",
        order=(key, "transaction_timestamp", "payment_id"),
        copy_of=PAYMENTS.name,
    )
    for key in ("merchant_id", "customer_id")
}


@dataclass(frozen=True)
class PaymentLookups:
    edition: Edition

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PaymentLookups":
        return cls(Edition.current(spark, folder))

    @classmethod
    def build(
        cls, edition: Edition, payments: DataFrame | None = None
    ) -> "PaymentLookups":
        """Publish all three access paths for ``payments``, or for the stored payments if omitted.

        Any later change to the payments invalidates the two copies until they are rebuilt.
        """
        if payments is not None:
            edition = edition.with_rows(LAYOUTS[PAYMENTS], payments)
        stored_payments = edition.read(PAYMENTS.name).select(*PAYMENTS.columns)
        return cls(
            with_tables(
                edition, dict.fromkeys(_LOOKUP_LAYOUTS.values(), stored_payments)
            ).publish()
        )

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the payments from ``start`` (inclusive) to ``end`` (exclusive)."""
        first_month, last_month = (
            ts.isoformat()[:7] for ts in (start, end - timedelta(microseconds=1))
        )
        months = [
            month
            for month in self.edition.parts(PAYMENTS.name)
            if first_month <= month <= last_month
        ]
        start_ts, end_ts = (
            lit(ts.isoformat()).cast("timestamp_ntz") for ts in (start, end)
        )
        ts = col("transaction_timestamp")
        payments = self.edition.read(PAYMENTS.name, months).select(*PAYMENTS.columns)
        return payments.filter((ts >= start_ts) & (ts < end_ts))

    def of_merchant(self, merchant_id: str) -> DataFrame:
        return self._with_id("merchant_id", merchant_id)

    def of_customer(self, customer_id: str) -> DataFrame:
        return self._with_id("customer_id", customer_id)

    def directory(self) -> DataFrame:
        """List each key with its payment count and time range, from the files its lookup reads."""

        def aggregate_by_key(table: str, key: Column) -> DataFrame:
            return (
                self.edition.read(table)
                .groupBy(key.alias("access_key"))
                .agg(
                    count("*").alias("payments"),
                    F.min("transaction_timestamp").alias("first_transaction"),
                    F.max("transaction_timestamp").alias("last_transaction"),
                )
            )

        key_stats = {
            "month": aggregate_by_key(
                PAYMENTS.name, month_label("transaction_timestamp")
            )
        }
        for key, layout in _LOOKUP_LAYOUTS.items():
            key_stats[key.removesuffix("_id")] = aggregate_by_key(layout.name, col(key))
        return union_with_label(key_stats, "access_path")

    def _with_id(self, key: str, value: str) -> DataFrame:
        partitions = _LOOKUP_LAYOUTS[key].parts_of(
            create_literal_df(self.edition.spark, [key], [(value,)])
        )
        return self.edition.read(_LOOKUP_LAYOUTS[key].name, partitions).filter(
            col(key) == value
        )
