"""Exactly-once ingestion of payment events."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tillsight.model import PAYMENT_EVENTS
from tillsight.operators.joins import with_match_flags
from tillsight.operators.reshape import union_with_label
from tillsight.quality.rules import Rules, any_null, first_violated_rule
from tillsight.session import run_concurrently
from tillsight.sources.scratch import materialize
from tillsight.streaming.job import StreamJob, deduplicate_batch

INGEST_RULES: Rules = {
    "missing_value": any_null(PAYMENT_EVENTS.columns),
    "event_type": "event_type NOT IN ('created', 'updated')",
    "amount": "amount <= 0",
    "unknown_merchant": "NOT known_merchant_id",
    "unknown_customer": "NOT known_customer_id",
}
DESTINATIONS = {
    "accepted": "reject_reason IS NULL",
    "quarantine": "reject_reason IS NOT NULL",
}


class PaymentIngest(StreamJob):
    """Appends each event exactly once, to either the ``accepted`` or the ``quarantine`` table.

    Each batch is deduplicated against both tables, so a replay completes a partially written
    batch even if the dimensions have changed in between.
    ``merchants`` and ``customers`` are called for every batch to pick up new dimension rows.
    """

    def __init__(
        self,
        events: DataFrame,
        merchants: Callable[[], DataFrame],
        customers: Callable[[], DataFrame],
        target: str,
    ):
        super().__init__(
            events.withColumn("received_date", to_date("received_at")), target
        )
        self.merchants = merchants
        self.customers = customers
        schema = self.stream.selectExpr("*", "string(NULL) AS reject_reason").schema
        for name in DESTINATIONS:
            self.table(name, schema, "received_date", "event_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events, days = deduplicate_batch(batch, list(self.tables.values()))
        dimensions = {"merchant_id": self.merchants(), "customer_id": self.customers()}
        events = with_match_flags(events, dimensions, spread_by="event_id")
        validated_events = materialize(
            events.withColumn("reject_reason", first_violated_rule(INGEST_RULES)), "new"
        )

        def append_to_table(name: str) -> None:
            self.tables[name].append(
                batch_id, days, validated_events.filter(DESTINATIONS[name])
            )

        run_concurrently(self.spark, append_to_table, DESTINATIONS)

    def result(self) -> DataFrame:
        events_by_destination = {
            name: table.current() for name, table in self.tables.items()
        }
        return union_with_label(events_by_destination, "destination").select(
            *PAYMENT_EVENTS.columns, "destination", "reject_reason"
        )
