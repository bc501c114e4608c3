"""Running totals over payment events, updated incrementally from each micro-batch's new events."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, window

from tillsight.functions.flags import first_matching_label
from tillsight.plans.enrichment import with_outcome_columns
from tillsight.plans.metrics import EnrichedMetrics, StoredMetrics
from tillsight.quality.payments import ROW_RULES
from tillsight.quality.rules import count_violations
from tillsight.reports.merchants import MerchantThresholds
from tillsight.streaming.job import NewRecords, StreamJob

COUNTS = ("total_attempts", "approved_payments", "fraud_payments")
RATES = ("approval_rate_pct", "fraud_rate_pct")


def filter_created_payments(events: DataFrame) -> DataFrame:
    """Return ``created`` events with a non-null timestamp. Updates are not new attempts."""
    return events.filter("event_type = 'created' AND transaction_timestamp IS NOT NULL")


class RunningMetrics(StreamJob):
    """Maintains ``sums`` and approval and fraud rates per day and ``by`` in the table ``name``."""

    def __init__(
        self,
        payments: DataFrame,
        target: str,
        name: str,
        by: Sequence[str],
        sums: Sequence[str],
    ):
        stream = with_outcome_columns(payments).select(
            "event_id",
            "transaction_timestamp",
            to_date("transaction_timestamp").alias("transaction_date"),
            *by,
            "approved_flag",
            "approved_amount",
            "confirmed_fraud",
        )
        super().__init__(stream, target)
        self.by = ["transaction_date", *by]
        self.sums = sums
        self.events = self.journal("journal", stream, "event_id", "transaction_date")
        schema = EnrichedMetrics(stream).report(self.by, [*sums, *RATES]).schema
        self.totals = self.table(name, schema, "transaction_date", *by)

    def add(self, batch: DataFrame, batch_id: int) -> NewRecords:
        """Idempotently add a micro-batch to the totals and return the affected groups and days."""
        new_records = self.events.admit(batch, batch_id)
        batch_totals = EnrichedMetrics(new_records.rows).sums(self.by, self.sums)

        def update_totals(existing: DataFrame) -> DataFrame:
            combined = existing.drop(*RATES).unionByName(batch_totals)
            return StoredMetrics([combined]).report(self.by, [*self.sums, *RATES])

        group_keys = new_records.rows.select(*self.by).distinct()
        self.totals.revise(batch_id, new_records.periods, group_keys, update_totals)
        return NewRecords(group_keys, new_records.periods)


class HourlyMetrics(RunningMetrics):
    """Tracks approval, fraud and volume per clock hour and currency, updated for late events."""

    def __init__(self, events: DataFrame, target: str):
        hour_window = window("transaction_timestamp", "1 hour")
        windowed_payments = filter_created_payments(events).withColumn(
            "hour", hour_window
        )
        super().__init__(
            windowed_payments.selectExpr(
                "*", "hour.start AS window_start", "hour.end AS window_end"
            ),
            target,
            name="hourly_metrics",
            by=["window_start", "window_end", "currency"],
            sums=[*COUNTS, "approved_volume"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.totals.current().drop("transaction_date")


class MerchantAlerts(RunningMetrics):
    """Maintains one alert per merchant and day with a high fraud rate or a low approval rate.

    Alerts are recomputed whenever the underlying totals change, so later events can also
    clear an alert. ``merchants`` is called for every batch to pick up new merchants.
    """

    def __init__(
        self,
        events: DataFrame,
        merchants: Callable[[], DataFrame],
        target: str,
        thresholds: MerchantThresholds = MerchantThresholds(),
        min_attempts: int = 5,
    ):
        super().__init__(
            filter_created_payments(events),
            target,
            "merchant_days",
            ["merchant_id"],
            COUNTS,
        )
        self.merchants = merchants
        self.thresholds = thresholds
        self.min_attempts = min_attempts
        schema = self._alerts_of(self.totals.current(periods=())).schema
        self.alerts = self.table("alerts", schema, "transaction_date", "merchant_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        group_keys, days = self.add(batch, batch_id)
        alerts = self._alerts_of(self.totals.current(days, group_keys))
        self.alerts.revise(batch_id, days, group_keys, lambda existing: alerts)

    def result(self) -> DataFrame:
        return self.alerts.current()

    def _alerts_of(self, totals: DataFrame) -> DataFrame:
        alert_conditions = {
            "High Risk": col("fraud_rate_pct") >= self.thresholds.high_fraud_rate_pct,
            "Low Approval": col("approval_rate_pct")
            < self.thresholds.low_approval_rate_pct,
        }
        metric_columns = [*COUNTS, *RATES]
        return (
            totals.withColumn("alert_reason", first_matching_label(alert_conditions))
            .filter(
                f"alert_reason IS NOT NULL AND total_attempts >= {self.min_attempts:d}"
            )
            .join(self.merchants(), "merchant_id")
            .select(
                "merchant_id",
                "transaction_date",
                "merchant_name",
                *metric_columns,
                "alert_reason",
            )
        )


class QualityCounts(StreamJob):
    """Counts violations of each payment data quality rule per received date."""

    def __init__(self, events: DataFrame, target: str):
        # Store only the violation flags in the journal, not the 28 source columns.
        stream = events.selectExpr(
            "event_id",
            "to_date(received_at) AS received_date",
            *[
                f"({condition}) AS breaks_{name}"
                for name, condition in ROW_RULES.items()
            ],
        )
        super().__init__(stream, target)
        self.events = self.journal("journal", stream, "event_id", "received_date")
        self.counts = self.table(
            "quality_counts",
            "received_date date, rule_name string, checked_events bigint, violations bigint",
            "received_date",
            "rule_name",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_records = self.events.admit(batch, batch_id)
        violation_flags = {name: f"breaks_{name}" for name in ROW_RULES}
        batch_counts = count_violations(
            new_records.rows, violation_flags, by=["received_date"]
        )

        def update_counts(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(
                    batch_counts.withColumnRenamed("checked_rows", "checked_events")
                )
                .groupBy("received_date", "rule_name")
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("checked_events", "violations")
                    ]
                )
            )

        days = new_records.rows.select("received_date").distinct()
        self.counts.revise(batch_id, new_records.periods, days, update_counts)

    def result(self) -> DataFrame:
        return self.counts.current()
