"""Upsert change events into stored tables, rewriting only the affected month partitions, once each.

Each merged row records its source event id, and only a later event can overwrite it. Upserts are
therefore idempotent and independent of event order and batching. The functions return draft
editions, which have no effect until the caller publishes them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillsight.functions.money import cast_money_total
from tillsight.loading.ledger import as_ledger_entries, known_payment_ids
from tillsight.model import DISPUTES, PAYMENTS
from tillsight.operators.joins import with_exists_flag
from tillsight.operators.keys import latest_per_key
from tillsight.plans.enrichment import with_outcome_columns
from tillsight.plans.metrics import EnrichedMetrics, WarehouseMetrics
from tillsight.quality.rules import Rules, any_null, first_violated_rule
from tillsight.session import run_concurrently
from tillsight.sources.editions import Edition, Layout
from tillsight.sources.scratch import materialize, scratch_scope
from tillsight.sources.tables import BASELINE_LAYOUT, LAYOUTS, Warehouse

PAYMENT_EVENT_RULES: Rules = {"missing_value": any_null(PAYMENTS.columns)}
DISPUTE_EVENT_RULES: Rules = {
    "missing_value": any_null(
        [
            "dispute_id",
            "dispute_created_at",
            "dispute_reason",
            "disputed_amount",
            "dispute_fee",
        ]
    ),
    "outcome": "(dispute_outcome IN ('Pending', 'Won', 'Lost')) IS NOT TRUE",
    "unknown_payment": "NOT known_payment_id",
}

METRIC_INPUTS = (
    "payment_id",
    "transaction_timestamp",
    "currency",
    "amount",
    "processing_fee",
    "authorisation_status",
    "confirmed_fraud",
)
MONTHLY_METRICS = (
    "total_attempts",
    "approved_payments",
    "fraud_payments",
    "approved_volume",
    "gross_processing_revenue",
)
COUNTED_PAYMENTS_LAYOUT = Layout.by_month(
    "counted_payments", "transaction_timestamp", "payment_id"
)
MONTHLY_METRICS_LAYOUT = Layout("monthly_metrics", "transaction_month", ("currency",))

# The monthly metrics that an update restates, and the column names for their baseline values.
RESTATED_METRICS = (
    "total_attempts",
    "disputed_payments",
    "gross_processing_revenue",
    "total_losses",
    "net_revenue",
)
PREVIOUS_METRIC_COLUMNS = {
    "total_attempts": "previous_attempts",
    "total_losses": "previous_losses",
    "net_revenue": "previous_net_revenue",
}
_MONTH_GRAIN = ["transaction_month", "currency"]


@dataclass(frozen=True)
class Merge:
    """A planned upsert: new or updated rows, and the month partitions that they enter or leave."""

    edition: Edition
    layout: Layout
    changes: DataFrame
    months: set[str]

    @classmethod
    def plan(cls, edition: Edition, layout: Layout, updates: DataFrame) -> "Merge":
        """Select each payment's latest update, unless the existing row is at least as recent.

        The ``stored`` struct of each change describes the row that it replaces.
        """
        merge_columns_df = edition.spark.sql(
            "SELECT 0L AS last_event_id, '' AS row_state LIMIT 0"
        )
        stored_metadata = struct(
            "last_event_id", "row_state", layout.part_column()
        ).alias("stored")
        # For small batches, the semi join filters out nearly all existing rows before any shuffle.
        existing = (
            edition.read(layout.name)
            .unionByName(merge_columns_df, allowMissingColumns=True)
            .join(updates.select("payment_id").distinct(), "payment_id", "left_semi")
            .select("payment_id", stored_metadata)
        )
        changes = materialize(
            latest_per_key(updates, "payment_id", "last_event_id")
            .join(existing, "payment_id", "left")
            .filter(
                "stored.last_event_id IS NULL OR stored.last_event_id < last_event_id"
            ),
            "changes",
        )
        months = explode(array_compact(array(layout.part_column(), "stored.part")))
        affected_months = {
            month for (month,) in changes.select(months).distinct().collect()
        }
        return cls(edition, layout, changes, affected_months)

    def draft(self) -> Edition:
        if not self.months:
            return self.edition
        existing = self.edition.read(self.layout.name, self.months)
        unchanged = existing.join(self.changes, "payment_id", "left_anti")
        merged = unchanged.unionByName(
            self.changes.drop("stored"), allowMissingColumns=True
        )
        return self.edition.with_rows(self.layout, merged, self.months)


def _filter_valid_events(events: DataFrame, rules: Rules) -> DataFrame:
    return events.filter(first_violated_rule(rules).isNull()).withColumnRenamed(
        "event_id", "last_event_id"
    )


def _select_payment_updates(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _filter_valid_events(events, PAYMENT_EVENT_RULES).select(
        *columns, "last_event_id"
    )


def _quarantine_invalid_events(
    edition: Edition, name: str, events: DataFrame, rules: Rules
) -> Edition:
    """Add events that violate a rule to their quarantine table, deduplicated by event id."""
    layout = Layout.by_month(f"quarantine/{name}", "received_at")
    rejected = events.withColumn("reject_reason", first_violated_rule(rules))
    rejected = rejected.filter("reject_reason IS NOT NULL")
    months = layout.parts_of(rejected) if layout.name in edition else None
    if months:
        rejected = edition.read(layout.name, months).unionByName(rejected)
    return edition.with_rows(layout, rejected.dropDuplicates(["event_id"]), months)


@scratch_scope()
def upsert_payments(edition: Edition, events: DataFrame) -> Edition:
    """Upsert valid payment events into the payments table and quarantine the invalid ones."""
    edition = _quarantine_invalid_events(
        edition, "payment_events", events, PAYMENT_EVENT_RULES
    )
    merge = Merge.plan(
        edition, LAYOUTS[PAYMENTS], _select_payment_updates(events, PAYMENTS.columns)
    )
    row_state = expr(
        "if(stored IS NULL OR stored.row_state = 'inserted', 'inserted', 'replaced')"
    )
    return replace(
        merge, changes=merge.changes.withColumn("row_state", row_state)
    ).draft()


def read_merged_payments(edition: Edition) -> DataFrame:
    """Read payments with their ``row_state`` since the last full load: kept, replaced or inserted."""
    df = edition.read(PAYMENTS.name)
    df = df.to(PAYMENTS.schema.add("last_event_id", "long").add("row_state", "string"))
    return df.fillna({"row_state": "kept"})


@scratch_scope()
def upsert_disputes(
    edition: Edition, events: DataFrame, payment_ids: DataFrame
) -> Edition:
    """Upsert valid dispute events into the disputes table and quarantine the invalid ones.

    A payment has at most one dispute, so ``payment_id`` is the merge key.
    """
    flagged = with_exists_flag(events, payment_ids, "payment_id", spread_by="event_id")
    edition = _quarantine_invalid_events(
        edition, "dispute_events", flagged, DISPUTE_EVENT_RULES
    )
    resolved_at = when(col("dispute_outcome") != "Pending", col("resolved_at"))
    valid = _filter_valid_events(flagged, DISPUTE_EVENT_RULES).withColumn(
        "resolved_at", resolved_at
    )
    entries = as_ledger_entries(valid, "last_event_id")
    return Merge.plan(edition, LAYOUTS[DISPUTES], entries).draft()


def read_merged_disputes(edition: Edition) -> DataFrame:
    """Read disputes, widening ``net_dispute_loss`` to hold the sum of an event's amount and fee."""
    df = edition.read(DISPUTES.name)
    event_id = "last_event_id" if "last_event_id" in df.columns else "NULL"
    df = df.withColumn(
        "net_dispute_loss", col("net_dispute_loss").cast("decimal(17,2)")
    )
    return df.selectExpr(*DISPUTES.columns, f"bigint({event_id}) AS last_event_id")


def update_warehouse(
    edition: Edition, payment_events: DataFrame, dispute_events: DataFrame
) -> Edition:
    """Upsert payment and dispute events. The first update after a load also saves baseline metrics."""
    warehouse = Warehouse.stored_in(edition)
    payment_ids = known_payment_ids(warehouse.payments, payment_events)

    def ensure_baseline() -> Edition:
        if BASELINE_LAYOUT.name in edition:
            return edition
        metrics = WarehouseMetrics(warehouse).report(
            _MONTH_GRAIN, list(PREVIOUS_METRIC_COLUMNS)
        )
        return edition.with_rows(
            BASELINE_LAYOUT, metrics.withColumnsRenamed(PREVIOUS_METRIC_COLUMNS)
        )

    steps = (
        ensure_baseline,
        lambda: upsert_payments(edition, payment_events),
        lambda: upsert_disputes(edition, dispute_events, payment_ids),
    )
    return edition.with_drafts(
        run_concurrently(edition.spark, lambda step: step(), steps).values()
    )


def build_restatement_report(edition: Edition) -> DataFrame:
    """Compare current monthly metrics with the baseline from the last full load."""
    current = WarehouseMetrics(Warehouse.stored_in(edition)).report(
        _MONTH_GRAIN, RESTATED_METRICS
    )
    joined = edition.read(BASELINE_LAYOUT.name).join(current, _MONTH_GRAIN, "full")
    metrics = [
        zeroifnull(name).alias(name)
        for name in joined.columns
        if name not in _MONTH_GRAIN
    ]
    change = cast_money_total(col("net_revenue") - col("previous_net_revenue"))
    return joined.select(*_MONTH_GRAIN, *metrics).withColumn(
        "net_revenue_change", change
    )


def monthly_metrics(payments: DataFrame, restated: bool) -> DataFrame:
    """Aggregate metrics by month and currency over all payments, including orphans."""
    totals = EnrichedMetrics(with_outcome_columns(payments)).sums(
        _MONTH_GRAIN, MONTHLY_METRICS
    )
    return totals.withColumn("restated", lit(restated))


def initialize_monthly_metrics(edition: Edition, payments: DataFrame) -> Edition:
    """Store the initial metrics and the payment columns needed to update them incrementally."""
    edition = edition.with_rows(
        COUNTED_PAYMENTS_LAYOUT, payments.select(*METRIC_INPUTS)
    )
    metric_inputs = edition.read(COUNTED_PAYMENTS_LAYOUT.name)
    return edition.with_rows(
        MONTHLY_METRICS_LAYOUT, monthly_metrics(metric_inputs, restated=False)
    )


@scratch_scope()
def refresh_monthly_metrics(edition: Edition, events: DataFrame) -> Edition:
    """Recompute metrics for the months affected by payment events."""
    merge = Merge.plan(
        edition, COUNTED_PAYMENTS_LAYOUT, _select_payment_updates(events, METRIC_INPUTS)
    )
    draft = merge.draft()
    restated = monthly_metrics(
        draft.read(COUNTED_PAYMENTS_LAYOUT.name, merge.months), restated=True
    )
    return draft.with_rows(MONTHLY_METRICS_LAYOUT, restated, merge.months)
