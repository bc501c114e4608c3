"""The dispute ledger: card processor records mapped to the warehouse schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from tillsight.functions.money import amount_if
from tillsight.model import DISPUTE_EVENTS, DISPUTES
from tillsight.operators.joins import with_match_flags, with_exists_flag
from tillsight.operators.keys import latest_per_key
from tillsight.quality.rules import Rules, any_null, first_violated_rule
from tillsight.sources.scratch import materialize
from tillsight.sources.sinks import write_csv, write_table

LEDGER_RULES: Rules = {
    "missing_value": any_null(
        name for name in DISPUTE_EVENTS.columns if name != "resolved_at"
    ),
    "amount": "disputed_amount <= 0 OR dispute_fee < 0",
    "status": (
        "NOT (dispute_status = 'Open' AND dispute_outcome = 'Pending')"
        " AND NOT (dispute_status = 'Closed' AND dispute_outcome IN ('Won', 'Lost'))"
    ),
    "resolution": (
        "if(dispute_outcome = 'Pending', resolved_at IS NOT NULL,"
        " (to_date(resolved_at) > to_date(dispute_created_at)) IS NOT TRUE)"
    ),
    "currency": "NOT known_currency",
    "unknown_payment": "NOT known_payment_id",
    "second_dispute": "first_of_payment IS NULL",
}


def as_ledger_entries(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Map dispute events to the ten ledger columns. A won dispute still incurs its fee."""
    recovered = amount_if(col("dispute_outcome") == "Won", "disputed_amount")
    return events.withColumns(
        {
            "dispute_date": to_date("dispute_created_at"),
            "dispute_status": col("dispute_outcome"),
            "resolution_date": to_date("resolved_at"),
            "recovered_amount": recovered,
            "net_dispute_loss": col("disputed_amount") + col("dispute_fee") - recovered,
        }
    ).select(*DISPUTES.columns, *extra_columns)


def as_processor_records(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Map stored disputes to the processor's schema: open/closed status, outcome and currency."""
    return disputes.join(payments, "payment_id", "left").select(
        "dispute_id",
        "payment_id",
        col("dispute_date").cast("timestamp_ntz").alias("dispute_created_at"),
        "dispute_reason",
        "disputed_amount",
        "currency",
        "dispute_fee",
        expr("if(dispute_status = 'Pending', 'Open', 'Closed')").alias(
            "dispute_status"
        ),
        col("dispute_status").alias("dispute_outcome"),
        col("resolution_date").cast("timestamp_ntz").alias("resolved_at"),
    )


def known_payment_ids(payments: DataFrame, payment_events: DataFrame) -> DataFrame:
    """Return the payment ids a dispute may reference, from stored payments and incoming events."""
    return payments.select("payment_id").union(payment_events.select("payment_id"))


def validate_ledger(
    events: DataFrame, payment_ids: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each dispute's latest state, with its first violated rule, if any, in ``problem``."""
    latest = latest_per_key(
        events.filter("dispute_id IS NOT NULL"), "dispute_id", "event_id"
    )
    latest = materialize(latest, "latest-disputes")
    # Join each payment's first dispute back on dispute_id to avoid skew on payment_id.
    first_disputes = latest.groupBy(col("payment_id").alias("first_of_payment")).agg(
        F.min("dispute_id").alias("dispute_id")
    )
    currencies = rates.withColumnRenamed("currency_code", "currency")

    flagged = with_exists_flag(
        latest, payment_ids, "payment_id", spread_by="dispute_id"
    )
    flagged = with_match_flags(
        flagged, {"currency": currencies}, spread_by="dispute_id"
    )
    flagged = flagged.join(first_disputes, "dispute_id", "left")
    return as_ledger_entries(
        flagged.withColumn("problem", first_violated_rule(LEDGER_RULES)), "problem"
    )


def build_ledger(
    events: DataFrame, payment_ids: DataFrame, rates: DataFrame, target: str
) -> DataFrame:
    """Export valid disputes as CSV, quarantine the rest, and return all with their ``problem``."""
    ledger = materialize(validate_ledger(events, payment_ids, rates), "ledger")
    write_csv(
        ledger.filter("problem IS NULL").drop("problem"), f"{target}/dispute_ledger"
    )
    write_table(
        ledger.filter("problem IS NOT NULL"), f"{target}/quarantine/ledger_entries"
    )
    events_without_id = events.filter("dispute_id IS NULL").distinct()
    write_table(events_without_id, f"{target}/quarantine/unnamed_events")
    return ledger
