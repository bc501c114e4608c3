"""Manual review queue for suspicious payments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, desc, greatest, lit

from tillsight.operators.history import with_prior_event_count
from tillsight.operators.joins import join_lookups
from tillsight.operators.ordering import with_row_number
from tillsight.operators.reshape import union_all
from tillsight.plans.enrichment import join_merchants_and_customers
from tillsight.plans.metrics import DIMENSIONS
from tillsight.quality.rules import all_violated_rules
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import Warehouse

SIGNALS = (
    "new_device",
    "new_customer",
    "cross_border",
    "country_mismatch",
    "high_velocity",
)
TIMESTAMP_COLUMN = "transaction_timestamp"
# Grouping keys for each of a case's history counts.
HISTORY_COUNT_KEYS = {
    "prior_attempts": ("customer_id",),
    "prior_disputes": ("customer_id",),
    "device_customers": ("device_id",),
    "own_device_use": ("device_id", "customer_id"),
}
_DETAIL_COLUMNS = (
    "device_id",
    "amount",
    "currency",
    "risk_score",
    "authentication_result",
    "authorisation_status",
    "signals",
)


def review_queue(warehouse: Warehouse) -> DataFrame:
    """Rank "Review" payments by descending score and amount, and add their history counts.

    Results are point-in-time correct: later information affects neither history nor priority.
    """
    signals = all_violated_rules({name: DIMENSIONS[name] for name in SIGNALS})
    cases = warehouse.payments.filter("decision = 'Review'").withColumn(
        "signals", signals
    )
    cases = cases.select(
        "payment_id", TIMESTAMP_COLUMN, "merchant_id", "customer_id", *_DETAIL_COLUMNS
    )
    cases = materialize(cases, "review-cases")

    merchants = warehouse.merchants.select("merchant_id", "merchant_name")
    customers = warehouse.customers.select("customer_id", "customer_segment")
    enriched_df = join_merchants_and_customers(cases, merchants, customers, "left")
    enriched_df = enriched_df.join(
        _compute_history_counts(cases, warehouse), "payment_id"
    )
    priority_order = [
        desc("risk_score"),
        desc("amount"),
        TIMESTAMP_COLUMN,
        "payment_id",
    ]
    return with_row_number(enriched_df, priority_order, "queue_position").select(
        "payment_id",
        "queue_position",
        TIMESTAMP_COLUMN,
        *merchants.columns,
        *customers.columns,
        *_DETAIL_COLUMNS,
        "prior_attempts",
        "prior_disputes",
        (col("device_customers") - col("own_device_use")).alias(
            "prior_device_customers"
        ),
    )


def _compute_history_counts(cases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute every ``HISTORY_COUNT_KEYS`` metric for each case in one pass over the events."""

    def get_related_payments(join_key: str) -> DataFrame:
        payments = warehouse.payments.select(
            "payment_id", TIMESTAMP_COLUMN, "customer_id", "device_id"
        )
        return join_lookups(
            payments, {join_key: cases.select(join_key).distinct()}, "left_semi"
        )

    attempts = materialize(get_related_payments("customer_id"), "reviewed-customers")
    # A dispute is known at the end of its dispute date, and counts only after its own payment.
    dispute_day_end = date_add("dispute_date", 1).cast("timestamp_ntz") - timedelta(
        microseconds=1
    )
    disputed_df = attempts.join(warehouse.disputes, "payment_id")
    first_device_uses = (
        get_related_payments("device_id")
        .groupBy("device_id", "customer_id")
        .agg(F.min(TIMESTAMP_COLUMN).alias(TIMESTAMP_COLUMN))
    )
    events_by_metric = {
        "prior_attempts": attempts,
        "prior_disputes": disputed_df.withColumn(
            TIMESTAMP_COLUMN, greatest(TIMESTAMP_COLUMN, dispute_day_end)
        ),
        "device_customers": first_device_uses,
        "own_device_use": first_device_uses,
    }

    def key_by_metric(df: DataFrame, metric: str, *extra_columns: str) -> DataFrame:
        group_key = array(*HISTORY_COUNT_KEYS[metric]).alias("subject")
        return df.select(
            lit(metric).alias("figure"), group_key, TIMESTAMP_COLUMN, *extra_columns
        )

    prior_counts = with_prior_event_count(
        union_all(
            key_by_metric(cases, metric, "payment_id") for metric in HISTORY_COUNT_KEYS
        ),
        union_all(key_by_metric(df, metric) for metric, df in events_by_metric.items()),
        keys=["figure", "subject"],
        time=TIMESTAMP_COLUMN,
        row_id="payment_id",
        name="earlier",
    )
    return (
        prior_counts.groupBy("payment_id")
        .pivot("figure", list(HISTORY_COUNT_KEYS))
        .sum("earlier")
    )
