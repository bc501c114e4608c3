"""Join the dispute stream to the payment stream, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    unix_date,
)

from tillsight.functions.periods import month_label
from tillsight.model import DISPUTE_OPENING_DAYS
from tillsight.operators.joins import join_lookups, join_many_to_many
from tillsight.sources.scratch import materialize
from tillsight.streaming.changelog import collect_partition_values
from tillsight.streaming.job import StreamJob
from tillsight.streaming.monitors import filter_created_payments


def match_disputes_to_payments(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Join disputes to their payment events where the delay is within ``DISPUTE_OPENING_DAYS``.

    This is a bucketed range join. Date buckets are as wide as the maximum delay, so a dispute is
    compared only with payments in the one or two buckets that its lookback window overlaps.
    """
    min_delay, max_delay = DISPUTE_OPENING_DAYS

    def to_date_bucket(date_column: str, lookback_days: int = 0) -> Column:
        return floor((unix_date(date_column) - lookback_days) / max_delay)

    candidate_buckets = sequence(
        to_date_bucket("dispute_date", max_delay),
        to_date_bucket("dispute_date", min_delay),
    )
    pairs = join_many_to_many(
        disputes.withColumn("stretch", explode(candidate_buckets)),
        payments.withColumn("stretch", to_date_bucket("payment_date")),
        keys=["payment_id", "stretch"],
        spread_by=("dispute_event_id", "payment_event_id"),
    )
    delay = datediff("dispute_date", "payment_date")
    pairs_in_range = pairs.filter(delay.between(min_delay, max_delay)).drop("stretch")
    return pairs_in_range.withColumn("days_to_dispute", delay)


def _get_related_events(
    journal_events: DataFrame, new_events: DataFrame, event_id_column: str
) -> DataFrame:
    """Return the distinct journal events that share a ``payment_id`` with a new event."""
    payment_ids = new_events.select("payment_id").distinct()
    key_range = new_events.agg(F.min("payment_id"), F.max("payment_id")).first()
    events = journal_events.filter(col("payment_id").between(*key_range))
    events = events.drop("batch_id", "is_removed", "tier")
    related_events = join_lookups(
        events, {"payment_id": payment_ids}, "left_semi", spread_by=event_id_column
    )
    return materialize(related_events.distinct(), "concerned-events")


def _expand_match_dates(df: DataFrame, date_column: str, direction: int) -> DataFrame:
    """Expand each date into the days of the dispute window after (1) or before (-1) it."""
    first, last = (
        date_add(date_column, direction * delay) for delay in DISPUTE_OPENING_DAYS
    )
    return (
        df.select(date_column)
        .distinct()
        .select(explode(sequence(first, last)).alias("day"))
    )


class DisputeMatching(StreamJob):
    """Maintains a table of dispute events joined to their payment events 1 to 60 days earlier.

    New disputes are matched against all payments in their lookback window, and new payments
    against disputes from earlier batches. A dispute is stored unmatched until its payment arrives.
    """

    def __init__(
        self, dispute_events: DataFrame, payment_events: DataFrame, target: str
    ):
        disputes = dispute_events.select(
            col("event_id").alias("dispute_event_id"),
            "dispute_id",
            "payment_id",
            "dispute_outcome",
            "disputed_amount",
            to_date("dispute_created_at").alias("dispute_date"),
            month_label("dispute_created_at").alias("dispute_month"),
        )
        payments = filter_created_payments(payment_events).select(
            col("event_id").alias("payment_event_id"),
            "payment_id",
            "merchant_id",
            "amount",
            to_date("transaction_timestamp").alias("payment_date"),
        )
        # Union the streams into one query so that a single checkpoint tracks the progress of both.
        super().__init__(
            disputes.unionByName(payments, allowMissingColumns=True), target
        )
        self.dispute_columns = disputes.columns
        self.payment_columns = payments.columns
        self.disputes = self.journal(
            "disputes", disputes, "dispute_event_id", "dispute_month"
        )
        self.payments = self.journal(
            "payments", payments, "payment_event_id", "payment_date"
        )
        self.matches = self.table(
            "matches",
            "dispute_event_id bigint, payment_event_id bigint, dispute_id string,"
            " payment_id string, dispute_outcome string, disputed_amount decimal(15,2),"
            " merchant_id string, amount decimal(15,2), days_to_dispute int, dispute_month string",
            "dispute_month",
            "dispute_event_id",
            "payment_event_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_dispute = col("dispute_event_id").isNotNull()
        new_disputes, months = self.disputes.admit(
            batch.filter(is_dispute).select(*self.dispute_columns), batch_id
        )
        new_payments, _ = self.payments.admit(
            batch.filter(~is_dispute).select(*self.payment_columns), batch_id
        )
        payment_days = collect_partition_values(
            _expand_match_dates(new_disputes, "dispute_date", -1), "day"
        )
        dispute_months = collect_partition_values(
            _expand_match_dates(new_payments, "payment_date", 1), month_label("day")
        )
        candidate_payments = self.payments.table.versions(payment_days)
        existing_disputes = self.disputes.table.versions(dispute_months).filter(
            col("batch_id") < batch_id
        )
        pairs = match_disputes_to_payments(
            new_disputes,
            _get_related_events(candidate_payments, new_disputes, "payment_event_id"),
        )
        late_payment_pairs = match_disputes_to_payments(
            _get_related_events(existing_disputes, new_payments, "dispute_event_id"),
            new_payments,
        )
        pairs = materialize(pairs.unionByName(late_payment_pairs), "matches")

        # Replace the placeholder rows of previously unmatched disputes with their matches.
        matched_ids = pairs.select("dispute_event_id").distinct()
        placeholder_keys = matched_ids.withColumn(
            "payment_event_id", lit(None).cast("bigint")
        )
        unmatched_disputes = new_disputes.join(
            matched_ids, "dispute_event_id", "left_anti"
        )
        updates = pairs.unionByName(unmatched_disputes, allowMissingColumns=True)
        months |= collect_partition_values(pairs, "dispute_month")
        self.matches.revise(
            batch_id, months, placeholder_keys, lambda existing: updates
        )

    def result(self) -> DataFrame:
        return self.matches.current().drop("dispute_month")
