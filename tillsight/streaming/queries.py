"""Entry points for streaming jobs that read event files incrementally from a data directory.

Each processes the available files and returns its output table. Rerunning with the same ``target``
resumes where the last run stopped. With a trigger ``interval`` such as ``"1 minute"``, the job
keeps running.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.model import (
    ATTEMPTS,
    CUSTOMERS,
    DISPUTE_EVENTS,
    MERCHANTS,
    PAYMENT_EVENTS,
)
from tillsight.reports.merchants import MerchantThresholds
from tillsight.sources.scratch import new_scratch_path
from tillsight.sources.tables import read_table, stream_table
from tillsight.streaming.attempts import (
    AttemptSessions,
    CustomerVelocity,
    SlidingVelocity,
)
from tillsight.streaming.ingest import PaymentIngest
from tillsight.streaming.matching import DisputeMatching
from tillsight.streaming.monitors import HourlyMetrics, MerchantAlerts, QualityCounts


def stream_payment_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming payment events and store each as accepted or quarantined."""
    return PaymentIngest(
        stream_table(spark, data_dir, PAYMENT_EVENTS),
        partial(read_table, spark, data_dir, MERCHANTS),
        partial(read_table, spark, data_dir, CUSTOMERS),
        target or new_scratch_path(spark, "ingest"),
    ).run(interval)


def stream_hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate the payment stream into hourly approval, fraud and volume metrics."""
    events = stream_table(spark, data_dir, PAYMENT_EVENTS)
    return HourlyMetrics(events, target or new_scratch_path(spark, "hourly")).run(
        interval
    )


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of payment events that violate each data quality rule."""
    events = stream_table(spark, data_dir, PAYMENT_EVENTS)
    return QualityCounts(events, target or new_scratch_path(spark, "quality")).run(
        interval
    )


def stream_merchant_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Maintain alerts for merchants with a high daily fraud rate or low daily approval rate."""
    return MerchantAlerts(
        stream_table(spark, data_dir, PAYMENT_EVENTS),
        partial(read_table, spark, data_dir, MERCHANTS),
        target or new_scratch_path(spark, "alerts"),
        MerchantThresholds(**(thresholds or {})),
    ).run(interval)


def stream_customer_velocity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute one-hour customer velocity for each incoming attempt, for use in risk scoring."""
    attempts = stream_table(spark, data_dir, ATTEMPTS)
    return CustomerVelocity(
        attempts, target or new_scratch_path(spark, "velocity")
    ).run(interval)


def stream_sliding_velocity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track one-hour sliding windows in which a customer made at least three payment attempts."""
    attempts = stream_table(spark, data_dir, ATTEMPTS)
    return SlidingVelocity(
        attempts, target or new_scratch_path(spark, "busy-periods")
    ).run(interval)


def stream_attempt_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group incoming attempts into per-customer checkout sessions to identify retries."""
    attempts = stream_table(spark, data_dir, ATTEMPTS)
    return AttemptSessions(attempts, target or new_scratch_path(spark, "sessions")).run(
        interval
    )


def stream_dispute_matching(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the dispute stream to the payment stream, retaining unmatched disputes."""
    return DisputeMatching(
        stream_table(spark, data_dir, DISPUTE_EVENTS),
        stream_table(spark, data_dir, PAYMENT_EVENTS),
        target or new_scratch_path(spark, "dispute-matching"),
    ).run(interval)
