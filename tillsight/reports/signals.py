"""Approval and fraud reports broken down by payment risk signal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from tillsight.functions.flags import sum_if
from tillsight.functions.ratios import fraction
from tillsight.plans.metrics import Metrics

SIGNALS = (
    "new_device",
    "new_customer",
    "cross_border",
    "country_mismatch",
    "high_velocity",
)

_FRAUD_METRICS = [
    "total_attempts",
    "approved_payments",
    "approval_rate_pct",
    "average_risk_score",
    "fraud_payments",
    "fraud_rate_pct",
]


def _label_flag(flag_col: str, true_label: str, default_label: str) -> Column:
    return when(col(flag_col) == 1, true_label).otherwise(default_label)


def _risk_by_flag(metrics: Metrics, flag_col: str, label: Column) -> DataFrame:
    """Aggregate risk metrics by raw flag value, so that invalid values stay visible."""
    metric_names = [*_FRAUD_METRICS, "disputed_payments", "dispute_rate_pct"]
    return (
        metrics.report([flag_col], metric_names)
        .select(flag_col, label, *metric_names)
        .orderBy(desc(flag_col))
    )


def new_customer_risk(metrics: Metrics) -> DataFrame:
    """Compare approval and risk metrics for new and existing customers."""
    label = _label_flag("is_new_customer", "New Customer", "Existing Customer")
    return _risk_by_flag(metrics, "is_new_customer", label.alias("customer_status"))


def new_device_risk(metrics: Metrics) -> DataFrame:
    """Compare approval and risk metrics for new and known devices."""
    label = _label_flag("is_new_device", "New Device", "Known Device")
    return _risk_by_flag(metrics, "is_new_device", label.alias("device_status"))


def country_mismatch_risk(metrics: Metrics) -> DataFrame:
    """Compare approval and risk metrics by whether issuer, billing and IP countries match."""
    label = _label_flag("country_mismatch_flag", "Country Mismatch", "Countries Match")
    return _risk_by_flag(
        metrics, "country_mismatch_flag", label.alias("country_match_status")
    )


def authentication_performance(metrics: Metrics) -> DataFrame:
    """Report approval and fraud metrics by authentication usage and result."""
    label = _label_flag(
        "authentication_used", "Authentication Used", "Authentication Not Used"
    )
    return (
        metrics.report(["authentication_used", "authentication_result"], _FRAUD_METRICS)
        .select(
            "authentication_used",
            label.alias("authentication_status"),
            "authentication_result",
            *_FRAUD_METRICS,
        )
        .orderBy(desc("authentication_used"), "authentication_result")
    )


def signal_lift(metrics: Metrics) -> DataFrame:
    """Compute each signal's lift: the ratio of the fraud rates with and without the signal."""

    def build_signal_counts(signal: str) -> Column:
        has_signal = col(signal)
        return struct(
            lit(signal).alias("signal_name"),
            sum_if(has_signal, "approved_payments").alias("approved_with"),
            sum_if(~has_signal, "approved_payments").alias("approved_without"),
            sum_if(has_signal, "fraud_payments").alias("fraud_with"),
            sum_if(~has_signal, "fraud_payments").alias("fraud_without"),
        )

    return (
        metrics.sums(SIGNALS, ["approved_payments", "fraud_payments"])
        .agg(array(*map(build_signal_counts, SIGNALS)).alias("signals"))
        .select(inline("signals"))
        .withColumn("fraud_rate_with", fraction("fraud_with", "approved_with"))
        .withColumn("fraud_rate_without", fraction("fraud_without", "approved_without"))
        .withColumn("lift", fraction("fraud_rate_with", "fraud_rate_without"))
    )


def combined_signal_risk(metrics: Metrics) -> DataFrame:
    """Report fraud by combination of the three strongest signals; flag step-up if all are set."""
    group_cols = ["country_mismatch", "new_device", "high_velocity"]
    metric_names = [
        "total_attempts",
        "approved_payments",
        "unauthenticated_attempts",
        "fraud_payments",
        "approval_rate_pct",
        "fraud_rate_pct",
    ]
    needs_step_up = col("country_mismatch") & col("new_device") & col("high_velocity")
    return metrics.report(group_cols, metric_names).select(
        *group_cols, needs_step_up.alias("step_up"), *metric_names
    )


def new_customer_monitor(metrics: Metrics) -> DataFrame:
    """Report monthly approval and authentication failure rates for new and existing customers."""
    metric_names = [
        "total_attempts",
        "approved_payments",
        "authentication_attempts",
        "authentication_failures",
        "approval_rate_pct",
        "authentication_failure_rate_pct",
    ]
    return metrics.report(["transaction_month", "new_customer"], metric_names)
