"""Approval, volume and revenue reports across all merchants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, to_date, when

from tillsight.functions.flags import first_matching_label, is_approved
from tillsight.functions.money import cast_money_total, money_sum
from tillsight.functions.ratios import percent
from tillsight.model import DECLINE_SOURCES
from tillsight.plans.metrics import Metrics, metric, rolled_up

# Leading metric columns shared by the overall, monthly and merchant reports.
CORE_METRICS = (
    "total_attempts",
    "approved_payments",
    "declined_payments",
    "approval_rate_pct",
    "approved_volume",
    "fraud_payments",
    "fraud_rate_pct",
    "disputed_payments",
    "dispute_rate_pct",
    "gross_processing_revenue",
)


def overall_performance(metrics: Metrics) -> DataFrame:
    """Return totals by currency. Amounts are never summed across currencies."""
    report = metrics.report(
        ["currency"], [*CORE_METRICS, "total_losses", "net_revenue"]
    )
    return report.orderBy("currency")


def monthly_performance(metrics: Metrics) -> DataFrame:
    """Return totals by month and currency, separating fraud from non-fraud dispute losses."""
    loss_metrics = [
        "fraud_losses",
        "nonfraud_dispute_losses",
        "total_losses",
        "net_revenue",
    ]
    report = metrics.report(
        ["transaction_month", "currency"], [*CORE_METRICS, *loss_metrics]
    )
    return report.orderBy("transaction_month", "currency")


def merchant_country_performance(metrics: Metrics) -> DataFrame:
    """Return totals by merchant country and currency, ordered by descending approved volume."""
    metric_names = [
        "total_attempts",
        "approved_payments",
        "declined_payments",
        "approval_rate_pct",
        "approved_volume",
        "gross_processing_revenue",
        "total_losses",
        "net_revenue",
    ]
    report = metrics.report(["merchant_country", "currency"], metric_names)
    return report.orderBy(desc("approved_volume"))


def channel_performance(metrics: Metrics, channel: str) -> DataFrame:
    """Return approval and risk metrics by channel, ordered by descending approval rate.

    ``channel`` is the column to group by, such as ``payment_method`` or ``device_type``.
    """
    metric_names = [
        "total_attempts",
        "approved_payments",
        "declined_payments",
        "approval_rate_pct",
        "average_risk_score",
        "fraud_payments",
        "fraud_rate_pct",
        "disputed_payments",
        "dispute_rate_pct",
    ]
    return metrics.report([channel], metric_names).orderBy(desc("approval_rate_pct"))


def payment_method_performance(metrics: Metrics) -> DataFrame:
    """Return ``channel_performance`` by payment method (card, wallet or bank transfer)."""
    return channel_performance(metrics, "payment_method")


def financial_reconciliation(metrics: Metrics) -> DataFrame:
    """Reconcile the sum of per-payment net revenue with total revenue minus total losses."""
    totals = metrics.report(
        ["currency"], ["gross_processing_revenue", "total_losses", "payment_margins"]
    ).toDF("currency", "gross_revenue", "total_losses", "net_revenue")
    difference = col("gross_revenue") - col("total_losses") - col("net_revenue")
    return totals.withColumn(
        "reconciliation_difference", cast_money_total(difference)
    ).orderBy("currency")


def gbp_performance(metrics: Metrics, rates: DataFrame) -> DataFrame:
    """Return monthly totals across all currencies, converted to GBP.

    Attempts with no exchange rate are counted but excluded from the monetary totals.
    """
    gbp_aliases = {
        "approved_volume": "approved_volume_gbp",
        "gross_processing_revenue": "gross_revenue_gbp",
        "disputed_volume": "disputed_amount_gbp",
        "dispute_fees": "dispute_fees_gbp",
        "fraud_losses": "fraud_losses_gbp",
        "total_losses": "total_losses_gbp",
        "net_revenue": "net_revenue_gbp",
    }
    # Decimal multiplication is exact, so converting totals is equivalent to converting each payment.
    local_totals = metrics.report(
        ["transaction_month", "currency"], ["total_attempts", *gbp_aliases]
    )
    rate = col("gbp_conversion_rate")
    unconverted = when(rate.isNull(), col("total_attempts")).otherwise(0)
    return (
        local_totals.join(rates, col("currency") == col("currency_code"), "left")
        .groupBy("transaction_month")
        .agg(
            rolled_up("total_attempts"),
            F.sum(unconverted).alias("unconverted_attempts"),
            *[
                money_sum(col(name) * rate).alias(alias)
                for name, alias in gbp_aliases.items()
            ],
        )
    )


def approval_dashboard_totals(metrics: Metrics) -> DataFrame:
    """Return approval metrics by method, device type and customer segment; nulls mark subtotals."""
    group_cols = ["payment_method", "device_type", "customer_segment"]
    count_cols = [
        "total_attempts",
        "approved_payments",
        "declined_payments",
        "fraud_payments",
    ]
    # Pre-aggregate the payments because the cube expands each input row into eight.
    subtotals = (
        metrics.sums(group_cols, count_cols)
        .cube(*group_cols)
        .agg(*map(rolled_up, count_cols))
    )
    return subtotals.select("*", metric("approval_rate_pct"), metric("fraud_rate_pct"))


def decision_outcome_matrix(metrics: Metrics) -> DataFrame:
    """Return payment outcomes for each risk policy decision (approve, review or block)."""
    metric_names = [
        "total_attempts",
        "approved_payments",
        "declined_payments",
        "other_payments",
        "approval_rate_pct",
    ]
    all_attempts = F.sum("total_attempts").over(Window.partitionBy())
    return metrics.report(["decision"], metric_names).withColumn(
        "decision_share_pct", percent("total_attempts", all_attempts)
    )


def decline_breakdown(metrics: Metrics) -> DataFrame:
    """Break down declines by payment method and reason, labelled with the decline source."""
    reason_counts = metrics.sums(
        ["payment_method", "decline_reason"], ["total_attempts", "declined_payments"]
    )
    source_conditions = {
        source: col("decline_reason").isin(*reasons)
        for source, reasons in DECLINE_SOURCES.items()
    }

    def share_of_method(total_col: str) -> Column:
        return percent(
            "declined_payments",
            F.sum(total_col).over(Window.partitionBy("payment_method")),
        )

    return reason_counts.select(
        "payment_method",
        "decline_reason",
        first_matching_label(source_conditions, otherwise="Other").alias(
            "decline_source"
        ),
        "declined_payments",
        share_of_method("declined_payments").alias("share_of_declines_pct"),
        share_of_method("total_attempts").alias("share_of_attempts_pct"),
    ).filter("declined_payments > 0")


def daily_activity(
    calendar: DataFrame, payments: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Join daily payment and dispute counts to the calendar, zero-filling days with no activity."""
    daily_payments = payments.groupBy(
        to_date("transaction_timestamp").alias("date_key")
    ).agg(
        count("*").alias("total_attempts"),
        count_if(is_approved()).alias("approved_payments"),
    )
    daily_disputes = (
        disputes.unpivot([], ["dispute_date", "resolution_date"], "step", "date_key")
        .groupBy("date_key")
        .agg(
            count_if(col("step") == "dispute_date").alias("disputes_opened"),
            count_if(col("step") == "resolution_date").alias("disputes_resolved"),
        )
    )
    return (
        calendar.join(daily_payments, "date_key", "left")
        .join(daily_disputes, "date_key", "left")
        .fillna(0)
    )
