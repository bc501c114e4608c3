"""Fraud and dispute loss reports."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    floor,
    get,
    greatest,
    lit,
    min_by,
    rank,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tillsight.functions.flags import (
    first_matching_label,
    has_status,
    is_approved,
    is_fraud,
)
from tillsight.functions.money import amount_if, cast_money_total, money_sum
from tillsight.functions.ratios import fraction
from tillsight.model import DISPUTE_OPENING_DAYS, DISPUTE_RESOLUTION_DAYS
from tillsight.operators.reshape import create_literal_df
from tillsight.plans.metrics import Metrics, WarehouseMetrics, rolled_up
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import Warehouse

# Maps payment kind -> dispute reason -> expected share.
ExpectedReasonShares = Mapping[str, Mapping[str, float]]


def fraud_by_industry(metrics: Metrics) -> DataFrame:
    """Return fraud metrics by industry, ordered by descending fraud rate within each currency."""
    metric_names = [
        "approved_payments",
        "fraud_payments",
        "fraud_rate_pct",
        "fraud_losses",
    ]
    report = metrics.report(["industry", "currency"], metric_names)
    return report.orderBy("currency", desc_nulls_last("fraud_rate_pct"))


def disputes_by_industry(metrics: Metrics) -> DataFrame:
    """Return dispute metrics by industry, ordered by descending rate within each currency."""
    metric_names = [
        "approved_payments",
        "disputed_payments",
        "dispute_rate_pct",
        "net_dispute_losses",
    ]
    report = metrics.report(["industry", "currency"], metric_names)
    return report.orderBy("currency", desc_nulls_last("dispute_rate_pct"))


def monthly_fraud_trend(metrics: Metrics) -> DataFrame:
    """Return the monthly fraud rate and mean risk score, to show whether scores track fraud."""
    metric_names = [
        "total_attempts",
        "approved_payments",
        "fraud_payments",
        "fraud_rate_pct",
        "average_risk_score",
    ]
    return metrics.report(["transaction_month"], metric_names).orderBy(
        "transaction_month"
    )


def industry_loss_contribution(metrics: Metrics) -> DataFrame:
    """Return loss-to-revenue ratios and each industry's share of its currency's shortfall."""
    metric_names = ["gross_processing_revenue", "total_losses", "net_revenue"]
    shortfall = greatest(-col("net_revenue"), lit(0))

    def sum_over_currency(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("currency"))

    return metrics.report(["currency", "industry"], metric_names).withColumns(
        {
            "loss_to_revenue": fraction("total_losses", "gross_processing_revenue"),
            "currency_loss_to_revenue": fraction(
                sum_over_currency("total_losses"),
                sum_over_currency("gross_processing_revenue"),
            ),
            "shortfall_share": fraction(shortfall, sum_over_currency(shortfall)),
        }
    )


def fraud_loss_spikes(metrics: Metrics, spike_ratio: float = 2.0) -> DataFrame:
    """Compare each month's fraud losses with the median of the other months in that currency."""
    currency_window = Window.partitionBy("currency")
    monthly_losses = metrics.sums(
        ["currency", "transaction_month"], ["fraud_losses"]
    ).withColumns(
        {
            "all_losses": sort_array(
                collect_list("fraud_losses").over(currency_window), asc=False
            ),
            "loss_rank": rank().over(currency_window.orderBy(desc("fraud_losses"))),
        }
    )

    def get_other_month_loss(index: Column) -> Column:
        """Return the loss at ``index``, skipping the current row's entry at ``loss_rank - 1``."""
        offset = (index >= col("loss_rank") - 1).cast("int")
        return get("all_losses", index.cast("int") + offset)

    median_index = (size("all_losses") - 2) / 2
    median = (
        get_other_month_loss(floor(median_index))
        + get_other_month_loss(ceil(median_index))
    ) / 2
    ratio = when(median > 0, fraction("fraud_losses", median))
    return monthly_losses.select(
        "currency",
        "transaction_month",
        "fraud_losses",
        median.cast("double").alias("other_months_median"),
        ratio.alias("spike_ratio"),
        "loss_rank",
    ).withColumn("is_spike", coalesce(col("spike_ratio") >= spike_ratio, lit(False)))


def fraud_spike_drilldown(warehouse: Warehouse) -> DataFrame:
    """Break down each currency's peak fraud loss month by merchant, country, device and method."""
    period_cols = ["currency", "transaction_month"]
    dimensions = ["merchant_id", "merchant_country", "device_type", "payment_method"]
    metric_names = ["fraud_payments", "fraud_losses"]
    fraud_metrics = WarehouseMetrics(
        replace(warehouse, payments=warehouse.payments.filter(is_fraud()))
    )
    fraud_totals = materialize(
        fraud_metrics.sums([*period_cols, *dimensions], metric_names), "fraud-cells"
    )

    peak_sort_key = struct(-col("month_losses"), "transaction_month")
    peak_months = (
        fraud_totals.groupBy(*period_cols)
        .agg(F.sum("fraud_losses").alias("month_losses"))
        .groupBy("currency")
        .agg(
            min_by("transaction_month", peak_sort_key).alias("transaction_month"),
            F.max("month_losses").alias("month_losses"),
        )
    )
    return (
        fraud_totals.join(peak_months, period_cols)
        .unpivot(
            [*period_cols, "month_losses", *metric_names],
            dimensions,
            "dimension_name",
            "dimension_value",
        )
        .groupBy(*period_cols, "dimension_name", "dimension_value", "month_losses")
        .agg(*map(rolled_up, metric_names))
        .withColumn("loss_share", fraction("fraud_losses", "month_losses"))
        .drop("month_losses")
    )


def strict_loss_components(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Sum gross losses by currency: all fraud, lost non-fraud disputes and all dispute fees.

    The other reports use each dispute's booked loss instead, which is net of recoveries.
    """
    is_lost_nonfraud = has_status("dispute_status", "Lost") & (
        col("confirmed_fraud") == 0
    )
    losses = col("fraud_loss") + col("nonfraud_dispute_loss") + col("dispute_fee_loss")
    return (
        payments.withColumn("revenue", amount_if(is_approved(), "processing_fee"))
        .join(disputes, "payment_id", "left")
        .groupBy("currency")
        .agg(
            money_sum("revenue").alias("gross_processing_revenue"),
            money_sum(amount_if(is_fraud(), "amount")).alias("fraud_loss"),
            money_sum(amount_if(is_lost_nonfraud, "disputed_amount")).alias(
                "nonfraud_dispute_loss"
            ),
            money_sum("dispute_fee").alias("dispute_fee_loss"),
        )
        .withColumn("total_losses", cast_money_total(losses))
        .withColumn(
            "net_revenue", cast_money_total(col("gross_processing_revenue") - losses)
        )
    )


def refund_counts(payments: DataFrame) -> DataFrame:
    """Count payments by fraud label and refund status. Refund amounts are not recorded."""
    label_total = F.sum("payments").over(Window.partitionBy("confirmed_fraud"))
    return (
        payments.groupBy("confirmed_fraud", "refund_status")
        .agg(count("*").alias("payments"))
        .withColumn("payment_share", fraction("payments", label_total))
    )


def dispute_timing(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarise the days taken to open and resolve disputes, by reason and status."""
    days_to_open = datediff("dispute_date", to_date("transaction_timestamp"))
    days_to_resolve = datediff("resolution_date", "dispute_date")
    opened_in_time = days_to_open.between(*DISPUTE_OPENING_DAYS)
    resolved_in_time = days_to_resolve.between(*DISPUTE_RESOLUTION_DAYS)
    return (
        disputes.join(payments, "payment_id", "left")
        .groupBy("dispute_reason", "dispute_status")
        .agg(
            count("*").alias("disputes"),
            avg(days_to_open).alias("mean_days_to_dispute"),
            avg(days_to_resolve).alias("mean_days_to_resolve"),
            count_if(~opened_in_time).alias("opened_outside_window"),
            count_if(~resolved_in_time).alias("resolved_outside_window"),
        )
    )


def dispute_reason_mix(
    disputes: DataFrame,
    payments: DataFrame,
    merchants: DataFrame,
    expected_shares: ExpectedReasonShares | None = None,
) -> DataFrame:
    """Compare actual and expected dispute reason shares for each payment kind.

    Disputes with no matching payment are excluded. ``expected_shares`` defaults to each reason's
    overall share across all payment kinds.
    """
    kind_conditions = {
        "Fraud": is_fraud(),
        "Subscription": col("industry") == "Subscription Software",
        "Travel and Ticketing": col("industry").isin("Travel", "Ticketing"),
    }
    actual = (
        disputes.join(payments, "payment_id")
        .groupBy("merchant_id", "confirmed_fraud", "dispute_reason")
        .count()
        .join(merchants, "merchant_id", "left")
        .groupBy(
            first_matching_label(kind_conditions, otherwise="Other").alias(
                "payment_kind"
            ),
            "dispute_reason",
        )
        .agg(F.sum("count").alias("disputes"))
    )
    if expected_shares:
        expected = create_literal_df(
            disputes.sparkSession,
            ["payment_kind", "dispute_reason", "expected_share"],
            [
                (kind, reason, float(share))
                for kind in expected_shares
                for reason, share in expected_shares[kind].items()
            ],
        )
        comparison = actual.join(
            expected, ["payment_kind", "dispute_reason"], "full"
        ).fillna(0)
    else:
        reason_total = F.sum("disputes").over(Window.partitionBy("dispute_reason"))
        overall_share = fraction(
            reason_total, F.sum("disputes").over(Window.partitionBy())
        )
        comparison = actual.withColumn("expected_share", overall_share)
    kind_total = F.sum("disputes").over(Window.partitionBy("payment_kind"))
    return comparison.withColumn("actual_share", fraction("disputes", kind_total))
