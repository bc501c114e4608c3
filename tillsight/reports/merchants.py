"""Merchant profitability and risk reports. Each merchant is reported separately per currency."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from tillsight.functions.flags import first_matching_label, lookup
from tillsight.functions.money import cast_money_total
from tillsight.functions.ratios import fraction, percent, percentage_point_change
from tillsight.model import FEE_FIXED, FEE_RATE
from tillsight.operators.ordering import with_row_number
from tillsight.operators.salting import with_group_totals
from tillsight.plans.enrichment import payment_enriched
from tillsight.plans.metrics import Metrics, WarehouseMetrics
from tillsight.reports.performance import CORE_METRICS
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import Warehouse

_IDENTITY_COLUMNS = ["merchant_id", "merchant_name", "industry", "merchant_country"]
MERCHANT_PROFILE_COLUMNS = [
    *_IDENTITY_COLUMNS,
    "merchant_size",
    "merchant_risk_category",
]


@dataclass(frozen=True)
class MerchantThresholds:
    """Thresholds for flagging and categorising merchants, applied to rounded metrics."""

    high_fraud_rate_pct: float = 2
    high_dispute_rate_pct: float = 2
    low_approval_rate_pct: float = 85
    shrinking_pct: float = -20
    growing_pct: float = 20
    strategic_volume: float = 100_000


@dataclass(frozen=True)
class ChangeThresholds:
    """Thresholds for month-over-month alerts. Monetary values are in the row's currency."""

    min_attempts: int = 20
    approval_drop_points: float = 10
    fraud_loss_rise: float = 500
    net_revenue_drop: float = 500


def merchant_performance(metrics: Metrics) -> DataFrame:
    """Return each merchant's totals and volume growth between the two halves of the year."""
    group_cols = [*MERCHANT_PROFILE_COLUMNS, "currency"]
    growth_metrics = ["first_half_volume", "second_half_volume", "volume_growth_pct"]
    return metrics.report(
        group_cols, [*CORE_METRICS, "total_losses", "net_revenue", *growth_metrics]
    )


def merchant_profitability_ranking(metrics: Metrics) -> DataFrame:
    """Rank merchants by descending net revenue within each currency."""
    metric_names = [
        "total_attempts",
        "approval_rate_pct",
        "approved_volume",
        "fraud_rate_pct",
        "dispute_rate_pct",
        "gross_processing_revenue",
        "total_losses",
        "net_revenue",
        "volume_growth_pct",
    ]
    ranked = with_row_number(
        metrics.report([*_IDENTITY_COLUMNS, "currency"], metric_names),
        order_by=[desc("net_revenue"), "merchant_id"],
        name="profit_rank",
        group_by=["currency"],
    )
    return ranked.orderBy("currency", "profit_rank")


def unusual_merchant_changes(
    metrics: Metrics, top: int = 20, min_before: int = 30, min_after: int = 10
) -> DataFrame:
    """Return the ``top`` merchants with the largest approval rate drop in Q4.

    A merchant needs at least ``min_before`` attempts before October and ``min_after`` in Q4,
    because rates from smaller samples are mostly noise.
    """
    group_cols = ["merchant_id", "merchant_name", "industry", "currency"]
    counts = metrics.sums(
        group_cols,
        [
            "total_attempts",
            "approved_payments",
            "oct_to_dec_attempts",
            "oct_to_dec_approved",
        ],
    )
    q4_attempts = col("oct_to_dec_attempts")
    q4_approved = col("oct_to_dec_approved")
    baseline_attempts = col("total_attempts") - q4_attempts
    baseline_approved = col("approved_payments") - q4_approved
    change = percentage_point_change(
        baseline_approved, baseline_attempts, q4_approved, q4_attempts
    )
    return (
        counts.filter((baseline_attempts >= min_before) & (q4_attempts >= min_after))
        .select(
            *group_cols,
            baseline_attempts.alias("jan_to_sep_attempts"),
            percent(baseline_approved, baseline_attempts).alias(
                "jan_to_sep_approval_rate_pct"
            ),
            q4_attempts,
            percent(q4_approved, q4_attempts).alias("oct_to_dec_approval_rate_pct"),
            change.alias("approval_rate_change_pct_points"),
        )
        .orderBy("approval_rate_change_pct_points", "merchant_id", "currency")
        .limit(top)
    )


def merchants_to_investigate(
    metrics: Metrics, thresholds: MerchantThresholds = MerchantThresholds()
) -> DataFrame:
    """Return flagged merchants with their highest-priority reason, ordered by priority."""
    metric_names = [
        "total_attempts",
        "approval_rate_pct",
        "fraud_rate_pct",
        "dispute_rate_pct",
        "approved_volume",
        "gross_processing_revenue",
        "total_losses",
        "net_revenue",
        "volume_growth_pct",
    ]
    reasons = {
        "Unprofitable": col("net_revenue") < 0,
        "High Risk": (col("fraud_rate_pct") >= thresholds.high_fraud_rate_pct)
        | (col("dispute_rate_pct") >= thresholds.high_dispute_rate_pct),
        "Low Approval": col("approval_rate_pct") < thresholds.low_approval_rate_pct,
        "Declining Volume": col("volume_growth_pct") <= thresholds.shrinking_pct,
    }
    priority = lookup(
        "investigation_reason", {name: index for index, name in enumerate(reasons)}
    )
    return (
        metrics.report([*_IDENTITY_COLUMNS, "currency"], metric_names)
        .withColumn("investigation_reason", first_matching_label(reasons))
        .filter("investigation_reason IS NOT NULL")
        .orderBy(priority, "net_revenue", "merchant_id", "currency")
    )


def merchant_categories(
    metrics: Metrics, thresholds: MerchantThresholds = MerchantThresholds()
) -> DataFrame:
    """Assign account-management categories. Losses and fraud take precedence over volume."""
    categories = {
        "Unprofitable": col("net_revenue") < 0,
        "High Risk": col("fraud_rate_pct") >= thresholds.high_fraud_rate_pct,
        "Strategic": col("approved_volume") >= thresholds.strategic_volume,
        "Growing": col("volume_growth_pct") >= thresholds.growing_pct,
    }
    metric_names = [
        "approved_volume",
        "fraud_rate_pct",
        "net_revenue",
        "volume_growth_pct",
    ]
    return metrics.report(["merchant_id", "currency"], metric_names).withColumn(
        "merchant_category", first_matching_label(categories, otherwise="Monitor")
    )


def merchant_change_alerts(
    metrics: Metrics, thresholds: ChangeThresholds = ChangeThresholds()
) -> DataFrame:
    """Compute month-over-month changes and alerts per merchant, where both months had payments."""
    group_cols = ["merchant_id", "currency", "transaction_month"]
    metric_names = [
        "total_attempts",
        "approved_payments",
        "fraud_losses",
        "net_revenue",
    ]
    merchant_window = Window.partitionBy("merchant_id", "currency").orderBy(
        "transaction_month"
    )
    monthly_totals = metrics.report(group_cols, metric_names).withColumn(
        "before", lag(struct("transaction_month", *metric_names)).over(merchant_window)
    )
    months_elapsed = expr(
        "months_between(date(transaction_month), date(before.transaction_month))"
    )

    def diff_from_previous(name: str) -> Column:
        return cast_money_total(col(name) - col(f"before.{name}"))

    changes = monthly_totals.filter(months_elapsed == 1).select(
        *group_cols,
        "total_attempts",
        col("before.total_attempts").alias("previous_attempts"),
        percentage_point_change(
            "before.approved_payments",
            "before.total_attempts",
            "approved_payments",
            "total_attempts",
        ).alias("approval_change_points"),
        diff_from_previous("fraud_losses").alias("fraud_loss_change"),
        diff_from_previous("net_revenue").alias("net_revenue_change"),
    )
    has_min_attempts = (
        least("total_attempts", "previous_attempts") >= thresholds.min_attempts
    )
    return changes.withColumn(
        "is_alert",
        (
            has_min_attempts
            & (col("approval_change_points") <= -thresholds.approval_drop_points)
        )
        | (col("fraud_loss_change") >= thresholds.fraud_loss_rise)
        | (col("net_revenue_change") <= -thresholds.net_revenue_drop),
    )


def reserve_exposure(metrics: Metrics) -> DataFrame:
    """Return the reserve withheld from each merchant's volume and the losses that exceed it."""
    group_cols = ["merchant_id", "currency", "reserve_rate"]
    reserve = cast_money_total(col("approved_volume") * col("reserve_rate"))
    return metrics.report(group_cols, ["approved_volume", "total_losses"]).select(
        *group_cols,
        "approved_volume",
        reserve.alias("reserve_held"),
        "total_losses",
        cast_money_total(greatest(col("total_losses") - reserve, lit(0))).alias(
            "uncovered_losses"
        ),
    )


def pricing_review(metrics: Metrics) -> DataFrame:
    """Compute the break-even fee rate for each merchant and for its industry peers.

    The peer rate pools all other merchants with the same industry and currency.
    """
    metric_names = ["approved_payments", "approved_volume", "total_losses"]
    merchant_totals = metrics.report(
        ["merchant_id", "currency", "industry"], metric_names
    )
    merchant_totals = materialize(merchant_totals, "merchant-losses")
    volume = col("approved_volume")
    uncovered_losses = col("total_losses") - col("approved_payments") * FEE_FIXED

    def break_even_rate(losses: Column, approved_volume: Column) -> Column:
        return when(approved_volume > 0, fraction(losses, approved_volume))

    market_aggs = {
        "market_size": (F.sum, lit(1)),
        "market_uncovered": (F.sum, uncovered_losses),
        "market_volume": (F.sum, volume),
    }
    with_market = merchant_totals.withColumn("market", struct("industry", "currency"))
    peer_rate = break_even_rate(
        col("market_uncovered") - uncovered_losses, col("market_volume") - volume
    )
    return with_group_totals(with_market, "market", "merchant_id", market_aggs).select(
        *merchant_totals.columns,
        (uncovered_losses > volume * FEE_RATE).alias("underpriced"),
        break_even_rate(uncovered_losses, volume).alias("break_even_fee_rate"),
        (col("market_size") - 1).alias("peer_merchants"),
        peer_rate.alias("peer_break_even_fee_rate"),
    )


def volume_vs_expected(metrics: Metrics) -> DataFrame:
    """Compare each merchant's monthly approved volume with the volume declared at onboarding."""
    group_cols = ["merchant_id", "currency", "transaction_month"]
    metric_names = ["total_attempts", "approved_volume"]
    expected = col("expected_monthly_volume")
    return metrics.sums([*group_cols, "expected_monthly_volume"], metric_names).select(
        *group_cols,
        *metric_names,
        expected,
        cast_money_total(col("approved_volume") - expected).alias("volume_gap"),
        when(expected > 0, fraction("approved_volume", expected)).alias("attainment"),
    )


def least_profitable_merchants(metrics: Metrics) -> DataFrame:
    """Return the merchant with the lowest net revenue per currency, breaking ties by lowest ID."""
    least_profitable = F.min(struct("net_revenue", "merchant_id"))
    margins = metrics.report(["merchant_id", "currency"], ["net_revenue"])
    return margins.groupBy("currency").agg(
        least_profitable["merchant_id"].alias("merchant_id")
    )


def merchant_drilldown(
    warehouse: Warehouse, merchant_ids: Collection[str] | None = None
) -> DataFrame:
    """Return all payments for ``merchant_ids``, defaulting to the least profitable per currency."""
    if merchant_ids is None:
        # Materialise first so Spark knows the table is small and filters payments during the scan.
        least_profitable = materialize(
            least_profitable_merchants(WarehouseMetrics(warehouse)), "worst"
        )
        payments = warehouse.payments.join(
            least_profitable, ["merchant_id", "currency"], "left_semi"
        )
        merchants = warehouse.merchants.join(
            least_profitable, "merchant_id", "left_semi"
        )
        filtered_warehouse = replace(warehouse, payments=payments, merchants=merchants)
    else:
        filtered_warehouse = warehouse.of_merchants(merchant_ids)

    loss = col("modelled_fraud_loss") + col("modelled_nonfraud_dispute_loss")
    return payment_enriched(filtered_warehouse).select(
        "payment_id",
        "merchant_id",
        "merchant_name",
        "currency",
        "transaction_timestamp",
        "customer_id",
        "customer_segment",
        "amount",
        "payment_method",
        "risk_score",
        "authorisation_status",
        "confirmed_fraud",
        "dispute_reason",
        "dispute_status",
        col("gross_processing_revenue").alias("payment_revenue"),
        loss.cast("decimal(15,2)").alias("payment_loss"),
    )
