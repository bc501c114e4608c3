"""Report entry points that read their input tables from a data directory.

Jobs write under ``target``, which defaults to a new directory in the shared scratch space.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.model import CURRENCY_RATES, DISPUTES, MERCHANTS, PAYMENTS
from tillsight.plans import enrichment
from tillsight.plans.calendar import date_dimension
from tillsight.plans.metrics import WarehouseMetrics, read_metrics
from tillsight.reports import (
    estimates,
    incidents,
    losses,
    merchants,
    performance,
    publishing,
    signals,
)
from tillsight.sources.scratch import new_scratch_path
from tillsight.sources.sinks import write_table
from tillsight.sources.tables import read_table, read_tables, read_warehouse


def payment_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments of known merchants and customers with their attributes, dispute and loss."""
    return enrichment.payment_enriched(read_warehouse(spark, data_dir))


def overall_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overall performance metrics by currency."""
    return performance.overall_performance(read_metrics(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance metrics by month and currency."""
    return performance.monthly_performance(read_metrics(spark, data_dir))


def merchant_country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and losses by merchant country."""
    return performance.merchant_country_performance(read_metrics(spark, data_dir))


def payment_method_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval and risk metrics by payment method."""
    return performance.payment_method_performance(read_metrics(spark, data_dir))


def device_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval and risk metrics by device type."""
    return performance.channel_performance(read_metrics(spark, data_dir), "device_type")


def financial_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue, losses and net revenue for each currency."""
    return performance.financial_reconciliation(read_metrics(spark, data_dir))


def gbp_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly financial totals across all currencies, converted to GBP."""
    rates = read_table(spark, data_dir, CURRENCY_RATES)
    return performance.gbp_performance(read_metrics(spark, data_dir), rates)


def approval_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approvals by payment method, device type and customer segment, with subtotals."""
    return performance.approval_dashboard_totals(read_metrics(spark, data_dir))


def decision_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the provider's risk decisions against issuer authorisation outcomes."""
    return performance.decision_outcome_matrix(read_metrics(spark, data_dir))


def decline_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down declines by payment method, reason and declining party."""
    return performance.decline_breakdown(read_metrics(spark, data_dir))


def calendar_daily_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension and count payments and disputes for each date in it."""
    target = target or new_scratch_path(spark, "calendar")
    dim_dates = write_table(date_dimension(spark), f"{target}/dim_dates.parquet")
    return performance.daily_activity(
        dim_dates, *read_tables(spark, data_dir, PAYMENTS, DISPUTES)
    )


def merchant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval, risk, profit and growth metrics by merchant."""
    return merchants.merchant_performance(read_metrics(spark, data_dir))


def merchant_profitability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by revenue net of losses within each currency."""
    return merchants.merchant_profitability_ranking(read_metrics(spark, data_dir))


def unusual_merchant_changes(
    spark: SparkSession,
    data_dir: str,
    top: int = 20,
    min_before: int = 30,
    min_after: int = 10,
) -> DataFrame:
    """Return the merchants with the largest approval rate drops in the last quarter."""
    metrics = read_metrics(spark, data_dir)
    return merchants.unusual_merchant_changes(metrics, top, min_before, min_after)


def merchant_incident_onset(
    spark: SparkSession,
    data_dir: str,
    merchant_ids: Sequence[str] | None = None,
    split: date | None = None,
    min_before: int = 30,
    min_after: int = 10,
    incident_z: float = incidents.INCIDENT_Z_THRESHOLD,
) -> DataFrame:
    """Detect the date each merchant's approvals dropped and whether authentication caused it."""
    warehouse = read_warehouse(spark, data_dir)
    if merchant_ids is not None:
        warehouse = warehouse.of_merchants(merchant_ids)
    metrics = WarehouseMetrics(warehouse)
    return incidents.incident_onsets(metrics, split, min_before, min_after, incident_z)


def merchants_to_investigate(
    spark: SparkSession, data_dir: str, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """List merchants with net losses, high fraud, low approval rates or negative growth."""
    merchant_thresholds = merchants.MerchantThresholds(**(thresholds or {}))
    return merchants.merchants_to_investigate(
        read_metrics(spark, data_dir), merchant_thresholds
    )


def merchant_categories(
    spark: SparkSession, data_dir: str, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Assign each merchant an account management category."""
    merchant_thresholds = merchants.MerchantThresholds(**(thresholds or {}))
    return merchants.merchant_categories(
        read_metrics(spark, data_dir), merchant_thresholds
    )


def merchant_drilldown(
    spark: SparkSession, data_dir: str, merchant_ids: Sequence[str] | None = None
) -> DataFrame:
    """List payments for the given merchants, defaulting to the least profitable per currency."""
    return merchants.merchant_drilldown(read_warehouse(spark, data_dir), merchant_ids)


def merchant_change_alerts(
    spark: SparkSession, data_dir: str, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Report month-over-month changes by merchant and flag sharp deteriorations."""
    change_thresholds = merchants.ChangeThresholds(**(thresholds or {}))
    return merchants.merchant_change_alerts(
        read_metrics(spark, data_dir), change_thresholds
    )


def reserve_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's losses in excess of its reserve."""
    return merchants.reserve_exposure(read_metrics(spark, data_dir))


def merchant_pricing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's break-even fee with the tariff and with its peers."""
    return merchants.pricing_review(read_metrics(spark, data_dir))


def volume_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected monthly volume for each merchant."""
    return merchants.volume_vs_expected(read_metrics(spark, data_dir))


def new_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approval and risk metrics for new and existing customers."""
    return signals.new_customer_risk(read_metrics(spark, data_dir))


def new_device_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approval and risk metrics for new and known devices."""
    return signals.new_device_risk(read_metrics(spark, data_dir))


def country_mismatch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approval and risk metrics for payments with and without a country mismatch."""
    return signals.country_mismatch_risk(read_metrics(spark, data_dir))


def authentication_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval and fraud metrics for successful, failed and skipped authentication."""
    return signals.authentication_performance(read_metrics(spark, data_dir))


def signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate lift of each risk signal."""
    return signals.signal_lift(read_metrics(spark, data_dir))


def combined_signal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud and unauthenticated attempts by combination of risk signals."""
    return signals.combined_signal_risk(read_metrics(spark, data_dir))


def new_customer_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly approval and authentication failure rates for new and existing customers."""
    return signals.new_customer_monitor(read_metrics(spark, data_dir))


def fraud_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud volume and losses by industry."""
    return losses.fraud_by_industry(read_metrics(spark, data_dir))


def disputes_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dispute counts and costs by industry."""
    return losses.disputes_by_industry(read_metrics(spark, data_dir))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud rate and risk score by month."""
    return losses.monthly_fraud_trend(read_metrics(spark, data_dir))


def industry_loss_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the industries driving net losses in each currency."""
    return losses.industry_loss_contribution(read_metrics(spark, data_dir))


def fraud_loss_spikes(
    spark: SparkSession, data_dir: str, spike_ratio: float = 2.0
) -> DataFrame:
    """Report monthly fraud losses and flag spikes of ``spike_ratio`` times a typical month."""
    return losses.fraud_loss_spikes(read_metrics(spark, data_dir), spike_ratio)


def fraud_spike_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month with the highest fraud losses in each currency."""
    return losses.fraud_spike_drilldown(read_warehouse(spark, data_dir))


def strict_loss_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each currency's face-value losses into fraud, lost disputes and fees."""
    return losses.strict_loss_components(
        *read_tables(spark, data_dir, PAYMENTS, DISPUTES)
    )


def refund_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refunds of fraudulent and legitimate payments."""
    return losses.refund_counts(read_table(spark, data_dir, PAYMENTS))


def dispute_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to open and time to resolution by dispute type."""
    return losses.dispute_timing(*read_tables(spark, data_dir, DISPUTES, PAYMENTS))


def dispute_reason_mix(
    spark: SparkSession, data_dir: str, plan: losses.ExpectedReasonShares | None = None
) -> DataFrame:
    """Compare each payment type's dispute reason distribution with the baseline or ``plan``."""
    tables = read_tables(spark, data_dir, DISPUTES, PAYMENTS, MERCHANTS)
    return losses.dispute_reason_mix(*tables, plan)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and top percentile of approved amounts by industry and currency."""
    return estimates.amount_quantiles(
        *read_tables(spark, data_dir, PAYMENTS, MERCHANTS)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and device counts by month and industry, with totals."""
    return estimates.active_customers(
        *read_tables(spark, data_dir, PAYMENTS, MERCHANTS)
    )


def business_report_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    reports: Sequence[str] | None = None,
) -> DataFrame:
    """Write all fifteen business reports, or the named subset, from a single warehouse read."""
    target = target or new_scratch_path(spark, "business-reports")
    return publishing.write_business_reports(
        read_warehouse(spark, data_dir), target, reports
    )


def analytics_views_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Publish the three reporting views for SQL and dashboards, and return the export totals."""
    target = target or new_scratch_path(spark, "views")
    totals = publishing.publish_views(
        read_warehouse(spark, data_dir), target, compression
    )
    publishing.save_reporting_views(spark, data_dir, target)
    return totals


def exploratory_analysis_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the analysis table and summaries, and validate the export against the warehouse."""
    target = target or new_scratch_path(spark, "analysis")
    warehouse = read_warehouse(spark, data_dir)
    return publishing.export_analysis(warehouse, target, compression=compression)
