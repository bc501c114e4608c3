"""Jobs that publish reports and validate the written output."""

from collections.abc import Callable, Mapping, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from tillsight.errors import DataQualityError
from tillsight.functions.money import money_sum
from tillsight.operators.keys import require_unique
from tillsight.operators.reshape import union_with_label
from tillsight.plans.analysis import payment_analysis, with_analysis_columns
from tillsight.plans.enrichment import payment_enriched
from tillsight.plans.metrics import Metrics, WarehouseMetrics
from tillsight.reports import losses, merchants, performance, signals, summaries
from tillsight.session import run_concurrently
from tillsight.sources.scratch import scratch_scope
from tillsight.sources.sinks import write_csv, write_table
from tillsight.sources.tables import Warehouse, build_warehouse_view_sql
from tillsight.sources.views import save_views, split_script

BUSINESS_REPORTS: dict[str, Callable[[Metrics], DataFrame]] = {
    report.__name__: report
    for report in (
        performance.overall_performance,
        performance.monthly_performance,
        performance.merchant_country_performance,
        merchants.merchant_profitability_ranking,
        losses.fraud_by_industry,
        losses.disputes_by_industry,
        signals.new_customer_risk,
        signals.new_device_risk,
        signals.country_mismatch_risk,
        signals.authentication_performance,
        performance.payment_method_performance,
        losses.monthly_fraud_trend,
        merchants.unusual_merchant_changes,
        merchants.merchants_to_investigate,
        performance.financial_reconciliation,
    )
}

# Every view and report rolls up from one of these grains. Only MERCHANT_GRAIN grows with the data.
MONTH_GRAIN = ["transaction_month", "currency"]
CHECKOUT_GRAIN = [
    "payment_method",
    "is_new_customer",
    "is_new_device",
    "country_mismatch_flag",
    "authentication_used",
    "authentication_result",
]
MERCHANT_GRAIN = [*merchants.MERCHANT_PROFILE_COLUMNS, "currency"]

VIEW_METRICS = [*performance.CORE_METRICS, "net_revenue", "volume_growth_pct"]
REPORT_METRICS = [
    *VIEW_METRICS,
    "average_risk_score",
    "net_dispute_losses",
    "payment_margins",
    "oct_to_dec_attempts",
    "oct_to_dec_approved",
]


@scratch_scope()
def write_business_reports(
    warehouse: Warehouse, target: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Write each named business report (default: all) to its own directory under ``target``.

    The warehouse is read once, so all reports share a consistent snapshot. Nothing is written if
    financial reconciliation fails. Returns the row count and total attempts for each report.
    """
    names = list(dict.fromkeys(names or BUSINESS_REPORTS))
    unknown = [name for name in names if name not in BUSINESS_REPORTS]
    if unknown:
        raise ValueError(
            f"unknown reports {unknown}; choose from {list(BUSINESS_REPORTS)}"
        )

    grains = [MONTH_GRAIN, CHECKOUT_GRAIN, MERCHANT_GRAIN]
    metrics = WarehouseMetrics(warehouse).snapshot(grains, REPORT_METRICS)
    require_reconciled(performance.financial_reconciliation(metrics))

    def write_report(name: str) -> DataFrame:
        report = write_table(BUSINESS_REPORTS[name](metrics), f"{target}/{name}")
        attempts = (
            F.sum("total_attempts") if "total_attempts" in report.columns else lit(None)
        )
        return report.agg(
            count("*").alias("row_count"),
            attempts.cast("bigint").alias("total_attempts"),
        )

    report_counts = run_concurrently(
        warehouse.payments.sparkSession, write_report, names
    )
    return union_with_label(report_counts, "report_name")


def require_reconciled(reconciliation: DataFrame) -> None:
    """Raise if revenue minus losses differs from net revenue in any currency."""
    mismatch = reconciliation.filter("reconciliation_difference <> 0").first()
    if mismatch:
        raise DataQualityError(
            f"{mismatch.currency} is off by {mismatch.reconciliation_difference}"
        )


def _build_views(enriched: DataFrame, metrics: Metrics) -> dict[str, DataFrame]:
    return {
        "payment_enriched": enriched,
        "monthly_performance": performance.monthly_performance(metrics),
        "merchant_performance": merchants.merchant_performance(metrics),
    }


def register_views(warehouse: Warehouse) -> None:
    """Create or replace the three temporary reporting views over the warehouse."""
    for name, view in _build_views(
        payment_enriched(warehouse), WarehouseMetrics(warehouse)
    ).items():
        view.createOrReplaceTempView(name)


def save_reporting_views(spark: SparkSession, data_dir: str, target: str) -> None:
    """Save a SQL script that recreates the three views over ``data_dir`` in later sessions."""
    views = split_script(
        files(__package__).joinpath("views.sql").read_text(encoding="utf-8")
    )
    save_views(spark, target, [*build_warehouse_view_sql(spark, data_dir), *views])


def _export_csv_tables(
    tables: Mapping[str, DataFrame],
    target: str,
    compression_by_table: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Write the tables concurrently as CSV, compressing only those in ``compression_by_table``."""

    def export_table(name: str) -> DataFrame:
        return write_csv(
            tables[name], f"{target}/{name}", compression_by_table.get(name, "none")
        )

    return run_concurrently(
        next(iter(tables.values())).sparkSession, export_table, tables
    )


@scratch_scope()
def publish_views(
    warehouse: Warehouse, target: str, compression: str = "gzip"
) -> DataFrame:
    """Register the views and export each as CSV under ``target``.

    ``compression`` applies to ``payment_enriched``, which is many times larger than the warehouse
    when uncompressed. Its files are evenly sized because they are not splittable.

    Returns control totals read back from the exports. Except for row counts, these must match
    across all three views for each currency.
    """
    register_views(warehouse)
    metrics = WarehouseMetrics(warehouse).snapshot(
        [MONTH_GRAIN, MERCHANT_GRAIN], VIEW_METRICS
    )
    views = _build_views(payment_enriched(warehouse, even_blocks=True), metrics)
    exports = _export_csv_tables(views, target, {"payment_enriched": compression})
    exports["payment_enriched"] = exports["payment_enriched"].selectExpr(
        "currency",
        "1L AS total_attempts",
        "approved_amount AS approved_volume",
        "gross_processing_revenue - modelled_fraud_loss - modelled_nonfraud_dispute_loss"
        " AS net_revenue",
    )
    control_cols = ["currency", "total_attempts", "approved_volume", "net_revenue"]
    control_dfs = {
        name: export.select(*control_cols) for name, export in exports.items()
    }
    return (
        union_with_label(control_dfs, "view_name")
        .groupBy("view_name", "currency")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_attempts").alias("total_attempts"),
            money_sum("approved_volume").alias("approved_volume"),
            money_sum("net_revenue").alias("net_revenue"),
        )
    )


def export_analysis(
    warehouse: Warehouse,
    target: str,
    expected_months: int = 12,
    compression: str = "gzip",
) -> DataFrame:
    """Export the analysis table and its three summaries as CSV, and return validation results.

    ``compression`` applies to the analysis table, which is written as evenly sized files.
    """
    require_unique(
        {
            "merchants": warehouse.merchants.select("merchant_id"),
            "customers": warehouse.customers.select("customer_id"),
            "disputed payments": warehouse.disputes.select("payment_id"),
        }
    )
    # The summaries need few columns and no customer join, so this is cheaper than reading the export.
    analysis = with_analysis_columns(warehouse.payments, warehouse.disputes)
    tables = {
        "payment_analysis": payment_analysis(warehouse, even_blocks=True),
        "monthly_summary": summaries.monthly_summary(analysis),
        "industry_summary": summaries.industry_summary(analysis, warehouse.merchants),
        "payment_method_summary": summaries.payment_method_summary(analysis),
    }
    exports = _export_csv_tables(tables, target, {"payment_analysis": compression})
    return check_analysis_export(
        exports["payment_analysis"],
        exports["monthly_summary"],
        warehouse,
        expected_months,
    )


def check_analysis_export(
    analysis: DataFrame,
    monthly_summary: DataFrame,
    warehouse: Warehouse,
    expected_months: int,
) -> DataFrame:
    """Check the analysis export for missing, duplicate or unenriched rows and out-of-range rates."""
    rates_in_range = expr(
        "approval_rate BETWEEN 0 AND 1 AND fraud_rate BETWEEN 0 AND 1"
        " AND dispute_rate BETWEEN 0 AND 1"
    )
    counts = analysis.agg(
        count("*").alias("rows"),
        count_distinct("payment_id").alias("ids"),
        count("merchant_name").alias("with_merchant"),
        count("customer_segment").alias("with_customer"),
        count("dispute_id").alias("with_dispute"),
        expr("count_if(approved_flag = 1 OR declined_flag = 1)").alias("decided"),
    ).withColumns(
        {
            "payments": warehouse.payments.select(count("*")).scalar(),
            "disputes": warehouse.disputes.select(count("*")).scalar(),
            "months": monthly_summary.select(count("*")).scalar(),
            "sane_months": monthly_summary.select(count_if(rates_in_range)).scalar(),
            "expected_months": lit(expected_months).cast("bigint"),
        }
    )

    def build_check(name: str, actual_col: str, expected_col: str) -> Column:
        return struct(
            lit(name).alias("check_name"),
            col(actual_col).alias("actual"),
            col(expected_col).alias("expected"),
        )

    checks = array(
        build_check("row_count", "rows", "payments"),
        build_check("unique_ids", "ids", "rows"),
        build_check("merchant_present", "with_merchant", "rows"),
        build_check("customer_present", "with_customer", "rows"),
        build_check("disputes_attached", "with_dispute", "disputes"),
        build_check("attempts_identity", "decided", "rows"),
        build_check("month_count", "months", "expected_months"),
        build_check("rates_in_range", "sane_months", "months"),
    )
    return counts.select(inline(checks)).withColumn("passed", expr("actual = expected"))
