"""Metric definitions: the single source of truth for the warehouse reports.

Counts and money totals are additive, so they can be pre-aggregated and rolled up later. Rates are
derived from the final sums and rounded once. All metrics cover only payments with a matching
merchant and customer.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, grouping, lit, zeroifnull

from tillsight.functions.money import cast_money_total
from tillsight.functions.periods import month_label
from tillsight.functions.ratios import percent, rounded_ratio
from tillsight.model import HIGH_VELOCITY_THRESHOLD, PAYMENTS
from tillsight.operators.joins import fits_broadcast, join_lookups
from tillsight.plans.enrichment import (
    select_merchant_details,
    read_enriched,
    with_losses,
    with_outcome_columns,
)
from tillsight.sources import files
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import Warehouse, has_table, read_warehouse

ENRICHED_TABLE = "payment_enriched.parquet"


class AdditiveMetric(NamedTuple):
    """An additive metric: a SQL aggregate over enriched payments."""

    aggregate: str
    is_money: bool = False
    needs_disputes: bool = False


class DerivedMetric(NamedTuple):
    """A metric computed from fully aggregated additive metrics."""

    formula: Callable[..., Column]
    inputs: tuple[str, ...]


ADDITIVE_METRICS = {
    "total_attempts": AdditiveMetric("count(*)"),
    "approved_payments": AdditiveMetric("sum(approved_flag)"),
    "declined_payments": AdditiveMetric("sum(declined_flag)"),
    "fraud_payments": AdditiveMetric("count_if(confirmed_fraud = 1)"),
    "authentication_attempts": AdditiveMetric("count_if(authentication_used = 1)"),
    "authentication_failures": AdditiveMetric(
        "count_if(authentication_result = 'Failed')"
    ),
    "risk_points": AdditiveMetric("sum(risk_score)"),
    "oct_to_dec_attempts": AdditiveMetric("count_if(month(transaction_month) >= 10)"),
    "oct_to_dec_approved": AdditiveMetric(
        "count_if(month(transaction_month) >= 10 AND approved_flag = 1)"
    ),
    "approved_volume": AdditiveMetric("sum(approved_amount)", is_money=True),
    "first_half_volume": AdditiveMetric(
        "sum(if(month(transaction_month) <= 6, approved_amount, 0))", is_money=True
    ),
    "gross_processing_revenue": AdditiveMetric(
        "sum(gross_processing_revenue)", is_money=True
    ),
    "disputed_payments": AdditiveMetric("sum(has_dispute)", needs_disputes=True),
    "disputed_volume": AdditiveMetric(
        "sum(disputed_amount)", is_money=True, needs_disputes=True
    ),
    "dispute_fees": AdditiveMetric(
        "sum(dispute_fee)", is_money=True, needs_disputes=True
    ),
    "net_dispute_losses": AdditiveMetric(
        "sum(net_dispute_loss)", is_money=True, needs_disputes=True
    ),
    "fraud_losses": AdditiveMetric(
        "sum(modelled_fraud_loss)", is_money=True, needs_disputes=True
    ),
    "approved_fraud_losses": AdditiveMetric(
        "sum(if(approved_flag = 1, modelled_fraud_loss, 0))",
        is_money=True,
        needs_disputes=True,
    ),
    "nonfraud_dispute_losses": AdditiveMetric(
        "sum(modelled_nonfraud_dispute_loss)", is_money=True, needs_disputes=True
    ),
    "payment_margins": AdditiveMetric(
        "sum(gross_processing_revenue - modelled_fraud_loss - modelled_nonfraud_dispute_loss)",
        is_money=True,
        needs_disputes=True,
    ),
}

DERIVED_METRICS = {
    "approval_rate_pct": DerivedMetric(
        percent, ("approved_payments", "total_attempts")
    ),
    # A declined attempt cannot become a loss, so fraud and dispute rates divide by approvals.
    "fraud_rate_pct": DerivedMetric(percent, ("fraud_payments", "approved_payments")),
    "dispute_rate_pct": DerivedMetric(
        percent, ("disputed_payments", "approved_payments")
    ),
    "authentication_failure_rate_pct": DerivedMetric(
        percent, ("authentication_failures", "total_attempts")
    ),
    "average_risk_score": DerivedMetric(
        rounded_ratio, ("risk_points", "total_attempts")
    ),
    "unauthenticated_attempts": DerivedMetric(
        lambda attempts, authenticated: attempts - authenticated,
        ("total_attempts", "authentication_attempts"),
    ),
    "other_payments": DerivedMetric(
        lambda attempts, approved, declined: attempts - approved - declined,
        ("total_attempts", "approved_payments", "declined_payments"),
    ),
    "total_losses": DerivedMetric(
        lambda fraud, disputes: cast_money_total(fraud + disputes),
        ("fraud_losses", "nonfraud_dispute_losses"),
    ),
    "net_revenue": DerivedMetric(
        lambda revenue, fraud, disputes: cast_money_total(revenue - fraud - disputes),
        ("gross_processing_revenue", "fraud_losses", "nonfraud_dispute_losses"),
    ),
    "second_half_volume": DerivedMetric(
        lambda full_year, first_half: cast_money_total(full_year - first_half),
        ("approved_volume", "first_half_volume"),
    ),
    "volume_growth_pct": DerivedMetric(
        lambda full_year, first_half: percent(
            (full_year - first_half) - first_half, first_half
        ),
        ("approved_volume", "first_half_volume"),
    ),
}

# Computed dimensions to group by, in addition to payment, merchant and customer columns.
# The month is grouped as a date and formatted as a label after aggregation.
DIMENSIONS = {
    "transaction_month": "trunc(to_date(transaction_timestamp), 'month')",
    "transaction_date": "to_date(transaction_timestamp)",
    "new_device": "is_new_device = 1",
    "new_customer": "is_new_customer = 1",
    "cross_border": "is_cross_border = 1",
    "country_mismatch": "country_mismatch_flag = 1",
    "high_velocity": f"velocity_1h >= {HIGH_VELOCITY_THRESHOLD}",
    "fraudulent": "confirmed_fraud = 1",
}


def metric(name: str) -> Column:
    """Return the column for metric ``name``; its additive inputs must already be aggregated."""
    if name in ADDITIVE_METRICS:
        return col(name)
    formula, inputs = DERIVED_METRICS[name]
    return formula(*map(col, inputs)).alias(name)


def rolled_up(name: str) -> Column:
    """Return the aggregate that rolls up subtotals of the additive metric ``name``."""
    return _finalize_metric(F.sum(name), name)


def _resolve_additive_metrics(names: Sequence[str]) -> list[str]:
    inputs = [
        DERIVED_METRICS[name].inputs if name in DERIVED_METRICS else [name]
        for name in names
    ]
    return list(dict.fromkeys(chain(*inputs)))


def _aggregate_metric(name: str) -> Column:
    return _finalize_metric(expr(ADDITIVE_METRICS[name].aggregate), name)


def _finalize_metric(total: Column, name: str) -> Column:
    return (
        cast_money_total(zeroifnull(total))
        if ADDITIVE_METRICS[name].is_money
        else total
    ).alias(name)


def _with_dimensions(payments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the computed dimensions in ``by``, plus the month, which some metrics depend on."""
    computed_dims = [name for name in ("transaction_month", *by) if name in DIMENSIONS]
    return payments.withColumns(
        {name: expr(DIMENSIONS[name]) for name in computed_dims}
    )


def _prune_dimension_columns(
    dimension: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    return dimension.select(
        *[name for name in dimension.columns if name == key or name in by]
    )


def _format_dimension(dimension: str) -> Column | str:
    is_month = dimension == "transaction_month"
    return month_label(dimension).alias(dimension) if is_month else dimension


class Metrics(ABC):
    """Base class for sources that aggregate metrics by arbitrary dimensions."""

    @abstractmethod
    def sums(self, by: Sequence[str], names: Sequence[str]) -> DataFrame:
        """Return the named ``ADDITIVE_METRICS``, one row per ``by`` group that has payments."""

    def report(self, by: Sequence[str], names: Sequence[str]) -> DataFrame:
        """Return the ``by`` columns followed by the named additive and derived metrics."""
        return self.sums(by, _resolve_additive_metrics(names)).select(
            *by, *map(metric, names)
        )


@dataclass(frozen=True)
class WarehouseMetrics(Metrics):
    """Metrics computed from the warehouse tables on every use."""

    warehouse: Warehouse

    def sums(self, by: Sequence[str], names: Sequence[str]) -> DataFrame:
        payments = self._joined(by, names)
        merchants = _prune_dimension_columns(
            select_merchant_details(self.warehouse.merchants), "merchant_id", by
        )
        if "merchant_id" not in by and fits_broadcast(merchants):
            totals = (
                payments.join(merchants, "merchant_id")
                .groupBy(*by)
                .agg(*map(_aggregate_metric, names))
            )
        else:
            # Pre-aggregate by merchant to reduce hot keys to a few rows before the join.
            grain = [name for name in by if name not in merchants.columns]
            totals = payments.groupBy("merchant_id", *grain).agg(
                *map(_aggregate_metric, names)
            )
            totals = totals.join(merchants, "merchant_id")
            if "merchant_id" not in by:
                totals = totals.groupBy(*by).agg(*map(rolled_up, names))
        return totals.select(*map(_format_dimension, by), *names)

    def snapshot(
        self, grains: Sequence[Sequence[str]], names: Sequence[str]
    ) -> "StoredMetrics":
        """Materialize the inputs of ``names`` at several grains in one pass, so reports reconcile.

        Grouping sets aggregate payments directly to every grain. Grains with merchant attributes
        are grouped by ``merchant_id``, and the attributes are joined afterwards.
        """
        additive_names = _resolve_additive_metrics(names)
        merchant_details = select_merchant_details(self.warehouse.merchants)
        merchants = _prune_dimension_columns(
            merchant_details, "merchant_id", list(chain(*grains))
        )

        def get_grouping_keys(grain: Sequence[str]) -> tuple[str, ...]:
            return tuple(
                sorted({"merchant_id" if c in merchants.columns else c for c in grain})
            )

        grouping_sets = list(dict.fromkeys(map(get_grouping_keys, grains)))
        by = list(dict.fromkeys(chain(*grouping_sets)))
        grouping_flags = array(*map(grouping, by)).alias("left_out")
        payments = self._joined(
            by, additive_names, merchant_id=merchants.select("merchant_id")
        )
        totals = payments.groupingSets(grouping_sets, *by).agg(
            grouping_flags, *map(_aggregate_metric, additive_names)
        )
        totals = totals.select(*map(_format_dimension, by), "left_out", *additive_names)
        if "merchant_id" in by:
            totals = totals.join(merchants, "merchant_id", "left")
        snapshot_df = materialize(totals, "metric-snapshot")

        def select_grain(grain: Sequence[str]) -> DataFrame:
            grain_flags = lit(
                [int(name not in get_grouping_keys(grain)) for name in by]
            )
            return snapshot_df.filter(col("left_out") == grain_flags).select(
                *grain, *additive_names
            )

        return StoredMetrics([select_grain(grain) for grain in grains])

    def _joined(
        self, by: Sequence[str], names: Sequence[str], **lookups: DataFrame
    ) -> DataFrame:
        """Inner-join payments to customers and ``lookups``, adding the columns ``names`` need."""
        # Derive flags before the joins to shuffle numbers instead of strings.
        payments = _with_dimensions(with_outcome_columns(self.warehouse.payments), by)
        customers = _prune_dimension_columns(
            self.warehouse.customers, "customer_id", by
        )
        payments = join_lookups(
            payments, {"customer_id": customers, **lookups}, "inner"
        )
        if any(ADDITIVE_METRICS[name].needs_disputes for name in names):
            payments = with_losses(payments, self.warehouse.disputes)
        return payments


@dataclass(frozen=True)
class EnrichedMetrics(Metrics):
    """Metrics computed from the materialized reporting view, with no further joins."""

    enriched: DataFrame

    def sums(self, by: Sequence[str], names: Sequence[str]) -> DataFrame:
        totals = (
            _with_dimensions(self.enriched, by)
            .groupBy(*by)
            .agg(*map(_aggregate_metric, names))
        )
        return totals.select(*map(_format_dimension, by), *names)


@dataclass(frozen=True)
class StoredMetrics(Metrics):
    """Metrics rolled up from the first pre-aggregated table with all requested dimensions."""

    subtotals: Sequence[DataFrame]

    def sums(self, by: Sequence[str], names: Sequence[str]) -> DataFrame:
        for subtotals in self.subtotals:
            if set(by) <= set(subtotals.columns):
                return subtotals.groupBy(*by).agg(*map(rolled_up, names))
        raise ValueError(f"no subtotals were stored by {', '.join(by)}")


def read_metrics(spark: SparkSession, data_dir: str) -> Metrics:
    """Read metrics from the warehouse in ``data_dir``, falling back to the materialized view."""
    enriched_path = f"{data_dir}/{ENRICHED_TABLE}"
    if files.exists(spark, enriched_path) and not has_table(spark, data_dir, PAYMENTS):
        return EnrichedMetrics(read_enriched(spark, enriched_path))
    return WarehouseMetrics(read_warehouse(spark, data_dir))
