"""Resumable, staged pipeline from a delivery to the monthly dashboard export."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, size

from tillsight.errors import DataQualityError
from tillsight.loading.refresh import refresh
from tillsight.model import CSV_LINES, ENTITIES
from tillsight.operators.reshape import union_with_label
from tillsight.plans.enrichment import (
    payment_enriched,
    with_losses,
    with_outcome_columns,
)
from tillsight.plans.metrics import ENRICHED_TABLE, EnrichedMetrics, read_metrics
from tillsight.reports.merchants import merchant_performance
from tillsight.reports.performance import monthly_performance
from tillsight.session import run_concurrently
from tillsight.sources import files
from tillsight.sources.delivery import delivery_fingerprint, read_delivery
from tillsight.sources.sinks import write_csv, write_table
from tillsight.sources.tables import Warehouse, read_table, read_warehouse, table_path

log = logging.getLogger(__name__)

METRIC_TABLES = {
    "monthly_performance": monthly_performance,
    "merchant_performance": merchant_performance,
}
DASHBOARD_METRICS = (
    "total_attempts",
    "approved_payments",
    "fraud_payments",
    "disputed_payments",
    "approved_volume",
    "gross_processing_revenue",
    "total_losses",
    "net_revenue",
)


@dataclass(frozen=True)
class Lakehouse:
    """Builds the ``raw``, ``clean``, ``metrics`` and ``export`` layers under ``target``."""

    spark: SparkSession
    delivery: str
    target: str

    def build(self) -> DataFrame:
        """Run the stages not yet completed for this delivery and return the monthly metrics."""
        stages = (
            self.keep_raw_lines,
            self.load_clean_tables,
            self.enrich_payments,
            self.compute_metrics,
            self.reconcile,
            self.export,
        )
        fingerprint = delivery_fingerprint(self.spark, self.delivery)
        finished_stages = self._finished_stages(fingerprint)
        self._record(fingerprint, finished_stages)
        for stage in stages:
            if stage.__name__ not in finished_stages:
                log.info("running stage %s", stage.__name__)
                stage()
                finished_stages.append(stage.__name__)
                self._record(fingerprint, finished_stages)
        monthly = self._metric_table("monthly_performance")
        return monthly.select("transaction_month", "currency", *DASHBOARD_METRICS)

    def keep_raw_lines(self) -> None:
        """Write the unmodified lines to the raw layer, so later stages do not need the files."""
        lines = read_delivery(self.spark, self.delivery, required=ENTITIES)
        write_table(
            lines,
            table_path(f"{self.target}/raw", CSV_LINES),
            "entity",
            rebalance=False,
        )

    def load_clean_tables(self) -> None:
        """Load the four warehouse tables and the quarantine."""
        refresh(
            read_table(self.spark, f"{self.target}/raw", CSV_LINES),
            f"{self.target}/clean",
        )

    def enrich_payments(self) -> None:
        """Materialize the reporting view, partitioned by month, so reports need no joins."""
        path = f"{self.target}/metrics/{ENRICHED_TABLE}"
        write_table(payment_enriched(self._clean()), path, "transaction_month")

    def compute_metrics(self) -> None:
        """Compute and write the monthly and merchant metric tables."""
        metrics = read_metrics(self.spark, f"{self.target}/metrics")

        def write_metric_table(name: str) -> None:
            write_table(METRIC_TABLES[name](metrics), f"{self.target}/metrics/{name}")

        run_concurrently(self.spark, write_metric_table, METRIC_TABLES)

    def reconcile(self) -> None:
        """Raise ``DataQualityError`` unless both metric tables' totals match the clean tables."""
        clean = self._clean()
        payments = EnrichedMetrics(
            with_losses(with_outcome_columns(clean.payments), clean.disputes)
        )
        sources = {"clean tables": payments.report(["currency"], DASHBOARD_METRICS)}
        for name in METRIC_TABLES:
            sources[name] = self._metric_table(name).select(
                "currency", *DASHBOARD_METRICS
            )
        mismatch = (
            union_with_label(sources, "source")
            .groupBy("source", "currency")
            .agg(*[F.sum(name).alias(name) for name in DASHBOARD_METRICS])
            .groupBy("currency", *DASHBOARD_METRICS)
            .agg(collect_list("source").alias("only_in"))
            .filter(size("only_in") < len(sources))
            .first()
        )
        if mismatch:
            raise DataQualityError(
                f"the metrics do not match the clean tables: {mismatch}"
            )

    def export(self) -> None:
        """Write the monthly metrics as CSV for the dashboard."""
        monthly = self._metric_table("monthly_performance").orderBy(
            "transaction_month", "currency"
        )
        write_csv(monthly, f"{self.target}/export/monthly_performance")

    def _clean(self) -> Warehouse:
        return read_warehouse(self.spark, f"{self.target}/clean")

    def _metric_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/metrics/{name}")

    def _finished_stages(self, fingerprint: str) -> list[str]:
        marker = files.read_marker(self.spark, f"{self.target}/_progress")
        return json.loads(marker or "{}").get(fingerprint, [])

    def _record(self, fingerprint: str, finished_stages: list[str]) -> None:
        progress = json.dumps({fingerprint: finished_stages})
        files.write_marker(self.spark, f"{self.target}/_progress", progress)
