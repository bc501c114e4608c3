"""Entry points for the loading jobs.

``delivery`` is a directory of CSV files, or a data directory containing the ``csv_lines`` table.
Jobs write under ``target``, which defaults to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.loading import inspection, ledger, refresh, upserts
from tillsight.loading.export import export_delivery
from tillsight.loading.lakehouse import Lakehouse
from tillsight.loading.lookups import PaymentLookups
from tillsight.model import (
    CURRENCY_RATES,
    DISPUTE_EVENTS,
    DISPUTES,
    ENTITIES,
    PAYMENT_EVENTS,
    PAYMENTS,
    Table,
)
from tillsight.operators.reshape import union_all
from tillsight.reports.publishing import save_reporting_views
from tillsight.sources.delivery import read_delivery
from tillsight.sources.editions import Edition
from tillsight.sources.scratch import new_scratch_path
from tillsight.sources.tables import (
    LAYOUTS,
    WAREHOUSE_TABLES,
    read_table,
    read_tables,
    with_tables,
)


def _load(
    spark: SparkSession, delivery: str, target: str | None, *entities: str
) -> dict[str, refresh.LoadResult]:
    target = target or new_scratch_path(spark, "warehouse")
    lines = read_delivery(spark, delivery, required=refresh.with_ancestors(entities))
    return refresh.refresh(lines, target, entities)


def _init_warehouse(
    spark: SparkSession, data_dir: str, target: str | None, *tables: Table
) -> Edition:
    """Open the warehouse at ``target``, seeding any missing ``tables`` from ``data_dir``."""
    edition = Edition.current(spark, target or new_scratch_path(spark, "warehouse"))
    missing = [table for table in tables if table.name not in edition]
    seed_tables = dict(
        zip(map(LAYOUTS.get, missing), read_tables(spark, data_dir, *missing))
    )
    return with_tables(edition, seed_tables).publish()


def warehouse_full_refresh(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Rebuild all four warehouse tables from a delivery, and count loaded and rejected rows."""
    target = target or new_scratch_path(spark, "warehouse")
    results = _load(spark, delivery, target, *ENTITIES)
    save_reporting_views(spark, target, target)
    return refresh.row_counts(results)


def load_merchants(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Rebuild the merchant table from a delivery."""
    return _load(spark, delivery, target, "merchants")["merchants"].rows


def load_customers(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer table from a delivery."""
    return _load(spark, delivery, target, "customers")["customers"].rows


def load_payments(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Rebuild the payment table from a delivery, loading merchants and customers first."""
    return _load(spark, delivery, target, "payments")["payments"].rows


def load_disputes(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dispute table from a delivery, loading its three upstream tables first."""
    return _load(spark, delivery, target, "disputes")["disputes"].rows


def load_quarantine(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Load a delivery and return the quarantined lines, with reasons, for the sender to fix."""
    results = _load(spark, delivery, target, *ENTITIES)
    return union_all(result.quarantine for result in results.values())


def warehouse_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the warehouse as a CSV delivery, quarantining rows that would not load back."""
    tables = dict(zip(ENTITIES, read_tables(spark, data_dir, *ENTITIES.values())))
    return export_delivery(tables, target or new_scratch_path(spark, "delivery"))


def csv_schema_drift(spark: SparkSession, delivery: str) -> DataFrame:
    """Report which delivered files deviate from the expected columns, and how."""
    return inspection.detect_schema_drift(read_delivery(spark, delivery))


def delivery_key_check(spark: SparkSession, delivery: str) -> DataFrame:
    """Check whether a delivery's keys are unique, since duplicates would cause join fan-out."""
    return inspection.check_unique_keys(read_delivery(spark, delivery))


def dispute_date_normalised(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Return each delivered dispute's creation time under one column name for all file layouts."""
    target = target or new_scratch_path(spark, "dispute-dates")
    return inspection.normalise_dispute_dates(read_delivery(spark, delivery), target)


def files_to_metrics_run(
    spark: SparkSession, delivery: str, target: str | None = None
) -> DataFrame:
    """Run the pipeline from a delivery to the monthly dashboard, skipping completed stages."""
    return Lakehouse(
        spark, delivery, target or new_scratch_path(spark, "lakehouse")
    ).build()


def dispute_ledger_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the ledger of processor disputes with recoveries and losses, and export valid rows."""
    events, rates = read_tables(spark, data_dir, DISPUTE_EVENTS, CURRENCY_RATES)
    target = target or new_scratch_path(spark, "ledger")
    payment_ids = ledger.known_payment_ids(
        *read_tables(spark, data_dir, PAYMENTS, PAYMENT_EVENTS)
    )
    return ledger.build_ledger(events, payment_ids, rates, target)


def dispute_processor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored disputes in the card processor's schema, to reconcile with its statement."""
    return ledger.as_processor_records(
        *read_tables(spark, data_dir, DISPUTES, PAYMENTS)
    )


def payment_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert payment events into the payment table, seeding it from ``data_dir`` if missing."""
    edition = _init_warehouse(spark, data_dir, target, PAYMENTS)
    events = read_table(spark, data_dir, PAYMENT_EVENTS)
    return upserts.read_merged_payments(
        upserts.upsert_payments(edition, events).publish()
    )


def dispute_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert dispute events into the dispute table, seeding it from ``data_dir`` if missing."""
    edition = _init_warehouse(spark, data_dir, target, DISPUTES)
    payments = read_table(
        spark, edition.folder if PAYMENTS.name in edition else data_dir, PAYMENTS
    )
    events, payment_events = read_tables(
        spark, data_dir, DISPUTE_EVENTS, PAYMENT_EVENTS
    )
    payment_ids = ledger.known_payment_ids(payments, payment_events)
    return upserts.read_merged_disputes(
        upserts.upsert_disputes(edition, events, payment_ids).publish()
    )


def warehouse_update_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply payment and dispute events to a warehouse atomically and report the restated months."""
    edition = _init_warehouse(spark, data_dir, target, *WAREHOUSE_TABLES)
    save_reporting_views(spark, edition.folder, edition.folder)
    events = read_tables(spark, data_dir, PAYMENT_EVENTS, DISPUTE_EVENTS)
    return upserts.build_restatement_report(
        upserts.update_warehouse(edition, *events).publish()
    )


def monthly_metrics_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the payment events and recompute the stored metrics for the affected months only."""
    edition = Edition.current(
        spark, target or new_scratch_path(spark, "monthly-metrics")
    )
    if upserts.MONTHLY_METRICS_LAYOUT.name not in edition:
        payments = read_table(spark, data_dir, PAYMENTS)
        edition = upserts.initialize_monthly_metrics(edition, payments).publish()
    events = read_table(spark, data_dir, PAYMENT_EVENTS)
    return (
        upserts.refresh_monthly_metrics(edition, events)
        .publish()
        .read(upserts.MONTHLY_METRICS_LAYOUT.name)
    )


def payment_lookup_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build tables for fast payment lookups by time, merchant and customer, and list the keys."""
    edition = Edition.current(
        spark, target or new_scratch_path(spark, "payment-lookups")
    )
    in_place = target == data_dir and PAYMENTS.name in edition
    payments = None if in_place else read_table(spark, data_dir, PAYMENTS)
    return PaymentLookups.build(edition, payments).directory()
