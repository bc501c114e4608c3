"""Entry points that run the data quality checks on a data directory.

Jobs write under ``target``, which defaults to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.model import (
    CURRENCY_RATES,
    CUSTOMER_CATEGORIES,
    CUSTOMERS,
    DISPUTE_CATEGORIES,
    DISPUTES,
    ENTITIES,
    MERCHANT_CATEGORIES,
    MERCHANTS,
    PAYMENT_CATEGORIES,
    PAYMENTS,
    RAW_PAYMENTS,
    REPORTING_YEAR,
)
from tillsight.operators.reshape import union_with_label
from tillsight.plans.calendar import date_dimension
from tillsight.quality import classification, payments, profiles, warehouse
from tillsight.sources.scratch import new_scratch_path
from tillsight.sources.tables import (
    read_with_inferred_schema,
    read_table,
    read_tables,
    read_warehouse,
)


def payment_validation_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    expected_rows: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the raw payments against each acceptance rule and write the report."""
    return payments.validate_extract(
        read_with_inferred_schema(spark, data_dir, RAW_PAYMENTS),
        *read_tables(spark, data_dir, MERCHANTS, CUSTOMERS),
        target=target or new_scratch_path(spark, "validation"),
        expected_rows=expected_rows,
        strict=strict,
    )


def payment_rule_violations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid raw payments and return them with the rules they violate."""
    return payments.split_extract(
        *read_tables(spark, data_dir, RAW_PAYMENTS, MERCHANTS, CUSTOMERS),
        target=target or new_scratch_path(spark, "checked-payments"),
    )


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and overall data quality scores for the raw payments."""
    return payments.quality_score(
        *read_tables(spark, data_dir, RAW_PAYMENTS, MERCHANTS, CUSTOMERS)
    )


def payment_value_checks(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count duplicates, out-of-range dates, incorrect fees and invalid flags in raw payments."""
    return payments.check_value_plausibility(
        read_table(spark, data_dir, RAW_PAYMENTS), year
    )


def dispute_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored disputes that are inconsistent internally or with their payments."""
    return warehouse.dispute_report(*read_tables(spark, data_dir, DISPUTES, PAYMENTS))


def dimension_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchants and customers with invalid values."""
    return warehouse.dimension_report(
        *read_tables(spark, data_dir, MERCHANTS, CUSTOMERS)
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and disputes with orphaned foreign keys."""
    return warehouse.link_report(
        read_warehouse(spark, data_dir),
        read_table(spark, data_dir, CURRENCY_RATES),
        date_dimension(spark),
    )


def warehouse_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse table's row count and not-null, length and uniqueness violations."""
    tables = {table: read_table(spark, data_dir, table) for table in ENTITIES.values()}
    return warehouse.constraint_report(tables)


def merchant_terms_audit(
    spark: SparkSession, data_dir: str, bands: classification.Bands | None = None
) -> DataFrame:
    """Find merchants whose volume or reserve rate is an outlier for their size or risk category."""
    return classification.merchant_terms_audit(
        read_table(spark, data_dir, MERCHANTS), bands
    )


def customer_segment_audit(
    spark: SparkSession, data_dir: str, bands: classification.Bands | None = None
) -> DataFrame:
    """Find customers whose order count or account age is an outlier for their segment."""
    return classification.customer_segment_audit(
        read_table(spark, data_dir, CUSTOMERS), bands
    )


def warehouse_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchants, customers and disputes by category value, including undocumented values."""
    categories_by_table = {
        MERCHANTS: MERCHANT_CATEGORIES,
        CUSTOMERS: CUSTOMER_CATEGORIES,
        DISPUTES: DISPUTE_CATEGORIES,
    }
    frequencies = {
        table.name: profiles.category_frequencies(
            read_table(spark, data_dir, table), categories
        )
        for table, categories in categories_by_table.items()
    }
    return union_with_label(frequencies, "table_name")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, null count and string lengths of each raw payment column."""
    extract = read_with_inferred_schema(spark, data_dir, RAW_PAYMENTS)
    return profiles.column_profile(extract, PAYMENTS.max_lengths)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw payments by category value, including undocumented values."""
    extract = read_table(spark, data_dir, RAW_PAYMENTS)
    return profiles.category_frequencies(extract, PAYMENT_CATEGORIES)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distributions of numeric raw payment columns and customer lifetime value."""
    extract, customers = read_tables(spark, data_dir, RAW_PAYMENTS, CUSTOMERS)
    return profiles.numeric_profile(
        [
            extract.select("amount", "processing_fee", "risk_score", "velocity_1h"),
            customers.select("lifetime_value"),
        ]
    )


def raw_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw payment volume, approval rate and fraud rate by month to help spot anomalies."""
    return profiles.monthly_profile(read_table(spark, data_dir, RAW_PAYMENTS))
