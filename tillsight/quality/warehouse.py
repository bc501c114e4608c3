"""Data quality checks for the warehouse: constraints, referential integrity and business rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date, zeroifnull

from tillsight.functions.flags import is_authorised, sum_if
from tillsight.model import CUSTOMERS, MERCHANTS, REPORTING_YEAR, Table
from tillsight.operators.reshape import union_with_label
from tillsight.quality.rules import Rules, any_null, count_duplicates, count_violations
from tillsight.sources.tables import Warehouse

DISPUTE_RULES: Rules = {
    "disputed_amount": "disputed_amount <= 0",
    "dispute_fee": "dispute_fee < 0",
    "recovered_amount": "recovered_amount < 0",
    "net_dispute_loss": "net_dispute_loss < 0",
    "over_recovered": "recovered_amount > disputed_amount",
    "loss_formula": "net_dispute_loss <> disputed_amount + dispute_fee - recovered_amount",
    "resolved_date": (
        "dispute_status IN ('Won', 'Lost') AND (resolution_date > dispute_date) IS NOT TRUE"
    ),
    "pending_date": "dispute_status = 'Pending' AND resolution_date IS NOT NULL",
    "payment_not_approved": "payment_authorised IS NOT TRUE",
    "not_after_payment": "dispute_date <= payment_date",
    "above_payment": "disputed_amount > amount",
}

MERCHANT_RULES: Rules = {
    "reserve_rate": "reserve_rate NOT BETWEEN 0 AND 1",
    "expected_monthly_volume": "expected_monthly_volume <= 0",
    "onboarding_date": f"year(onboarding_date) >= {REPORTING_YEAR}",
}

CUSTOMER_RULES: Rules = {
    "historical_orders": "historical_orders < 0",
    "historical_chargebacks": "historical_chargebacks < 0",
    "email_age_days": "email_age_days < 0",
    "lifetime_value": "lifetime_value < 0",
    "account_created_at": f"year(account_created_at) > {REPORTING_YEAR}",
}


def dispute_report(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Count dispute rule violations, including inconsistencies with the disputed payment."""
    payment_details = payments.select(
        "payment_id",
        "amount",
        to_date("transaction_timestamp").alias("payment_date"),
        is_authorised().alias("payment_authorised"),
    )
    return count_violations(
        disputes.join(payment_details, "payment_id", "left"), DISPUTE_RULES
    )


def dimension_report(merchants: DataFrame, customers: DataFrame) -> DataFrame:
    """Count duplicate keys and invalid values in the merchant and customer dimensions."""

    def check_dimension(df: DataFrame, key: str, rules: Rules) -> DataFrame:
        return count_violations(df, rules).union(count_duplicates(df, key, [key]))

    reports = {
        MERCHANTS.name: check_dimension(merchants, MERCHANTS.key, MERCHANT_RULES),
        CUSTOMERS.name: check_dimension(customers, CUSTOMERS.key, CUSTOMER_RULES),
    }
    return union_with_label(reports, "table_name")


def constraint_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations of not-null, length and unique constraints, which Parquet cannot enforce."""

    def check_constraints(table: Table, df: DataFrame) -> DataFrame:
        max_lengths = table.max_lengths.items()
        rules = {
            "not_null": any_null(
                name for name in table.columns if name not in table.optional
            ),
            "max_length": " OR ".join(
                f"length({name}) > {limit}" for name, limit in max_lengths
            ),
        }
        report = count_violations(df, rules)
        for key in table.unique:
            report = report.union(count_duplicates(df, f"unique_{key}", [key]))
        return report

    reports = {table.name: check_constraints(table, df) for table, df in tables.items()}
    return union_with_label(reports, "table_name")


def link_report(
    warehouse: Warehouse, rates: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count orphan rows and distinct unmatched values for each foreign key in the star schema."""
    payments = warehouse.payments
    disputes = warehouse.disputes
    payment_date = to_date("transaction_timestamp")
    orphan_counts = {
        "payment_merchant": _count_orphans(
            payments, "merchant_id", warehouse.merchants, "merchant_id"
        ),
        "payment_customer": _count_orphans(
            payments, "customer_id", warehouse.customers, "customer_id"
        ),
        "payment_currency": _count_orphans(
            payments, "currency", rates, "currency_code"
        ),
        "payment_date": _count_orphans(payments, payment_date, calendar, "date_key"),
        "dispute_payment": _count_orphans(
            disputes, "payment_id", payments, "payment_id"
        ),
        "dispute_date": _count_orphans(disputes, "dispute_date", calendar, "date_key"),
    }
    return union_with_label(orphan_counts, "link_name")


def _count_orphans(
    child_df: DataFrame,
    foreign_key: Column | str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Count orphan rows, aggregating by foreign key first so each value is looked up only once."""
    key_counts = (
        child_df.select(foreign_key).toDF(parent_key).groupBy(parent_key).count()
    )
    is_orphan = col("found").isNull()
    return key_counts.join(
        parent_df.selectExpr(parent_key, "true AS found"), parent_key, "left"
    ).agg(
        zeroifnull(F.sum("count")).alias("checked_rows"),
        sum_if(is_orphan, "count").alias("orphan_rows"),
        count_if(is_orphan).alias("missing_values"),
    )
