"""Acceptance rules for payment extracts, in which any value may be null or invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    zeroifnull,
)

from tillsight.errors import SchemaError
from tillsight.functions.periods import month_label, month_start
from tillsight.functions.ratios import fraction
from tillsight.model import (
    FEE_FIXED,
    FEE_RATE,
    PAYMENT_FLAGS,
    PAYMENTS,
    REPORTING_YEAR,
    Table,
)
from tillsight.operators.reshape import create_literal_df
from tillsight.plans.enrichment import join_merchants_and_customers
from tillsight.quality.rules import (
    Rules,
    all_violated_rules,
    any_null,
    count_duplicates,
    count_violations,
    first_violated_rule,
    require_no_violations,
)
from tillsight.sources.sinks import write_table

# Row-level rules that need no joins.
ROW_RULES: Rules = {
    "missing_value": any_null(PAYMENTS.columns),
    "amount": "(amount > 0) IS NOT TRUE",
    "processing_fee": "(processing_fee >= 0) IS NOT TRUE",
    "risk_score": "(risk_score BETWEEN 0 AND 100) IS NOT TRUE",
    "velocity_1h": "(velocity_1h >= 1) IS NOT TRUE",
    "bank_transfer_card": (
        "payment_method = 'Bank Transfer'"
        " AND NOT (card_type <=> 'Not Applicable' AND card_network <=> 'Not Applicable')"
    ),
    "authentication": (
        "(authentication_used = 0 AND authentication_result IS DISTINCT FROM 'Not Attempted')"
        " OR (authentication_used = 1 AND authentication_result = 'Not Attempted')"
    ),
    "approved_with_reason": (
        "authorisation_status = 'Approved' AND decline_reason IS DISTINCT FROM 'Not Applicable'"
    ),
    "declined_without_reason": (
        "authorisation_status = 'Declined' AND decline_reason = 'Not Applicable'"
    ),
    "fraud_not_approved": (
        "confirmed_fraud = 1 AND authorisation_status IS DISTINCT FROM 'Approved'"
    ),
}

# The row-level rules, plus those that need the columns added by ``_join_dimensions``.
ACCEPTANCE_RULES: Rules = {
    **ROW_RULES,
    "unknown_merchant": "known_merchant IS NULL",
    "unknown_customer": "account_created_at IS NULL",
    "before_account": "to_date(transaction_timestamp) < account_created_at",
}


def _join_dimensions(
    extract: DataFrame, merchants: DataFrame, customers: DataFrame
) -> DataFrame:
    customer_lookup = customers.select("customer_id", "account_created_at")
    merchant_lookup = merchants.selectExpr("merchant_id", "true AS known_merchant")
    return join_merchants_and_customers(
        extract, merchant_lookup, customer_lookup, "left"
    )


def require_columns(df: DataFrame, table: Table) -> None:
    """Raise ``SchemaError`` unless ``df`` has exactly the table's columns, in any order."""
    missing = [name for name in table.columns if name not in df.columns]
    unexpected = [name for name in df.columns if name not in table.columns]
    if missing or unexpected:
        raise SchemaError(
            f"missing columns: {missing}; unexpected columns: {unexpected}"
        )


def build_acceptance_report(
    extract: DataFrame,
    merchants: DataFrame,
    customers: DataFrame,
    expected_rows: int | None = None,
) -> DataFrame:
    """Return a pass/fail result for each acceptance rule and for payment id uniqueness.

    With ``expected_rows``, the ``row_count`` rule reports the number of missing or extra rows.
    """
    require_columns(extract, PAYMENTS)
    report = count_violations(
        _join_dimensions(extract, merchants, customers), ACCEPTANCE_RULES
    )
    report = report.unionByName(
        count_duplicates(extract, "duplicate_id", ["payment_id"])
    )
    if expected_rows is not None:
        row_count_check = extract.agg(
            lit("row_count").alias("rule_name"),
            F.abs(count("*") - expected_rows).alias("violations"),
            count("*").alias("checked_rows"),
        )
        report = report.unionByName(row_count_check)
    return report.withColumn("passed", col("violations") == 0)


def validate_extract(
    extract: DataFrame,
    merchants: DataFrame,
    customers: DataFrame,
    target: str,
    expected_rows: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the acceptance report. When ``strict``, raise afterwards if any rule failed."""
    report = build_acceptance_report(extract, merchants, customers, expected_rows)
    report = write_table(report, f"{target}/rule_report")
    if strict:
        require_no_violations(report, "payment validation")
    return report


def split_extract(
    extract: DataFrame, merchants: DataFrame, customers: DataFrame, target: str
) -> DataFrame:
    """Write valid and invalid rows to separate partitions in one pass; return the invalid rows.

    The two partitions are ``payments/verdict=clean`` and ``payments/verdict=quarantine``.
    """
    validated_df = (
        _join_dimensions(extract, merchants, customers)
        .select(
            *PAYMENTS.columns,
            all_violated_rules(ACCEPTANCE_RULES).alias("broken_rules"),
        )
        .withColumn(
            "verdict", expr("if(size(broken_rules) = 0, 'clean', 'quarantine')")
        )
    )
    written_df = write_table(
        validated_df, f"{target}/payments", "verdict", rebalance=False
    )
    return written_df.filter("verdict = 'quarantine'").drop("verdict")


def quality_score(
    extract: DataFrame, merchants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the share of valid rows and of passed rules, per month and overall (``'all'``)."""
    conditions = {
        f"broke_{name}": condition for name, condition in ACCEPTANCE_RULES.items()
    }
    monthly_counts = (
        _join_dimensions(extract, merchants, customers)
        .groupBy(month_start("transaction_timestamp").alias("month"))
        .agg(
            count("*").alias("checked_rows"),
            count_if(first_violated_rule(ACCEPTANCE_RULES).isNull()).alias(
                "clean_rows"
            ),
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    label = coalesce(month_label("month"), lit("unknown"))
    period_counts = monthly_counts.withColumn(
        "transaction_month", explode(array(label, lit("all")))
    )
    # Emit the overall row even when the extract is empty.
    overall_df = create_literal_df(
        extract.sparkSession, ["transaction_month"], [("all",)]
    )
    passed_flags = [(zeroifnull(F.sum(name)) == 0).cast("int") for name in conditions]
    return (
        period_counts.unionByName(overall_df, allowMissingColumns=True)
        .groupBy("transaction_month")
        .agg(
            zeroifnull(F.sum("checked_rows")).alias("checked_rows"),
            zeroifnull(F.sum("clean_rows")).alias("clean_rows"),
            sum(passed_flags).alias("rules_passed"),
        )
        .withColumn("clean_share", fraction("clean_rows", "checked_rows"))
        .withColumn("rule_share", col("rules_passed") / len(ACCEPTANCE_RULES))
    )


def check_value_plausibility(
    extract: DataFrame, year: int = REPORTING_YEAR
) -> DataFrame:
    """Run warning-only plausibility checks on an extract; no rows are rejected."""
    checks: Rules = {
        "outside_year": f"year(transaction_timestamp) IS DISTINCT FROM {year:d}",
        "wrong_fee": (
            f"(abs(processing_fee - (amount * {FEE_RATE} + {FEE_FIXED})) <= 0.005) IS NOT TRUE"
        ),
        "authentication_outcome": (
            "authentication_used = 1"
            " AND (authentication_result IN ('Successful', 'Failed')) IS NOT TRUE"
        ),
        **{name: f"({name} IN (0, 1)) IS NOT TRUE" for name in PAYMENT_FLAGS},
    }
    return (
        count_violations(extract, checks)
        .unionByName(count_duplicates(extract, "duplicate_row", PAYMENTS.columns))
        .withColumnRenamed("rule_name", "check_name")
    )
