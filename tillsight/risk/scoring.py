"""Rule-based risk policy: signals, scores and decisions for payment attempts."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    expr,
    format_string,
    least,
    lit,
    month,
    to_date,
    when,
    zeroifnull,
)

from tillsight.functions.flags import first_matching_label, flag, lookup
from tillsight.model import DECLINE_SOURCES, HIGH_VELOCITY_THRESHOLD
from tillsight.operators.joins import join_lookups
from tillsight.operators.ordering import with_row_number
from tillsight.operators.trailing import with_trailing_count
from tillsight.plans.enrichment import join_merchants_and_customers
from tillsight.quality.rules import (
    count_duplicates,
    count_violations,
    require_no_violations,
)
from tillsight.sources.scratch import materialize
from tillsight.sources.sinks import write_table

VELOCITY_WINDOW = timedelta(hours=1)
NEW_CUSTOMER_DAYS = 90
# Amounts above this fraction of the industry's maximum amount are flagged as high.
HIGH_AMOUNT_SHARE = Decimal("0.65")

# Scorecard: base points, plus points for the merchant's risk category and for each signal.
BASE_POINTS = 5
RISK_CATEGORY_POINTS = {"Low": 0, "Medium": 8, "High": 16}
SIGNAL_POINTS = {
    "is_new_device = 1": 15,
    "is_new_customer = 1": 8,
    "is_cross_border = 1": 7,
    "country_mismatch_flag = 1": 20,
    f"velocity_1h >= {HIGH_VELOCITY_THRESHOLD}": 18,
    "historical_chargebacks > 0": 12,
    "high_amount_flag = 1": 8,
    "high_risk_industry_flag = 1": 5,
    "high_risk_industry_flag = 1 AND october_flag = 1": 5,
}
MAX_SCORE = 100

# Minimum scores at which an attempt requires authentication, goes to review, or is blocked.
AUTHENTICATION_THRESHOLD = 30
REVIEW_THRESHOLD = 60
BLOCK_THRESHOLD = 80

SIGNAL_COLUMNS = (
    "customer_age_days",
    "is_new_customer",
    "is_new_device",
    "is_cross_border",
    "country_mismatch_flag",
    "high_amount_flag",
    "high_risk_industry_flag",
    "october_flag",
    "risk_category_points",
)
_MERCHANT_ATTRIBUTES = (
    "merchant_country",
    "risk_category",
    "max_amount",
    "is_high_risk",
)


def with_velocity(attempts: DataFrame) -> DataFrame:
    """Add ``velocity_1h``, the customer's trailing-hour attempt count, to deduplicated attempts."""
    return with_trailing_count(
        attempts,
        "customer_id",
        "transaction_timestamp",
        "payment_id",
        VELOCITY_WINDOW,
        "velocity_1h",
    )


def with_reference_number(attempts: DataFrame) -> DataFrame:
    """Number deduplicated attempts consecutively in timestamp order, with nulls last."""
    sort_order = [asc_nulls_last("transaction_timestamp"), "payment_id"]
    return with_row_number(attempts, sort_order, "sequence_number").withColumn(
        "reference_id", format_string("P%07d", "sequence_number")
    )


def with_signals(
    attempts: DataFrame, merchants: DataFrame, customers: DataFrame, limits: DataFrame
) -> DataFrame:
    """Add ``SIGNAL_COLUMNS``. A flag is 0 when a missing input makes its condition null."""
    account_age_days = datediff(to_date("transaction_timestamp"), "account_created_at")
    issuer_country = col("issuer_country")
    billing_country = col("billing_country")
    signals = {
        "customer_age_days": account_age_days,
        "is_new_customer": flag(
            (account_age_days <= NEW_CUSTOMER_DAYS) | (col("historical_orders") == 0)
        ),
        "is_new_device": flag(col("device_id") != col("usual_device_id")),
        "is_cross_border": flag(issuer_country != col("merchant_country")),
        "country_mismatch_flag": flag(
            (issuer_country != billing_country) | (col("ip_country") != billing_country)
        ),
        "high_amount_flag": flag(col("amount") > col("max_amount") * HIGH_AMOUNT_SHARE),
        "high_risk_industry_flag": flag(col("is_high_risk") == 1),
        "october_flag": flag(month("transaction_timestamp") == 10),
        "risk_category_points": lookup("risk_category", RISK_CATEGORY_POINTS),
    }
    merchant_limits = join_lookups(
        merchants, {"industry": limits}, "left", spread_by="merchant_id"
    )
    # Materialize so that the planner uses the actual size to decide whether to broadcast.
    merchant_limits = materialize(
        merchant_limits.select("merchant_id", *_MERCHANT_ATTRIBUTES), "merchant-limits"
    )
    return join_merchants_and_customers(
        attempts, merchant_limits, customers, "left"
    ).withColumns(signals)


def risk_score() -> Column:
    """Return the scorecard total, capped at ``MAX_SCORE``. Requires signal and velocity columns."""
    signal_scores = [
        expr(f"if({condition}, {points}, 0)")
        for condition, points in SIGNAL_POINTS.items()
    ]
    total = sum(signal_scores, start=BASE_POINTS + zeroifnull("risk_category_points"))
    return least(total, lit(MAX_SCORE))


def decision() -> Column:
    """Map ``risk_score`` to a Block, Review or Approve decision."""
    score = col("risk_score")
    return first_matching_label(
        {"Block": score >= BLOCK_THRESHOLD, "Review": score >= REVIEW_THRESHOLD},
        "Approve",
    )


def needs_authentication() -> Column:
    """Return whether an attempt requires authentication.

    Bank transfers are exempt, as the bank authenticates them itself.
    """
    return (col("risk_score") >= AUTHENTICATION_THRESHOLD) & (
        col("payment_method") != "Bank Transfer"
    )


def score_attempts(
    attempts: DataFrame, merchants: DataFrame, customers: DataFrame, limits: DataFrame
) -> DataFrame:
    """Add signals, velocity, score, decision and authentication flag to deduplicated attempts."""
    # with_velocity sorts and materializes its input, so pass only the three columns it needs.
    timeline = attempts.select("payment_id", "customer_id", "transaction_timestamp")
    velocities = with_velocity(timeline).select("payment_id", "velocity_1h")
    signals_df = with_signals(attempts, merchants, customers, limits).join(
        velocities, "payment_id"
    )
    return signals_df.withColumn("risk_score", risk_score()).select(
        *attempts.columns,
        *SIGNAL_COLUMNS,
        "velocity_1h",
        "risk_score",
        decision().alias("decision"),
        flag(needs_authentication()).alias("authentication_required"),
    )


def write_scored_payments(scored_df: DataFrame, target: str) -> DataFrame:
    """Write scored attempts, then raise on duplicate IDs or null or out-of-range scores."""
    stored_df = write_table(scored_df, f"{target}/scored_payments")
    range_rules = {"risk_score": f"(risk_score BETWEEN 0 AND {MAX_SCORE}) IS NOT TRUE"}
    duplicate_counts = count_duplicates(stored_df, "duplicate_id", ["payment_id"])
    require_no_violations(
        count_violations(stored_df, range_rules).unionByName(duplicate_counts),
        "scoring",
    )
    return stored_df


def find_policy_violations(payments: DataFrame) -> DataFrame:
    """Return payments whose handling violates the policy for their recorded score and signals."""
    expected_reason = first_matching_label(
        {
            "Not Applicable": col("authorisation_status") != "Declined",
            "Risk Block": col("decision") == "Block",
            "Authentication Failed": col("authentication_result") == "Failed",
            "Velocity Limit": col("velocity_1h") >= HIGH_VELOCITY_THRESHOLD,
        },
        otherwise="Issuer Decline",
    )
    # Normalize issuer decline reasons, since the policy cannot predict which one is returned.
    is_issuer_decline = col("decline_reason").isin(*DECLINE_SOURCES["Issuer"])
    actual_reason = when(is_issuer_decline, "Issuer Decline").otherwise(
        col("decline_reason")
    )
    authentication_skipped = needs_authentication() & (col("authentication_used") != 1)
    return payments.select(
        "payment_id",
        "decision",
        decision().alias("expected_decision"),
        "decline_reason",
        expected_reason.alias("expected_reason"),
        (col("decision") != decision()).alias("wrong_decision"),
        (actual_reason != expected_reason).alias("wrong_reason"),
        authentication_skipped.alias("authentication_skipped"),
    ).filter("wrong_decision OR wrong_reason OR authentication_skipped")
