"""Estimate the fraud losses avoided and legitimate revenue lost under stricter risk controls."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
    year,
)

from tillsight.functions.flags import sum_if
from tillsight.functions.money import cast_money_total, money_sum
from tillsight.functions.ratios import fraction
from tillsight.plans.metrics import Metrics
from tillsight.risk.scoring import AUTHENTICATION_THRESHOLD, MAX_SCORE, REVIEW_THRESHOLD


class Policy(NamedTuple):
    """A rule to challenge or block payments matching a SQL condition on ``POLICY_DIMENSIONS``."""

    name: str
    action: Literal["step_up", "block"]
    condition: str


POLICY_DIMENSIONS = (
    "country_mismatch",
    "new_device",
    "high_velocity",
    "new_customer",
    "risk_score",
    "payment_method",
)
_SIGNAL_COUNT = "int(country_mismatch) + int(new_device) + int(high_velocity)"
CANDIDATE_POLICIES = (
    Policy("step_up_on_three_signals", "step_up", f"{_SIGNAL_COUNT} = 3"),
    Policy("step_up_on_two_signals", "step_up", f"{_SIGNAL_COUNT} >= 2"),
    Policy("step_up_on_any_signal", "step_up", f"{_SIGNAL_COUNT} >= 1"),
    Policy("step_up_new_customers", "step_up", "new_customer"),
    Policy(
        "enforce_authentication_rule",
        "step_up",
        f"risk_score >= {AUTHENTICATION_THRESHOLD}",
    ),
    Policy("block_on_three_signals", "block", f"{_SIGNAL_COUNT} = 3"),
    Policy("block_instead_of_review", "block", f"risk_score >= {REVIEW_THRESHOLD}"),
)

_REVENUE_METRIC = "gross_processing_revenue"
_OUTCOME_METRICS = [
    "total_attempts",
    "approved_payments",
    "approved_fraud_losses",
    _REVENUE_METRIC,
]


def threshold_tradeoff(metrics: Metrics) -> DataFrame:
    """Simulate blocking approved payments at or above each risk score threshold from 0 to 100.

    Payments are pre-aggregated by score, so only the aggregates are exploded across thresholds.
    """
    score_totals = metrics.sums(
        ["currency", "risk_score", "fraudulent"], _OUTCOME_METRICS
    )
    blocked = col("risk_score") >= col("threshold")
    fraud = col("fraudulent")
    true_positives = sum_if(blocked & fraud, "approved_payments")
    false_positives = sum_if(blocked & ~fraud, "approved_payments")
    still_approved = sum_if(~blocked, "approved_payments")
    return (
        score_totals.withColumn("threshold", explode(sequence(lit(0), lit(MAX_SCORE))))
        .groupBy("currency", "threshold")
        .agg(
            true_positives.alias("fraud_caught"),
            cast_money_total(sum_if(blocked, "approved_fraud_losses")).alias(
                "fraud_loss_avoided"
            ),
            false_positives.alias("good_blocked"),
            cast_money_total(sum_if(blocked & ~fraud, _REVENUE_METRIC)).alias(
                "good_revenue_lost"
            ),
            fraction(true_positives, sum_if(fraud, "approved_payments")).alias(
                "fraud_recall"
            ),
            fraction(false_positives, sum_if(~fraud, "approved_payments")).alias(
                "false_positive_rate"
            ),
            fraction(still_approved, F.sum("total_attempts")).alias(
                "approval_rate_after"
            ),
        )
    )


def false_positive_monitor(metrics: Metrics, threshold: int | None = None) -> DataFrame:
    """Report the fraud recall and false positives of the risk controls by month and currency.

    A payment is flagged if it was sent to review or blocked or, when ``threshold`` is given, if its
    score is at or above it. Fraud labels are only available for approved payments.
    """
    flag_source_col = "decision" if threshold is None else "risk_score"
    reviewed_or_blocked = col("decision").isin("Review", "Block")
    flagged = (
        reviewed_or_blocked if threshold is None else col("risk_score") >= threshold
    )
    fraud = col("fraudulent")

    def count_approved(condition: Column) -> Column:
        return sum_if(condition, "approved_payments")

    approval_rate = fraction(F.sum("approved_payments"), F.sum("total_attempts"))
    unflagged_approval_rate = fraction(
        count_approved(~flagged), sum_if(~flagged, "total_attempts")
    )
    monthly_metrics = (
        metrics.sums(
            ["transaction_month", "currency", flag_source_col, "fraudulent"],
            _OUTCOME_METRICS,
        )
        .groupBy("transaction_month", "currency")
        .agg(
            F.sum("total_attempts").alias("total_attempts"),
            sum_if(flagged, "total_attempts").alias("flagged_payments"),
            count_approved(flagged & fraud).alias("true_positives"),
            count_approved(~flagged & fraud).alias("missed_frauds"),
            count_approved(flagged & ~fraud).alias("false_positives"),
            cast_money_total(sum_if(flagged, "approved_fraud_losses")).alias(
                "flagged_fraud_losses"
            ),
            cast_money_total(sum_if(flagged & ~fraud, _REVENUE_METRIC)).alias(
                "false_positive_revenue"
            ),
            fraction(count_approved(flagged & fraud), count_approved(fraud)).alias(
                "fraud_recall"
            ),
            fraction(count_approved(flagged & ~fraud), count_approved(~fraud)).alias(
                "false_positive_rate"
            ),
            (approval_rate - unflagged_approval_rate).alias("approval_impact"),
        )
    )
    month = col("transaction_month").cast("date")
    month_window = Window.partitionBy("currency").orderBy(
        12 * year(month) + F.month(month)
    )
    previous_month_rate = F.max("false_positive_rate").over(
        month_window.rangeBetween(-1, -1)
    )
    return monthly_metrics.withColumn(
        "false_positive_drift", col("false_positive_rate") - previous_month_rate
    )


def policy_impact(
    metrics: Metrics, policies: Sequence[Policy] = CANDIDATE_POLICIES
) -> DataFrame:
    """Simulate each policy on historical payments, per currency.

    A block policy rejects every matching approved payment. A step-up policy challenges matching
    payments that were approved without authentication, excluding bank transfers. Legitimate
    customers are assumed to fail at the observed authentication failure rate of matching payments
    (``stop_rate``), falling back to the overall rate if none were challenged. The failure rate of
    fraudsters is unknown, so avoided losses are a range: the lower bound assumes they fail at the
    same rate, and the upper bound assumes they always fail.
    """
    segment_totals = metrics.sums(
        ["currency", "fraudulent", "authentication_used", *POLICY_DIMENSIONS],
        [*_OUTCOME_METRICS, "authentication_failures"],
    )
    policy_structs = [
        struct(
            lit(policy.name).alias("policy"),
            lit(policy.action).alias("action"),
            expr(policy.condition).alias("covered"),
        )
        for policy in policies
    ]
    is_block = col("action") == "block"
    covered = col("covered")
    fraud = col("fraudulent")
    challenged = col("authentication_used") == 1
    affected = covered & (
        is_block | (~challenged & (col("payment_method") != "Bank Transfer"))
    )
    exposure = (
        segment_totals.select("*", inline(array(*policy_structs)))
        .groupBy("policy", "action", "currency")
        .agg(
            F.sum("total_attempts").alias("total_attempts"),
            F.sum("approved_payments").alias("approved"),
            money_sum("approved_fraud_losses").alias("fraud_losses"),
            sum_if(affected & ~fraud, "approved_payments").alias("good_affected"),
            sum_if(affected & fraud, "approved_payments").alias("fraud_affected"),
            cast_money_total(sum_if(affected & ~fraud, _REVENUE_METRIC)).alias(
                "revenue_at_stake"
            ),
            cast_money_total(sum_if(affected, "approved_fraud_losses")).alias(
                "losses_at_stake"
            ),
            sum_if(challenged & covered, "total_attempts").alias("covered_challenges"),
            sum_if(challenged & covered, "authentication_failures").alias(
                "covered_failures"
            ),
            sum_if(challenged, "total_attempts").alias("all_challenges"),
            sum_if(challenged, "authentication_failures").alias("all_failures"),
        )
    )

    def compute_failure_rate(scope: str) -> Column:
        policy_window = Window.partitionBy("policy")
        failures = F.sum(f"{scope}_failures")
        challenges = F.sum(f"{scope}_challenges")
        return fraction(failures.over(policy_window), challenges.over(policy_window))

    failure_rate = coalesce(
        compute_failure_rate("covered"), compute_failure_rate("all"), lit(0.0)
    )
    stop_rate = col("stop_rate")
    approvals_lost = (col("good_affected") + col("fraud_affected")) * stop_rate
    revenue_lost = cast_money_total(col("revenue_at_stake") * stop_rate)
    max_loss_avoided = col("losses_at_stake")
    min_loss_avoided = cast_money_total(max_loss_avoided * stop_rate)
    return exposure.withColumn(
        "stop_rate", when(is_block, 1.0).otherwise(failure_rate)
    ).select(
        "policy",
        "action",
        "currency",
        "total_attempts",
        "good_affected",
        "fraud_affected",
        "stop_rate",
        fraction("approved", "total_attempts").alias("approval_rate_before"),
        fraction(col("approved") - approvals_lost, "total_attempts").alias(
            "approval_rate_after"
        ),
        revenue_lost.alias("good_revenue_lost"),
        "fraud_losses",
        min_loss_avoided.alias("fraud_loss_avoided_low"),
        max_loss_avoided.alias("fraud_loss_avoided_high"),
        cast_money_total(min_loss_avoided - revenue_lost).alias("net_benefit_low"),
        cast_money_total(max_loss_avoided - revenue_lost).alias("net_benefit_high"),
    )
