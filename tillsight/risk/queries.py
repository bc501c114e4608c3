"""Entry points that run the risk jobs against a data directory.

Jobs write under ``target``, which defaults to a new directory in the shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.model import (
    ATTEMPTS,
    CUSTOMERS,
    INDUSTRY_LIMITS,
    MERCHANTS,
    PAYMENTS,
    REPORTING_YEAR,
)
from tillsight.plans.metrics import read_metrics
from tillsight.risk import (
    devices,
    expectations,
    fraud_model,
    policies,
    pricing,
    review,
    scoring,
    traffic,
)
from tillsight.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillsight.sources.sinks import write_table
from tillsight.sources.tables import read_table, read_tables, read_warehouse


def _read_distinct_attempts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and deduplicate attempts. Redelivered rows are exact duplicates."""
    return read_table(spark, data_dir, ATTEMPTS).select(*columns).distinct()


def attempt_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency and processing fee for each new attempt."""
    attempts = _read_distinct_attempts(
        spark, data_dir, "payment_id", "merchant_id", "amount"
    )
    return pricing.with_fee_and_currency(
        attempts, read_table(spark, data_dir, MERCHANTS)
    )


def attempt_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, device, country and merchant risk signals for each new attempt."""
    lookups = read_tables(spark, data_dir, MERCHANTS, CUSTOMERS, INDUSTRY_LIMITS)
    # Redelivered rows get identical signals, so deduplicate after projection, where it is cheapest.
    signals_df = scoring.with_signals(read_table(spark, data_dir, ATTEMPTS), *lookups)
    return signals_df.select("payment_id", *scoring.SIGNAL_COLUMNS).distinct()


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new attempt, count the customer's attempts in the trailing hour."""
    columns = ("payment_id", "customer_id", "transaction_timestamp")
    return scoring.with_velocity(_read_distinct_attempts(spark, data_dir, *columns))


def chronological_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new attempt a sequential reference number in timestamp order."""
    attempts = _read_distinct_attempts(
        spark, data_dir, "payment_id", "transaction_timestamp"
    )
    return scoring.with_reference_number(attempts)


def risk_scoring_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score all new attempts and write them with their signals and decisions."""
    lookups = read_tables(spark, data_dir, MERCHANTS, CUSTOMERS, INDUSTRY_LIMITS)
    with scratch_scope():
        attempts = materialize(
            _read_distinct_attempts(spark, data_dir, *ATTEMPTS.columns), "attempts"
        )
        scored_df = scoring.score_attempts(attempts, *lookups)
        stored_df = scoring.write_scored_payments(
            scored_df, target or new_scratch_path(spark, "scoring")
        )
    return stored_df.select(
        "payment_id", "velocity_1h", "risk_score", "decision", "authentication_required"
    )


def decision_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments whose decision, authentication or decline reason violates policy."""
    return scoring.find_policy_violations(read_table(spark, data_dir, PAYMENTS))


def expected_outcome_rates(
    spark: SparkSession, data_dir: str, incident: expectations.Incident | None = None
) -> DataFrame:
    """Compare each merchant's actual outcomes with those expected from its payment mix."""
    tables = read_tables(spark, data_dir, PAYMENTS, MERCHANTS, INDUSTRY_LIMITS)
    return expectations.expected_outcomes(*tables, incident)


def dispute_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each approved payment's dispute probability and flag outlier amounts."""
    tables = read_tables(spark, data_dir, PAYMENTS, MERCHANTS, CUSTOMERS)
    return expectations.dispute_probabilities(*tables)


def customer_chargeback_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's chargeback propensity, account age and email age."""
    return expectations.chargeback_propensity(read_table(spark, data_dir, CUSTOMERS))


def merchant_traffic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's actual share of traffic with its planned share."""
    return traffic.merchant_traffic_weights(
        *read_tables(spark, data_dir, MERCHANTS, PAYMENTS)
    )


def seasonal_baseline(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare each industry's daily attempts with its seasonal plan."""
    tables = read_tables(spark, data_dir, INDUSTRY_LIMITS, MERCHANTS, PAYMENTS)
    return traffic.seasonal_baseline(*tables, year)


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud prevented and legitimate business lost at each possible block threshold."""
    return policies.threshold_tradeoff(read_metrics(spark, data_dir))


def false_positive_monitor(
    spark: SparkSession, data_dir: str, threshold: int | None = None
) -> DataFrame:
    """Summarize the fraudulent and legitimate payments flagged by the risk controls each month."""
    return policies.false_positive_monitor(read_metrics(spark, data_dir), threshold)


def case_review_queue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the payments awaiting review, ranked by priority, with their signals and history."""
    target = target or new_scratch_path(spark, "review")
    with scratch_scope():
        queue = review.review_queue(read_warehouse(spark, data_dir))
        return write_table(queue, f"{target}/review_queue")


def risk_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how candidate step-up and blocking policies affect approvals, revenue and losses."""
    return policies.policy_impact(read_metrics(spark, data_dir))


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of customers linked by shared devices, with fraud metrics."""
    return devices.shared_device_groups(read_table(spark, data_dir, PAYMENTS))


def fraud_model_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = fraud_model.TRAINING_CUTOFF,
) -> DataFrame:
    """Train a fraud model on payments before ``cutoff`` and write probabilities for the rest."""
    target = target or new_scratch_path(spark, "fraud-model")
    return fraud_model.train_and_score(read_warehouse(spark, data_dir), target, cutoff)


def fraud_model_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backtest the model's fraud ranking against the rule-based score for each quarter."""
    target = target or new_scratch_path(spark, "fraud-backtest")
    return fraud_model.backtest(read_warehouse(spark, data_dir), target)
