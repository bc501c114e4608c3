"""Rule-based payment outcome probabilities, used as a baseline for actual outcomes.

The formulas use decimal arithmetic, so their sums do not depend on how rows are partitioned.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    lit,
    to_date,
    when,
    zeroifnull,
)

from tillsight.errors import DataQualityError
from tillsight.functions.flags import flag, is_authorised, is_fraud
from tillsight.model import HIGH_VELOCITY_THRESHOLD, REPORTING_YEAR
from tillsight.operators.joins import join_lookups
from tillsight.operators.quantiles import exact_quantiles
from tillsight.plans.enrichment import join_merchants_and_customers
from tillsight.sources.scratch import materialize


@dataclass(frozen=True)
class LinearProbability:
    """A linear probability model: a base rate plus weighted SQL terms, clamped to a range.

    Each term is an integer expression or a boolean cast to 0 or 1. Null terms count as 0.
    """

    base: float
    weights: dict[str, float]
    lowest: float
    highest: float

    def column(self) -> Column:
        terms = [
            f"{weight} * zeroifnull(bigint({term}))"
            for term, weight in self.weights.items()
        ]
        sum_sql = " + ".join([str(self.base), *terms])
        clamped_sql = f"least(greatest({sum_sql}, {self.lowest}), {self.highest})"
        return expr(f"CAST({clamped_sql} AS DECIMAL(9, 6))")

    def plus(self, weights: dict[str, float]) -> "LinearProbability":
        """Return a copy of the model with additional weighted terms."""
        return LinearProbability(
            self.base, self.weights | weights, self.lowest, self.highest
        )


# The planning assumptions for each outcome.
AUTHENTICATION_SUCCESS = LinearProbability(
    base=0.97,
    weights={
        "is_new_device = 1": -0.10,
        "country_mismatch_flag = 1": -0.16,
        "greatest(risk_score, 40) - 40": -0.003,
        "in_incident": -0.30,
    },
    lowest=0.25,
    highest=0.99,
)
APPROVAL = LinearProbability(
    base=0.975,
    weights={
        "risk_score": -0.002,
        "authentication_result = 'Failed'": -0.48,
        "authentication_result = 'Successful'": 0.02,
        "in_incident": -0.12,
    },
    lowest=0.03,
    highest=0.995,
)
FRAUD = LinearProbability(
    base=0.001,
    weights={
        "risk_score": 0.0001,
        "is_new_device = 1": 0.003,
        "country_mismatch_flag = 1": 0.006,
        f"velocity_1h >= {HIGH_VELOCITY_THRESHOLD}": 0.005,
    },
    lowest=0,
    highest=0.20,
)
FRAUD_IN_HIGH_RISK_INDUSTRY = FRAUD.plus(
    {"true": 0.002, "month(transaction_timestamp) = 10": 0.02}
)
DISPUTE = LinearProbability(
    base=0.006,
    weights={
        "confirmed_fraud = 1": 0.35,
        "industry IN ('Travel', 'Ticketing')": 0.012,
        "is_cross_border = 1": 0.008,
        "historical_chargebacks > 0": 0.025,
        "unusually_high_amount": 0.015,
    },
    lowest=0,
    highest=0.80,
)
CHARGEBACK_PROBABILITY = "least(0.01 + 0.0005 * historical_orders, 0.08)"
# An amount is unusually high above this multiple of its industry's median.
UNUSUAL_MULTIPLIER = 3


@dataclass(frozen=True)
class Incident:
    """A known checkout incident that lowers a merchant's expected authentications and approvals."""

    merchant_id: str
    since: date

    @classmethod
    def parse(cls, text: str) -> "Incident":
        """Parse an incident from a ``MERCHANT_ID:YYYY-MM-DD`` string."""
        merchant_id, _, start_date = text.rpartition(":")
        return cls(merchant_id, date.fromisoformat(start_date))

    def covers(self) -> Column:
        """Return a predicate matching the merchant's payments on or after the start date."""
        has_started = to_date("transaction_timestamp") >= self.since
        return (col("merchant_id") == self.merchant_id) & has_started


def expected_outcomes(
    payments: DataFrame,
    merchants: DataFrame,
    limits: DataFrame,
    incident: Incident | None = None,
) -> DataFrame:
    """Compute expected and actual authentication, approval and fraud counts per merchant.

    A gap between the two suggests a factor that the payments' risk signals do not capture.
    """
    challenged = col("authentication_used") == 1
    authenticated = challenged & (col("authentication_result") == "Successful")
    approved = col("authorisation_status") == "Approved"

    def sum_probabilities(model: LinearProbability, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, model.column()))).cast("double")

    # Compute both standard and high-risk expected fraud so the merchant join follows aggregation.
    totals = (
        payments.withColumn(
            "in_incident", incident.covers() if incident else lit(False)
        )
        .groupBy("merchant_id")
        .agg(
            sum_probabilities(AUTHENTICATION_SUCCESS, challenged).alias(
                "expected_authenticated"
            ),
            count_if(authenticated).alias("actual_authenticated"),
            sum_probabilities(APPROVAL, col("decision") != "Block").alias(
                "expected_approved"
            ),
            count_if(approved).alias("actual_approved"),
            sum_probabilities(FRAUD, approved).alias("expected_fraud"),
            count_if(approved & is_fraud()).alias("actual_fraud"),
            sum_probabilities(FRAUD_IN_HIGH_RISK_INDUSTRY, approved).alias(
                "if_high_risk"
            ),
        )
    )
    expected_fraud = expr("if(is_high_risk = 1, if_high_risk, expected_fraud)")
    return (
        totals.join(merchants.join(limits, "industry"), "merchant_id", "left")
        .withColumn("expected_fraud", expected_fraud)
        .select(*totals.columns)
        .drop("if_high_risk")
    )


def dispute_probabilities(
    payments: DataFrame, merchants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each authorised payment's dispute probability. Raise if none are authorised."""
    authorised = payments.filter(is_authorised())
    if authorised.isEmpty():
        raise DataQualityError("no payment is approved, so none can be disputed")

    industries = merchants.select("merchant_id", "industry")
    with_industry = join_lookups(authorised, {"merchant_id": industries}, "inner")
    medians = exact_quantiles(
        with_industry, ["industry"], "amount", {"industry_median": 0.5}
    )
    chargeback_history = customers.select("customer_id", "historical_chargebacks")
    chargeback_history = chargeback_history.filter("historical_chargebacks > 0")
    enriched = join_merchants_and_customers(
        authorised, industries, chargeback_history, "left"
    )
    enriched = join_lookups(
        enriched, {"industry": materialize(medians, "industry-medians")}, "left"
    )

    # The median of two-decimal amounts has at most three decimals, so the comparison is exact.
    is_outlier = (
        col("amount")
        > col("industry_median").cast("decimal(16,3)") * UNUSUAL_MULTIPLIER
    )
    return enriched.withColumn("unusually_high_amount", flag(is_outlier)).select(
        "payment_id",
        "industry",
        "amount",
        "industry_median",
        "unusually_high_amount",
        DISPUTE.column().cast("double").alias("dispute_probability"),
    )


def chargeback_propensity(
    customers: DataFrame, as_of: date = date(REPORTING_YEAR, 12, 31)
) -> DataFrame:
    """Compute each customer's chargeback probability.

    A negative ``email_lead_days`` (an email newer than the account) is a risk signal.
    """
    account_age = datediff(lit(as_of), "account_created_at")
    return customers.select(
        "customer_id",
        account_age.alias("account_age_days"),
        (col("email_age_days").cast("bigint") - account_age).alias("email_lead_days"),
        expr(CHARGEBACK_PROBABILITY).cast("double").alias("chargeback_probability"),
        (col("historical_chargebacks") > 0).alias("has_chargebacks"),
    )
