"""Change point detection for drops in merchant approval rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number, sqrt

from tillsight.functions.ratios import fraction
from tillsight.plans.metrics import Metrics

# A drop of this many standard errors rarely occurs by chance, even when testing a full year of days.
INCIDENT_Z_THRESHOLD = 4.0


def incident_onsets(
    metrics: Metrics,
    split_date: date | None = None,
    min_before: int = 30,
    min_after: int = 10,
    z_threshold: float = INCIDENT_Z_THRESHOLD,
) -> DataFrame:
    """Find the onset date that maximises each merchant's approval shortfall versus its overall rate.

    Every date with payments is a candidate, or only ``split_date`` if given. ``is_incident`` is
    true when the before and after rates differ by at least ``z_threshold`` standard errors.
    """
    count_cols = ["total_attempts", "approved_payments", "authentication_failures"]
    daily_counts = metrics.sums(["merchant_id", "transaction_date"], count_cols)
    # Each window partition has one row per day, so high-volume merchants do not cause skew.
    merchant_window = Window.partitionBy("merchant_id").orderBy("transaction_date")
    frames = {
        "before": merchant_window.rowsBetween(Window.unboundedPreceding, -1),
        "whole": merchant_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    candidates = daily_counts.select(
        "merchant_id",
        col("transaction_date").alias("onset_date"),
        lag("transaction_date").over(merchant_window).alias("eve"),
        *[
            F.sum(c).over(frame).alias(f"{prefix}_{c}")
            for prefix, frame in frames.items()
            for c in count_cols
        ],
    )
    if split_date:
        candidates = candidates.filter(
            (col("eve") < split_date) & (col("onset_date") >= split_date)
        )
        candidates = candidates.withColumn("onset_date", lit(split_date))

    # The names `before` and `after` become output column suffixes via `__name__`.
    def before(name: str) -> Column:
        return col(f"before_{name}")

    def after(name: str) -> Column:
        return col(f"whole_{name}") - before(name)

    attempts, approved = (
        col(f"whole_{name}").cast("decimal(18,0)") for name in count_cols[:2]
    )
    attempts_before = before("total_attempts")
    attempts_after = after("total_attempts")
    # Scaling the shortfall by total attempts makes it an integer, so ties compare exactly.
    scaled_shortfall = attempts_after * approved - after("approved_payments") * attempts
    shortfall = fraction(scaled_shortfall, attempts)
    rate = fraction(approved, attempts)
    standard_error = sqrt(
        rate * (1 - rate) * fraction(attempts_before, attempts) * attempts_after
    )
    rank_window = Window.partitionBy("merchant_id").orderBy(
        scaled_shortfall.desc(), "onset_date"
    )
    rate_numerators = {
        "approval": "approved_payments",
        "authentication_failure": "authentication_failures",
    }
    return (
        candidates.filter(
            (attempts_before >= min_before)
            & (attempts_after >= min_after)
            & (scaled_shortfall > 0)
        )
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(
            "merchant_id",
            "onset_date",
            shortfall.alias("approval_shortfall"),
            attempts_before.alias("attempts_before"),
            attempts_after.alias("attempts_after"),
            *[
                fraction(period(numerator), period("total_attempts")).alias(
                    f"{name}_rate_{period.__name__}"
                )
                for name, numerator in rate_numerators.items()
                for period in (before, after)
            ],
            (shortfall >= z_threshold * standard_error).alias("is_incident"),
        )
    )
