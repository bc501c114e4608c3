"""Actual versus planned traffic, by merchant and by day of the year."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    month,
    next_day,
    sequence,
    size,
    sqrt,
    to_date,
    weekday,
    when,
)

from tillsight.functions.ratios import fraction
from tillsight.model import REPORTING_YEAR

# Seasonal plan: monthly weights (January to December) and multipliers for specific days.
MONTH_WEIGHTS = (0.82, 0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.08, 1.00, 1.08, 1.35, 1.45)
SEASONAL_FACTORS = {
    "industry = 'Travel' AND month BETWEEN 6 AND 8": 1.60,
    "industry IN ('Gaming', 'Digital Products') AND month >= 11": 1.35,
    "industry = 'Ticketing' AND month BETWEEN 5 AND 8": 1.35,
    "industry = 'Food Delivery' AND weekend": 1.30,
    "industry = 'Gaming' AND weekend": 1.15,
    "black_friday": 4.00,
}


def merchant_traffic_weights(merchants: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each merchant's planned and actual share of attempts.

    The planned share is proportional to the square root of expected monthly volume.
    """
    planned_weight = sqrt(greatest("expected_monthly_volume", lit(0)))
    attempt_counts = payments.groupBy("merchant_id").agg(count("*").alias("attempts"))
    total_weight = merchants.select(F.sum(planned_weight)).scalar()
    traffic = merchants.join(attempt_counts, "merchant_id", "left").fillna(
        0, "attempts"
    )
    total_attempts = traffic.select(F.sum("attempts")).scalar()
    return traffic.select(
        "merchant_id",
        fraction(planned_weight, total_weight).alias("planned_share"),
        "attempts",
        fraction("attempts", total_attempts).alias("actual_share"),
    )


def seasonal_plan(industries: DataFrame, year: int = REPORTING_YEAR) -> DataFrame:
    """Return the exact planned ``day_weight`` per industry and ``calendar_date`` in ``year``."""
    days = explode(sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31))))
    # The day after the fourth Thursday of November.
    black_friday = next_day(lit(date(year, 11, 22)), "Fri")
    calendar = industries.select("industry", days.alias("calendar_date")).withColumns(
        {
            "month": month("calendar_date"),
            "weekend": weekday("calendar_date") >= 5,
            "black_friday": col("calendar_date") == black_friday,
        }
    )

    def to_decimal_literal(value: float) -> Column:
        return lit(Decimal(f"{value:.2f}"))

    weight = element_at(array(*map(to_decimal_literal, MONTH_WEIGHTS)), col("month"))
    for condition, factor in SEASONAL_FACTORS.items():
        weight = weight * when(expr(condition), to_decimal_literal(factor)).otherwise(
            to_decimal_literal(1)
        )
    return calendar.select(
        "industry", "calendar_date", weight.cast("decimal(12,8)").alias("day_weight")
    )


def seasonal_baseline(
    industries: DataFrame,
    merchants: DataFrame,
    payments: DataFrame,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Compare each industry's daily attempts with its seasonal plan.

    ``pace_date`` is the date on which the plan reaches the actual year-to-date share of attempts,
    so it is later than ``calendar_date`` when the industry is ahead of plan.
    """
    start, end = (
        lit(date(boundary_year, 1, 1)).cast("timestamp_ntz")
        for boundary_year in (year, year + 1)
    )
    timestamp = col("transaction_timestamp")
    daily_attempts = (
        payments.filter((timestamp >= start) & (timestamp < end))
        .groupBy("merchant_id", to_date(timestamp).alias("calendar_date"))
        .count()
        .join(merchants, "merchant_id")
        .groupBy("industry", "calendar_date")
        .agg(F.sum("count").alias("attempts"))
    )

    year_window = Window.partitionBy("industry")
    ytd_window = year_window.orderBy("calendar_date")
    cumulative_df = (
        seasonal_plan(industries, year)
        .join(daily_attempts, ["industry", "calendar_date"], "left")
        .fillna(0, "attempts")
        .withColumns(
            {
                "cumulative_weight": F.sum("day_weight")
                .over(ytd_window)
                .cast("decimal(15,8)"),
                "year_weight": F.sum("day_weight")
                .over(year_window)
                .cast("decimal(15,8)"),
                "attempts_so_far": F.sum("attempts").over(ytd_window),
                "year_attempts": F.sum("attempts").over(year_window),
            }
        )
        .withColumn("curve", collect_list("cumulative_weight").over(year_window))
    )
    # Cross-multiply to compare the planned and actual shares without rounding.
    scaled_ytd_attempts = col("attempts_so_far") * col("year_weight")
    pace_offset_days = size(
        F.filter(
            "curve", lambda weight: weight * col("year_attempts") < scaled_ytd_attempts
        )
    )
    pace_date = date_add(lit(date(year, 1, 1)), pace_offset_days)
    expected_attempts = fraction(
        col("year_attempts") * col("day_weight"), "year_weight"
    )
    return cumulative_df.select(
        "industry",
        "calendar_date",
        col("day_weight").cast("double"),
        col("cumulative_weight").cast("double"),
        "attempts",
        expected_attempts.alias("expected_attempts"),
        when(col("year_attempts") > 0, pace_date).alias("pace_date"),
    )
