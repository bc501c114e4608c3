"""Approximate dashboard metrics from mergeable sketches, whose size is independent of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tillsight.functions.flags import is_authorised
from tillsight.functions.periods import month_label, month_start
from tillsight.operators.joins import join_lookups

AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _with_industry(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    industries = merchants.select("merchant_id", "industry")
    return join_lookups(payments, {"merchant_id": industries}, "inner")


def amount_quantiles(
    payments: DataFrame, merchants: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate quantiles of approved amounts by industry and currency.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("amount", list(AMOUNT_QUANTILES.values()), accuracy)
    return (
        _with_industry(payments.filter(is_authorised()), merchants)
        .groupBy("industry", "currency")
        .agg(
            count("*").alias("payments"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(AMOUNT_QUANTILES)
            ],
        )
    )


def active_customers(
    payments: DataFrame, merchants: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct customers and devices by month and industry; nulls mark subtotals.

    Each payment updates one pair of HyperLogLog sketches, which are merged to compute the totals.
    Each sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    group_cols = ["transaction_month", "industry"]
    id_cols = {"customers": "customer_id", "devices": "device_id"}
    hashed = payments.select(
        "payment_id",
        "merchant_id",
        month_start("transaction_timestamp").alias("transaction_month"),
        # Hash the IDs to reduce shuffle size and because sketches ignore empty strings.
        *[xxhash64(column).alias(name) for name, column in id_cols.items()],
    )
    sketches = (
        _with_industry(hashed, merchants)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("total_attempts"),
            *[hll_sketch_agg(name, precision).alias(name) for name in id_cols],
        )
    )
    return (
        sketches.cube(*group_cols)
        .agg(
            F.sum("total_attempts").alias("total_attempts"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols],
        )
        .withColumn("transaction_month", month_label("transaction_month"))
    )
