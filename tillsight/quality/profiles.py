"""Data profiling for inspecting a table before downstream use."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
)

from tillsight.functions.flags import lookup
from tillsight.functions.money import money_sum
from tillsight.functions.periods import month_label, month_start
from tillsight.functions.ratios import fraction
from tillsight.operators.quantiles import exact_quantiles
from tillsight.operators.reshape import union_all

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return one row per column with its type and its null, empty and overlong value counts."""

    def profile_column(position: int, name: str, dtype: str) -> Column:
        stats = {
            "column_name": repr(name),
            "column_position": position,
            "data_type": repr(dtype),
            "row_count": "count(*)",
            "null_count": f"count(*) - count(`{name}`)",
            "empty_count": "bigint(NULL)",
            "max_length": "int(NULL)",
            "overlong_count": "bigint(NULL)",
        }
        if dtype == "string":
            stats["empty_count"] = f"count_if(`{name}` = '')"
            stats["max_length"] = f"max(length(`{name}`))"
            if name in max_lengths:
                stats["overlong_count"] = (
                    f"count_if(length(`{name}`) > {max_lengths[name]})"
                )
        return struct(*[F.expr(f"{expr} AS {alias}") for alias, expr in stats.items()])

    column_stats = [
        profile_column(position, *field) for position, field in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def category_frequencies(
    df: DataFrame, categories: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return the frequency of each value in the given columns, and whether it is documented."""
    documented_values = lookup(
        "column_name", {name: list(values) for name, values in categories.items()}
    )
    return (
        df.unpivot([], list(categories), "column_name", "category_value")
        .groupBy("column_name", "category_value")
        .agg(count("*").alias("row_count"))
        .withColumn("row_share", fraction("row_count", df.select(count("*")).scalar()))
        .withColumn(
            "is_documented",
            coalesce(
                array_contains(documented_values, col("category_value")), lit(False)
            ),
        )
    )


def numeric_profile(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of every column."""

    def compute_summary_stats(df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                count(name).alias("value_count"),
                fraction(F.sum(name), count(name)).alias("mean_value"),
                stddev_samp(name).alias("std_value"),
                F.min(name).cast("double").alias("min_value"),
                F.max(name).cast("double").alias("max_value"),
            )
            for name in df.columns
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    unpivoted_dfs = [df.unpivot([], df.columns, "column_name", "value") for df in dfs]
    quartiles = exact_quantiles(
        union_all(unpivoted_dfs), ["column_name"], "value", QUARTILES
    )
    return (
        union_all(map(compute_summary_stats, dfs))
        .join(quartiles, "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def monthly_profile(extract: DataFrame) -> DataFrame:
    """Return each month's time range, volume and rates. This fraud rate is per attempt."""
    approved_count = count_if(col("authorisation_status") == "Approved")
    return (
        extract.filter("transaction_timestamp IS NOT NULL")
        .groupBy(month_start("transaction_timestamp").alias("transaction_month"))
        .agg(
            F.min("transaction_timestamp").alias("first_transaction"),
            F.max("transaction_timestamp").alias("last_transaction"),
            count("payment_id").alias("attempts"),
            money_sum("amount").alias("total_amount"),
            fraction(approved_count, count("*")).alias("approval_rate"),
            avg("confirmed_fraud").alias("fraud_rate"),
        )
        .withColumn("transaction_month", month_label("transaction_month"))
    )
