"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tillsight.operators.ordering import with_running_total


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a quantile column per named probability, ignoring nulls.

    A quantile is the value at position ``probability * (n - 1)`` of the sorted group, with linear
    interpolation. Values are aggregated into counts first, so only distinct values are sorted.
    """
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative = with_running_total(histogram, [value_col], "count", group_by)

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_total") > position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("group_total") - 1) * Decimal(str(probability))
        low = value_at(floor(position))
        high = value_at(ceil(position))
        interpolation_weight = F.max(position % 1)
        return (low + (high - low) * interpolation_weight).cast("double")

    return cumulative.groupBy(*group_by).agg(
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
