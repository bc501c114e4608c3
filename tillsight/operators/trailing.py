"""Trailing-window row counts per key that tolerate skewed keys and timestamps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, when

from tillsight.operators.ordering import with_running_total


def with_trailing_count(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the count of same-key rows from ``lookback`` earlier (inclusive) through each row.

    Timestamp ties are broken by the unique ``id_col``. A row with a null key or timestamp gets a
    null count and is excluded from other rows' counts.

    Each row emits +1 at its timestamp and -1 when it expires, so the count is a running total.
    Each key's deltas sum to zero, so one global running total covers all keys, and the rows can
    be split into evenly sized partitions at any point, even within one key's burst.
    """
    is_countable = col(key).isNotNull() & col(time_col).isNotNull()
    deltas = when(is_countable, lit([1, -1])).otherwise(lit([0]))
    is_expiry = col("_step") < 0
    events = df.withColumn("_step", explode(deltas)).select(
        "_step",
        when(is_expiry, col(time_col) + lookback)
        .otherwise(col(time_col))
        .alias(time_col),
        key,
        id_col,
        *[
            when(~is_expiry, col(name)).alias(name)
            for name in df.columns
            if name not in (key, time_col, id_col)
        ],
    )
    totals = with_running_total(events, [key, time_col, desc("_step"), id_col], "_step")
    trailing_count = when(col("_step") > 0, col("running_total"))
    return totals.filter(~is_expiry).select(
        *df.columns, trailing_count.alias(output_col)
    )
