"""Salting utilities for adding group aggregates to rows when keys are skewed."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets: several per shuffle partition, so they hash evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(column: str, num_buckets: int | Column) -> Column:
    """Return a salt in ``[0, num_buckets)``. It is deterministic, so task retries are safe."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: str,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window partitioned by the key.

    ``aggregations`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its argument.
    Groups are salted on ``spread_by``, which should vary within a group, so only the partial
    aggregates are shuffled to a single task. Rows with a null key are dropped.
    """
    salted_df = df.withColumn("_salt", salt(spread_by, salt_count(df)))
    subtotals = salted_df.groupBy(key, "_salt").agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    key_window = Window.partitionBy(key)
    group_totals = subtotals.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(group_totals, [key, "_salt"]).select(
        *df.columns, *aggregations
    )
