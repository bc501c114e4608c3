"""Deduplication by key and uniqueness checks."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, zeroifnull

from tillsight.errors import DataQualityError
from tillsight.operators.reshape import union_with_label


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key."""
    return _deduplicate_by_key(df, key, version_col, F.max, max_by)


def earliest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the lowest ``version_col`` for each key."""
    return _deduplicate_by_key(df, key, version_col, F.min, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    version_col: str,
    agg_fn: Callable[..., Column],
    agg_by_fn: Callable[..., Column],
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so each task shuffles one row per key."""
    payload = struct(*[name for name in df.columns if name not in (key, version_col)])
    deduplicated = df.groupBy(key).agg(
        agg_fn(version_col).alias(version_col),
        agg_by_fn(payload, version_col).alias("_others"),
    )
    return deduplicated.select(key, version_col, "_others.*").select(*df.columns)


def count_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row with ``violations`` (rows beyond the first per key) and ``checked_rows``.

    Null keys compare equal.
    """
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            zeroifnull(F.sum(col("count") - 1)).alias("violations"),
            zeroifnull(F.sum("count")).alias("checked_rows"),
        )
    )


def require_unique(keys: Mapping[str, DataFrame]) -> None:
    """Raise ``DataQualityError`` if any named DataFrame of key columns contains duplicates.

    Call it on the lookup side of a join to rule out fan-out, or on both sides to ensure that the
    join is one-to-one.
    """
    counts = {name: count_duplicate_keys(df, *df.columns) for name, df in keys.items()}
    failures = union_with_label(counts, "name").filter("violations > 0").collect()
    if failures:
        details = ", ".join(
            f"{row.name} ({row.violations} surplus rows)" for row in failures
        )
        raise DataQualityError(f"keys are not unique: {details}")
