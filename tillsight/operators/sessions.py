"""Gap-based sessionization of activity intervals."""

import math
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillsight.functions.periods import slot_start


def merge_sessions(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_minutes: int,
    combine: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals into sessions when they are at most ``gap_minutes`` apart.

    An interval is a single event or an existing session, so results can be merged incrementally
    with later events. ``combine`` maps each additional column to its aggregate, such as ``F.sum``.

    Intervals that start in the same time bucket, no longer than the gap, always share a session.
    They are pre-aggregated first, so the window processes at most one row per bucket, even for
    a hot key.
    """
    aggregates = [
        agg_func(name).alias(name)
        for name, agg_func in {start: F.min, end: F.max, **combine}.items()
    ]
    time_bucket = (
        slot_start(start, math.gcd(gap_minutes, 60)) if gap_minutes else col(start)
    )
    bucketed_df = intervals.groupBy(key, time_bucket.alias("_slot")).agg(*aggregates)

    key_window = Window.partitionBy(key).orderBy(start)
    prev_end = F.max(end).over(key_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        bucketed_df.withColumn(
            "_opens", col(start) > prev_end + timedelta(minutes=gap_minutes)
        )
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*aggregates)
        .drop("_session")
    )
