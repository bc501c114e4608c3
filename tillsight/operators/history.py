"""Point-in-time event counts that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillsight.operators.ordering import with_running_total


def with_prior_event_count(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    name: str,
) -> DataFrame:
    """For each row of ``df``, count the events with the same ``keys`` and a strictly earlier ``time``.

    To avoid a range join, the inputs are unioned and range-partitioned, and the count is a running
    total. Null keys compare equal, and ``row_id`` breaks ties between rows with the same key.
    """
    event_counts = events.groupBy(*keys, time).agg(count("*").alias("_events"))
    query_rows = df.withColumn("_events", lit(0))
    timeline = query_rows.unionByName(event_counts, allowMissingColumns=True)
    totals = with_running_total(timeline, [time, "_events", row_id], "_events", keys)
    query_totals = totals.filter("_events = 0")
    return query_totals.select(*df.columns, col("running_total").alias(name))
