"""Customer behaviour from the attempt stream: velocity, high-velocity windows and sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    to_date,
    window,
    xxhash64,
)

from tillsight.functions.periods import slot_start
from tillsight.model import HIGH_VELOCITY_THRESHOLD
from tillsight.operators.joins import join_lookups
from tillsight.operators.sessions import merge_sessions
from tillsight.risk.scoring import VELOCITY_WINDOW, with_velocity
from tillsight.sources.scratch import materialize
from tillsight.streaming.changelog import collect_partition_values
from tillsight.streaming.job import StreamJob

TIMESTAMP_COLUMN = "transaction_timestamp"
SLIDE_MINUTES = 5
SESSION_GAP_MINUTES = 30


def find_high_velocity_windows(
    attempts: DataFrame, min_attempts: int = HIGH_VELOCITY_THRESHOLD
) -> DataFrame:
    """Return the one-hour sliding windows in which a customer made ``min_attempts`` or more.

    Windows slide by five minutes, so attempts are pre-aggregated per five-minute slot. Only slots
    with enough nearby attempts expand into their twelve windows, skipping most normal traffic.
    """
    time_range_aggs = [
        F.min("first_attempt").alias("first_attempt"),
        F.max("last_attempt").alias("last_attempt"),
    ]
    slot_counts = (
        attempts.withColumns(
            {
                "first_attempt": col(TIMESTAMP_COLUMN),
                "last_attempt": col(TIMESTAMP_COLUMN),
            }
        )
        .groupBy(
            "customer_id", slot_start(TIMESTAMP_COLUMN, SLIDE_MINUTES).alias("slot")
        )
        .agg(count("*").alias("attempts"), *time_range_aggs)
    )
    nearby_count = expr(
        "sum(attempts) OVER (PARTITION BY customer_id ORDER BY slot"
        " RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING)"
    )
    return (
        slot_counts.withColumn("nearby", nearby_count)
        .filter(col("nearby") >= min_attempts)
        .groupBy("customer_id", window("slot", "1 hour", f"{SLIDE_MINUTES} minutes"))
        .agg(F.sum("attempts").alias("attempts"), *time_range_aggs)
        .filter(col("attempts") >= min_attempts)
        .selectExpr(
            "customer_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "attempts",
            "first_attempt",
            "last_attempt",
        )
    )


class AttemptJob(StreamJob):
    """Base class for jobs on deduplicated attempts with a non-null customer and timestamp."""

    def __init__(self, attempts: DataFrame, target: str, *extra_columns: str):
        stream = attempts.filter(
            f"customer_id IS NOT NULL AND {TIMESTAMP_COLUMN} IS NOT NULL"
        ).select(
            "payment_id",
            "customer_id",
            TIMESTAMP_COLUMN,
            *extra_columns,
            to_date(TIMESTAMP_COLUMN).alias("day"),
        )
        super().__init__(stream, target)
        self.attempts = self.journal("journal", stream, "payment_id", "day")

    def surroundings(self, new_attempts: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return attempts within an hour of a new one by the same customer, and their partitions.

        The join key is a hash of customer and clock hour, so the result also includes attempts
        whose own windows are incomplete. These can only be undercounted, and true counts never
        decrease, so taking the maximum of the stored and recomputed counts is exact.
        """
        shifted_timestamps = explode(
            array(
                col(TIMESTAMP_COLUMN) - VELOCITY_WINDOW,
                TIMESTAMP_COLUMN,
                col(TIMESTAMP_COLUMN) + VELOCITY_WINDOW,
            )
        )
        days = collect_partition_values(
            new_attempts.withColumn(TIMESTAMP_COLUMN, shifted_timestamps),
            to_date(TIMESTAMP_COLUMN),
        )
        hours = new_attempts.select(
            "customer_id", slot_start(TIMESTAMP_COLUMN, 60).alias(TIMESTAMP_COLUMN)
        ).distinct()
        customer_hour = xxhash64("customer_id", slot_start(TIMESTAMP_COLUMN, 60)).alias(
            "customer_hour"
        )
        nearby_attempts = join_lookups(
            self.attempts.table.versions(days).select("*", customer_hour),
            {
                "customer_hour": hours.withColumn(
                    TIMESTAMP_COLUMN, shifted_timestamps
                ).select(customer_hour)
            },
            "left_semi",
        )
        return (
            materialize(
                nearby_attempts.select(
                    "payment_id", "customer_id", TIMESTAMP_COLUMN
                ).distinct(),
                "near",
            ),
            days,
        )


class CustomerVelocity(AttemptJob):
    """Maintains a feature table of each attempt's exact velocity, updated for late arrivals."""

    def __init__(self, attempts: DataFrame, target: str):
        super().__init__(attempts, target)
        self.features = self.table(
            "velocity",
            f"payment_id string, customer_id string, {TIMESTAMP_COLUMN} timestamp_ntz,"
            " velocity_1h bigint, high_velocity boolean, day date",
            "day",
            "payment_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        nearby_attempts, days = self.surroundings(
            self.attempts.admit(batch, batch_id).rows
        )

        def update_velocity(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(
                    with_velocity(nearby_attempts), allowMissingColumns=True
                )
                .groupBy("payment_id", "customer_id", TIMESTAMP_COLUMN)
                .agg(F.max("velocity_1h").alias("velocity_1h"))
                .withColumn(
                    "high_velocity", col("velocity_1h") >= HIGH_VELOCITY_THRESHOLD
                )
                .withColumn("day", to_date(TIMESTAMP_COLUMN))
            )

        self.features.revise(
            batch_id, days, nearby_attempts.select("payment_id"), update_velocity
        )

    def result(self) -> DataFrame:
        return self.features.current().drop("day")


class SlidingVelocity(AttemptJob):
    """Maintains a table of the windows returned by ``find_high_velocity_windows``."""

    def __init__(self, attempts: DataFrame, target: str):
        super().__init__(attempts, target)
        self.periods = self.table(
            "busy_periods",
            "customer_id string, window_start timestamp_ntz, window_end timestamp_ntz,"
            " attempts bigint, first_attempt timestamp_ntz, last_attempt timestamp_ntz, day date",
            "day",
            "customer_id",
            "window_start",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        nearby_attempts, days = self.surroundings(
            self.attempts.admit(batch, batch_id).rows
        )
        # A window that starts on any other day cannot contain a new attempt.
        windows = find_high_velocity_windows(nearby_attempts).withColumn(
            "day", to_date("window_start")
        )
        windows = materialize(
            windows.filter(col("day").cast("string").isin(days)), "busy-periods"
        )

        def update_windows(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(windows)
                .groupBy("customer_id", "window_start", "window_end", "day")
                .agg(
                    F.max("attempts").alias("attempts"),
                    F.min("first_attempt").alias("first_attempt"),
                    F.max("last_attempt").alias("last_attempt"),
                )
            )

        self.periods.revise(
            batch_id, days, windows.select(*self.periods.key), update_windows
        )

    def result(self) -> DataFrame:
        return self.periods.current().drop("day")


class AttemptSessions(AttemptJob):
    """Maintains a table of checkout sessions, partitioned by the day of their last attempt.

    New attempts are merged into their customers' stored sessions without reprocessing earlier
    attempts. A late attempt can extend a session or bridge two; superseded sessions are deleted.
    """

    def __init__(self, attempts: DataFrame, target: str):
        super().__init__(attempts, target, "amount")
        self.sessions = self.table(
            "sessions",
            "customer_id string, session_start timestamp_ntz, last_attempt timestamp_ntz,"
            " attempts bigint, largest_amount decimal(15,2), day date",
            "day",
            "customer_id",
            "session_start",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_attempts, days = self.attempts.admit(batch, batch_id)
        single_attempt_sessions = new_attempts.selectExpr(
            "customer_id",
            f"{TIMESTAMP_COLUMN} AS session_start",
            f"{TIMESTAMP_COLUMN} AS last_attempt",
            "1L AS attempts",
            "amount AS largest_amount",
        )

        def update_sessions(existing: DataFrame) -> DataFrame:
            merged = merge_sessions(
                existing.drop("day").unionByName(single_attempt_sessions),
                key="customer_id",
                start="session_start",
                end="last_attempt",
                gap_minutes=SESSION_GAP_MINUTES,
                combine={"attempts": F.sum, "largest_amount": F.max},
            )
            return merged.withColumn("day", to_date("last_attempt"))

        customers = new_attempts.select("customer_id").distinct()
        self.sessions.revise(
            batch_id, self._days_within_reach(days), customers, update_sessions
        )

    def result(self) -> DataFrame:
        return self.sessions.current().drop("day")

    def _days_within_reach(self, days: set[str]) -> set[str]:
        """Return the partitions new attempts may affect. A long session can end many days later."""
        if not days:
            return days
        stored_days = self.sessions.periods()
        start_day = max(
            (day for day in stored_days if day < min(days)), default=min(days)
        )
        return days | {day for day in stored_days if day >= start_day}
