"""Check that streaming output is unaffected by batching, late data, replays and failures."""

import time
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.awkward import awkward_tables
from tests.builders import (
    append_file,
    attempt,
    customer,
    dispute_event,
    merchant,
    payment_event,
    create_df,
    write_tables,
)
from tests.compare import assert_matches_spec, assert_same_rows, collect_rows
from tests.stops import stop_after
from tillsight.errors import StorageError
from tillsight.model import (
    ATTEMPTS,
    CUSTOMERS,
    DISPUTE_EVENTS,
    MERCHANTS,
    PAYMENT_EVENTS,
)
from tillsight.sources.tables import stream_table
from tillsight.sources.views import load_views
from tillsight.streaming import changelog, queries
from tillsight.streaming.attempts import (
    AttemptSessions,
    CustomerVelocity,
    SlidingVelocity,
)
from tillsight.streaming.changelog import ChangeLog
from tillsight.streaming.ingest import PaymentIngest
from tillsight.streaming.matching import DisputeMatching
from tillsight.streaming.monitors import HourlyMetrics, MerchantAlerts, QualityCounts

JOBS = {
    "stream_payment_ingest": PaymentIngest,
    "stream_hourly_metrics": HourlyMetrics,
    "stream_quality_counts": QualityCounts,
    "stream_merchant_alerts": MerchantAlerts,
    "stream_customer_velocity": CustomerVelocity,
    "stream_sliding_velocity": SlidingVelocity,
    "stream_attempt_sessions": AttemptSessions,
    "stream_dispute_matching": DisputeMatching,
}
STREAMS = (ATTEMPTS, PAYMENT_EVENTS, DISPUTE_EVENTS)
MIDNIGHT = datetime(2025, 10, 2)


@pytest.fixture
def inbox(tmp_path):
    return write_tables(
        tmp_path / "in", {MERCHANTS: [merchant()], CUSTOMERS: [customer()]}
    )


def at_minute(minutes: int) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def attempts_at(*minutes: int) -> list[dict]:
    return [
        attempt(f"P{minute}", transaction_timestamp=at_minute(minute))
        for minute in minutes
    ]


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_failures_and_replays(
    spark, tmp_path, target, monkeypatch, name
):
    run_query = getattr(queries, name)
    tables = awkward_tables()
    first_batch = {table: tables[table][::3] for table in STREAMS}
    data_dir = write_tables(tmp_path / "in", tables | first_batch)
    run_query(spark, data_dir, target)

    for table in STREAMS:
        append_file(data_dir, table, tables[table][1::3])
    with stop_after(ChangeLog, "write", 3 if "matching" in name else 2):
        run_query(spark, data_dir, target)
    with stop_after(JOBS[name], "process"):
        run_query(spark, data_dir, target)

    monkeypatch.setattr(changelog, "MAX_RECENT_FILES", 2)
    for table in STREAMS:
        append_file(data_dir, table, tables[table][2::3])
    assert_matches_spec(run_query(spark, data_dir, target), name, data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_writes_few_rows_regardless_of_partition_size(
    spark, tmp_path, target, name
):
    def make_traffic(ids: range) -> dict:
        """Build same-hour traffic for up to 100 customers and merchants (five declines each per 500 IDs)."""
        overrides = [
            {
                "customer_id": f"C{n % 100}",
                "merchant_id": f"M{n % 100}",
                "currency": f"{n % 100}",
            }
            for n in ids
        ]
        declined = {"authorisation_status": "Declined"}
        return {
            ATTEMPTS: [attempt(f"P{n}", **fields) for n, fields in zip(ids, overrides)],
            PAYMENT_EVENTS: [
                payment_event(n, f"P{n}", **fields, **declined)
                for n, fields in zip(ids, overrides)
            ],
            DISPUTE_EVENTS: [dispute_event(n, payment_id=f"P{n + 1}") for n in ids],
        }

    merchants = [merchant(f"M{n}") for n in range(100)]
    data_dir = write_tables(
        tmp_path / "in", make_traffic(range(100, 600)) | {MERCHANTS: merchants}
    )
    getattr(queries, name)(spark, data_dir, target)
    files_before = set(Path(target).rglob("part-*"))
    for table, rows in make_traffic(range(600, 601)).items():
        append_file(data_dir, table, rows)
    getattr(queries, name)(spark, data_dir, target)

    files_after = set(Path(target).rglob("part-*"))
    assert files_before < files_after
    # The upper bound is one row for the attempt plus its twelve one-hour sliding windows.
    assert (
        1
        <= sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        <= 13
    )


def test_compaction_limits_file_count_even_if_interrupted(spark, target, monkeypatch):
    monkeypatch.setattr(changelog, "MAX_RECENT_FILES", 4)
    schema = "n int, day string"
    log = ChangeLog(spark, target, StructType.fromDDL(schema), ["n"], "day")
    for batch_id in range(13):
        batch_df = create_df(spark, schema, [(batch_id, "today")])
        if batch_id == 8:
            with stop_after(ChangeLog, "write"):
                log.append(batch_id, {"today"}, batch_df)
            assert log.current().count() == 8
        log.append(batch_id, {"today"}, batch_df)
    assert sorted(row.n for row in spark.read.parquet(target).collect()) == list(
        range(13)
    )
    files_per_tier = Counter(path.parent.name for path in Path(target).rglob("part-*"))
    assert files_per_tier == {"tier=settled": 3, "tier=recent": 1}


def test_batch_replay_is_idempotent_when_it_triggers_compaction(
    spark, target, monkeypatch
):
    monkeypatch.setattr(changelog, "MAX_RECENT_FILES", 2)
    initial_df = create_df(
        spark, "name string, total int, day string", [("a", 5, "today")]
    )
    log = ChangeLog(spark, target, initial_df.schema, ["name"], "day")
    log.append(0, {"today"}, initial_df)

    def increment_total(df):
        return df.withColumn("total", df.total + 1)

    for _ in range(3):
        log.revise(1, {"today"}, initial_df.select("name"), increment_total)
        assert collect_rows(log.current(before_batch=1).select("total")) == [(5,)]
    assert collect_rows(log.current().select("total")) == [(6,)]


def test_late_attempt_increases_next_day_velocity(spark, inbox, target):
    append_file(inbox, ATTEMPTS, attempts_at(-70, -65, 50, 51))
    queries.stream_customer_velocity(spark, inbox, target)
    append_file(inbox, ATTEMPTS, attempts_at(-10, 50))
    result_df = queries.stream_customer_velocity(spark, inbox, target)
    velocities = dict(collect_rows(result_df.select("payment_id", "velocity_1h")))
    assert velocities == {"P-70": 1, "P-65": 2, "P-10": 3, "P50": 2, "P51": 2}


def test_late_attempt_merges_sessions_across_days(spark, inbox, target):
    append_file(inbox, ATTEMPTS, attempts_at(-20, *range(40, 3 * 1440, 30)))
    assert queries.stream_attempt_sessions(spark, inbox, target).count() == 2
    append_file(inbox, ATTEMPTS, attempts_at(10))
    sessions_df = queries.stream_attempt_sessions(spark, inbox, target)
    assert collect_rows(sessions_df) == [
        ("C1", at_minute(-20), at_minute(4300), 145, Decimal("100.00"))
    ]


def test_alert_is_retracted_when_later_events_clear_it(spark, inbox, target):
    declined = [payment_event(n, authorisation_status="Declined") for n in range(5)]
    append_file(inbox, PAYMENT_EVENTS, declined)
    alert = queries.stream_merchant_alerts(spark, inbox, target).first()
    assert alert.alert_reason == "Low Approval"
    append_file(inbox, PAYMENT_EVENTS, [payment_event(n) for n in range(5, 40)])
    assert queries.stream_merchant_alerts(spark, inbox, target).count() == 0
    session = spark.newSession()
    load_views(session, target)
    assert session.table("alerts").count() == 0
    assert collect_rows(session.sql("SELECT total_attempts FROM merchant_days")) == [
        (40,)
    ]


def test_unmatched_dispute_is_matched_when_payment_arrives(spark, inbox, target):
    def run_matching():
        result_df = queries.stream_dispute_matching(spark, inbox, target)
        return collect_rows(
            result_df.select("dispute_event_id", "payment_event_id", "days_to_dispute")
        )

    append_file(inbox, DISPUTE_EVENTS, [dispute_event(1)])
    assert run_matching() == [(1, None, None)]
    append_file(inbox, PAYMENT_EVENTS, [payment_event(9)])
    assert run_matching() == [(1, 9, 17)]


def test_replay_after_dimension_change_writes_no_duplicates(spark, inbox, target):
    append_file(
        inbox, PAYMENT_EVENTS, [payment_event(1), payment_event(2, merchant_id="M2")]
    )
    with stop_after(PaymentIngest, "process"):
        queries.stream_payment_ingest(spark, inbox, target)
    append_file(inbox, MERCHANTS, [merchant("M2")])
    append_file(
        inbox, PAYMENT_EVENTS, [payment_event(3, merchant_id="M2"), payment_event(1)]
    )

    ingested_df = queries.stream_payment_ingest(spark, inbox, target).select(
        "event_id", "destination"
    )
    assert_same_rows(
        collect_rows(ingested_df), [(1, "accepted"), (2, "quarantine"), (3, "accepted")]
    )


def test_job_rejects_target_owned_by_another_job(spark, inbox, target):
    queries.stream_hourly_metrics(spark, inbox, target)
    with pytest.raises(StorageError, match="no checkpoint"):
        queries.stream_quality_counts(spark, inbox, target)


def test_running_job_processes_new_files(spark, inbox, target):
    job = HourlyMetrics(stream_table(spark, inbox, PAYMENT_EVENTS), target)
    query = job.start(interval="200 milliseconds")
    try:
        for count in (1, 2):
            append_file(inbox, PAYMENT_EVENTS, [payment_event(count)])
            time.sleep(0.5)
            query.processAllAvailable()
            assert job.result().first().total_attempts == count
    finally:
        query.stop()
