"""Warehouse lifecycle tests: loads, upserts, reports, views and lookups."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import (
    dispute_event,
    payment_event,
    write_small_delivery,
    write_tables,
)
from tests.compare import assert_matches_spec, assert_same_rows, collect_rows, sql_rows
from tests.stops import stop_after
from tillsight.errors import StorageError
from tillsight.loading import queries, refresh, upserts
from tillsight.loading.lookups import PaymentLookups
from tillsight.model import DISPUTE_EVENTS, PAYMENT_EVENTS
from tillsight.reports.queries import analytics_views_publish, monthly_performance
from tillsight.sources.views import load_views

APRIL = {"transaction_timestamp": datetime(2025, 4, 1)}
# Each delivered payment is 100.00, dated March, and earns 1.60; P1 has a 115.00 dispute loss.
# The events move P2 to April, insert P9 in April as undisputed fraud, and mark P1's dispute as
# won, leaving only the dispute fee as a loss.
EVENTS = {
    PAYMENT_EVENTS: [
        payment_event(1, "P2", **APRIL),
        payment_event(2, "P9", confirmed_fraud=1, **APRIL),
        payment_event(3, "P1", amount=None),
    ],
    DISPUTE_EVENTS: [
        dispute_event(1, dispute_outcome="Won"),
        dispute_event(2, payment_id="P77"),
    ],
}


@pytest.fixture
def events(tmp_path) -> str:
    return write_tables(tmp_path / "events", EVENTS)


def months(report_df) -> dict[str, tuple]:
    rows = report_df.select(
        "transaction_month", "total_attempts", "total_losses"
    ).collect()
    return {row[0]: row[1:] for row in rows}


def test_interleaved_full_refreshes_and_upserts_keep_warehouse_consistent(
    spark, tmp_path, target, events
):
    def get_monthly_totals():
        return months(monthly_performance(spark, target))

    queries.warehouse_full_refresh(
        spark, write_small_delivery(tmp_path / "first", 5), target
    )
    for payment_count in (5, 3):
        assert get_monthly_totals() == {"2025-03": (payment_count, 115)}

        merged_df = queries.payment_upsert(spark, events, target).select(
            "payment_id", "row_state"
        )
        states = {f"P{n + 1}": "kept" for n in range(payment_count)}
        assert dict(collect_rows(merged_df)) == states | {
            "P2": "replaced",
            "P9": "inserted",
        }
        assert get_monthly_totals() == {
            "2025-03": (payment_count - 1, 115),
            "2025-04": (2, 100),
        }

        disputes_df = queries.dispute_upsert(spark, events, target)
        assert collect_rows(disputes_df.select("payment_id", "dispute_status")) == [
            ("P1", "Won")
        ]
        updated_totals = {"2025-03": (payment_count - 1, 15), "2025-04": (2, 100)}
        assert get_monthly_totals() == updated_totals

        second_delivery = write_small_delivery(tmp_path / "second", 3)
        with stop_after(refresh, "with_tables"):
            queries.warehouse_full_refresh(spark, second_delivery, target)
        assert get_monthly_totals() == updated_totals
        queries.warehouse_full_refresh(spark, second_delivery, target)


def test_update_is_atomically_visible_to_new_sessions(spark, tmp_path, target, events):
    def read_totals_in_new_session():
        session = spark.newSession()
        load_views(session, target)
        return months(session.sql("SELECT * FROM monthly_performance"))

    queries.warehouse_full_refresh(
        spark, write_small_delivery(tmp_path / "in", 3), target
    )
    with stop_after(upserts, "upsert_payments"):
        queries.warehouse_update_run(spark, events, target)
    assert read_totals_in_new_session() == {"2025-03": (3, 115)}

    for _ in range(2):
        partitions_before = set(Path(target).glob("fact_*/load=*/part=*"))
        restated_df = queries.warehouse_update_run(spark, events, target)
        monthly_metrics = [
            ("2025-03", "3 115 -110.20 2 1 3.20 15 -11.80 98.40"),
            ("2025-04", "0 0 0 2 0 3.20 100 -96.80 -96.80"),
        ]
        expected = [
            (month, "GBP", *map(Decimal, row.split())) for month, row in monthly_metrics
        ]
        assert sorted(collect_rows(restated_df)) == expected
    assert set(Path(target).glob("fact_*/load=*/part=*")) == partitions_before
    assert read_totals_in_new_session() == {"2025-03": (2, 15), "2025-04": (2, 100)}


def test_published_views_match_report_specs(spark, awkward_dir, target):
    analytics_views_publish(spark, awkward_dir, target)
    session = spark.newSession()
    load_views(session, target)
    for name in ("payment_enriched", "merchant_performance"):
        assert_matches_spec(session.table(name), name, awkward_dir)
    monthly_df = session.table("monthly_performance").orderBy(
        "transaction_month", "currency"
    )
    assert_matches_spec(monthly_df, "monthly_performance", awkward_dir)


def test_lookups_return_matching_payments_and_prune_partitions(
    spark, sample_dir, target, events
):
    queries.payment_lookup_build(spark, sample_dir, target)
    lookups = PaymentLookups.open(spark.newSession(), target)
    time_range_sql = "SELECT min(transaction_timestamp), max(transaction_timestamp) FROM fact_payments"
    [(start, end)] = sql_rows(
        f"{time_range_sql} WHERE transaction_timestamp::TEXT ^@ '2025-06'", sample_dir
    )
    results_by_condition = {
        "merchant_id = 'M00000001'": lookups.of_merchant("M00000001"),
        "customer_id = 'C000000001'": lookups.of_customer("C000000001"),
        "customer_id = 'nobody'": lookups.of_customer("nobody"),
        f"transaction_timestamp >= '{start}' AND transaction_timestamp < '{end}'": (
            lookups.between(start, end)
        ),
    }
    for condition, result_df in results_by_condition.items():
        expected = sql_rows(f"FROM fact_payments WHERE {condition}", sample_dir)
        assert_same_rows(collect_rows(result_df), expected)
        assert len({Path(path).parent for path in result_df.inputFiles()}) == 1

    queries.payment_upsert(spark, events, target)
    with pytest.raises(StorageError, match="no current table"):
        PaymentLookups.open(spark, target).of_merchant("M1")
    queries.payment_lookup_build(spark, target, target)
    assert PaymentLookups.open(spark, target).of_merchant("M1").count() == 2
