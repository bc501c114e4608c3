"""Tests for reports, using datasets small enough to verify by hand, and their publishing jobs."""

import bisect
import csv
import gzip
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import customer, dispute, merchant, payment, create_df, write_tables
from tests.compare import assert_matches_spec, collect_rows, sql_rows
from tillsight.errors import DataQualityError
from tillsight.model import CUSTOMERS, DISPUTES, MERCHANTS, PAYMENTS
from tillsight.reports import publishing, queries
from tillsight.sources.sinks import read_csv, write_table


def write_warehouse(directory, payments, disputes=(), merchants=("M1", "M2")) -> str:
    tables = {MERCHANTS: map(merchant, merchants), CUSTOMERS: [customer()]}
    return write_tables(directory, tables | {PAYMENTS: payments, DISPUTES: disputes})


def test_losses_are_not_double_counted_and_orphans_are_excluded(spark, tmp_path):
    payments = [
        payment("fraud", confirmed_fraud=1),
        payment("disputed fraud", confirmed_fraud=1),
        payment("won dispute", authorisation_status="APPROVED "),
        payment("declined", authorisation_status="Declined"),
        payment("pending", authorisation_status="Pending"),
        payment("orphan", merchant_id="M9", confirmed_fraud=1),
    ]
    disputes = [
        dispute("D1", payment_id="disputed fraud"),
        dispute(
            "D2",
            payment_id="won dispute",
            dispute_status="Won",
            net_dispute_loss=Decimal(15),
        ),
    ]
    row = queries.monthly_performance(
        spark, write_warehouse(tmp_path, payments, disputes)
    ).first()
    assert row.asDict() == {
        "transaction_month": "2025-03",
        "currency": "GBP",
        "total_attempts": 5,
        "approved_payments": 3,
        "declined_payments": 1,
        "approval_rate_pct": 60.0,
        "approved_volume": Decimal("300.00"),
        "fraud_payments": 2,
        "fraud_rate_pct": 66.67,
        "disputed_payments": 2,
        "dispute_rate_pct": 66.67,
        "gross_processing_revenue": Decimal("4.80"),
        "fraud_losses": Decimal("215.00"),
        "nonfraud_dispute_losses": Decimal("15.00"),
        "total_losses": Decimal("230.00"),
        "net_revenue": Decimal("-225.20"),
    }


def test_thresholds_apply_to_rounded_values(spark, tmp_path):
    def make_payments(merchant_id: str, second_half_amount: str) -> list[dict]:
        overrides = {
            "amount": Decimal(second_half_amount),
            "transaction_timestamp": datetime(2025, 7, 1),
        }
        return [
            payment(f"{merchant_id}a", merchant_id=merchant_id, amount=Decimal(1000)),
            payment(f"{merchant_id}b", merchant_id=merchant_id, **overrides),
        ]

    input_dir = write_warehouse(
        tmp_path, make_payments("M1", "800.05") + make_payments("M2", "800.06")
    )
    flagged = queries.merchants_to_investigate(spark, input_dir)
    assert collect_rows(
        flagged.select("merchant_id", "volume_growth_pct", "investigation_reason")
    ) == [("M1", -20.0, "Declining Volume")]


@pytest.mark.parametrize(
    ("chosen", "shown"), [(None, ["P2"]), (["M1", "M9"], ["P1"]), ([], [])]
)
def test_drilldown_returns_worst_or_selected_merchants(spark, tmp_path, chosen, shown):
    input_dir = write_warehouse(
        tmp_path, [payment("P1"), payment("P2", merchant_id="M2", confirmed_fraud=1)]
    )
    rows = queries.merchant_drilldown(spark, input_dir, chosen).collect()
    assert [row.payment_id for row in rows] == shown


def test_reports_from_materialised_view_match_warehouse_reports(
    spark, awkward_dir, target
):
    enriched_df = queries.payment_enriched(spark, awkward_dir)
    write_table(enriched_df, f"{target}/payment_enriched.parquet", "transaction_month")
    for name in (
        "monthly_performance",
        "merchant_performance",
        "signal_lift",
        "reserve_exposure",
    ):
        assert_matches_spec(getattr(queries, name)(spark, target), name, awkward_dir)


def test_selected_reports_overwrite_previous_output(
    spark, awkward_dir, tmp_path, target
):
    queries.business_report_run(spark, awkward_dir, target, ["new_device_risk"])
    input_dir = write_warehouse(tmp_path / "in", [payment()])
    summary_df = queries.business_report_run(
        spark, input_dir, target, ["new_device_risk"]
    )
    assert collect_rows(summary_df) == [("new_device_risk", 1, 1)]
    assert [path.name for path in Path(target).iterdir()] == ["new_device_risk"]
    with pytest.raises(ValueError, match="no_such_report"):
        queries.business_report_run(spark, input_dir, target, ["no_such_report"])


def test_nonzero_reconciliation_difference_raises(spark):
    schema = "currency string, reconciliation_difference decimal(25,2)"
    rows = [("GBP", Decimal(0)), ("EUR", Decimal("0.01"))]
    with pytest.raises(DataQualityError, match="EUR is off by 0.01"):
        publishing.require_reconciled(create_df(spark, schema, rows))


def test_views_are_queryable_and_exports_round_trip(
    spark, sample_dir, awkward_dir, target
):
    for input_dir in (sample_dir, awkward_dir):
        queries.analytics_views_publish(spark, input_dir, target)
    for name in ("payment_enriched", "monthly_performance", "merchant_performance"):
        view_df = spark.sql(f"SELECT * FROM {name}")
        assert_matches_spec(view_df, name, awkward_dir)
        assert_matches_spec(
            read_csv(spark, f"{target}/{name}", view_df.schema), name, awkward_dir
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (queries.analytics_views_publish, "payment_enriched"),
    ],
)
def test_only_payment_export_is_compressed_unless_overridden(
    spark, tmp_path, target, job, name
):
    input_dir = write_warehouse(tmp_path / "in", [payment("P1"), payment("P2")])
    cases = [({}, {name}, gzip.open), ({"compression": "none"}, set(), open)]
    for options, compressed, opener in cases:
        job(spark, input_dir, target, **options)
        assert {
            path.parent.name for path in Path(target).glob("*/part-*.csv.gz")
        } == compressed
        payment_ids = []
        for path in Path(target, name).glob("part-*"):
            with opener(path, "rt", newline="") as file:
                payment_ids += [row["payment_id"] for row in csv.DictReader(file)]
        assert sorted(payment_ids) == ["P1", "P2"]


def test_exploratory_analysis_rejects_duplicate_join_keys(spark, tmp_path):
    input_dir = write_warehouse(tmp_path, [payment()], merchants=("M1", "M1"))
    with pytest.raises(DataQualityError, match="merchants"):
        queries.exploratory_analysis_run(spark, input_dir)


@pytest.fixture(params=["large", "awkward"])
def sketched_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, sketched_dir
):
    amounts = defaultdict(list)
    authorised_sql = """
        SELECT industry, currency, amount FROM fact_payments JOIN dim_merchants USING (merchant_id)
        WHERE lower(authorisation_status) IN ('approved', 'authorised', 'authorized')
        ORDER BY amount
    """
    for industry, currency, amount in sql_rows(authorised_sql, sketched_dir):
        amounts[industry, currency].append(amount)

    rows = collect_rows(queries.approx_amount_quantiles(spark, sketched_dir))
    assert sorted(row[:2] for row in rows) == sorted(amounts)
    for industry, currency, count, *estimates in rows:
        group = amounts[industry, currency]
        assert count == len(group) and estimates == sorted(estimates)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            first = bisect.bisect_left(group, estimate) + 1
            last = bisect.bisect(group, estimate)
            tolerance = 0.001 * count + 1
            assert (
                first <= last
                and first - tolerance <= probability * count <= last + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, sketched_dir):
    exact_counts_sql = """
        SELECT period, industry, count(*), count(DISTINCT customer_id), count(DISTINCT device_id)
        FROM (SELECT *, strftime(transaction_timestamp, '%Y-%m') AS period FROM fact_payments)
        JOIN dim_merchants USING (merchant_id)
        GROUP BY CUBE (period, industry)
    """
    exact_counts = {
        row[:2]: row[2:] for row in sql_rows(exact_counts_sql, sketched_dir)
    }
    rows = collect_rows(queries.approx_active_customers(spark, sketched_dir))
    assert len(rows) == len(exact_counts)
    for month, industry, attempts, *estimates in rows:
        assert attempts == exact_counts[month, industry][0]
        for estimate, count in zip(estimates, exact_counts[month, industry][1:]):
            assert estimate > 0 and abs(estimate - count) <= max(0.05 * count, 3)
