"""Tests for loss, merchant and policy reports, using hand-calculated cases built with ``tests.books``."""

from datetime import date, timedelta
from decimal import Decimal

from tests.books import (
    DECLINED,
    FRAUD,
    REVIEW,
    USD,
    at_merchant,
    disputed,
    money,
    of,
    on_date,
)
from tests.builders import customer, merchant
from tests.compare import assert_same_rows
from tillsight.model import CURRENCY_RATES, CUSTOMERS, MERCHANTS


def test_gbp_performance_rounds_once_and_only_counts_unknown_currencies(run):
    rates = [{"currency_code": "USD", "gbp_conversion_rate": Decimal("0.5")}]
    one_cent = USD | of(0.01) | {"processing_fee": Decimal("0.01")}
    no_rate = FRAUD | {"currency": "JPY"}
    payments = [
        one_cent,
        one_cent,
        one_cent,
        USD | FRAUD,
        USD | disputed(),
        no_rate,
        no_rate | on_date(4),
    ]
    assert sorted(run("gbp_performance", payments, {CURRENCY_RATES: rates})) == [
        # Revenue is 1.615 and net revenue -105.885, and both round away from zero.
        ("2025-03", 6, 1, *money("100.02 1.62 50 7.50 50 107.50 -105.89")),
        ("2025-04", 1, 1, *money("0 0 0 0 0 0 0")),
    ]


def test_fraud_loss_spikes_use_median_of_other_months_as_baseline(run):
    payments = [
        on_date(1),
        *[
            on_date(month) | FRAUD | of(loss)
            for month, loss in ((2, 10), (3, 30), (5, 30))
        ],
    ]
    payments += [on_date(6) | FRAUD | disputed(net_dispute_loss=40), USD | FRAUD]
    payments += [{"currency": "EUR"}, {"currency": "EUR"} | FRAUD | on_date(4)]
    assert sorted(run("fraud_loss_spikes", payments)) == [
        ("EUR", "2025-03", 0, 100.0, 0.0, 2, False),
        ("EUR", "2025-04", 100, 0.0, None, 1, False),
        ("GBP", "2025-01", 0, 30.0, 0.0, 5, False),
        ("GBP", "2025-02", 10, 30.0, 1 / 3, 4, False),
        ("GBP", "2025-03", 30, 20.0, 1.5, 2, False),
        ("GBP", "2025-05", 30, 20.0, 1.5, 2, False),
        ("GBP", "2025-06", 40, 20.0, 2.0, 1, True),
        ("USD", "2025-03", 100, None, None, 1, False),
    ]


def test_spike_drilldown_breaks_ties_by_earliest_month(run):
    march = [FRAUD | of(75), FRAUD | of(25) | DECLINED | at_merchant("T1"), disputed()]
    assert sorted(run("fraud_spike_drilldown", [*march, FRAUD | on_date(4), USD])) == [
        ("GBP", "2025-03", *row)
        for row in (
            ("device_type", "Mobile", 2, 100, 1.0),
            ("merchant_country", "FR", 1, 25, 0.25),
            ("merchant_country", "GB", 1, 75, 0.75),
            ("merchant_id", "M1", 1, 75, 0.75),
            ("merchant_id", "T1", 1, 25, 0.25),
            ("payment_method", "Card", 2, 100, 1.0),
        )
    ]


def test_strict_losses_use_face_value_and_include_orphan_records(run):
    payments = [
        FRAUD | disputed(dispute_status="Won"),
        FRAUD | DECLINED | of(7) | at_merchant("unknown"),
        disputed(dispute_status="lost ", disputed_amount=40),
        disputed(dispute_status="Pending"),
        disputed() | {"confirmed_fraud": 2},
        disputed(payment_id="unknown"),
    ]
    assert run("strict_loss_components", payments) == [
        ("GBP", *money("8 107 40 60 207 -199"))
    ]


def test_change_alerts_require_previous_calendar_month(run):
    january = [on_date(1), on_date(1) | DECLINED, on_date(1) | FRAUD | of(500)]
    payments = [on_date(12, year=2024), *january, on_date(3), on_date(2) | USD]
    expected_change = ("M1", "GBP", "2025-01", 3, 1, -33.33, *money("500 -498.40"))
    assert run("merchant_change_alerts", payments) == [(*expected_change, True)]
    lenient = {"fraud_loss_rise": 500.01}
    assert run("merchant_change_alerts", payments, thresholds=lenient) == [
        (*expected_change, False)
    ]


def test_category_precedence_is_losses_then_fraud_then_volume_then_growth(run):
    by_merchant = {
        "M1": [of(100_000), FRAUD | of(3.21)],
        "M2": [of(100_000), FRAUD | of(3.20)],
        "M3": [of(40_000), of(60_000) | on_date(7)],
        "M4": [on_date(6, 30), of(120) | on_date(7, 1, 2024)],
        "M5": [on_date(6, 30), of(119.99) | on_date(7, 1)],
        "M6": [on_date(7)],
    }
    payments = [
        row | at_merchant(merchant_id)
        for merchant_id, rows in by_merchant.items()
        for row in rows
    ]
    assert [row[3:] for row in sorted(run("merchant_categories", payments))] == [
        (50.0, Decimal("-0.01"), -100.0, "Unprofitable"),
        (50.0, 0, -100.0, "High Risk"),
        (0.0, Decimal("3.20"), 50.0, "Strategic"),
        (0.0, Decimal("3.20"), 20.0, "Growing"),
        (0.0, Decimal("3.20"), 19.99, "Monitor"),
        (0.0, Decimal("1.60"), None, "Monitor"),
    ]


def test_unusual_changes_require_thirty_attempts_before_and_ten_after(run):
    def build_history(
        merchant_id: str, count_before: int, count_after: int
    ) -> list[dict]:
        rows_before = [on_date(9, 30) | DECLINED] * 10 + [on_date(9, 30)] * (
            count_before - 10
        )
        rows_after = [on_date(10, 1) | DECLINED] * 5 + [on_date(10, 1, 2024)] * (
            count_after - 5
        )
        return [row | at_merchant(merchant_id) for row in rows_before + rows_after]

    payments = (
        build_history("M1", 29, 10)
        + build_history("M2", 30, 9)
        + build_history("M3", 30, 10)
    )
    # The change is computed from unrounded rates, which affects the result for M5.
    payments += build_history("M4", 30, 11) + build_history("M5", 30, 12)
    assert [
        (row[0], *row[4:]) for row in run("unusual_merchant_changes", payments)
    ] == [
        ("M3", 30, 66.67, 10, 50.0, -16.67),
        ("M4", 30, 66.67, 11, 54.55, -12.12),
        ("M5", 30, 66.67, 12, 58.33, -8.33),
    ]


def test_tradeoff_blocks_approved_payments_at_or_above_threshold(run):
    risky = {"risk_score": 70}
    payments = [
        risky | FRAUD | disputed(),
        risky | FRAUD | DECLINED,
        risky,
        FRAUD,
        {},
        USD | DECLINED,
    ]
    result = {row[:2]: row[2:] for row in run("threshold_tradeoff", payments)}
    assert len(result) == 2 * 101
    assert result["GBP", 5] == (2, 215, 2, Decimal("3.20"), 1.0, 1.0, 0.0)
    assert (
        result["GBP", 6]
        == result["GBP", 70]
        == (1, 115, 1, Decimal("1.60"), 0.5, 0.5, 0.4)
    )
    assert result["GBP", 71] == (0, 0, 0, 0, 0.0, 0.0, 0.8)
    assert result["USD", 0] == (0, 0, 0, 0, None, None, 0.0)


def test_false_positive_drift_requires_previous_calendar_month(run):
    january = [
        REVIEW | FRAUD | disputed(),
        FRAUD,
        REVIEW,
        {},
        DECLINED | {"decision": "Block"},
    ]
    payments = [
        on_date(12, year=2024),
        *[row | on_date(1) for row in january],
        REVIEW | {"risk_score": 9},
    ]
    assert_same_rows(
        run("false_positive_monitor", payments),
        [
            (
                "2024-12",
                "GBP",
                1,
                0,
                0,
                0,
                0,
                *money("0.00 0.00"),
                None,
                0.0,
                0.0,
                None,
            ),
            (
                "2025-01",
                "GBP",
                5,
                3,
                1,
                1,
                1,
                *money("115.00 1.60"),
                0.5,
                0.5,
                -0.2,
                0.5,
            ),
            (
                "2025-03",
                "GBP",
                1,
                1,
                0,
                0,
                1,
                *money("0.00 1.60"),
                None,
                1.0,
                None,
                None,
            ),
        ],
    )
    by_score = sorted(run("false_positive_monitor", payments, threshold=9))
    assert [row[3] for row in by_score] == [0, 0, 1]


def test_policy_audit_returns_only_violations(run):
    challenged = {"authentication_used": 1}
    failed_auth = (
        DECLINED | challenged | {"authentication_result": "Failed", "velocity_1h": 3}
    )
    payments = [
        {"risk_score": 30},
        {"risk_score": 60} | challenged,
        {"risk_score": 80} | challenged | REVIEW,
        {"risk_score": 80, "decision": "Block"} | failed_auth,
        failed_auth,
        DECLINED | {"velocity_1h": 3},
        DECLINED
        | {"decline_reason": "Insufficient Funds", "risk_score": 29, "velocity_1h": 2},
        {"risk_score": 59, "payment_method": "Bank Transfer"},
    ]
    assert [
        (*row[0:5:2], *row[5:])
        for row in sorted(run("decision_policy_audit", payments))
    ] == [
        ("P1", "Approve", "Not Applicable", False, False, True),
        ("P2", "Review", "Not Applicable", True, False, False),
        ("P3", "Block", "Not Applicable", True, False, False),
        ("P4", "Block", "Risk Block", False, True, False),
        ("P5", "Approve", "Authentication Failed", False, True, False),
        ("P6", "Approve", "Velocity Limit", False, True, False),
    ]


def test_dispute_quality_report_counts_violations_per_rule(run):
    payments = [
        disputed() | {"authorisation_status": "AUTHORIZED"},
        disputed() | {"authorisation_status": "Approved "},
        disputed(payment_id="unknown", disputed_amount=900, net_dispute_loss=915),
        disputed(disputed_amount=0, dispute_fee=-1, net_dispute_loss=-1),
        disputed(recovered_amount=-1),
        disputed(recovered_amount=101, net_dispute_loss=14),
        disputed(
            disputed_amount=101, dispute_fee=0, recovered_amount=101, net_dispute_loss=0
        ),
        disputed(resolution_date=None, dispute_date=date(2025, 3, 3)),
        disputed(resolution_date=date(2025, 3, 20), dispute_status="Won"),
        disputed(dispute_status="Pending"),
        disputed(dispute_status="lost", resolution_date=None),
    ]
    report = run("dispute_quality_report", payments)
    assert len(report) == 11
    rules_violated_twice = ("payment_not_approved", "resolved_date")
    for rule, violations, checked in report:
        assert (violations, checked) == (2 if rule in rules_violated_twice else 1, 11)


def test_reserve_exposure_and_volume_vs_expected(run):
    payments = [of(0.25), FRAUD | at_merchant("T1")]
    assert sorted(run("reserve_exposure", payments)) == [
        ("M1", "GBP", *money("0.02 0.25 0.01 0 0")),
        ("T1", "GBP", *money("0.02 100 2 100 98")),
    ]
    assert [row[4:] for row in sorted(run("volume_vs_expected", payments))] == [
        (*money("0.25 10000 -9999.75"), 0.000025),
        (100, 0, 100, None),
    ]


def test_shortfall_is_attributed_only_to_loss_making_industries(run):
    payments = [{}, FRAUD | DECLINED | of(8) | at_merchant("T1"), USD]
    assert [row[4:] for row in sorted(run("industry_loss_contribution", payments))] == [
        (Decimal("1.60"), 0.0, 5.0, 0.0),
        (-8, None, 5.0, 1.0),
        (Decimal("1.60"), 0.0, 0.0, None),
    ]


def test_signal_lift_includes_declined_fraud_and_divides_by_approvals(run):
    new_device = {"is_new_device": 1}
    invalid_flag = {"is_new_device": 2, "velocity_1h": 2}
    lifts = run(
        "signal_lift",
        [new_device, new_device | FRAUD | DECLINED, invalid_flag, invalid_flag | FRAUD],
    )
    assert ("new_device", 1, 2, 1, 1, 1.0, 0.5, 2.0) in lifts
    assert ("high_velocity", 0, 3, 0, 2, None, 2 / 3, None) in lifts


def test_dispute_timing_window_bounds_are_inclusive(run):
    def build_dispute(days_to_open: int, days_to_resolve: int) -> dict:
        opened_on = date(2025, 3, 3) + timedelta(days_to_open)
        return disputed(
            dispute_date=opened_on,
            resolution_date=opened_on + timedelta(days_to_resolve),
        )

    payments = [
        build_dispute(0, 7),
        build_dispute(1, 6),
        build_dispute(60, 45),
        build_dispute(61, 45),
    ]
    payments.append(disputed(payment_id="unknown", resolution_date=None))
    assert run("dispute_timing", payments) == [
        ("Product Not Received", "Lost", 5, 30.5, 25.75, 2, 1)
    ]


def test_dispute_reason_mix_compares_to_plan_or_overall_distribution(run):
    payments = [
        FRAUD | disputed(dispute_reason="Fraudulent"),
        FRAUD | disputed(),
        *[disputed()] * 2,
    ]
    assert [row[2:] for row in sorted(run("dispute_reason_mix", payments))] == [
        (1, 0.25, 0.5),
        (1, 0.75, 0.5),
        (2, 0.75, 1.0),
    ]
    with_plan = run(
        "dispute_reason_mix",
        payments,
        plan={"Fraud": {"Fraudulent": 0.8, "Other": 0.2}},
    )
    assert [row[2:4] for row in sorted(with_plan)] == [
        (1, 0.8),
        (0, 0.2),
        (1, 0.0),
        (2, 0.0),
    ]


def test_pricing_review_computes_merchant_and_peer_break_even_rates(run):
    payments = [
        FRAUD | of(0.5),
        of(99.5),
        disputed(net_dispute_loss=Decimal("1.60")) | at_merchant("M2"),
    ]
    payments += [FRAUD | DECLINED | of(3) | at_merchant("M3"), at_merchant("T1")]
    assert_same_rows(
        [(row[0], *row[6:]) for row in run("merchant_pricing_review", payments)],
        [
            ("M1", False, 0.001, 2, 0.044),
            ("M2", False, 0.014, 2, 0.031),
            ("M3", True, None, 2, 0.0075),
            ("T1", False, -0.002, 0, None),
        ],
    )


def test_incident_onset_picks_earliest_of_highest_scoring_splits(run):
    failed_auth = DECLINED | {"authentication_result": "Failed"}
    # The second day matches the overall 75% approval rate, so splits before and after it tie.
    payments = (
        [on_date(1)] * 30
        + [on_date(2)] * 3
        + [on_date(2) | DECLINED]
        + [on_date(3) | failed_auth] * 10
    )
    payments += [
        row | at_merchant("M2")
        for row in [on_date(1)] * 29 + [on_date(3) | failed_auth] * 11
    ]
    assert run("merchant_incident_onset", payments) == [
        ("M1", date(2025, 2, 3), 7.5, 30, 14, 1.0, 3 / 14, 0.0, 10 / 14, True)
    ]
    options = {"merchant_ids": ["M2"], "split": date(2025, 2, 20), "min_before": 29}
    assert run("merchant_incident_onset", payments, **options, incident_z=7) == [
        ("M2", date(2025, 2, 20), 11 * 29 / 40, 29, 11, 1.0, 0.0, 0.0, 1.0, False)
    ]


def test_case_review_queue_uses_only_strictly_earlier_history(run):
    unknown_customer = {"customer_id": "unknown"}
    payments = [
        on_date(1) | disputed(dispute_date=date(2025, 3, 2)),
        on_date(2) | disputed(dispute_date=date(2025, 3, 3)),
        on_date(3)
        | REVIEW
        | {"is_cross_border": 1, "is_new_device": 2, "velocity_1h": 3},
        on_date(3) | disputed(dispute_date=date(2025, 1, 1)),
        on_date(2) | unknown_customer | REVIEW | {"risk_score": 60},
        on_date(2, 9) | unknown_customer,
        on_date(3) | {"customer_id": "late"},
    ]
    assert [
        (*row[:2], row[6], *row[13:])
        for row in sorted(run("case_review_queue", payments))
    ] == [
        ("P3", 2, "Returning", ["cross_border", "high_velocity"], 2, 1, 1),
        ("P5", 1, None, [], 0, 0, 1),
    ]


def test_audits_flag_only_injected_outliers(run):
    # Including the outlier, the quartiles are the 6th and 16th of 21 values.
    merchants = [
        merchant(f"M{n}", reserve_rate=Decimal(100 + n) / 10_000) for n in range(20)
    ]
    merchants += [
        merchant("odd"),
        merchant("alone", risk_category="High", reserve_rate=Decimal(1)),
    ]
    assert run("merchant_terms_audit", [], {MERCHANTS: merchants}) == [
        ("odd", "reserve_rate", "Low", 0.02, 0.0075, 0.0145)
    ]
    bands = {"reserve_rate": {"Low": (0.01, 0.02), "High": (0, 0.5)}}
    assert run("merchant_terms_audit", [], {MERCHANTS: merchants}, bands=bands) == [
        ("alone", "reserve_rate", "High", 1.0, 0.0, 0.5)
    ]
    customers = [customer(f"C{n}", historical_orders=n) for n in (*range(19), 45, 46)]
    assert run("customer_segment_audit", [], {CUSTOMERS: customers}) == [
        ("C46", "historical_orders", "Returning", 46.0, -25.0, 45.0)
    ]
