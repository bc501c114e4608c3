"""Hand-calculated tests of pricing, risk signals and expected outcomes, using ``tests.books``."""

from datetime import date
from decimal import Decimal

import pytest

from tests.books import DECLINED, FRAUD, at_merchant, of, on_date
from tests.builders import attempt, customer, merchant
from tests.compare import assert_same_rows
from tillsight.model import ATTEMPTS, CUSTOMERS, INDUSTRY_LIMITS, MERCHANTS

TRAVEL_LIMITS = {
    INDUSTRY_LIMITS: [
        {"industry": "Travel", "max_amount": Decimal(200), "is_high_risk": 1}
    ]
}


def test_fees_round_half_away_from_zero(run):
    attempts = [
        *[attempt("P1", **of(2.5))] * 2,
        attempt("P2", **at_merchant("T1") | of(-17.5)),
        attempt("P3", merchant_id="M404", amount=None),
    ]
    priced = run("attempt_pricing", [], {ATTEMPTS: attempts})
    assert sorted((row[0], *row[3:]) for row in priced) == [
        ("P1", "GBP", Decimal("0.24")),
        ("P2", "EUR", Decimal("-0.05")),
        ("P3", None, None),
    ]


def test_risk_signals_handle_boundary_and_null_values(run):
    foreign_ip = {"device_id": "", "ip_country": "US"}
    attempts = [
        attempt("P1", **at_merchant("T1") | on_date(9, 30) | of(130)),
        attempt("P2", **at_merchant("T1") | on_date(10, 1) | of(130.01) | foreign_ip),
        attempt(
            "P3", merchant_id=None, customer_id=None, billing_country=None, **foreign_ip
        ),
    ]
    tables = {
        ATTEMPTS: attempts,
        CUSTOMERS: [customer(account_created_at=date(2025, 7, 2))],
    }
    assert sorted(run("attempt_risk_signals", [], tables | TRAVEL_LIMITS)) == [
        ("P1", 90, 1, 0, 1, 0, 0, 1, 0, 0),
        ("P2", 91, 0, 1, 1, 1, 1, 1, 1, 0),
        ("P3", None, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def test_numbering_breaks_ties_lexicographically_and_sorts_null_timestamps_last(run):
    attempts = [
        attempt("P1", transaction_timestamp=None),
        *[attempt("P9")] * 2,
        attempt("P10"),
        attempt("P99", **on_date(1)),
    ]
    numbered = run("chronological_numbering", [], {ATTEMPTS: attempts})
    assert sorted((*row[2:], row[0]) for row in numbered) == [
        (1, "P0000001", "P99"),
        (2, "P0000002", "P10"),
        (3, "P0000003", "P9"),
        (4, "P0000004", "P1"),
    ]


def test_expected_outcome_rates_are_clamped_per_payment(run):
    authenticated = {"authentication_used": 1, "authentication_result": "Successful"}
    risky = {
        "risk_score": 50,
        "is_new_device": 1,
        "country_mismatch_flag": 1,
        "velocity_1h": 3,
    }
    payments = [
        at_merchant("T1") | on_date(10) | authenticated | risky | FRAUD,
        at_merchant("M404") | {"risk_score": -100},
        at_merchant("M404") | DECLINED | {"decision": "Block"},
    ]
    assert_same_rows(
        run("expected_outcome_rates", payments, TRAVEL_LIMITS),
        [("T1", 0.68, 1, 0.895, 1, 0.042, 1), ("M404", 0.0, 0, 0.995, 1, 0.0, 0)],
    )


def test_amount_is_unusual_only_above_three_times_median(run):
    payments = [
        *[of(amount) for amount in (5, 5, 10, 20, 45)],
        of(45.01) | {"authorisation_status": "AUTHORISED"},
        of(1000) | {"authorisation_status": "Approved "},
        at_merchant("T1") | FRAUD | {"is_cross_border": 1},
        at_merchant("M404") | {"customer_id": "C2"},
    ]
    customers = [customer(), customer("C2", historical_chargebacks=1)]
    scores = run("dispute_risk_scores", payments, {CUSTOMERS: customers})
    assert_same_rows(
        [(row[0], *row[3:]) for row in scores],
        [
            *[(f"P{n}", 15.0, 0, 0.006) for n in range(1, 6)],
            ("P6", 15.0, 1, 0.021),
            ("P8", 100.0, 0, 0.376),
            ("P9", None, 0, 0.031),
        ],
    )


def test_chargeback_propensity_has_upper_bound_but_no_lower_bound(run):
    new_account = {"account_created_at": date(2025, 12, 1), "email_age_days": 10}
    customers = [
        customer("C1", historical_orders=141, historical_chargebacks=1, **new_account),
        customer("C2", historical_orders=-40, account_created_at=date(2026, 1, 2)),
    ]
    assert_same_rows(
        run("customer_chargeback_propensity", [], {CUSTOMERS: customers}),
        [("C1", 30, -20, 0.08, True), ("C2", -2, 2002, -0.01, False)],
    )


def test_traffic_weights_scale_with_sqrt_of_expected_volume(run):
    volumes = {"M1": 900, "M2": 100, "M3": -4}
    merchants = [
        merchant(key, expected_monthly_volume=Decimal(v)) for key, v in volumes.items()
    ]
    assert_same_rows(
        run(
            "merchant_traffic_weights",
            [{}, at_merchant("M3"), at_merchant("M404")],
            {MERCHANTS: merchants},
        ),
        [("M1", 0.75, 1, 0.5), ("M2", 0.25, 0, 0.0), ("M3", 0.0, 1, 0.5)],
    )


def test_seasonal_baseline_distributes_annual_attempts_by_daily_weight(run):
    payments = [
        at_merchant("T1") | on_date(7, 1),
        at_merchant("T1") | on_date(7, 1, 2024),
        {},
    ]
    by_date = {
        row[1]: row[2:] for row in run("seasonal_baseline", payments, TRAVEL_LIMITS)
    }
    assert len(by_date) == 365
    assert by_date[date(2025, 2, 1)][:3] == pytest.approx((0.85, 31 * 0.82 + 0.85, 0))
    assert by_date[date(2025, 7, 1)][0] == pytest.approx(1.10 * 1.6)
    assert by_date[date(2025, 11, 28)][0] == pytest.approx(1.35 * 4)
    assert sum(row[3] for row in by_date.values()) == pytest.approx(1)
    assert by_date[date(2025, 6, 30)][4] == date(2025, 1, 1)
    assert by_date[date(2025, 7, 1)][4] == date(2025, 12, 31)
