"""Check dashboard reports and summaries against hand-calculated results, using ``tests.books``."""

from datetime import date

import pytest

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
from tests.builders import customer
from tests.compare import assert_same_rows
from tillsight.model import CUSTOMERS

UPPERCASE_APPROVED = {"authorisation_status": "APPROVED "}
PENDING = {"authorisation_status": "Pending"}
UNKNOWN_CUSTOMER = {"customer_id": "C404"}
WALLET = {"payment_method": "Digital Wallet"}
FAILED_AUTHENTICATION = {"authentication_used": 1, "authentication_result": "Failed"}
# Fashion loses 100.00 and 40.00 to fraud and 115.00 to a dispute; confirmed_fraud=2 counts as neither.
LOSSES = [
    UPPERCASE_APPROVED | FRAUD,
    FRAUD | disputed(net_dispute_loss=40),
    disputed(),
    DECLINED | disputed() | {"confirmed_fraud": 2},
    at_merchant("T1") | DECLINED | FRAUD | of(7),
    at_merchant("M404") | FRAUD,
    UNKNOWN_CUSTOMER | FRAUD,
]


def test_country_performance_does_not_double_count_losses(run):
    assert run("merchant_country_performance", LOSSES) == [
        ("GB", "GBP", 4, 3, 1, 75.0, *money("300 4.80 255 -250.20")),
        ("FR", "GBP", 1, 0, 1, 0.0, *money("0 0 7 -7")),
    ]


def test_revenue_minus_losses_reconciles_per_currency(run):
    assert run("financial_reconciliation", [USD, *LOSSES]) == [
        ("GBP", *money("4.80 262 -257.20 0")),
        ("USD", *money("1.60 0 1.60 0")),
    ]


def test_industry_without_approvals_has_null_rate_and_sorts_last(run):
    assert run("fraud_by_industry", LOSSES) == [
        ("Fashion", "GBP", 3, 2, 66.67, 140),
        ("Travel", "GBP", 0, 1, None, 7),
    ]
    assert run("disputes_by_industry", LOSSES) == [
        ("Fashion", "GBP", 3, 3, 100.0, 270),
        ("Travel", "GBP", 0, 0, None, 0),
    ]


def test_ranking_breaks_ties_by_id_and_growth_is_null_without_first_half_data(run):
    payments = [
        at_merchant("M2"),
        at_merchant("M1") | on_date(7),
        at_merchant("M3") | on_date(6, 30),
        at_merchant("M3") | on_date(7, 1) | of(150),
        USD,
    ]
    ranking = run("merchant_profitability_ranking", payments)
    assert [(row[0], row[4], *row[-2:]) for row in ranking] == [
        ("M3", "GBP", 50.0, 1),
        ("M1", "GBP", None, 2),
        ("M2", "GBP", -100.0, 3),
        ("M1", "USD", -100.0, 1),
    ]


@pytest.mark.parametrize(
    ("name", "column", "usual"),
    [
        ("payment_method_performance", "payment_method", "Card"),
        ("device_type_performance", "device_type", "Mobile"),
    ],
)
def test_unknown_categories_are_reported_separately(run, name, column, usual):
    payments = [
        disputed(),
        PENDING | {"risk_score": 6},
        DECLINED | FRAUD,
        DECLINED | {column: "Odd"},
    ]
    assert run(name, payments) == [
        (usual, 3, 1, 1, 33.33, 5.33, 1, 100.0, 1, 100.0),
        ("Odd", 1, 0, 1, 0.0, 5.0, 0, None, 0, None),
    ]


@pytest.mark.parametrize(
    ("name", "flag", "raised", "lowered"),
    [
        ("new_customer_risk", "is_new_customer", "New Customer", "Existing Customer"),
        (
            "country_mismatch_risk",
            "country_mismatch_flag",
            "Country Mismatch",
            "Countries Match",
        ),
    ],
)
def test_flag_is_labelled_as_set_only_when_equal_to_one(
    run, name, flag, raised, lowered
):
    payments = [
        {flag: 2} | DECLINED,
        {flag: 1} | FRAUD,
        {flag: 1, "risk_score": 10},
        disputed(),
    ]
    assert run(name, payments) == [
        (2, lowered, 1, 0, 0.0, 5.0, 0, None, 0, None),
        (1, raised, 2, 2, 100.0, 7.5, 1, 50.0, 0, 0.0),
        (0, lowered, 1, 1, 100.0, 5.0, 0, 0.0, 1, 100.0),
    ]


def test_inconsistent_authentication_fields_are_reported_as_stored(run):
    payments = [
        FAILED_AUTHENTICATION | DECLINED,
        FAILED_AUTHENTICATION | FRAUD,
        {"authentication_result": "Failed"},
        {},
    ]
    assert run("authentication_performance", payments) == [
        (1, "Authentication Used", "Failed", 2, 1, 50.0, 5.0, 1, 100.0),
        (0, "Authentication Not Used", "Failed", 1, 1, 100.0, 5.0, 0, 0.0),
        (0, "Authentication Not Used", "Not Attempted", 1, 1, 100.0, 5.0, 0, 0.0),
    ]


def test_authentication_failure_rate_uses_all_attempts_as_denominator(run):
    new_customer = {"is_new_customer": 1}
    payments = [
        new_customer | FAILED_AUTHENTICATION | DECLINED,
        new_customer | {"authentication_result": "Failed"},
        new_customer,
    ]
    assert_same_rows(
        run("new_customer_monitor", [*payments, {"is_new_customer": 2} | on_date(4)]),
        [
            ("2025-03", True, 3, 2, 1, 2, 66.67, 66.67),
            ("2025-04", False, 1, 1, 0, 0, 100.0, 0.0),
        ],
    )


def test_step_up_requires_all_three_signals(run):
    two_signals = {"country_mismatch_flag": 1, "is_new_device": 1}
    three_signals = two_signals | {"velocity_1h": 3}
    payments = [
        three_signals | FRAUD,
        three_signals | FAILED_AUTHENTICATION | DECLINED,
        two_signals | {"velocity_1h": 2},
    ]
    assert_same_rows(
        run("combined_signal_risk", payments),
        [
            (True, True, True, True, 2, 1, 1, 1, 50.0, 100.0),
            (True, True, False, False, 1, 1, 1, 0, 100.0, 0.0),
        ],
    )


def test_fraud_trend_rounds_half_up_and_groups_by_year_month(run):
    payments = [
        FRAUD | {"risk_score": 9},
        *[{}] * 31,
        DECLINED | FRAUD | on_date(3, year=2024),
    ]
    assert run("monthly_fraud_trend", payments) == [
        ("2024-03", 1, 0, 1, None, 5.0),
        ("2025-03", 32, 32, 1, 3.13, 5.13),
    ]


def test_approval_dashboard_includes_all_subtotals(run):
    totals = run(
        "approval_dashboard_totals", [FRAUD, {}, WALLET | DECLINED, UNKNOWN_CUSTOMER]
    )
    metrics_by_method = {
        "Card": (2, 2, 0, 1, 100.0, 50.0),
        "Digital Wallet": (1, 0, 1, 0, 0.0, None),
        None: (3, 2, 1, 1, 66.67, 50.0),
    }
    expected = [
        (method, device, segment, *metrics)
        for method, metrics in metrics_by_method.items()
        for device in ("Mobile", None)
        for segment in ("Returning", None)
    ]
    assert_same_rows(totals, expected)


def test_decision_matrix_counts_other_outcomes(run):
    payments = [
        UPPERCASE_APPROVED,
        REVIEW | PENDING,
        REVIEW | DECLINED,
        UNKNOWN_CUSTOMER,
    ]
    assert_same_rows(
        run("decision_outcome_matrix", payments),
        [("Approve", 1, 1, 0, 0, 100.0, 33.33), ("Review", 2, 0, 1, 1, 0.0, 66.67)],
    )


def test_decline_shares_are_computed_per_payment_method(run):
    blocked = {"decline_reason": "Risk Block"}
    no_reason = {"decline_reason": "Not Applicable"}
    payments = [
        DECLINED,
        DECLINED,
        DECLINED | blocked,
        blocked,
        WALLET | DECLINED | no_reason,
    ]
    assert_same_rows(
        run("decline_breakdown", payments),
        [
            ("Card", "Issuer Decline", "Issuer", 2, 66.67, 50.0),
            ("Card", "Risk Block", "Internal Risk", 1, 33.33, 25.0),
            ("Digital Wallet", "Not Applicable", "Other", 1, 100.0, 100.0),
        ],
    )


def test_calendar_includes_inactive_days_and_excludes_out_of_range_dates(run):
    payments = [disputed(), UNKNOWN_CUSTOMER | DECLINED, on_date(12, 31, 2024)]
    rows_by_date = {row[0]: row[1:] for row in run("calendar_daily_activity", payments)}
    assert len(rows_by_date) == 365 + 90
    assert rows_by_date[date(2026, 3, 1)][:8] == (
        2026,
        1,
        3,
        "March",
        "2026-03",
        1,
        "Sunday",
        True,
    )
    assert {
        day: row[8:] for day, row in rows_by_date.items() if row[8:] != (0, 0, 0, 0)
    } == {
        date(2025, 3, 3): (2, 1, 0, 0),
        date(2025, 3, 20): (0, 0, 1, 0),
        date(2025, 4, 10): (0, 0, 0, 1),
    }
