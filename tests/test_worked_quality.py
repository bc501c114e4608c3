"""Hand-calculated tests of data quality checks and profiles, using ``tests.books``. All defects are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tests.books import DECLINED, FRAUD, USD, at_merchant, disputed, of, on_date
from tests.builders import csv_line, customer, make_csv_line_rows, merchant, payment
from tests.compare import assert_same_rows
from tillsight.model import (
    CSV_LINES,
    CURRENCY_RATES,
    CUSTOMERS,
    MERCHANTS,
    RAW_PAYMENTS,
)

UNDATED = {"transaction_timestamp": None}


def build_raw_extract(*row_overrides: dict) -> dict:
    return {RAW_PAYMENTS: [payment() | overrides for overrides in row_overrides]}


def delivery(**lines_by_file: list[str]) -> dict:
    return {
        CSV_LINES: make_csv_line_rows(
            {f"{name}.csv": lines for name, lines in lines_by_file.items()}
        )
    }


def test_quality_score_counts_each_failed_rule_once(run):
    tables = build_raw_extract(
        {},
        of(0),
        of(-1) | at_merchant("M404"),
        on_date(4) | {"risk_score": 100},
        UNDATED,
    )
    assert_same_rows(
        run("data_quality_score", [], tables),
        [
            ("2025-03", 3, 1, 11, 1 / 3, 11 / 13),
            ("2025-04", 1, 1, 13, 1.0, 1.0),
            ("unknown", 1, 0, 12, 0.0, 12 / 13),
            ("all", 5, 2, 10, 0.4, 10 / 13),
        ],
    )


def test_value_checks_allow_half_cent_fee_tolerance_and_detect_duplicates_with_nulls(
    run,
):
    fees = [
        of(2.5) | {"processing_fee": Decimal(fee)} for fee in ("0.23", "0.24", "0.25")
    ]
    invalid_flags = {
        "authentication_used": 1,
        "confirmed_fraud": 2,
        "is_new_device": None,
    }
    checks = run(
        "payment_value_checks",
        [],
        build_raw_extract(*fees, UNDATED, UNDATED, invalid_flags),
    )
    assert [checked for _, _, checked in checks] == [6] * 10
    assert {name: violations for name, violations, _ in checks if violations} == {
        "duplicate_row": 1,
        "outside_year": 2,
        "wrong_fee": 1,
        "authentication_outcome": 1,
        "confirmed_fraud": 1,
        "is_new_device": 1,
    }


def test_dimension_rules_at_boundary_values(run):
    tables = {
        MERCHANTS: [
            merchant("M1", reserve_rate=Decimal(1), onboarding_date=date(2024, 12, 31)),
            merchant(
                "M2", reserve_rate=Decimal("1.0001"), onboarding_date=date(2025, 1, 1)
            ),
            merchant("M3", reserve_rate=Decimal(0), expected_monthly_volume=Decimal(0)),
        ],
        CUSTOMERS: [
            customer("C1", historical_orders=0, account_created_at=date(2025, 12, 31)),
            customer("C2", historical_orders=-1, account_created_at=date(2026, 1, 1)),
        ],
    }
    report = run("dimension_quality_report", [], tables)
    assert len(report) == 10
    assert {row[1:] for row in report if row[2]} == {
        ("reserve_rate", 1, 3),
        ("onboarding_date", 1, 3),
        ("expected_monthly_volume", 1, 3),
        ("historical_orders", 1, 2),
        ("account_created_at", 1, 2),
    }


def test_referential_integrity_counts_orphan_rows_and_distinct_keys(run):
    payments = [
        at_merchant("M404") | USD | on_date(3, 31, 2026),
        at_merchant("M404") | on_date(4, 1, 2026),
        disputed(payment_id="P404", dispute_date=date(2024, 12, 31)),
        disputed(),
    ]
    assert_same_rows(
        run(
            "referential_integrity_report",
            payments,
            {CURRENCY_RATES: [{"currency_code": "GBP"}]},
        ),
        [
            ("payment_merchant", 4, 2, 1),
            ("payment_customer", 4, 0, 0),
            ("payment_currency", 4, 1, 1),
            ("payment_date", 4, 1, 1),
            ("dispute_payment", 2, 1, 1),
            ("dispute_date", 2, 1, 1),
        ],
    )


def test_null_empty_and_wrong_case_categories_are_counted_separately(run):
    tables = build_raw_extract(
        *[{"currency": value} for value in ("GBP", "GBP", "gbp", "", None)]
    )
    assert_same_rows(
        [
            row[1:]
            for row in run("category_frequencies", [], tables)
            if row[0] == "currency"
        ],
        [
            ("GBP", 2, 0.4, True),
            ("gbp", 1, 0.2, False),
            ("", 1, 0.2, False),
            (None, 1, 0.2, False),
        ],
    )


def test_warehouse_category_shares_are_computed_per_table(run):
    result = run(
        "warehouse_category_frequencies", [disputed(), disputed(dispute_status="lost")]
    )
    assert ("dim_merchants", "industry", "Travel", 1, 1 / 7, True) in result
    assert ("fact_disputes", "dispute_status", "lost", 1, 0.5, False) in result


def test_quartiles_are_interpolated_and_single_value_has_null_stddev(run):
    tables = build_raw_extract(of(1), of(1), of(3), of(11), {"amount": None})
    profile = {row[0]: row[1:] for row in run("numeric_profile", [], tables)}
    assert_same_rows(
        [profile["amount"]], [(4, 4.0, (68 / 3) ** 0.5, 1.0, 1.0, 2.0, 5.0, 11.0)]
    )
    assert profile["lifetime_value"] == (1, 640.0, None, *[640.0] * 5)


def test_monthly_profile_ignores_nulls_per_column(run):
    nulls = {"payment_id": None, "amount": None, "confirmed_fraud": None}
    tables = build_raw_extract(
        FRAUD | on_date(3, 1),
        DECLINED | on_date(3, 31),
        nulls,
        nulls | on_date(4),
        UNDATED,
    )
    assert_same_rows(
        run("raw_monthly_profile", [], tables),
        [
            (
                "2025-03",
                datetime(2025, 3, 1),
                datetime(2025, 3, 31),
                2,
                Decimal(200),
                2 / 3,
                0.5,
            ),
            (
                "2025-04",
                datetime(2025, 4, 3),
                datetime(2025, 4, 3),
                0,
                Decimal(0),
                1.0,
                None,
            ),
        ],
    )


def test_schema_drift_flags_reordered_header_with_no_missing_columns(run):
    first, second, *others = MERCHANTS.columns
    tables = delivery(
        merchants_1=[",".join([f'"{first}"', second, *others]), "", "x"],
        merchants_2=[",".join([second, first, *others])],
        merchants_3=[",".join([first.upper(), second, *others, "note", "note"])],
    )
    assert [row[2:] for row in sorted(run("csv_schema_drift", [], tables))] == [
        (10, [], [], True, 2),
        (10, [], [], False, 0),
        (12, ["merchant_id"], ["MERCHANT_ID", "note", "note"], False, 0),
    ]


def test_delivery_key_check_strips_quotes_before_counting(run):
    tables = delivery(
        merchants=["header", "M1,a", '"M1",b', "M1", "m1", ",c"],
        disputes=["header", "D1,P1", "D2,P1", "D3"],
    )
    assert_same_rows(
        run("delivery_key_check", [], tables),
        [
            ("merchants", "merchant_id", 5, 1, 2, 1, 2, False),
            ("customers", "customer_id", 0, 0, 0, 0, 0, True),
            ("payments", "payment_id", 0, 0, 0, 0, 0, True),
            ("disputes", "dispute_id", 3, 0, 3, 0, 0, True),
            ("disputes", "payment_id", 3, 1, 1, 1, 1, False),
        ],
    )


def test_load_keeps_first_parseable_line_per_id(run):
    expected_customer = customer(lifetime_value=Decimal(-1))
    expected_payment = payment(**of(-5))
    customers = [
        customer(account_created_at="2025-02-30"),
        expected_customer,
        customer(),
        customer("C2", historical_orders="n/a"),
    ]
    payments = [
        payment(amount="1.005"),
        expected_payment,
        payment(),
        payment("P2", customer_id="C2"),
    ]
    tables = delivery(
        merchants=["header", csv_line(merchant())],
        customers=["header", *map(csv_line, customers)],
        payments=["header", *map(csv_line, payments)],
    )
    assert run("load_customers", [], tables) == [tuple(expected_customer.values())]
    assert run("load_payments", [], tables) == [tuple(expected_payment.values())]


def test_processor_records_mark_only_pending_disputes_as_open(run):
    pending = disputed(
        payment_id="P404", dispute_status="Pending", resolution_date=None
    )
    records = sorted(run("dispute_processor_records", [USD | disputed(), pending]))
    assert [(row[5], *row[7:]) for row in records] == [
        ("USD", "Closed", "Lost", datetime(2025, 4, 10)),
        (None, "Open", "Pending", None),
    ]
