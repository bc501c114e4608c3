import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.builders import attempt, customer, merchant, payment, create_df, write_tables
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tillsight.errors import DataQualityError
from tillsight.model import ATTEMPTS, CUSTOMERS, INDUSTRY_LIMITS, MERCHANTS, PAYMENTS
from tillsight.plans.enrichment import payment_enriched
from tillsight.plans.metrics import WarehouseMetrics
from tillsight.risk import (
    expectations,
    fraud_model,
    policies,
    queries,
    scoring,
    traffic,
)
from tillsight.sources.tables import read_tables, read_warehouse

OCTOBER = datetime(2025, 10, 5, 9)
LABELLED_PAYMENTS_SQL = """
    FROM fact_payments
    WHERE confirmed_fraud IN (0, 1) AND lower(rtrim(authorisation_status, ' ')) = 'approved'
"""


def write_warehouse(data_dir, payments) -> str:
    tables = {MERCHANTS: [merchant()], CUSTOMERS: [customer()], PAYMENTS: payments}
    return write_tables(data_dir, tables)


def test_risk_scoring_computes_capped_score_and_decision(spark, tmp_path, target):
    risky = {
        "merchant_id": "M2",
        "customer_id": "C2",
        "device_id": "unseen",
        "issuer_country": "US",
        "transaction_timestamp": OCTOBER,
    }
    tables = {
        MERCHANTS: [
            merchant(),
            merchant("M2", industry="Gaming", risk_category="High"),
        ],
        CUSTOMERS: [customer(), customer("C2", historical_orders=0)],
        INDUSTRY_LIMITS: [
            {"industry": "Gaming", "max_amount": Decimal(100), "is_high_risk": 1}
        ],
        ATTEMPTS: [
            attempt("calm"),
            attempt("regular", **risky | {"customer_id": "C1"}, amount=Decimal(65)),
            attempt(
                "try 1", **risky, amount=Decimal(65), payment_method="Bank Transfer"
            ),
            attempt("try 2", **risky),
            attempt("try 3", **risky),
            attempt("try 3", **risky),
        ],
    }
    scored_df = queries.risk_scoring_run(
        spark, write_tables(tmp_path / "in", tables), target
    )
    assert sorted(collect_rows(scored_df)) == [
        ("calm", 1, 5, "Approve", 0),
        ("regular", 1, 5 + 16 + 15 + 7 + 20 + 10, "Review", 1),
        ("try 1", 1, 73 + 8, "Block", 0),
        ("try 2", 2, 73 + 8 + 8, "Block", 1),
        ("try 3", 3, 100, "Block", 1),
    ]
    assert set(ATTEMPTS.columns) < set(
        spark.read.parquet(f"{target}/scored_payments").columns
    )


def test_scores_are_validated_after_write(spark, target):
    scored_df = create_df(
        spark, "payment_id string, risk_score int", [("P1", 5), ("P1", 101)]
    )
    with pytest.raises(DataQualityError, match=r"duplicate_id \(1\), risk_score \(1\)"):
        scoring.write_scored_payments(scored_df, target)


def test_incident_lowers_expected_outcomes_from_start_date(spark, tmp_path):
    challenged = {"authentication_used": 1, "authentication_result": "Successful"}
    payments = [
        payment(**challenged),
        payment("P2", **challenged, transaction_timestamp=OCTOBER),
    ]
    tables = read_tables(
        spark, write_warehouse(tmp_path, payments), PAYMENTS, MERCHANTS, INDUSTRY_LIMITS
    )
    incident = expectations.Incident("M1", date(2025, 10, 1))
    row = expectations.expected_outcomes(*tables, incident).first()
    assert (row.expected_authenticated, row.expected_approved) == (1.64, 1.85)


@pytest.mark.parametrize(
    "day", [date(2024, 11, 29), date(2025, 11, 28), date(2029, 11, 23)]
)
def test_black_friday_has_highest_day_weight(spark, day):
    plan_df = traffic.seasonal_plan(
        create_df(spark, "industry string", [("Fashion",)]), day.year
    )
    assert plan_df.orderBy("day_weight", ascending=False).first().calendar_date == day


def test_policy_impact_matches_hand_calculated_values(spark, tmp_path):
    risky = {"is_new_device": 1}
    challenged = risky | {
        "authentication_used": 1,
        "authentication_result": "Successful",
    }
    failed = challenged | {
        "authentication_result": "Failed",
        "authorisation_status": "Declined",
    }
    overrides = [
        *[challenged] * 3,
        failed,
        *[risky] * 3,
        risky | {"confirmed_fraud": 1},
        risky | {"payment_method": "Bank Transfer"},
        {"confirmed_fraud": 1},
    ]
    data_dir = write_warehouse(
        tmp_path, [payment(f"P{n}", **fields) for n, fields in enumerate(overrides)]
    )
    candidates = [
        policies.Policy("challenge", "step_up", "new_device"),
        policies.Policy("refuse", "block", "new_device"),
        policies.Policy("idle", "step_up", "high_velocity"),
    ]
    impact_df = policies.policy_impact(
        WarehouseMetrics(read_warehouse(spark, data_dir)), candidates
    )

    def to_decimals(*amounts):
        return [Decimal(f"{amount:.2f}") for amount in amounts]

    assert_same_rows(
        collect_rows(
            impact_df.drop(
                "action", "currency", "total_attempts", "approval_rate_before"
            )
        ),
        [
            ("challenge", 3, 1, 0.25, 0.8, *to_decimals(1.2, 200, 25, 100, 23.8, 98.8)),
            ("refuse", 7, 1, 1.0, 0.1, *to_decimals(11.2, 200, 100, 100, 88.8, 88.8)),
            ("idle", 0, 0, 0.25, 0.9, *to_decimals(0, 200, 0, 0, 0, 0)),
        ],
    )


def test_policy_impact_matches_row_by_row_reference(spark, awkward_dir):
    def count_signals(row) -> int:
        return (
            (row.country_mismatch_flag == 1)
            + (row.is_new_device == 1)
            + (row.velocity_1h >= 3)
        )

    conditions = {
        "step_up_on_three_signals": lambda row: count_signals(row) == 3,
        "step_up_on_two_signals": lambda row: count_signals(row) >= 2,
        "step_up_on_any_signal": lambda row: count_signals(row) >= 1,
        "step_up_new_customers": lambda row: row.is_new_customer == 1,
        "enforce_authentication_rule": lambda row: row.risk_score >= 30,
        "block_on_three_signals": lambda row: count_signals(row) == 3,
        "block_instead_of_review": lambda row: row.risk_score >= 60,
    }
    payments = payment_enriched(read_warehouse(spark, awkward_dir)).collect()
    impact_rows = queries.risk_policy_impact(spark, awkward_dir).collect()
    assert len(impact_rows) == len(conditions) * len({row.currency for row in payments})

    for result in impact_rows:
        matched, decline_rate = list(filter(conditions[result.policy], payments)), 1
        if result.action == "step_up":
            challenged = [row for row in matched if row.authentication_used == 1]
            decline_rate = np.mean(
                [row.authentication_result == "Failed" for row in challenged]
            )
            matched = [row for row in matched if row.authentication_used != 1]
            matched = [row for row in matched if row.payment_method != "Bank Transfer"]
        affected = [
            row
            for row in matched
            if row.approved_flag and row.currency == result.currency
        ]
        revenue = float(
            sum(row.processing_fee for row in affected if row.confirmed_fraud != 1)
        )
        losses = float(sum(row.modelled_fraud_loss for row in affected))
        approvals = [
            row.approved_flag for row in payments if row.currency == result.currency
        ]

        assert result.good_affected + result.fraud_affected == len(affected)
        approval_rate = (sum(approvals) - decline_rate * len(affected)) / len(approvals)
        assert result.approval_rate_after == pytest.approx(approval_rate)
        assert (
            float(result.net_benefit_low),
            float(result.net_benefit_high),
        ) == pytest.approx(
            (decline_rate * (losses - revenue), losses - decline_rate * revenue),
            rel=1e-12,
            abs=0.011,
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_device_groups_match_bfs_connected_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customers_by_device = defaultdict(set)
    devices_by_customer = defaultdict(set)
    fraud_counts = defaultdict(int)
    usage_sql = "SELECT customer_id, device_id, confirmed_fraud = 1 FROM fact_payments"
    for customer_id, device_id, is_fraud in sql_rows(usage_sql, data_dir):
        customers_by_device[device_id].add(customer_id)
        devices_by_customer[customer_id].add(device_id)
        fraud_counts[customer_id] += is_fraud

    expected, unvisited = [], set(devices_by_customer)
    while unvisited:
        component, frontier, devices = set(), {unvisited.pop()}, set()
        while frontier:
            component |= frontier
            devices = devices.union(*map(devices_by_customer.get, frontier))
            frontier = set().union(*map(customers_by_device.get, devices)) - component
        unvisited -= component
        summary = (
            min(component),
            len(component),
            len(devices),
            sum(map(fraud_counts.get, component)),
        )
        expected += [(customer_id, *summary) for customer_id in component]
    assert_same_rows(
        collect_rows(queries.shared_device_groups(spark, data_dir)), expected
    )


def auc(labels_and_scores) -> float:
    labels, scores = map(np.array, zip(*labels_and_scores))
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_ranks_holdout_fraud_and_is_calibrated(spark, data_root, scale):
    data_dir = str(data_root / scale)
    scores = collect_rows(queries.fraud_model_scores(spark, data_dir))
    train_sql = f"{LABELLED_PAYMENTS_SQL} AND transaction_timestamp < '2025-10-01'"
    holdout_sql = f"{LABELLED_PAYMENTS_SQL} AND transaction_timestamp >= '2025-10-01'"
    holdout_rows = sql_rows(
        f"SELECT payment_id, confirmed_fraud, risk_score {holdout_sql}", data_dir
    )
    [(train_fraud_rate,)] = sql_rows(
        f"SELECT avg(confirmed_fraud) {train_sql}", data_dir
    )

    assert sorted(row[:2] for row in scores) == sorted(row[:2] for row in holdout_rows)
    assert auc(row[1:] for row in scores) >= auc(row[1:] for row in holdout_rows) - 0.02
    assert (
        train_fraud_rate / 2
        < np.mean([row[2] for row in scores])
        < train_fraud_rate * 2
    )


def make_synthetic_year(late_label: int | None = None) -> list[dict]:
    """Generate a year of payments where fraud correlates with new devices but not risk score."""
    rng, payments = random.Random(4), []
    for i in range(2400):
        is_new_device = rng.randrange(2)
        month = 1 + i % 12
        is_fraud = int(rng.random() < (0.3 if is_new_device else 0.02))
        payments.append(
            payment(
                f"P{i}",
                transaction_timestamp=datetime(2025, month, 1),
                is_new_device=is_new_device,
                risk_score=rng.randrange(100),
                confirmed_fraud=(
                    is_fraud if month < 10 or late_label is None else late_label
                ),
            )
        )
    return payments


def test_model_learns_without_holdout_label_leakage(spark, tmp_path, target):
    scores_df = queries.fraud_model_scores(
        spark, write_warehouse(tmp_path / "a", make_synthetic_year()), target
    )
    relabelled_df = queries.fraud_model_scores(
        spark, write_warehouse(tmp_path / "b", make_synthetic_year(late_label=1))
    )
    assert auc(collect_rows(scores_df.drop("payment_id"))) > 0.7
    assert dict(collect_rows(scores_df.drop("confirmed_fraud"))) == pytest.approx(
        dict(collect_rows(relabelled_df.drop("confirmed_fraud")))
    )

    unseen_values_dir = write_warehouse(
        tmp_path / "c", [payment(merchant_id="M9", payment_method="Barter")]
    )
    model = PipelineModel.load(f"{target}/fraud_model")
    predictions_df = model.transform(
        fraud_model.get_labelled_payments(read_warehouse(spark, unseen_values_dir))
    )
    assert 0 < predictions_df.first().fraud_probability < 0.2


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_constant_probability(spark, tmp_path, label):
    holdout_payments = [
        payment("honest", transaction_timestamp=OCTOBER),
        payment(
            "fraud", transaction_timestamp=OCTOBER, risk_score=40, confirmed_fraud=1
        ),
    ]
    data_dir = write_warehouse(
        tmp_path, [payment(confirmed_fraud=label), *holdout_payments]
    )
    scores_df = queries.fraud_model_scores(spark, data_dir)
    assert [row.fraud_probability for row in scores_df.collect()] == [label, label]
    last_quarter_df = queries.fraud_model_backtest(spark, data_dir).filter(
        "test_rows > 0"
    )
    assert collect_rows(last_quarter_df) == [
        (date(2025, 10, 1), 1, label, 2, 1, 1.0, None)
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_backtest_report_matches_written_scores(spark, request, target, data):
    data_dir = request.getfixturevalue(data)
    report = queries.fraud_model_backtest(spark, data_dir, target).collect()
    written_scores = spark.read.parquet(f"{target}/backtest_scores").collect()
    columns = "transaction_timestamp::DATE, confirmed_fraud, risk_score"
    labelled_rows = sql_rows(f"SELECT {columns} {LABELLED_PAYMENTS_SQL}", data_dir)

    assert sorted(row.quarter_start for row in report) == list(
        fraud_model.BACKTEST_QUARTERS
    )
    for row in report:
        start = row.quarter_start
        train_labels = [label for day, label, _ in labelled_rows if day < start]
        months = [(start.year, start.month + offset) for offset in range(3)]
        test_rows = [
            rest for day, *rest in labelled_rows if (day.year, day.month) in months
        ]
        scores = [score for score in written_scores if score.quarter_start == start]
        predictions = [
            (score.confirmed_fraud, score.fraud_probability) for score in scores
        ]
        assert (row.train_rows, row.train_frauds) == (
            len(train_labels),
            sum(train_labels),
        )
        assert (row.test_rows, row.test_frauds) == (
            len(test_rows),
            sum(label for label, _ in test_rows),
        )
        assert (row.baseline_auc, row.model_auc) == pytest.approx(
            (auc(test_rows), auc(predictions))
        )
        if min(row.train_frauds, row.test_frauds) >= 50:
            assert row.model_auc >= row.baseline_auc - 0.05
