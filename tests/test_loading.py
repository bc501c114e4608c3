"""Tests for loading job outputs, idempotency and recovery from interruptions."""

import csv
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests import builders
from tests.awkward import awkward_tables
from tests.builders import (
    csv_line,
    deliver,
    create_table_df,
    payment,
    payment_event,
    write_small_delivery,
    write_tables,
)
from tests.compare import assert_matches_spec, assert_same_rows, collect_rows, sql_rows
from tests.stops import stop_after
from tillsight.errors import DataQualityError, StorageError
from tillsight.loading import lakehouse, queries
from tillsight.loading.lakehouse import Lakehouse
from tillsight.model import (
    CUSTOMERS,
    DISPUTE_EVENTS,
    DISPUTES,
    MERCHANTS,
    PAYMENT_EVENTS,
    PAYMENTS,
)
from tillsight.reports.queries import overall_performance
from tillsight.sources.editions import Edition
from tillsight.sources.tables import LAYOUTS, read_table


def data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def test_loading_csv_directory_matches_loading_csv_lines_table(
    spark, sample_dir, tmp_path
):
    lines_by_file = defaultdict(list)
    lines_sql = "SELECT file_name, line_text FROM csv_lines ORDER BY line_id"
    for name, text in sql_rows(lines_sql, sample_dir):
        lines_by_file[name].append(f"{text}\n")
    for name, content in lines_by_file.items():
        (tmp_path / name).write_text("".join(content), encoding="utf-8")
    assert_matches_spec(
        queries.load_disputes(spark, str(tmp_path)), "load_disputes", sample_dir
    )


def test_warehouse_export_round_trip_drops_orphans(spark, sample_dir, tmp_path, target):
    queries.warehouse_csv_export(spark, sample_dir, str(tmp_path / "delivery"))
    queries.warehouse_full_refresh(spark, str(tmp_path / "delivery"), target)
    matched_sql = """
        FROM fact_payments
        SEMI JOIN dim_merchants USING (merchant_id) SEMI JOIN dim_customers USING (customer_id)
    """
    expected_sql = {
        "dim_merchants": "FROM dim_merchants",
        "dim_customers": "FROM dim_customers",
        "fact_payments": matched_sql,
        "fact_disputes": f"FROM fact_disputes SEMI JOIN ({matched_sql}) USING (payment_id)",
    }
    for table, sql in expected_sql.items():
        stored_df = Edition.current(spark, target).read(table)
        assert_same_rows(collect_rows(stored_df), sql_rows(sql, sample_dir))


def test_export_round_trips_valid_rows_and_counts_quarantined_rows(
    spark, tmp_path, target
):
    names = ["a\nb", "c\r\nd", "", "x" * 101, ' "plain", \\ ']
    tables = {
        MERCHANTS: [
            builders.merchant(f"M{n}", merchant_name=text)
            for n, text in enumerate(names)
        ],
        CUSTOMERS: [builders.customer()],
        PAYMENTS: [
            payment(
                "P9",
                merchant_id="M4",
                transaction_timestamp=datetime(2025, 1, 1, 0, 0, 0, 5),
            ),
            *[payment(f"P{n}", merchant_id=f"M{n}") for n in range(5)],
        ],
        DISPUTES: [builders.dispute(), builders.dispute("D4", payment_id="P4")],
    }
    export_dir = str(tmp_path / "delivery")
    counts = queries.warehouse_csv_export(
        spark, write_tables(tmp_path / "in", tables), export_dir
    )
    quarantined = {"merchants": 4, "customers": 0, "payments": 5, "disputes": 1}
    assert_same_rows(
        collect_rows(counts), [(entity, 1, n) for entity, n in quarantined.items()]
    )
    quarantine_df = spark.read.parquet(f"{export_dir}/quarantine/merchants").orderBy(
        "merchant_id"
    )
    expected = ["line_break", "line_break", "missing_value", "too_long"]
    assert [row.reason for row in quarantine_df.collect()] == expected

    assert queries.load_quarantine(spark, export_dir, target).isEmpty()
    for table, rows in tables.items():
        assert [
            row.asDict() for row in read_table(spark, target, table).collect()
        ] == rows[-1:]


def test_rejected_lines_report_first_failed_check(spark, tmp_path):
    # Synthetic CSV lines covering different validation failures.
    payments = {
        csv_line(payment("P1", merchant_id="M9")): "unknown_parent",
        csv_line(payment("P1")): None,
        csv_line(payment("P1", amount=5)): "duplicate_key",
        csv_line(payment("P2", amount=-5)): None,
        csv_line(payment("P3", amount="1,204.50", merchant_id="M9")): "bad_value",
        csv_line(payment("P4", amount="n/a", currency="POUNDS")): "too_long",
        csv_line(payment("P5", amount="", currency="POUNDS")): "missing_value",
        csv_line(payment("P6")) + ",surplus": "field_count",
        "": "field_count",
    }
    disputes = {
        csv_line(builders.dispute("D1", resolution_date="")): None,
        csv_line(builders.dispute("D1", payment_id="P2")): "duplicate_key",
        csv_line(builders.dispute("D2")): "duplicate_key",
        csv_line(builders.dispute("D3", payment_id="P2")): None,
        csv_line(builders.dispute("D4", payment_id="P3")): "unknown_parent",
    }
    input_dir = deliver(
        tmp_path / "in",
        merchants=[csv_line(builders.merchant())],
        customers=[csv_line(builders.customer())],
        payments=list(payments),
        disputes=list(disputes),
    )
    rejected_df = queries.load_quarantine(spark, input_dir).select(
        "line_text", "reason"
    )
    expected = [
        (line, reason) for line, reason in (payments | disputes).items() if reason
    ]
    assert_same_rows(collect_rows(rejected_df), expected)


def test_full_refresh_replaces_warehouse_read_by_reports(spark, tmp_path, target):
    queries.warehouse_full_refresh(
        spark, write_small_delivery(tmp_path / "first", 5), target
    )
    counts = queries.warehouse_full_refresh(
        spark, write_small_delivery(tmp_path / "second", 2), target
    )
    assert ("fact_payments", 2, 2, 0) in collect_rows(counts)
    report = overall_performance(spark, target).first()
    assert (report.total_attempts, report.net_revenue) == (2, Decimal("-111.80"))


def test_missing_file_fails_load_before_any_table_is_written(spark, tmp_path, target):
    (tmp_path / "merchants.csv").write_text(
        f"header\n{csv_line(builders.merchant())}\n"
    )
    with pytest.raises(StorageError, match="holds no files"):
        queries.warehouse_full_refresh(spark, str(tmp_path), target)
    assert not Path(target).exists()
    assert queries.load_merchants(spark, str(tmp_path), target).count() == 1


def test_lakehouse_resumes_and_rebuilds_for_new_delivery(spark, tmp_path, target):
    input_dir = write_small_delivery(tmp_path / "in", 3)
    with stop_after(lakehouse, "EnrichedMetrics"):
        queries.files_to_metrics_run(spark, input_dir, target)
    completed_files = data_files(target)
    assert not Path(target, "export").exists()

    assert (
        queries.files_to_metrics_run(spark, input_dir, target).first().total_attempts
        == 3
    )
    assert completed_files < data_files(target)
    assert Path(
        target, "metrics/payment_enriched.parquet/transaction_month=2025-03"
    ).is_dir()

    write_small_delivery(tmp_path / "in", 4)
    queries.files_to_metrics_run(spark, input_dir, target)
    export_df = spark.read.csv(f"{target}/export/monthly_performance", header=True)
    assert [row.total_attempts for row in export_df.collect()] == ["4"]


@pytest.mark.parametrize("table", [PAYMENTS, DISPUTES], ids=lambda table: table.name)
def test_reconciliation_fails_when_metrics_omit_clean_rows(
    spark, tmp_path, target, table
):
    pipeline = Lakehouse(spark, write_small_delivery(tmp_path / "in", 1), target)
    pipeline.build()
    extra_row = payment("P2") if table is PAYMENTS else builders.dispute("D2")
    clean_edition = Edition.current(spark, f"{target}/clean")
    df = clean_edition.read(table.name).union(
        create_table_df(spark, table, [extra_row])
    )
    clean_edition.with_rows(LAYOUTS[table], df).publish()
    with pytest.raises(DataQualityError):
        pipeline.reconcile()


def test_files_without_a_date_column_are_reported(spark, awkward_dir, target, caplog):
    queries.dispute_date_normalised(spark, awkward_dir, target)
    errors_df = spark.read.parquet(f"{target}/file_errors")
    assert [row.file_name for row in errors_df.collect()] == ["disputes_3.csv"]
    assert "no date column" in caplog.text


def test_ledger_exports_valid_disputes_and_quarantines_invalid(
    spark, awkward_dir, target
):
    queries.dispute_ledger_build(spark, awkward_dir, target)
    ledger = queries.dispute_ledger_build(spark, awkward_dir, target).collect()
    exported = []
    for path in Path(target, "dispute_ledger").glob("*.csv"):
        header, *rows = csv.reader(path.read_text().splitlines())
        assert header == DISPUTES.columns
        exported += map(tuple, rows)

    valid = [row[:-1] for row in ledger if row.problem is None]
    assert_same_rows(
        exported, [tuple("" if v is None else str(v) for v in row) for row in valid]
    )
    quarantine_df = spark.read.parquet(f"{target}/quarantine/ledger_entries")
    assert quarantine_df.count() == len(ledger) - len(valid)
    assert quarantine_df.select("problem").distinct().count() == 7
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{target}/quarantine/unnamed_events")),
        sql_rows(
            "SELECT DISTINCT * FROM dispute_events WHERE dispute_id IS NULL",
            awkward_dir,
        ),
    )


@pytest.mark.parametrize(
    ("name", "events"),
    [("payment_upsert", PAYMENT_EVENTS), ("dispute_upsert", DISPUTE_EVENTS)],
)
def test_interrupted_out_of_order_upserts_match_single_batch(
    spark, awkward_dir, tmp_path, target, name, events
):
    upsert = getattr(queries, name)
    tables = awkward_tables()
    newest_first = sorted(tables[events], key=lambda event: -event["event_id"])
    newer_dir = write_tables(tmp_path / "newer", tables | {events: newest_first[:250]})
    older_dir = write_tables(tmp_path / "older", tables | {events: newest_first[200:]})

    upsert(spark, newer_dir, target)
    with stop_after(Edition, "with_rows", call=2):
        upsert(spark, older_dir, target)
    assert_matches_spec(upsert(spark, older_dir, target), name, awkward_dir)

    single_batch_dir = str(tmp_path / "in_one_go")
    upsert(spark, awkward_dir, single_batch_dir)
    rejected = [
        collect_rows(
            Edition.current(spark, output_dir).read(f"quarantine/{events.name}")
        )
        for output_dir in (target, single_batch_dir)
    ]
    assert rejected[0]
    assert_same_rows(*rejected)


@pytest.mark.parametrize("stop_at_write", [1, 2])
def test_retried_refresh_restates_only_affected_months(
    spark, tmp_path, target, stop_at_write
):
    def paid_in(month: int) -> dict:
        return {"transaction_timestamp": datetime(2025, month, 15)}

    payments = [payment(f"P{n}", **paid_in(n)) for n in (1, 2, 3)]
    input_dir = write_tables(tmp_path / "in", {PAYMENTS: payments})

    def refresh(*events: dict):
        builders.append_file(input_dir, PAYMENT_EVENTS, events)
        return queries.monthly_metrics_refresh(spark, input_dir, target)

    refresh()
    march_files = {path for path in data_files(target) if "2025-03" in path.parent.name}
    month_change = payment_event(7, "P1", **paid_in(2))
    with stop_after(Edition, "with_rows", stop_at_write):
        refresh(month_change)

    metrics_df = refresh(month_change).select(
        "transaction_month", "total_attempts", "restated"
    )
    assert_same_rows(
        collect_rows(metrics_df), [("2025-02", 2, True), ("2025-03", 1, False)]
    )
    assert len(march_files) == 2 and march_files < data_files(target)
