from decimal import Decimal

import pytest

from tests.awkward import awkward_tables
from tests.builders import (
    customer,
    dispute,
    create_table_df,
    merchant,
    payment,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tillsight.errors import DataQualityError, SchemaError
from tillsight.model import CUSTOMERS, DISPUTES, MERCHANTS, PAYMENTS, RAW_PAYMENTS
from tillsight.quality import queries
from tillsight.quality.payments import require_columns


def write_raw_extract(directory, *payments) -> str:
    tables = {MERCHANTS: [merchant()], CUSTOMERS: [customer()], RAW_PAYMENTS: payments}
    return write_tables(directory / "in", tables)


def test_valid_extract_passes_in_strict_mode(spark, tmp_path):
    input_dir = write_raw_extract(tmp_path, payment("P1"), payment("P2"))
    report_df = queries.payment_validation_run(
        spark, input_dir, expected_rows=2, strict=True
    )
    assert [row.passed for row in report_df.collect()] == [True] * 15


def test_strict_mode_fails_only_after_the_report_is_written(spark, tmp_path, target):
    input_dir = write_raw_extract(tmp_path, payment(amount=Decimal(0)))
    with pytest.raises(DataQualityError, match=r"amount \(1\), row_count \(4\)$"):
        queries.payment_validation_run(
            spark, input_dir, target, expected_rows=5, strict=True
        )
    assert spark.read.parquet(f"{target}/rule_report").filter("NOT passed").count() == 2


def test_schema_error_lists_missing_and_unexpected_columns(spark):
    drifted_df = create_table_df(spark, PAYMENTS, []).withColumnRenamed(
        "amount", "value"
    )
    with pytest.raises(
        SchemaError, match=r"missing columns: \['amount'\].*\['value'\]"
    ):
        require_columns(drifted_df, PAYMENTS)


def test_union_of_clean_and_quarantined_rows_equals_extract(spark, awkward_dir, target):
    queries.payment_rule_violations(spark, awkward_dir, target)
    clean_rows, quarantined_rows = (
        collect_rows(
            spark.read.parquet(f"{target}/payments/verdict={name}").select(
                *PAYMENTS.columns
            )
        )
        for name in ("clean", "quarantine")
    )
    assert clean_rows and quarantined_rows
    assert_same_rows(
        clean_rows + quarantined_rows, sql_rows("FROM raw_payments", awkward_dir)
    )


def test_column_profile_matches_python_reference(spark, awkward_dir):
    rows = awkward_tables()[RAW_PAYMENTS]
    expected = []
    for position, field in enumerate(PAYMENTS.schema, 1):
        values = [row[field.name] for row in rows]
        length_stats = (None, None, None)
        if limit := PAYMENTS.max_lengths.get(field.name):
            lengths = [len(value) for value in values if value is not None]
            length_stats = (
                lengths.count(0),
                max(lengths),
                sum(n > limit for n in lengths),
            )
        dtype = field.dataType.simpleString()
        expected.append(
            (field.name, position, dtype, len(rows), values.count(None), *length_stats)
        )
    assert any(row[-1] for row in expected)
    assert collect_rows(queries.column_profile(spark, awkward_dir)) == expected


def test_constraint_report_counts_violations_in_stored_tables(spark, tmp_path):
    tables = {
        MERCHANTS: [merchant(), merchant("M2", merchant_country="GBR")],
        CUSTOMERS: [customer(customer_country="😀😀")],
        PAYMENTS: [payment(), payment(), payment(amount=None)],
        DISPUTES: [dispute("D1", resolution_date=None), dispute("D2")],
    }
    report_df = queries.warehouse_constraint_report(
        spark, write_tables(tmp_path, tables)
    )
    assert report_df.count() == 13
    assert sorted(collect_rows(report_df.filter("violations > 0"))) == [
        ("dim_merchants", "max_length", 1, 2),
        ("fact_disputes", "unique_payment_id", 1, 2),
        ("fact_payments", "not_null", 1, 3),
        ("fact_payments", "unique_payment_id", 2, 3),
    ]
