"""Builders for synthetic test data. Each row builder returns a valid row by default."""

import csv
import io
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight import model
from tillsight.model import Table

ALL_TABLES = [value for value in vars(model).values() if isinstance(value, Table)]


def merchant(merchant_id="M1", **changes) -> dict:
    return {
        "merchant_id": merchant_id,
        "merchant_name": f"Shop {merchant_id}",
        "industry": "Fashion",
        "merchant_country": "GB",
        "onboarding_date": date(2022, 3, 1),
        "merchant_size": "Small",
        "risk_category": "Low",
        "platform_type": "Direct",
        "reserve_rate": Decimal("0.0200"),
        "expected_monthly_volume": Decimal("10000.00"),
    } | changes


def customer(customer_id="C1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "customer_country": "GB",
        "account_created_at": date(2021, 6, 1),
        "customer_segment": "Returning",
        "historical_orders": 8,
        "historical_chargebacks": 0,
        "email_age_days": 2000,
        "usual_device_id": "DEV1",
        "lifetime_value": Decimal("640.00"),
    } | changes


def payment(payment_id="P1", **changes) -> dict:
    return {
        "payment_id": payment_id,
        "transaction_timestamp": datetime(2025, 3, 3, 12),
        "merchant_id": "M1",
        "customer_id": "C1",
        "amount": Decimal("100.00"),
        "currency": "GBP",
        "processing_fee": Decimal("1.60"),
        "payment_method": "Card",
        "card_type": "Debit",
        "card_network": "Visa",
        "issuer_country": "GB",
        "billing_country": "GB",
        "ip_country": "GB",
        "device_type": "Mobile",
        "device_id": "DEV1",
        "is_new_device": 0,
        "is_new_customer": 0,
        "is_cross_border": 0,
        "country_mismatch_flag": 0,
        "velocity_1h": 1,
        "authentication_used": 0,
        "authentication_result": "Not Attempted",
        "risk_score": 5,
        "decision": "Approve",
        "authorisation_status": "Approved",
        "decline_reason": "Not Applicable",
        "confirmed_fraud": 0,
        "refund_status": "Not Refunded",
    } | changes


def dispute(dispute_id="D1", **changes) -> dict:
    return {
        "dispute_id": dispute_id,
        "payment_id": "P1",
        "dispute_date": date(2025, 3, 20),
        "dispute_reason": "Product Not Received",
        "disputed_amount": Decimal("100.00"),
        "dispute_fee": Decimal("15.00"),
        "dispute_status": "Lost",
        "resolution_date": date(2025, 4, 10),
        "recovered_amount": Decimal("0.00"),
        "net_dispute_loss": Decimal("115.00"),
    } | changes


def attempt(payment_id="P1", **changes) -> dict:
    row = payment(payment_id, **changes)
    return {name: row[name] for name in model.ATTEMPTS.columns}


def payment_event(event_id: int, payment_id="P1", **changes) -> dict:
    envelope = {
        "event_id": event_id,
        "received_at": datetime(2026, 1, 2),
        "event_type": "created",
    }
    return envelope | payment(payment_id, **changes)


def dispute_event(event_id: int, dispute_id="D1", **changes) -> dict:
    return {
        "event_id": event_id,
        "received_at": datetime(2026, 1, 5),
        "dispute_id": dispute_id,
        "payment_id": "P1",
        "dispute_created_at": datetime(2025, 3, 20, 9),
        "dispute_reason": "Product Not Received",
        "disputed_amount": Decimal("100.00"),
        "currency": "GBP",
        "dispute_fee": Decimal("15.00"),
        "evidence_submitted": 0,
        "dispute_status": "Open",
        "dispute_outcome": "Pending",
        "resolved_at": None,
    } | changes


def csv_line(values: Iterable | Mapping, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    fields = values.values() if isinstance(values, Mapping) else values
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


def make_csv_line_rows(files: Mapping[str, list[str]]) -> list[dict]:
    """Rows of ``csv_lines`` for files named like ``payments_1.csv``."""
    rows = [
        {"file_name": file_name, "line_number": line_number, "line_text": text}
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]
    return [
        row | {"line_id": line_id, "entity": re.match("[a-z]+", row["file_name"])[0]}
        for line_id, row in enumerate(rows, 1)
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table.schema, rows), table.schema)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def append_file(data_dir: str | Path, table: Table, rows: Iterable[dict]) -> None:
    """Write the rows as a new Parquet file in the table's directory."""
    path = Path(data_dir) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.iterdir()))
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table.schema, rows), path / ".arriving")
    (path / ".arriving").rename(path / f"arrival-{file_index}.parquet")


def write_tables(data_dir: str | Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in ALL_TABLES:
        append_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def deliver(delivery_dir: Path, **lines_by_entity: list[str]) -> str:
    delivery_dir.mkdir(exist_ok=True)
    for entity, table in model.ENTITIES.items():
        lines = [",".join(table.columns), *lines_by_entity.get(entity, [])]
        (delivery_dir / f"{entity}.csv").write_text("\n".join(lines) + "\n")
    return str(delivery_dir)


def write_small_delivery(delivery_dir: Path, num_payments: int) -> str:
    return deliver(
        delivery_dir,
        merchants=[csv_line(merchant())],
        customers=[csv_line(customer())],
        payments=[csv_line(payment(f"P{n}")) for n in range(1, num_payments + 1)],
        disputes=[csv_line(dispute())],
    )
