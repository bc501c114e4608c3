"""Test datasets small enough to calculate expected results by hand.

By default, a payment is approved for 100.00 GBP on 3 March 2025 with a fee of 1.60 and a risk score
of 5. A dispute defaults to lost, with an amount of 100.00 and a fee of 15.00.
"""

from datetime import datetime
from decimal import Decimal

from tests.builders import customer, dispute, merchant, payment
from tillsight.model import CUSTOMERS, DISPUTES, MERCHANTS, PAYMENTS, Table

FRAUD = {"confirmed_fraud": 1}
DECLINED = {"authorisation_status": "Declined", "decline_reason": "Issuer Decline"}
USD = {"currency": "USD"}
REVIEW = {"decision": "Review"}
MERCHANT_ROWS = [
    *[merchant(f"M{n}") for n in range(1, 7)],
    merchant(
        "T1",
        industry="Travel",
        merchant_country="FR",
        expected_monthly_volume=Decimal(0),
    ),
]


def on_date(month: int, day: int = 3, year: int = 2025) -> dict:
    return {"transaction_timestamp": datetime(year, month, day)}


def of(amount: object) -> dict:
    return {"amount": Decimal(str(amount))}


def at_merchant(merchant_id: str) -> dict:
    return {"merchant_id": merchant_id}


def disputed(**overrides) -> dict:
    fields = {k: Decimal(v) if isinstance(v, int) else v for k, v in overrides.items()}
    return {"dispute": fields}


def money(amounts: str) -> list[Decimal]:
    return [Decimal(amount) for amount in amounts.split()]


def build_warehouse_rows(payment_overrides: list[dict]) -> dict[Table, list[dict]]:
    """Build warehouse rows for payments P1, P2, etc. from overrides of the default payment."""
    payments = [
        payment(f"P{n}", **overrides)
        for n, overrides in enumerate(payment_overrides, 1)
    ]
    disputes = [
        dispute(f"D{n}", **{"payment_id": row["payment_id"]} | row["dispute"])
        for n, row in enumerate(payments)
        if "dispute" in row
    ]
    return {
        MERCHANTS: MERCHANT_ROWS,
        CUSTOMERS: [customer()],
        PAYMENTS: payments,
        DISPUTES: disputes,
    }
