"""A small synthetic payments dataset with deliberate data quality issues.

Covers edge cases that commonly break queries: key skew (one key holds a third of the rows), ties,
boundary and out-of-range values, inconsistent spellings, empty strings, and nulls wherever allowed.
"""

import csv
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache

from tests import builders
from tillsight import model
from tillsight.model import Table

MERCHANT_IDS = ["M1", "M2", "M3", "M4", "M5", "M6", "m1", "M1 ", "Mé", ""]
CUSTOMER_IDS = [f"C{number}" for number in range(1, 25)] + ["c1", "C😀", "Cｚ", ""]
AMOUNTS = [
    "0",
    "-49.99",
    "0.01",
    "2.50",
    "12.50",
    "130.00",
    "130.01",
    "9999999999999.99",
]
ACCOUNT_AGES = [0, 90, 91, 900]
FLAGS = [0, 0, 0, 0, 1, 1, 2, -1]
COUNTRIES = ["GB", "GB", "GB", "US", "IE", "gb", "😀😀", ""]
STATUSES = ["Approved"] * 9 + [
    "Declined",
    "Declined",
    "APPROVED",
    "Approved  ",
    " Approved",
]
STATUSES += ["Approved\t", "declined ", "Authorised", "authorized", "Pending", ""]
NAMES = [
    'A "Shop", Ltd',
    " padded ",
    "back\\slash\\",
    "two\nlines\r\n",
    "Café 店",
    "",
    "#1",
    '"',
]
TIMESTAMPS = [
    datetime(2024, 10, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 30, 23, 59, 59),
    datetime(2025, 7, 1),
    datetime(2025, 9, 30, 23, 59, 59),
    datetime(2025, 10, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 4, 1),
]
BAD_FIELDS = [
    "",
    '""',
    "n/a",
    '"1,204.50"',
    "1e3",
    "+5",
    " 5",
    "5.",
    ".5",
    "1.23456",
    "-0",
    "007",
]
BAD_FIELDS += [
    "2147483648",
    "99999999999999.00",
    "2025-02-30",
    "2025-2-3",
    "0000-01-01",
    "٣",
]
BAD_FIELDS += [
    "2025-01-01 24:00:00",
    "2025-01-01T10:00:00",
    "2025-01-01 10:00:60",
    "x" * 101,
]
BAD_FIELDS += ['"open', 'in"side', '"shut"late', '"a""b"', "😀😀", "a,b", "\\"]


class EdgeCaseGenerator(random.Random):
    def money(self) -> Decimal:
        if self.random() < 0.2:
            return Decimal(self.choice(AMOUNTS))
        return Decimal(self.randrange(1, 40_000)) / 100

    def moment(self) -> datetime:
        if self.random() < 0.2:
            return self.choice(TIMESTAMPS)
        return datetime(2025, 1, 1) + timedelta(seconds=self.randrange(365 * 86_400))

    def hot(self, values: list):
        """Simulate a hot key: pick the first value a third of the time, else sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def categories(self, allowed_values: dict) -> dict:
        return {
            name: self.choice([*values * 3, values[0].lower(), ""])
            for name, values in allowed_values.items()
        }

    def with_nulls(self, row: dict, *required_columns: str) -> dict:
        null_rate = self.choice([0, 0, 0, 0.1, 0.5])
        return {
            name: (
                None
                if name not in required_columns and self.random() < null_rate
                else value
            )
            for name, value in row.items()
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        """Add duplicates and shuffle, repeating one row to make up about a third of the output."""
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def merchant(self, merchant_id: str) -> dict:
        return builders.merchant(
            merchant_id,
            **self.categories(model.MERCHANT_CATEGORIES),
            merchant_name=NAMES[MERCHANT_IDS.index(merchant_id) % len(NAMES)],
            onboarding_date=self.choice([date(2024, 12, 31), date(2025, 1, 1)]),
            reserve_rate=Decimal(
                self.choice(["0", "1", "-0.015", "1.0001", "0.0125", "0.05"])
            ),
            expected_monthly_volume=Decimal(self.choice(AMOUNTS + ["5000", "60000"])),
        )

    def customer(self, customer_id: str) -> dict:
        return builders.customer(
            customer_id,
            **self.categories(model.CUSTOMER_CATEGORIES),
            account_created_at=self.choice(TIMESTAMPS).date()
            - timedelta(self.choice(ACCOUNT_AGES)),
            historical_orders=self.choice([0, 1, 9, 140, 141, -30, 2**31 - 1]),
            historical_chargebacks=self.choice([0, 0, 2, -1]),
            email_age_days=self.choice([0, 400, -(2**31)]),
            usual_device_id=self.choice(["DEV1", "DEV2", ""]),
            lifetime_value=self.money(),
        )

    def payment(self, payment_id: str) -> dict:
        if self.random() < 0.15:
            return builders.payment(payment_id, transaction_timestamp=self.moment())
        amount = self.money()
        fee = round(amount * Decimal("0.014") + Decimal("0.2"), 2)
        return builders.payment(
            payment_id,
            **self.categories(model.PAYMENT_CATEGORIES),
            **{name: self.choice(FLAGS) for name in model.PAYMENT_FLAGS},
            **{
                f"{name}_country": self.choice(COUNTRIES)
                for name in ("issuer", "billing", "ip")
            },
            transaction_timestamp=self.moment(),
            merchant_id=self.hot([*MERCHANT_IDS, "M404"]),
            customer_id=self.hot([*CUSTOMER_IDS, "C404"]),
            amount=amount,
            processing_fee=self.choice(
                [fee, fee, fee + Decimal("0.01"), 100 * fee % 10**9]
            ),
            device_id=self.hot(["DEV1", "DEV2", ""] + [f"N{n}" for n in range(40)]),
            velocity_1h=self.choice([1, 1, 2, 3, 0, -1, 2**31 - 1]),
            risk_score=self.choice(
                [0, 5, 29, 30, 41, 59, 60, 79, 80, 100, 101, -1, 2**31 - 1]
            ),
        ) | {
            "authorisation_status": self.choice(STATUSES),
            "currency": self.choice(["GBP"] * 20 + ["EUR"] * 8 + ["gbp", "JPY", ""]),
        }

    def dispute(self, dispute_id: str, payment: dict) -> dict:
        opened_on = payment["transaction_timestamp"].date() + timedelta(
            self.choice([-1, 0, 1, 60, 61])
        )
        resolved_on = opened_on + timedelta(self.choice([-1, 0, 6, 7, 45, 46]))
        return builders.dispute(
            dispute_id,
            payment_id=payment["payment_id"],
            dispute_date=opened_on,
            dispute_reason=self.choice(
                ["Fraudulent", "Processing Error", "fraudulent"]
            ),
            disputed_amount=self.choice(
                [payment["amount"], Decimal(100), self.money()]
            ),
            dispute_fee=Decimal(self.choice([15, 15, 0, -15])),
            dispute_status=self.choice(
                ["Won", "Lost", "Pending", "lost ", "Withdrawn"]
            ),
            resolution_date=self.choice([resolved_on, resolved_on, None]),
            recovered_amount=self.choice([Decimal(0), self.money()]),
            net_dispute_loss=self.choice([Decimal(115), self.money()]),
        )

    def attempt(self, payment_id: str) -> dict:
        start = self.hot([TIMESTAMPS[5], *TIMESTAMPS, datetime(1969, 12, 31, 23, 30)])
        minutes = self.hot([0, 1, 5, 29, 30, 31, 55, 59, 60, 61, 90, 120, 150, 181])
        timestamp = start + timedelta(
            minutes=minutes, microseconds=self.choice([0] * 8 + [1, -1])
        )
        row = builders.attempt(
            **self.payment(payment_id) | {"transaction_timestamp": timestamp}
        )
        return self.with_nulls(row, "payment_id")

    def payment_event(self, event_id: int, payment_ids: list[str]) -> dict:
        event_time = datetime(2026, 1, 1) + timedelta(
            minutes=self.randrange(0, 3 * 1440, 30)
        )
        row = self.payment(self.hot(payment_ids)) | {
            "event_id": event_id,
            "received_at": event_time + timedelta(days=self.choice([0, 0, 3])),
            "event_type": self.choice(
                ["created"] * 6 + ["updated", "updated", "Created"]
            ),
            "transaction_timestamp": self.choice(
                [event_time] * 6 + [self.choice(TIMESTAMPS[2:8])]
            ),
        }
        return self.with_nulls(row, "event_id", "received_at")

    def dispute_event(self, event_id: int, payment_ids: list[str]) -> dict:
        opened_at = datetime(2026, 1, 2, 6) + timedelta(
            self.choice([-40, 0, 1, 30, 59, 60, 61])
        )
        status, outcome = self.choice(
            [("Open", "Pending"), ("Closed", "Won"), ("Closed", "Lost")] * 4
            + [("Open", "Won"), ("Closed", "Pending"), ("Closed", "won")]
        )
        resolution_times = (
            [None] * 4 if status == "Open" else [opened_at + timedelta(9)] * 4
        )
        row = builders.dispute_event(
            event_id,
            self.hot([f"D{number}" for number in range(200)]),
            received_at=opened_at + timedelta(self.choice([0, 30])),
            payment_id=self.hot(payment_ids),
            dispute_created_at=opened_at,
            disputed_amount=self.money(),
            currency=self.choice(["GBP"] * 9 + ["JPY"]),
            dispute_fee=Decimal(self.choice([15] * 9 + [0, -15])),
            dispute_status=status,
            dispute_outcome=outcome,
            resolved_at=self.choice(
                [*resolution_times, None, opened_at + timedelta(hours=5)]
            ),
        )
        return self.with_nulls(row, "event_id", "received_at")

    def line(self, row: dict) -> str:
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        raw_values = ["" if value is None else str(value) for value in row.values()]
        values = [" ".join(text.splitlines()) for text in raw_values]
        fields = [
            builders.csv_line([value], quoting) if value else "" for value in values
        ]
        if self.random() < 0.3:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        text = ",".join(fields)
        return self.choice([text] * 30 + ["", text[: len(text) // 2], text + ","])

    def delivery(self) -> list[dict]:
        def fill_blanks(row: dict) -> dict:
            return {name: "?" if value == "" else value for name, value in row.items()}

        payments = [
            self.payment(self.hot([f"P{n}" for n in range(500)])) for _ in range(600)
        ]
        rows = {
            "merchants": [self.merchant(self.hot(MERCHANT_IDS)) for _ in range(60)],
            "customers": [self.customer(self.hot(CUSTOMER_IDS)) for _ in range(150)],
            "payments": payments,
            "disputes": [
                self.dispute(f"D{self.randrange(150)}", self.choice(payments))
                for _ in range(300)
            ],
        }
        files = {}
        for entity, table in model.ENTITIES.items():
            header = ",".join(table.columns)
            headers = [
                header,
                builders.csv_line(table.columns, csv.QUOTE_ALL),
                header.replace("resolution_date", "dispute_timestamp").replace(
                    "_id", "_ID"
                ),
                header.replace("dispute_date", "opened_on") + ',extra,extra,"',
            ]
            for index, header_line in enumerate(headers):
                lines = [
                    self.line(fill_blanks(row))
                    for row in rows[entity][index :: len(headers)]
                ]
                files[f"{entity}_{index}.csv"] = [header_line, *lines]
        files |= {"payments_9.csv": [""], "refunds_0.csv": ["refund_id", "R1"]}
        return builders.make_csv_line_rows(files)


@cache
def awkward_tables(seed: int = 1) -> dict[Table, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    payments = [generator.payment(f"P{number}") for number in range(1500)]
    disputed_payments = [*generator.sample(payments, 250), builders.payment("P404404")]
    event_payment_ids = [f"P{number}" for number in (1501, *range(1400, 1700))]
    raw_payments = [
        generator.with_nulls(generator.payment(f"R{generator.randrange(400)}"))
        for _ in range(500)
    ]
    raw_payments.append(builders.payment("R" * 13, decline_reason="overlong\n" * 400))
    attempt_ids = [f"A{number}" for number in range(600)] + ["", "a1", "A😀", "Aｚ"]
    rates = {"GBP": "1", "EUR": "0.860371", "USD": "0.774391"}
    risk_flags = {
        "Fashion": 0,
        "Travel": 1,
        "Gaming": 1,
        "Ticketing": 2,
        "Food Delivery": 0,
        "": 1,
    }
    # Merchants and customers with no payments, in peer groups large enough to establish a baseline.
    # The last value is an outlier.
    metric_values = [*range(30), 400]
    inactive_merchants = [
        builders.merchant(f"MI{n}", reserve_rate=Decimal(n) / 1000)
        for n in metric_values
    ]
    inactive_customers = [
        builders.customer(f"CI{n}", historical_orders=n) for n in metric_values
    ]
    return {
        model.MERCHANTS: [*map(generator.merchant, MERCHANT_IDS), *inactive_merchants],
        model.CUSTOMERS: [*map(generator.customer, CUSTOMER_IDS), *inactive_customers],
        model.PAYMENTS: payments,
        model.DISPUTES: [
            generator.dispute(f"D{number}", payment)
            for number, payment in enumerate(disputed_payments)
        ],
        model.CURRENCY_RATES: [
            dict(
                zip(
                    model.CURRENCY_RATES.columns,
                    (code, code, Decimal(rate), 2025, "made up"),
                )
            )
            for code, rate in rates.items()
        ],
        model.INDUSTRY_LIMITS: [
            {
                "industry": industry,
                "max_amount": Decimal(200),
                "is_high_risk": is_high_risk,
            }
            for industry, is_high_risk in risk_flags.items()
        ],
        model.CSV_LINES: generator.delivery(),
        model.RAW_PAYMENTS: generator.redelivered(raw_payments),
        model.ATTEMPTS: generator.redelivered(
            [generator.attempt(payment_id) for payment_id in attempt_ids]
        ),
        model.PAYMENT_EVENTS: generator.redelivered(
            [
                generator.payment_event(event_id, event_payment_ids)
                for event_id in range(700)
            ]
        ),
        model.DISPUTE_EVENTS: generator.redelivered(
            [
                generator.dispute_event(event_id, event_payment_ids)
                for event_id in range(400)
            ]
        ),
    }
