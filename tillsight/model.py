"""The payment data model: table schemas, keys, length limits and accepted values."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)

REPORTING_YEAR = 2025
# The calendar extends one quarter past the reporting year, because disputes lag their payments.
CALENDAR_START = date(REPORTING_YEAR, 1, 1)
CALENDAR_END = date(REPORTING_YEAR + 1, 3, 31)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and the constraints that the loader enforces on it.

    Spark stores strings without a length limit, so ``VarcharType`` is a validation rule here, not
    a storage type. Each table in ``parents`` is referenced by a foreign key named after its key
    column.
    """

    name: str
    types: dict[str, DataType]
    unique: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    parents: tuple["Table", ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.unique[0]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.types.items()
            if isinstance(dtype, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, STRING if isinstance(dtype, VarcharType) else dtype)
                for name, dtype in self.types.items()
            ]
        )


MERCHANTS = Table(
    "dim_merchants",
    {
        "merchant_id": VarcharType(10),
        "merchant_name": VarcharType(100),
        "industry": VarcharType(50),
        "merchant_country": VarcharType(2),
        "onboarding_date": DATE,
        "merchant_size": VarcharType(20),
        "risk_category": VarcharType(20),
        "platform_type": VarcharType(30),
        "reserve_rate": DecimalType(8, 4),
        "expected_monthly_volume": MONEY,
    },
    unique=("merchant_id",),
)

CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_id": VarcharType(10),
        "customer_country": VarcharType(2),
        "account_created_at": DATE,
        "customer_segment": VarcharType(20),
        "historical_orders": INT,
        "historical_chargebacks": INT,
        "email_age_days": INT,
        "usual_device_id": VarcharType(20),
        "lifetime_value": MONEY,
    },
    unique=("customer_id",),
)

PAYMENTS = Table(
    "fact_payments",
    {
        "payment_id": VarcharType(12),
        "transaction_timestamp": TIMESTAMP,
        "merchant_id": VarcharType(10),
        "customer_id": VarcharType(10),
        "amount": MONEY,
        "currency": VarcharType(3),
        "processing_fee": MONEY,
        "payment_method": VarcharType(30),
        "card_type": VarcharType(20),
        "card_network": VarcharType(20),
        "issuer_country": VarcharType(2),
        "billing_country": VarcharType(2),
        "ip_country": VarcharType(2),
        "device_type": VarcharType(20),
        "device_id": VarcharType(20),
        "is_new_device": INT,
        "is_new_customer": INT,
        "is_cross_border": INT,
        "country_mismatch_flag": INT,
        "velocity_1h": INT,
        "authentication_used": INT,
        "authentication_result": VarcharType(30),
        "risk_score": INT,
        "decision": VarcharType(20),
        "authorisation_status": VarcharType(20),
        "decline_reason": VarcharType(50),
        "confirmed_fraud": INT,
        "refund_status": VarcharType(30),
    },
    unique=("payment_id",),
    parents=(MERCHANTS, CUSTOMERS),
)

DISPUTES = Table(
    "fact_disputes",
    {
        "dispute_id": VarcharType(10),
        "payment_id": VarcharType(12),
        "dispute_date": DATE,
        "dispute_reason": VarcharType(50),
        "disputed_amount": MONEY,
        "dispute_fee": MONEY,
        "dispute_status": VarcharType(20),
        "resolution_date": DATE,
        "recovered_amount": MONEY,
        "net_dispute_loss": MONEY,
    },
    unique=("dispute_id", "payment_id"),
    optional=("resolution_date",),
    parents=(PAYMENTS,),
)

CURRENCY_RATES = Table(
    "dim_currency_rates",
    {
        "currency_code": STRING,
        "currency_name": STRING,
        "gbp_conversion_rate": DecimalType(10, 6),
        "rate_year": INT,
        "rate_source": STRING,
    },
    unique=("currency_code",),
)

INDUSTRY_LIMITS = Table(
    "industry_limits",
    {"industry": STRING, "max_amount": MONEY, "is_high_risk": INT},
    unique=("industry",),
)

CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": BIGINT,
        "entity": STRING,
        "file_name": STRING,
        "line_number": INT,
        "line_text": STRING,
    },
    unique=("line_id",),
)

RAW_PAYMENTS = Table("raw_payments", PAYMENTS.types)

ATTEMPTS = Table(
    "unscored_attempts",
    {
        name: PAYMENTS.types[name]
        for name in (
            "payment_id",
            "transaction_timestamp",
            "merchant_id",
            "customer_id",
            "amount",
            "payment_method",
            "card_type",
            "card_network",
            "issuer_country",
            "billing_country",
            "ip_country",
            "device_type",
            "device_id",
        )
    },
)

PAYMENT_EVENTS = Table(
    "payment_events",
    {
        "event_id": BIGINT,
        "received_at": TIMESTAMP,
        "event_type": STRING,
        **PAYMENTS.types,
    },
)

DISPUTE_EVENTS = Table(
    "dispute_events",
    {
        "event_id": BIGINT,
        "received_at": TIMESTAMP,
        "dispute_id": STRING,
        "payment_id": STRING,
        "dispute_created_at": TIMESTAMP,
        "dispute_reason": STRING,
        "disputed_amount": MONEY,
        "currency": STRING,
        "dispute_fee": MONEY,
        "evidence_submitted": INT,
        "dispute_status": STRING,
        "dispute_outcome": STRING,
        "resolved_at": TIMESTAMP,
    },
)

# The target table for each entity in a delivery, parents before children.
ENTITIES = {
    "merchants": MERCHANTS,
    "customers": CUSTOMERS,
    "payments": PAYMENTS,
    "disputes": DISPUTES,
}

# Payment columns that are expected to hold 0 or 1.
PAYMENT_FLAGS = (
    "is_new_device",
    "is_new_customer",
    "is_cross_border",
    "country_mismatch_flag",
    "authentication_used",
    "confirmed_fraud",
)

# The processing fee: a percentage of the amount plus a fixed charge, the same in every currency.
FEE_RATE = Decimal("0.014")
FEE_FIXED = Decimal("0.20")

# The settlement currency for merchants in each supported country.
COUNTRY_CURRENCIES = {
    "GB": "GBP",
    "US": "USD",
    "FR": "EUR",
    "DE": "EUR",
    "NL": "EUR",
    "IE": "EUR",
    "ES": "EUR",
    "IT": "EUR",
    "CA": "CAD",
    "AU": "AUD",
}

# The accepted values of each categorical column.
PAYMENT_CATEGORIES = {
    "currency": ("GBP", "USD", "EUR", "CAD", "AUD"),
    "payment_method": ("Card", "Digital Wallet", "Bank Transfer"),
    "card_type": ("Debit", "Credit", "Not Applicable"),
    "card_network": ("Visa", "Mastercard", "Amex", "Not Applicable"),
    "device_type": ("Mobile", "Desktop", "Tablet"),
    "authentication_result": ("Successful", "Failed", "Not Attempted"),
    "decision": ("Approve", "Review", "Block"),
    "authorisation_status": ("Approved", "Declined"),
    "decline_reason": (
        "Not Applicable",
        "Issuer Decline",
        "Insufficient Funds",
        "Invalid Details",
        "Velocity Limit",
        "Authentication Failed",
        "Risk Block",
    ),
    "refund_status": ("Not Refunded", "Partially Refunded", "Fully Refunded"),
}
MERCHANT_CATEGORIES = {
    "industry": (
        "Fashion",
        "Electronics",
        "Travel",
        "Digital Products",
        "Gaming",
        "Food Delivery",
        "Subscription Software",
        "Ticketing",
        "Marketplace",
    ),
    "merchant_country": tuple(COUNTRY_CURRENCIES),
    "merchant_size": ("Small", "Medium", "Enterprise"),
    "risk_category": ("Low", "Medium", "High"),
    "platform_type": ("Direct", "Marketplace", "Subscription"),
}
CUSTOMER_CATEGORIES = {
    "customer_country": tuple(COUNTRY_CURRENCIES),
    "customer_segment": ("New", "Occasional", "Returning", "Loyal"),
}
DISPUTE_CATEGORIES = {
    "dispute_reason": (
        "Fraudulent",
        "Product Not Received",
        "Product Unacceptable",
        "Duplicate Payment",
        "Subscription Cancelled",
        "Processing Error",
    ),
    "dispute_status": ("Won", "Lost", "Pending"),
}

# Decline reasons grouped by source.
DECLINE_SOURCES = {
    "Issuer": ("Issuer Decline", "Insufficient Funds", "Invalid Details"),
    "Authentication": ("Authentication Failed",),
    "Internal Risk": ("Risk Block", "Velocity Limit"),
}

# The minimum number of attempts by one customer within an hour that counts as high velocity.
HIGH_VELOCITY_THRESHOLD = 3

# The expected (min, max) days from payment to dispute, and from dispute to resolution.
DISPUTE_OPENING_DAYS = (1, 60)
DISPUTE_RESOLUTION_DAYS = (7, 45)
