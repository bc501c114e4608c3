"""Payment enrichment with outcome, loss, merchant, customer and dispute columns."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_date, when

from tillsight.functions.flags import flag, is_approved, is_declined, is_fraud
from tillsight.functions.money import amount_if
from tillsight.functions.periods import month_label
from tillsight.model import CUSTOMERS, DISPUTES, MERCHANTS, PAYMENTS
from tillsight.operators.joins import join_lookups, join_wide
from tillsight.operators.reshape import create_empty_df
from tillsight.sources.tables import Warehouse

MERCHANT_DETAILS = [
    "merchant_risk_category" if name == "risk_category" else name
    for name in MERCHANTS.columns
    if name not in ("merchant_id", "onboarding_date")
]
CUSTOMER_DETAILS = [
    name for name in CUSTOMERS.columns if name not in ("customer_id", "usual_device_id")
]
DISPUTE_DETAILS = [name for name in DISPUTES.columns if name != "payment_id"]


def with_outcome_columns(payments: DataFrame) -> DataFrame:
    """Add approved and declined flags, plus the volume and revenue from approved payments."""
    flagged_df = payments.withColumns(
        {"approved_flag": flag(is_approved()), "declined_flag": flag(is_declined())}
    )
    approved = col("approved_flag") == 1
    return flagged_df.withColumns(
        {
            "approved_amount": amount_if(approved, "amount"),
            "gross_processing_revenue": amount_if(approved, "processing_fee"),
        }
    )


def with_losses(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Left-join disputes to payments and add the modelled loss columns.

    Fraud loss is the net dispute loss, or the full amount if the payment is undisputed. A payment
    marked as not fraudulent incurs only its net dispute loss. No loss is counted twice.
    """
    return _with_loss_columns(payments.join(disputes, "payment_id", "left"))


def _with_loss_columns(payments: DataFrame) -> DataFrame:
    is_disputed = col("dispute_id").isNotNull()
    is_nonfraud = col("confirmed_fraud") == 0
    fraud_loss = coalesce("net_dispute_loss", "amount")
    return payments.withColumns(
        {
            "has_dispute": flag(is_disputed),
            "modelled_fraud_loss": when(is_fraud(), fraud_loss).otherwise(0),
            "modelled_nonfraud_dispute_loss": amount_if(
                is_nonfraud & is_disputed, "net_dispute_loss"
            ),
        }
    )


def join_merchants_and_customers(
    payments: DataFrame, merchants: DataFrame, customers: DataFrame, how: str
) -> DataFrame:
    """Join payments to their customers and merchants; ``how`` is "inner" or "left"."""
    return join_lookups(
        payments, {"customer_id": customers, "merchant_id": merchants}, how
    )


def join_payment_details(
    warehouse: Warehouse, how: str, even_blocks: bool = False
) -> DataFrame:
    """Join full payment rows to customers and merchants using ``how``, and left-join disputes."""
    lookups = {
        "customer_id": (warehouse.customers, how),
        "merchant_id": (warehouse.merchants, how),
        "payment_id": (warehouse.disputes, "left"),
    }
    return join_wide(warehouse.payments, lookups, even_blocks)


def select_merchant_details(merchants: DataFrame) -> DataFrame:
    """Rename the merchant risk category so it is unambiguous after joining to payments."""
    return merchants.withColumnRenamed("risk_category", "merchant_risk_category")


def payment_enriched(warehouse: Warehouse, even_blocks: bool = False) -> DataFrame:
    """Build the 61-column reporting view of payments with a matching merchant and customer."""
    renamed_warehouse = replace(
        warehouse, merchants=select_merchant_details(warehouse.merchants)
    )
    payments = join_payment_details(renamed_warehouse, "inner", even_blocks)
    return with_outcome_columns(_with_loss_columns(payments)).select(
        *PAYMENTS.columns,
        to_date("transaction_timestamp").alias("transaction_date"),
        month_label("transaction_timestamp").alias("transaction_month"),
        *MERCHANT_DETAILS,
        *CUSTOMER_DETAILS,
        *DISPUTE_DETAILS,
        "approved_flag",
        "declined_flag",
        "has_dispute",
        "approved_amount",
        "gross_processing_revenue",
        "modelled_fraud_loss",
        "modelled_nonfraud_dispute_loss",
    )


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored copy of ``payment_enriched``, partitioned or not, with the view's schema."""
    tables = [
        create_empty_df(spark, table.schema)
        for table in (PAYMENTS, MERCHANTS, CUSTOMERS, DISPUTES)
    ]
    return spark.read.schema(payment_enriched(Warehouse(*tables)).schema).parquet(path)
