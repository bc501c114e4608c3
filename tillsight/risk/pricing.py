"""Derive the processing fee and currency of payment attempts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.functions.flags import lookup
from tillsight.model import COUNTRY_CURRENCIES, FEE_FIXED, FEE_RATE, MONEY
from tillsight.operators.joins import join_lookups


def with_fee_and_currency(attempts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the processing fee and, where supported, the currency of the merchant's country."""
    merchant_countries = merchants.select("merchant_id", "merchant_country")
    return join_lookups(attempts, {"merchant_id": merchant_countries}, "left").select(
        *attempts.columns,
        lookup("merchant_country", COUNTRY_CURRENCIES).alias("currency"),
        (col("amount") * FEE_RATE + FEE_FIXED).cast(MONEY).alias("processing_fee"),
    )
