"""Money expressions. Amounts stay decimal end to end so that totals reconcile to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tillsight.model import MONEY_TOTAL


def cast_money_total(value: Column) -> Column:
    """Cast ``value`` to ``MONEY_TOTAL``, rounding half cents away from zero."""
    return value.cast(MONEY_TOTAL.simpleString())


def money_sum(column: Column | str) -> Column:
    """Sum a money column, returning 0 if it has no non-null values."""
    return cast_money_total(zeroifnull(F.sum(column)))


def amount_if(condition: Column, amount_column: str) -> Column:
    """Return ``amount_column`` where ``condition`` is true, otherwise 0."""
    return when(condition, col(amount_column)).otherwise(0)
