"""Indicator expressions and payment status predicates.

Statuses are not always spelt as documented, and three matching rules are in use:

* warehouse reports ignore case and trailing spaces (``is_approved``);
* dispute handling ignores case and also accepts "authorised" (``is_authorised``);
* analyst summaries and validation rules require an exact match.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    rtrim,
    try_element_at,
    when,
    zeroifnull,
)

# Lower-case statuses that processors use to report a successful authorisation.
AUTHORISED_STATUSES = ("approved", "authorised", "authorized")


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(column))))


def has_status(column: str, status: str) -> Column:
    """Check whether ``column`` equals ``status``, ignoring case and trailing spaces."""
    return lower(rtrim(column)) == status.lower()


def is_approved() -> Column:
    return has_status("authorisation_status", "Approved")


def is_declined() -> Column:
    return has_status("authorisation_status", "Declined")


def is_authorised() -> Column:
    return lower("authorisation_status").isin(*AUTHORISED_STATUSES)


def is_fraud() -> Column:
    return col("confirmed_fraud") == 1


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def lookup(column: str, mapping: Mapping[str, object]) -> Column:
    """Look up ``column`` in a small literal map, returning null for missing keys."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), column)
