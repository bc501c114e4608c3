"""Ratio expressions with exact rounding that return null on a zero denominator."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, try_mod


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(_to_column(numerator).cast("double"), denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, per: int = 1
) -> Column:
    """Round ``per * numerator / denominator`` to two decimals, half away from zero, as a double.

    Alert thresholds apply to these values, so rounding ties must not depend on binary floating
    point or on the scale of a decimal quotient. Removing the remainder first makes division exact.
    """
    scaled = _to_column(numerator).cast("decimal(30,2)") * (1000 * per)
    thousandths = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(thousandths, -1).cast("double") / 1000


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimals."""
    return rounded_ratio(numerator, denominator, per=100)


def percentage_point_change(
    hits_before: Column | str,
    count_before: Column | str,
    hits_after: Column | str,
    count_after: Column | str,
) -> Column:
    """Return the percentage-point change between two unrounded rates, rounding only the result."""
    before = _to_column(count_before).cast("decimal(19,0)")
    after = _to_column(count_after).cast("decimal(19,0)")
    return percent(
        _to_column(hits_after) * before - _to_column(hits_before) * after,
        before * after,
    )
