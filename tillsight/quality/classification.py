"""Outlier detection for merchants and customers within their assigned classes."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    concat_ws,
    datediff,
    inline,
    lit,
    sinh,
    struct,
    when,
)

from tillsight.model import REPORTING_YEAR
from tillsight.operators.joins import join_lookups
from tillsight.operators.quantiles import exact_quantiles
from tillsight.sources.scratch import materialize

# A derived band extends this many interquartile ranges beyond the quartiles (Tukey's outer fences).
IQR_MULTIPLIER = 3
# Minimum number of members needed to derive a band from a class's own quartiles.
MIN_CLASS_SIZE = 20

# Inclusive lower and upper bounds, by measure and class.
Bands = Mapping[str, Mapping[str, Sequence[float]]]


class Measure(NamedTuple):
    """A numeric column checked for outliers within each class of ``class_column``.

    Set ``by_factors`` for values that vary multiplicatively, like money, to use log-scale fences.
    """

    name: str
    class_column: str
    by_factors: bool


MERCHANT_MEASURES = (
    Measure("expected_monthly_volume", "merchant_size", by_factors=True),
    Measure("reserve_rate", "risk_category", by_factors=False),
)
CUSTOMER_MEASURES = (
    Measure("historical_orders", "customer_segment", by_factors=False),
    Measure("account_age_days", "customer_segment", by_factors=False),
)


def merchant_terms_audit(merchants: DataFrame, bands: Bands | None = None) -> DataFrame:
    """Find outliers in expected volume by merchant size and in reserve rate by risk category."""
    return find_class_outliers(merchants, "merchant_id", MERCHANT_MEASURES, bands)


def customer_segment_audit(
    customers: DataFrame,
    bands: Bands | None = None,
    as_of: date = date(REPORTING_YEAR, 12, 31),
) -> DataFrame:
    """Find outliers in order count and account age by customer segment."""
    with_age_df = customers.withColumn(
        "account_age_days", datediff(lit(as_of), "account_created_at")
    )
    return find_class_outliers(with_age_df, "customer_id", CUSTOMER_MEASURES, bands)


def find_class_outliers(
    df: DataFrame, key: str, measures: Sequence[Measure], bands: Bands | None = None
) -> DataFrame:
    """Return one row per value outside its class's band, with the lower and upper bounds.

    Bands default to each class's IQR fences and can be overridden with ``bands``.
    """
    unknown_measures = set(bands or ()) - {measure.name for measure in measures}
    if unknown_measures:
        raise ValueError(f"there are no measures {sorted(unknown_measures)}")
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(class_column).alias("class_name"),
            col(name).cast("double").alias("value"),
        )
        for name, class_column, _ in measures
    ]
    values_df = df.select(key, inline(array(*measure_structs)))
    values_df = values_df.withColumn("peers", concat_ws("/", "measure", "class_name"))
    iqr_bands = materialize(_compute_iqr_bands(values_df, measures), "class-fences")

    band_overrides = [
        when(col("peers") == f"{measure}/{name}", array(*map(lit, map(float, band))))
        for measure, classes in (bands or {}).items()
        for name, band in classes.items()
    ]
    band = coalesce(*band_overrides, "band")
    with_bounds_df = join_lookups(
        values_df, {"peers": iqr_bands}, "left", spread_by=key
    ).select(
        key,
        "measure",
        "class_name",
        "value",
        band[0].alias("band_low"),
        band[1].alias("band_high"),
    )
    return with_bounds_df.filter("value NOT BETWEEN band_low AND band_high")


def _compute_iqr_bands(values_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    is_log_scale = col("measure").isin(
        [measure.name for measure in measures if measure.by_factors]
    )

    def to_original_scale(fence: Column) -> Column:
        return F.round(when(is_log_scale, sinh(fence)).otherwise(fence), 6)

    # asinh behaves like a log transform but is also defined for zero and negative values.
    scaled_value = when(is_log_scale, asinh("value")).otherwise(col("value"))
    scaled_df = values_df.withColumn("scaled", scaled_value)
    quartiles = exact_quantiles(
        scaled_df, ["peers", "measure"], "scaled", {"q1": 0.25, "q3": 0.75}
    )
    eligible_classes = (
        values_df.groupBy("peers").count().filter(col("count") >= MIN_CLASS_SIZE)
    )
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    band = array(
        to_original_scale(col("q1") - margin), to_original_scale(col("q3") + margin)
    )
    return quartiles.join(eligible_classes, "peers").select("peers", band.alias("band"))
