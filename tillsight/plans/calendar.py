"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from tillsight.functions.periods import month_label
from tillsight.model import CALENDAR_END, CALENDAR_START


def date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return one row of calendar attributes per day from ``start_date`` through ``end_date``."""
    dates = spark.tvf.explode(sequence(lit(start_date), lit(end_date))).toDF("date_key")
    return dates.withColumns(
        {
            "calendar_year": year("date_key"),
            "calendar_quarter": quarter("date_key"),
            "month_number": month("date_key"),
            "month_name": date_format("date_key", "MMMM"),
            "year_month": month_label("date_key"),
            "day_of_month": dayofmonth("date_key"),
            "day_name": date_format("date_key", "EEEE"),
            "is_weekend": weekday("date_key") >= 5,
        }
    )
