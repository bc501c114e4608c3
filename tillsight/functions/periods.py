"""Calendar bucketing for ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
)


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month. Much cheaper to compute and group by than a label."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(month_start(timestamp), "yyyy-MM")


def slot_start(timestamp: Column | str, minutes: int) -> Column:
    """Floor ``timestamp`` to the start of its tumbling window; ``minutes`` must divide 60."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"a slot of {minutes} minutes does not divide an hour")
    minute = F.minute(timestamp)
    since_midnight = make_dt_interval(
        lit(0), hour(timestamp), minute - minute % minutes
    )
    return to_date(timestamp).cast("timestamp_ntz") + since_midnight
