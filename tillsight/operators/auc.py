"""The exact area under the ROC curve."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillsight.functions.ratios import fraction
from tillsight.operators.ordering import with_running_total


def exact_auc(
    df: DataFrame, group_by: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive row scores above a negative one.

    Ties count as 0.5, and a group missing either class gets null. Scores are not binned, and
    pairs are counted from running totals rather than enumerated.
    """
    histogram = df.groupBy(*group_by, score_col).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    cumulative = with_running_total(histogram, [score_col], "negatives", group_by)
    negative_share_below = fraction(
        col("running_total") - col("negatives") / 2, "group_total"
    )
    return cumulative.groupBy(*group_by).agg(
        fraction(
            F.sum(col("positives") * negative_share_below), F.sum("positives")
        ).alias("auc")
    )
