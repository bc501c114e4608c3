"""Row numbers and running totals over groups of any size.

A window sends each group to a single task. These operators instead range-partition the rows into
evenly sized blocks, compute within each block, and add an offset for the preceding blocks.
Range boundaries come from a random sample, so the blocks are materialized before being read twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillsight.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1, without gaps. ``order_by`` must break all ties."""
    sort_cols = [*group_by, *order_by]
    blocks = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "ordered-blocks",
    )
    block_stats = blocks.groupBy("_block", *group_by).agg(
        count("*").alias("_size"), F.min("_place").alias("_first_place")
    )
    row_number = col("_before") + (col("_place") - col("_first_place")) + 1
    return _with_block_offsets(blocks, block_stats, group_by).select(
        *df.columns, row_number.alias(name)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total`` and ``group_total``: each group's cumulative and total ``value_col``.

    The running total includes the current row. ``order_by`` must break all ties.
    """
    blocks = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_block", spark_partition_id()
        ),
        "ordered-blocks",
    )
    block_stats = blocks.groupBy("_block", *group_by).agg(
        F.sum(value_col).alias("_size")
    )
    window = (
        Window.partitionBy("_block", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning on the block id would give some tasks several blocks and others none.
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = blocks.repartitionById(num_tasks, "_block").withColumn(
        "_own", F.sum(value_col).over(window)
    )
    return _with_block_offsets(summed, block_stats, group_by).select(
        *df.columns,
        (col("_before") + col("_own")).alias("running_total"),
        col("_all").alias("group_total"),
    )


def _with_block_offsets(
    blocks: DataFrame, block_stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Add each group's total over the preceding blocks (``_before``) and all blocks (``_all``).

    ``block_stats`` has one row per block and group, so these windows see only one row per block.
    """
    group_window = Window.partitionBy(*group_by)
    # A struct key makes the join null-safe for the group columns.
    join_key = struct("_block", *group_by)
    offsets = block_stats.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_block"))
            - col("_size"),
            "_all": F.sum("_size").over(group_window),
            "_run": join_key,
        }
    ).drop("_block", *group_by)
    if not group_by:
        # One row per shuffle partition is safe to broadcast. With groups, Spark decides at runtime.
        offsets = broadcast(offsets)
    return blocks.withColumn("_run", join_key).join(offsets, "_run")
