"""Skew-resistant joins to lookup tables of any size."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tillsight.operators.salting import salt, salt_count
from tillsight.sources.scratch import materialize

# The share of rows at which a key counts as hot. The threshold is lower with many partitions.
HOT_KEY_MIN_SHARE = 0.01
# The maximum number of hot keys per column, regardless of the partition count.
MAX_HOT_KEYS = 10_000
# The approximate number of input bytes to sample per potential hot key.
PROBE_BYTES = 10 * 2**10
# The target on-disk input size per block (partition), so its lookup rows fit in a task's memory.
BLOCK_BYTES = 8 * 2**20
# The planner reports at least this size when it has no statistics.
UNKNOWN_SIZE_BYTES = 2**50


def join_lookups(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str,
    spread_by: str = "payment_id",
) -> DataFrame:
    """Join ``rows`` to each table in ``lookups`` on that table's unique key.

    Tables within Spark's broadcast threshold are joined directly. For larger ones, hot keys are
    detected first: their rows are salted by ``spread_by``, and only their lookup rows are
    replicated. Salting affects partitioning, never the result. Milder skew is left to adaptive
    query execution.
    """
    hot_keys = find_hot_keys(
        rows, [key for key, table in lookups.items() if not fits_broadcast(table)]
    )
    for key, table in lookups.items():
        if key not in hot_keys:
            rows = rows.join(table, key, how)
            continue
        num_salts = _salt_count_for_key(key, hot_keys[key], salt_count(rows))
        salted = rows.withColumn("_salt", salt(spread_by, num_salts))
        replicated = table.withColumn("_salt", _explode_range(num_salts))
        rows = salted.join(replicated, [key, "_salt"], how).drop("_salt")
    return rows


def join_wide(
    rows: DataFrame,
    lookups: Mapping[str, tuple[DataFrame, str]],
    force_repartition: bool = False,
    spread_by: str = "payment_id",
) -> DataFrame:
    """Join wide ``rows`` to several lookup tables, shuffling the wide rows at most once.

    ``lookups`` maps each join key to its table and join type ("inner" or "left"), largest table
    first. Keys must have the same type on both sides. The rows are partitioned into blocks by the
    first key, with hot keys salted by ``spread_by``. The block id is the salt for every join: each
    remaining table is either broadcast or has its rows replicated to the blocks that need them.

    If all tables can be broadcast the rows are not shuffled, unless ``force_repartition`` is set
    to get partitions of even and bounded size.
    """
    shuffle_keys = [
        key for key, (table, _) in lookups.items() if not fits_broadcast(table)
    ]
    if not shuffle_keys and not force_repartition:
        for key, (table, how) in lookups.items():
            rows = rows.join(table, key, how)
        return rows

    partition_key = next(iter(lookups))
    num_blocks = _estimate_block_count(rows, lookups[partition_key][0])
    hot_keys = find_hot_keys(rows, [partition_key]).get(partition_key, {})
    num_salts = least(
        _salt_count_for_key(partition_key, hot_keys, 4 * num_blocks), lit(num_blocks)
    )

    def assign_block(table: DataFrame, salt_offset: Column) -> DataFrame:
        block_id = (salt(partition_key, num_blocks) + col("_salt")) % num_blocks
        return table.withColumn("_salt", salt_offset).withColumn("_salt", block_id)

    def repartition_by_block(table: DataFrame) -> DataFrame:
        # Unlike hash partitioning, partitioning by id is reused by any join whose keys include the id.
        return table.repartitionById(num_blocks, "_salt")

    salted = assign_block(rows, salt(spread_by, num_salts))
    joined = repartition_by_block(salted)
    for key, (table, how) in lookups.items():
        if key == partition_key:
            lookup = assign_block(table, _explode_range(num_salts))
            on = [key, "_salt"]
        elif key not in shuffle_keys:
            joined = joined.join(table, key, how)
            continue
        elif key == spread_by:
            # Grouping by row id would not reduce the data, so route each match to its row's block.
            matched_keys = (
                salted.select(key, "_salt").join(table, key, "left_semi").distinct()
            )
            lookup = table.join(matched_keys, key)
            on = ["_salt", key]
        else:
            key_blocks = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"))
            lookup = table.join(key_blocks, key).withColumn("_salt", explode("_salt"))
            on = [key, "_salt"]
        joined = joined.join(repartition_by_block(lookup).hint("shuffle_hash"), on, how)
    return joined.drop("_salt")


def _estimate_block_count(*tables: DataFrame) -> int:
    """Estimate the blocks needed to use all cores and keep each block's share of ``tables`` small."""
    size_bytes = sum(map(_estimate_size_bytes, tables))
    if size_bytes >= UNKNOWN_SIZE_BYTES:
        return salt_count(tables[0])
    return max(
        ceil(size_bytes / BLOCK_BYTES),
        tables[0].sparkSession.sparkContext.defaultParallelism,
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two tables that may both be skewed on the first of ``keys``.

    Hot keys are salted in two dimensions to spread their pairs over a grid of tasks. Each side is
    salted by its ``spread_by`` column along one axis and replicated along the other.
    """
    key, num_cells = keys[0], salt_count(left)
    dims = []
    for side in (left, right):
        shares = find_hot_keys(side, [key]).get(key, {})
        sqrt_shares = {value: sqrt(share) for value, share in shares.items()}
        dims.append(_salt_count_for_key(key, sqrt_shares, sqrt(num_cells)))
    left = left.withColumns(
        {"_x": salt(spread_by[0], dims[0]), "_y": _explode_range(dims[1])}
    )
    right = right.withColumns(
        {"_x": _explode_range(dims[0]), "_y": salt(spread_by[1], dims[1])}
    )
    return left.join(right, [*keys, "_x", "_y"]).drop("_x", "_y")


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, dict[object, float]]:
    """Return each column's hot keys, including null, with their shares of a sample of ``rows``."""
    if not columns:
        return {}
    keys = rows.select(*columns)
    min_share = max(min(HOT_KEY_MIN_SHARE, 1 / salt_count(rows)), 1 / MAX_HOT_KEYS)
    # The lower bound guards against the planner greatly overestimating the size of a join.
    sample_fraction = min(
        max(PROBE_BYTES / min_share / max(_estimate_size_bytes(keys), 1), 0.001), 1.0
    )
    counts = (
        keys.sample(sample_fraction, seed=0)
        .unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .count()
    )
    share = col("count") / counts.select(F.sum("count") / len(columns)).scalar()
    candidates = counts.filter("count > 1").select(
        "column", "value", share.alias("share")
    )
    hot_keys: dict[str, dict[object, float]] = {}
    for column, value, sample_share in candidates.filter(
        col("share") >= min_share
    ).collect():
        hot_keys.setdefault(column, {})[value] = sample_share
    return hot_keys


def _salt_count_for_key(
    key: str, shares: Mapping[object, float], total_salts: float
) -> Column:
    """Return each value's salt count: its share of ``total_salts``, rounded up to a power of two."""
    values_by_salt_count = defaultdict(list)
    for value, share in shares.items():
        values_by_salt_count[2 ** max(1, ceil(log2(share * total_salts)))].append(value)
    cases = [
        when(col(key).isin(values) | (col(key).isNull() & (None in values)), num_salts)
        for num_salts, values in values_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark will broadcast ``table`` automatically, based on its size on disk."""
    return (
        _estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def with_match_flags(
    rows: DataFrame, parents: Mapping[str, DataFrame], spread_by: str = "payment_id"
) -> DataFrame:
    """Add a ``known_<key>`` flag for each key in ``parents``, true if that table has a match."""
    flags = {key: f"known_{key}" for key in parents}
    lookups = {
        key: parents[key].select(key, lit(True).alias(name))
        for key, name in flags.items()
    }
    return join_lookups(rows, lookups, "left", spread_by).select(
        *rows.columns, *[col(name).isNotNull().alias(name) for name in flags.values()]
    )


def with_exists_flag(
    rows: DataFrame, reference: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Add ``known_<key>`` against a large ``reference`` table that may contain duplicate keys.

    Only the distinct keys of the two sides are compared. The unmatched keys, usually few, are
    materialized and used as the lookup table.
    """
    distinct_keys = rows.select(key).distinct()
    # With few distinct keys, Spark applies the semi join while scanning ``reference``.
    matched = reference.select(key).distinct().join(distinct_keys, key, "left_semi")
    unmatched = materialize(
        distinct_keys.join(matched, key, "left_anti"), "unmatched-keys"
    )
    flagged = join_lookups(
        rows, {key: unmatched.withColumn("_lost", lit(1))}, "left", spread_by
    )
    has_match = col(key).isNotNull() & col("_lost").isNull()
    return flagged.select(*rows.columns, has_match.alias(f"known_{key}"))
