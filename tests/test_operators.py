"""Test operators against brute-force implementations on inputs with many partitions."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tillsight.errors import DataQualityError
from tillsight.operators.auc import exact_auc
from tillsight.operators.components import connected_components
from tillsight.operators.joins import (
    find_hot_keys,
    join_lookups,
    join_many_to_many,
    join_wide,
    with_exists_flag,
)
from tillsight.operators.keys import latest_per_key, require_unique
from tillsight.operators.ordering import with_row_number, with_running_total
from tillsight.operators.quantiles import exact_quantiles
from tillsight.operators.salting import with_group_totals
from tillsight.operators.sessions import merge_sessions
from tillsight.operators.trailing import with_trailing_count

pytestmark = pytest.mark.usefixtures("spread_out")

NOON = datetime(2025, 10, 1, 12)


@pytest.fixture
def readings():
    """Return (id, group, value) rows with hot, null and single-row groups and many ties."""
    rng = random.Random(5)
    groups = ["hot"] * 4 + ["a", "b", None]
    return [(n, rng.choice(groups), rng.randrange(-5, 40)) for n in range(400)] + [
        (400, "z", 1)
    ]


def group_readings(readings):
    groups = defaultdict(list)
    for row in sorted(readings, key=lambda row: (row[2], row[0])):
        groups[row[1]].append(row)
    return groups


def test_row_numbers_restart_in_every_group(spark, readings):
    df = create_df(spark, "id int, g string, v int", readings)
    groups = group_readings(readings).values()
    expected = [
        (*row, number) for group in groups for number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        collect_rows(with_row_number(df, ["v", "id"], "n", ["g"])), expected
    )


def test_running_totals_accumulate_across_partitions(spark, readings):
    df = create_df(spark, "id int, g string, v int", readings)
    expected = [
        (*row, running_total, sum(v for *_, v in group))
        for group in group_readings(readings).values()
        for row, running_total in zip(group, itertools.accumulate(v for *_, v in group))
    ]
    assert_same_rows(
        collect_rows(with_running_total(df, ["v", "id"], "v", ["g"])), expected
    )


def test_quantiles_interpolate_like_numpy(spark, readings):
    probabilities = {"low": 0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "high": 1}
    df = create_df(spark, "id int, g string, v int", [*readings, (401, "a", None)])
    expected = [
        (
            name,
            *map(
                float, np.quantile([v for *_, v in group], list(probabilities.values()))
            ),
        )
        for name, group in group_readings(readings).items()
    ]
    assert_same_rows(
        collect_rows(exact_quantiles(df, ["g"], "v", probabilities)), expected
    )


def test_auc_matches_pairwise_calculation(spark, readings):
    def pairwise_auc(group):
        positives = [v for n, _, v in group if n % 3 == 0]
        negatives = [v for n, _, v in group if n % 3]
        pair_scores = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
        return sum(pair_scores) / len(pair_scores) if pair_scores else None

    df = create_df(spark, "id int, g string, v int", readings)
    expected = [
        (name, pairwise_auc(group)) for name, group in group_readings(readings).items()
    ]
    assert_same_rows(
        collect_rows(exact_auc(df, ["g"], "v", col("id") % 3 == 0)), expected
    )


def test_group_totals_are_added_to_every_row_of_salted_group(spark, readings):
    non_null_rows = [row for row in readings if row[1]]
    df = create_df(spark, "id int, g string, v int", non_null_rows)
    expected = [
        (*row, sum(v for *_, v in group), group[0][2])
        for group in group_readings(non_null_rows).values()
        for row in group
    ]
    aggregations = {"total": (F.sum, "v"), "least": (F.min, "v")}
    assert_same_rows(
        collect_rows(with_group_totals(df, "g", "id", aggregations)), expected
    )


def test_hot_keys_cover_at_least_one_percent_of_rows(spark):
    keys = (
        ["hot"] * 100
        + [None] * 50
        + ["warm"] * 4
        + ["cool"] * 3
        + [*map(str, range(243))]
    )
    df = create_df(spark, "k string, id string", zip(keys, map(str, range(400))))
    hot_keys = find_hot_keys(df, ["k", "id"])
    assert list(hot_keys) == ["k"] and set(hot_keys["k"]) == {"hot", "warm", None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, readings, how):
    df = create_df(spark, "id int, g string, v int", readings)
    dim_df = create_df(
        spark, "g string, name string", [("hot", "H"), ("z", "Z"), (None, "none")]
    )
    salted_df = join_lookups(df, {"g": dim_df}, how, spread_by="id")
    assert_same_rows(collect_rows(salted_df), collect_rows(df.join(dim_df, "g", how)))


def test_hot_key_threshold_drops_with_more_shuffle_partitions(spark, configure):
    df = spark.range(40_000).selectExpr("id", "if(id % 200 = 0, -1, id) AS k")
    assert find_hot_keys(df, ["k"]) == {}

    configure({"spark.sql.shuffle.partitions": "600"})
    joined_df = join_lookups(
        df, {"k": spark.range(-1, 40_000).toDF("k")}, "inner", spread_by="id"
    )
    rows = collect_rows(joined_df.select("k", spark_partition_id()))
    assert len(rows) == 40_000
    assert (
        max(Counter(partition for key, partition in rows if key == -1).values())
        < 40_000 / 600
    )


@pytest.mark.parametrize("hot_on_the_right", [1, 60])
def test_many_to_many_join_distributes_hot_key_across_partitions(
    spark, hot_on_the_right
):
    left_df = spark.range(400).selectExpr("id AS a", "if(id < 200, 0, id) AS k")
    right_df = spark.range(400).selectExpr(
        "id AS b", f"if(id < {hot_on_the_right}, 0, id) AS k"
    )
    joined_df = join_many_to_many(left_df, right_df, ["k"], ("a", "b"))
    rows = collect_rows(joined_df.select("*", spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in rows], collect_rows(left_df.join(right_df, "k"))
    )
    assert max(Counter(row[-1] for row in rows).values()) < 0.35 * len(rows)


def test_trailing_count_includes_the_full_hour_and_orders_ties(spark):
    rng = random.Random(7)
    offsets = [0] * 6 + [1, 1800, 3599, 3600, 3600.000001, 3601, 7200, 7201]
    events = [
        (
            n,
            rng.choice(["bot", "bot", "x", "y"]),
            NOON + timedelta(seconds=rng.choice(offsets)),
        )
        for n in range(300)
    ]
    null_events = [(300, None, NOON), (301, "bot", None)]

    def count(n, key, time):
        return sum(
            k == key and time - t <= hour and (t, m) <= (time, n) for m, k, t in events
        )

    hour = timedelta(hours=1)
    df = create_df(spark, "id int, k string, t timestamp_ntz", events + null_events)
    expected = [(*row, count(*row)) for row in events] + [
        (*row, None) for row in null_events
    ]
    assert_same_rows(
        collect_rows(with_trailing_count(df, "k", "t", "id", hour, "n")), expected
    )


@pytest.mark.parametrize("gap", [0, 7, 30, 90])
def test_sessions_merge_intervals_within_gap(spark, gap):
    rng = random.Random(gap)
    starts = sorted(rng.randrange(3000) for _ in range(70))
    intervals = [(start, start + rng.choice([0, 0, 10, 100])) for start in starts]
    sessions = []
    for start, end in intervals:
        if sessions and start <= sessions[-1][1] + gap:
            sessions[-1] = (
                sessions[-1][0],
                max(sessions[-1][1], end),
                sessions[-1][2] + 1,
            )
        else:
            sessions.append((start, end, 1))

    def make_row(start, end, count=1):
        return (
            "k",
            NOON + timedelta(minutes=start),
            NOON + timedelta(minutes=end),
            count,
        )

    schema = "k string, s timestamp_ntz, e timestamp_ntz, n long"
    df = create_df(spark, schema, [make_row(*interval) for interval in intervals])
    merged_df = merge_sessions(df, "k", "s", "e", gap, {"n": F.sum})
    assert_same_rows(
        collect_rows(merged_df), [make_row(*session) for session in sessions]
    )


def expected_component_roots(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(node, root) for node, root in labels.items() if node != root]


def test_connected_components_of_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(11)
    shuffled_nodes = rng.sample(range(1000, 1600), 600)
    edges = [
        *itertools.pairwise(range(600)),
        *itertools.pairwise(shuffled_nodes),
        *[(2500, leaf) for leaf in range(2000, 2900)],
        *[(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(260)],
        (4000, 4000),
        (4002, 4001),
        (4001, 4002),
    ]
    components_df = connected_components(create_df(spark, "a int, b int", edges))
    assert_same_rows(collect_rows(components_df), expected_component_roots(edges))


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), ("b", 1, "only")]
    latest_df = latest_per_key(
        create_df(spark, "k string, v int, x string", rows), "k", "v"
    )
    assert_same_rows(collect_rows(latest_df), [("a", 2, None), ("b", 1, "only")])


def test_exists_flag_does_not_duplicate_rows(spark):
    df = create_df(spark, "k string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = create_df(spark, "k string", [("a",), ("a",), (None,)])
    flagged = with_exists_flag(df, lookup_df, "k", spread_by="k")
    assert_same_rows(
        collect_rows(flagged), [("a", True), ("a", True), ("b", False), (None, False)]
    )


def test_require_unique_reports_tables_with_duplicate_keys(spark):
    unique_df, duplicate_df = (
        create_df(spark, "k int", rows) for rows in ([(1,), (2,)], [(1,)] * 3)
    )
    require_unique({"sound": unique_df})
    with pytest.raises(DataQualityError, match=r"unique: repeated \(2 surplus rows\)$"):
        require_unique({"sound": unique_df, "repeated": duplicate_df})


@pytest.mark.parametrize("how", ["inner", "left"])
def test_wide_join_matches_plain_joins_with_hot_null_and_duplicate_keys(spark, how):
    rng = random.Random(5)

    def random_key() -> str | None:
        return rng.choice(["hot", "hot", None, str(rng.randrange(60))])

    values = [
        (str(n % 900) if n % 50 else None, random_key(), random_key())
        for n in range(1000)
    ]
    df = create_df(spark, "id string, a string, b string", values + values[:50])
    lookup_rows = list(enumerate(["hot", "hot", "7", None, *map(str, range(40))]))
    lookups = {
        key: (
            create_df(spark, f"{key}_detail int, {key} string", lookup_rows),
            join_type,
        )
        for key, join_type in (("a", how), ("b", how), ("id", "left"))
    }
    expected_df = df
    for key, (lookup_df, join_type) in lookups.items():
        expected_df = expected_df.join(lookup_df, key, join_type)

    joined_df = join_wide(df, lookups, spread_by="id")
    rows = collect_rows(joined_df.select(*expected_df.columns, spark_partition_id()))
    assert_same_rows([row[:-1] for row in rows], collect_rows(expected_df))
    assert max(Counter(row[-1] for row in rows).values()) < 0.25 * len(rows)
