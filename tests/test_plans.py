"""Tests for the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillsight.catalog import QUERIES
from tillsight.model import (
    ATTEMPTS,
    CUSTOMERS,
    DISPUTES,
    INDUSTRY_LIMITS,
    MERCHANTS,
    PAYMENTS,
    RAW_PAYMENTS,
)
from tillsight.sources.tables import read_table, table_path


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    """Write sample data in which half the payments share one merchant, customer and timestamp."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    hot_keys = {
        "merchant_id": lit("M00000001"),
        "customer_id": lit("C000000001"),
        "transaction_timestamp": expr("TIMESTAMP_NTZ '2025-10-10 10:00:00'"),
    }
    is_hot = F.hash("payment_id") > 0
    skew = {
        name: when(is_hot, value).otherwise(col(name))
        for name, value in hot_keys.items()
    }
    for table in (PAYMENTS, RAW_PAYMENTS, ATTEMPTS):
        df = read_table(spark, sample_dir, table).withColumns(skew)
        df.repartition(8).write.parquet(table_path(data_dir, table))
    for table in (MERCHANTS, CUSTOMERS, DISPUTES, INDUSTRY_LIMITS):
        read_table(spark, sample_dir, table).write.parquet(table_path(data_dir, table))
    return data_dir


def scanned_columns(plan: str, table: str) -> set[str]:
    schemas = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def test_report_prunes_unused_tables_and_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["decision_outcome_matrix"](spark, sample_dir))
    required_columns = {
        "merchant_id",
        "customer_id",
        "decision",
        "authorisation_status",
    }
    assert scanned_columns(plan, PAYMENTS.name) == required_columns
    assert scanned_columns(plan, CUSTOMERS.name) == {"customer_id"}
    assert scanned_columns(plan, DISPUTES.name) == set()


def test_merchant_and_year_filters_are_pushed_down(spark, sample_dir, plan_of):
    drilldown_plan = plan_of(
        QUERIES["merchant_drilldown"](spark, sample_dir, ["M1", "M2"])
    )
    assert re.search(
        r"fact_payments.*PushedFilters: \[[^]]*In\(merchant_id", drilldown_plan
    )
    seasonal_plan = plan_of(QUERIES["seasonal_baseline"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: \[[^]]*LessThan\(transaction_timestamp", seasonal_plan
    )


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        ("overall_performance", {"customer_id"}),
        ("payment_enriched", {"merchant_id", "customer_id"}),
        ("data_quality_score", {"merchant_id", "customer_id"}),
        ("attempt_risk_signals", {"merchant_id", "customer_id"}),
    ],
)
def test_hot_keys_are_salted_only_when_the_dimension_is_too_large_to_broadcast(
    spark, skewed_dir, configure, plan_of, name, hot_keys
):
    assert "_salt" not in plan_of(QUERIES[name](spark, skewed_dir))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(QUERIES[name](spark, skewed_dir))
    assert set(re.findall(r"Join \[(\w+)#\d+, _salt", plan)) == hot_keys
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize("name", ["customer_velocity", "chronological_numbering"])
def test_skewed_input_is_split_into_balanced_partitions(
    spark, skewed_dir, spread_out, name
):
    partitioned_df = spark.read.parquet(*QUERIES[name](spark, skewed_dir).inputFiles())
    sizes = [size for _, size in partitioned_df.groupBy("_block").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 0.2 * sum(sizes)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimised plan of every DataFrame written as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans


def test_grouping_sets_sum_payments_without_pre_aggregation(
    spark, sample_dir, written_plans
):
    QUERIES["business_report_run"](spark, sample_dir, reports=["overall_performance"])
    above, _, below = written_plans[0].partition("Expand")
    assert (
        above.count("Aggregate [") == 1
        and "Relation" in below
        and "Aggregate [" not in below
    )


@pytest.mark.parametrize(
    ("name", "work", "times"),
    [
        ("risk_scoring_run", r"Aggregate \[[^]]*payment_id", 1),
        ("warehouse_full_refresh", r"split\(line_text", 4),
    ],
)
def test_each_input_is_prepared_only_once(
    spark, sample_dir, written_plans, name, work, times
):
    QUERIES[name](spark, sample_dir)
    assert len(re.findall(work, "".join(written_plans))) == times


@pytest.fixture
def exported(monkeypatch):
    """Capture every DataFrame written as CSV, keyed by output directory name."""
    tables, original_write = {}, DataFrameWriter.csv

    def record_write(writer, path, **options):
        tables[path.rpartition("/")[2]] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "csv", record_write)
    return tables


def count_wide_payment_shuffles(df, capsys) -> int:
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    executed_exchanges = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    wide_exchanges = re.findall(r"\((\d+)\) Exchange\nInput .*card_network", plan)
    return len(set(executed_exchanges) & set(wide_exchanges))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("analytics_views_publish", "payment_enriched"),
    ],
)
def test_wide_payment_rows_are_shuffled_once_across_all_joins(
    spark, awkward_dir, spread_out, exported, capsys, job, name
):
    QUERIES[job](spark, awkward_dir)
    assert count_wide_payment_shuffles(exported[name], capsys) == 1
    assert count_wide_payment_shuffles(QUERIES[name](spark, awkward_dir), capsys) == 1
