"""Helpers for running this package's vectorised functions in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tillsight
from tillsight.sources import files
from tillsight.sources.scratch import new_scratch_path

# Intermediate arrays take about 30x the size of a batch, so this limit bounds worker memory.
BATCH_BYTES = 2 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    package_dir = Path(tillsight.__file__).parent
    archive = io.BytesIO()
    if not package_dir.is_dir():
        # The package was submitted as an archive, which Spark has already distributed.
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends instead of on garbage collection.

    Intended for steps that materialize their results, so shuffle output is never reused.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def with_computed_column(
    df: DataFrame,
    name: str,
    result_type: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    input_col: Column | str,
) -> DataFrame:
    """Add or replace column ``name`` by applying ``batch_fn`` to ``input_col`` as an Arrow UDF."""
    prepare_session(df.sparkSession)

    def compute(values: pa.Array) -> pa.Array:
        return batch_fn(values)

    # Mark the UDF nondeterministic, or the optimiser may re-evaluate it in every expression that
    # uses its result.
    batch_udf = arrow_udf(compute, result_type).asNondeterministic()
    return df.withColumn(name, batch_udf(input_col))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name longer than any existing one, so it cannot collide."""
    return "_" * (max(map(len, df.columns)) + 1)
