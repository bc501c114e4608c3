"""Helpers for reading corpus tables from a data directory."""

from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64


def read(
    spark: SparkSession,
    data_dir: str,
    name: Literal["documents", "labels", "pages", "embeddings"],
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_position_hash(df: DataFrame) -> Column:
    """Hash each row's Parquet file path and row index, or return 0 for other sources.

    Unlike a random value, this distinguishes duplicate rows deterministically across task retries.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return lit(0)
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return lit(0)
    return xxhash64(metadata["file_path"], metadata["row_index"])
