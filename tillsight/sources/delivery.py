"""Read CSV deliveries as numbered lines, so that every row can be traced to its source.

A delivery directory contains CSV files that are named after their entity (``payments.csv``,
``payments_0007.csv.gz``) or placed in a subdirectory of that name (``payments/part-0.csv``).
Alternatively, it may contain the raw lines as a ``csv_lines`` table.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from tillsight.errors import StorageError
from tillsight.model import CSV_LINES, ENTITIES
from tillsight.operators.reshape import union_all
from tillsight.sources import files
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_table, table_path

_ENTITY_GLOB = "{" + ",".join(ENTITIES) + "}"
_CSV_GLOB = "*.{csv,csv.gz,csv.bz2}"


def read_delivery(
    spark: SparkSession, delivery_dir: str, required: Collection[str] = ()
) -> DataFrame:
    """Read a delivery's lines into a DataFrame with the ``csv_lines`` schema.

    A file-based delivery must include a file for each ``required`` entity, even if header-only,
    so that a missing file is not mistaken for an empty table.
    """
    if files.exists(spark, table_path(delivery_dir, CSV_LINES)):
        return read_table(spark, delivery_dir, CSV_LINES)
    for entity in required:
        patterns = (
            f"{delivery_dir}/{entity}{_CSV_GLOB}",
            f"{delivery_dir}/{entity}/{_CSV_GLOB}",
        )
        if not any(files.glob_exists(spark, pattern) for pattern in patterns):
            raise StorageError(f"{delivery_dir} holds no files of {entity}")
    return _number_lines(_read_delivery_files(spark, delivery_dir, "text"))


def delivery_fingerprint(spark: SparkSession, delivery_dir: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading their data."""
    lines_path = table_path(delivery_dir, CSV_LINES)
    if files.exists(spark, lines_path):
        listing = spark.read.load(lines_path, "binaryFile", recursiveFileLookup=True)
    else:
        listing = _read_delivery_files(spark, delivery_dir, "binaryFile")
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(listing.agg(digest).first()[0])


def _read_delivery_files(
    spark: SparkSession, delivery_dir: str, file_format: str
) -> DataFrame:
    """Read the delivery's files, adding each row's relative ``file_name`` and ``split`` offset."""
    # Spark reports paths as URIs, where a plus sign is literal and must not decode to a space.
    decoded_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    patterns_by_subdir = {"": _ENTITY_GLOB + _CSV_GLOB} | {
        f"{entity}/": _CSV_GLOB for entity in ENTITIES
    }
    dfs = [
        spark.read.load(f"{delivery_dir}/{subdir}", file_format, pathGlobFilter=pattern)
        .withColumn("file_name", concat(lit(subdir), decoded_name))
        .withColumn("split", col("_metadata.file_block_start"))
        for subdir, pattern in patterns_by_subdir.items()
        if files.glob_exists(spark, f"{delivery_dir}/{subdir}{pattern}")
    ]
    if not dfs:
        raise StorageError(f"{delivery_dir} holds no files of {', '.join(ENTITIES)}")
    return union_all(dfs)


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number lines within each file and across the delivery, ordering files by name.

    Large files are read as parallel splits. A line's number is its position in its split plus
    the line count of earlier splits, so no line is shuffled and the windows see one row per split.
    """
    indexed_df = text_df.withColumn("place", monotonically_increasing_id())
    lines = materialize(
        indexed_df.withColumnRenamed("value", "line_text"), "delivered-lines"
    )

    def compute_offset(split_window: WindowSpec) -> Column:
        return F.sum("size").over(split_window) - col("size") - col("first_place") + 1

    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("size"), F.min("place").alias("first_place"))
        .select(
            "file_name",
            "split",
            regexp_extract("file_name", "|".join(ENTITIES), 0).alias("entity"),
            compute_offset(Window.orderBy("file_name", "split")).alias("in_delivery"),
            compute_offset(Window.partitionBy("file_name").orderBy("split")).alias(
                "in_file"
            ),
        )
    )
    return lines.join(
        materialize(split_offsets, "split-offsets"), ["file_name", "split"]
    ).select(
        (col("place") + col("in_delivery")).alias("line_id"),
        "entity",
        "file_name",
        (col("place") + col("in_file")).cast("int").alias("line_number"),
        "line_text",
    )
