"""Output writers. Each overwrites its previous output and returns the data read back."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.errors import StorageError
from tillsight.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The default compression level takes three times as long for files that are 25% smaller.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def require_safe_to_overwrite(
    spark: SparkSession, path: str, own_names: str = "part-.*|.+=.*"
) -> None:
    """Raise if ``path`` contains anything but Spark output, so a typo cannot cause data loss."""
    names = files.list_names(spark, path, "[^_.]*")
    unexpected_names = [name for name in names if not re.fullmatch(own_names, name)]
    if unexpected_names or files.is_file(spark, path):
        raise StorageError(
            f"{path} is not the output of an earlier run and will not be replaced"
        )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by ``partition_by``.

    Rebalancing avoids small files and spreads a skewed partition across many tasks. With only two
    or three partitions it is not worth the shuffle.
    """
    spark = rows.sparkSession
    require_safe_to_overwrite(spark, path)
    if partition_by and rebalance:
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write CSV files with headers, embedded quotes doubled and nulls as empty fields."""
    require_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(**_CSV_OPTIONS, **_FAST_GZIP_OPTIONS)
    writer.csv(path, compression=compression)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, preserving the original values."""
    # Use a null sentinel that matches no real value, so a quoted empty field stays an empty string.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0null", mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
