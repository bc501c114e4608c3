"""Persist view definitions across jobs as a Spark SQL script stored alongside the data."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tillsight.errors import StorageError
from tillsight.sources import files

_STATEMENT_TERMINATOR = ";\n"


def save_views(spark: SparkSession, folder: str, statements: Iterable[str]) -> None:
    """Write ``views.sql``. Skip the write if unchanged, so that readers never find it missing."""
    path = f"{folder}/views.sql"
    script = _STATEMENT_TERMINATOR.join(statements) + ";"
    if files.read_marker(spark, path) != script:
        files.write_marker(spark, path, script)


def load_views(spark: SparkSession, folder: str) -> None:
    """Run a folder's ``views.sql``. The views show a snapshot of the data until reloaded."""
    script = files.read_marker(spark, f"{folder}/views.sql")
    if script is None:
        raise StorageError(f"{folder} holds no saved views")
    for statement in split_script(script):
        spark.sql(statement)


def split_script(script: str) -> list[str]:
    return script.rstrip(_STATEMENT_TERMINATOR).split(_STATEMENT_TERMINATOR)
