"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import StorageError
from tillsight.sources.files import resolve_path

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
# Cleanup callback for each table this process created, kept while its DataFrame is referenced.
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise StorageError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/tillsight-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, Parquet
    supports column pruning and gives the planner the actual size, so the result is
    broadcast exactly when it is small enough.

    The table is deleted when the enclosing ``scratch_scope`` ends, or else on application exit.
    """
    return _write_scratch_table(df, label, _cleanup_stack.get())


def materialize_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_stack = _cleanup_stack.get()
    with scratch_scope():
        return _write_scratch_table(compute(), label, outer_stack)


def release(*tables: DataFrame) -> None:
    """Delete tables created by ``materialize`` early. They must not be read afterwards."""
    for table in tables:
        _cleanup_callbacks.pop(table)()


def _write_scratch_table(
    df: DataFrame, label: str, exit_stack: ExitStack | None
) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    # The write fails if the path exists, so cleanup only ever deletes a directory created here.
    df.write.mode("errorifexists").parquet(path)
    fs, hadoop_path = resolve_path(spark, path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[stored_df] = partial(fs.delete, hadoop_path, True)
    if exit_stack:
        exit_stack.callback(_cleanup_callbacks[stored_df])
    else:
        fs.deleteOnExit(hadoop_path)
    return stored_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this block on exit. Results must be written elsewhere."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield
