"""Directory listings and small marker files on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``directory`` that match a glob; empty if it does not exist."""
    return sorted(
        path.rpartition("/")[2] for path in list_paths(spark, f"{directory}/{pattern}")
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def to_sql_path_literal(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a SQL literal, independent of the working directory."""
    fs, hadoop_path = resolve_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path).toString()
    return "'" + qualified_path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file, or None if it is missing or partially written."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write one line of text. The trailing newline tells ``read_marker`` that it is complete."""
    write_bytes(spark, path, f"{text}\n".encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
