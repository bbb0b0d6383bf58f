"""Inspect and rename paths through the same Hadoop file system that Spark uses."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def first_file(spark: SparkSession, path: str) -> str:
    """Return the name of the file at ``path`` or the first data file under it; empty if none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.isFile(hadoop_path):
        return hadoop_path.getName()
    for entry in fs.listStatus(hadoop_path):
        if not entry.getPath().getName().startswith(("_", ".")):
            if name := first_file(spark, entry.getPath().toString()):
                return name
    return ""


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, raising ``OSError`` if the target exists or the rename fails."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")
