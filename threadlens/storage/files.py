"""Path helpers built on the Hadoop FileSystem API, for any file system that Spark supports."""

import posixpath
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    """Join path components onto ``directory``, which may be a URI."""
    return posixpath.join(str(directory), *names)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an empty directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.isDirectory(hadoop_path)
        and len(file_system.listStatus(hadoop_path)) == 0
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark job has committed its output to ``path``."""
    return exists(spark, join(path, "_SUCCESS"))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of ``path`` in bytes, including subdirectories."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of ``path`` in epoch milliseconds."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def children(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield entry names in descending order, or nothing if ``directory`` does not exist."""
    file_system, pattern = _resolve(spark, join(directory, "*"))
    statuses = file_system.globStatus(pattern) or []
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    file_system, hadoop_path = _resolve(spark, source)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, which must not already exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(hadoop_path).toString()
