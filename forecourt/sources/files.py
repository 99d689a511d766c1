"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import posixpath

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path components to a base path or URI."""
    return posixpath.join(base_path, *parts)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def list_names(spark: SparkSession, directory: str) -> set[str]:
    """Return the entry names in a directory, or an empty set if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(path):
        return set()
    return {entry.getPath().getName() for entry in file_system.listStatus(path)}


def read_text(spark: SparkSession, file_path: str) -> str | None:
    """Read a small text file, returning ``None`` if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Atomically create or overwrite a small text file, so readers never see a partial write."""
    write_bytes(spark, temp_path := f"{file_path}.draft", text.encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, path = _get_filesystem_and_path(spark, file_path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(hadoop.Path(temp_path), path, options)


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, for callers that treat a path without a scheme as local."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
