"""File utilities for any Hadoop-compatible file system.

``discard`` is the only place where the library deletes files, and it only deletes paths that this
process generated and created.
"""

from uuid import uuid4

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this process."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    _made_in_this_run.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` if this process created it; otherwise do nothing."""
    if path in _made_in_this_run:
        file_system, hadoop_path = _resolve(spark, path)
        file_system.delete(hadoop_path, True)
        _made_in_this_run.discard(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that is valid from any working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing regular file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if ``target`` already exists."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} already exists; is another job writing there?")
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing contents."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    temp_path = make_unique_path(path.rpartition("/")[0], "_draft")
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)
    _made_in_this_run.discard(temp_path)
    _made_in_this_run.add(path)
